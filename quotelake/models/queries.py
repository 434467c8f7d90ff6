"""Queries that fit the models on the series stored in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.models import clusters, factors, forecasts, gap_fill, garch, regimes
from quotelake.runtime import create_scratch_folder
from quotelake.sources.tables import (
    read_closes,
    read_closes_and_readings,
    read_readings,
    read_returns,
)

# Forecast models are trained on data available before this date and evaluated on the weeks from then on.
TRAINING_CUTOFF = date(2024, 10, 1)


def _store_evaluation_scores(
    result: forecasts.EvaluationResult, name: str
) -> DataFrame:
    return result.store_scores(
        f"{create_scratch_folder(result.predictions.sparkSession, name)}/scores"
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual next-week volatility for the weeks after the cutoff."""
    df = read_closes_and_readings(spark, data_dir)
    return _store_evaluation_scores(
        forecasts.forecast_volatility(df, TRAINING_CUTOFF), "volatility"
    )


def outperformance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's probability of beating the market and the actual outcome for weeks after the cutoff."""
    df = read_closes_and_readings(spark, data_dir)
    return _store_evaluation_scores(
        forecasts.classify_outperformance(df, TRAINING_CUTOFF), "outperformance"
    )


def interest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual next-week search interest for the weeks after the cutoff."""
    return _store_evaluation_scores(
        forecasts.forecast_interest(read_readings(spark, data_dir), TRAINING_CUTOFF),
        "interest",
    )


def interest_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's search interest for the next unpublished week."""
    return forecasts.forecast_next_week_interest(read_readings(spark, data_dir))


def completed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices with spikes removed, units normalised and short gaps imputed from the market."""
    return gap_fill.clean_and_impute_prices(read_closes(spark, data_dir))


def learned_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed values for held-out closes, with the interpolation baseline and the actual values."""
    return _store_evaluation_scores(
        gap_fill.evaluate_on_holdout(read_closes(spark, data_dir)), "gap-fill"
    )


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into eight clusters by volatility, price range and search interest."""
    return clusters.cluster_tickers(read_closes_and_readings(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's GARCH(1,1) fit and next-day variance forecast."""
    return garch.fit_garch(read_returns(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's calm and turbulent regime periods, with their start and end dates."""
    return regimes.detect_regime_periods(read_closes_and_readings(spark, data_dir))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three common factors of daily returns."""
    return factors.compute_market_factors(read_returns(spark, data_dir))
