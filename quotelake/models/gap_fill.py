"""Imputation of missing prices by market-adjusted interpolation.

Linear interpolation across a gap is corrected by the market's interpolation residual on the missing day,
scaled by the ticker's beta. Beta is estimated from the residuals on days with a known price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import clamp, safe_divide
from quotelake.models.forecasts import EvaluationResult
from quotelake.operators.series import with_returns
from quotelake.operators.windows import (
    before,
    date_window,
    date_desc_window,
    cumulative_window,
    full_ticker_window,
)
from quotelake.quality.anomalies import repaired
from quotelake.runtime import materialize

# Log price changes beyond this threshold are data errors that should not skew the market index or a ticker's beta.
_OUTLIER_THRESHOLD = 0.2
# Shrinks beta toward 1, with a prior equivalent to ten days with a 1% market residual.
_PRIOR_WEIGHT = 10 * 0.01**2


def _compute_market_index(daily_df: DataFrame) -> DataFrame:
    """Compute the cumulative sum of mean daily log returns. With one row per day, it is small enough to broadcast."""
    returns = (
        with_returns(daily_df)
        .groupBy("date")
        .agg(
            F.avg(
                clamp(F.col("log_return"), -_OUTLIER_THRESHOLD, _OUTLIER_THRESHOLD)
            ).alias("move")
        )
    )
    level = F.sum(F.coalesce("move", F.lit(0.0))).over(
        cumulative_window(Window.orderBy("date"))
    )
    return returns.select("date", level.alias("market"))


def add_price_estimates(daily_df: DataFrame) -> DataFrame:
    """Add ``baseline`` and ``predicted`` for each day between two known prices. The day's own price may be null.

    ``baseline`` interpolates log price over calendar time; ``predicted`` adds the market correction.
    """
    observed = F.when(
        F.col("price").isNotNull(),
        F.struct("date", F.log("price").alias("level"), "market"),
    )
    with_endpoints = daily_df.join(
        F.broadcast(_compute_market_index(daily_df)), "date"
    ).withColumns(
        {
            "start": F.last(observed, ignorenulls=True).over(before(date_window())),
            "end": F.last(observed, ignorenulls=True).over(before(date_desc_window())),
        }
    )
    fraction = safe_divide(
        F.datediff("date", "start.date"), F.datediff("end.date", "start.date")
    )

    def interpolate(field: str) -> Column:
        return (
            F.col("start")[field]
            + (F.col("end")[field] - F.col("start")[field]) * fraction
        )

    interpolated = with_endpoints.withColumns(
        {
            "line": interpolate("level"),
            "detour": F.col("market") - interpolate("market"),
        }
    )
    market_residual = F.col("detour")
    ticker_residual = F.log("price") - F.col("line")
    is_inlier = F.abs(ticker_residual) < _OUTLIER_THRESHOLD
    beta = safe_divide(
        F.sum(F.when(is_inlier, market_residual * ticker_residual)).over(
            full_ticker_window()
        )
        + _PRIOR_WEIGHT,
        F.sum(F.when(is_inlier, market_residual * market_residual)).over(
            full_ticker_window()
        )
        + _PRIOR_WEIGHT,
    )
    correction = clamp(F.coalesce("share", F.lit(1.0)) * market_residual, -1.0, 1.0)
    return interpolated.withColumn("share", beta).select(
        *daily_df.columns,
        F.exp("line").alias("baseline"),
        F.exp(F.col("line") + correction).alias("predicted"),
    )


def evaluate_on_holdout(closes: DataFrame, interval: int = 10) -> EvaluationResult:
    """Hold out every ``interval``-th close of each ticker, never its last, and evaluate imputing them from the rest."""
    is_holdout = (F.row_number().over(date_window()) % interval == 0) & F.lead(
        "date"
    ).over(date_window()).isNotNull()
    masked_df = closes.withColumnRenamed("price", "actual").withColumn(
        "price", F.when(~is_holdout, F.col("actual"))
    )
    predictions = materialize(
        add_price_estimates(masked_df).filter(F.col("price").isNull()).drop("price"),
        "estimates",
    )
    errors = [
        F.percentile_approx(
            F.abs(F.log(safe_divide(F.col(name), F.col("actual")))), 0.5
        ).alias(f"{name}_error")
        for name in ("predicted", "baseline")
    ]
    return EvaluationResult.report(
        "Learned gap fill", predictions, predictions.agg(*errors).first().asDict()
    )


def clean_and_impute_prices(closes: DataFrame, max_gap_days: int = 10) -> DataFrame:
    """Build a clean daily series: remove spikes, normalize units and impute gaps of up to ``max_gap_days``.

    ``source`` is 'quoted', 'restated' for a close converted to the latest unit, or 'estimated'.
    Longer gaps are left unfilled because interpolation between distant closes is unreliable.
    """
    gap_days = F.datediff(F.lead("date").over(date_window()), "date") - 1
    cleaned_df = repaired(closes).withColumn(
        "reach", F.when(gap_days <= max_gap_days, gap_days).otherwise(0)
    )
    is_observed = F.col("days_after") == 0
    daily_df = cleaned_df.withColumn(
        "days_after", F.explode(F.sequence(F.lit(0), "reach"))
    ).select(
        "ticker",
        F.date_add("date", "days_after").alias("date"),
        F.when(is_observed, F.col("price")).alias("price"),
        F.when(~is_observed, "estimated")
        .when(F.col("shift") != 0, "restated")
        .otherwise("quoted")
        .alias("source"),
    )
    estimated_df = add_price_estimates(materialize(daily_df, "days"))
    return estimated_df.select(
        "ticker", "date", F.coalesce("price", "predicted").alias("price"), "source"
    )
