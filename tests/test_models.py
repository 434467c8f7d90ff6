"""Test models and approximations against brute-force references, synthetic ground truth or holdout data."""

from __future__ import annotations

import math
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.analytics import market
from quotelake.cli import get_reports
from quotelake.models import clusters, factors, forecasts, gap_fill, garch, regimes
from quotelake.models.queries import TRAINING_CUTOFF
from quotelake.operators import series
from quotelake.sources import tables
from tests.builders import day, frame, make_prices_df, collect_sorted_rows

FORECASTS = {
    "volatility": (forecasts.forecast_volatility, "predicted"),
    "outperformance": (forecasts.classify_outperformance, "probability"),
    "interest": (
        lambda df, cutoff: forecasts.forecast_interest(series.readings(df), cutoff),
        "predicted",
    ),
}


def _make_prices_from_returns(spark, log_returns: dict[str, np.ndarray]):
    """Build a DataFrame of closing prices from each ticker's daily ``log_returns``."""
    return make_prices_df(
        spark,
        **{
            ticker: np.exp(np.cumsum([0, *returns])).tolist()
            for ticker, returns in log_returns.items()
        },
    )


def _build_normalized_matrix(returns_df, min_days: int = 1) -> pd.DataFrame:
    pivoted_pdf = (
        returns_df.toArrow()
        .to_pandas()
        .pivot(index="ticker", columns="date", values="log_return")
    )
    matrix = (
        pivoted_pdf[pivoted_pdf.count(axis=1) >= min_days].clip(-0.2, 0.2).fillna(0)
    )
    norms = np.linalg.norm(matrix, axis=1)
    return matrix[norms > 0].div(norms[norms > 0], axis=0)


@pytest.fixture(scope="module")
def sample_dir(sample_root) -> str:
    return f"{sample_root}/sf0.1"


@pytest.mark.parametrize(
    "name",
    [name for name, query in get_reports().items() if ".models." in query.__module__],
)
def test_empty_tables_give_empty_results(spark, empty_dir, name):
    assert get_reports()[name](spark, empty_dir).count() == 0


def test_volatility_forecast_beats_naive_and_constant_baselines(spark, sample_dir):
    result = forecasts.forecast_volatility(
        tables.read_closes_and_readings(spark, sample_dir), TRAINING_CUTOFF
    )
    pdf = result.predictions.toArrow().to_pandas()
    mae = (pdf.predicted - pdf.actual).abs().mean()
    assert len(pdf) > 2000 and (pdf.predicted >= 0).all()
    assert mae <= 0.9 * (pdf.baseline - pdf.actual).abs().mean()
    assert mae < (pdf.actual.median() - pdf.actual).abs().mean()
    assert result.scores["predicted_error"] == pytest.approx(mae)


def test_outperformance_classifier_auc_beats_chance(spark, sample_dir):
    result = forecasts.classify_outperformance(
        tables.read_closes_and_readings(spark, sample_dir), TRAINING_CUTOFF
    )
    pdf = result.predictions.toArrow().to_pandas()
    positives = pdf.label.sum()
    negatives = (1 - pdf.label).sum()
    auc = (
        (pdf.probability.rank()[pdf.label == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )
    assert auc >= 0.55 and pdf.probability.between(0, 1).all()
    assert result.scores["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_interest_forecast_beats_naive_baseline(spark, sample_dir):
    pdf = forecasts.forecast_interest(
        tables.read_readings(spark, sample_dir), TRAINING_CUTOFF
    ).predictions.toPandas()
    assert pdf.predicted.between(0, 100).all()
    assert (pdf.predicted - pdf.actual).abs().mean() <= 0.95 * (
        pdf.baseline - pdf.actual
    ).abs().mean()


def test_learned_gap_fill_beats_interpolation(spark, sample_dir):
    scores = gap_fill.evaluate_on_holdout(tables.read_closes(spark, sample_dir)).scores
    assert scores["predicted_error"] <= 0.97 * scores["baseline_error"]


@pytest.mark.parametrize("name", FORECASTS)
def test_forecasts_have_no_lookahead_bias(spark, sample_root, name):
    forecast, column = FORECASTS[name]
    aligned_df = tables.read_closes_and_readings(spark, f"{sample_root}/sf0.01")
    cutoff = TRAINING_CUTOFF
    horizon = cutoff + timedelta(days=20)
    is_future = F.col("date") > horizon
    perturbed_df = aligned_df.withColumns(
        {
            "price": F.when(is_future, F.col("price") * F.dayofmonth("date")).otherwise(
                F.col("price")
            ),
            "g_trend": F.when(is_future, 100 - F.col("g_trend")).otherwise(
                F.col("g_trend")
            ),
        }
    )
    original, perturbed = (
        collect_sorted_rows(
            forecast(df, cutoff).predictions.where(F.col("week_date") <= horizon),
            "ticker",
            "week_date",
            column,
        )
        for df in (aligned_df, perturbed_df)
    )
    assert len(original) > 50 and [row[:2] for row in original] == [
        row[:2] for row in perturbed
    ]
    assert [row[2] for row in perturbed] == pytest.approx(
        [row[2] for row in original], rel=1e-6
    )


def test_forecast_rows_and_labels_match_reference(spark, awkward_dir):
    aligned_df = tables.read_closes_and_readings(spark, awkward_dir)
    cutoff = day(20)
    week = timedelta(days=7)
    closes = {
        (ticker, date): price
        for ticker, date, price, _ in collect_sorted_rows(aligned_df)
        if price is not None
    }
    readings = {
        (t, d): value
        for t, d, _, value in collect_sorted_rows(aligned_df)
        if value is not None and d >= cutoff
    }

    def compute_volatility(ticker, week_end):
        prices = [
            closes.get((ticker, week_end - timedelta(days=lag))) for lag in range(8)
        ]
        return None if None in prices else np.abs(np.diff(np.log(prices))).mean()

    weekly_rows = [
        (t, d, compute_volatility(t, d), compute_volatility(t, d + week))
        for t, d in closes
        if d >= cutoff and d.weekday() == 6
    ]
    actual = collect_sorted_rows(
        forecasts.forecast_volatility(aligned_df, cutoff).predictions.drop("predicted")
    )
    expected = [row for row in weekly_rows if None not in row]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert np.allclose([row[2:] for row in actual], [row[2:] for row in expected])

    priced_keys = [
        (t, d) for t, d in readings if (t, d) in closes and (t, d + week) in closes
    ]
    gross_returns = {(t, d): closes[t, d + week] / closes[t, d] for t, d in priced_keys}
    labels = [
        (
            t,
            d,
            int(
                ret
                > np.median(
                    [
                        peer_ret
                        for (_, peer_date), peer_ret in gross_returns.items()
                        if peer_date == d
                    ]
                )
            ),
        )
        for (t, d), ret in gross_returns.items()
    ]
    assert (
        collect_sorted_rows(
            forecasts.classify_outperformance(aligned_df, cutoff).predictions.drop(
                "probability"
            )
        )
        == labels
    )

    reading_pairs = [
        (t, d, value, readings[t, d + week])
        for (t, d), value in readings.items()
        if (t, d + week) in readings
    ]
    actual = forecasts.forecast_interest(
        series.readings(aligned_df), cutoff
    ).predictions
    assert (
        collect_sorted_rows(
            actual.dropna(), "ticker", "week_date", "baseline", "actual"
        )
        == reading_pairs
    )


def test_gap_fill_does_not_leak_holdout_closes(spark):
    rng = np.random.default_rng(0)
    histories = {
        ticker: rng.uniform(9, 11, size).tolist()
        for ticker, size in {"A": 30, "B": 31, "C": 10}.items()
    }
    perturbed_histories = {
        ticker: [
            *(1e6 if n % 10 == 9 else price for n, price in enumerate(history[:-1])),
            history[-1],
        ]
        for ticker, history in histories.items()
    }
    original, perturbed = (
        collect_sorted_rows(
            gap_fill.evaluate_on_holdout(make_prices_df(spark, **prices)).predictions
        )
        for prices in (histories, perturbed_histories)
    )
    assert [row[:2] for row in original] == [
        ("A", day(9)),
        ("A", day(19)),
        *[("B", day(n)) for n in (9, 19, 29)],
    ]
    assert np.allclose(
        [row[3:] for row in original], [row[3:] for row in perturbed], rtol=1e-12
    )
    assert original[0][2:4] == pytest.approx(
        (histories["A"][9], math.sqrt(histories["A"][8] * histories["A"][10]))
    )


def test_clean_and_impute_prices_repairs_series_and_tracks_market_in_gaps(spark):
    market_prices = [1.0, 1.0, 1.0, 1.0, 1.1, *[1.0] * 10]
    dirty_prices = [
        0.01,
        0.01,
        9.0,
        0.01,
        None,
        *[0.01] * 5,
        *[10.0] * 5,
        *[None] * 11,
        10.0,
    ]
    closes_df = series.closes(
        make_prices_df(spark, OWN=dirty_prices, M1=market_prices, M2=market_prices)
    )
    result = collect_sorted_rows(
        gap_fill.clean_and_impute_prices(closes_df).where("ticker = 'OWN'"),
        "date",
        "source",
        "price",
    )

    expected_sources = [
        "restated",
        "restated",
        "estimated",
        "restated",
        "estimated",
        *["restated"] * 5,
        *["quoted"] * 6,
    ]
    assert [row[:2] for row in result] == list(
        zip(map(day, [*range(15), 26]), expected_sources, strict=True)
    )
    assert 10.3 < result.pop(4)[2] < 11.5
    assert [row[2] for row in result] == pytest.approx([10.0] * 15)


def test_next_week_interest_forecast_targets_week_after_latest_reading(
    spark, sample_dir
):
    readings_df = tables.read_readings(spark, sample_dir)
    forecast_df = forecasts.forecast_next_week_interest(
        readings_df.where(F.col("date") < TRAINING_CUTOFF)
    )
    actuals_df = readings_df.toDF("ticker", "week_date", "actual")
    pdf = forecast_df.join(actuals_df, ["ticker", "week_date"], "left").toPandas()
    assert pdf.ticker.is_unique and pdf.predicted.between(0, 100).all()
    assert (pdf.predicted - pdf.actual).abs().mean() < (
        pdf.latest - pdf.actual
    ).abs().mean()


def test_clustering_converges_with_low_inertia(spark, sample_root):
    pdf = clusters.cluster_tickers(
        tables.read_closes_and_readings(spark, f"{sample_root}/sf0.01")
    ).toPandas()
    features = pdf[list(clusters.CLUSTER_FEATURES)]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.cluster_id).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(1, 9))
    assert (squared_distances.argmin(axis=1) + 1 == pdf.cluster_id).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.4 * (features**2).to_numpy().sum()


@pytest.mark.parametrize(
    ("levels", "used"),
    [([5] * 4, 1), ([1, 1, 2, 3], 3), ([*range(7), 99] + [3] * 30, 8)],
)
def test_cluster_count_equals_distinct_point_count_up_to_k(spark, levels, used):
    rows = [
        (f"T{n}", day(d), 1.0 + d, level)
        for n, level in enumerate(levels)
        for d in range(2)
    ]
    result_df = clusters.cluster_tickers(frame(spark, schemas.ALIGNED, rows))
    assert collect_sorted_rows(result_df.select("cluster_id").distinct()) == [
        (n + 1,) for n in range(used)
    ]


def _garch_likelihood(
    log_returns: np.ndarray, alpha: float, beta: float
) -> tuple[float, float]:
    mean_square = variance = np.mean(log_returns**2)
    log_likelihood = 0.0
    for log_return in log_returns:
        log_likelihood -= (math.log(variance) + log_return**2 / variance) / 2
        variance = (
            mean_square * (1 - alpha - beta) + alpha * log_return**2 + beta * variance
        )
    return log_likelihood, variance


def test_garch_likelihood_matches_or_exceeds_grid_search(spark, awkward_dir):
    returns_df = tables.read_returns(spark, awkward_dir)
    histories = {
        t: g.sort_values("date").log_return.to_numpy()
        for t, g in returns_df.toPandas().groupby("ticker")
    }
    fits = garch.fit_garch(returns_df).collect()
    assert {fit.ticker for fit in fits} == {
        t
        for t, log_returns in histories.items()
        if len(log_returns) >= 100 and log_returns.any()
    }
    for fit in fits:
        log_returns = histories[fit.ticker]
        assert fit.alpha >= 0 and fit.beta >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.return_count, fit.mean_square) == pytest.approx(
            (len(log_returns), np.mean(log_returns**2))
        )
        assert (fit.log_likelihood, fit.next_variance) == pytest.approx(
            _garch_likelihood(log_returns, fit.alpha, fit.beta)
        )
        grid_likelihoods = [
            _garch_likelihood(log_returns, a / 20, b / 20)[0]
            for a in range(20)
            for b in range(20 - a)
        ]
        assert fit.log_likelihood >= max(grid_likelihoods) - 1e-9


@pytest.mark.parametrize("width", [64, 8])
def test_factors_are_the_top_singular_vectors(spark, awkward_dir, width):
    returns_df = tables.read_returns(spark, awkward_dir)
    matrix = _build_normalized_matrix(returns_df)
    factors_pdf = factors.compute_market_factors(returns_df, width=width).toPandas()
    loadings = (
        factors_pdf.pivot(index="date", columns="factor", values="loading")
        .loc[matrix.columns]
        .to_numpy()
    )
    eigenvalues = factors_pdf.groupby("factor").captured.first().to_numpy()
    assert len(factors_pdf) == 3 * matrix.shape[1] and (loadings.sum(axis=0) >= 0).all()
    assert np.allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)
    assert np.allclose(eigenvalues, ((matrix.to_numpy() @ loadings) ** 2).sum(axis=0))
    assert np.allclose(
        eigenvalues, np.linalg.svd(matrix, compute_uv=False)[:3] ** 2, rtol=1e-4
    )


def test_factors_beyond_matrix_rank_are_omitted(spark):
    closes_df = make_prices_df(
        spark, A=[1.0, 2.0, 1.0, 1.0], COPY=[3.0, 6.0, 3.0, 3.0], FLAT=[1.0] * 6
    )
    result = collect_sorted_rows(
        factors.compute_market_factors(series.returns(closes_df))
    )
    assert [row[:2] for row in result] == [(1, day(n)) for n in range(1, 6)]
    assert result[0][3] == pytest.approx(2)


def _unit_root_statistic(values: np.ndarray) -> float:
    (slope, _), covariance = np.polyfit(values[:-1], np.diff(values), 1, cov=True)
    return slope / math.sqrt(covariance[0, 0])


def test_regimes_include_sunday_readings_for_weekday_only_ticker(spark):
    closes_df = frame(
        spark,
        schemas.SILVER_PRICES,
        [("A", day(n), 1.0 + n % 2 / 100) for n in range(21) if n % 7 < 5],
    )
    readings_df = frame(
        spark, schemas.SILVER_TRENDS, [("A", day(n), n) for n in (-1, 6, 13, 20, 27)]
    )
    periods_df = regimes.detect_regime_periods(
        series.align_closes_and_readings(closes_df, readings_df)
    )
    assert collect_sorted_rows(periods_df, "return_count", "mean_interest") == [
        (12, 13.0)
    ]


def test_forecast_fits_short_history_and_warns_on_constant_series(spark, caplog):
    alternating_df = frame(
        spark,
        schemas.SILVER_TRENDS,
        [("A", day(7 * n), 20 + 40 * (n % 2)) for n in range(12)],
    )
    assert forecasts.forecast_next_week_interest(
        alternating_df
    ).first().predicted == pytest.approx(20, abs=2)
    assert "No model" not in caplog.text
    assert forecasts.forecast_next_week_interest(
        alternating_df.withColumn("g_trend", F.lit(50))
    ).first().predicted == pytest.approx(50)
    assert "No model" in caplog.text


@pytest.mark.parametrize(
    "name",
    [
        "volatility_forecast",
        "outperformance_classifier",
        "interest_forecast",
        "learned_gap_fill",
    ],
)
def test_holdout_scores_are_persisted(spark, sample_root, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/scores"))
    get_reports()[name](spark, f"{sample_root}/sf0.01")
    [scores_path] = set(checkpoint_dir.glob("*/scores")) - existing_paths
    assert all(
        value > 0
        for _, value in collect_sorted_rows(spark.read.parquet(str(scores_path)))
    )


def test_regimes_detect_injected_high_volatility_period_without_false_positives(spark):
    rng = np.random.default_rng(7)
    volatile_returns = rng.normal(0, 1, 300) * np.where(
        (np.arange(300) >= 120) & (np.arange(300) < 180), 0.06, 0.01
    )
    log_returns = {
        "STORMY": volatile_returns,
        "STEADY": rng.normal(0, 0.03, 300),
        "FLAT": np.zeros(50),
        "BRIEF": np.array([0.1]),
    }
    trend_rows = [
        ("STORMY", day(n), 80 if 120 < n <= 180 else 20 + n % 3)
        for n in range(6, 300, 7)
    ]
    aligned_df = series.align_closes_and_readings(
        _make_prices_from_returns(spark, log_returns),
        frame(spark, schemas.SILVER_TRENDS, trend_rows),
    )
    periods = (
        regimes.detect_regime_periods(aligned_df)
        .orderBy("ticker", "spell_no")
        .collect()
    )

    assert [(period.ticker, period.regime) for period in periods] == [
        *[(ticker, "calm") for ticker in ("BRIEF", "FLAT", "STEADY", "STORMY")],
        ("STORMY", "turbulent"),
        ("STORMY", "calm"),
    ]
    volatile_period = periods[-2]
    assert (
        abs((volatile_period.first_date - day(121)).days) <= 4
        and abs((volatile_period.last_date - day(180)).days) <= 4
    )
    assert (
        volatile_period.mean_interest > 70
        and volatile_period.volatility > 4 * periods[-1].volatility
    )


def test_approximate_quantile_rank_error_is_within_half_a_percent(spark, sample_dir):
    returns_df = tables.read_returns(spark, sample_dir)
    returns_pdf = (
        returns_df.select(F.trunc("date", "month").alias("month"), "daily_return")
        .toArrow()
        .to_pandas()
    )
    sorted_returns = {
        month: np.sort(group.daily_return)
        for month, group in returns_pdf.groupby("month")
    }
    quantiles = collect_sorted_rows(market.estimate_return_quantiles(returns_df))
    assert len(quantiles) == 7 * len(sorted_returns)
    for month, percentile, count, value in quantiles:
        rank_bounds = [
            math.floor(count * (percentile - 0.5) / 100),
            math.ceil(count * (percentile + 0.5) / 100) + 1,
        ]
        ranks = np.clip(rank_bounds, 1, count)
        assert count == len(sorted_returns[month])
        assert (
            sorted_returns[month][ranks[0] - 1]
            <= value
            <= sorted_returns[month][ranks[1] - 1]
        )


def test_active_tickers_are_estimated_within_five_percent(spark):
    rng = np.random.default_rng(8)
    quotes = [
        (f"T{rng.integers(20_000)}", day(n), 1.0)
        for n in range(-5, 200, 3)
        for _ in range(300)
    ]
    quotes += [
        ("", day(900), 1.0),
        ("UNPRICED", day(901), math.nan),
        ("UNDATED", None, 1.0),
    ]
    estimates = collect_sorted_rows(
        market.estimate_active_tickers(frame(spark, schemas.SILVER_PRICES, quotes))
    )
    tickers_by_date = pd.DataFrame(quotes[:-2]).groupby(1)[0].agg(set).to_dict()
    assert [row[:2] for row in estimates] == [
        (date, window_days)
        for date in sorted(tickers_by_date)
        for window_days in (7, 30, 90)
    ]
    for date, window_days, estimate in estimates:
        exact_count = len(
            set().union(
                *[
                    tickers
                    for quote_date, tickers in tickers_by_date.items()
                    if 0 <= (date - quote_date).days < window_days
                ]
            )
        )
        assert abs(estimate - exact_count) <= 0.05 * exact_count
