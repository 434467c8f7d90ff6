"""Detection of calm and turbulent regimes with a two-state hidden Markov model fitted per ticker.

Each state has its own daily return variance and mean search interest, and tends to persist.
The fit uses the full history, so the regimes have look-ahead bias and must not be used in a backtest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.numeric import clamp
from quotelake.operators.histories import Histories, map_histories
from quotelake.operators.series import with_returns
from quotelake.operators.windows import calendar_range_window

_REGIME_PERIOD_SCHEMA = schemas.schema(
    ticker=schemas.STRING,
    spell_no=schemas.INT,
    regime=schemas.STRING,
    first_date=schemas.DATE,
    last_date=schemas.DATE,
    return_count=schemas.BIGINT,
    **dict.fromkeys(["volatility", "mean_interest", "confidence"], schemas.DOUBLE),
)

# A ticker's fit has converged once an iteration changes its log likelihood by less than this.
_CONVERGENCE_TOLERANCE = 0.02
# Returns are capped at this multiple of the ticker's mean absolute return, so a bad quote can't create a regime.
_MAX_SCALED_RETURN = 5.0
# Priors and their weights, expressed as pseudo-counts in days.
_PRIOR_VARIANCES = np.array([0.6, 2.0])
_PRIOR_VARIANCE_DAYS = 5
_PRIOR_SWITCH_RATE = 1 / 40
_PRIOR_SWITCH_DAYS = 80
# Minimum log likelihood gain over a single-state model required to report regimes for a ticker.
_MIN_EVIDENCE = 4.0


def _build_observations(
    histories: Histories,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return squared returns and log interest, both normalised per ticker, and a mask of days with a reading."""

    def ticker_mean(
        values: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        counts = (
            histories.lengths
            if weights is None
            else np.maximum(histories.totals(weights), 1)
        )
        return (histories.totals(values) / counts)[histories.owners]

    abs_returns = np.abs(histories.values("move"))
    squared_returns = (
        np.minimum(abs_returns, _MAX_SCALED_RETURN * ticker_mean(abs_returns)) ** 2
    )
    interest = histories.values("interest")
    has_reading = (~np.isnan(interest)).astype(float)
    centred = has_reading * (
        np.nan_to_num(interest) - ticker_mean(np.nan_to_num(interest), has_reading)
    )
    return (
        squared_returns / np.maximum(ticker_mean(squared_returns), 1e-300),
        centred / np.sqrt(ticker_mean(centred**2, has_reading) + 1e-9),
        has_reading,
    )


def _run_forward_backward(
    histories: Histories,
    emission_ratios: np.ndarray,
    p_01: np.ndarray,
    p_10: np.ndarray,
):
    """Run the forward-backward algorithm with per-ticker daily transition probabilities ``p_01`` and ``p_10``.

    ``emission_ratios`` holds each day's likelihood ratio of state 1 to state 0. Returns each day's posterior
    probability of state 1 and, per ticker, the expected transition counts (0 to 1, then 1 to 0) and the
    log likelihood gain over state 0.
    """
    predicted = p_01 / (p_01 + p_10)
    log_likelihood_gain = np.zeros_like(p_01)
    forward_steps = []
    for tickers, row_idx in histories.steps():
        predicted = predicted[tickers]
        weighted = predicted * emission_ratios[row_idx]
        normaliser = weighted + 1 - predicted
        filtered = weighted / normaliser
        log_likelihood_gain[tickers] += np.log(normaliser)
        forward_steps.append((row_idx, predicted, filtered))
        predicted = p_01[tickers] + filtered * (1 - p_01[tickers] - p_10[tickers])

    posterior = np.empty_like(emission_ratios)
    transitions_01 = np.zeros_like(p_01)
    transitions_10 = np.zeros_like(p_01)
    # The next day's smoothed-to-predicted probability ratio per state; empty at first, as the last day has no next day.
    ratio_1, ratio_0 = np.zeros((2, 0))
    for row_idx, predicted, filtered in reversed(forward_steps):
        active = slice(len(ratio_1))
        active_filtered = filtered[active]
        smoothed = filtered.copy()
        joint_10 = active_filtered * p_10[active] * ratio_0
        transitions_01[active] += (1 - active_filtered) * p_01[active] * ratio_1
        transitions_10[active] += joint_10
        smoothed[active] = active_filtered * (1 - p_10[active]) * ratio_1 + joint_10
        posterior[row_idx] = smoothed
        ratio_1 = smoothed / predicted
        ratio_0 = (1 - smoothed) / (1 - predicted)
    return posterior, transitions_01, transitions_10, log_likelihood_gain


def _estimate_turbulence_probabilities(histories: Histories) -> np.ndarray:
    """Estimate each day's probability of the turbulent state by expectation-maximisation, vectorised over tickers.

    A ticker's parameters are frozen once it converges, so its result doesn't depend on the others in its batch.
    """
    squared_returns, interest, has_reading = _build_observations(histories)
    num_tickers = len(histories.lengths)
    ticker_idx = histories.owners
    variances, interest_means = np.outer(
        _PRIOR_VARIANCES, np.ones(num_tickers)
    ), np.zeros((2, num_tickers))
    p_01, p_10 = np.full((2, num_tickers), _PRIOR_SWITCH_RATE)

    def sum_by_state(values: np.ndarray | float, posterior: np.ndarray) -> np.ndarray:
        return np.array(
            [
                histories.totals(values * (1 - posterior)),
                histories.totals(values * posterior),
            ]
        )

    evidence = np.full(num_tickers, np.inf)
    unconverged = np.ones(num_tickers, bool)
    while unconverged.any():
        deviance_0, deviance_1 = (
            np.log(variance)[ticker_idx]
            + squared_returns / variance[ticker_idx]
            + has_reading * (interest - interest_mean[ticker_idx]) ** 2
            for variance, interest_mean in zip(variances, interest_means, strict=True)
        )
        emission_ratios = np.exp(np.clip((deviance_0 - deviance_1) / 2, -25, 25))
        posterior, transitions_01, transitions_10, log_likelihood_gain = (
            _run_forward_backward(histories, emission_ratios, p_01, p_10)
        )
        previous_evidence = evidence
        evidence = (
            log_likelihood_gain
            + histories.totals(squared_returns + interest**2 - deviance_0) / 2
        )
        unconverged &= np.abs(evidence - previous_evidence) >= _CONVERGENCE_TOLERANCE
        state_days = sum_by_state(1.0, posterior)
        prior_sum_squares = _PRIOR_VARIANCE_DAYS * _PRIOR_VARIANCES[:, None]
        updated_params = [
            (sum_by_state(squared_returns, posterior) + prior_sum_squares)
            / (state_days + _PRIOR_VARIANCE_DAYS),
            sum_by_state(interest, posterior)
            / (sum_by_state(has_reading, posterior) + 1),
            (
                np.array([transitions_01, transitions_10])
                + _PRIOR_SWITCH_DAYS * _PRIOR_SWITCH_RATE
            )
            / (state_days + _PRIOR_SWITCH_DAYS),
        ]
        variances, interest_means, (p_01, p_10) = np.where(
            unconverged, updated_params, [variances, interest_means, (p_01, p_10)]
        )

    has_regimes = (evidence >= _MIN_EVIDENCE) & (histories.totals(squared_returns) > 0)
    turbulent_prob = np.where(
        (variances[1] >= variances[0])[ticker_idx], posterior, 1 - posterior
    )
    return np.where(has_regimes[ticker_idx], np.clip(turbulent_prob, 0, 1), 0.0)


def _segment_by_regime(histories: Histories) -> pa.RecordBatch:
    """Split the histories wherever the most likely regime changes, and summarise each period."""
    turbulent_prob = _estimate_turbulence_probabilities(histories)
    log_returns = histories.values("move")
    readings = histories.values("g_trend")
    is_turbulent = turbulent_prob > 0.5
    is_period_start = np.diff(is_turbulent, prepend=False)
    is_period_start[histories.starts] = True
    start_idx = np.flatnonzero(is_period_start)
    period_ids = np.cumsum(is_period_start) - 1
    return_counts = np.bincount(period_ids)
    ticker_idx = histories.owners[start_idx]
    dates = histories.batch["date"].flatten()
    reading_counts = np.bincount(period_ids, ~np.isnan(readings))
    columns = [
        histories.batch["ticker"].take(ticker_idx),
        (period_ids[start_idx] - period_ids[histories.starts[ticker_idx]] + 1).astype(
            np.int32
        ),
        np.where(is_turbulent[start_idx], "turbulent", "calm"),
        dates.take(start_idx),
        dates.take(start_idx + return_counts - 1),
        return_counts,
        np.sqrt(365 * np.bincount(period_ids, log_returns**2) / return_counts),
        pa.array(
            np.bincount(period_ids, np.nan_to_num(readings))
            / np.maximum(reading_counts, 1),
            mask=reading_counts == 0,
        ),
        np.bincount(period_ids, np.maximum(turbulent_prob, 1 - turbulent_prob))
        / return_counts,
    ]
    return pa.record_batch(columns, _REGIME_PERIOD_SCHEMA.names)


def detect_regime_periods(df: DataFrame, max_abs_return: float = 0.25) -> DataFrame:
    """Return one row per ticker and regime period, from closes and readings; each regime change starts a period.

    ``volatility`` is annualised from the period's returns, clipped to ``max_abs_return``. ``confidence`` is the
    mean probability of the assigned regime. A ticker without evidence of two regimes has one calm period.
    Each reading is assigned to the last return of the week it covers, so one dated on a Sunday also
    applies to a ticker that is quoted on weekdays only.
    """
    has_return = F.col("log_return").isNotNull()
    last_return_date = F.max(F.when(has_return, F.col("date"))).over(
        calendar_range_window(-6, 0)
    )
    returns_df = with_returns(df).withColumn("last_return", last_return_date)
    daily_df = returns_df.withColumn(
        "g_trend", F.avg("g_trend").over(Window.partitionBy("ticker", "last_return"))
    )
    daily_df = daily_df.filter(has_return)
    observations_df = daily_df.withColumns(
        {
            "move": clamp(F.col("log_return"), -max_abs_return, max_abs_return),
            "interest": F.log("g_trend"),
        }
    )
    return map_histories(
        observations_df,
        ["move", "interest", "g_trend"],
        _segment_by_regime,
        _REGIME_PERIOD_SCHEMA,
    )
