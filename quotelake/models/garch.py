"""A GARCH(1,1) model per ticker with variance targeting: long-run variance is fixed at the mean squared return."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators.histories import Histories, map_histories
from quotelake.operators.windows import full_ticker_window

_FIT_SCHEMA = schemas.schema(
    ticker=schemas.STRING,
    return_count=schemas.BIGINT,
    **dict.fromkeys(
        ["mean_square", "alpha", "beta", "log_likelihood", "next_variance"],
        schemas.DOUBLE,
    ),
)

# Just under the limit of 0.999 on alpha + beta, so that rounding errors can't exceed it.
_MAX_PERSISTENCE = 0.999 - 1e-12
_PARAM_GRID = (
    np.array([(alpha, beta) for alpha in range(20) for beta in range(20 - alpha)])
    * 0.05
)
_LOCAL_SEARCH_OFFSETS = np.array(
    [(alpha, beta) for alpha in range(-2, 3) for beta in range(-2, 3)]
)
_LOCAL_SEARCH_STEP_SIZES = (0.02, 0.008, 0.003, 0.001)
# Logarithms are slow, so take one log per product of variances; a product of this many can't overflow.
_STEPS_PER_LOGARITHM = 32
# Small batches keep the whole parameter grid in the CPU cache.
_TICKERS_PER_BATCH = 96


def _score_candidates(
    histories: Histories,
    squared_returns: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
):
    """Return the log likelihood and next variance per ticker and candidate, in units of the mean squared return."""
    variance = np.ones_like(alpha)
    product = np.ones_like(alpha)
    deviance = np.zeros_like(alpha)
    omega = 1 - alpha - beta
    for step, (tickers, row_idx) in enumerate(histories.steps(), 1):
        current_variance = variance[tickers]
        squared_return = squared_returns[row_idx, None]
        deviance[tickers] += squared_return / current_variance
        product[tickers] *= current_variance
        current_variance *= beta[tickers]
        current_variance += omega[tickers]
        current_variance += alpha[tickers] * squared_return
        if step % _STEPS_PER_LOGARITHM == 0:
            deviance[tickers] += np.log(product[tickers])
            product[tickers] = 1
    return -(deviance + np.log(product)) / 2, variance


def _select_best_params(
    histories: Histories, squared_returns: np.ndarray, candidates: np.ndarray
):
    """Return each ticker's best ``(alpha, beta)`` candidate, with its log likelihood and next variance."""
    alpha = np.clip(candidates[..., 0], 0, _MAX_PERSISTENCE)
    beta = np.clip(candidates[..., 1], 0, _MAX_PERSISTENCE - alpha)
    log_likelihood, variance = _score_candidates(
        histories, squared_returns, alpha, beta
    )
    best_idx = np.arange(len(alpha)), log_likelihood.argmax(axis=1)
    return (
        np.column_stack([alpha[best_idx], beta[best_idx]]),
        log_likelihood[best_idx],
        variance[best_idx],
    )


def _fit_batch(histories: Histories) -> pa.RecordBatch:
    """Fit a batch of tickers. A full grid search precedes the local search, as the likelihood can be multimodal."""
    squared_returns = histories.values("log_return") ** 2
    mean_square = histories.totals(squared_returns) / histories.lengths
    squared_returns /= mean_square[histories.owners]
    params, log_likelihood, variance = _select_best_params(
        histories, squared_returns, np.tile(_PARAM_GRID, (len(mean_square), 1, 1))
    )
    for step_size in _LOCAL_SEARCH_STEP_SIZES:
        params, log_likelihood, variance = _select_best_params(
            histories,
            squared_returns,
            params[:, None] + step_size * _LOCAL_SEARCH_OFFSETS,
        )
    log_likelihood -= histories.lengths * np.log(mean_square) / 2
    columns = [
        histories.lengths,
        mean_square,
        params[:, 0],
        params[:, 1],
        log_likelihood,
        variance * mean_square,
    ]
    return pa.record_batch([histories.batch["ticker"], *columns], _FIT_SCHEMA.names)


def fit_garch(returns: DataFrame, min_returns: int = 100) -> DataFrame:
    """Estimate ``alpha`` and ``beta`` by maximum likelihood and forecast each ticker's next-day variance.

    Tickers with fewer than ``min_returns`` returns, or with only zero returns, are skipped.
    """
    has_nonzero_return = F.bool_or(F.col("log_return") != 0).over(full_ticker_window())
    flagged_df = returns.withColumn(
        "suitable",
        has_nonzero_return & (F.count("*").over(full_ticker_window()) >= min_returns),
    )
    return map_histories(
        flagged_df.filter("suitable"),
        ["log_return"],
        _fit_batch,
        _FIT_SCHEMA,
        _TICKERS_PER_BATCH,
    )
