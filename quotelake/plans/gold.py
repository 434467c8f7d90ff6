"""Second stage (gold): align prices and search interest by date, fill short gaps and add moving averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numeric import finite_or_null
from quotelake.operators.series import (
    align,
    drop_null_dates,
    deduplicate_by_date,
    union_series,
)
from quotelake.operators.windows import (
    TICKER_KEYS,
    date_window,
    fill_backward,
    fill_forward,
    moving_average,
)
from quotelake.sources import sizing
from quotelake.sources.layers import Layer

# Frame sizes in rows: the price forward-fill limit, the price moving average, and the week that a reading covers.
CARRY_ROWS = 2
PRICE_AVERAGE_ROWS = 14
WEEK_ROWS = 7
# An updated or inserted date can affect gold from this many rows before it to this many after it.
ROWS_BEFORE = WEEK_ROWS - 1
ROWS_AFTER = CARRY_ROWS + PRICE_AVERAGE_ROWS - 1
# The affected rows have their own frames, so recomputing them needs this many rows on either side of the date.
CONTEXT_ROWS = ROWS_BEFORE + ROWS_AFTER


def fill_gaps(aligned_df: DataFrame, keys: Sequence[str] = TICKER_KEYS) -> DataFrame:
    """Forward-fill missing prices, and backward-fill each reading over its week as ``week_trend``."""
    return aligned_df.withColumns(
        {
            "price": fill_forward("price", CARRY_ROWS, keys),
            "week_trend": fill_backward("g_trend", WEEK_ROWS - 1, keys),
        }
    )


def enrich(
    aligned_df: DataFrame,
    keys: Sequence[str] = TICKER_KEYS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Build gold rows from aligned rows, appending the extra columns in ``also``.

    A weekly moving average of the backward-filled readings amounts to linear interpolation, as long
    as readings are seven rows apart. It looks ahead by up to six rows, so ``trendma`` must not be used
    in a backtest. ``g_trend`` itself stays sparse.
    """
    return fill_gaps(aligned_df, keys).select(
        *keys,
        "date",
        "price",
        "g_trend",
        moving_average("price", PRICE_AVERAGE_ROWS, keys).alias("pricema"),
        moving_average("week_trend", WEEK_ROWS, keys).alias("trendma"),
        *also,
    )


def enrich_changed(aligned_df: DataFrame, is_changed: Column) -> DataFrame:
    """Return the gold rows affected by rows matching ``is_changed``. Each needs ``CONTEXT_ROWS`` on either side."""
    is_affected = F.bool_or(is_changed).over(
        date_window().rowsBetween(-ROWS_AFTER, ROWS_BEFORE)
    )
    return (
        enrich(aligned_df, also=[is_affected.alias("moved")])
        .filter("moved")
        .drop("moved")
    )


def around_changes(silver: DataFrame, changes: DataFrame, target: Layer) -> DataFrame:
    """Recompute gold rows affected by the ``(ticker, date)`` keys in ``changes`` from the unioned silver around them."""
    flagged_df = silver.unionByName(
        changes.withColumn("changed", F.lit(True)), allowMissingColumns=True
    )
    value_aggs = [
        F.max(finite_or_null(F.col(name))).alias(name) for name in ("price", "g_trend")
    ]
    aligned_df = (
        target.clustered(drop_null_dates(flagged_df))
        .groupBy("ticker", "date")
        .agg(*value_aggs, F.max("changed").alias("changed"))
    )
    return enrich_changed(aligned_df, F.col("changed"))


def build_from_stored(prices: DataFrame, trends: DataFrame) -> DataFrame:
    """Build gold rows from series that may contain duplicate dates."""
    return enrich(align(prices, trends))


def build_from_silver(prices: DataFrame, trends: DataFrame, target: Layer) -> DataFrame:
    """Build gold rows from silver, whose dates are unique, so alignment, windows and the write share one shuffle."""
    return enrich(
        deduplicate_by_date(
            target.clustered(union_series(prices, trends)), ["price", "g_trend"]
        )
    )


def write_gold(
    prices: DataFrame,
    trends: DataFrame,
    target: Layer,
    tickers: Sequence[str] | None = None,
) -> None:
    """Create the gold layer, optionally only for ``tickers``; that filter is pushed down to the Parquet scans."""
    target = target.sized_for(
        2 * sizing.estimate_input_bytes(prices) if tickers is None else 0
    )
    if tickers is not None:
        prices, trends = (
            df.filter(F.col("ticker").isin(list(tickers))) for df in (prices, trends)
        )
    target.create(enrich(target.clustered(align(prices, trends))))
