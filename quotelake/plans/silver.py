"""Silver stage: parse each ticker's current files into typed series, dropping or forward-filling missing prices."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators.joins import prepare_for_join
from quotelake.operators.uploads import (
    should_drop_missing,
    summarize_files,
    aggregate_price_days,
    join_days_to_tickers,
    aggregate_trend_days,
)
from quotelake.operators.windows import drop_missing, fill_forward, full_ticker_window
from quotelake.runtime import cached, write_and_read_back
from quotelake.sources import sizing
from quotelake.sources.layers import Layer

log = logging.getLogger(__name__)

# Maximum lookback, in rows, when forward-filling a missing price.
MAX_FILL_ROWS = 10


def exclude_tickers_with_duplicate_dates(rows: DataFrame) -> DataFrame:
    """Exclude tickers whose file has duplicate dates, since there is no way to tell which line is correct."""
    has_duplicates = F.max("lines").over(full_ticker_window()) > 1
    return (
        rows.withColumn("repeats", has_duplicates)
        .filter(~F.col("repeats"))
        .drop("repeats", "lines")
    )


def drop_or_fill(rows: DataFrame, max_fill_rows: int = MAX_FILL_ROWS) -> DataFrame:
    """Drop or forward-fill each ticker's null prices according to its ``drop_flag``."""
    price = F.when(should_drop_missing(), F.col("price")).otherwise(
        fill_forward("price", max_fill_rows)
    )
    return drop_missing(
        rows.withColumn("price", price), "price", where=should_drop_missing()
    )


def clean_prices(rows: DataFrame) -> DataFrame:
    """Build silver prices from the output of ``join_days_to_tickers`` for price files."""
    return clean_and_mark_prices(rows).drop("was_missing")


def with_missing_flag(layer: Layer) -> Layer:
    """Extend the silver price schema with ``was_missing``, which flags prices that are forward-filled or still null."""
    return replace(
        layer, schema=schemas.schema(layer.schema, was_missing=schemas.BOOLEAN)
    )


def with_lineage(layer: Layer) -> Layer:
    """Extend a silver layer's schema with the lineage columns, which are null until a merge populates them."""
    lineage = schemas.schema(
        update_id=schemas.BIGINT, line_no=schemas.INT, inserted=schemas.BOOLEAN
    )
    return replace(layer, schema=schemas.schema(layer.schema, lineage))


def clean_and_mark_prices(rows: DataFrame) -> DataFrame:
    """Clean prices as ``clean_prices`` does, keeping ``was_missing`` so later corrections can find rows to refill."""
    flagged = rows.withColumn("was_missing", F.col("price").isNull())
    return drop_or_fill(exclude_tickers_with_duplicate_dates(flagged)).select(
        "ticker", "date", "price", "was_missing"
    )


def refill_missing_prices(flagged: DataFrame) -> DataFrame:
    """Recompute the forward fill for ``was_missing`` rows from the quotes that now precede them."""
    was_missing = F.col("was_missing").eqNullSafe(True)
    unfilled = flagged.withColumn("price", F.when(~was_missing, F.col("price")))
    return unfilled.withColumn(
        "price",
        F.when(was_missing, fill_forward("price", MAX_FILL_ROWS)).otherwise(
            F.col("price")
        ),
    )


def clean_trends(rows: DataFrame) -> DataFrame:
    """Build silver trends from the output of ``join_days_to_tickers``. Values are typed, but never filled or dropped."""
    return exclude_tickers_with_duplicate_dates(rows).select(
        "ticker", "date", "g_trend"
    )


def write_prices(
    manifest: DataFrame, lines: DataFrame, target: Layer, report_path: str
) -> None:
    """Write silver prices from the lines of the current price files, along with an exclusion report."""
    sized_target = with_missing_flag(target).sized_for(
        sizing.estimate_input_bytes(lines)
    )
    _write(
        manifest,
        "hist_file",
        aggregate_price_days(lines),
        clean_and_mark_prices,
        sized_target,
        report_path,
    )


def write_trends(
    manifest: DataFrame, lines: DataFrame, target: Layer, report_path: str
) -> None:
    """Write silver trends from the lines of the current trend files, along with an exclusion report."""
    sized_target = target.sized_for(sizing.estimate_input_bytes(lines))
    _write(
        manifest,
        "trend_file",
        aggregate_trend_days(lines),
        clean_trends,
        sized_target,
        report_path,
    )


def build_exclusion_report(
    manifest: DataFrame, name_column: str, days: DataFrame
) -> DataFrame:
    """Return the tickers whose file has undated lines or duplicate dates."""
    invalid_files = summarize_files(days).filter(
        (F.col("undated_rows") > 0) | F.col("repeats_date")
    )
    return manifest.select("ticker", F.col(name_column).alias("file_name")).join(
        prepare_for_join(invalid_files), "file_name"
    )


def _write(
    manifest: DataFrame,
    name_column: str,
    days: DataFrame,
    clean: Callable[[DataFrame], DataFrame],
    target: Layer,
    report_path: str,
) -> None:
    with cached(days):
        target.create(
            clean(target.clustered(join_days_to_tickers(manifest, name_column, days)))
        )
        report = write_and_read_back(
            build_exclusion_report(manifest, name_column, days), report_path
        )
    undated_row_count, excluded_ticker_count = report.agg(
        F.sum("undated_rows"), F.count_if("repeats_date")
    ).first()
    if undated_row_count or excluded_ticker_count:
        log.warning(
            "Left out %d undated lines and %d tickers with a date twice: %s",
            undated_row_count,
            excluded_ticker_count,
            report_path,
        )
