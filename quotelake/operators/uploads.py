"""Aggregate uploaded lines to one row per file and date, and join files to their tickers.

A frequently uploaded file can skew the table, and one upload may contain any number of duplicates
of a date. Lines are therefore only aggregated, never windowed. After aggregation, a file has at
most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.parsing import (
    parse_date,
    parse_iso_date,
    parse_price,
    parse_trend,
)
from quotelake.runtime import materialize

TICKERS_PER_TASK = 256


def filter_latest_upload(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Keep the lines of each file's latest upload, which supersedes earlier ones, optionally only for ``files``."""
    latest_uploads = lines.groupBy("file_name").agg(
        F.max("upload_id").alias("upload_id")
    )
    if files is not None:
        latest_uploads = latest_uploads.join(files, "file_name", "left_semi")
    return lines.join(latest_uploads, ["file_name", "upload_id"], "left_semi")


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Add parsed ``date`` and ``price`` columns; each is null if malformed or missing."""
    return lines.withColumns(
        {
            "date": parse_date(F.col("date_text")),
            "price": parse_price(F.col("price_text")),
        }
    )


def parse_trend_lines(lines: DataFrame) -> DataFrame:
    """Add parsed ``date`` and ``g_trend`` columns; each is null if malformed."""
    return lines.withColumns(
        {
            "date": parse_iso_date(F.col("week_text")),
            "g_trend": parse_trend(F.col("trend_text")),
        }
    )


def file_days(parsed_df: DataFrame, value_col: str) -> DataFrame:
    """Aggregate to one row per file and date with a ``lines`` count; undated lines are grouped under a null date.

    ``value_col`` is meaningful only where ``lines`` is 1, since files with duplicate dates aren't used. If the
    input has a ``fault`` column of read errors, they are counted as ``faults``.
    """
    fault_aggs = (
        [F.count("fault").alias("faults")] if "fault" in parsed_df.columns else []
    )
    return parsed_df.groupBy("file_name", "date").agg(
        F.count("*").alias("lines"), F.max(value_col).alias(value_col), *fault_aggs
    )


def aggregate_price_days(lines: DataFrame) -> DataFrame:
    """Parse price lines and aggregate them with ``file_days``."""
    return file_days(parse_price_lines(lines), "price")


def aggregate_trend_days(lines: DataFrame) -> DataFrame:
    """Parse trend lines and aggregate them with ``file_days``."""
    return file_days(parse_trend_lines(lines), "g_trend")


def keep_first_line_per_date(
    parsed_df: DataFrame, keys: list[str], values: list[str]
) -> DataFrame:
    """Deduplicate by ``keys`` and date, keeping the ``values`` of the line with the lowest ``line_no``."""
    return parsed_df.groupBy(*keys, "date").agg(
        *[F.min_by(name, "line_no").alias(name) for name in values]
    )


def summarize_files(days: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each file's dated and undated line counts, a duplicate-date flag and any ``extra_aggs``."""
    has_date = F.col("date").isNotNull()
    return days.groupBy("file_name").agg(
        F.sum(F.when(has_date, F.col("lines")).otherwise(0)).alias("dated_rows"),
        F.sum(F.when(has_date, 0).otherwise(F.col("lines"))).alias("undated_rows"),
        F.bool_or(has_date & (F.col("lines") > 1)).alias("repeats_date"),
        *extra_aggs,
    )


def should_drop_missing() -> Column:
    """Check whether a manifest row is flagged to drop missing prices. The flag must be exactly ``Y``."""
    return F.col("drop_flag").eqNullSafe("Y")


def join_days_to_tickers(
    manifest: DataFrame, file_name_col: str, days: DataFrame
) -> DataFrame:
    """Join each file's dated rows to every ticker that references the file in ``file_name_col``.

    The join is salted for files shared by many tickers: the tickers are hashed into buckets and the file's rows
    are replicated per bucket, which spreads the fan-out across tasks. The manifest itself is never replicated.
    """
    ticker_files = manifest.select(
        "ticker", "drop_flag", F.col(file_name_col).alias("file_name")
    )
    dated_df = days.filter(F.col("date").isNotNull())
    num_salts = F.ceil(F.count("*") / TICKERS_PER_TASK).alias("groups")
    skewed_files = (
        ticker_files.groupBy("file_name")
        .agg(num_salts)
        .filter(F.col("file_name").isNotNull() & (F.col("groups") > 1))
    )
    if skewed_files.isEmpty():
        return dated_df.join(ticker_files, "file_name").drop("file_name")

    skewed_files = materialize(skewed_files, "shared-files")
    num_salts = F.coalesce("groups", F.lit(1))
    salted_df = ticker_files.join(skewed_files, "file_name", "left").withColumn(
        "group", F.pmod(F.xxhash64("ticker"), num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
    replicated_df = dated_df.join(skewed_files, "file_name", "left").withColumn(
        "group", all_salts
    )
    return (
        replicated_df.drop("groups")
        .join(salted_df.drop("groups"), ["file_name", "group"])
        .drop("file_name", "group")
    )
