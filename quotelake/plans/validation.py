"""Per-ticker input validation. Invalid input marks a ticker as failed without raising or blocking other tickers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import prepare_for_join
from quotelake.operators.uploads import summarize_files


def _count_read_errors(daily_df: DataFrame) -> Column:
    """Return the number of lines per date that represent read errors. Always zero for lines read from a table."""
    return F.col("faults") if "faults" in daily_df.columns else F.lit(0)


def exclude_unreadable_files(daily_df: DataFrame) -> DataFrame:
    """Exclude files that could not be read in full, since their data would be incomplete."""
    return daily_df.join(
        daily_df.filter(_count_read_errors(daily_df) > 0).select("file_name"),
        "file_name",
        "left_anti",
    )


def _validate_files(daily_df: DataFrame, role: str) -> DataFrame:
    adjusted_df = daily_df.withColumn(
        "lines", F.col("lines") - _count_read_errors(daily_df)
    )
    reason = (
        F.when(F.col("unreadable"), f"{role}_unreadable")
        .when(F.col("dated_rows") == 0, f"{role}_undated")
        .when(F.col("repeats_date"), f"{role}_repeats_date")
    )
    return prepare_for_join(
        summarize_files(
            adjusted_df, F.bool_or(_count_read_errors(daily_df) > 0).alias("unreadable")
        )
    ).select(
        F.col("file_name").alias(f"{role}_file"),
        F.struct("dated_rows", "undated_rows", reason.alias("fault")).alias(role),
    )


def _failure_reason(role: str) -> Column:
    return F.when(F.col(role).isNull(), f"{role}_missing").otherwise(
        F.col(role)["fault"]
    )


def _status_from_reason(reason: Column) -> Column:
    return F.when(reason.isNull(), "ok").otherwise("failed")


def _sum_across_files(count_field: str) -> Column:
    return sum(
        F.coalesce(F.col(role)[count_field], F.lit(0)) for role in ("hist", "trend")
    ).alias(count_field)


def validate_tickers(
    manifest: DataFrame, price_days: DataFrame, trend_days: DataFrame
) -> DataFrame:
    """Return each ticker's status ('ok' or 'failed'), first failure reason and line counts across its two files.

    A ticker fails if either file is missing, is unreadable, has no valid dates or has duplicate dates. Invalid
    values and individual undated lines are handled by cleaning and don't fail validation.
    """
    ticker_files = manifest.join(
        _validate_files(price_days, "hist"), "hist_file", "left"
    ).join(_validate_files(trend_days, "trend"), "trend_file", "left")
    reason = F.coalesce(_failure_reason("hist"), _failure_reason("trend"))
    return ticker_files.select(
        "ticker",
        _status_from_reason(reason).alias("status"),
        reason.alias("reason"),
        _sum_across_files("dated_rows"),
        _sum_across_files("undated_rows"),
    )


def mark_truncated_as_failed(
    status: DataFrame,
    incoming_df: DataFrame,
    published_df: DataFrame,
    max_lost_percent: float,
) -> DataFrame:
    """Fail tickers as 'truncated' if ``incoming_df`` lacks more than ``max_lost_percent`` of their published dates.

    A newer upload replaces the whole file, so a partial download would otherwise pass validation and erase history.
    Both inputs are keyed by ``(ticker, date)``. Failed tickers keep their reason, and new tickers can't fail this check.
    """
    keys = ["ticker", "date"]
    combined_df = published_df.select(*keys, F.lit(False).alias("offered")).union(
        incoming_df.select(*keys, F.lit(True))
    )
    date_flags = combined_df.groupBy(*keys).agg(
        F.bool_or("offered").alias("kept"), F.bool_and("offered").alias("is_new")
    )
    is_truncated = 100 * F.count_if(~F.col("kept")) > max_lost_percent * F.count_if(
        ~F.col("is_new")
    )
    flagged_df = status.join(
        date_flags.groupBy("ticker").agg(is_truncated.alias("truncated")),
        "ticker",
        "left",
    )
    reason = F.coalesce("reason", F.when(F.col("truncated"), "truncated"))
    return flagged_df.withColumns(
        {"status": _status_from_reason(reason), "reason": reason}
    ).drop("truncated")


def exclude_failed_tickers(df: DataFrame, status: DataFrame) -> DataFrame:
    """Drop rows for tickers with status 'failed'. Tickers with no recorded status are kept."""
    return df.join(status.filter(F.col("status") == "failed"), "ticker", "left_anti")


def filter_valid_tickers(df: DataFrame, status: DataFrame) -> DataFrame:
    """Keep only rows for tickers with status 'ok'."""
    return df.join(status.filter(F.col("status") == "ok"), "ticker", "left_semi")
