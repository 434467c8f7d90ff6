"""Data quality checks on the raw layer: invalid lines, manifest mismatches and inconsistent OHLC bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numeric import safe_divide
from quotelake.functions.parsing import MISSING_PRICE, parse_date, parse_number
from quotelake.operators.windows import date_window
from quotelake.plans.ingest import get_file_references
from quotelake.runtime import default_settings, materialize, store_report

REJECTION_REASONS = ("bad_date", "repeated_date", "missing_price", "bad_price")
_UPLOAD_DATE_KEYS = ["file_name", "upload_id", "date_text"]
_DECIMAL_COMMA_PATTERN = r"^[+-]?(?:[0-9]{1,3}(?:\.[0-9]{3})++|[0-9]++),[0-9]++\z"
_THOUSANDS_SEPARATOR_PATTERN = r"^[+-]?[1-9][0-9]{0,2},[0-9]{3}\z"


def _find_duplicate_dates(lines: DataFrame) -> DataFrame:
    """Return the first line number of each duplicate date in an upload. Each date has only one valid string form.

    Nearly all keys are unique, so compact hashes are counted first and strings are grouped only for duplicate hashes.
    """
    hashed_df = lines.withColumn("day", F.xxhash64(*_UPLOAD_DATE_KEYS))
    duplicate_hashes = materialize(
        hashed_df.groupBy("day").count().filter(F.col("count") > 1).drop("count"),
        "suspects",
    )
    candidates = hashed_df.join(duplicate_hashes, "day", "left_semi")
    date_counts = candidates.groupBy(*_UPLOAD_DATE_KEYS).agg(
        F.min("line_no").alias("first_line"), F.count("*").alias("lines")
    )
    return date_counts.filter(
        (F.col("lines") > 1) & F.col("date_text").isNotNull()
    ).drop("lines")


def validate_price_lines(lines: DataFrame) -> DataFrame:
    """Return each price line with its first rejection ``reason``, or null if it is valid."""
    # Materialize so Spark knows the size. Duplicates are usually few enough to broadcast, so wide rows aren't shuffled.
    duplicate_dates = materialize(_find_duplicate_dates(lines), "repeats")
    reason = (
        F.when(parse_date(F.col("date_text")).isNull(), "bad_date")
        .when(F.col("line_no") > F.col("first_line"), "repeated_date")
        .when(F.col("price") == MISSING_PRICE, "missing_price")
        .when(F.col("price").isNull(), "bad_price")
    )
    joined_df = lines.join(duplicate_dates, _UPLOAD_DATE_KEYS, "left").withColumn(
        "price", parse_number(F.col("price_text"), "float")
    )
    return joined_df.select(*lines.columns, reason.alias("reason"))


def quarantine(lines: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Sort all lines into ``rejected=true`` and ``rejected=false`` below ``path``, in one pass.

    Returns the rejected lines as stored and their number per reason, which is also stored in ``_counts``.
    """
    validated_df = validate_price_lines(lines).withColumn(
        "rejected", F.col("reason").isNotNull()
    )
    # Allow more concurrent writers than output partitions; otherwise each task sorts all its wide rows by partition.
    with default_settings(
        lines.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        validated_df.write.partitionBy("rejected").parquet(path)
    rejected_df = (
        lines.sparkSession.read.schema(validated_df.schema)
        .parquet(path)
        .filter("rejected")
        .drop("rejected")
    )
    counts = dict.fromkeys(REJECTION_REASONS, 0) | dict(
        rejected_df.groupBy("reason").count().collect()
    )
    store_report(lines.sparkSession, counts, f"{path}/_counts")
    return rejected_df, counts


def audit_manifest(
    manifest: DataFrame, price_lines: DataFrame, trend_lines: DataFrame
) -> DataFrame:
    """Classify each referenced or uploaded file as 'missing', 'orphan', 'shared' or 'ok' for its role."""

    def summarize_uploads(lines: DataFrame, role: str) -> DataFrame:
        upload_stats = lines.groupBy("file_name", "upload_id").agg(
            F.count("*").alias("lines"), F.max("uploaded_at").alias("uploaded_at")
        )
        return upload_stats.withColumn("role", F.lit(role))

    uploaded_files = (
        summarize_uploads(price_lines, "hist")
        .unionByName(summarize_uploads(trend_lines, "trend"))
        .groupBy("role", "file_name")
        .agg(
            F.count("*").alias("uploads"),
            F.max_by("lines", "upload_id").alias("current_rows"),
            F.max("uploaded_at").alias("last_uploaded_at"),
        )
    )
    referenced_files = (
        get_file_references(manifest)
        .groupBy("role", "file_name")
        .agg(F.count("*").alias("tickers"))
    )
    state = (
        F.when(F.col("uploads") == 0, "missing")
        .when(F.col("tickers") == 0, "orphan")
        .when(F.col("tickers") > 1, "shared")
        .otherwise("ok")
    )
    all_files = referenced_files.join(
        uploaded_files, ["role", "file_name"], "full"
    ).fillna(0, ["tickers", "uploads", "current_rows"])
    return all_files.withColumn("state", state)


def audit_bars(bars: DataFrame, change_tolerance: float = 0.25) -> DataFrame:
    """Return one row per daily bar and violated rule. Comparisons with null fields don't count as violations."""
    file_window = date_window(["file_name"])
    previous_close = F.lag("close_price").over(file_window)
    is_comparable = (F.datediff("date", F.lag("date").over(file_window)) == 1) & (
        previous_close > 0
    )
    actual_change = F.when(
        is_comparable, 100 * (safe_divide(F.col("close_price"), previous_close) - 1)
    )
    low = F.col("low_price")
    high = F.col("high_price")
    violation_conditions = {
        "high_below_low": high < low,
        "open_out_of_range": ~F.col("open_price").between(low, high),
        "close_out_of_range": ~F.col("close_price").between(low, high),
        "change_mismatch": F.abs(F.col("actual_change") - F.col("change_pct"))
        > change_tolerance,
    }
    violated_rules = F.explode(
        F.array(
            *[
                F.when(condition, rule)
                for rule, condition in violation_conditions.items()
            ]
        )
    )
    checked_df = bars.withColumn("actual_change", actual_change).select(
        "file_name", "date", violated_rules.alias("rule")
    )
    return checked_df.filter(F.col("rule").isNotNull())


def detect_decimal_commas(lines: DataFrame) -> DataFrame:
    """Return lines whose price appears to use a decimal comma, with the parsed and likely intended values.

    Cleaning strips all commas, so ``1.234,5`` parses as 1.2345 and ``12,5`` as 125, and no other check
    catches it. Values such as ``1,234`` have a valid thousands separator and are not reported.
    """
    price_text = F.trim("price_text")
    flagged_df = lines.filter(
        price_text.rlike(_DECIMAL_COMMA_PATTERN)
        & ~price_text.rlike(_THOUSANDS_SEPARATOR_PATTERN)
    )
    return flagged_df.select(
        "file_name",
        "upload_id",
        "line_no",
        parse_date(F.col("date_text")).alias("date"),
        "price_text",
        parse_number(price_text).alias("read_as"),
        parse_number(F.translate(price_text, ",.", ".")).alias("meant_as"),
    )
