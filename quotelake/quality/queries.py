"""Entry points that run the data quality audits on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.history.bars import build_daily_bars
from quotelake.operators.uploads import filter_latest_upload
from quotelake.plans.run import RunInputs
from quotelake.quality import cleaning, copies, files
from quotelake.runtime import create_scratch_folder
from quotelake.sources.tables import read_aligned, read_closes, read_prices, read_table


def quarantine_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid price lines and return them with their rejection reason and raw text."""
    path = f"{create_scratch_folder(spark, 'quarantine')}/price_lines"
    rejected_df, _ = files.quarantine(
        read_table(spark, data_dir, "bronze_prices"), path
    )
    return rejected_df.select(
        "upload_id", "line_no", "file_name", "date_text", "price_text", "reason"
    )


def audit_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check uploads against the manifest for missing, orphaned and shared files."""
    table_names = ("ticker_manifest", "bronze_prices", "bronze_trends")
    return files.audit_manifest(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def audit_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily bars with inconsistent fields."""
    return files.audit_bars(
        build_daily_bars(read_table(spark, data_dir, "bronze_prices"))
    )


def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source quote and its age for each forward-filled price."""
    lines = filter_latest_upload(read_table(spark, data_dir, "bronze_prices"))
    return cleaning.fill_provenance(
        read_table(spark, data_dir, "ticker_manifest"), lines
    )


def drop_vs_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of each ticker's drop flag on its published series."""
    return cleaning.compare_drop_vs_fill(RunInputs.from_tables(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's uploaded price lines by cleaning outcome."""
    manifest = read_table(spark, data_dir, "ticker_manifest")
    return cleaning.reconcile_row_counts(
        manifest, read_table(spark, data_dir, "bronze_prices")
    )


def copied_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a ticker's prices exactly match another ticker's."""
    return copies.find_duplicate_months(read_closes(spark, data_dir))


def copied_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers that are connected by duplicate months."""
    return copies.group_duplicate_series(read_closes(spark, data_dir))


def decimal_comma_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices in the latest uploads that are silently misparsed because of a decimal comma."""
    return files.detect_decimal_commas(
        filter_latest_upload(read_table(spark, data_dir, "bronze_prices"))
    )


def lookahead_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the look-ahead bias in each ticker's smoothed search interest."""
    return cleaning.lookahead_bias(read_aligned(spark, data_dir))
