"""Batch jobs that run over the tables in a data folder.

Each job writes its layers and tables to a new scratch folder and returns the result read back from there.
To persist the output, call the underlying job with your own paths, as the CLI does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import series
from quotelake.operators.uploads import (
    filter_latest_upload,
    aggregate_price_days,
    aggregate_trend_days,
    parse_trend_lines,
)
from quotelake.plans import exports, gold, ingest, silver, updates
from quotelake.plans.identify import identify_files
from quotelake.plans.lake import Lake
from quotelake.plans.retention import expire_uploads
from quotelake.plans.run import MarketRun, RunInputs
from quotelake.plans.validation import validate_tickers
from quotelake.runtime import create_scratch_folder, write_and_read_back
from quotelake.sources.bronze import BronzeTables, UploadArchive
from quotelake.sources.raw import RawLayer
from quotelake.sources.tables import (
    read_aligned,
    read_landing_table,
    read_prices,
    read_table,
    read_trends,
    with_date_column,
)
from quotelake.sources.warehouse import Warehouse


def _publish(spark: SparkSession, inputs: RunInputs) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    MarketRun(Lake.scratch(spark), warehouse, run_no=1).execute(inputs)
    return warehouse


def _load_manifest_files_to_raw(
    spark: SparkSession, data_dir: str, manifest: DataFrame, name_column: str
) -> RawLayer:
    raw = RawLayer(spark, create_scratch_folder(spark, "raw"))
    files = read_landing_table(spark, data_dir)
    raw.upload(
        files.join(manifest, files["file_path"] == manifest[name_column], "left_semi")
    )
    return raw


def ingest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the landing folder's CSV files and join each to the tickers that reference it."""
    raw = RawLayer(spark, create_scratch_folder(spark, "raw"))
    uploaded_files = ingest.ingest(read_landing_table(spark, data_dir), raw)
    return ingest.join_uploads_to_tickers(
        uploaded_files, read_table(spark, data_dir, "ticker_manifest")
    )


def identify_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed file as prices or search interest, and match price files to their known predecessors."""
    raw = RawLayer(spark, create_scratch_folder(spark, "raw"))
    file_names = raw.upload(read_landing_table(spark, data_dir)).select("file_name")
    return identify_files(
        raw,
        file_names,
        filter_latest_upload(read_table(spark, data_dir, "bronze_prices")),
    )


def expire_raw_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all uploads, expire those superseded over 90 days ago, and return kept and removed counts per file."""
    archive = UploadArchive(spark, create_scratch_folder(spark, "uploads"))
    archive.add(BronzeTables.of_folder(spark, data_dir))
    return expire_uploads(spark, archive.path, keep_days=90).report


def scan_price_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manifest's price files as seven string fields per line."""
    manifest = read_table(spark, data_dir, "ticker_manifest")
    return _load_manifest_files_to_raw(
        spark, data_dir, manifest, "hist_file"
    ).price_lines(manifest)


def scan_trend_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manifest's trend files into a date and an integer per line. Malformed fields become null."""
    manifest = read_table(spark, data_dir, "ticker_manifest")
    lines = _load_manifest_files_to_raw(
        spark, data_dir, manifest, "trend_file"
    ).trend_lines(manifest)
    return parse_trend_lines(lines).select("file_name", "date", "g_trend")


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ticker's current price file into silver, dropping or forward-filling missing prices."""
    lake = Lake.scratch(spark)
    lines = filter_latest_upload(read_table(spark, data_dir, "bronze_prices"))
    manifest = read_table(spark, data_dir, "ticker_manifest")
    silver.write_prices(
        manifest, lines, lake.silver_prices, f"{lake.runs_root}/left_out_prices"
    )
    return lake.silver_prices.read()


def silver_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ticker's current trend file into silver."""
    lake = Lake.scratch(spark)
    lines = filter_latest_upload(read_table(spark, data_dir, "bronze_trends"))
    manifest = read_table(spark, data_dir, "ticker_manifest")
    silver.write_trends(
        manifest, lines, lake.silver_trends, f"{lake.runs_root}/left_out_trends"
    )
    return lake.silver_trends.read()


def isolate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ticker and return its status and any failure reason."""
    inputs = RunInputs.from_tables(spark, data_dir)
    status = validate_tickers(
        inputs.manifest,
        aggregate_price_days(inputs.price_lines),
        aggregate_trend_days(inputs.trend_lines),
    )
    return write_and_read_back(
        status, f"{create_scratch_folder(spark, 'validation')}/status"
    )


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align prices and search interest by date without filling gaps, and report the source of each date."""
    return series.align_with_row_counts(
        read_prices(spark, data_dir), read_trends(spark, data_dir)
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 aligned rows for each ticker."""
    return exports.preview(read_aligned(spark, data_dir))


def export_sorted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all aligned rows, sorted and numbered by ticker and date."""
    return exports.export_sorted(
        read_aligned(spark, data_dir),
        f"{create_scratch_folder(spark, 'export')}/history",
    )


def gold_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the stored series: align them, fill short gaps, average prices and smooth search interest."""
    target = Lake.scratch(spark).gold
    gold.write_gold(read_prices(spark, data_dir), read_trends(spark, data_dir), target)
    return target.read()


def market_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the bronze tables and return the published rows."""
    return _publish(spark, RunInputs.from_tables(spark, data_dir)).read()


def landing_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landing folder's CSV files and return the published rows."""
    raw = RawLayer(spark, create_scratch_folder(spark, "raw"))
    ingest.ingest(read_landing_table(spark, data_dir), raw)
    return _publish(
        spark, RunInputs.read(read_table(spark, data_dir, "ticker_manifest"), raw)
    ).read()


def upsert_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the price feed into the stored prices and return all rows with their origin."""
    lake = Lake.scratch(spark)
    lake.silver_prices.create(
        series.deduplicate_by_date(read_prices(spark, data_dir), ["price"])
    )
    feed = with_date_column(read_table(spark, data_dir, "price_updates"))
    updates.upsert_prices(lake.silver_prices, feed, f"{lake.runs_root}/rejected_prices")
    return updates.read_with_origin(lake.silver_prices)


def incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both update feeds to the stored series and return gold, recomputing only the affected tickers."""
    lake = Lake.scratch(spark)
    updates.load_stored(
        lake, read_prices(spark, data_dir), read_trends(spark, data_dir)
    )
    feeds = [
        with_date_column(read_table(spark, data_dir, name))
        for name in ("price_updates", "trend_updates")
    ]
    updates.update_gold(lake, *feeds)
    return lake.gold.read()
