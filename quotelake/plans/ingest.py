"""Ingest CSV files from a landing folder into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.sources.raw import RawLayer, is_uploadable


def ingest(files: DataFrame, raw: RawLayer) -> DataFrame:
    """Upload the CSV files in ``files`` and return their names, sizes, data line counts and errors.

    Other files and subfolders are skipped. The landing folder is not modified.
    """
    return raw.upload(files.filter(is_uploadable(F.col("file_path"))))


def get_file_references(manifest: DataFrame) -> DataFrame:
    """Return ``(ticker, role, file_name)`` for each file reference in the manifest, with role 'hist' or 'trend'."""
    ticker_files = manifest.select(
        "ticker", F.col("hist_file").alias("hist"), F.col("trend_file").alias("trend")
    )
    return ticker_files.unpivot(
        "ticker", ["hist", "trend"], "role", "file_name"
    ).filter(F.col("file_name").isNotNull())


def join_uploads_to_tickers(
    uploaded_files: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return one row per uploaded file and referencing ticker. Files not in the manifest get the role 'unlisted'."""
    return uploaded_files.join(
        get_file_references(manifest), "file_name", "left"
    ).select(
        "file_name",
        F.coalesce("role", F.lit("unlisted")).alias("role"),
        "ticker",
        "size_bytes",
        "data_lines",
    )
