"""Readers for the input tables, each stored at ``<data_dir>/<name>.parquet`` as one or more files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas
from quotelake.operators import series

SCHEMAS = {
    "ticker_manifest": schemas.MANIFEST,
    "landing_files": schemas.LANDING_FILES,
    "bronze_prices": schemas.BRONZE_PRICES,
    "bronze_trends": schemas.BRONZE_TRENDS,
    "stored_prices": schemas.STORED_PRICES,
    "stored_trends": schemas.STORED_TRENDS,
    "price_updates": schemas.PRICE_UPDATES,
    "trend_updates": schemas.TREND_UPDATES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing files table, repartitioned because upload time depends on file count rather than size."""
    files_df = read_table(spark, data_dir, "landing_files").select("file_path", "body")
    return files_df.repartition(spark.sparkContext.defaultParallelism, "file_path")


def with_date_column(rows: DataFrame) -> DataFrame:
    """Rename the date column of a stored table or feed to ``date``, as the series operators expect."""
    return rows.withColumnsRenamed({"quote_date": "date", "week_date": "date"})


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored prices as ``(ticker, date, price)``, without deduplication or validation."""
    return with_date_column(read_table(spark, data_dir, "stored_prices"))


def read_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored search interest as ``(ticker, date, g_trend)``, without deduplication or validation."""
    return with_date_column(read_table(spark, data_dir, "stored_trends"))


def read_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored prices and search interest aligned by date, without filling missing values."""
    return series.align(read_prices(spark, data_dir), read_trends(spark, data_dir))


def read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored prices as one finite, positive closing price per ticker and date."""
    return series.closes(read_prices(spark, data_dir))


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read closing prices with their daily returns, omitting rows that have no return."""
    return series.returns(read_closes(spark, data_dir))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored search interest as one reading per ticker and date."""
    return series.readings(read_trends(spark, data_dir))


def read_closes_and_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read closing prices and search interest readings aligned by date."""
    return series.align_closes_and_readings(
        read_prices(spark, data_dir), read_trends(spark, data_dir)
    )
