"""Upload history jobs that run over the tables in a data folder."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.history import bars, prices, trends
from quotelake.runtime import materialize
from quotelake.sources.tables import read_table

AUDIT_MOMENT = datetime(2024, 12, 20, tzinfo=UTC)


def upload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates added, removed and changed by each price file upload."""
    return prices.upload_diff(read_table(spark, data_dir, "bronze_prices"))


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revision history of daily prices across all uploads and materialize it as a table."""
    return materialize(
        prices.build_revision_history(read_table(spark, data_dir, "bronze_prices")),
        "revisions",
    )


def prices_as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices as of the audit timestamp with current prices."""
    return prices.get_prices_as_of(
        read_table(spark, data_dir, "bronze_prices"), AUDIT_MOMENT
    )


def stitch_trend_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each trend file's uploads into one series, rescaled to the latest upload."""
    return trends.stitch_uploads(read_table(spark, data_dir, "bronze_trends"))


def parse_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest price files into typed daily bars and materialize them as a table."""
    return materialize(
        bars.build_daily_bars(read_table(spark, data_dir, "bronze_prices")), "bars"
    )


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest price files into weekly, monthly and yearly candles."""
    return bars.aggregate_candles(
        bars.build_daily_bars(read_table(spark, data_dir, "bronze_prices"))
    )
