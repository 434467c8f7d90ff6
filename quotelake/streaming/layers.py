"""Streaming jobs that maintain the silver, gold and current price tables using the same rules as the batch jobs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators.joins import prepare_for_join
from quotelake.operators.series import union_series
from quotelake.operators.uploads import join_days_to_tickers, parse_price_lines
from quotelake.plans import gold, silver
from quotelake.plans.updates import is_valid_update
from quotelake.runtime import cached, materialize
from quotelake.streaming.changes import ChangeTable
from quotelake.streaming.job import StreamJob

_MERGE_KEYS = ["ticker", "date"]


def _newest(column: str) -> Column:
    """Build an aggregate that returns the latest non-null value of ``column`` by ``update_id``."""
    return F.max_by(
        column, F.when(F.col(column).isNotNull(), F.col("update_id"))
    ).alias(column)


def _union_valid_messages(prices_df: DataFrame, trends_df: DataFrame) -> DataFrame:
    return union_series(
        prices_df.filter(is_valid_update("price")),
        trends_df.filter(is_valid_update("g_trend")),
    )


def _deduplicate_messages(feed_df: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id``, first within each Arrow batch since a stream would shuffle every duplicate."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["update_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return feed_df.mapInArrow(deduplicate_batches, feed_df.schema).dropDuplicates(
        ["update_id"]
    )


@dataclass(frozen=True)
class SilverPrices(StreamJob):
    """Maintains silver prices from a feed of uploaded lines. A newer upload replaces its file's earlier rows.

    The state holds one row per file and date, regardless of how often the file is uploaded.
    """

    manifest: DataFrame

    @property
    def days(self) -> ChangeTable:
        """The latest upload ID and price per file and date. ``lines`` is 2 if the upload repeats the date, else 1."""
        key_schema = schemas.schema(file_name=schemas.STRING, date=schemas.DATE)
        table_schema = schemas.schema(
            key_schema, upload_id=schemas.BIGINT, price=schemas.FLOAT, lines=schemas.INT
        )
        return self.table("file_days", table_schema, key_schema.names, key="file_name")

    @property
    def result(self) -> ChangeTable:
        return self.table("silver_prices", schemas.SILVER_PRICES, _MERGE_KEYS)

    def reduce(self, lines_df: DataFrame) -> DataFrame:
        # A date is duplicated within an upload if and only if its first and last line numbers differ.
        daily_df = (
            parse_price_lines(lines_df)
            .groupBy("file_name", "date")
            .agg(
                F.max(F.struct("upload_id", "line_no", "price")).alias("last"),
                F.max(
                    F.struct("upload_id", F.bitwise_not("line_no").alias("inverted"))
                ).alias("first"),
            )
        )
        capped_line_count = F.when(
            F.col("last.line_no") == F.bitwise_not("first.inverted"), 1
        ).otherwise(2)
        return daily_df.select(
            "file_name",
            "date",
            "last.upload_id",
            "last.price",
            capped_line_count.alias("lines"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that its size is known and can determine the task count.
        self.days.upsert(batch_id, materialize(batch_df, "days"))
        files_df = self.days.changed_by(batch_id).select("file_name").distinct()
        daily_df = self.days.layer.clustered(self.days.read_within(files_df))
        latest_upload_id = F.max("upload_id").over(Window.partitionBy("file_name"))
        latest_df = daily_df.withColumn("newest", latest_upload_id).filter(
            F.col("upload_id") == F.col("newest")
        )
        tickers_df = self.manifest.join(
            prepare_for_join(files_df),
            F.col("hist_file") == F.col("file_name"),
            "left_semi",
        )
        silver_df = silver.clean_prices(
            self.result.layer.clustered(
                join_days_to_tickers(tickers_df, "hist_file", latest_df)
            )
        )
        self.result.replace(batch_id, silver_df, within=tickers_df.select("ticker"))


class CurrentPrices(StreamJob):
    """Maintains the latest price and version count per ticker and date, routing invalid messages to ``rejected``."""

    @property
    def result(self) -> ChangeTable:
        message_schema = schemas.schema(
            schemas.SILVER_PRICES, update_id=schemas.BIGINT, sent_at=schemas.TIMESTAMP
        )
        return self.table(
            "prices",
            schemas.schema(message_schema, versions=schemas.BIGINT),
            _MERGE_KEYS,
        )

    @property
    def rejected(self) -> ChangeTable:
        """The deduplicated dead-letter table of messages with no date or no valid price."""
        return self.table(
            "rejected",
            schemas.PRICE_MESSAGES,
            ["update_id"],
            key="update_id",
            time="sent_at",
        )

    def reduce(self, prices_df: DataFrame) -> DataFrame:
        # Give each rejected message its own group so that it reaches the sink without affecting a valid price.
        rejected_id = F.when(~is_valid_update("price"), F.col("update_id")).alias(
            "rejected_id"
        )
        grouped = _deduplicate_messages(prices_df).groupBy(*_MERGE_KEYS, rejected_id)
        return grouped.agg(
            F.max_by("price", "update_id").alias("price"),
            F.max("update_id").alias("update_id"),
            F.max_by("sent_at", "update_id").alias("sent_at"),
            F.count("*").alias("versions"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.result.upsert(batch_id, batch_df.filter(F.col("rejected_id").isNull()))
            self.rejected.upsert(
                batch_id, batch_df.filter(F.col("rejected_id").isNotNull())
            )


class GoldSeries(StreamJob):
    """Maintains the gold table from live price and trend feeds.

    A message also affects the filled values and moving averages of rows before and after its date.
    Those rows are recomputed by reading only the surrounding months.
    """

    @property
    def aligned(self) -> ChangeTable:
        """The latest price and trend reading per ticker and date, before nulls are filled."""
        return self.table("aligned", schemas.ALIGNED, _MERGE_KEYS)

    @property
    def result(self) -> ChangeTable:
        return self.table("gold", schemas.GOLD, _MERGE_KEYS)

    def reduce(self, prices_df: DataFrame, trends_df: DataFrame) -> DataFrame:
        return (
            _union_valid_messages(prices_df, trends_df)
            .groupBy(*_MERGE_KEYS)
            .agg(_newest("price"), _newest("g_trend"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.aligned.upsert(batch_id, batch_df)
        if not self.result.has(batch_id):
            context_df = self.aligned.read_around(batch_id, gold.CONTEXT_ROWS)
            self.result.upsert(
                batch_id, gold.enrich_changed(context_df, F.col("changed"))
            )


class PricesWithInterest(StreamJob):
    """Forward as-of join of each daily price to the earliest weekly trend reading dated 0 to 6 days later.

    Spark's stream-stream join can't retract a match when a correction arrives. Instead, each reading is
    exploded to the seven days it covers, and one aggregation per day selects the price and the reading.
    """

    @property
    def result(self) -> ChangeTable:
        joined_schema = schemas.schema(
            schemas.SILVER_PRICES, week_date=schemas.DATE, g_trend=schemas.INT
        )
        return self.table("joined", joined_schema, _MERGE_KEYS)

    def reduce(self, prices_df: DataFrame, trends_df: DataFrame) -> DataFrame:
        days_back = F.explode(F.sequence(F.lit(0), F.lit(gold.WEEK_ROWS - 1)))
        exploded_df = trends_df.withColumn("days_back", days_back).withColumns(
            {"week_date": F.col("date"), "date": F.date_sub("date", "days_back")}
        )
        # Prefer the nearest week, breaking ties by the latest update_id.
        reading = F.struct(
            F.datediff("date", "week_date").alias("nearness"),
            "update_id",
            "week_date",
            "g_trend",
        )
        daily_df = (
            _union_valid_messages(prices_df, exploded_df)
            .groupBy(*_MERGE_KEYS)
            .agg(
                _newest("price"),
                F.max(F.when(F.col("g_trend").isNotNull(), reading)).alias("reading"),
            )
        )
        return daily_df.select(
            *_MERGE_KEYS, "price", "reading.week_date", "reading.g_trend"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.result.upsert(batch_id, batch_df.filter(F.col("price").isNotNull()))
