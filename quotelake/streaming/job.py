"""Feed reader and base class for starting, stopping and restarting streaming jobs.

No job uses a watermark, because corrections must be applied however late they arrive. Instead, each
job limits its state by aggregating its feed, with partial aggregation before the shuffle, and writes
only the keys that a batch changes to the stored tables.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotelake.runtime import default_settings, scratch_scope, get_shuffle_partitions
from quotelake.sources.tables import SCHEMAS, with_date_column
from quotelake.streaming.changes import ChangeTable

# State is never evicted, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, path: str, table: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the schema of the given input table."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxBytesPerTrigger=max_batch_bytes,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )
    return with_date_column(reader.parquet(path))


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``folder``.

    A job restarted on the same folder resumes from the checkpoint. Spark replays any interrupted
    batch, and the tables skip batches they have already committed.
    """

    spark: SparkSession
    folder: str
    generation_length: int = field(default=32, kw_only=True)

    @property
    @abstractmethod
    def result(self) -> ChangeTable:
        """The job's output table."""

    @abstractmethod
    def reduce(self, *feeds: DataFrame) -> DataFrame:
        """Build the streaming aggregation whose updated rows form each micro-batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), or process available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch_df, batch_id)

        writer = (
            self.reduce(*feeds)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(process_batch)
        )
        # A query copies the session config at startup, so the defaults are only needed during this call.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        with default_settings(self.spark, _STATE_STORE_DEFAULTS | shuffle_conf):
            return writer.start()

    def catch_up(self, *feeds: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until it is committed."""
        self.start(*feeds).awaitTermination()

    def table(
        self, name: str, schema: StructType, keys: Sequence[str], **options
    ) -> ChangeTable:
        """Return one of the job's tables, partitioned by ticker and date unless overridden in ``options``."""
        return ChangeTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            keys,
            self.generation_length,
            **options,
        )
