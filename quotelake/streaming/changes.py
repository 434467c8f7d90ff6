"""A merge-on-read table for streaming upserts.

Parquet can't update rows in place, and rewriting a month for every batch would cause heavy write amplification.
Instead, each batch appends only its changed rows to a layer, and reads select the latest version of each key. Once a
(month, bucket) partition has accumulated enough batches, the next batch compacts it into one file and the replaced
files expire.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.sources.layers import Layer
from quotelake.sources.nearby import read_context_rows
from quotelake.sources.versions import Part


@dataclass(frozen=True)
class ChangeTable:
    """A table at ``path`` with primary key ``keys``. Batch writes are idempotent.

    Rows are bucketed by the ``key`` column and partitioned by ``time``; both must be immutable for a given primary
    key. ``hidden`` columns are internal to the stream.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    generation_length: int = 32
    key: str = "ticker"
    time: str = "date"
    hidden: Sequence[str] = ()

    @property
    def layer(self) -> Layer:
        """The layer storing each row version with its ``batch`` ID and a ``present`` flag (false for tombstones)."""
        storage_schema = schemas.schema(
            self.schema, present=schemas.BOOLEAN, batch=schemas.BIGINT
        )
        return Layer(
            self.spark,
            self.path,
            storage_schema,
            self.key,
            self.time,
            repeats=self.key not in self.keys,
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self.layer.current().tags.get("batch", -1) >= batch_id

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._rows(self.layer.scan(self.layer.current().parts)).drop(
            *self.hidden
        )

    def read_within(
        self, within: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Read the rows that match a row of ``within`` and satisfy ``predicate``, using partition pruning.

        Both filters run before deduplication, so they must only use columns that are immutable for a given key.
        """
        parts = self.layer.parts_for(within, self.layer.current())
        versions_df = self.layer.scan(parts).filter(
            self.layer.page_filter(within, parts)
        )
        if predicate is not None:
            versions_df = versions_df.filter(predicate)
        return self._rows(versions_df.join(within, within.columns, "left_semi"))

    def read_around(
        self, batch_id: int, reach: int, also: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest batch's rows, flagged ``changed``, plus ``reach`` context rows around them and ``also``."""
        changes_df = self.changed_by(batch_id).select(self.key, self.time)
        partitions = None
        if also is None:
            partitions = {part.cell for part in self._last_written()}
        else:
            changes_df = changes_df.unionByName(also)
        versions_df = self.layer.clustered(
            read_context_rows([self.layer], changes_df, reach, partitions)
        )
        return self._rows(versions_df, (F.col("batch") == batch_id).alias("changed"))

    def versions_in(self, first_month: int, last_month: int) -> DataFrame:
        """Read all row versions in a month range, including superseded ones, so any filter can be pushed down."""
        return self.layer.scan(
            [
                part
                for part in self.layer.current().parts
                if first_month <= part.month <= last_month
            ]
        )

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the latest batch."""
        changed_df = self.layer.scan(self._last_written()).filter(
            F.col("present") & (F.col("batch") == batch_id)
        )
        return changed_df.select(*self.schema.names)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch's rows by primary key."""
        if self.has(batch_id):
            # A replayed batch must still be evaluated, or the stream's state store would not advance.
            df.write.format("noop").mode("overwrite").save()
        else:
            self._store(batch_id, df.withColumn("present", F.lit(True)))

    def replace(self, batch_id: int, df: DataFrame, within: DataFrame) -> None:
        """Replace all rows that match ``within`` with ``df``, writing only the diff."""
        if self.has(batch_id):
            return
        diff_df = df.select(*self.schema.names, F.lit(1).alias("balance"))
        if batch_id > 0:
            combined_df = diff_df.unionByName(
                self.read_within(within).withColumn("balance", F.lit(-1))
            )
            diff_df = (
                self._gathered(combined_df)
                .groupBy(*self.schema.names)
                .agg(F.sum("balance").alias("balance"))
            )
        self._store(
            batch_id,
            diff_df.filter(F.col("balance") != 0).withColumn(
                "present", F.col("balance") > 0
            ),
        )

    def _store(self, batch_id: int, df: DataFrame) -> None:
        layer = self.layer.sized_for(0)
        new_df = df.select(
            *self.schema.names, "present", F.lit(batch_id).cast("bigint").alias("batch")
        )
        base = layer.base_for(new_df)
        batch_counts = Counter(part.cell for part in base.parts)
        to_compact = [
            part
            for part in base.parts
            if batch_counts[part.cell] >= self.generation_length
        ]
        draft = layer.draft(
            base,
            to_compact,
            lambda old_df: (
                new_df.unionByName(self._newest(old_df)) if to_compact else new_df
            ),
        )
        layer.commit(draft, batch=batch_id)

    def _last_written(self) -> list[Part]:
        parts = self.layer.current().parts
        return [part for part in parts if part.write == parts[-1].write]

    def _rows(self, versions_df: DataFrame, *extra_columns: Column) -> DataFrame:
        return (self._newest(versions_df) if self.has(1) else versions_df).select(
            *self.schema.names, *extra_columns
        )

    def _gathered(self, versions_df: DataFrame) -> DataFrame:
        """Repartition to suit the data size before grouping, since map-side aggregation would merge few versions."""
        return versions_df if self.layer.repeats else self.layer.clustered(versions_df)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest version of each key, excluding deleted rows.

        An update is stored as a tombstone plus a new version; within a batch, the new version takes precedence.
        """
        recency = 2 * F.col("batch") + F.col("present").cast("int")
        agg_exprs = [
            F.max_by(name, recency).alias(name)
            for name in versions_df.columns
            if name not in self.keys
        ]
        return (
            self._gathered(versions_df)
            .groupBy(*self.keys)
            .agg(*agg_exprs)
            .filter("present")
        )
