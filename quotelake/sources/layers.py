"""Parquet datasets that can be read and overwritten by ticker and by month.

A ticker has at most a few thousand rows, so partitioning by ticker would create millions of tiny files. Instead, rows
are partitioned as ``month=<yyyyMM>/bucket=<n>``, hash-bucketed by ticker and sorted within each file. A ticker lookup
scans one bucket, a correction rewrites one partition, and tickers never appear in paths. Every change is committed
atomically as a new version.
"""

from __future__ import annotations

import math
import re
import threading
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.functions.clock import utc_date
from quotelake.runtime import default_settings, create_empty_df
from quotelake.sources import filesystem, sizing
from quotelake.sources.versions import (
    BUCKET,
    MONTH,
    WRITE,
    Cell,
    Part,
    Version,
    VersionLog,
)

# A write rebuckets the layer once the target bucket count reaches this multiple of the current count.
REBUCKET_FACTOR = 4
# Maximum number of keys pushed down to a scan. With more keys, few Parquet pages could be skipped.
MAX_PUSHDOWN_KEYS = 200
# Parquet checks pages against each value of an IN list up to this size, but only the min and max of a longer one.
_KEYS_PER_IN_LIST = 10
# Smaller files rarely have more than one page, so page skipping does not help.
_PAGED_FILE_BYTES = 1 << 19
# A merge aggregates as well as sorts, so it switches to range partitioning at this estimated task count.
_SHARED_MERGE_TASKS = 3
_DATA_FILE_PATTERN = re.compile(rf"{MONTH}=(-?\d+)/{BUCKET}=(\d+)/[^._].*\.parquet")
_listing_lock = threading.Lock()


def to_keys_df(
    spark: SparkSession, keys: DataFrame | Sequence[str], key_col: str = "ticker"
) -> DataFrame:
    """Return tickers or other keys as a single-column DataFrame, given a sequence or a DataFrame."""
    if isinstance(keys, DataFrame):
        return keys.select(key_col)
    return spark.createDataFrame(pa.table({key_col: pa.array(keys, pa.string())}))


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Recursively read all Parquet files under ``folders``, without inferring partition columns."""
    if not folders:
        return create_empty_df(spark, schema)
    # By default, Spark launches one listing task per folder once there are more than 32.
    discovery = {"threshold": 128, "parallelism": spark.sparkContext.defaultParallelism}
    settings = {
        f"spark.sql.sources.parallelPartitionDiscovery.{name}": str(value)
        for name, value in discovery.items()
    }
    with _listing_lock, default_settings(spark, settings):
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )


@dataclass(frozen=True)
class Layer:
    """A versioned dataset at ``path``, bucketed by ``key`` and partitioned by the month of ``time``.

    Only one writer at a time is supported. ``schema`` is the read schema; rewrites preserve any other stored columns.
    Set ``repeats`` if a key can have any number of rows per day, which can make a partition too large for one task.
    A read stays valid until the second commit after it, or while its version is among the latest ``restorable``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str = "ticker"
    time: str = "date"
    repeats: bool = False
    restorable: int = 1
    expected_bytes: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Layer:
        """Open the existing layer at ``path`` with its full stored schema."""
        if (version := VersionLog(spark, path).current()) is None:
            raise FileNotFoundError(f"There is no layer at {path}.")
        return cls(
            spark,
            path,
            version.schema,
            version.key,
            version.time,
            restorable=version.restorable,
        )

    @property
    def log(self) -> VersionLog:
        """The layer's version log."""
        return VersionLog(self.spark, self.path)

    def current(self) -> Version:
        """Return the current version. If it is empty, its bucket count is estimated from ``expected_bytes``."""
        version = self.log.current() or Version(0, self.schema, self.key, self.time, 0)
        if version.parts:
            return version
        return replace(
            version,
            buckets=sizing.estimate_initial_bucket_count(
                self.spark, self.expected_bytes or 0
            ),
        )

    def sized_for(self, expected_bytes: int) -> Layer:
        """Return a copy with a size hint. Without one, the first write estimates the size from its input files."""
        return replace(self, expected_bytes=expected_bytes)

    def month(self) -> Column:
        """Return each row's month as ``yyyyMM`` (in UTC for timestamps), or 0 if its time is null."""
        day = (
            F.col(self.time)
            if self.schema[self.time].dataType == schemas.DATE
            else utc_date(F.col(self.time))
        )
        return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))

    def bucket(self, num_buckets: int) -> Column:
        """Return each row's bucket. This matches Spark's hash partitioning, so a write can reuse a shuffle by key."""
        return F.pmod(F.hash(self.key), F.lit(num_buckets))

    def cells_of(self, df: DataFrame, num_buckets: int) -> set[Cell]:
        """Return the distinct ``(month, bucket)`` partitions that the rows of ``df`` belong to."""
        return set(
            map(
                tuple,
                df.select(self.month(), self.bucket(num_buckets)).distinct().collect(),
            )
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Repartition by key for window functions. With one bucket per task, writing needs no further shuffle."""
        version = self.current()
        cores = self.spark.sparkContext.defaultParallelism
        return df.repartition(
            max(version.buckets, cores, self._tasks_for(df, version)), self.key
        )

    def scan(
        self, parts: Sequence[Part], schema: StructType | None = None
    ) -> DataFrame:
        """Read all rows of the given parts."""
        return read_folders(
            self.spark,
            [f"{self.path}/{part.folder}" for part in parts],
            schema or self.schema,
        )

    def read(self, keys: Sequence[str] | None = None) -> DataFrame:
        """Read the whole layer, or only the given keys using bucket pruning."""
        if keys is None:
            return self.scan(self._existing().parts)
        parts = self.parts_for(to_keys_df(self.spark, keys, self.key), self._existing())
        return self.scan(parts).filter(F.col(self.key).isin(list(keys)))

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the layer with ``lookup_df`` on all lookup columns, using partition pruning."""
        parts = self.parts_for(lookup_df, self._existing())
        return (
            self.scan(parts)
            .filter(self.page_filter(lookup_df, parts))
            .join(lookup_df, lookup_df.columns, "left_semi")
        )

    def read_share(self, shard: int, num_shards: int) -> DataFrame:
        """Read one disjoint shard of the keys. Shards share no files if ``num_shards`` divides the bucket count."""
        version = self._existing()
        step = math.gcd(version.buckets, num_shards)
        df = self.scan(
            [part for part in version.parts if part.bucket % step == shard % step]
        )
        return df if step == num_shards else df.filter(self.bucket(num_shards) == shard)

    def parts_for(self, lookup_df: DataFrame, version: Version) -> list[Part]:
        """Return the parts that may match ``lookup_df``, pruning by its key and time columns where present."""
        partition_cols = {}
        if self.key in lookup_df.columns and version.buckets > 1:
            partition_cols[BUCKET] = self.bucket(version.buckets)
        if self.time in lookup_df.columns:
            partition_cols[MONTH] = self.month()
        if not partition_cols or not version.parts:
            return list(version.parts)
        partitions = set(
            map(tuple, lookup_df.select(*partition_cols.values()).distinct().collect())
        )
        return [
            part
            for part in version.parts
            if tuple(getattr(part, name) for name in partition_cols) in partitions
        ]

    def page_filter(self, lookup_df: DataFrame, parts: Sequence[Part]) -> Column:
        """Build a pushdown predicate for a scan of ``parts`` that will be joined with ``lookup_df``.

        It keeps the keys of ``lookup_df`` and may keep others. Files are sorted by key, so with large files and few
        keys, Parquet can skip the pages of all other keys.
        """
        if self.key not in lookup_df.columns or all(
            part.size < part.files * _PAGED_FILE_BYTES for part in parts
        ):
            return F.lit(True)
        keys = [
            key
            for (key,) in lookup_df.select(self.key)
            .distinct()
            .limit(MAX_PUSHDOWN_KEYS + 1)
            .collect()
        ]
        if len(keys) > MAX_PUSHDOWN_KEYS:
            return F.lit(True)
        return reduce(
            or_,
            [
                F.col(self.key).isin(*batch)
                for batch in batched(keys, _KEYS_PER_IN_LIST)
            ],
            F.lit(False),
        )

    def create(self, df: DataFrame) -> None:
        """Create the layer from ``df``. Fails if it exists, but tolerates files left by an interrupted attempt."""
        if self.log.current() is not None:
            raise FileExistsError(f"A layer already exists at {self.path}.")
        self.append(df)

    def clear(self) -> None:
        """Truncate the layer and drop its earlier versions. The next write chooses a new bucket count."""
        base = self.current()
        self._refuse_other_files(base)
        self.log.commit(replace(base, schema=self.schema, parts=(), tags={}), keep=1)

    def append(self, df: DataFrame, shuffle: bool = True) -> None:
        """Append rows as new files. Without ``shuffle``, each task writes its own file to each partition."""
        base = self.base_for(df)
        bucketed_df = self._placed(df, base)
        self.commit(
            self._drafted(
                base, [], self._dealt(bucketed_df, base) if shuffle else bucketed_df
            )
        )

    def upsert(self, df: DataFrame, merge_aggs: Sequence[Column] = ()) -> None:
        """Upsert ``df`` and commit the result. See ``draft_upsert``."""
        self.commit(self.draft_upsert(df, merge_aggs))

    def replace_tickers(
        self, df: DataFrame, tickers_df: DataFrame | None = None
    ) -> None:
        """Overwrite the tickers' rows with ``df`` and commit the result. See ``draft_replacement``."""
        self.commit(self.draft_replacement(df, tickers_df))

    def draft_upsert(self, df: DataFrame, merge_aggs: Sequence[Column] = ()) -> Version:
        """Stage an upsert of ``df`` on key and time, rewriting only the affected partitions.

        New values overwrite stored ones by default. Each aggregate in ``merge_aggs`` instead computes the column of
        the same name from both the stored and the new row.
        """
        base = self.base_for(df)
        old_parts = self.parts_for(df, base)
        union_df = self.scan(old_parts, base.schema).withColumn("is_new", F.lit(False))
        union_df = union_df.unionByName(
            df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        grouped = self._dealt(self._placed(union_df, base), base, merging=True).groupBy(
            MONTH, BUCKET, self.key, self.time
        )
        resolved_cols = (
            grouped.agg(*merge_aggs).columns if merge_aggs else [self.key, self.time]
        )
        latest_aggs = [
            F.max_by(name, "is_new").alias(name)
            for name in base.schema.names
            if name not in resolved_cols
        ]
        return self._drafted(base, old_parts, grouped.agg(*merge_aggs, *latest_aggs))

    def draft_replacement(
        self, df: DataFrame, tickers_df: DataFrame | None = None
    ) -> Version:
        """Stage an overwrite of all rows for the tickers in ``df``, rewriting only their buckets.

        If ``df`` is expensive to compute, pass ``tickers_df`` so that it is evaluated only once. Any ticker in
        ``tickers_df`` that has no rows in ``df`` is deleted.
        """
        base = self.base_for(df)
        keys_df = df.select(self.key).distinct() if tickers_df is None else tickers_df

        def replace_rows(stored_df: DataFrame) -> DataFrame:
            return stored_df.join(keys_df, self.key, "left_anti").unionByName(
                df, allowMissingColumns=True
            )

        return self.draft(base, self.parts_for(keys_df, base), replace_rows)

    def draft(
        self,
        base: Version,
        old_parts: Sequence[Part],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Version:
        """Stage a rewrite of ``old_parts`` with ``transform`` applied. It is invisible to readers until committed."""
        transformed_df = transform(self.scan(old_parts, base.schema))
        return self._drafted(
            base, old_parts, self._dealt(self._placed(transformed_df, base), base)
        )

    def draft_layout(
        self,
        base: Version,
        old_parts: Sequence[Part],
        num_buckets: int,
        file_bytes: int,
    ) -> Version:
        """Stage a compaction of ``old_parts`` into as few files of about ``file_bytes`` as possible.

        Rows are unchanged. Changing the bucket count requires passing all parts. A partition that is too large for
        one file is split across tasks.
        """
        target = replace(base, buckets=num_buckets)
        salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        bucketed_df = self._placed(
            self.scan(old_parts, base.schema).withColumn("origin", salt), target
        )
        partition_counts = bucketed_df.groupBy(MONTH, BUCKET).count().toArrow()
        row_counts = partition_counts["count"].to_numpy()
        rows_per_file = max(
            int(row_counts.sum()) * file_bytes // sum(part.size for part in old_parts),
            1,
        )
        num_files = -(-row_counts // rows_per_file)
        # This table has only one row per partition, like the version metadata.
        task_map = partition_counts.drop_columns("count").append_column(
            "files", [num_files]
        )
        task_map = self.spark.createDataFrame(
            task_map.append_column("first_task", [num_files.cumsum() - num_files])
        )
        task_id = (F.col("first_task") + F.pmod("origin", "files")).cast("int")
        num_tasks = max(
            -(-int(row_counts.sum()) // rows_per_file),
            self.spark.sparkContext.defaultParallelism,
        )
        shuffled_df = bucketed_df.join(
            F.broadcast(task_map), [MONTH, BUCKET]
        ).repartitionById(num_tasks, task_id)
        return target.exchanged(old_parts, self._write(shuffled_df, target))

    def commit(self, draft: Version, keep: int = 2, **tags: int) -> Version:
        """Commit ``draft`` with ``tags``, retaining ``keep`` versions. This is a no-op if nothing changed."""
        tagged = replace(draft, tags=tags, restorable=self.restorable)
        return tagged if tagged == self.log.current() else self.log.commit(tagged, keep)

    def base_for(self, df: DataFrame) -> Version:
        """Return the base version for a draft, merging in this layer's schema. An empty one is sized for ``df``."""
        base = self.current()
        self._refuse_other_files(base)
        if not base.parts and self.expected_bytes is None:
            base = replace(
                base,
                buckets=sizing.estimate_initial_bucket_count(
                    self.spark, sizing.estimate_input_bytes(df)
                ),
            )
        new_fields = [
            field for field in self.schema if field.name not in base.schema.names
        ]
        return replace(base, schema=StructType([*base.schema, *new_fields]))

    def _existing(self) -> Version:
        if not (version := self.current()).number:
            raise FileNotFoundError(f"There is no layer at {self.path}.")
        return version

    def _refuse_other_files(self, base: Version) -> None:
        """Raise if a new layer's folder contains unrelated files, to guard against a mistyped path."""
        for name in (
            [] if base.number else filesystem.list_entry_names(self.spark, self.path)
        ):
            if not name.startswith((f"{WRITE}-", "_", ".")):
                raise FileExistsError(
                    f"{self.path} already exists and holds {name!r}, which is no part of a layer."
                )

    def _placed(self, df: DataFrame, version: Version) -> DataFrame:
        missing_cols = {
            f.name: F.lit(None).cast(f.dataType)
            for f in version.schema
            if f.name not in df.columns
        }
        return df.withColumns(
            {**missing_cols, MONTH: self.month(), BUCKET: self.bucket(version.buckets)}
        )

    def _tasks_for(self, df: DataFrame, version: Version) -> int:
        expected_bytes = 0 if version.parts else self.expected_bytes or 0
        return sizing.estimate_task_count(
            self.spark, max(sizing.work_bytes(df), expected_bytes)
        )

    def _dealt(
        self, df: DataFrame, version: Version, merging: bool = False
    ) -> DataFrame:
        """Repartition so that each output partition is written by one task, unless it may be too large.

        Month sizes are heavily skewed, so a large write uses range partitioning, which splits large partitions by key.
        """
        if self.repeats:
            return df.hint("rebalance", MONTH, BUCKET)
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = self._tasks_for(df, version)
        by_key = version.buckets >= cores
        if num_tasks > max(version.buckets, cores) or (
            merging and not by_key and num_tasks >= _SHARED_MERGE_TASKS
        ):
            return df.repartitionByRange(max(num_tasks, cores), MONTH, BUCKET, self.key)
        return (
            df.repartition(version.buckets, self.key)
            if by_key
            else df.repartition(cores, MONTH, BUCKET)
        )

    def _drafted(
        self, base: Version, old_parts: Sequence[Part], df: DataFrame
    ) -> Version:
        new_parts = self._write(df, base)
        draft = base.exchanged(old_parts, new_parts)
        file_bytes = sizing.get_target_file_bytes(self.spark)
        if (
            num_buckets := sizing.compute_target_bucket_count(
                self.spark, draft, file_bytes
            )
        ) >= REBUCKET_FACTOR * draft.buckets and new_parts:
            draft = self.draft_layout(draft, draft.parts, num_buckets, file_bytes)
            self.log.discard(new_parts)
        return draft

    def _write(self, df: DataFrame, version: Version) -> list[Part]:
        write_dir = filesystem.generate_owned_name(self.path, WRITE)
        output_df = df.select(
            *[F.col(f.name).cast(f.dataType) for f in version.schema], MONTH, BUCKET
        )
        sorted_df = output_df.sortWithinPartitions(MONTH, BUCKET, self.key, self.time)
        sorted_df.write.partitionBy(MONTH, BUCKET).parquet(f"{self.path}/{write_dir}")
        file_counts, sizes = Counter(), Counter()
        for name, size in filesystem.list_entry_sizes(
            self.spark, f"{self.path}/{write_dir}", 3
        ).items():
            if match := _DATA_FILE_PATTERN.fullmatch(name):
                cell = int(match[1]), int(match[2])
                file_counts[cell] += 1
                sizes[cell] += size
        return [
            Part(write_dir, *cell, file_counts[cell], sizes[cell])
            for cell in sorted(file_counts)
        ]
