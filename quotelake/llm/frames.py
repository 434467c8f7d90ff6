"""Shared DataFrame utilities for corpus operators: working tables, result columns, ids and size-aware joins."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.runtime import (
    default_settings,
    create_scratch_folder,
    scratch_scope,
    write_and_read_back,
)

MAX_BROADCAST_VALUES = 1_000_000
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a limit.

    Several copies of a batch are held during the round trip to Python, all outside the executor's heap. The setting
    is not restored, because operators return lazily evaluated plans.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(4 << 20))


@contextmanager
def working_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes materialized tables on exit and cleans up shuffle files after each table write.

    Yields a function that saves a result until the application ends. All tables are stored in the shared checkpoint
    directory, so losing an executor only reruns tasks from the current step.
    """
    limit_arrow_batches(spark)
    results_dir = create_scratch_folder(spark, label)
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with default_settings(spark, settings), scratch_scope():
        yield lambda df: write_and_read_back(df, f"{results_dir}/{uuid.uuid4().hex}")


class WorkerSingleton:
    """A value lazily created by ``make`` once per Python worker and reused across tasks.

    The factory is broadcast with its code, so executors don't need this package installed.
    """

    def __init__(self, spark: SparkSession, make: Callable[[], object]):
        self._shared = spark.sparkContext.broadcast({"make": cloudpickle.dumps(make)})

    @property
    def value(self):
        """Return this worker's instance, creating it on first access."""
        shared = self._shared.value
        if "value" not in shared:
            shared["value"] = cloudpickle.loads(shared["make"])()
        return shared["value"]


def release_memory() -> None:
    """Release freed memory to the OS. Both the Arrow and libc allocators otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Callable:
    """Wrap a ``mapInArrow`` function to release unused memory when its task finishes.

    Python workers outlive their tasks, so in a chain of operators each would otherwise stay at its peak memory usage.
    """

    @wraps(func)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return wrapper


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count, so AQE doesn't coalesce small, CPU-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"helper_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column, schema: str) -> DataFrame:
    """Add the struct fields listed in ``schema`` (a DDL string) as columns, overwriting any with the same names."""
    temp_column = temp_column_name()
    field_names = StructType.fromDDL(schema).names
    return (
        df.withColumn(temp_column, struct_column)
        .withColumns({name: F.col(temp_column)[name] for name in field_names})
        .drop(temp_column)
    )


def left_join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left-join ``results``, matching its first column to ``join_key``. Its other columns overwrite existing ones."""
    temp_column = temp_column_name()
    keyed = df.withColumn(temp_column, join_key).drop(*results.columns[1:])
    return keyed.join(
        results.withColumnRenamed(results.columns[0], temp_column), temp_column, "left"
    ).drop(temp_column)


def broadcast_if_small(df: DataFrame, num_values: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small. Larger tables are left to a shuffle join.

    Size is measured by ``num_values``, which defaults to the row count. Values are assumed to be short.
    """
    size = df.count() if num_values is None else num_values
    return F.broadcast(df) if size <= MAX_BROADCAST_VALUES else df


def content_key(text: str | Column) -> Column:
    """Return the SHA-256 hash of the text as an id-independent key. Null is treated as an empty string."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def deduplicate_by_id(df: DataFrame, id_column: str, *order_columns: str) -> DataFrame:
    """Keep the greatest row by ``order_columns`` for each id. All rows with a null id are kept."""
    has_id = F.col(id_column).isNotNull()
    if (
        df.filter(has_id)
        .groupBy(id_column)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return df
    top_row = F.max_by("row", "rank").alias("best")
    packed = (
        df.filter(has_id)
        .select(F.col(id_column), F.struct("*"), F.struct(*order_columns))
        .toDF("id", "row", "rank")
    )
    return packed.groupBy("id").agg(top_row).select("best.*").union(df.filter(~has_id))
