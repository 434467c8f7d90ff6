"""Estimate layer bucket counts and shuffle task counts from data size."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from quotelake.runtime import get_shuffle_partitions
from quotelake.sources import filesystem
from quotelake.sources.versions import Version

BUCKETS_SETTING = "spark.quotelake.buckets"
FILE_BYTES_SETTING = "spark.quotelake.fileBytes"
TASK_BYTES_SETTING = "spark.quotelake.taskBytes"
# Initial estimates for when nothing is stored yet: Parquet bytes per time series row, and typical history length.
ROW_BYTES = 8
_ASSUMED_MONTHS = 32
_FILE_SAMPLE_SIZE = 16
# Above this limit, the overhead of extra shuffle blocks and small files outweighs the cost of larger tasks spilling.
_TASKS_PER_CORE = 256
# Per session: the number of active ``limit_task_size`` contexts, and the original values of the overridden settings.
_active_override_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}
_settings_lock = threading.Lock()


def get_target_file_bytes(spark: SparkSession) -> int:
    """Return the target size of a layer's files in bytes."""
    return int(spark.conf.get(FILE_BYTES_SETTING, str(256 << 20)))


def _get_target_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(4 << 20)))


def _estimate_total(
    spark: SparkSession, files: list[str], measure: Callable[[SparkSession, str], int]
) -> int:
    sample = sorted(files)[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    return (
        sum(measure(spark, file) for file in sample) * len(files) // max(len(sample), 1)
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input files of ``rows`` from an evenly spaced sample."""
    return _estimate_total(
        rows.sparkSession, filesystem.list_input_files(rows), filesystem.size_of
    )


def work_bytes(rows: DataFrame) -> int:
    """Estimate the input size like ``estimate_input_bytes``, with a minimum of ``ROW_BYTES`` per row.

    Rows that compress well need just as much memory. Rows are not counted for inputs under half the target task size.
    """
    spark = rows.sparkSession
    files = filesystem.list_input_files(rows)
    if 2 * (
        stored_bytes := _estimate_total(spark, files, filesystem.size_of)
    ) < _get_target_task_bytes(spark):
        return stored_bytes
    parquet_files = [file for file in files if file.endswith(".parquet")]
    return max(
        stored_bytes,
        ROW_BYTES * _estimate_total(spark, parquet_files, filesystem.rows_in),
    )


def estimate_task_count(spark: SparkSession, stored_bytes: int) -> int:
    """Estimate the number of tasks needed to sort or aggregate ``stored_bytes`` of Parquet.

    For time series, these operations need about 100 times the on-disk size in memory.
    """
    num_tasks = -(-stored_bytes // _get_target_task_bytes(spark))
    return min(num_tasks, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


@contextmanager
def _override_task_limits(
    spark: SparkSession, most_bytes: Mapping[str, int], least_tasks: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily apply the limits that are stricter than the session's current settings.

    Threads share session settings, so the last context to exit restores the original values.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    try:
        with _settings_lock:
            _active_override_counts[spark] += 1
            originals = _original_settings.setdefault(spark, {})
            for limits, parse, stricter in (
                (most_bytes, parse_bytes, min),
                (least_tasks, int, max),
            ):
                for setting, limit in limits.items():
                    value = spark.conf.get(setting, None)
                    originals.setdefault(setting, value)
                    spark.conf.set(
                        setting,
                        str(limit if value is None else stricter(limit, parse(value))),
                    )
        yield
    finally:
        with _settings_lock:
            _active_override_counts[spark] -= 1
            if not _active_override_counts[spark]:
                del _active_override_counts[spark]
                for setting, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(setting)
                    else:
                        spark.conf.set(setting, value)


def limit_task_size(
    spark: SparkSession, stored_bytes: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes Spark-planned scans and shuffles according to ``estimate_task_count``.

    By default, Spark splits input evenly across cores, up to 128 MB per task, and uses a fixed shuffle partition count.
    Grouping by day holds nearly all of a task's rows in memory, as does sorting for a join. Unlike
    ``repartition_by_input_size``, this preserves partial aggregation before each shuffle and the splitting of skewed
    keys. Session settings that already produce smaller tasks take precedence.
    """
    if (
        num_tasks := estimate_task_count(spark, stored_bytes)
    ) <= spark.sparkContext.defaultParallelism:
        return nullcontext()
    task_bytes = -(-stored_bytes // num_tasks)
    num_partitions = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    max_bytes = {
        "spark.sql.files.maxPartitionBytes": min(task_bytes, 128 << 20),
        # Shuffle data compresses less well than stored Parquet.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": min(
            2 * task_bytes, 64 << 20
        ),
    }
    min_tasks = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions
    }
    # Spark only uses initialPartitionNum when AQE partition coalescing is enabled.
    aqe_settings = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if any(spark.conf.get(setting).lower() != "true" for setting in aqe_settings):
        min_tasks["spark.sql.shuffle.partitions"] = num_partitions
    return _override_task_limits(spark, max_bytes, min_tasks)


def repartition_by_input_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input size to keep tasks small."""
    spark = rows.sparkSession
    return rows.repartition(
        max(
            estimate_task_count(spark, estimate_input_bytes(rows)),
            get_shuffle_partitions(spark),
        ),
        *keys,
    )


def _compute_bucket_count(
    spark: SparkSession, month_bytes: int, file_bytes: int
) -> int:
    """Double the bucket count until a month fits, so each bucket maps to whole buckets of any larger layer."""
    num_buckets = max(int(spark.conf.get(BUCKETS_SETTING, "1")), 1)
    while num_buckets * file_bytes < month_bytes:
        num_buckets *= 2
    return num_buckets


def estimate_initial_bucket_count(spark: SparkSession, expected_bytes: int) -> int:
    """Estimate the bucket count for a new layer from its expected size."""
    return _compute_bucket_count(
        spark, expected_bytes // _ASSUMED_MONTHS, get_target_file_bytes(spark)
    )


def compute_target_bucket_count(
    spark: SparkSession, version: Version, file_bytes: int
) -> int:
    """Return the bucket count that keeps the files of the largest month in ``version`` within ``file_bytes``."""
    bytes_by_month = Counter()
    for part in version.parts:
        bytes_by_month[part.month] += part.size
    return _compute_bucket_count(
        spark, max(bytes_by_month.values(), default=0), file_bytes
    )
