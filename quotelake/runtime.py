"""Spark session setup, shared scratch storage and other utilities common to all jobs."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.sources import filesystem

log = logging.getLogger(__name__)

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run executes many small query plans in one application, so let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_active_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def build_session(app_name: str = "quotelake") -> SparkSession:
    """Get or create the CLI's Spark session. Master, memory and parallelism are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for data of unknown size: the configured shuffle partitions, or one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotelake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder below ``spark.checkpoint.dir``. It lasts until the application ends, or a ``scratch_scope``."""
    path = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/quotelake-{label}-{uuid.uuid4().hex}"
    )
    folder = filesystem.TemporaryFolder(spark, path)
    if (scope := _active_scratch_scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block so they don't accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_active_scratch_scope.reset, _active_scratch_scope.set(scope))
        yield


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage so the result is computed once and survives executor loss."""
    return write_and_read_back(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


def store_report(
    spark: SparkSession, metrics: Mapping[str, float | None], path: str
) -> None:
    """Write job metrics to a new ``(figure, value)`` table and log its location."""
    metric_structs = [
        F.struct(F.lit(name), F.lit(value).cast("double"))
        for name, value in metrics.items()
    ]
    spark.range(1, numPartitions=1).select(F.inline(F.array(*metric_structs))).toDF(
        "figure", "value"
    ).write.parquet(path)
    log.warning("Report %s is stored in %s", dict(metrics), path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
