"""Apply a retention policy to limit the upload archive's growth, without affecting any run or recent audit."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.clock import MICROS_PER_HOUR
from quotelake.operators.joins import prepare_for_join
from quotelake.runtime import run_concurrently, materialize
from quotelake.sources.bronze import SCHEMAS_BY_ROLE, UploadArchive
from quotelake.sources.layers import Layer

log = logging.getLogger(__name__)

_UPLOAD_KEYS = ["file_name", "upload_id"]


@dataclass(frozen=True)
class ExpiryResult:
    """The result of expiring uploads.

    ``report`` has ``role, file_name, kept_uploads, kept_rows, removed_uploads, removed_rows, oldest_upload_id``.
    ``left_behind`` lists superseded folders written by earlier runs. They are unreferenced and safe to delete.
    """

    report: DataFrame
    left_behind: list[str]


def _uploads(layer: Layer) -> tuple[DataFrame, int | None]:
    """Return each upload's timestamp (microseconds), row count and months, plus the latest timestamp ever stored."""
    monthly_stats = (
        layer.read()
        .groupBy(*_UPLOAD_KEYS, layer.month().alias("month"))
        .agg(
            F.max(F.unix_micros("uploaded_at")).alias("time"),
            F.count("*").alias("rows"),
        )
    )
    upload_stats = monthly_stats.groupBy(*_UPLOAD_KEYS).agg(
        F.max("time").alias("time"),
        F.sum("rows").alias("rows"),
        F.collect_list("month").alias("months"),
    )
    uploads = materialize(upload_stats, "uploads")
    timestamps = [
        uploads.agg(F.max("time")).first()[0],
        layer.current().tags.get("latest"),
    ]
    return uploads, max((ts for ts in timestamps if ts is not None), default=None)


def find_expired_uploads(uploads: DataFrame, cutoff: int) -> DataFrame:
    """Return the ``uploads`` that were superseded by a newer upload of the same file before ``cutoff``."""
    retention_bounds = (
        uploads.filter(F.col("time") < cutoff)
        .groupBy("file_name")
        .agg(F.max("upload_id").alias("first_needed"))
    )
    return uploads.join(prepare_for_join(retention_bounds), "file_name").filter(
        F.col("upload_id") < F.col("first_needed")
    )


def _expire_layer_uploads(
    role: str, layer: Layer, uploads: DataFrame, latest: int, keep_days: float
) -> DataFrame:
    expired = materialize(
        find_expired_uploads(uploads, latest - round(keep_days * 24 * MICROS_PER_HOUR)),
        "expired",
    )
    base = layer.current()
    partition_keys = (
        expired.select(F.explode("months"), layer.bucket(base.buckets))
        .distinct()
        .collect()
    )
    if affected_parts := base.parts_in(partition_keys):
        draft = layer.draft(
            base,
            affected_parts,
            lambda lines: lines.join(expired, _UPLOAD_KEYS, "left_anti"),
        )
        # The upload with the latest timestamp may itself expire. Persist the timestamp so a retry uses the same cutoff.
        layer.commit(draft, keep=1, latest=latest)

    def build_count_exprs(prefix: str) -> list[Column]:
        return [
            F.count("*").alias(f"{prefix}_uploads"),
            F.sum("rows").alias(f"{prefix}_rows"),
        ]

    stored = layer.read().groupBy(*_UPLOAD_KEYS).agg(F.count("*").alias("rows"))
    kept_counts = stored.groupBy("file_name").agg(
        *build_count_exprs("kept"), F.min("upload_id").alias("oldest_upload_id")
    )
    removed_counts = expired.groupBy("file_name").agg(*build_count_exprs("removed"))
    count_columns = ["kept_uploads", "kept_rows", "removed_uploads", "removed_rows"]
    report = kept_counts.join(removed_counts, "file_name", "left").fillna(
        0, count_columns
    )
    return report.select(
        F.lit(role).alias("role"), "file_name", *count_columns, "oldest_upload_id"
    )


def expire_uploads(
    spark: SparkSession, path: str, keep_days: float = 90
) -> ExpiryResult:
    """Delete uploads that were superseded more than ``keep_days`` ago from the archive at ``path``.

    The cutoff is relative to the archive's latest upload, not wall-clock time, and an upload's timestamp is that of its
    latest line. Each file retains its newest upload and every upload that was current at any point since the cutoff.
    Only partitions with expired lines are rewritten. An interruption loses no retained data, and a retry completes the job.
    """
    if keep_days < 0:
        raise ValueError("The days to keep can't be negative.")
    layers = {role: UploadArchive(spark, path).layer(role) for role in SCHEMAS_BY_ROLE}
    uploads, timestamps = zip(
        *run_concurrently(
            spark, *[partial(_uploads, layer) for layer in layers.values()]
        ),
        strict=True,
    )
    latest = max((ts for ts in timestamps if ts is not None), default=0)
    tasks = [
        partial(
            _expire_layer_uploads, *role_and_layer, layer_uploads, latest, keep_days
        )
        for role_and_layer, layer_uploads in zip(layers.items(), uploads, strict=True)
    ]
    price_report, trend_report = run_concurrently(spark, *tasks)
    orphaned_paths = [
        folder for layer in layers.values() for folder in layer.log.sweep()
    ]
    if orphaned_paths:
        log.warning(
            "%d folders and notes of earlier runs below %s are no longer needed",
            len(orphaned_paths),
            path,
        )
    return ExpiryResult(price_report.union(trend_report), orphaned_paths)
