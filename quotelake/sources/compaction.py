"""Compact or rebucket a layer that has been fragmented by incremental writes or has outgrown its buckets."""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quotelake.sources import sizing
from quotelake.sources.layers import REBUCKET_FACTOR, Layer
from quotelake.sources.versions import Part, Version

log = logging.getLogger(__name__)

# Below this size, footer overhead dominates a Parquet file.
MIN_FILE_BYTES = 4096


@dataclass(frozen=True)
class CompactionResult:
    """The layer versions before and after compaction, each exposing ``files``, ``size`` and ``buckets``.

    ``left_behind`` lists superseded folders written by an earlier run. They are unreferenced and safe to delete.
    """

    before: Version
    after: Version
    left_behind: list[str]

    def figures(self) -> dict[str, int]:
        """Return the file, byte and bucket counts before and after compaction."""
        return {
            f"{metric}_{phase}": value
            for phase, version in (("before", self.before), ("after", self.after))
            for metric, value in (
                ("files", version.files),
                ("bytes", version.size),
                ("buckets", version.buckets),
            )
        }


def _find_parts_to_compact(version: Version, file_bytes: int) -> list[Part]:
    """Return the parts of each (month, bucket) partition that needs compaction.

    A partition qualifies if it has at least twice the target file count, or if any part's average file size is at
    least twice ``file_bytes``.
    """
    parts_by_partition = defaultdict(list)
    parts_to_compact = []
    for part in version.parts:
        parts_by_partition[part.cell].append(part)
    for parts in parts_by_partition.values():
        target_file_count = -(-sum(part.size for part in parts) // file_bytes)
        has_oversized_files = any(
            part.size >= 2 * part.files * file_bytes for part in parts
        )
        if (
            has_oversized_files
            or sum(part.files for part in parts) >= 2 * target_file_count
        ):
            parts_to_compact += parts
    return parts_to_compact


def compact(
    spark: SparkSession, path: str, file_bytes: int | None = None
) -> CompactionResult:
    """Merge small files and split large ones in the layer at ``path``, targeting ``file_bytes`` per file.

    All rows are preserved, including duplicate and invalid ones. Only partitions with poorly sized files are
    rewritten, unless the data needs more buckets or far fewer. An interrupted run leaves the layer unchanged.
    Superseded files are deleted immediately unless a retained warehouse release references them, so in-flight reads
    may fail and must be retried.
    """
    layer = Layer.open(spark, path)
    file_bytes = max(file_bytes or sizing.get_target_file_bytes(spark), MIN_FILE_BYTES)
    before = after = layer.current()
    num_buckets = sizing.compute_target_bucket_count(spark, before, file_bytes)
    parts_to_rewrite = before.parts
    if before.buckets / REBUCKET_FACTOR < num_buckets <= before.buckets:
        num_buckets = before.buckets
        parts_to_rewrite = _find_parts_to_compact(before, file_bytes)
    if parts_to_rewrite:
        after = layer.commit(
            layer.draft_layout(before, parts_to_rewrite, num_buckets, file_bytes),
            keep=1,
            **before.tags,
        )
    result = CompactionResult(before, after, layer.log.sweep())
    log.info("Compacted %s: %s", path, result.figures())
    return result
