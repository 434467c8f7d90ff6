"""Count billions of hashed n-grams, shuffling them as packed arrays instead of one row each.

Keys are range-partitioned into shards, with one shuffle task per shard. Each batch of text is pre-aggregated before
the shuffle, so a very common n-gram produces one record per batch rather than one per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.words import binary_array, pair_hashes, run_starts, to_utf8_buffers

# An n-gram is identified by the keys of its prefix (all but the last word) and its suffix (all but the first).
NGRAM_DTYPE = np.dtype([("prefix", "<u8"), ("suffix", "<u8"), ("count", "<i8")])
SHARDED_SCHEMA = "shard int, records binary"
_MAX_BUFFERED_RECORDS = 2_000_000


def shard_count(texts: DataFrame, bytes_per_shard: int = 16 << 20) -> int:
    """Return the number of shards: one per ``bytes_per_shard`` of ``text``, and at least one per core.

    More shards would only make the packed rows smaller.
    """
    total_bytes = (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 0
    )
    return max(
        total_bytes // bytes_per_shard,
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def gram_keys(grams: np.ndarray) -> np.ndarray:
    """Return the hash key of each ``NGRAM_DTYPE`` record."""
    return pair_hashes(grams["prefix"], grams["suffix"])


def pack(records: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Serialize the records into one binary value per pair of consecutive ``bounds``, or a single value by default."""
    bounds = np.array([0, len(records)]) if bounds is None else bounds
    return binary_array(
        np.ascontiguousarray(records).view(np.uint8), bounds * records.itemsize
    )


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Deserialize a binary column produced by ``pack`` into a single array of records."""
    return to_utf8_buffers(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )[0].view(dtype)


def partition_records(
    records: np.ndarray, keys: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Return one ``SHARDED_SCHEMA`` row per non-empty shard. The records must be sorted by ``keys``, ascending."""
    shard_ids = (
        (keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    ).astype(np.int32)
    starts = run_starts(shard_ids)
    return pa.record_batch(
        {
            "shard": shard_ids[starts],
            "records": pack(records, np.append(starts, len(keys))),
        }
    )


def _sort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes, and the sorted hashes.

    ``sort`` is several times faster than ``argsort``, so each hash's index is stored in its low bits. A second pass
    fixes the order of the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~index_mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        correction = np.argsort(sorted_keys, kind="stable")
        return order[correction], sorted_keys[correction]
    return order, sorted_keys


def sum_by_key(
    records: np.ndarray, keys: np.ndarray, *sum_fields: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per key with its ``sum_fields`` summed, and the distinct keys, in ascending key order."""
    order, sorted_keys = _sort_hashes(keys)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    totals = records.take(order[is_first])
    duplicate_indices = np.flatnonzero(~is_first)
    # Most keys are unique, so only the duplicates are summed, each into the first record with its key.
    group_ids = duplicate_indices - np.arange(1, len(duplicate_indices) + 1)
    duplicates = records.take(order[duplicate_indices])
    starts = run_starts(group_ids)
    for field in sum_fields:
        totals[field][group_ids[starts]] += np.add.reduceat(duplicates[field], starts)
    return totals, sorted_keys[is_first]


def count_ngrams(
    prefixes: np.ndarray,
    suffixes: np.ndarray,
    num_shards: int,
    counts: np.ndarray | int = 1,
) -> pa.RecordBatch:
    """Sum n-gram occurrences and partition the totals by shard."""
    grams = np.empty(len(suffixes), NGRAM_DTYPE)
    grams["prefix"], grams["suffix"], grams["count"] = prefixes, suffixes, counts
    return partition_records(
        *sum_by_key(grams, pair_hashes(prefixes, suffixes), "count"), num_shards
    )


def repartition_by_shard(sharded: DataFrame, num_shards: int) -> DataFrame:
    """Repartition so that each shard has its own partition."""
    return sharded.repartitionById(num_shards, "shard")


def aggregate_shard(
    batches: Iterable[pa.RecordBatch],
    dtype: np.dtype,
    key_func: Callable[[np.ndarray], np.ndarray],
    *sum_fields: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``sum_by_key`` incrementally to a shard's records, so memory scales with the number of distinct keys."""

    def merge_parts(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        records = np.concatenate([part.view(np.uint8) for part in parts]).view(dtype)
        return sum_by_key(records, key_func(records), *sum_fields)

    parts, num_buffered = [np.empty(0, dtype)], 0
    for batch in batches:
        parts.append(unpack(batch["records"], dtype))
        num_buffered += len(parts[-1])
        if num_buffered > max(_MAX_BUFFERED_RECORDS, len(parts[0])):
            parts, num_buffered = [merge_parts(parts)[0]], 0
    return merge_parts(parts)
