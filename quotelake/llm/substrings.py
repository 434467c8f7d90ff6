"""Remove repeated passages using prefix-partitioned, word-level suffix trees.

The partitioning follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction" (2011).

1. A prefilter drops suffixes that cannot repeat. Equal windows share the same minimum-hash anchor (a shorter n-gram),
   so only passages around a duplicated anchor are kept as candidates. There are no false negatives.
2. The candidates' suffixes are counted by prefix, and oversized prefixes are extended until every group fits.
   Rare prefixes share a group.
3. One task builds each group's subtree and extracts the maximal repeats from its internal nodes at window depth.
   Below such a node, every leaf but the earliest is part of a repeat. The repeat starts there if the leaf makes the
   node left-diverse, and ends there if it makes the node branch. Only those two bounds are emitted, at any distance.

Each suffix can therefore be truncated one word after the window. It is encoded as one hashed symbol per word, a 64-bit
hash of the window and the hashes of the two adjacent words, so it takes 56 bytes in the shuffle instead of hundreds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.frames import (
    left_join_results,
    broadcast_if_small,
    deduplicate_by_id,
    with_memory_release,
    temp_column_name,
    with_struct_fields,
    working_tables,
)
from quotelake.llm.words import (
    Words,
    binary_array,
    sizes_to_bounds,
    interval_mask,
    list_array,
    pair_hashes,
    concat_ranges,
    run_starts,
    sequence_hashes,
    slice_bounds,
    slices,
    split_words,
)
from quotelake.runtime import materialize

MAX_LISTED_PREFIXES = 100_000
_HASH_BYTES, _PLACE_BYTES = 8, 12
_SIGN = np.uint64(1 << 63)
_PREFIX_BASE = 1_000_003
_BYTES_PER_ANCHOR, _BYTES_PER_WORD = 40, 6
_RESULT = "text string, n_words long, n_removed long, removed array<struct<start: long, length: long>>"

# Map-side output for one batch of texts: locally resolved marks, the leaves to shuffle, and each leaf's group id.
type Dealt = tuple[np.ndarray, np.ndarray, np.ndarray]


def _pack_positions(doc_ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Encode positions as byte rows that sort by document id, then by mark if it is non-negative."""
    id_bytes = (
        (doc_ids.astype(np.int64).view(np.uint64) ^ _SIGN)
        .astype(">u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    return np.hstack([id_bytes, marks.astype(">i4").view(np.uint8).reshape(-1, 4)])


def _unpack_positions(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    doc_ids = positions[:, :8].copy().view(">u8").ravel().astype(np.uint64) ^ _SIGN
    return doc_ids.view(np.int64), positions[:, 8:].copy().view(">i4").ravel().astype(
        np.int32
    )


def _as_bytes(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, _HASH_BYTES)


def _read_hash_before(leaves: np.ndarray, end: int) -> np.ndarray:
    return leaves[:, end - _HASH_BYTES : end].copy().view("<u8").ravel()


def _encode_repeat_bounds(
    first_positions: np.ndarray, last_positions: np.ndarray, window: int
) -> np.ndarray:
    """Convert the repeats' first and last window positions to marks: the start offset and the negated end offset."""
    doc_ids, starts = _unpack_positions(last_positions)
    return np.vstack([first_positions, _pack_positions(doc_ids, -(starts + window))])


class Subtree:
    """A suffix tree stored as a suffix array (the sorted leaves) and a longest common prefix (LCP) array.

    Each leaf is a byte row that starts with a label of ``height`` symbols, followed by the suffix's position.
    """

    def __init__(self, leaves: np.ndarray, height: int):
        self.order = np.argsort(leaves.view(f"S{leaves.shape[1]}").ravel())
        self.leaves = leaves.take(self.order, axis=0)
        self.height = height
        self.places = self.leaves[:, height : height + _PLACE_BYTES]
        mismatches = np.ones((len(leaves), height + 1), bool)
        np.not_equal(
            self.leaves[1:, :height],
            self.leaves[:-1, :height],
            out=mismatches[1:, :height],
        )
        self.branch_depths = mismatches.argmax(axis=1)

    def nodes(self, depth: int) -> np.ndarray:
        """Return, for each leaf, the id of its highest ancestor that is at least ``depth`` deep."""
        return np.cumsum(self.branch_depths < depth, dtype=np.uint64)

    def deepest_nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the leaves under full-depth internal nodes: each node's first leaf, and its duplicates."""
        is_duplicate = self.branch_depths == self.height
        return np.roll(is_duplicate, -1) & ~is_duplicate, is_duplicate

    def maximal_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the windows that start a repeat of earlier text, and of those that end one.

        Each label must end with the hash of the word after its window, and each leaf with the hash of the word before
        it; 0 means there is no such word.
        """
        nodes = self.nodes(self.height - _HASH_BYTES)
        by_position = np.lexsort(_unpack_positions(self.places)[::-1])
        prev_hashes = _read_hash_before(self.leaves, self.leaves.shape[1])
        next_hashes = _read_hash_before(self.leaves, self.height)

        def flag_duplicates(keys: np.ndarray) -> np.ndarray:
            is_duplicate = np.ones(len(keys), bool)
            is_duplicate[
                by_position[np.unique(keys[by_position], return_index=True)[1]]
            ] = False
            return is_duplicate

        is_repeat = flag_duplicates(nodes)
        extends_left = flag_duplicates(pair_hashes(nodes, prev_hashes)) & (
            prev_hashes != 0
        )
        extends_right = self.deepest_nodes()[1] & (next_hashes != 0)
        return (
            self.places[is_repeat & ~extends_left],
            self.places[is_repeat & ~extends_right],
        )


class LocalDeduplicator:
    """Map-side deduplication across one task's batches, so that a hot label is shuffled about once per task.

    The only state is the earliest leaf of each label that was duplicated in the previous batch.
    """

    def __init__(self, height: int):
        self._height = height
        self._known = np.zeros((0, height + _PLACE_BYTES), np.uint8)

    def sift(self, leaves: np.ndarray) -> np.ndarray:
        """Return two masks of a batch's leaves: the earliest so far of each repeated label, and its duplicates."""
        tree = Subtree(np.vstack([leaves, self._known]), self._height)
        is_first, is_duplicate = tree.deepest_nodes()
        self._known, masks = tree.leaves[is_first], np.zeros(
            (2, len(tree.leaves)), bool
        )
        masks[:, tree.order] = is_first, is_duplicate
        return masks[:, : len(leaves)]


def _prefix_keys(
    labels: np.ndarray, lengths: Sequence[int], hot_prefixes: np.ndarray
) -> np.ndarray:
    """Hash each label's shortest prefix that has one of the given ``lengths`` and is not in ``hot_prefixes``."""
    keys = np.ones(len(labels), np.int64)
    pending = np.arange(len(labels))
    for depth in range(lengths[-1]):
        if depth in lengths:
            pending = pending[np.isin(keys[pending], hot_prefixes)]
        keys[pending] = keys[pending] * _PREFIX_BASE + labels[pending, depth]
    return keys


def plan_prefixes(
    passages: DataFrame, window: int, group_size: int
) -> tuple[list[int], np.ndarray]:
    """Return the prefix lengths to partition by, and the hot prefixes that must be extended to the next length.

    A prefix is hot if it has more than ``group_size`` suffixes. Each length doubles the previous one, and a length
    with more than ``MAX_LISTED_PREFIXES`` hot prefixes is skipped for all suffixes.
    """
    height, lengths, hot_prefixes = window + _HASH_BYTES, [1], np.zeros(0, np.int64)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            leaves = _build_suffix_leaves(batch, window)[0]
            distinct = np.unique(_read_hash_before(leaves, height), return_index=True)[
                1
            ]
            keys, sizes = np.unique(
                _prefix_keys(leaves[distinct], lengths, hot_prefixes),
                return_counts=True,
            )
            yield pa.record_batch({"prefix": keys, "size": sizes})

    while lengths[-1] < height:
        sizes = (
            passages.mapInArrow(count_prefixes, "prefix long, size long")
            .groupBy("prefix")
            .agg(F.sum("size").alias("size"))
        )
        oversized = (
            sizes.filter(F.col("size") > group_size)
            .limit(MAX_LISTED_PREFIXES + 1)
            .toArrow()["prefix"]
            .to_numpy()
        )
        if not len(oversized):
            break
        next_length = min(2 * lengths[-1], height)
        if len(oversized) > MAX_LISTED_PREFIXES:
            lengths, hot_prefixes = [next_length], hot_prefixes[:0]
        else:
            lengths, hot_prefixes = [*lengths, next_length], np.union1d(
                hot_prefixes, oversized
            )
    return lengths, hot_prefixes


def _group_count(texts: DataFrame, group_bytes: int) -> int:
    return max(
        256, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes
    )


def _collect_subtree_marks(
    texts: DataFrame,
    map_func: Callable[[Iterator[pa.RecordBatch]], Iterator[Dealt]],
    reduce_func: Callable[[np.ndarray], np.ndarray],
    leaf_bytes: int,
) -> DataFrame:
    """Return ``(doc_id, marks)``: marks resolved locally by ``map_func``, plus those ``reduce_func`` finds per group."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for marks, leaves, group_ids in map_func(slices(batches)):
            for is_resolved, rows, keys in (
                (True, marks, _unpack_positions(marks)[0]),
                (False, leaves, group_ids),
            ):
                order = np.argsort(keys, kind="stable")
                starts = run_starts(keys[order])
                packed = binary_array(
                    rows[order].ravel(), np.append(starts, len(order)) * rows.shape[1]
                )
                flags = np.full(len(starts), is_resolved)
                yield pa.record_batch(
                    {"settled": flags, "group": keys[order][starts], "rows": packed}
                )

    def unpack_rows(parts: list[bytes], width: int) -> np.ndarray:
        return np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)

    def to_batch(marks: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(list(_unpack_positions(marks)), ["doc_id", "mark"])

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, current_group = [], None
        for batch in batches:
            yield to_batch(
                unpack_rows(
                    batch["rows"].filter(batch["settled"]).to_pylist(), _PLACE_BYTES
                )
            )
            pending = batch.filter(pc.invert(batch["settled"]))
            for group, part in zip(
                pending["group"].to_numpy().tolist(), pending["rows"].to_pylist()
            ):
                if group != current_group and parts:
                    yield to_batch(reduce_func(unpack_rows(parts, leaf_bytes)))
                    parts = []
                current_group = group
                parts.append(part)
        yield to_batch(reduce_func(unpack_rows(parts, leaf_bytes)))

    mapped = texts.mapInArrow(
        with_memory_release(map_partition), "settled boolean, group long, rows binary"
    )
    grouped = mapped.repartition("group").sortWithinPartitions("group")
    marks = grouped.mapInArrow(
        with_memory_release(reduce_partition), "doc_id long, mark int"
    )
    return (
        marks.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("mark").alias("marks"))
    )


def _reduce_sliding_window(
    ufunc: np.ufunc, values: np.ndarray, length: int
) -> np.ndarray:
    """Reduce every sliding window of ``length`` values with ``ufunc``."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = ufunc(values[:-step], values[step:])
        width = width + step
    return values


def _build_anchor_leaves(
    batch: pa.RecordBatch, window: int, anchor_size: int
) -> np.ndarray:
    """Build a leaf for each minimizer: an n-gram of ``anchor_size`` words with the lowest hash in some window."""
    words = split_words(batch["text"])
    num_ngrams = window - anchor_size + 1
    hashes = sequence_hashes(words.hashes(), anchor_size) | np.uint64(1)
    padding = np.zeros(num_ngrams - 1, np.uint64)
    minima = _reduce_sliding_window(
        np.minimum, np.concatenate([hashes, padding]), num_ngrams
    ) * words.fits(window)
    starts = np.flatnonzero(
        _reduce_sliding_window(
            np.maximum, np.concatenate([padding, minima]), num_ngrams
        )
        == hashes
    )
    row_indices = words.owners()[starts]
    positions = _pack_positions(
        batch["doc_id"].to_numpy()[row_indices], starts - words.bounds[row_indices]
    )
    return np.hstack([_as_bytes(hashes[starts]), positions])


def _build_suffix_leaves(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a leaf for each window, and the hashes of the previous and next words (0 at a passage boundary)."""
    words = split_words(batch["text"])
    hashes = words.hashes()
    starts = np.flatnonzero(words.fits(window))
    symbols = np.concatenate([hashes.astype(np.uint8), np.zeros(window, np.uint8)])
    window_symbols = np.lib.stride_tricks.sliding_window_view(symbols, window)[starts]
    row_indices = words.owners()[starts]
    offsets = starts - words.bounds[row_indices]
    positions = _pack_positions(
        batch["doc_id"].to_numpy()[row_indices],
        offsets + batch["start"].to_numpy()[row_indices],
    )
    leaves = np.hstack(
        [window_symbols, _as_bytes(sequence_hashes(hashes, window)[starts]), positions]
    )
    prev_hashes, next_hashes = (
        (hashes | np.uint64(1)).take(starts + step, mode="clip")
        for step in (-1, window)
    )
    return (
        leaves,
        prev_hashes * (offsets > 0),
        next_hashes * (offsets + window < words.counts[row_indices]),
    )


def _locate_marks(
    words: Words, marks: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened marks, with the start and end word index of each mark's text."""
    row_indices = pc.list_parent_indices(marks).to_numpy()
    return (
        marks.flatten().to_numpy(),
        words.bounds[row_indices],
        words.bounds[row_indices + 1],
    )


def _merge_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping word spans within each text, and return the row index, start and end of each result."""
    in_span = interval_mask(starts, ends, len(words))
    row_indices = words.owners()
    bounds = np.append(run_starts(in_span, row_indices), len(words))
    is_covered = in_span[bounds[:-1]]
    return (
        row_indices[bounds[:-1][is_covered]],
        bounds[:-1][is_covered],
        bounds[1:][is_covered],
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, group_size: int
) -> DataFrame:
    """Return ``(doc_id, start, text)`` for passages that together contain every window occurring more than once."""
    anchor_size = max(1, window * 2 // 5)
    num_groups = _group_count(texts, _BYTES_PER_ANCHOR * group_size)

    def partition_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Dealt]:
        deduplicator = LocalDeduplicator(_HASH_BYTES)
        for batch in batches:
            leaves = _build_anchor_leaves(batch, window, anchor_size)
            is_first, is_duplicate = deduplicator.sift(leaves)
            labels = _read_hash_before(leaves, _HASH_BYTES).view(np.int64)
            yield leaves[is_first | is_duplicate, _HASH_BYTES:], leaves[
                ~is_duplicate
            ], (labels[~is_duplicate] >> 1) % num_groups

    def find_repeated_anchors(leaves: np.ndarray) -> np.ndarray:
        tree = Subtree(leaves, _HASH_BYTES)
        return tree.places[np.logical_or(*tree.deepest_nodes())]

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            marks, text_starts, text_ends = _locate_marks(words, batch["marks"])
            spans = np.maximum(
                text_starts + marks + anchor_size - window, text_starts
            ), np.minimum(text_starts + marks + window, text_ends)
            row_indices, starts, ends = _merge_spans(words, *spans)
            sizes = words.ends[ends - 1] - words.starts[starts]
            passages = binary_array(
                words.data[concat_ranges(words.starts[starts], sizes)],
                sizes_to_bounds(sizes),
            )
            offsets = starts - words.bounds[row_indices]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": offsets,
                    "text": passages,
                }
            )

    marks = materialize(
        _collect_subtree_marks(
            texts, partition_anchors, find_repeated_anchors, _HASH_BYTES + _PLACE_BYTES
        ),
        "anchors",
    )
    return texts.join(_broadcast_marks_if_small(marks), "doc_id").mapInArrow(
        with_memory_release(extract_passages), "doc_id long, start long, text binary"
    )


def maximal_repeats(passages: DataFrame, window: int, group_size: int) -> DataFrame:
    """Find repeats in ``(doc_id, start, text)`` rows and return ``(doc_id, marks)``: their starts and negated ends.

    A repeat is a run of windows that all occur earlier. It may be split into overlapping spans where its source changes.
    """
    height = window + _HASH_BYTES
    num_groups = _group_count(passages, _BYTES_PER_WORD * group_size)
    lengths, hot_prefixes = plan_prefixes(passages, window, group_size)

    def partition_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Dealt]:
        deduplicator = LocalDeduplicator(height)
        for batch in batches:
            leaves, prev_hashes, next_hashes = _build_suffix_leaves(batch, window)
            labels = leaves[:, :height]
            positions = leaves[:, height:]
            is_resolved = deduplicator.sift(leaves)[1]
            # A locally resolved window and a shuffled one don't count as adjacent, so each side emits its own bounds.
            has_next = (next_hashes != 0) & (is_resolved == np.roll(is_resolved, -1))
            has_prev = np.roll(has_next, 1)
            marks = _encode_repeat_bounds(
                positions[is_resolved & ~has_prev],
                positions[is_resolved & ~has_next],
                window,
            )
            pending = np.hstack(
                [
                    labels,
                    _as_bytes(next_hashes * has_next),
                    positions,
                    _as_bytes(prev_hashes * has_prev),
                ]
            )[~is_resolved]
            yield marks, pending, _prefix_keys(
                pending, lengths, hot_prefixes
            ) % num_groups

    def find_repeat_bounds(leaves: np.ndarray) -> np.ndarray:
        return _encode_repeat_bounds(
            *Subtree(leaves, height + _HASH_BYTES).maximal_repeats(), window
        )

    return _collect_subtree_marks(
        passages,
        partition_suffixes,
        find_repeat_bounds,
        height + 2 * _HASH_BYTES + _PLACE_BYTES,
    )


def _broadcast_marks_if_small(marks: DataFrame) -> DataFrame:
    return broadcast_if_small(marks, marks.agg(F.sum(F.size("marks"))).first()[0] or 0)


def _remove_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove the words in each repeat, along with their trailing whitespace."""
    words = split_words(texts)
    marks, text_starts, _ = _locate_marks(words, repeats)
    row_indices, starts, ends = _merge_spans(
        words, (text_starts + marks)[marks >= 0], (text_starts - marks)[marks < 0]
    )
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.text_bounds[row_indices + 1],
    )
    splits = np.column_stack([words.starts[starts], byte_ends]).ravel()
    keep_mask = np.repeat(
        np.arange(len(splits) + 1) % 2 == 0,
        np.diff(splits, prepend=0, append=len(words.data)),
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    bounds = (
        words.text_bounds
        - sizes_to_bounds(byte_ends - words.starts[starts])[span_offsets]
    )
    cleaned = binary_array(words.data[keep_mask], bounds).view(pa.string())
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[row_indices], ends - starts], ["start", "length"]
    )
    fields = {
        "text": pc.if_else(texts.is_valid(), cleaned, None),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_bounds(ends - starts)[span_offsets]),
        "removed": list_array(spans, span_offsets),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, group_size: int = 200_000
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one. Sequences are matched
    against the original input. Words are split on ASCII whitespace and compared exactly. ``group_size`` is the target
    number of suffixes per subtree; it doesn't affect the result.

    Returns the documents with ``text`` deduplicated, plus ``n_words`` (before removal), ``n_removed`` and ``removed``
    (the maximal spans, in words), which replace existing columns of those names. A null text stays null and has no
    words. Rows that share an id are deduplicated to the one with the greatest text, and rows with a null id are left
    unchanged. Texts of any length are searched in full, and empty input gives empty output.
    """
    documents = deduplicate_by_id(documents, "doc_id", "text")
    texts = documents.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    with working_tables(documents.sparkSession, "repeats") as persist_result:
        passages = materialize(
            _find_candidate_passages(texts, window, group_size), "passages"
        )
        repeats = persist_result(maximal_repeats(passages, window, group_size))

    @F.arrow_udf(f"struct<{_RESULT}>")
    def remove_repeats_udf(texts: pa.Array, marks: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_remove_repeats(texts[a:b], marks[a:b]) for a, b in slice_bounds(texts)]
        )

    marks_col = temp_column_name()
    marked = left_join_results(
        documents,
        F.col("doc_id"),
        _broadcast_marks_if_small(repeats).withColumnRenamed("marks", marks_col),
    )
    return with_struct_fields(
        marked, remove_repeats_udf.asNondeterministic()("text", marks_col), _RESULT
    ).drop(marks_col)
