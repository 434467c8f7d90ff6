"""Word splitting and hashing for Arrow text columns, vectorized with NumPy to avoid per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return mix64(left * _HASH_MULTIPLIER + right)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert ``sizes`` to consecutive start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all (start, size) pairs."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the row indices where any column changes value, including the first row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def slice_bounds(texts: pa.Array, limit: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Return row ranges of about ``limit`` bytes each. Texts are never split, so a long text can exceed the limit."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 16
    num_slices = max(round(sizes.sum() / limit), 1)
    starts = run_starts(
        sizes_to_bounds(sizes)[:-1] * num_slices // max(sizes.sum(), 1)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(texts)]))


def slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose ``text`` column is small enough to process at once."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"], limit):
            yield batch[start:end]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets that delimit each text. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_utf8_buffers``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent offsets in ``bounds``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


class Words:
    """Word spans ``data[starts[i]:ends[i]]`` in a batch of texts. Text ``t`` starts at word index ``bounds[t]``."""

    def __init__(
        self,
        data: np.ndarray,
        text_bounds: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        self.data = data
        self.text_bounds = text_bounds
        self.starts = starts
        self.ends = ends
        self.bounds = np.searchsorted(starts, text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram of ``length`` words within their text."""
        return np.arange(length, len(self) + length) <= np.repeat(
            self.bounds[1:], self.counts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's bytes that is deterministic across processes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = sizes.astype(np.uint64) * _HASH_MULTIPLIER
        pending = slice(None)
        for offset in range(0, _MAX_VECTORIZED_WORD_BYTES, 8):
            chunk = uint64_view[self.starts[pending] + offset]
            chunk &= _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = np.flatnonzero(sizes > offset + 8)
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def strings(self, indices: np.ndarray) -> list[str]:
        """Return the words at ``indices`` as Python strings."""
        sizes = self.ends[indices] - self.starts[indices]
        word_bytes = self.data[concat_ranges(self.starts[indices], sizes)]
        return (
            binary_array(word_bytes, sizes_to_bounds(sizes))
            .view(pa.string())
            .to_pylist()
        )


def split_words(texts: pa.Array, lower: bool = False, separators: bytes = b"") -> Words:
    """Split texts on ASCII whitespace (space, U+0009 to U+000D) and ``separators``, optionally lowercasing A-Z."""
    data, bounds = to_utf8_buffers(texts)
    if lower:
        data = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    in_word = (data != ord(" ")) & (data - np.uint8(9) > 4)
    for separator in separators:
        in_word &= data != separator
    is_start, is_end = in_word.copy(), in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_end[:-1] &= ~in_word[1:]
    non_empty = np.diff(bounds) > 0
    first_indices = bounds[:-1][non_empty]
    last_indices = bounds[1:][non_empty] - 1
    is_start[first_indices], is_end[last_indices] = (
        in_word[first_indices],
        in_word[last_indices],
    )
    return Words(data, bounds, np.flatnonzero(is_start), np.flatnonzero(is_end) + 1)


def sequence_hashes(
    hashes: np.ndarray, length: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each of ``starts`` (default: every word), zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    result = np.full(len(hashes if starts is None else starts), length, np.uint64)
    for offset in range(length):
        result *= _HASH_MULTIPLIER
        result += (
            padded[offset : offset + len(hashes)]
            if starts is None
            else padded[starts + offset]
        )
    return mix64(result)
