"""Pretrained tokenizer wrappers that split text at boundaries guaranteed not to affect tokenization.

A segment between two safe boundaries has the same tokens regardless of context. This lets a worker encode each
distinct word once and cache the result, and allows the chunks of a large document to be concatenated. An
unrecognized tokenizer has no known safe boundaries and always receives whole texts.
"""

from __future__ import annotations

import json
import os
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from quotelake.llm.frames import WorkerSingleton
from quotelake.llm.words import (
    Words,
    sizes_to_bounds,
    concat_ranges,
    split_words,
    to_utf8_buffers,
)

MAX_CACHED_IDS = 8_000_000
_ENCODE_BATCH_SIZE = 4096
_SPACE_MARK = "▁"
# Split pattern and normalizers used by tokenizers that drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def _pretokenize(texts: pa.Array, split_on_spaces: bool) -> Words:
    """Keep texts whole, or split before each space that follows a visible character and is not the last byte."""
    data, bounds = to_utf8_buffers(texts)
    is_start = np.zeros(len(data), bool)
    if split_on_spaces:
        padded = np.concatenate([np.zeros(3, np.uint8), data])
        # These UTF-8 lead bytes may start a non-ASCII space or the SentencePiece space marker.
        maybe_after_space = (padded[1:-2] == 0xC2) | (padded[:-3] - np.uint8(0xE1) < 3)
        is_start = (data == ord(" ")) & (padded[2:-1] > ord(" ")) & ~maybe_after_space
    non_empty = np.diff(bounds) > 0
    is_start[bounds[1:][non_empty] - 1] = False
    is_start[bounds[:-1][non_empty]] = True
    offsets = np.append(np.flatnonzero(is_start), len(data))
    return Words(data, bounds, offsets[:-1], offsets[1:])


class _SentencePieceBackend:
    """SentencePiece backend. Without normalization, it is safe to split a character pair that occurs in no piece."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        self.joined = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }
        probe = "  A  ﬁ\t"
        self.literal = self.library.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        self.by_words = self.literal and not any(
            pair[0] != pair[1] == _SPACE_MARK for pair in self.joined
        )

    def units(self, texts: pa.Array) -> Words:
        """Split texts into segments, each with a leading space that represents SentencePiece's dummy prefix."""
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
        return _pretokenize(prefixed, self.by_words)

    def encode(self, segments: list[str]) -> list[list[int]]:
        return self.library.encode([segment[1:] for segment in segments], num_threads=1)

    def offsets(self, text: str) -> list[tuple[int, int]]:
        return self.library.encode_as_offset_mapping(text)["offsets"]

    def is_boundary(self, before: str, after: str) -> bool:
        return (
            self.literal
            and (before + after).replace(" ", _SPACE_MARK) not in self.joined
        )


class _HuggingFaceBackend:
    """``tokenizers`` backend. With a known pre-tokenizer, a space after a visible character is a safe boundary."""

    def __init__(self, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(model)
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(model)
        pre_tokenizer = config["pre_tokenizer"] or {}
        steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        added = config["added_tokens"]
        is_safe = not any(
            token["lstrip"] or token["rstrip"] or len(token["content"].split()) != 1
            for token in added
        )
        is_safe &= (
            steps[-1].get("type") == "ByteLevel" and not steps[-1]["add_prefix_space"]
        )
        word_split = {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        normalizers = (config["normalizer"] or {}).get("normalizers")
        self.drops_spaces = (
            is_safe and steps[:-1] == [word_split] and normalizers == _WORD_NORMALIZERS
        )
        self.keeps_spaces = (
            is_safe
            and len(steps) == 1
            and steps[0].get("use_regex", True)
            and not config["normalizer"]
        )

    def units(self, texts: pa.Array) -> Words:
        return (
            split_words(texts)
            if self.drops_spaces
            else _pretokenize(texts, self.keeps_spaces)
        )

    def encode(self, segments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.library.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]

    def offsets(self, text: str) -> list[tuple[int, int]]:
        return self.library.encode(text, add_special_tokens=False).offsets

    def is_boundary(self, before: str, after: str) -> bool:
        return (
            (self.drops_spaces or self.keeps_spaces)
            and after == " "
            and not before.isspace()
        )


class Encoder:
    """Caching encoder that returns the same ids as the underlying tokenizer, without adding special tokens."""

    def __init__(self, suffix: str, model: bytes):
        self.tokenizer = (
            _SentencePieceBackend(model)
            if suffix == ".model"
            else _HuggingFaceBackend(model)
        )
        self._forget()

    def _forget(self) -> None:
        self._keys, self._entries = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._bounds, self._ids = np.zeros(1, np.int32), np.zeros(0, np.uint32)

    def _entries_of(self, segments: Words) -> np.ndarray:
        """Return the cache index of each segment, encoding and caching any misses."""
        if len(self._ids) + len(self._keys) > MAX_CACHED_IDS:
            self._forget()
        codes, keys = pd.factorize(segments.hashes(), sort=True)
        unique_indices = np.empty(len(keys), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        positions = np.searchsorted(self._keys, keys)
        missing = positions == np.searchsorted(self._keys, keys, side="right")
        entries = np.empty(len(keys), np.int32)
        entries[~missing], entries[missing] = self._entries[positions[~missing]], len(
            self._keys
        ) + np.arange(missing.sum())
        if missing.any():
            batches = np.array_split(
                unique_indices[missing], missing.sum() // _ENCODE_BATCH_SIZE + 1
            )
            arrays = [
                pa.array(
                    self.tokenizer.encode(segments.strings(batch)),
                    pa.list_(pa.uint32()),
                )
                for batch in batches
            ]
            encoded = pa.concat_arrays(arrays)
            self._bounds = np.concatenate(
                [self._bounds, encoded.offsets.to_numpy()[1:] + self._bounds[-1]]
            )
            self._ids = np.concatenate([self._ids, encoded.flatten().to_numpy()])
            self._keys = np.insert(self._keys, positions[missing], keys[missing])
            self._entries = np.insert(
                self._entries, positions[missing], entries[missing]
            )
        return entries[codes]

    def _locate(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        segments = self.tokenizer.units(texts)
        entries = self._entries_of(segments)
        starts = self._bounds[entries]
        sizes = self._bounds[entries + 1] - starts
        return starts, sizes, sizes_to_bounds(sizes)[segments.bounds]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Nulls are treated as empty."""
        return np.diff(self._locate(texts)[2])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        starts, sizes, bounds = self._locate(texts)
        return self._ids[concat_ranges(starts, sizes)], bounds


def broadcast_tokenizer(spark: SparkSession, file: str) -> WorkerSingleton:
    """Provide one ``Encoder`` per worker from a ``.json`` or ``.model`` file on the machine that submits the job.

    A bare file name is resolved against the directory in the TOKENIZER_DIR environment variable.
    """
    path = (
        Path(file)
        if os.path.dirname(file)
        else Path(os.environ["TOKENIZER_DIR"]) / file
    )
    if path.suffix not in (".json", ".model"):
        raise ValueError(
            f"{file} is neither a tokenizers .json nor a SentencePiece .model file"
        )
    return WorkerSingleton(spark, partial(Encoder, path.suffix, path.read_bytes()))
