"""Compute exact token counts. Large documents are tokenized in parallel as overlapping chunks, then merged.

A chunk's tokens are unreliable near its edges, but correct between any two stable boundaries, which the tokenizer
provably never looks across. Adjacent chunks are merged at the first stable boundary in their overlap on which both
encodings agree. If an overlap has none, the document is retried with wider overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.frames import (
    WorkerSingleton,
    left_join_results,
    broadcast_if_small,
    content_key,
    temp_column_name,
    repartition_for_compute,
    working_tables,
)
from quotelake.llm.vocabularies import broadcast_tokenizer
from quotelake.llm.words import slice_bounds
from quotelake.runtime import materialize

_OVERLAP_GROWTH_FACTOR = 8
_CHUNK_SCHEMA = pa.schema(
    {"key": pa.binary(), "cut": pa.int64(), "start": pa.int64(), "text": pa.string()}
)
_BOUNDARY_MAP_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "cut": pa.int64(),
        "tokens": pa.int64(),
        "head": _BOUNDARY_MAP_TYPE,
        "tail": _BOUNDARY_MAP_TYPE,
    }
)


def _split_into_chunks(texts: DataFrame, chunk_size: int, overlap: int) -> DataFrame:
    """Split texts into chunks of ``chunk_size`` characters, extended by ``overlap`` on both sides.

    ``cut`` is the chunk's offset without the overlap, and ``start`` is the offset where its text actually begins.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start_row, end_row in slice_bounds(batch["text"]):
                chunks = [
                    {
                        **row,
                        "cut": offset,
                        "start": start,
                        "text": row["text"][start : offset + chunk_size + overlap],
                    }
                    for row in batch[start_row:end_row].to_pylist()
                    for offset in range(
                        0, max(len(row["text"]) - overlap, 1), chunk_size
                    )
                    for start in [max(offset - overlap, 0)]
                ]
                yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)

    chunks = texts.mapInArrow(
        split_batches, "key binary, cut long, start long, text string"
    )
    return repartition_for_compute(chunks.dropDuplicates(["key", "cut"]), "cut", "key")


def _encode_chunks(
    chunks: DataFrame, tokenizer: WorkerSingleton, chunk_size: int, overlap: int
) -> DataFrame:
    """Count each chunk's tokens, and map each stable boundary in its two overlaps to the token count before it."""

    def encode_chunk(chunk: dict) -> dict:
        backend = tokenizer.value.tokenizer
        text = chunk["text"]
        start = chunk["start"]
        token_starts, token_ends = (
            np.array(backend.offsets(text), np.int64).reshape(-1, 2).T
        )

        def find_boundaries(offset: int) -> list[tuple[int, int]]:
            overlap_range = range(
                max(offset - overlap - start, 0) + 1,
                min(offset + overlap - start, len(text)) - 1,
            )
            positions = np.array(
                [p for p in overlap_range if backend.is_boundary(text[p - 1], text[p])],
                np.int64,
            )
            tokens_before = np.searchsorted(token_starts, positions)
            between_tokens = np.append(0, token_ends)[tokens_before] <= positions
            return list(
                zip(
                    (positions + start)[between_tokens].tolist(),
                    tokens_before[between_tokens].tolist(),
                )
            )

        return {
            **chunk,
            "tokens": len(token_starts),
            "head": find_boundaries(chunk["cut"]),
            "tail": find_boundaries(chunk["cut"] + chunk_size),
        }

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start_row, end_row in slice_bounds(batch["text"]):
                yield pa.RecordBatch.from_pylist(
                    [
                        encode_chunk(chunk)
                        for chunk in batch[start_row:end_row].to_pylist()
                    ],
                    _ENCODED_SCHEMA,
                )

    return chunks.mapInArrow(
        encode_batches,
        "key binary, cut long, tokens long, head map<long, long>, tail map<long, long>",
    )


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Merge chunk counts into ``(key, n_tokens)``. The count is null if any overlap has no common boundary."""
    paired = encoded.withColumn(
        "next", F.lead("head").over(Window.partitionBy("key").orderBy("cut"))
    )
    boundary = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next")))
    delta = F.try_element_at("tail", boundary) - F.try_element_at("next", boundary)
    deltas = paired.select(
        "key",
        F.when(F.col("next").isNull(), F.col("tokens")).otherwise(delta).alias("gain"),
    )
    return deltas.groupBy("key").agg(
        F.when(F.count("gain") == F.count("*"), F.sum("gain")).alias("n_tokens")
    )


def _count_in_chunks(
    texts: DataFrame, tokenizer: WorkerSingleton, chunk_size: int, overlap: int
) -> DataFrame:
    chunk_size = max(chunk_size, 2 * overlap)
    counts = materialize(
        _merge_chunk_counts(
            _encode_chunks(
                _split_into_chunks(texts, chunk_size, overlap),
                tokenizer,
                chunk_size,
                overlap,
            )
        ),
        "splices",
    )
    failed_keys = counts.filter(F.col("n_tokens").isNull()).select("key")
    if failed_keys.isEmpty():
        return counts
    retry_texts = texts.join(broadcast_if_small(failed_keys), "key", "left_semi")
    return counts.dropna().union(
        _count_in_chunks(
            retry_texts, tokenizer, chunk_size, overlap * _OVERLAP_GROWTH_FACTOR
        )
    )


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_size: int = 32_768,
    overlap: int = 64,
) -> DataFrame:
    """Add ``n_tokens``: the count the tokenizer library gives for the full text, without adding special tokens.

    Texts larger than ``chunk_size`` bytes are split into chunks of that many characters, and their duplicates are
    encoded only once. Neither ``chunk_size`` nor ``overlap`` affects the counts. A null text has zero tokens. Every
    row is counted regardless of its id, and an existing ``n_tokens`` column is replaced.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    is_large = F.octet_length("text") > chunk_size
    with working_tables(documents.sparkSession, "token-counts") as persist_result:
        large_texts = documents.filter(is_large).select(
            content_key("text").alias("key"), "text"
        )
        large_counts = persist_result(
            _count_in_chunks(large_texts, tokenizer, chunk_size, overlap)
        )

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [tokenizer.value.count(texts[a:b]) for a, b in slice_bounds(texts)]
            )
        )

    key_col = temp_column_name()
    count_col = temp_column_name()
    counted = documents.withColumns(
        {
            key_col: F.when(is_large, content_key("text")),
            count_col: count_tokens_udf(F.when(~is_large, F.col("text"))),
        }
    )
    joined = left_join_results(
        counted, F.col(key_col), broadcast_if_small(large_counts)
    )
    return joined.withColumn("n_tokens", F.coalesce("n_tokens", count_col)).drop(
        key_col, count_col
    )
