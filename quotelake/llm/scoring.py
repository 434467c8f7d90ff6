"""Train a backoff n-gram model on a corpus, and score documents by running its automaton over them.

All counts are exact and cover all training text, and the model includes every n-gram that meets a fixed minimum count,
regardless of corpus size. Its states stay in a sharded DataFrame and are never broadcast or collected. Each block of
texts looks up the distinct states it needs, builds an automaton from them, and traverses it.

Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end-of-text token. Words and n-grams are
identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.llm import tallies
from quotelake.llm.automaton import STATE_DTYPE, BackoffAutomaton, mass
from quotelake.llm.frames import working_tables
from quotelake.llm.tallies import (
    SHARDED_SCHEMA,
    NGRAM_DTYPE,
    repartition_by_shard,
    partition_records,
    pack,
    unpack,
)
from quotelake.llm.words import (
    sizes_to_bounds,
    list_array,
    pair_hashes,
    run_starts,
    slices,
    split_words,
    to_utf8_buffers,
)
from quotelake.runtime import create_scratch_folder, scratch_scope

_BEGIN, _END = 1, 2
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_RECORDS_PER_ROW = 30_000
_TEXT_BYTES_PER_SHARD = 32 << 20
# Score the texts in several passes, so that only a fraction of their state lookup requests is on disk at a time.
_SCORING_PASSES = 5


@dataclass(frozen=True)
class NgramModel:
    """All unigrams, plus n-grams up to ``order`` with count >= ``cutoff``, as compressed, sharded ``states``."""

    tokens: int
    denominator: int
    order: int
    cutoff: int
    shards: int
    states: DataFrame


def _materialize_large_rows(df: DataFrame, folder: str) -> DataFrame:
    """Write 1-2 MB rows to Parquet and read them back. Small row groups avoid buffering hundreds of them."""
    options = {
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    df.write.options(**options).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _build_token_blocks(texts: DataFrame) -> DataFrame:
    """Tokenize and hash the texts once. Each ``block`` has a vocabulary (``words``) and indices into it (``symbols``).

    Each text is wrapped in begin and end markers. Other columns become arrays with one element per text.
    """
    passthrough_schema = texts.drop("text").schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], lower=True)
            bounds = sizes_to_bounds(words.counts + 2)
            token_hashes = np.full(bounds[-1], _END, np.uint64)
            token_hashes[bounds[:-1]] = _BEGIN
            token_hashes[np.arange(len(words)) + 2 * words.owners() + 1] = (
                words.hashes()
            )
            symbols, vocabulary = pd.factorize(token_hashes)
            arrays = {
                name: list_array(batch[name], np.array([0, len(batch)]))
                for name in passthrough_schema.names
            }
            yield pa.record_batch(
                {
                    "words": pack(vocabulary),
                    "symbols": pack(symbols.astype(np.int32)),
                    **arrays,
                }
            )

    null_binary = F.lit(None).cast("binary")
    template = texts.select(
        null_binary.alias("words"),
        null_binary.alias("symbols"),
        *[F.array(n).alias(n) for n in passthrough_schema.names],
    )
    blocks = texts.mapInArrow(encode, template.schema.toNullable()).withColumn(
        "block", F.monotonically_increasing_id()
    )
    return _materialize_large_rows(
        blocks, create_scratch_folder(texts.sparkSession, "blocks")
    )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _iter_ngrams(
    block: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield each position's n-gram key, prefix and suffix, and whether it lies within one text."""
    words = unpack(block["words"], np.uint64)
    symbols = unpack(block["symbols"], np.int32)
    keys = pair_hashes(np.zeros_like(words), words).take(symbols)
    continues_text = symbols != symbols[0]
    within_text = np.ones(len(symbols), bool)
    yield keys, np.broadcast_to(np.uint64(0), len(symbols)), words.take(
        symbols
    ), within_text
    while True:
        prefixes = keys[:-1]
        suffixes = keys[1:]
        continues_text = continues_text[1:]
        keys = pair_hashes(prefixes, suffixes)
        within_text = within_text[:-1] & continues_text
        yield keys, prefixes, suffixes, within_text


def _compress_states(sharded: pa.RecordBatch) -> pa.RecordBatch:
    """Compress sharded states for storage and shuffling. Most have no arcs, so they shrink to about a quarter."""
    records = [
        zstandard.compress(records, 1) for records in sharded["records"].to_pylist()
    ]
    return pa.record_batch(
        {"shard": sharded["shard"], "records": pa.array(records, pa.binary())}
    )


def _decompress_states(stored: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "records": pa.array(
                map(zstandard.decompress, stored["records"].to_pylist()), pa.binary()
            )
        }
    )


def _distinct(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return sorted_keys[run_starts(sorted_keys)]


def _count(
    blocks: DataFrame, length: int, bucket: int, min_count: int, num_shards: int
) -> DataFrame:
    """Count one of ``length`` n-gram hash buckets, returning sharded states and ``arcs`` with count >= ``min_count``.

    Longer n-grams repeat less, so counting one bucket at a time keeps their shuffles as small as the unigram shuffle.
    """

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_rows(batches):
            keys, prefixes, suffixes, within_text = next(
                islice(_iter_ngrams(block), length - 1, None)
            )
            selected = np.flatnonzero(
                within_text & (keys.astype(np.uint16) % length == bucket)
            )
            yield tallies.count_ngrams(
                prefixes[selected], suffixes[selected], num_shards
            )

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, keys = tallies.aggregate_shard(
            batches, NGRAM_DTYPE, tallies.gram_keys, "count"
        )
        frequent = np.flatnonzero(ngrams["count"] >= min_count)
        for start in range(0, len(frequent), _RECORDS_PER_ROW):
            selected = frequent[start : start + _RECORDS_PER_ROW]
            arcs = ngrams.take(selected)
            states = np.zeros(len(selected), STATE_DTYPE)
            states["key"], states["count"] = keys[selected], arcs["count"]
            word_counts = arcs["count"][(arcs["suffix"] != _BEGIN) & (length == 1)]
            extra_columns = {
                "arcs": pack(arcs if length > 1 else arcs[:0]),
                "tokens": [word_counts.sum()],
                "words": [len(word_counts)],
            }
            sharded = _compress_states(
                partition_records(states, states["key"], num_shards)
            )
            yield pa.record_batch(
                {
                    "shard": sharded["shard"],
                    "records": sharded["records"],
                    **extra_columns,
                }
            )

    partial_counts = repartition_by_shard(
        blocks.mapInArrow(count_per_block, SHARDED_SCHEMA), num_shards
    )
    counts = partial_counts.mapInArrow(
        aggregate_counts, f"{SHARDED_SCHEMA}, arcs binary, tokens long, words long"
    )
    block_id = F.xxhash64(F.lit(length), F.lit(bucket), F.monotonically_increasing_id())
    return counts.withColumns({"length": F.lit(length), "block": block_id})


def _map_blocks_with_states(
    blocks: DataFrame,
    get_lookup_keys: Callable[[pa.RecordBatch], np.ndarray],
    states: DataFrame,
    num_shards: int,
    process_block: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``process_block`` to each materialized block and the ``states`` that match its lookup keys.

    Keys are deduplicated per block. Each shard holds its states in memory and streams the lookup requests.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_rows(batches):
            keys = _distinct(get_lookup_keys(block))
            request_rows = partition_records(keys, keys, num_shards)
            yield request_rows.append_column(
                "block", pa.repeat(block["block"][0], len(request_rows))
            )

    def look_up_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [np.empty(0, np.uint8)]
        shard_states = None
        index = None
        for batch in batches:
            state_rows = batch[: batch["block"].null_count]
            request_rows = batch[batch["block"].null_count :]
            if len(state_rows):
                chunks.append(
                    unpack(_decompress_states(state_rows)["records"], np.uint8)
                )
            if len(request_rows):
                if shard_states is None:
                    shard_states = np.concatenate(chunks).view(STATE_DTYPE)
                    chunks = None
                    index = pd.Index(shard_states["key"].copy())
                indices = index.get_indexer(unpack(request_rows["records"], np.uint64))
                bounds = sizes_to_bounds(indices >= 0)[
                    to_utf8_buffers(request_rows["records"])[1] // 8
                ]
                yield pa.record_batch(
                    {
                        "asker": request_rows["block"],
                        "records": pack(
                            shard_states.take(indices[indices >= 0]), bounds
                        ),
                    }
                )

    def process_cogroup(block: pa.Table, responses: pa.Table) -> pa.Table:
        return process_block(block, unpack(responses["records"], STATE_DTYPE))

    requests = blocks.mapInArrow(build_requests, f"{SHARDED_SCHEMA}, block long")
    colocated = repartition_by_shard(
        requests.unionByName(
            states.select("shard", "records"), allowMissingColumns=True
        ),
        num_shards,
    )
    responses = colocated.sortWithinPartitions(F.asc_nulls_first("block")).mapInArrow(
        look_up_states, "asker long, records binary"
    )
    grouped_blocks = blocks.repartition(num_shards, "block").groupBy("block")
    return grouped_blocks.cogroup(
        responses.repartition(num_shards, "asker").groupBy("asker")
    ).applyInArrow(process_cogroup, schema)


def _with_arc_masses(counts: DataFrame, num_shards: int) -> DataFrame:
    """Add outgoing arc masses to the states in ``counts``, pre-aggregating by source state before the shuffle."""

    def compute_masses(block: pa.Table, suffix_states: np.ndarray) -> pa.Table:
        arcs = unpack(block["arcs"], NGRAM_DTYPE)
        length = block["length"][0].as_py()
        suffix_counts = suffix_states["count"][
            pd.Index(suffix_states["key"]).get_indexer(arcs["suffix"])
        ]
        sources = np.zeros(len(arcs), STATE_DTYPE)
        sources["key"] = arcs["prefix"]
        sources["taken"], sources["below"] = mass(arcs["count"], length), mass(
            suffix_counts, length - 1
        )
        return pa.table(
            _compress_states(
                partition_records(
                    *tallies.sum_by_key(sources, sources["key"], "taken", "below"),
                    num_shards,
                )
            )
        )

    def merge_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressed = map(_decompress_states, _iter_single_rows(batches))
        states, _ = tallies.aggregate_shard(
            decompressed,
            STATE_DTYPE,
            lambda chunk: chunk["key"].copy(),
            "count",
            "taken",
            "below",
        )
        for start in range(0, len(states), _RECORDS_PER_ROW):
            chunk = states[start : start + _RECORDS_PER_ROW]
            yield _compress_states(partition_records(chunk, chunk["key"], num_shards))

    blocks = counts.where(F.col("length") > 1).select("arcs", "length", "block")
    masses = _map_blocks_with_states(
        blocks,
        lambda block: unpack(block["arcs"], NGRAM_DTYPE)["suffix"],
        counts,
        num_shards,
        compute_masses,
        SHARDED_SCHEMA,
    )
    masses = _materialize_large_rows(
        masses, create_scratch_folder(counts.sparkSession, "masses")
    )
    return repartition_by_shard(
        masses.union(counts.select("shard", "records")), num_shards
    ).mapInArrow(merge_states, SHARDED_SCHEMA)


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def train_ngram_model(
    documents: DataFrame, order: int = 3, min_count: int = 2
) -> NgramModel:
    """Train on the full ``text`` of every row, including duplicates. A null or empty text adds only its end token.

    An n-gram becomes a state if it occurs at least ``min_count`` times; unigrams are always kept. Empty input produces
    an empty model, in which every token has a probability of one.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    model_dir = create_scratch_folder(spark, "model")
    with working_tables(spark, "ngrams"):
        num_shards = tallies.shard_count(texts, _TEXT_BYTES_PER_SHARD)
        counts_dir = create_scratch_folder(spark, "counts")
        with scratch_scope():
            blocks = _build_token_blocks(texts)
            bucket_specs = [
                (n, bucket, 1 if n == 1 else min_count)
                for n in range(1, order + 1)
                for bucket in range(n)
            ]
            counts = _union(
                [
                    _materialize_large_rows(
                        _count(blocks, *spec, num_shards), f"{counts_dir}/{n}"
                    )
                    for n, spec in enumerate(bucket_specs)
                ]
            )
        num_tokens, vocab_size = (
            total or 0 for total in counts.agg(F.sum("tokens"), F.sum("words")).first()
        )
        states = _materialize_large_rows(
            _with_arc_masses(counts, num_shards), model_dir
        )
    return NgramModel(
        num_tokens, num_tokens + vocab_size + 1, order, min_count, num_shards, states
    )


def _build_automaton(
    block: pa.Table, states: np.ndarray, order: int, denominator: int
) -> BackoffAutomaton:
    """Build from ``states`` the part of the model that a block's texts can reach. Unseen words have a count of 0."""
    hashes = unpack(block["words"], np.uint64)
    symbols = unpack(block["symbols"], np.int32)
    index = pd.Index(states["key"].copy())
    indices = index.get_indexer(pair_hashes(np.zeros_like(hashes), hashes))
    unigrams = np.zeros(len(hashes), STATE_DTYPE)
    unigrams.put(np.flatnonzero(indices >= 0), states.take(indices[indices >= 0]))
    automaton = BackoffAutomaton(unigrams, int(symbols[0]), denominator, len(states))
    state_at = symbols + 1
    for keys, *_ in islice(_iter_ngrams(block), 1, order):
        can_extend = (
            automaton.has_arcs.take(state_at[:-1])
            & (state_at[:-1] > 0)
            & (state_at[1:] > 0)
        )
        starts = np.flatnonzero(can_extend)
        indices = index.get_indexer(keys[starts])
        position_by_state = np.full(len(states) + 1, -1, np.int32)
        state_ids = np.zeros(len(states) + 1, np.int32)
        position_by_state[indices] = starts
        matched = np.flatnonzero(position_by_state[:-1] >= 0)
        positions = position_by_state[matched]
        last_symbols = symbols[positions + automaton.order]
        state_ids[matched] = automaton.extend(
            states.take(matched),
            state_at[positions],
            last_symbols,
            state_at[positions + 1],
        )
        state_at = np.zeros(len(keys), np.int32)
        state_at[starts] = state_ids[indices]
    return automaton


def score_documents(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Return the documents with ``text`` dropped and its base-10 log probability added as ``score``.

    ``base_score`` is the log probability under the add-one unigram model, ``n_tokens`` includes the end token, and
    ``n_known`` counts the tokens seen in training. These replace columns of the same names. Every row is scored
    independently, regardless of id, and without truncation. Null text is scored as empty; empty input returns no rows.
    """
    order = model.order
    denominator = model.denominator
    score_schema = StructType.fromDDL(_SCORE_SCHEMA)

    def get_ngram_keys(block: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(
            [
                keys[within_text]
                for keys, _, _, within_text in islice(_iter_ngrams(block), order)
            ]
        )

    def score_block(block: pa.Table, states: np.ndarray) -> pa.Table:
        automaton = _build_automaton(block, states, order, denominator)
        symbols = unpack(block["symbols"], np.int32)
        is_token = (symbols != automaton.begin).astype(np.int64)
        is_known = is_token * (automaton.counts[symbols + 1] > 0)
        token_metrics = [
            is_token,
            is_known,
            automaton.weights[symbols + 1],
            automaton.traverse(symbols),
        ]
        sums = [
            np.add.reduceat(metric, np.flatnonzero(1 - is_token))
            for metric in token_metrics
        ]
        return pa.table(
            [*sums, block["row"].combine_chunks().flatten()],
            [*score_schema.names, "row"],
        )

    row = F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    texts = documents.drop(*score_schema.names).select("text", row)
    scored = []
    schema = StructType([*score_schema, texts.schema.toNullable()["row"]])
    with working_tables(documents.sparkSession, "scores") as materialize:
        for pass_index in range(_SCORING_PASSES):
            with scratch_scope():
                blocks = _build_token_blocks(
                    texts.where(
                        F.pmod(F.xxhash64("text"), F.lit(_SCORING_PASSES)) == pass_index
                    )
                )
                scored.append(
                    materialize(
                        _map_blocks_with_states(
                            blocks,
                            get_ngram_keys,
                            model.states,
                            model.shards,
                            score_block,
                            schema,
                        )
                    )
                )
    return _union(scored).select("row.*", *score_schema.names).drop("text")
