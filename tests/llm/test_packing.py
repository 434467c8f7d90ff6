"""Tests for sequence packing: validity, packing efficiency and token round trips."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.genetic import Island
from quotelake.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_words,
)


def generate_triplet_lengths(num_bins: int) -> np.ndarray:
    """Generate triplets of lengths that exactly fill ``num_bins`` bins of size 1,000, a hard case for best fit."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def validate_and_count_sequences(pieces: list, capacity: int) -> int:
    """Assert that no sequence has gaps or exceeds ``capacity``, and return the number of sequences."""
    end_offsets: dict[int, int] = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_genetic_algorithm_beats_best_fit_and_keeps_packings_valid():
    island = Island(generate_triplet_lengths(40), 1000, np.random.default_rng(0))
    population = island.evolve([], births=300)
    assert all(
        0 < island.loads(packing).min() and island.loads(packing).max() <= 1000
        for packing in population
    )
    assert island.cost(population[0])[0] <= 42 < island.cost(island.founder(0))[0]


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """Return the optimal bin count by dynamic programming, minimizing (bin count, last bin's load) per subset."""

    def add_item(num_bins: int, load: int, length: int) -> tuple[int, int]:
        return (
            (num_bins, load + length)
            if load + length <= capacity
            else (num_bins + 1, length)
        )

    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        best.append(
            min(
                add_item(*best[subset ^ 1 << n], length)
                for n, length in enumerate(lengths)
                if subset >> n & 1
            )
        )
    return best[-1][0]


def test_genetic_algorithm_finds_optimum_where_best_fit_does_not():
    rng, num_hard_cases = np.random.default_rng(0), 0
    for _ in range(60):
        island = Island(rng.integers(20, 50, 12), 100, rng)
        optimum = fewest_bins(island.lengths.tolist(), 100)
        num_hard_cases += island.cost(island.founder(0))[0] > optimum
        assert (
            min(island.cost(island.evolve([], births=200)[0])[0] for _ in range(4))
            == optimum
        )
    assert num_hard_cases >= 5


def test_island_model_beats_best_fit_with_duplicate_rows_and_column_name_collisions(
    spark,
):
    lengths = generate_triplet_lengths(80)
    pieces_df = spark.createDataFrame(
        [(int(n),) for n in lengths], "length long"
    ).withColumn("offset", F.lit("clash"))
    packed = pack_pieces(
        pieces_df, 1000, shard_size=150, islands=3, epochs=3, births=80
    ).collect()
    assert sorted(row.length for row in packed) == sorted(lengths)
    best_fit = Island(lengths, 1000, np.random.default_rng(0))
    assert (
        validate_and_count_sequences(packed, 1000)
        < best_fit.cost(best_fit.founder(0))[0]
    )
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(pieces_df, 300)


def test_document_tokens_round_trip_through_assembled_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *[" ".join(generate_words(n, n)) for n in range(40)],
    ]
    doc_ids = [None, *range(1, len(texts))]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, texts, doc_ids), queries.PACKING_TOKENIZER, 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    pieces = packed_df.orderBy("piece").collect()
    for row in pieces:
        assert row.start == len(restored[row.doc_id]) == 64 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == {
        doc_id: [*token_ids, 1]
        for doc_id, token_ids in zip(
            doc_ids, get_reference_token_ids(queries.PACKING_TOKENIZER, texts)
        )
    }
    assert validate_and_count_sequences(pieces, 64) == len(sequences)


def test_packing_plan_includes_checksum_of_each_piece(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(0, 3000))]
    expected = {
        (doc_id, start): zlib.crc32(
            np.array([*token_ids, 1], "<u4")[start : start + 4096]
        )
        for doc_id, token_ids in enumerate(
            get_reference_token_ids(queries.PACKING_TOKENIZER, texts)
        )
        for start in range(0, len(token_ids) + 1, 4096)
    }
    plan = queries.build_packing_plan(documents(spark, texts)).collect()
    assert (
        len(plan) > len(texts)
        and {(row.doc_id, row.start): row.ids_crc32 for row in plan} == expected
    )


def test_packed_sequences_query_reaches_lower_bound_on_sample_data(spark, sample_root):
    pieces = queries.packed_sequences(spark, f"{sample_root}/sf0.01").collect()
    assert validate_and_count_sequences(pieces, 4096) == -(
        -sum(row.length for row in pieces) // 4096
    )
