"""Test benchmark decontamination: the Hamming index against brute force, and detection of injected passages."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.decontamination import join_by_hamming_distance, flag_contaminated
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words


@pytest.mark.parametrize("radius", [4, 19])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), radius + n % 3 - 1))
        for fingerprint in items
        for n in range(30)
    ]

    def make_fingerprints_df(fingerprints: list[int], id_column: str):
        rows = [
            (index, 7, value - (value >> 63 << 64))
            for index, value in enumerate(fingerprints)
        ]
        return spark.createDataFrame(
            rows, f"{id_column} int, size int, fingerprint long"
        )

    actual = (
        join_by_hamming_distance(
            make_fingerprints_df(probes, "probe"),
            make_fingerprints_df(items, "item"),
            radius,
        )
        .select("probe", "item")
        .collect()
    )
    expected = [
        (p, i)
        for p, a in enumerate(probes)
        for i, b in enumerate(items)
        if (a ^ b).bit_count() <= radius
    ]
    assert sorted(map(tuple, actual)) == expected


def test_flags_injected_passages_but_not_clean_edge_cases(spark):
    long_item = generate_words(1, 80)
    short_item = generate_words(2, 8)
    items = [
        (1, " ".join(long_item)),
        (3, " ".join(short_item)),
        (2, " ".join(short_item) + "?"),
        (4, None),
        (5, "!"),
        (6, "Tiny item"),
    ]
    expected_leaks = {
        " ".join(generate_words(3, 20_000) + long_item + generate_words(4, 50)): (1, 1),
        ", ".join(long_item).upper(): (1, 1),
        " ".join(
            generate_words(5, 30) + long_item[:40] + ["changed"] + long_item[41:]
        ): (1, 1),
        "\n".join(short_item + generate_words(6, 9) + long_item): (3, 1),
        " ".join(generate_words(7, 9) + short_item): (2, 2),
        "tiny ITEM.": (1, 6),
        "a tiny item in a longer text": (1, 6),
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_item[:35] + generate_words(8, 60)),
        " ".join(reversed(long_item)),
        "a tiny other item",
    ]
    texts = [*expected_leaks, *clean_texts, *expected_leaks]
    documents_df = documents(
        spark, texts, [None, 1, 1, *range(len(texts) - 3)]
    ).withColumns({"key": F.lit(0), "item_id": F.lit("x")})
    flagged = flag_contaminated(
        documents_df, spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert len(flagged) == len(texts)
    for row in flagged:
        assert (row.contaminated, row.n_items, row.item_id, row.key) == (
            row.text in expected_leaks,
            *expected_leaks.get(row.text, (0, None)),
            0,
        )
        assert not row.contaminated or (
            0.85 < row.similarity < 1 if "changed" in row.text else row.similarity == 1
        )


def _max_cosine_similarity(doc_words: list[str], item_words: list[str]) -> float:
    def get_shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
        return {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size, 0) + 1)
        }

    def squared_norm(shingles: set[tuple[str, ...]]) -> int:
        return sum(min(len("".join(shingle)), 63) ** 2 for shingle in shingles)

    anchor_size = min(len(item_words), 5)
    shingle_size = min(max((len(item_words) + 1) // 8, 2), anchor_size)
    anchors = get_shingles(item_words, anchor_size)
    item_shingles = get_shingles(item_words, shingle_size)
    windows = [
        doc_words[start : start + len(item_words)] for start in range(len(doc_words))
    ]
    candidates = [
        get_shingles(window, shingle_size)
        for window in windows
        if get_shingles(window, anchor_size) & anchors
    ]
    return max(
        (
            squared_norm(item_shingles & shingles)
            / math.sqrt(squared_norm(item_shingles) * squared_norm(shingles))
            for shingles in candidates
        ),
        default=0,
    )


@pytest.mark.parametrize("radius", [4, 19])
def test_detection_matches_brute_force_and_tolerates_single_word_edits(spark, radius):
    rng = random.Random(0)
    items = [generate_words(size, size) for size in [5, 7, *range(15, 60)]]
    items += [
        items[-1][:50] + generate_words(1, 9),
        items[10][:20] + generate_words(2, 3),
    ]
    single_edit_items = [
        [*item[: len(item) // 2], "other", *item[len(item) // 2 + 1 :]]
        for item in items[2:]
    ]
    noisy_items = [
        [w if rng.random() > 0.04 else "x" for w in item if rng.random() > 0.02]
        for item in items * 3
    ]
    texts = [
        generate_words(-n - 100, n % 7) + passage + generate_words(n + 500, n % 5)
        for n, passage in enumerate(single_edit_items + noisy_items)
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    rows = flag_contaminated(
        documents(spark, [" ".join(text) for text in texts]), benchmark, radius=radius
    ).collect()
    for row in rows:
        similarities = [
            similarity
            for item in items
            if (similarity := _max_cosine_similarity(texts[row.doc_id], item)) >= 0.8
        ]
        assert (row.n_items, row.similarity) == (
            len(similarities),
            pytest.approx(max(similarities, default=None)),
        )
    assert all(row.contaminated for row in rows if row.doc_id < len(single_edit_items))
    assert 0 < sum(not row.contaminated for row in rows) < len(noisy_items)


def test_empty_benchmark_flags_no_documents(spark):
    flagged = flag_contaminated(
        documents(spark, EDGE_CASE_TEXTS),
        spark.createDataFrame([], "item_id long, text string"),
    )
    assert [row.contaminated for row in flagged.collect()] == [False] * len(
        EDGE_CASE_TEXTS
    )


def test_query_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_root
):
    data_dir = f"{sample_root}/sf0.01"
    items = [
        row.text.lower()
        for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    document_rows = queries.read_table(spark, data_dir, "documents").collect()
    expected_ids = {
        row.doc_id
        for row in document_rows
        if any(item in row.text.lower() for item in items)
    }
    result = queries.benchmark_leaks(spark, data_dir)
    assert (
        expected_ids
        and {row.doc_id for row in result.collect() if row.contaminated} == expected_ids
    )
