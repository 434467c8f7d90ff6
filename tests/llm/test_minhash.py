"""Tests for near-duplicate groups, compared with brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from quotelake.llm.minhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_words,
    words_of,
)


def expected_groups(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, tuple[int, int, bool]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    links = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2)
        if (overlap := len(shingles_a & shingles_b))
        and 100 * overlap >= 80 * (len(shingles_a) + len(shingles_b) - overlap)
    ]
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in find_connected_components(list(texts), links).items()
    }


def replace_random_words(words: list[str], seed: int, num_edits: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"e{seed}" if position in positions else word
        for position, word in enumerate(words)
    )


def test_groups_match_brute_force_near_threshold_and_in_dense_clusters(spark):
    base = generate_words(0, 103)
    chain = generate_words(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        " ".join(base),
        " ".join(base[:83]),
        " ".join(base[21:]),
        " ".join(base).upper(),
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        replace_random_words(generate_words(2, 120), seed, 1 + seed % 4)
        for seed in range(200)
    ]
    texts += [
        " ".join(generate_words(3, 60) + generate_words(seed, 25))
        for seed in range(10, 110)
    ]
    random.Random(0).shuffle(texts)
    groups = near_duplicate_groups(
        documents(spark, texts), shingle_words=4, region_capacity=16
    ).collect()
    assert {row.doc_id: tuple(row[1:]) for row in groups} == expected_groups(
        dict(enumerate(texts)), 4
    )


def test_finds_isolated_pairs_just_above_threshold_among_templated_documents(spark):
    template = [f"t{n}" for n in range(203)]
    num_pairs = 1000

    def build_text(doc_id: int) -> str:
        """Build a text with 200 template shingles and 30 more. Pairs share 5 of the 30: Jaccard 205/255 vs. 200/260."""
        pair_id = doc_id // 2 if doc_id < 2 * num_pairs else doc_id
        return " ".join(
            [
                *template,
                *[f"p{pair_id}x{n}" for n in range(5)],
                *[f"d{doc_id}x{n}" for n in range(25)],
            ]
        )

    docs_df = documents(spark, [build_text(doc_id) for doc_id in range(3000)])
    groups = near_duplicate_groups(
        docs_df, shingle_words=4, region_capacity=16
    ).collect()
    assert len(groups) == 3000
    mismatches = [
        row
        for row in groups
        if row.component_id
        != row.doc_id - (row.doc_id % 2) * (row.doc_id < 2 * num_pairs)
    ]
    assert len(mismatches) == 0


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    docs_df = documents(
        spark, ["b", "b", "a", "b", "b", None, None], [5, 7, 7, None, 5, 8, 9]
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.select(F.lit("mine").alias("kept"), "*")
    )
    assert deduplicated_df.columns == ["kept", "doc_id", "text"]
    assert [tuple(row) for row in deduplicated_df.orderBy("doc_id").collect()] == [
        ("mine", None, "b"),
        ("mine", 5, "b"),
        ("mine", 8, None),
        ("mine", 9, None),
    ]
