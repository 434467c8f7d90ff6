"""Test collocation mining against a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotelake.llm import collocations
from quotelake.llm.collocations import mine_collocations
from tests.llm.corpora import EDGE_CASE_TEXTS

SCHEMA = "lang string, text string"


def score_phrases_brute_force(
    rows: list[tuple], top: int, min_count: int
) -> list[tuple]:
    counts_by_lang, ranked = defaultdict(Counter), []
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            ngrams = (
                words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, freq in counts_by_lang.items():
        candidates = [
            phrase for phrase in freq if len(phrase) > 1 and freq[phrase] >= min_count
        ]
        nested_bigrams = {
            bigram
            for p in candidates
            if len(p) == 3
            for bigram in (p[:2], p[1:])
            if 100 * freq[p] >= 50 * freq[bigram]
        }
        total_words, scored = (
            sum(count for phrase, count in freq.items() if len(phrase) == 1),
            [],
        )
        for p in set(candidates) - nested_bigrams:
            score, k = min(
                (10**6 * freq[p] ** 2 // (freq[p[:k]] * freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (" ".join(p), freq[p], freq[p[:k]], freq[p[k:]], total_words, score)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return sorted(ranked)


def corpus() -> list[tuple]:
    rng = random.Random(5)
    phrases = [
        " ".join(f"W{rng.randrange(60)}" for _ in range(rng.choice([1, 1, 2, 3, 4])))
        for _ in range(80)
    ]
    separators = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\v", "?!", " ;"]

    def generate_text(num_phrases: int) -> str:
        return "".join(
            phrases[int(80 * rng.random() ** 2)] + rng.choice(separators)
            for _ in range(num_phrases)
        )

    rows = [
        (rng.choice(["en", "en", "de", "und", "", None]), generate_text(40))
        for _ in range(300)
    ]
    tied_rows = [
        ("tie", f"{prefix}x {prefix}y." * 3)
        for prefix in ["b", "a", "é", "😀", "￮", "Z", "É", "c"]
    ]
    edge_case_rows = [
        ("odd", text) for text in [*EDGE_CASE_TEXTS, "la la la la la"]
    ] * 3
    return [
        *rows,
        *rows[:20],
        *tied_rows,
        *edge_case_rows,
        ("en", generate_text(30_000)),
        ("rare", "said once"),
        ("mute", None),
    ]


@pytest.mark.parametrize("top, first_wave", [(2000, 32_000), (7, 1)])
def test_collocations_match_brute_force(spark, top, first_wave):
    conflicting_columns = {
        name: F.lit("clash") for name in ("key", "language", "score", "odd`.name")
    }
    documents = (
        spark.createDataFrame(corpus(), SCHEMA)
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    result = mine_collocations(documents, top, min_count=3, first_wave=first_wave)
    assert sorted(map(tuple, result.collect())) == score_phrases_brute_force(
        corpus(), top, min_count=3
    )


def test_prunes_most_bigrams_and_stays_exact_with_saturated_prefilter(
    spark, monkeypatch
):
    original_expand = collocations._expand
    expanded_counts = []
    frontier_sizes = []

    def spy_expand(batch, bigrams, *args):
        expanded_counts.append(batch.count())
        frontier_sizes.append(bigrams.count())
        return original_expand(batch, bigrams, *args)

    monkeypatch.setattr(collocations, "_expand", spy_expand)
    monkeypatch.setattr(collocations, "_SCREEN_CELLS", 1)
    result = mine_collocations(
        spark.createDataFrame(corpus(), SCHEMA), top=3, min_count=3, first_wave=12
    )
    assert sorted(map(tuple, result.collect())) == score_phrases_brute_force(
        corpus(), top=3, min_count=3
    )
    assert sum(expanded_counts) < frontier_sizes[0] / 10


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    counts = [
        (10**13, 10**13, 10**13 + 1),
        (3 * 10**12, 9 * 10**12, 10**13),
        (1, 10**15, 10**15),
    ]
    scored = spark.createDataFrame(counts, "a long, l long, r long").select(
        collocations._score_split(1, "l", "r")["score"]
    )
    assert [score for (score,) in scored.collect()] == [999_999, 100_000, 0]


@pytest.mark.parametrize("rows", [[], [("en", None), (None, "too short")]])
def test_returns_empty_result_without_candidates(spark, rows):
    result = mine_collocations(spark.createDataFrame(rows, SCHEMA))
    assert result.count() == 0 and result.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]
