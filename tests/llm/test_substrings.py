"""Tests for repeated-passage removal, compared with a brute-force sliding-window reference."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import substrings
from quotelake.llm.substrings import (
    LocalDeduplicator,
    maximal_repeats,
    plan_prefixes,
    remove_repeated_passages,
)
from quotelake.runtime import default_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, words_of


def expected_retained_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, retained = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = words_of(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained


@pytest.mark.parametrize("window, group_size", [(20, 200_000), (6, 40)])
def test_removed_words_match_brute_force(spark, window, group_size):
    shared = generate_words(0, 45)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 300,
        "a b c " * 40,
        " ".join(generate_words(1, 30_000, vocabulary=4)),
    ]
    texts += [
        "\n".join(
            generate_words(n, n) + shared[n % 9 : 19 + n] + generate_words(-n, n % 3)
        )
        for n in range(2, 40)
    ]
    texts += [" ".join(shared)] * 5 + [" ".join(shared).upper(), " ".join(shared[:19])]
    texts_by_id = {(index * 37) % 101 - 50: text for index, text in enumerate(texts)}
    cleaned = remove_repeated_passages(
        documents(spark, texts, list(texts_by_id)), window, group_size
    ).collect()
    expected = expected_retained_words(texts_by_id, window)
    assert {row.doc_id: words_of(row.text) for row in cleaned} == expected
    for row in cleaned:
        assert row.n_words == len(words_of(texts_by_id[row.doc_id]))
        assert (
            row.n_removed
            == row.n_words - len(expected[row.doc_id])
            == sum(span.length for span in row.removed)
        )
        assert row.n_removed or row.text == texts_by_id[row.doc_id]


def _find_repeated_passages(spark, texts: list[list[str]]):
    """Put each text in its own partition, so that only the per-group trees can detect repeats across texts."""
    docs_df = documents(spark, [" ".join(words) for words in texts]).withColumn(
        "start", F.lit(0)
    )
    return docs_df.repartitionById(len(texts), F.col("doc_id").cast("int"))


def test_trees_report_only_endpoints_of_each_maximal_repeat(spark):
    source, window = generate_words(0, 400), 5
    copied_spans = [(0, 400), (10, 15), (10, 14), (3, 300), (250, 400), (0, 7)]
    texts = [
        source,
        *[
            [f"a{n}", *source[start:end], f"z{n}"]
            for n, (start, end) in enumerate(copied_spans)
        ],
    ]
    texts += [source[100:140] + source[20:60], ["a3", *source[3:50]]]
    expected = {}
    for doc_id, words in enumerate(texts):
        prior_text = " | ".join(
            f" {' '.join(prior_words)} " for prior_words in texts[:doc_id]
        )
        prev_end = 0
        for start in range(len(words)):
            match_end = max(prev_end, start)
            while (
                match_end < len(words)
                and f" {' '.join(words[start : match_end + 1])} " in prior_text
            ):
                match_end += 1
            if match_end > prev_end and match_end - start >= window:
                expected.setdefault(doc_id, []).extend([start, -match_end])
            prev_end = match_end
    actual = maximal_repeats(
        _find_repeated_passages(spark, texts), window, group_size=200_000
    ).collect()
    assert {row.doc_id: sorted(row.marks) for row in actual} == {
        key: sorted(endpoints) for key, endpoints in expected.items()
    }


def test_local_deduplicator_emits_each_label_once_across_slices():
    deduplicator = LocalDeduplicator(height=1)
    emitted = []
    for slice_id in range(1, 50):
        leaves = np.array(
            [[label, *[0] * 11, slice_id] for label in (0, 0, slice_id)], np.uint8
        )
        emitted += leaves[~deduplicator.sift(leaves)[1], 0].tolist()
    assert emitted == list(range(50))


def test_exceeding_hot_prefix_limit_lengthens_all_prefixes_and_lists_none(
    spark, monkeypatch
):
    passages_df = _find_repeated_passages(
        spark, [generate_words(n, 3000, vocabulary=30) for n in range(2)]
    )
    lengths, hot_prefixes = plan_prefixes(passages_df, window=6, group_size=100)
    assert lengths == [1, 2] and len(hot_prefixes) > 10
    monkeypatch.setattr(substrings, "MAX_LISTED_PREFIXES", 10)
    lengths, hot_prefixes = plan_prefixes(passages_df, window=6, group_size=100)
    assert lengths == [2] and not len(hot_prefixes)


def test_small_batches_and_unlisted_prefixes_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "MAX_LISTED_PREFIXES", 2)
    texts_by_id = {
        (n * 53) % 211: " ".join(generate_words(n, n % 60, vocabulary=3))
        for n in range(150)
    }
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        cleaned = remove_repeated_passages(
            documents(spark, list(texts_by_id.values()), list(texts_by_id)), 8, 200
        ).collect()
    assert {
        row.doc_id: words_of(row.text) for row in cleaned
    } == expected_retained_words(texts_by_id, 8)


@pytest.mark.parametrize("texts", [[], [None, "", "too short"]])
def test_empty_input_and_short_texts_are_unchanged(spark, texts):
    cleaned = (
        remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [(row.text, row.n_removed) for row in cleaned] == [
        (text, 0) for text in texts
    ]


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    docs_df = documents(
        spark,
        ["a b c", "x\ta b c\ny", "a", "a b c", "a b c", "a b c"],
        [1, 2, 2, None, 3, 3],
    )
    docs_df = docs_df.withColumns(
        {"marks": F.lit("mine"), "n_words": F.lit("replaced"), "a.b": F.lit(1)}
    )
    cleaned = remove_repeated_passages(docs_df, window=3).orderBy("doc_id").collect()
    assert [(row.doc_id, row.text, row.n_words, row.marks) for row in cleaned] == [
        (None, "a b c", 3, "mine"),
        (1, "a b c", 3, "mine"),
        (2, "x\ty", 5, "mine"),
        (3, "", 3, "mine"),
    ]
    assert [tuple(span) for span in cleaned[2].removed] == [(1, 3)]
