"""Integration tests for the pipeline stages, and empty-input tests for every query."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotelake.llm import queries
from quotelake.llm.frames import deduplicate_by_id
from quotelake.llm.language import train_language_model
from quotelake.runtime import materialize
from tests.llm.corpora import get_reference_token_ids

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
QUERIES = [
    queries.benchmark_leaks,
    queries.repeated_passages,
    queries.similar_embeddings,
    queries.document_languages,
    queries.packed_sequences,
    queries.url_verdicts,
    queries.near_duplicates,
    queries.token_counts,
    queries.document_scores,
    queries.archived_pages,
    queries.top_collocations,
    queries.document_shards,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def generate_synthetic_text(alphabet: str, seed: int, num_words: int) -> str:
    """Generate text in a synthetic language of random five-letter words drawn from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    base_text = generate_synthetic_text("abcd", 0, 200)
    passage = generate_synthetic_text("abcd", 1, 60)
    benchmark_text = generate_synthetic_text("wxyz", 2, 30)
    texts = {
        0: base_text,
        1: None,
        2: "12 34 !!",
        3: base_text + " abcda",
        4: f"{generate_synthetic_text('abcd', 3, 100)} {passage}",
        5: f"{passage} {generate_synthetic_text('abcd', 4, 100)}",
        6: passage,
        7: f"{generate_synthetic_text('wxyz', 5, 100)} {benchmark_text}",
        8: generate_synthetic_text("wxyz", 6, 9000),
        None: generate_synthetic_text("wxyz", 7, 50),
    }
    rows = [
        (doc_id, text, text and "ax"["w" in text], None, text and len(text))
        for doc_id, text in texts.items()
    ]
    docs_df = spark.createDataFrame([*rows, rows[0]], TABLES["documents"])
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("score", "n_words", "kept", "key", "length")}
    )
    spark.createDataFrame([(1, benchmark_text)], TABLES["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    schema, remaining_ids = docs_df.dtypes, set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{1, 2}, {3}, {6}, {7}]
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        remaining_ids -= dropped_ids
        assert (
            docs_df.dtypes == schema
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        ), name
    for row in docs_df.collect():
        assert row.text == (
            generate_synthetic_text("abcd", 4, 100)
            if row.doc_id == 5
            else texts[row.doc_id]
        )
        assert (row.n_chars, row.score, row.n_words) == (len(row.text), "mine", "mine")
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(
            spark, docs_df, str(tmp_path)
        ).collect()
    } == remaining_ids


def test_language_filter_without_labels_or_model_only_drops_documents_without_letters(
    spark, caplog
):
    docs_df = spark.createDataFrame(
        [(1, "some words", None), (2, "12 !", None)],
        "doc_id long, text string, lang string",
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    ] == [1]
    assert "no language is rejected" in caplog.text


def test_deduplicate_by_id_handles_special_characters_in_column_names(spark):
    docs_df = spark.createDataFrame(
        [(1, "a", 5), (1, "b", 6)], ["doc_id", "text", "odd`.name"]
    )
    assert [
        row.asDict() for row in deduplicate_by_id(docs_df, "doc_id", "text").collect()
    ] == [docs_df.tail(1)[0].asDict()]


def test_pipeline_cleans_and_packs_unlabelled_crawl(spark, tmp_path):
    examples = [
        (generate_synthetic_text(alphabet, seed, 60), alphabet)
        for alphabet in ("abcd", "wxyz")
        for seed in range(5)
    ]
    model = train_language_model(
        spark.createDataFrame(examples, "text string, lang string"), steps=60
    )
    texts = [
        generate_synthetic_text("abcd", 10, 3000),
        generate_synthetic_text("abcd", 10, 3000),
        generate_synthetic_text("wxyz", 11, 40),
        None,
    ]
    crawl_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    crawl_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], TABLES["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out", model)

    cleaned, sequences, pieces = (
        pq.read_table(f"{tmp_path}/out/{name}").to_pylist()
        for name in ("documents", "sequences", "pieces")
    )
    tokens_by_sequence = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in sequences
    }
    assert (
        sorted(row["doc_id"] for row in cleaned) == [0, 2]
        and max(map(len, tokens_by_sequence.values())) == 4096
    )
    for document in cleaned:
        doc_pieces = sorted(
            (piece for piece in pieces if piece["doc_id"] == document["doc_id"]),
            key=lambda p: p["piece"],
        )
        tokens = [
            token
            for p in doc_pieces
            for token in tokens_by_sequence[p["sequence_id"]][
                p["offset"] : p["offset"] + p["length"]
            ]
        ]
        assert tokens == [
            *get_reference_token_ids(queries.PACKING_TOKENIZER, [document["text"]])[0],
            1,
        ]
