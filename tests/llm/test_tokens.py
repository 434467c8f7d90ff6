"""Tests for token IDs and counts, compared with the tokenizer libraries' output on unchunked texts."""

from __future__ import annotations

import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.tokens import count_tokens
from quotelake.llm.vocabularies import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_words,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"  \n\t \u0085　▁́éΣ😀中'.1\x00\x1c",
    "the",
    "Ing",
    "'s",
    "<s>",
    "<|endoftext|>",
    "   ",
]


@cache
def encoder_of(file: str) -> Encoder:
    return Encoder(
        Path(file).suffix, Path(os.environ["TOKENIZER_DIR"], file).read_bytes()
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(deadline=None, max_examples=8)
@given(st.randoms(use_true_random=True))
def test_cached_word_encodings_match_reference_token_ids(file, rng):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *[
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(500)
        ],
    ]
    token_ids, offsets = encoder_of(file).encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(token_ids, offsets[1:-1])
    ] == get_reference_token_ids(file, texts)


def test_unrecognized_tokenizer_config_falls_back_to_unsplit_texts():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    config["pre_tokenizer"]["use_regex"] = False
    tokenizer = Encoder(".json", json.dumps(config).encode()).tokenizer
    assert len(tokenizer.units(pa.array(["a b c"]))) == 1 and not tokenizer.is_boundary(
        "a", " "
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_chunked_counts_are_exact_even_when_overlaps_must_widen(spark, file):
    rng = np.random.default_rng(0)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        " ".join(generate_words(0, 3000)),
        "go " * 90 + "a" * 333 + " " * 150 + "on " * 90,
        "z" * 700,
    ]
    texts += ["".join(rng.choice(TEXT_FRAGMENTS, 400 + n)) for n in range(12)] + [
        "ab " * n for n in range(30, 40)
    ]
    docs_df = documents(spark, texts * 2, [None, 1] * len(texts)).withColumns(
        {"n_tokens": F.lit("clash"), "key": F.lit(1)}
    )
    actual = count_tokens(docs_df, file, chunk_size=100, overlap=8).collect()
    expected = dict(zip(texts, map(len, get_reference_token_ids(file, texts))))
    assert len(actual) == 2 * len(texts)
    assert {(row.text, row.n_tokens, row.key) for row in actual} == {
        (*pair, 1) for pair in expected.items()
    }


def test_token_counts_query_matches_reference_on_sample_data(spark, sample_root):
    data_dir = f"{sample_root}/sf0.01"
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts = map(
        len, get_reference_token_ids(queries.COUNTING_TOKENIZER, list(texts.values()))
    )
    expected = {
        (doc_id, len(text.encode()), n, n > 4096)
        for (doc_id, text), n in zip(texts.items(), counts)
    }
    assert set(map(tuple, queries.token_counts(spark, data_dir).collect())) == expected
