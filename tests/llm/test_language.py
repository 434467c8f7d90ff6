"""Tests for the recurrent network's gradients and for language identification on held-out documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from quotelake.llm.recurrent import ByteNetwork, split_into_segments
from quotelake.llm.words import to_utf8_buffers
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, 4, rng, np.float64)
    segments, text_indices = split_into_segments(
        *to_utf8_buffers(pa.array(["abc " * 20, "é", "zyx"]))
    )
    initial_states = rng.uniform(-1, 1, (2, len(segments), 4))
    gradients = network.gradients(segments, text_indices, initial_states)[1]
    for name, weight in network.weights.items():
        direction = rng.normal(size=weight.shape)
        losses = []
        for step in (1e-6, -1e-6):
            network.weights[name] = weight + step * direction
            losses.append(network.gradients(segments, text_indices, initial_states)[0])
        network.weights[name] = weight
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (gradients[name] * direction).sum(), rel=1e-4
        )


def _reference_pooled_probabilities(
    weights: dict[str, np.ndarray], text: bytes
) -> np.ndarray:
    logits = np.tile(weights["bias"].T, (len(text), 1))
    for direction, positions in enumerate(
        [range(len(text)), reversed(range(len(text)))]
    ):
        state = np.zeros(weights["output"].shape[-1])
        for position in positions:
            input_proj = weights["input"][direction, :, text[position]]
            hidden_proj = state @ weights["recurrent"][direction]
            update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += weights["output"][direction] @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("reluctance_to_forget", [0, 4])
def test_pooled_probabilities_match_unsegmented_forward_pass(reluctance_to_forget):
    network = ByteNetwork(3, 4, np.random.default_rng(1), np.float64)
    network.weights["input"][:, 0] -= reluctance_to_forget
    texts = ["a", "b" * 64, "é" * 33, " ".join(generate_words(1, 7000)), "xy " * 100]
    means, _ = LanguageModel(("a", "b", "c"), network).pool(
        pa.array([None, *texts, ""])
    )
    expected = [
        _reference_pooled_probabilities(network.weights, text.encode())
        for text in texts
    ]
    np.testing.assert_allclose(means, [np.zeros(3), *expected, np.zeros(3)], atol=1e-4)


def test_recomputes_states_that_exceed_cache_capacity():
    network = ByteNetwork(3, 4, np.random.default_rng(2), np.float64)
    segments, text_indices = split_into_segments(
        *to_utf8_buffers(
            pa.array([" ".join(generate_words(n, 2500)) for n in range(5)])
        )
    )
    cached, recomputed = (
        np.dstack(
            [batch for _, batch in network.label(segments, text_indices, capacity)]
        )
        for capacity in (len(segments), 600)
    )
    np.testing.assert_allclose(recomputed, cached)


def test_ties_resolve_to_first_language_and_empty_input_returns_no_rows(spark):
    network = ByteNetwork(2, 4, np.random.default_rng(0))
    network.weights["output"][:] = 0
    model = LanguageModel(("de", "en"), network)
    prediction = identify_languages(documents(spark, ["even"]), model).first()
    assert (prediction.lang_pred, prediction.score) == ("de", 0.5)
    assert identify_languages(documents(spark, []), model).count() == 0


def test_identifies_languages_of_held_out_sample_documents(spark, sample_root):
    data_dir = f"{sample_root}/sf0.01"
    true_labels = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    held_out = [
        row
        for row in queries.document_languages(spark, data_dir).collect()
        if row.held_out
    ]
    assert 0.25 < len(held_out) / len(true_labels) < 0.42
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in held_out)


def test_prediction_uses_full_text_and_texts_without_letters_are_undetermined(spark):
    # Two synthetic languages with disjoint alphabets.
    examples = [
        ("abab baba " * 9, "a"),
        ("xyxy yxyx " * 9, "x"),
        ("abab", None),
        (None, "n"),
        ("123", "d"),
    ] * 2
    model = train_language_model(
        spark.createDataFrame(examples, "text string, lang string"), steps=40
    )
    assert model.languages == ("a", "x")
    mixed_text = "abab baba " * 2000 + "xyxy yxyx " * 6000
    docs_df = documents(spark, [mixed_text, *EDGE_CASE_TEXTS], [None] * 9).withColumn(
        "score", F.lit("clash")
    )
    predictions = {
        row.text: row for row in identify_languages(docs_df, model).collect()
    }
    assert (predictions[mixed_text].lang_pred, predictions[mixed_text].agreement) == (
        "x",
        pytest.approx(0.75, abs=0.02),
    )
    undetermined = {
        text
        for text, row in predictions.items()
        if (row.lang_pred, row.score) == ("und", 0)
    }
    assert undetermined == {None, "", " \t\n", "12 34 !!"}
    assert {
        row.lang_pred for row in identify_languages(docs_df, LanguageModel()).collect()
    } == {"und"}
