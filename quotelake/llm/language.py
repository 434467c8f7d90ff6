"""Language identification with a byte-level recurrent network, mean-pooling the probabilities over each document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.frames import limit_arrow_batches, with_struct_fields
from quotelake.llm.recurrent import ByteNetwork, split_into_segments
from quotelake.llm.words import slice_bounds, to_utf8_buffers

UNDETERMINED = "und"
_BATCH_BYTES = 1 << 20
_RESULT_SCHEMA = "lang_pred string, score double, agreement double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Both are unset if there were no training examples."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def pool(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return two text-by-language arrays: the mean byte probability and the fraction of bytes with that label."""
        data, bounds = to_utf8_buffers(texts)
        segments, text_indices = split_into_segments(data, bounds)
        prob_sums, vote_counts = np.zeros((2, len(texts), len(self.languages)))
        for batch, probs in self.network.label(segments, text_indices):
            max_probs = probs.max(axis=1, keepdims=True)
            np.add.at(prob_sums, text_indices[batch], probs.sum(axis=0).T)
            np.add.at(
                vote_counts,
                text_indices[batch],
                ((probs == max_probs) & (max_probs > 0)).sum(axis=0).T,
            )
        byte_counts = np.maximum(np.diff(bounds), 1)[:, None]
        return np.minimum(prob_sums / byte_counts, 1), vote_counts / byte_counts


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def train_language_model(
    examples: DataFrame,
    max_per_language: int = 1000,
    hidden_size: int = 8,
    steps: int = 400,
    seed: int = 0,
    excerpt_characters: int = 512,
) -> LanguageModel:
    """Train on the rows of ``examples`` that have a non-null ``lang`` and at least one letter in ``text``.

    The training set is bounded: at most ``max_per_language`` distinct texts per language are sampled by hash. Each
    contributes one excerpt of up to ``excerpt_characters`` characters, at an offset derived from the same hash.
    """
    labelled = examples.filter(F.col("lang").isNotNull() & _has_letter())
    hashed = labelled.select(
        F.col("lang").cast("string"),
        "text",
        F.xxhash64("text", F.lit(seed)).alias("draw"),
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - excerpt_characters, F.lit(0)) + 1)
        + 1
    )
    text_counts = (
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("draw").alias("texts"))
        .toArrow()
        .to_pylist()
    )
    if not text_counts:
        return LanguageModel()
    sample_fractions = F.create_map(
        *[
            F.lit(v)
            for row in text_counts
            for v in (row["lang"], 2.0 * max_per_language / row["texts"])
        ]
    )
    downsampled = hashed.filter(
        F.col("draw") / 2.0**64 + 0.5 <= sample_fractions[F.col("lang")]
    )
    excerpts = downsampled.select(
        "lang",
        "draw",
        F.substring("text", start.cast("int"), excerpt_characters).alias("text"),
    )
    ranked = excerpts.distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sample = ranked.filter(F.col("rank") <= max_per_language).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])

    languages = pc.dictionary_encode(sample["lang"].combine_chunks())
    segments, text_indices = split_into_segments(
        *to_utf8_buffers(sample["text"].combine_chunks())
    )
    rng = np.random.default_rng(seed)
    network = ByteNetwork(len(languages.dictionary), hidden_size, rng)
    network.fit(segments, languages.indices.to_numpy()[text_indices], steps, rng)
    return LanguageModel(tuple(languages.dictionary.to_pylist()), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its mean probability ``score``, and ``agreement``, the fraction of bytes with that label.

    Existing columns with those names are overwritten. Each row is classified independently, using only its full
    ``text``. Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model is
    untrained. Ties go to the language that sorts first. Empty input returns an empty result.
    """
    limit_arrow_batches(documents.sparkSession)

    @F.arrow_udf(f"struct<{_RESULT_SCHEMA}>")
    def predict(texts: pa.Array) -> pa.Array:
        class_ids, (scores, agreements) = np.full(
            len(texts), len(model.languages)
        ), np.zeros((2, len(texts)))
        for start, end in slice_bounds(texts, _BATCH_BYTES) if model.languages else []:
            mean_probs, vote_fractions = model.pool(texts[start:end])
            top_classes = mean_probs.argmax(axis=1)
            class_ids[start:end] = np.where(
                mean_probs.any(axis=1), top_classes, len(model.languages)
            )
            scores[start:end], agreements[start:end] = (
                mean_probs.max(axis=1),
                vote_fractions[np.arange(len(top_classes)), top_classes],
            )
        labels = pa.array([*model.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [labels, scores, agreements], ["lang_pred", "score", "agreement"]
        )

    return with_struct_fields(
        documents,
        predict.asNondeterministic()(F.when(_has_letter(), F.col("text"))),
        _RESULT_SCHEMA,
    )
