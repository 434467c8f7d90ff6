"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. It consumes the previous
stage's output, and every stage except the last preserves its input columns. See the operators' docstrings for how
null texts and null or duplicate ids are handled. Empty input produces empty output.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (
    decontamination,
    language,
    minhash,
    packing,
    queries,
    substrings,
)
from quotelake.llm.frames import temp_column_name
from quotelake.runtime import materialize, write_and_read_back

log = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.5


def _rename_conflicting_columns(
    docs: DataFrame, *reserved_names: str
) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns that an operator would overwrite, returning the DataFrame and a mapping to restore them."""
    temp_names = {
        name: temp_column_name()
        for name in docs.columns
        if name.lower() in reserved_names
    }
    return docs.withColumnsRenamed(temp_names), {
        temp_name: name for name, temp_name in temp_names.items()
    }


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.LanguageModel | None = None,
) -> DataFrame:
    """Drop documents that contain no letters or score below ``MIN_LANGUAGE_SCORE`` for every language in ``model``.

    If no model is given, one is trained on the documents' ``lang`` column. If there are no labels either, a warning
    is logged and only documents without letters are dropped.
    """
    if model is None:
        model = (
            language.train_language_model(docs)
            if "lang" in docs.columns
            else language.LanguageModel()
        )
    if not model.languages:
        log.warning(
            "There is neither a language model nor a labelled document, so no language is rejected."
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    added_columns = ("lang_pred", "score", "agreement")
    docs, original_names = _rename_conflicting_columns(docs, *added_columns)
    labelled = language.identify_languages(docs, model)
    return (
        labelled.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .drop(*added_columns)
        .withColumnsRenamed(original_names)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the first of each group."""
    return minhash.drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence. Drop documents that this empties."""
    added_columns = ("n_words", "n_removed", "removed")
    docs, original_names = _rename_conflicting_columns(docs, *added_columns)
    cleaned = substrings.remove_repeated_passages(docs, window=20)
    is_unchanged = F.col("n_removed") == 0
    cleaned = cleaned.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
    return cleaned.drop(*added_columns).withColumnsRenamed(original_names)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the data directory's ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences of 4,096 tokens."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def _pack_and_write(docs: DataFrame, out: str) -> DataFrame:
    """Run the packing stage, retaining token ids, and write all of its outputs under ``out``."""
    cleaned = write_and_read_back(docs, f"{out}/documents")
    pieces = packing.tokenize_into_pieces(
        cleaned, queries.PACKING_TOKENIZER, queries.SEQUENCE_TOKENS
    )
    packed = packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), queries.SEQUENCE_TOKENS
    )
    write_and_read_back(packing.assemble_sequences(packed), f"{out}/sequences")
    return write_and_read_back(packed.drop("ids"), f"{out}/pieces")


def run(
    spark: SparkSession,
    sf_dir: str,
    out: str | None = None,
    language_model: language.LanguageModel | None = None,
) -> DataFrame:
    """Run all stages on the data directory's ``documents`` table and return each piece's packed position.

    Each stage's output is materialized as Parquet and kept until the application ends. To persist the training
    data, pass a new directory as ``out``. It receives the cleaned ``documents``, the ``sequences`` of token ids, and
    the ``pieces`` that map documents to sequences. An unlabelled crawl requires a trained ``language_model``.
    """
    stages = dict(STAGES) | {
        "language_id": partial(keep_known_languages, model=language_model)
    }
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in stages.items():
        if stage is pack_sequences and out is not None:
            return _pack_and_write(docs, out)
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
