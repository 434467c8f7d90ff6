"""Small test corpora with edge cases. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    " two\twords\r\n",
    "ÀÉ Ünï code 😀 \x00nul\x1f",
    "12 34 !!",
    "x" * 5000,
]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words on ASCII whitespace."""
    encoded = (text or "").encode()
    return re.findall(
        r"[^\x20\x09-\x0D]+", (encoded.lower() if lower else encoded).decode()
    )


def generate_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def documents(
    spark: SparkSession,
    texts: list[str | None],
    doc_ids: list[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs count up from 0 unless ``doc_ids`` is given."""
    rows = list(
        zip(range(len(texts)) if doc_ids is None else doc_ids, texts, strict=True)
    )
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    """Return the token IDs from encoding each full text directly with the tokenizer's own library."""
    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file), [
        text or "" for text in texts
    ]
    if tokenizer_file.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
