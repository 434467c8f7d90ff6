"""Tests for sharding, compared with a pure-Python Feistel network."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.sharding import ROUNDS, Permutation, assign_shards, write_shards
from tests.builders import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def spark_hash(*values: int) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value.to_bytes(8, "little", signed=True), state)
    return state - (state >> 63 << 64)


def reference_permuted_index(index: int, size: int, seed: int) -> int:
    width = math.isqrt(size - 1) + 1
    moduli = (-(-size // width), width)
    halves = list(divmod(index, width))
    while True:
        for step in range(ROUNDS):
            halves[step % 2] = (
                halves[step % 2] + spark_hash(seed, step, halves[1 - step % 2])
            ) % moduli[step % 2]
        if halves[0] * width + halves[1] < size:
            return halves[0] * width + halves[1]


@pytest.mark.parametrize("size", [1, 2, 3, 39, 64, 1057])
def test_permutation_matches_reference_and_is_invertible(spark, size):
    permutation = Permutation.of(spark, size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "place", permutation.place_of(F.col("id"))
    )
    actual = collect_sorted_rows(
        permuted_df.withColumn("back", permutation.number_at(F.col("place")))
    )
    assert actual == [
        (index, reference_permuted_index(index, size, size), index)
        for index in range(size)
    ]
    assert sorted(position for _, position, _ in actual) == list(range(size))


def test_permutation_scales_to_100_billion_rows_without_materializing_them(spark):
    size = 10**11 + 3
    indices_df = spark.range(0, size, size // 50)
    actual = collect_sorted_rows(
        indices_df.withColumn(
            "place", Permutation.of(spark, size).place_of(F.col("id"))
        )
    )
    assert all(
        position == reference_permuted_index(index, size, 0)
        for index, position in actual
    )


def test_shards_are_balanced_shuffled_and_depend_only_on_ids_and_seed(spark):
    docs_df = spark.range(2003).select((7 * F.col("id") - 50).alias("doc_id"))
    actual = collect_sorted_rows(assign_shards(docs_df.repartition(5), 8, seed=3))
    positions = [reference_permuted_index(index, 2003, 3) for index in range(2003)]
    assert actual == [
        (7 * index - 50, index, position % 8, position // 8)
        for index, position in enumerate(positions)
    ]
    assert set(Counter(shard for _, _, shard, _ in actual).values()) == {250, 251}
    assert (
        abs(np.corrcoef(positions, range(2003))[0, 1]) < 0.1
        and abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.1
    )
    assert (
        len(set(actual) & set(collect_sorted_rows(assign_shards(docs_df, 8, seed=4))))
        < 10
    )


def test_edge_case_and_duplicate_rows_get_unique_slots_regardless_of_input_order(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, *["copy"] * 30]
    doc_ids = [None, None, 1, 1, 1, 2, 3, 4, 5, *[6] * 30]

    def shard_documents(step: int):
        extra_columns = {
            "Slot": F.lit("clash"),
            "place": F.lit("kept"),
            "odd`.name": F.create_map(F.lit(1), F.lit(2)),
        }
        return assign_shards(
            documents(spark, texts[::step], doc_ids[::step]).withColumns(extra_columns),
            4,
        )

    forward_df = shard_documents(1)
    reversed_df = shard_documents(-1)
    assert forward_df.columns == [
        "doc_id",
        "text",
        "place",
        "odd`.name",
        "row_number",
        "shard",
        "slot",
    ]
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)
    assert Counter(collect_sorted_rows(forward_df, "doc_id", "text")) == Counter(
        zip(doc_ids, texts, strict=True)
    )
    assert collect_sorted_rows(forward_df, "slot", "shard") == [
        divmod(position, 4) for position in range(len(texts))
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(assign_shards(documents(spark, []), 8)) == []


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, [str(n) for n in range(301)]), 3),
        str(tmp_path / "shards"),
    )
    for shard, count in enumerate([101, 100, 100]):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == [*range(count)]


def test_sample_data_is_sharded_without_python_workers(spark, sample_root):
    sharded_df = queries.document_shards(spark, f"{sample_root}/sf0.01")
    docs = pq.read_table(
        f"{sample_root}/sf0.01/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert collect_sorted_rows(sharded_df, "doc_id", "size") == sorted(
        (row["doc_id"], len(row["text"].encode()) + 1) for row in docs
    )
    assert collect_sorted_rows(sharded_df, "slot", "shard") == [
        divmod(position, 8) for position in range(len(docs))
    ]
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)
