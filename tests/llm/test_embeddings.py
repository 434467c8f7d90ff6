"""Tests for embedding groups, compared with brute-force pairwise cosine similarity."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm.embeddings import (
    CELL_KEYS,
    TILE_KEYS,
    select_pivots,
    assign_cells,
    cells_of,
    embedding_groups,
    assign_tiles,
)
from tests.llm.corpora import find_connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"
RADIUS = (2 - 2 * 0.93) ** 0.5


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_nearby_vectors_share_a_home_cell_and_distant_cells_are_pruned():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(1500, 3)))
    pivots = l2_normalize(rng.normal(size=(40, 3)))
    membership = cells_of(vectors, pivots, radius=0.2)
    left, right = np.nonzero(np.linalg.norm(vectors[:, None] - vectors, axis=2) <= 0.2)
    cell = np.maximum(membership.argmax(axis=1)[left], membership.argmax(axis=1)[right])
    assert (membership[left, cell] & membership[right, cell]).all()
    assert membership.sum(axis=1).mean() < 4


@pytest.mark.parametrize("tile_rows", [2048, 25])
def test_links_and_groups_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.normal(size=(250, 5)),
        *(1 + rng.normal(size=(120, 5)) / 4),
        *[np.ones(5)] * 30,
        *rng.normal(size=(20, 2)),
    ]
    rows = [
        (n, np.float32(vector).tolist(), int(n % 5 == 0))
        for n, vector in enumerate(vectors)
    ]
    links = [
        (a, b)
        for (a, x, label_a), (b, y, label_b) in combinations(rows, 2)
        if label_a == label_b
        and len(x) == len(y)
        and l2_normalize(np.array(x)) @ l2_normalize(np.array(y)) >= 0.93
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0, None, 1.0, 1.0, 1.0],
        [float("nan")] * 5,
        [float("inf")] * 5,
        [float("-inf")] * 5,
    ] * 2
    rows += [(1000 + n, vector, 0) for n, vector in enumerate(invalid_vectors)] + [
        (2000, [1.0] * 5, None),
        (2001, [1.0] * 5, None),
    ]
    degrees = np.bincount(np.ravel(links), minlength=2002)
    expected = {
        n: (degrees[n], root, n == root)
        for n, root in find_connected_components(
            [row[0] for row in rows], links
        ).items()
    }

    embeddings_df = spark.createDataFrame(
        [*rows, rows[300], (None, [1.0] * 5, 0)], SCHEMA
    ).withColumn("kept", F.lit("clash"))
    actual = embedding_groups(
        embeddings_df.repartition(3), tile_rows=tile_rows
    ).collect()
    assert len(actual) == len(rows) + 1
    assert {row.vec_id: tuple(row[1:]) for row in actual} == {
        **expected,
        None: (0, None, True),
    }


def test_selects_many_pivots_for_clustered_vectors_and_few_for_uniform_vectors():
    rng = np.random.default_rng(2)
    uniform = l2_normalize(rng.normal(size=(2048, 64)))
    clustered = l2_normalize(
        uniform[rng.integers(50, size=2048)] + rng.normal(size=(2048, 64)) / 30
    )
    assert len(select_pivots(uniform, RADIUS, blocks=30)) <= 16
    pivots = select_pivots(clustered, RADIUS, blocks=30)
    assert (
        len(pivots) >= 50
        and cells_of(clustered, pivots, RADIUS).sum(axis=1).mean() < 1.5
    )


def test_pruning_tiles_by_pivot_distance_preserves_all_links(spark):
    rng, tile_rows = np.random.default_rng(3), 20
    centres = l2_normalize(rng.normal(size=(3, 64)))
    clustered = centres[rng.integers(3, size=600)] + rng.normal(size=(600, 64)) / 28
    vectors = np.float32(np.vstack([clustered, rng.normal(size=(300, 64))]))
    embeddings_df = spark.createDataFrame(
        [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)], SCHEMA
    )

    points_df = embeddings_df.select(
        F.col("vec_id").alias("point"),
        "embedding",
        "label",
        F.lit(64).alias("dimension"),
    )
    tiles_pdf = (
        assign_tiles(assign_cells(points_df, RADIUS, tile_rows=len(vectors)), tile_rows)
        .drop("embedding")
        .toPandas()
    )
    block_counts = (
        tiles_pdf.groupby([*CELL_KEYS, "at_home"]).block.nunique().unstack(fill_value=0)
    )
    unpruned_tile_count = (
        block_counts[True] * (block_counts[True] + 1) // 2
        + block_counts[True] * block_counts[False]
    ).sum()
    assert len(tiles_pdf.drop_duplicates(TILE_KEYS)) < 0.9 * unpruned_tile_count

    normalized = l2_normalize(vectors.astype(np.float64))
    is_linked = (normalized @ normalized.T >= 0.93) & ~np.eye(len(vectors), dtype=bool)
    shares_tile = np.zeros([len(vectors)] * 2, bool)
    for _, point_ids in tiles_pdf.groupby(TILE_KEYS).point:
        shares_tile[np.ix_(point_ids, point_ids)] = True
    assert is_linked.sum() > 1000 and shares_tile[is_linked].all()
    actual_pdf = (
        embedding_groups(embeddings_df, tile_rows=100).orderBy("vec_id").toPandas()
    )
    assert actual_pdf.n_links.tolist() == is_linked.sum(axis=1).tolist()
