"""Find near-duplicate embeddings with an exact range join in the metric space of unit vectors.

A cosine similarity of t equals a Euclidean distance of sqrt(2 - 2t). Each vector is assigned to the cell of its
nearest pivot (its home cell) and replicated to every higher-numbered cell that the triangle inequality can't prune, so
each close pair is compared in exactly one cell. Cells are joined independently. A cell too large for one task is split
into blocks by distance from its pivot, and each pair of blocks forms a tile unless the same inequality prunes it. Tiles
return link counts and a spanning forest rather than the pairs, and identical vectors are deduplicated into one point.

Pivots affect performance only, not the result. More pivots partition clustered vectors better, but only increase
replication for uniformly distributed ones, so the pivot count is tuned on a sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.frames import (
    deduplicate_by_id,
    repartition_for_compute,
    working_tables,
)
from quotelake.llm.tiles import union_components
from quotelake.llm.words import sizes_to_bounds, list_array
from quotelake.operators.components import connected_components
from quotelake.operators.joins import prepare_for_join
from quotelake.runtime import materialize

MIN_PIVOTS = 4
MAX_PIVOTS = 1024
SAMPLE_PER_PIVOT = 8
_ROUNDING_TOLERANCE = 1e-6
_STRIP_ROWS = 256
_CELLS_PER_BLOCK = 8
_RINGS_PER_RADIUS, _THINNEST_RING = 4, 1 / 128
CELL_KEYS = ["label", "dimension", "cell"]
TILE_KEYS = [*CELL_KEYS, "first", "second"]


def _unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    for dimension in pc.unique(rows["dimension"]).to_pylist():
        yield dimension, rows.filter(pc.equal(rows["dimension"], dimension))


def _estimate_replication_factor(
    sample: np.ndarray, pivots: np.ndarray, radius: float, blocks: float
) -> float:
    """Estimate the mean number of tiles per vector, for ``blocks`` blocks of data distributed like ``sample``."""
    primaries, members = np.zeros((2, len(pivots)))
    for start in range(0, len(sample), MAX_PIVOTS):
        cell_mask = cells_of(sample[start : start + MAX_PIVOTS], pivots, radius)
        primaries += np.bincount(cell_mask.argmax(axis=1), minlength=len(pivots))
        members += cell_mask.sum(axis=0)
    primaries, replicas = primaries / len(sample), (members - primaries) / len(sample)
    return (primaries + replicas) @ np.ceil(primaries * blocks) + primaries @ np.ceil(
        replicas * blocks
    )


def select_pivots(sample: np.ndarray, radius: float, blocks: float) -> np.ndarray:
    """Select pivots by farthest-first traversal, using the count that minimizes replication for ``blocks`` blocks."""
    pivot_limit = min(max(len(sample) // SAMPLE_PER_PIVOT, MIN_PIVOTS), len(sample))
    pivot_indices = [0]
    max_similarity = sample @ sample[0]
    while len(pivot_indices) < pivot_limit:
        pivot_indices.append(int(max_similarity.argmin()))
        max_similarity = np.maximum(max_similarity, sample @ sample[pivot_indices[-1]])
    counts = sorted(
        {
            min(MIN_PIVOTS << shift, pivot_limit)
            for shift in range(pivot_limit.bit_length())
        }
    )
    candidates = [sample[pivot_indices[:count]] for count in counts]
    return min(
        candidates,
        key=lambda pivots: _estimate_replication_factor(sample, pivots, radius, blocks),
    )


def _select_pivots_by_dimension(
    points: DataFrame, radius: float, tile_rows: int
) -> dict[int, np.ndarray]:
    """Select pivots for each embedding dimension from at most ``MAX_PIVOTS * SAMPLE_PER_PIVOT`` sampled points."""
    blocks = (
        points.groupBy("label", "dimension").count().agg(F.max("count")).first()[0] or 0
    ) / tile_rows
    pivot_limit = min(max(int(blocks * _CELLS_PER_BLOCK), MIN_PIVOTS), MAX_PIVOTS)
    sample = (
        points.orderBy(F.xxhash64("point"))
        .limit(pivot_limit * SAMPLE_PER_PIVOT)
        .select("dimension", "embedding")
    )
    return {
        dimension: select_pivots(_unit_vectors(rows["embedding"]), radius, blocks)
        for dimension, rows in _group_by_dimension(sample.toArrow())
    }


def cells_of(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> np.ndarray:
    """Return a vector-by-cell membership mask. The first true entry in each row is the vector's home cell.

    A vector within ``radius`` of cell j is at most 2 * radius further from j's pivot than from its own, and at most
    ``radius`` from the hyperplane bisecting the two pivots.
    """
    distances = _distances(vectors, pivots)
    home_cells = distances.argmin(axis=1)
    home_distances = distances.min(axis=1, keepdims=True)
    triangle_mask = distances - home_distances <= 2 * radius + _ROUNDING_TOLERANCE
    hyperplane_mask = (
        distances**2 - home_distances**2
        <= 2 * radius * _distances(pivots, pivots)[home_cells] + _ROUNDING_TOLERANCE
    )
    return (
        triangle_mask
        & hyperplane_mask
        & (np.arange(len(pivots)) >= home_cells[:, None])
    )


def assign_cells(points: DataFrame, radius: float, tile_rows: int) -> DataFrame:
    """Return one row per point and assigned ``cell``, with its pivot distance bucket ``ring`` and ``at_home`` flag."""
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(
        _select_pivots_by_dimension(points, radius, tile_rows)
    )
    ring_width = max((radius + _ROUNDING_TOLERANCE) / _RINGS_PER_RADIUS, _THINNEST_RING)

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension, rows in _group_by_dimension(batch):
                vectors = _unit_vectors(rows["embedding"])
                pivots = broadcast_pivots.value.get(dimension, np.eye(1, dimension))
                cell_mask = cells_of(vectors, pivots, radius)
                rings = (_distances(vectors, pivots)[cell_mask] // ring_width).astype(
                    np.int64
                )
                for name, values in (("cell", cell_mask.nonzero()[1]), ("ring", rings)):
                    rows = rows.append_column(
                        name, list_array(values, sizes_to_bounds(cell_mask.sum(axis=1)))
                    )
                yield rows

    schema = points.withColumns(
        dict.fromkeys(["cell", "ring"], F.lit(None).cast("array<long>"))
    ).schema
    assigned = materialize(points.mapInArrow(add_cell_columns, schema), "cells")
    members = assigned.select(
        *points.columns,
        F.posexplode(F.arrays_zip("cell", "ring")).alias("rank", "place"),
    )
    return members.select(
        *points.columns, "place.*", (F.col("rank") == 0).alias("at_home")
    )


def assign_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each cell member to every tile (a ``first`` and ``second`` block pair) where it could have a match.

    Primaries (points in their home cell) are allocated offsets in ring order. Replicas are allocated the same way,
    starting at the next block boundary. Matching vectors are at most a few rings apart, and replica blocks are never
    paired with each other.
    """
    is_primary = F.col("at_home")
    ring_window = Window.partitionBy(*CELL_KEYS).orderBy("ring")

    def cumulative_count(member_type: str, ring_offset: int) -> Column:
        return F.coalesce(
            F.sum(member_type).over(
                ring_window.rangeBetween(Window.unboundedPreceding, ring_offset)
            ),
            F.lit(0),
        )

    def build_layout(member_type: str, base_offset: Column) -> Column:
        frame_ends = {
            "first": -1,
            "first_near": -_RINGS_PER_RADIUS - 1,
            "end_near": _RINGS_PER_RADIUS,
        }
        offsets = [
            (base_offset + cumulative_count(member_type, ring_offset)).alias(name)
            for name, ring_offset in frame_ends.items()
        ]
        return F.struct(F.col(member_type).alias("count"), *offsets).alias(member_type)

    def get_block(offset: Column) -> Column:
        return F.floor(offset / tile_rows)

    def get_nearby_blocks(member_type: str, condition: Column) -> Column:
        start = F.col(member_type)["first_near"]
        end = F.col(member_type)["end_near"]
        return F.when(
            condition & (start < end), F.sequence(get_block(start), get_block(end - 1))
        ).otherwise(F.array())

    ring_counts = members.groupBy(*CELL_KEYS, "ring").agg(
        F.count_if(is_primary).alias("homes"), F.count_if(~is_primary).alias("guests")
    )
    replica_offset = (
        F.ceil(cumulative_count("homes", Window.unboundedFollowing) / tile_rows)
        * tile_rows
    )
    ring_layouts = ring_counts.select(
        *CELL_KEYS,
        "ring",
        build_layout("homes", F.lit(0)),
        build_layout("guests", replica_offset),
    )
    layout = F.when(is_primary, F.col("homes")).otherwise(F.col("guests"))
    block = get_block(
        layout["first"] + F.pmod(F.xxhash64("point"), layout["count"])
    ).alias("block")
    other_block = F.explode(
        F.concat(
            get_nearby_blocks("homes", F.lit(True)),
            get_nearby_blocks("guests", is_primary),
        )
    ).alias("partner")
    paired = members.join(prepare_for_join(ring_layouts), [*CELL_KEYS, "ring"]).select(
        *members.columns, block, other_block
    )
    return paired.withColumns(
        {"first": F.least("block", "partner"), "second": F.greatest("block", "partner")}
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and tile-local component root of each point that has a link in the tile."""
    vectors = _unit_vectors(tile["embedding"])
    points, copies, blocks = (
        tile[name].to_numpy() for name in ("point", "copies", "block")
    )
    first_block = tile["first"][0].as_py()
    second_block = tile["second"][0].as_py()
    left_indices = np.flatnonzero(blocks == first_block)
    right_indices = np.flatnonzero(blocks == second_block)
    link_counts = np.zeros(len(points), np.int64)
    roots = np.arange(len(points))
    right_vectors = vectors[right_indices].T
    for start in range(0, len(left_indices), _STRIP_ROWS):
        left, right = (
            vectors[left_indices[start : start + _STRIP_ROWS]] @ right_vectors
            >= threshold
        ).nonzero()
        left = left_indices[start + left]
        right = right_indices[right]
        if first_block == second_block:
            left, right = left[left < right], right[left < right]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_components(roots, left, right)
    return pa.table(
        {"point": points, "links": link_counts, "root": points[roots]}
    ).filter(link_counts > 0)


def embedding_groups(
    vectors: DataFrame, threshold: float = 0.93, tile_rows: int = 2048
) -> DataFrame:
    """Group near-duplicate embeddings and return ``(vec_id, n_links, component_id, kept)``.

    The input needs ``vec_id``, ``embedding`` and ``label`` columns. Two vectors are linked if they have the same label
    and dimension, and their cosine similarity in double precision is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and that vector is marked as ``kept``.

    Vectors that are null, empty, zero, unlabelled or contain a null or non-finite value have no links. Rows are
    deduplicated by id, keeping the greatest by label and embedding. Rows with a null id are kept, with a null
    ``component_id``. Other columns are ignored, and empty input returns an empty result.
    """
    df = deduplicate_by_id(
        vectors.select(F.col("vec_id").cast("long"), "label", "embedding"),
        "vec_id",
        "label",
        "embedding",
    )
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    df = df.withColumn(
        "key",
        F.when(
            is_valid, F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
        ),
    )
    with working_tables(vectors.sparkSession, "embedding-groups") as save_result:
        df = materialize(df, "vectors")
        grouped = df.filter(F.col("key").isNotNull()).groupBy(
            "key", "label", "embedding"
        )
        distinct_vectors = materialize(
            grouped.agg(F.min("vec_id").alias("point"), F.count("*").alias("copies")),
            "points",
        )
        points = distinct_vectors.drop("key").withColumn(
            "dimension", F.size("embedding")
        )

        def join_tile(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, threshold)

        members = assign_cells(points, max(2 - 2 * threshold, 0) ** 0.5, tile_rows)
        tiles = repartition_for_compute(
            assign_tiles(members, tile_rows).select(
                *TILE_KEYS, "block", "point", "copies", "embedding"
            ),
            *TILE_KEYS,
        )
        joined = materialize(
            tiles.groupBy(*TILE_KEYS).applyInArrow(
                join_tile, "point long, links long, root long"
            ),
            "links",
        )

        degrees = joined.groupBy("point").agg(F.sum("links").alias("links"))
        roots = connected_components(joined, "point", "root").toDF("point", "root")
        component_lookup = (
            distinct_vectors.join(degrees, "point", "left")
            .join(roots, "point", "left")
            .select(
                "key",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "point").alias("component_id"),
            )
        )
        with_components = df.join(
            prepare_for_join(component_lookup), "key", "left"
        ).select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        return save_result(
            with_components.withColumn(
                "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
            )
        )
