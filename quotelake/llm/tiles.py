"""Compare group members pairwise in matrix tiles of bounded size, keeping only a spanning forest."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.frames import repartition_for_compute
from quotelake.operators.joins import prepare_for_join


def map_tiles(
    members: DataFrame,
    group_cols: list[str],
    id_col: str,
    weight: Column,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to tiles that pair each primary member (``at_home``) with every other member of its group.

    A group's primary and secondary members are hashed into separate blocks; ``weight`` is the fraction of a block that
    a member takes up. A tile holds a primary block, ``first``, and the same or a later block, ``second``. Two secondary
    blocks are never paired, so a group with no primary members produces no tiles.
    """
    is_primary = F.col("at_home")
    primary_blocks = F.col("homes")
    secondary_blocks = F.col("guests")
    block_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.sum(F.when(is_primary, weight).otherwise(0))).alias("homes"),
        F.ceil(F.sum(F.when(is_primary, 0).otherwise(weight))).alias("guests"),
    )
    block_id = F.when(is_primary, F.pmod(F.xxhash64(id_col), primary_blocks)).otherwise(
        primary_blocks + F.pmod(F.xxhash64(id_col), secondary_blocks)
    )
    partner_ids = F.sequence(
        F.lit(0).cast("long"),
        F.when(is_primary, primary_blocks + secondary_blocks).otherwise(primary_blocks)
        - 1,
    )
    blocked = members.join(
        prepare_for_join(block_counts.filter(primary_blocks > 0)), group_cols
    ).withColumn("block", block_id)
    paired = blocked.withColumn("partner", F.explode(partner_ids))
    tiles = paired.withColumns(
        {"first": F.least("block", "partner"), "second": F.greatest("block", "partner")}
    )
    return (
        repartition_for_compute(tiles, *group_cols, "first", "second")
        .groupBy(*group_cols, "first", "second")
        .applyInArrow(func, schema)
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the roots of a union-find forest after adding the edges from ``left`` to ``right``."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
