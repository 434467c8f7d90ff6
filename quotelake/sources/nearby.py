"""Read the context rows around changed rows without scanning full histories.

Window frames count rows rather than days, so the number of months they span depends on the series. The search starts
with the months adjacent to a change and widens only for series that have too few rows there.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.runtime import materialize
from quotelake.sources.layers import Layer
from quotelake.sources.versions import Cell

# Number of months to search on either side of a change in each successive pass.
_SEARCH_DISTANCES_MONTHS = (1, 4, math.inf)


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _month_index(month: int) -> int:
    return month // 100 * 12 + month % 100


def _month_index_column(month: Column) -> Column:
    return F.floor(month / 100) * 12 + F.pmod(month, F.lit(100))


def _find_changes_lacking_context(
    layer: Layer,
    df: DataFrame,
    changes_df: DataFrame,
    context_rows: int,
    distance: int,
    months: Sequence[int],
) -> DataFrame:
    """Return all changes for keys where at least one change lacks context.

    A change needs ``context_rows`` rows within ``distance`` months on each side. A side is also complete if none of
    the stored ``months`` lie beyond that distance.
    """
    key_cols = [layer.key, layer.time]
    flagged_df = df.select(*key_cols, F.lit(False).alias("changed")).union(
        changes_df.select(*key_cols, F.lit(True))
    )
    deduped_df = (
        layer.clustered(flagged_df)
        .groupBy(*key_cols)
        .agg(F.bool_or("changed").alias("changed"))
    )
    month = _month_index_column(layer.month())
    window = Window.partitionBy(layer.key).orderBy(layer.time)
    has_lookback = (month - distance <= min(months)) | (
        F.lag(month, context_rows).over(window) >= month - distance
    )
    has_lookahead = (month + distance >= max(months)) | (
        F.lead(month, context_rows).over(window) <= month + distance
    )
    checked_df = deduped_df.withColumn(
        "lacks", F.col("changed") & ~(has_lookback & has_lookahead).eqNullSafe(True)
    )
    key_incomplete = F.bool_or("lacks").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        checked_df.withColumn("lacks", key_incomplete)
        .filter("changed AND lacks")
        .select(*key_cols)
    )


def read_context_rows(
    layers: Sequence[Layer],
    changes_df: DataFrame,
    context_rows: int,
    cells: set[Cell] | None = None,
) -> DataFrame:
    """Union the rows of ``layers`` covering ``context_rows`` distinct times on each side of a change, where available.

    ``changes_df`` must have the layers' key and time columns. The result may include extra, non-contiguous rows for
    the same keys, so results are only reliable within ``context_rows`` of a change. Pass the ``(month, bucket)``
    partitions of the changes as ``cells`` if they are already known.
    """
    first_layer = layers[0]
    versions = [layer.current() for layer in layers]
    num_buckets = math.lcm(*[version.buckets for version in versions])
    stored_months = defaultdict(set)
    for version in versions:
        for part in version.parts:
            for bucket in range(part.bucket, num_buckets, version.buckets):
                stored_months[bucket].add(part.month)

    complete_dfs = []
    for distance in _SEARCH_DISTANCES_MONTHS:
        changed_months = defaultdict(list)
        for month, bucket in (
            first_layer.cells_of(changes_df, num_buckets) if cells is None else cells
        ):
            changed_months[bucket].append(_month_index(month))
        cell_distances = {
            (month, bucket): min(
                abs(_month_index(month) - changed_month) for changed_month in months
            )
            for bucket, months in changed_months.items()
            for month in stored_months[bucket]
        }
        cells_in_range = [
            cell
            for cell, cell_distance in cell_distances.items()
            if cell_distance <= distance
        ]
        parts_by_layer = [version.parts_in(cells_in_range) for version in versions]
        df = _union_by_name(
            [
                layer.scan(parts)
                for layer, parts in zip(layers, parts_by_layer, strict=True)
            ]
        )
        df = df.filter(
            first_layer.page_filter(changes_df, list(chain(*parts_by_layer)))
        )
        df = df.join(
            changes_df.select(first_layer.key).distinct(), first_layer.key, "left_semi"
        )
        if len(cells_in_range) == len(cell_distances):
            break
        months = [_month_index(month) for month, _ in cell_distances]
        changes_df = materialize(
            _find_changes_lacking_context(
                first_layer, df, changes_df, context_rows, distance, months
            ),
            "sparse",
        )
        cells = None
        complete_dfs.append(
            df.join(
                changes_df.select(first_layer.key).distinct(),
                first_layer.key,
                "left_anti",
            )
        )
    return _union_by_name([*complete_dfs, df])
