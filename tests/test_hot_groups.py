"""Test the operators for skewed groups (too large for one task) against plain Python references."""

from __future__ import annotations

import math
import random
import statistics
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotelake.operators import sliced_windows as sliced
from quotelake.operators.components import connected_components
from quotelake.operators.medians import exact_median
from tests.builders import frame, collect_sorted_rows


@pytest.mark.parametrize(
    "largest_group", [None, 300, 10**9], ids=["size unknown", "small", "too large"]
)
def test_running_aggregates_span_slice_boundaries(spark, largest_group):
    rng = random.Random(1)
    sizes = {"a": 1, "hot": 300, "m": 2, "z": 30}
    groups = {
        key: [(position, rng.choice([None, 0.5, 2.0])) for position in range(size)]
        for key, size in sizes.items()
    }
    df = frame(
        spark,
        "key string, place int, value double",
        [(key, *row) for key in groups for row in groups[key]],
    )
    window = sliced.SlicedWindow(["key"], ["place"])
    sliced_df = window.cut(df, largest_group)
    result_df = window.add(
        sliced_df,
        earlier=sliced.sum_before(F.lit(1)),
        later=sliced.sum_after(F.col("value")),
        product=sliced.product_after(F.col("value")),
        last_known=sliced.max_before(
            F.when(F.col("value").isNotNull(), F.col("place"))
        ),
        following=sliced.min_after(F.col("place")),
    )

    def build_expected_row(key: str, position: int) -> tuple:
        values_after = [
            value for _, value in groups[key][position + 1 :] if value is not None
        ]
        non_null_positions = [
            i for i, value in groups[key][:position] if value is not None
        ]
        next_position = position + 1 if position + 1 < sizes[key] else None
        return (
            key,
            position,
            position,
            sum(values_after),
            math.prod(values_after),
            max(non_null_positions, default=None),
            next_position,
        )

    columns = ("key", "place", "earlier", "later", "product", "last_known", "following")
    assert collect_sorted_rows(result_df, *columns) == [
        build_expected_row(key, position)
        for key in sorted(sizes)
        for position in range(sizes[key])
    ]
    assert sliced.largest_group(df, ["key"]) == 300
    if largest_group == 300:
        assert sliced_df is df
    else:
        assert (
            sliced_df.filter("key = 'hot'")
            .select(sliced.SLICE_COLUMN)
            .distinct()
            .count()
            == 4
        )


@pytest.mark.parametrize("accuracy", [8, 50, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    groups = [
        [rng.gauss(0, 1) for _ in range(size)] for size in [*range(1, 40), 5000, 5001]
    ]
    groups += [
        [7.0] * 100,
        [0.0] * 50 + [1e9] * 50,
        [float(rng.randint(0, 3)) for _ in range(999)],
    ]
    df = frame(
        spark,
        "key int, value double",
        [(key, value) for key, group in enumerate(groups) for value in group],
    )
    result_df = exact_median(
        df.repartition(7), ["key"], "value", "median", F.count("*"), accuracy=accuracy
    )
    assert collect_sorted_rows(result_df) == [
        (key, len(group), statistics.median(group)) for key, group in enumerate(groups)
    ]


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = list(range(100))
    random.Random(4).shuffle(chain)
    edges = [
        *pairwise(chain),
        *[(999, node) for node in range(500, 700)],
        (800, 801),
        (801, 800),
        (900, 900),
    ]
    result_df = connected_components(frame(spark, "a int, b int", edges), "a", "b")
    expected = (
        [(node, 0) for node in range(1, 100)]
        + [(node, 500) for node in [*range(501, 700), 999]]
        + [(801, 800)]
    )
    assert collect_sorted_rows(result_df) == sorted(expected)
