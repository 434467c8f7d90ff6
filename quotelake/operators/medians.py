"""Exact medians of groups that span all tickers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numeric import clamp


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the exact median of ``value_col`` per group as ``output_col``, along with any ``extra_aggs``.

    Spark's ``median`` holds every distinct value of a group in one task. To limit that, approximate percentiles
    first bound the median, with a margin of three times their error, and values are clamped to those bounds.
    This preserves the median and leaves only about 6 in ``accuracy`` values distinct.

    The bounds are broadcast, so ``keys`` must be calendar fields, whose cardinality doesn't grow with the table.
    """
    margin = 3 / accuracy
    bounds = F.percentile_approx(
        value_col, [max(0.5 - margin, 0.0), min(0.5 + margin, 1.0)], accuracy
    )
    bounds_df = df.groupBy(*keys).agg(bounds.alias("bracket"))
    clamped = clamp(F.col(value_col), F.col("bracket")[0], F.col("bracket")[1])
    return (
        df.join(F.broadcast(bounds_df), list(keys))
        .groupBy(*keys)
        .agg(*extra_aggs, F.median(clamped).alias(output_col))
    )
