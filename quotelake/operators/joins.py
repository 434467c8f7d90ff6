"""Helpers for joins on skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame


def prepare_for_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it on its grouping keys.

    Spark would otherwise run the final aggregation and the join in the same stage, sending all rows
    of a hot key to one task. With a shuffle in between, adaptive query execution sees the aggregate's
    actual size and broadcasts it if it is small, or else splits the skewed partition across tasks.
    """
    return aggregated_df.hint("rebalance")
