"""Detect months where stored series differ from the expected data, and rewrite only those months.

Rows are hashed map-side and the hashes are summed by ticker and month. Each file holds one month sorted by ticker,
so partial aggregation does almost all the work and the shuffle carries monthly rather than daily rows.
A *months* DataFrame has ``ticker`` and ``date`` columns, where ``date`` is the month start, or null for undated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.sources.layers import Layer
from quotelake.sources.versions import Version


def _month_start() -> Column:
    return F.trunc("date", "month")


def find_mismatched_months(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return months that differ in any column of ``expected_df``, with ``expected_rows`` and ``stored_rows`` counts.

    Values are cast to the stored types and compared using 64-bit hashes. The comparison is null-safe, treats NaNs
    as equal, and counts every occurrence of a duplicate row.
    """
    cast_columns = [
        F.col(field.name).cast(field.dataType)
        for field in stored_df.select(*expected_df.columns).schema
    ]
    # xxhash64 skips nulls, so include null flags to distinguish (x, null) from (null, x).
    row_hash = F.xxhash64(
        *[
            hash_input
            for column in cast_columns
            for hash_input in (column.isNull(), column)
        ]
    )

    def select_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "ticker",
            _month_start().alias("date"),
            F.lit(sign).alias("sign"),
            row_hash.alias("digest"),
        )

    # Sum the high and low 32 bits separately to avoid overflow.
    sign = F.col("sign")
    high_bits = F.shiftright("digest", 32)
    low_bits = F.col("digest").bitwiseAND(0xFFFFFFFF)
    comparison_df = (
        select_signed_hashes(expected_df, 1)
        .union(select_signed_hashes(stored_df, -1))
        .groupBy("ticker", "date")
        .agg(
            F.count_if(sign > 0).alias("expected_rows"),
            F.count_if(sign < 0).alias("stored_rows"),
            (
                (F.sum(sign) != 0)
                | (F.sum(sign * high_bits) != 0)
                | (F.sum(sign * low_bits) != 0)
            ).alias("differs"),
        )
    )
    return comparison_df.filter("differs").drop("differs")


def _join_on_month(df: DataFrame, months_df: DataFrame, how: str) -> DataFrame:
    join_condition = (F.col("ticker") == F.col("month_of")) & _month_start().eqNullSafe(
        F.col("month_start")
    )
    return df.join(
        months_df.select("ticker", "date").toDF("month_of", "month_start"),
        join_condition,
        how,
    )


def read_months(layer: Layer, version: Version, months_df: DataFrame) -> DataFrame:
    """Read the given ticker-months from a layer version, scanning only the partitions that can contain them."""
    parts = layer.parts_for(months_df, version)
    return _join_on_month(
        layer.scan(parts).filter(layer.page_filter(months_df, parts)),
        months_df,
        "left_semi",
    )


def stage_month_overwrite(
    layer: Layer, source_df: DataFrame, months_df: DataFrame
) -> Version:
    """Stage an overwrite of the given ticker-months from ``source_df``, rewriting only the affected partitions.

    Ticker-months with no source rows are cleared. ``months_df`` is read several times, so it should be materialized.
    """
    base_version = layer.base_for(source_df)
    replacement_df = _join_on_month(source_df, months_df, "left_semi")

    def overwrite_months(stored_df: DataFrame) -> DataFrame:
        return _join_on_month(stored_df, months_df, "left_anti").unionByName(
            replacement_df, allowMissingColumns=True
        )

    return (
        base_version
        if months_df.isEmpty()
        else layer.draft(
            base_version, layer.parts_for(months_df, base_version), overwrite_months
        )
    )
