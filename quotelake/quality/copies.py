"""Detect tickers that duplicate another ticker's prices, for example because a loader read the wrong file.

Months are matched by content hash, and each duplicate is linked only to the lowest ticker with that
hash. This avoids generating pairs or collecting ticker lists, however many tickers share a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.components import connected_components
from quotelake.operators.joins import prepare_for_join
from quotelake.runtime import materialize


def compute_monthly_hashes(closes: DataFrame, min_distinct: int = 10) -> DataFrame:
    """Hash each ticker's closes per month with SHA-256. Flat months, which could match by chance, get a null hash."""
    monthly_closes = closes.groupBy(
        "ticker", F.trunc("date", "month").alias("month_start")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct(F.dayofmonth("date").alias("day"), "price"))
        ).alias("days")
    )
    has_enough_distinct = F.size(F.array_distinct("days.price")) >= min_distinct
    hash_input = F.concat_ws(" ", F.col("month_start"), F.col("days").cast("string"))
    return monthly_closes.select(
        "ticker",
        "month_start",
        F.size("days").cast("bigint").alias("closes"),
        F.when(has_enough_distinct, F.unhex(F.sha2(hash_input, 256))).alias("digest"),
    )


def _match_duplicate_hashes(monthly_hashes: DataFrame) -> DataFrame:
    non_null_hashes = monthly_hashes.filter(F.col("digest").isNotNull())
    groups = non_null_hashes.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.min("ticker").alias("group_ticker")
    )
    return non_null_hashes.join(
        prepare_for_join(groups.filter(F.col("group_size") > 1)), "digest"
    ).drop("digest")


def find_duplicate_months(closes: DataFrame) -> DataFrame:
    """Return months that exactly match another ticker's, with each duplicate group's size and lowest ticker."""
    return _match_duplicate_hashes(
        materialize(compute_monthly_hashes(closes), "months")
    )


def group_duplicate_series(closes: DataFrame) -> DataFrame:
    """Return each ticker with the lowest ticker and size of its connected component, linked by duplicate months."""
    monthly_hashes = materialize(compute_monthly_hashes(closes), "months")
    roots = connected_components(
        _match_duplicate_hashes(monthly_hashes), "ticker", "group_ticker"
    ).toDF("ticker", "group_ticker")
    non_root_counts = roots.groupBy("group_ticker").agg(F.count("*").alias("followers"))
    tickers = monthly_hashes.select("ticker").distinct().join(roots, "ticker", "left")
    return (
        tickers.withColumn("group_ticker", F.coalesce("group_ticker", "ticker"))
        .join(prepare_for_join(non_root_counts), "group_ticker", "left")
        .select(
            "ticker",
            "group_ticker",
            (F.coalesce("followers", F.lit(0)) + 1).alias("group_size"),
        )
    )
