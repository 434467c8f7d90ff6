"""Tests for physical plan properties that keep the jobs fast on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.analytics import queries as analytics
from quotelake.cli import get_reports
from quotelake.operators.uploads import (
    TICKERS_PER_TASK,
    filter_latest_upload,
    aggregate_price_days,
    join_days_to_tickers,
)
from quotelake.plans import gold
from quotelake.plans.lake import Lake
from quotelake.plans.validation import validate_tickers
from quotelake.quality import cleaning, copies, files
from quotelake.quality import queries as quality
from quotelake.runtime import default_settings
from quotelake.sources.manifest import create_manifest
from quotelake.sources.tables import read_prices, read_trends
from tests.builders import frame, get_physical_plan, make_price_upload, make_prices_df

REPORTS = [
    query for query in get_reports().values() if query.__module__ == analytics.__name__
]


def _get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning keys of each hash shuffle, in execution order."""
    return [
        re.sub(r"#\d+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ][::-1]


@pytest.mark.parametrize("query", REPORTS, ids=lambda query: query.__name__)
def test_reports_avoid_cartesian_joins_and_python_udfs(spark, awkward_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_physical_plan(query(spark, awkward_dir)),
    )


def test_building_gold_from_silver_shuffles_once(spark, awkward_dir, tmp_path):
    lake = Lake.under(spark, str(tmp_path))
    gold_df = gold.build_from_silver(
        read_prices(spark, awkward_dir), read_trends(spark, awkward_dir), lake.gold
    )
    assert _get_shuffle_keys(get_physical_plan(gold_df)) == ["ticker"]


def test_top_movers_applies_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(analytics.top_movers(spark, awkward_dir)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    assert "PushedFilters: [IsNotNull(" in get_physical_plan(
        analytics.rolling_volatility(spark, awkward_dir)
    )
    scans = [
        line
        for line in get_physical_plan(
            quality.fill_provenance(spark, awkward_dir)
        ).splitlines()
        if "FileScan" in line
    ]
    assert scans and not any("open_text" in scan for scan in scans)


@pytest.fixture
def nothing_fits_a_broadcast(spark):
    """Disable auto-broadcast joins and lower the AQE thresholds so a few thousand rows trigger skew handling."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with default_settings(spark, settings):
        yield


def _has_skew_join(df: DataFrame) -> bool:
    df.collect()
    return "skew=true" in get_physical_plan(df)


def test_widely_shared_file_triggers_skew_join(spark, nothing_fits_a_broadcast):
    manifest = create_manifest(
        spark, [(f"T{n}", "shared", "shared", "N") for n in range(4000)]
    ).repartition(8)
    bronze_df = frame(
        spark, schemas.BRONZE_PRICES, make_price_upload(1, "shared", [(0, "1")])
    )
    assert _has_skew_join(
        validate_tickers(
            manifest, aggregate_price_days(bronze_df), aggregate_price_days(bronze_df)
        )
    )
    assert _has_skew_join(cleaning.reconcile_row_counts(manifest, bronze_df))


def test_ticker_join_does_not_explode_manifest(spark):
    manifest = create_manifest(
        spark, [(f"T{n}", f"file{n // 2}", None, "N") for n in range(100)]
    )
    bronze_df = frame(
        spark,
        schemas.BRONZE_PRICES,
        make_price_upload(1, "file0", [(0, "1"), ("undated", "1")]),
    )
    joined_df = join_days_to_tickers(
        manifest, "hist_file", aggregate_price_days(bronze_df)
    )
    assert joined_df.count() == 2 and "explode" not in get_physical_plan(joined_df)


def test_ticker_join_spreads_hot_key_across_partitions(spark, nothing_fits_a_broadcast):
    hot_key_count = 20 * TICKERS_PER_TASK
    manifest = spark.range(3 * hot_key_count).selectExpr(
        "string(id) ticker",
        "if(id % 3 = 0, 'shared', string(id)) file",
        "'N' drop_flag",
    )
    bronze_df = frame(
        spark,
        schemas.BRONZE_PRICES,
        make_price_upload(1, "shared", [(0, "1")])
        + make_price_upload(2, "1", [(0, "1")]),
    )
    partition_counts_df = (
        join_days_to_tickers(manifest, "file", aggregate_price_days(bronze_df))
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert (
        sum(partition_sizes) == hot_key_count + 1
        and max(partition_sizes) < hot_key_count / 2
    )


def test_single_large_upload_triggers_skew_join(spark, nothing_fits_a_broadcast):
    upload = make_price_upload(1, "giant", [(0, str(n)) for n in range(4000)])
    bronze_df = frame(spark, schemas.BRONZE_PRICES, upload).repartition(8)
    assert _has_skew_join(filter_latest_upload(bronze_df))
    assert _has_skew_join(files.validate_price_lines(bronze_df))


def test_many_duplicate_series_trigger_skew_join(spark, nothing_fits_a_broadcast):
    prices_df = make_prices_df(
        spark, **{f"T{n}": [float(n) for n in range(1, 11)] for n in range(2000)}
    )
    assert _has_skew_join(copies.find_duplicate_months(prices_df))
    assert _has_skew_join(copies.group_duplicate_series(prices_df))
