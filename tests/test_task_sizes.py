"""Test that task counts scale with data size, so that no task has to hold a fixed fraction of the data."""

from __future__ import annotations

import re
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from quotelake import schemas
from quotelake.plans import gold, reconcile, silver, updates
from quotelake.plans.lake import Lake
from quotelake.plans.run import MarketRun, RunInputs
from quotelake.quality import cleaning, files
from quotelake.runtime import default_settings, create_empty_df, write_and_read_back
from quotelake.sources import drift, nearby
from quotelake.sources.manifest import create_manifest
from quotelake.streaming.changes import ChangeTable
from tests.builders import (
    day,
    list_parquet_files,
    frame,
    get_physical_plan,
    make_price_upload,
    collect_sorted_rows,
    stages_run,
    make_trend_upload,
)

TICKERS, DAYS = 400, 25


@pytest.fixture(autouse=True)
def small_tasks(spark):
    """Lower the target task size so that a few thousand rows require many tasks."""
    with default_settings(spark, {"spark.quotelake.taskBytes": "2000"}):
        yield


@pytest.fixture
def prices(spark, tmp_path):
    """Return a file-backed DataFrame of prices within a single month."""
    columns = (
        f"string(id div {DAYS}) ticker",
        f"date'2024-01-01' + int(id % {DAYS}) date",
        "float(id + 1) price",
    )
    return write_and_read_back(
        spark.range(TICKERS * DAYS).selectExpr(*columns), str(tmp_path / "prices")
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path / "lake"))


def _max_rows_per_file(layer) -> int:
    return max(pq.read_metadata(file).num_rows for file in list_parquet_files(layer))


def _min_ticker_shuffle_partitions(df) -> int:
    return min(
        int(num_partitions)
        for num_partitions in re.findall(
            r"hashpartitioning\(ticker#\d+, (\d+)\)", get_physical_plan(df)
        )
    )


def _make_corrections_df(prices):
    return prices.filter("date = '2024-01-02'").selectExpr(
        "ticker", "date", "0.5f price", "2L update_id"
    )


def _expected_corrected_prices(prices):
    return prices.selectExpr(
        "ticker", "date", "if(date = '2024-01-02', 0.5f, price) price"
    )


@contextmanager
def _assert_small_shuffle_tasks(spark):
    """Assert that every shuffle in the block, including joins, uses enough tasks and the session config is unchanged."""
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), stages_run(spark) as stages:
        original_conf = spark.conf.getAll
        yield
        assert spark.conf.getAll == original_conf
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        < TICKERS * DAYS / 8
    )


def test_upsert_splits_large_month_across_tasks(spark, lake, prices):
    lake.silver_prices.create(prices)
    lake.silver_prices.upsert(
        prices.filter("date = '2024-01-02'").selectExpr(
            "ticker", "date", "-price AS price"
        )
    )
    expected = prices.selectExpr(
        "ticker", "date", "if(date = '2024-01-02', -price, price)"
    )
    assert collect_sorted_rows(lake.silver_prices.read()) == collect_sorted_rows(
        expected
    )
    assert _max_rows_per_file(lake.silver_prices) < TICKERS * DAYS / 8


def test_gold_build_uses_more_shuffle_partitions_than_cores(spark, lake, prices):
    assert (
        _min_ticker_shuffle_partitions(
            gold.build_from_silver(
                prices, create_empty_df(spark, schemas.SILVER_TRENDS), lake.gold
            )
        )
        > 8
    )


def test_context_row_count_scales_shuffle_partitions(lake, prices):
    changes = prices.filter("ticker = '7' AND date = '2024-01-02'")
    changes_lacking_context = nearby._find_changes_lacking_context(
        lake.silver_prices, prices, changes, 5, 1, [0, 10**6]
    )
    assert _min_ticker_shuffle_partitions(
        changes_lacking_context
    ) > 8 and collect_sorted_rows(changes_lacking_context) == collect_sorted_rows(
        changes, "ticker", "date"
    )


def test_corrections_update_forward_filled_rows_when_month_is_split_across_tasks(
    lake, prices
):
    flagged_prices = prices.selectExpr("*", "date = '2024-01-03' AS was_missing")
    silver.with_missing_flag(lake.silver_prices).create(flagged_prices)
    corrections = prices.filter("date = '2024-01-02'").selectExpr(
        "ticker", "date", "0.5f price", "1L update_id"
    )
    updates.merge_updates(lake.silver_prices, corrections, "price")
    expected = prices.selectExpr(
        "ticker", "date", "if(day(date) IN (2, 3), 0.5f, price)"
    )
    assert collect_sorted_rows(lake.silver_prices.read()) == collect_sorted_rows(
        expected
    )
    assert _max_rows_per_file(lake.silver_prices) < TICKERS * DAYS / 8


def test_drifted_month_overwrite_is_split_across_tasks(lake, prices):
    layer = lake.silver_prices
    layer.create(prices.filter("ticker != '7'"))
    layer.commit(
        drift.stage_month_overwrite(
            layer, prices, drift.find_mismatched_months(prices, layer.read())
        )
    )
    assert (
        collect_sorted_rows(layer.read()) == collect_sorted_rows(prices)
        and _max_rows_per_file(layer) < TICKERS * DAYS / 8
    )


def test_change_table_deduplication_scales_shuffle_partitions(spark, tmp_path, prices):
    table = ChangeTable(
        spark, str(tmp_path / "table"), schemas.SILVER_PRICES, ["ticker", "date"]
    )
    table.upsert(0, prices.selectExpr("ticker", "date", "-price AS price"))
    table.upsert(1, prices)
    assert _min_ticker_shuffle_partitions(table.read()) > 8 and collect_sorted_rows(
        table.read()
    ) == collect_sorted_rows(prices)


def test_compare_drop_vs_fill_scales_shuffle_partitions(spark, tmp_path):
    lines = frame(
        spark,
        schemas.BRONZE_PRICES,
        make_price_upload(1, "p", [(n, str(n + 1)) for n in range(3000)]),
    )
    trends = frame(spark, schemas.BRONZE_TRENDS, make_trend_upload(1, "t", [(6, "1")]))
    inputs = RunInputs(
        create_manifest(spark, [("A", "p", "t", "N")]),
        write_and_read_back(lines, str(tmp_path / "lines")),
        trends,
    )
    impact = cleaning.compare_drop_vs_fill(inputs)
    assert _min_ticker_shuffle_partitions(impact) > 8 and collect_sorted_rows(
        impact
    ) == [("A", 3000, 3000, 0, 0, 0.0)]


def test_quarantine_write_does_not_buffer_rows_in_memory(spark, tmp_path):
    upload = make_price_upload(
        1, "p", [(n, "-1" if n % 10 == 0 else "1") for n in range(500)]
    )
    lines = write_and_read_back(
        frame(spark, schemas.BRONZE_PRICES, upload), str(tmp_path / "lines")
    )
    with stages_run(spark) as stages:
        _, counts = files.quarantine(lines, str(tmp_path / "quarantine"))
    [write_stage] = [stage for stage in stages if stage.outputRecords() == len(upload)]
    assert counts["missing_price"] == 50 and write_stage.peakExecutionMemory() == 0


def test_gold_load_and_update_keep_shuffle_tasks_small(spark, lake, prices):
    trends = create_empty_df(spark, schemas.SILVER_TRENDS)
    corrections = _make_corrections_df(prices)
    with _assert_small_shuffle_tasks(spark):
        updates.load_stored(lake, prices, trends)
        updates.update_gold(lake, corrections, None)
    assert collect_sorted_rows(lake.gold.read()) == collect_sorted_rows(
        gold.build_from_stored(_expected_corrected_prices(prices), trends)
    )


def test_run_and_corrections_keep_shuffle_tasks_small(spark, tmp_path, lake, prices):
    bronze_columns = (
        "1L upload_id",
        "ticker file_name",
        "date_format(date, 'MM/dd/yyyy') date_text",
        "string(price) price_text",
    )
    lines = write_and_read_back(
        prices.selectExpr(*bronze_columns), str(tmp_path / "lines")
    )
    trends = frame(spark, schemas.BRONZE_TRENDS, make_trend_upload(1, "t", [(6, "1")]))
    manifest = create_manifest(
        spark, [(str(n), str(n), "t", "N") for n in range(TICKERS)]
    )
    with _assert_small_shuffle_tasks(spark):
        MarketRun(lake, None, 1).execute(
            RunInputs(manifest, lines, trends), stop_after="silver"
        )
        updates.merge_updates(lake.silver_prices, _make_corrections_df(prices), "price")
    assert collect_sorted_rows(lake.silver_prices.read()) == collect_sorted_rows(
        _expected_corrected_prices(prices)
    )


def test_drift_repair_keeps_shuffle_tasks_small(spark, lake, prices):
    trends = create_empty_df(spark, schemas.SILVER_TRENDS)
    lake.silver_prices.create(_expected_corrected_prices(prices))
    lake.silver_trends.create(trends)
    lake.gold.create(gold.build_from_stored(prices, trends))
    with _assert_small_shuffle_tasks(spark):
        reconcile.repair(lake)
    assert collect_sorted_rows(lake.gold.read()) == collect_sorted_rows(
        gold.build_from_stored(_expected_corrected_prices(prices), trends)
    )
