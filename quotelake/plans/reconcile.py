"""Reconcile gold with silver and the warehouse with gold, and repair the months that have drifted.

An incremental update recomputes only the rows near its messages and assumes that all others are correct. That
assumption fails if an update is interrupted between stages and its messages are lost, if an update runs without the
warehouse, or if an earlier release is restored. These jobs compare the rows directly, so they need no change history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.plans import gold
from quotelake.plans.lake import Lake
from quotelake.plans.run import MarketRun, read_latest_status, get_last_run_no
from quotelake.plans.validation import exclude_failed_tickers
from quotelake.runtime import materialize
from quotelake.sources import sizing
from quotelake.sources.drift import (
    find_mismatched_months,
    stage_month_overwrite,
    read_months,
)
from quotelake.sources.layers import Layer
from quotelake.sources.warehouse import Warehouse, apply_mapping


def _rows(layer: Layer) -> DataFrame:
    """Read all rows of a layer, returning an empty DataFrame if it was never written."""
    return layer.scan(layer.current().parts)


def _require_complete_silver(lake: Lake) -> None:
    if (run_no := get_last_run_no(lake)) and "silver" not in MarketRun(
        lake, None, run_no
    ).finished_steps():
        raise RuntimeError(
            f"Run {run_no} stopped while it was writing silver. Resume it first."
        )


def _build_expected_gold(lake: Lake, prices: DataFrame, trends: DataFrame) -> DataFrame:
    return exclude_failed_tickers(
        gold.build_from_silver(prices, trends, lake.gold_sized_for_silver()),
        read_latest_status(lake),
    )


def _detect_gold_drift(lake: Lake) -> DataFrame:
    return find_mismatched_months(
        _build_expected_gold(lake, *[layer.read() for layer in lake.silver]),
        _rows(lake.gold),
    )


def _detect_warehouse_drift(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Find months that differ from gold. Tickers without gold keep their last published rows, which is not drift."""
    expected = exclude_failed_tickers(_rows(lake.gold), read_latest_status(lake))
    months = find_mismatched_months(apply_mapping(expected), _rows(warehouse.layer))
    return months.join(expected.select("ticker").distinct(), "ticker", "left_semi")


def _build_drift_report(layer_name: str, months: DataFrame) -> DataFrame:
    return months.select(F.lit(layer_name).alias("layer"), "*").withColumnRenamed(
        "date", "month_start"
    )


def audit(lake: Lake, warehouse: Warehouse | None = None) -> DataFrame:
    """Return ``(layer, ticker, month_start, expected_rows, stored_rows)`` for each month that has drifted.

    The 'gold' layer is compared with a rebuild from silver, and 'warehouse' with the stored gold. Equal row counts
    mean that values differ. No data is modified. Raises ``RuntimeError`` if the last run hasn't finished silver.
    """
    _require_complete_silver(lake)
    report = _build_drift_report("gold", _detect_gold_drift(lake))
    return (
        report
        if warehouse is None
        else report.union(
            _build_drift_report("warehouse", _detect_warehouse_drift(lake, warehouse))
        )
    )


def repair(lake: Lake, warehouse: Warehouse | None = None) -> DataFrame:
    """Repair gold and then the warehouse, and return the repaired months in the same format as ``audit``.

    Only those months' partitions are rewritten, in one gold version and one warehouse release. The job is idempotent:
    no version is created when there is no drift, and rerunning completes an interrupted repair.
    """
    _require_complete_silver(lake)
    layers = (
        [*lake.silver, lake.gold]
        if warehouse is None
        else [*lake.silver, lake.gold, warehouse.layer]
    )
    with sizing.limit_task_size(
        lake.spark, max(sizing.work_bytes(_rows(layer)) for layer in layers)
    ):
        gold_drift = materialize(_detect_gold_drift(lake), "drift")
        target = lake.gold_sized_for_silver()
        tickers = gold_drift.select("ticker").distinct()
        expected = _build_expected_gold(
            lake, *[layer.read_matching(tickers) for layer in lake.silver]
        )
        target.commit(stage_month_overwrite(target, expected, gold_drift))
        if warehouse is None:
            return _build_drift_report("gold", gold_drift)
        warehouse_drift = materialize(_detect_warehouse_drift(lake, warehouse), "drift")
        warehouse.replace_months(
            read_months(target, target.current(), warehouse_drift),
            warehouse_drift,
            max(get_last_run_no(lake), 1),
        )
    return _build_drift_report("gold", gold_drift).union(
        _build_drift_report("warehouse", warehouse_drift)
    )


def unpublish_stale_tickers(
    lake: Lake, warehouse: Warehouse, ended_before: date
) -> DataFrame:
    """Unpublish tickers that are no longer updated, and return them with their ``last_date``.

    A ticker that keeps failing or was removed from the manifest retains its last published rows. It is unpublished if
    it has no gold rows, has no 'ok' status in the last run, and has no published date on or after ``ended_before``.
    """
    last_dates = (
        _rows(warehouse.layer).groupBy("ticker").agg(F.max("date").alias("last_date"))
    )
    valid_tickers = read_latest_status(lake).filter(F.col("status") == "ok")
    active_tickers = valid_tickers.select("ticker").union(
        _rows(lake.gold).select("ticker").distinct()
    )
    candidates = last_dates.filter(
        F.col("last_date").isNull() | (F.col("last_date") < ended_before)
    )
    stale_tickers = materialize(
        candidates.join(active_tickers, "ticker", "left_anti"), "stale"
    )
    warehouse.withdraw(stale_tickers)
    return stale_tickers
