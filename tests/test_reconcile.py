"""Tests for detecting drift between layers from row data alone and repairing it month by month."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from quotelake import schemas
from quotelake.plans import gold, reconcile, updates
from quotelake.plans.lake import Lake
from quotelake.plans.run import MarketRun, RunInputs
from quotelake.sources import filesystem
from quotelake.sources.drift import find_mismatched_months, stage_month_overwrite
from quotelake.sources.warehouse import Warehouse, apply_mapping
from tests.builders import (
    day,
    frame,
    make_price_upload,
    make_prices_df,
    collect_sorted_rows,
    stop,
    make_trend_upload,
    unreadable,
)

JANUARY = day(0)
FEBRUARY = day(31)
MARCH = day(60)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    seeded_lake = Lake.under(spark, str(tmp_path / "lake"))
    prices_df = make_prices_df(
        spark, A=[1.0 + n / 7 for n in range(120)], B=[2.0] * 120
    )
    updates.load_stored(
        seeded_lake, prices_df, frame(spark, schemas.SILVER_TRENDS, [("A", day(6), 50)])
    )
    return seeded_lake


@pytest.fixture
def warehouse(spark, lake, tmp_path) -> Warehouse:
    seeded_warehouse = replace(
        Warehouse.scratch(spark), root=str(tmp_path / "warehouse")
    )
    seeded_warehouse.publish(lake.gold.read())
    return seeded_warehouse


def _make_correction_df(spark, ticker: str, day_offset: int, price: float):
    return frame(spark, schemas.PRICE_MESSAGES, [(1, ticker, day(day_offset), price)])


def _rebuild_gold_rows(lake: Lake) -> list[tuple]:
    return collect_sorted_rows(
        apply_mapping(gold.build_from_stored(*[layer.read() for layer in lake.silver]))
    )


def test_find_mismatched_months_agrees_with_full_row_comparison(spark):
    rng = random.Random(1)

    def make_random_row() -> tuple:
        row_date = rng.choice([None, *map(day, range(0, 400, 9))])
        return (
            rng.choice("aAbcdefg"),
            row_date,
            None,
            None,
            *rng.choices([None, 1.0], k=2),
        )

    common_rows = [make_random_row() for _ in range(300)]
    expected = [
        *common_rows,
        *[make_random_row() for _ in range(20)],
        ("moved", day(0), None, None, 1.0),
        *[("twice", day(0))] * 2,
    ]
    stored = [
        *common_rows,
        *[make_random_row() for _ in range(20)],
        ("moved", day(0), None, None, None, 1.0),
        *[("twice", day(1))] * 2,
    ]
    row_counts = [Counter(rows) for rows in (expected, stored)]

    def get_month_key(row: tuple) -> tuple:
        return row[0], row[1] and row[1].replace(day=1)

    month_counts = [Counter(map(get_month_key, rows)) for rows in (expected, stored)]
    mismatched_keys = {
        get_month_key(row)
        for row in (row_counts[0] - row_counts[1]) + (row_counts[1] - row_counts[0])
    }
    nan_rows = [("nan", day(0), math.nan)]
    mismatched_df = find_mismatched_months(
        frame(spark, schemas.GOLD, expected + nan_rows),
        frame(spark, schemas.GOLD, nan_rows + stored),
    )
    assert set(collect_sorted_rows(mismatched_df)) == {
        (*key, month_counts[0][key], month_counts[1][key]) for key in mismatched_keys
    }


def test_month_overwrite_replaces_or_clears_months_without_reading_other_partitions(
    spark, lake
):
    layer = lake.silver_prices
    layer.append(
        frame(spark, schemas.SILVER_PRICES, [("A", None, 4.0), ("B", None, 4.0)])
    )
    months_df = frame(
        spark, "ticker string, date date", [("A", FEBRUARY), ("A", MARCH), ("A", None)]
    )
    source_df = frame(
        spark,
        schemas.SILVER_PRICES,
        [("A", day(40), 9.0), ("A", day(0), 9.0), ("B", day(40), 9.0)],
    )
    unaffected_rows = [
        row
        for row in collect_sorted_rows(layer.read())
        if row[0] == "B" or (row[1] and row[1].month in (1, 4))
    ]
    with unreadable(
        layer,
        set(layer.current().parts) - set(layer.parts_for(months_df, layer.current())),
    ):
        layer.commit(stage_month_overwrite(layer, source_df, months_df))
    assert Counter(collect_sorted_rows(layer.read())) == Counter(
        [*unaffected_rows, ("A", day(40), 9.0)]
    )


def test_repair_propagates_silver_correction_to_affected_months_only(
    spark, lake, warehouse
):
    updates.merge_updates(
        lake.silver_prices, _make_correction_df(spark, "A", 55, 99.0), "price"
    )
    affected_months = [("A", FEBRUARY, 29, 29), ("A", MARCH, 31, 31)]
    assert collect_sorted_rows(reconcile.audit(lake, warehouse)) == [
        ("gold", *month) for month in affected_months
    ]

    layers = lake.gold, warehouse.layer
    parts_before = [set(layer.current().parts) for layer in layers]
    repaired_df = reconcile.repair(lake, warehouse)
    assert collect_sorted_rows(repaired_df) == [
        (layer, *month) for layer in ("gold", "warehouse") for month in affected_months
    ]
    assert collect_sorted_rows(warehouse.read()) == _rebuild_gold_rows(lake)
    for layer, parts in zip(layers, parts_before, strict=True):
        assert sorted(part.month for part in set(layer.current().parts) - parts) == [
            202402,
            202403,
        ]

    versions = [layer.current() for layer in layers]
    assert (
        collect_sorted_rows(reconcile.repair(lake, warehouse)) == []
        and [layer.current() for layer in layers] == versions
    )


def test_interrupted_repair_publishes_nothing_and_completes_on_retry(
    spark, lake, warehouse, monkeypatch
):
    published_rows = collect_sorted_rows(warehouse.read())
    updates.merge_updates(
        lake.silver_prices, _make_correction_df(spark, "NEW", 3, 5.0), "price"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "release", stop)
        reconcile.repair(lake, warehouse)
    assert collect_sorted_rows(warehouse.read()) == published_rows
    assert collect_sorted_rows(reconcile.repair(lake, warehouse)) == [
        ("warehouse", "NEW", JANUARY, 1, 0)
    ]
    assert collect_sorted_rows(warehouse.read()) == _rebuild_gold_rows(lake)


def test_repair_deletes_orphan_rows_but_keeps_published_tickers_missing_from_gold(
    spark, lake, warehouse
):
    orphan_df = frame(
        spark, schemas.GOLD, [("A", day(200), 1.0), ("GONE", day(0), 1.0)]
    )
    lake.gold.upsert(orphan_df)
    warehouse.amend(orphan_df)
    july = day(200).replace(day=1)
    assert collect_sorted_rows(reconcile.repair(lake, warehouse)) == [
        ("gold", "A", july, 0, 1),
        ("gold", "GONE", JANUARY, 0, 1),
        ("warehouse", "A", july, 0, 1),
    ]
    assert collect_sorted_rows(warehouse.read()) == [
        *_rebuild_gold_rows(lake),
        ("GONE", day(0), 1.0, None, None, None),
    ]


def test_repair_rejects_lake_with_run_interrupted_in_silver(spark, lake):
    filesystem.make_folder(spark, f"{lake.runs_root}/1")
    with pytest.raises(RuntimeError, match="Resume it first"):
        reconcile.repair(lake)


def test_restore_tickers_rolls_back_selected_tickers_reading_only_changed_months(
    spark, lake, warehouse
):
    original_rows = collect_sorted_rows(warehouse.read(["A"]))
    corrections = [
        _make_correction_df(spark, ticker, 32, 99.0) for ticker in ("A", "B", "NEW")
    ]
    updates.correct_prices(
        lake, corrections[0].union(corrections[1]).union(corrections[2]), warehouse
    )
    corrected_rows = collect_sorted_rows(warehouse.read(["B"]))
    with unreadable(
        warehouse.layer, set(warehouse.kept(1).parts) & set(warehouse.kept(2).parts)
    ):
        assert [
            warehouse.restore_tickers(1, ["A", "NEW", "unknown"]) for _ in range(2)
        ] == [3, 3]
    assert collect_sorted_rows(warehouse.read()) == original_rows + corrected_rows
    assert collect_sorted_rows(reconcile.audit(lake, warehouse)) == [
        ("warehouse", "A", FEBRUARY, 29, 29),
        ("warehouse", "NEW", FEBRUARY, 1, 0),
    ]


def test_unpublish_removes_only_stale_unmaintained_tickers_and_is_reversible(
    spark, tmp_path
):
    lake = Lake.under(spark, str(tmp_path))
    warehouse = Warehouse.scratch(spark)
    ticker_files = [
        ("healthy", "old"),
        ("failing", "old"),
        ("unlisted", "old"),
        ("recent", "new"),
    ]
    inputs = RunInputs(
        frame(spark, schemas.MANIFEST, [(*entry, "t") for entry in ticker_files]),
        frame(
            spark,
            schemas.BRONZE_PRICES,
            make_price_upload(1, "old", [(0, "1")])
            + make_price_upload(2, "new", [(40, "2")]),
        ),
        frame(spark, schemas.BRONZE_TRENDS, make_trend_upload(1, "t", [(0, "5")])),
    )
    MarketRun(lake, warehouse, 1).execute(inputs)
    updated_manifest = frame(
        spark, schemas.MANIFEST, [("healthy", "old", "t"), ("failing", "absent", "t")]
    )
    MarketRun(lake, warehouse, 2).execute(replace(inputs, manifest=updated_manifest))
    rows_before = collect_sorted_rows(warehouse.read())

    assert collect_sorted_rows(
        reconcile.unpublish_stale_tickers(lake, warehouse, day(40))
    ) == [("failing", day(0)), ("unlisted", day(0))]
    assert collect_sorted_rows(warehouse.read()) == [
        row for row in rows_before if row[0] in ("healthy", "recent")
    ]
    assert (
        collect_sorted_rows(reconcile.unpublish_stale_tickers(lake, warehouse, day(40)))
        == []
        and len(warehouse.releases()) == 3
    )
    warehouse.restore(2)
    assert collect_sorted_rows(warehouse.read()) == rows_before
