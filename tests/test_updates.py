"""Tests for upserting late-arriving and corrected values into stored layers and quarantining invalid lines."""

from __future__ import annotations

import math
import random

import pytest

from quotelake import schemas
from quotelake.plans import gold, updates
from quotelake.plans.lake import Lake
from quotelake.quality.files import quarantine
from quotelake.sources.layers import Layer
from quotelake.sources.tables import with_date_column
from tests.builders import (
    NEW_YEAR,
    day,
    list_parquet_files,
    frame,
    make_price_upload,
    make_prices_df,
    collect_sorted_rows,
    stop,
    unreadable,
)


def _make_feed_df(spark, schema, messages):
    return with_date_column(
        frame(spark, schema, [(*message, NEW_YEAR) for message in messages])
    )


def test_upsert_prices_is_idempotent_and_order_independent(spark, tmp_path):
    layer = Lake.under(spark, str(tmp_path)).silver_prices
    layer.create(make_prices_df(spark, A=[1.0, 2.0, None]))
    invalid_messages = [
        (20, "A", day(1), -1.0),
        (21, "A", day(1), math.nan),
        (22, "A", None, 3.0),
        (23, "A", day(1), None),
    ]
    newer_batch = _make_feed_df(
        spark,
        schemas.PRICE_UPDATES,
        [(9, "A", day(0), 1.0), (8, "NEW", day(0), 0.0), *invalid_messages * 2],
    )
    older_messages = [
        (1, "A", day(0), 7.0),
        (2, "NEW", day(0), 7.0),
        (3, "A", day(2), -2.0),
    ]
    older_batch = _make_feed_df(spark, schemas.PRICE_UPDATES, older_messages)

    for batch in (newer_batch, older_batch, newer_batch):
        updates.upsert_prices(layer, batch, str(tmp_path / "rejected"))

    assert collect_sorted_rows(updates.read_with_origin(layer)) == [
        ("A", day(0), 1.0, "updated", 9),
        ("A", day(1), 2.0, "stored", None),
        ("A", day(2), -2.0, "updated", 3),
        ("NEW", day(0), 0.0, "inserted", 8),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")), "update_id"
    ) == [(20,), (21,), (22,), (23,)]


def test_update_gold_matches_rebuild_and_rewrites_only_affected_bucket(spark, tmp_path):
    lake = Lake.under(spark, str(tmp_path))
    other_prices = {f"T{n}": [1.0] for n in range(12)}
    updates.load_stored(
        lake,
        make_prices_df(spark, A=[1.0, None, 3.0], **other_prices),
        frame(spark, schemas.SILVER_TRENDS, []),
    )
    parts_before = set(lake.gold.current().parts)
    prices = _make_feed_df(
        spark, schemas.PRICE_UPDATES, [(1, "A", day(0), 5.0), (2, "T1", day(0), -1.0)]
    )
    trends = _make_feed_df(
        spark, schemas.TREND_UPDATES, [(1, "A", day(4), 40), (2, "T2", day(4), None)]
    )

    for _ in range(2):
        updates.update_gold(lake, prices, trends)

    expected_trends = frame(spark, schemas.SILVER_TRENDS, [("A", day(4), 40)])
    expected_gold = gold.build_from_stored(
        make_prices_df(spark, A=[5.0, None, 3.0], **other_prices), expected_trends
    )
    assert collect_sorted_rows(lake.gold.read()) == collect_sorted_rows(expected_gold)
    assert len(parts_before - set(lake.gold.current().parts)) == 1


def test_daily_append_reads_two_months_and_writes_one(spark, tmp_path):
    lake = Lake.under(spark, str(tmp_path))
    tickers = [f"T{n}" for n in range(12)]
    trends = frame(
        spark, schemas.SILVER_TRENDS, [("T0", day(7), 40), ("T0", day(133), 50)]
    )
    updates.load_stored(
        lake, make_prices_df(spark, **dict.fromkeys(tickers, [1.0] * 135)), trends
    )
    files_before = {
        layer: list_parquet_files(layer) for layer in (lake.silver_prices, lake.gold)
    }
    prices = _make_feed_df(
        spark,
        schemas.PRICE_UPDATES,
        [(n, ticker, day(135), 2.0) for n, ticker in enumerate(tickers)] * 2,
    )

    with unreadable(
        lake.silver_prices,
        [part for part in lake.silver_prices.current().parts if part.month < 202404],
    ):
        updates.update_gold(
            lake, prices, _make_feed_df(spark, schemas.TREND_UPDATES, [])
        )

    for layer, old_files in files_before.items():
        assert (
            sorted(file.parts[-3] for file in list_parquet_files(layer) - old_files)
            == ["month=202405"] * 4
        )
    expected_prices = make_prices_df(
        spark, **dict.fromkeys(tickers, [1.0] * 135 + [2.0])
    )
    assert collect_sorted_rows(lake.gold.read()) == collect_sorted_rows(
        gold.build_from_stored(expected_prices, trends)
    )


def test_correction_upserts_22_rows_and_reads_only_surrounding_months(
    spark, tmp_path, monkeypatch
):
    lake = Lake.under(spark, str(tmp_path))
    quotes = [float(n) for n in range(200)]
    trends = frame(
        spark, schemas.SILVER_TRENDS, [("A", day(n), n) for n in range(0, 200, 7)]
    )
    updates.load_stored(lake, make_prices_df(spark, A=quotes), trends)
    snapshot_before = lake.gold.current()
    original_upsert = Layer.upsert
    upserted_dates = {}

    def record_upsert(layer, rows, *args):
        upserted_dates[layer.path] = collect_sorted_rows(rows, "date")
        original_upsert(layer, rows, *args)

    monkeypatch.setattr(Layer, "upsert", record_upsert)
    distant_price_parts, distant_trend_parts = (
        [part for part in layer.current().parts if abs(part.month - 202404) > 1]
        for layer in lake.silver
    )
    with unreadable(lake.silver_prices, distant_price_parts), unreadable(
        lake.silver_trends, distant_trend_parts
    ):
        updates.correct_prices(
            lake, _make_feed_df(spark, schemas.PRICE_UPDATES, [(1, "A", day(100), 0.5)])
        )

    assert upserted_dates[lake.gold.path] == [(day(n),) for n in range(94, 116)]
    assert [
        part.month
        for part in set(snapshot_before.parts) - set(lake.gold.current().parts)
    ] == [202404]
    quotes[100] = 0.5
    assert collect_sorted_rows(lake.gold.read()) == collect_sorted_rows(
        gold.build_from_stored(make_prices_df(spark, A=quotes), trends)
    )


def test_update_gold_matches_rebuild_for_sparse_series(spark, tmp_path):
    lake = Lake.under(spark, str(tmp_path))
    rng = random.Random(3)
    sizes = {"DAILY": 400, "WEEKLY": 60, "MONTHLY": 14, "TWICE": 2, "NEW": 0}

    def make_random_series(counts: dict[str, int], value_type: type) -> dict:
        keys = [
            (ticker, day(n))
            for ticker, count in counts.items()
            for n in rng.sample(range(420), count)
        ]
        return {key: value_type(rng.randrange(100)) for key in keys}

    def make_silver_dfs() -> list:
        schema_series_pairs = zip(
            (schemas.SILVER_PRICES, schemas.SILVER_TRENDS),
            (prices, trends),
            strict=True,
        )
        return [
            frame(spark, schema, [(*key, value) for key, value in series.items()])
            for schema, series in schema_series_pairs
        ]

    prices = {
        key: None if price < 20 else price
        for key, price in make_random_series(sizes, float).items()
    }
    prices |= {("PAUSED", day(n)): 1.0 + n for n in [*range(40), *range(380, 420)]}
    trends = make_random_series(
        {ticker: size // 5 for ticker, size in sizes.items()}, int
    )
    updates.load_stored(lake, *make_silver_dfs())
    for update_id in range(2):
        new_prices = make_random_series(dict.fromkeys(sizes, 2), float) | {
            ("PAUSED", day(37 + 345 * update_id)): 0.0
        }
        new_trends = make_random_series(dict.fromkeys(sizes, 1), int)
        schema_update_pairs = zip(
            (schemas.PRICE_UPDATES, schemas.TREND_UPDATES),
            (new_prices, new_trends),
            strict=True,
        )
        feeds = [
            _make_feed_df(
                spark, schema, [(update_id, *key, v) for key, v in new_values.items()]
            )
            for schema, new_values in schema_update_pairs
        ]
        updates.update_gold(lake, *feeds)
        prices, trends = prices | new_prices, trends | new_trends
        assert collect_sorted_rows(lake.gold.read()) == collect_sorted_rows(
            gold.build_from_stored(*make_silver_dfs())
        )


def test_trend_on_new_date_updates_earlier_gold_rows(spark, tmp_path):
    lake = Lake.under(spark, str(tmp_path))
    trend_rows = [("A", day(0), 10), ("A", day(3), 40)]
    updates.load_stored(
        lake,
        make_prices_df(spark, A=[1.0, 2.0, 3.0]),
        frame(spark, schemas.SILVER_TRENDS, trend_rows[:1]),
    )
    prices = _make_feed_df(spark, schemas.PRICE_UPDATES, [(1, "A", day(3), 4.0)])

    updates.update_gold(
        lake, prices, _make_feed_df(spark, schemas.TREND_UPDATES, [(1, *trend_rows[1])])
    )

    expected_gold = gold.build_from_stored(
        make_prices_df(spark, A=[1.0, 2.0, 3.0, 4.0]),
        frame(spark, schemas.SILVER_TRENDS, trend_rows),
    )
    assert collect_sorted_rows(lake.gold.read()) == collect_sorted_rows(expected_gold)


def test_daily_merges_keep_one_file_per_month(spark, tmp_path):
    layer = Lake.under(spark, str(tmp_path)).silver_prices
    layer.create(make_prices_df(spark, A=[0.0]))
    for n in (1, 2):
        updates.merge_updates(
            layer,
            _make_feed_df(spark, schemas.PRICE_UPDATES, [(n, "A", day(n), float(n))]),
            "price",
        )
        assert layer.current().files == 1
    assert collect_sorted_rows(layer.read()) == collect_sorted_rows(
        make_prices_df(spark, A=[0.0, 1.0, 2.0])
    )


def test_update_interrupted_after_silver_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    lake = Lake.under(spark, str(tmp_path))
    empty_trends = frame(spark, schemas.SILVER_TRENDS, [])
    updates.load_stored(lake, make_prices_df(spark, A=[1.0], BTC=[1.0]), empty_trends)
    gold_before = collect_sorted_rows(lake.gold.read())
    batch = _make_feed_df(
        spark, schemas.PRICE_UPDATES, [(1, "A", day(1), 2.0), (2, "BTC", day(1), 3.0)]
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "around_changes", stop)
        updates.correct_prices(lake, batch)
    assert collect_sorted_rows(lake.gold.read()) == gold_before
    updates.correct_prices(lake, batch)
    expected_prices = make_prices_df(spark, A=[1.0, 2.0], BTC=[1.0, 3.0])
    assert collect_sorted_rows(lake.silver_prices.read()) == collect_sorted_rows(
        expected_prices
    )
    assert collect_sorted_rows(lake.gold.read()) == collect_sorted_rows(
        gold.build_from_stored(expected_prices, empty_trends)
    )


def test_quarantine_accepts_or_rejects_each_line_exactly_once(spark, tmp_path):
    raw_quotes = [
        (0, "5"),
        (0, "-1"),
        (1, " -1.0 "),
        (2, "n/a"),
        ("soon", "-1"),
        (3, "0"),
    ]
    lines = frame(
        spark,
        schemas.BRONZE_PRICES,
        make_price_upload(1, "a", raw_quotes) + make_price_upload(2, "a", [(0, "5")]),
    )
    rejected, counts = quarantine(lines, str(tmp_path / "lines"))

    assert counts == {
        "bad_date": 1,
        "repeated_date": 1,
        "missing_price": 1,
        "bad_price": 1,
    }
    assert (
        dict(
            collect_sorted_rows(spark.read.parquet(str(tmp_path / "lines" / "_counts")))
        )
        == counts
    )
    expected_reasons = {
        3: "repeated_date",
        4: "missing_price",
        5: "bad_price",
        6: "bad_date",
    }
    assert collect_sorted_rows(rejected, "line_no", "reason") == list(
        expected_reasons.items()
    )
    accepted = spark.read.parquet(str(tmp_path / "lines" / "rejected=false"))
    assert collect_sorted_rows(accepted, "upload_id", "line_no") == [
        (1, 2),
        (1, 7),
        (2, 2),
    ]
