"""Streaming tests: updating stored results with late-arriving data and recovering from interruptions."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotelake import schemas
from quotelake.operators.sliced_windows import WINDOW_ROWS_SETTING
from quotelake.plans import gold
from quotelake.runtime import default_settings
from quotelake.sources.manifest import create_manifest
from quotelake.sources.tables import SCHEMAS
from quotelake.streaming.changes import ChangeTable
from quotelake.streaming.job import StreamJob, read_feed
from quotelake.streaming.layers import (
    CurrentPrices,
    GoldSeries,
    PricesWithInterest,
    SilverPrices,
)
from quotelake.streaming.monitoring import FeedHealth, FeedSilences, PriceAlerts
from tests.builders import (
    NEW_YEAR,
    make_arrow_table,
    day,
    list_parquet_files,
    frame,
    make_price_upload,
    make_prices_df,
    collect_sorted_rows,
    unreadable,
)

PRICES, TRENDS = "price_updates", "trend_updates"


def at(hours: float):
    return NEW_YEAR + timedelta(hours=hours)


class StreamingJobHarness:
    """Manage a streaming job's input directories and restart the job from its checkpoint after each input batch."""

    def __init__(self, job: StreamJob, *tables: str):
        self.job = job
        self.inboxes = {table: Path(job.folder) / "inbox" / table for table in tables}
        for input_dir in self.inboxes.values():
            input_dir.mkdir(parents=True)

    def deliver(self, *rows_per_table: list[tuple]) -> list[tuple]:
        for (table, input_dir), rows in zip(
            self.inboxes.items(), rows_per_table, strict=False
        ):
            if rows:
                pq.write_table(
                    make_arrow_table(SCHEMAS[table], rows),
                    input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
                )
        self.job.catch_up(
            *[
                read_feed(self.job.spark, str(input_dir), table)
                for table, input_dir in self.inboxes.items()
            ]
        )
        return collect_sorted_rows(self.job.result.read())


def test_change_table_keeps_latest_rows_across_generations(spark, tmp_path):
    table = ChangeTable(
        spark,
        str(tmp_path),
        schemas.SILVER_PRICES,
        ["ticker", "date"],
        generation_length=2,
    )
    ticker_a_scope = frame(spark, "ticker string", [("A",)])
    assert collect_sorted_rows(table.read()) == []
    table.upsert(0, make_prices_df(spark, A=[1.0, 2.0, 3.0], B=[4.0]))
    table.replace(1, make_prices_df(spark, A=[1.0, None]), within=ticker_a_scope)
    assert collect_sorted_rows(table.changed_by(1)) == [("A", day(1), None)]
    table.upsert(1, make_prices_df(spark, REPLAYED=[0.0]))
    assert collect_sorted_rows(table.read()) == [
        ("A", day(0), 1.0),
        ("A", day(1), None),
        ("B", day(0), 4.0),
    ]
    table.replace(2, make_prices_df(spark, A=[1.0]), within=ticker_a_scope)
    table.upsert(3, make_prices_df(spark, B=[5.0]))
    make_prices_df(spark, HALF_WRITTEN=[0.0]).write.parquet(
        str(tmp_path / "write-0" / "month=202401" / "bucket=0")
    )

    assert collect_sorted_rows(table.read()) == [("A", day(0), 1.0), ("B", day(0), 5.0)]


def test_change_table_deletes_old_generations_without_rewriting_unchanged_months(
    spark, tmp_path
):
    table = ChangeTable(
        spark,
        str(tmp_path),
        schemas.SILVER_PRICES,
        ["ticker", "date"],
        generation_length=2,
    )
    table.upsert(0, frame(spark, table.schema, [("A", day(100), 0.0)]))
    unchanged_month_files = list_parquet_files(table.layer)
    for batch_id in range(1, 7):
        table.upsert(batch_id, make_prices_df(spark, A=[float(batch_id)]))
    assert collect_sorted_rows(table.read()) == [
        ("A", day(0), 6.0),
        ("A", day(100), 0.0),
    ]
    assert (
        unchanged_month_files < list_parquet_files(table.layer)
        and len(list_parquet_files(table.layer)) == 3
    )


def test_single_ticker_read_prunes_other_buckets(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), schemas.SILVER_PRICES, ["ticker", "date"])
    for batch_id in range(2):
        table.upsert(
            batch_id,
            make_prices_df(spark, **{f"T{n}": [float(batch_id)] for n in range(30)}),
        )
    ticker_prices = table.read_within(frame(spark, "ticker string", [("T7",)]))
    assert collect_sorted_rows(ticker_prices) == [("T7", day(0), 1.0)]
    scanned_buckets, all_buckets = (
        {Path(file).parent.name for file in df.inputFiles()}
        for df in (ticker_prices, table.read())
    )
    assert len(scanned_buckets) == 1 and len(all_buckets) == 4


def test_streaming_gold_matches_rebuild_and_prunes_month_partitions(spark, tmp_path):
    harness = StreamingJobHarness(GoldSeries(spark, str(tmp_path)), PRICES, TRENDS)
    rng = random.Random(1)
    days_by_ticker = {"DAILY": range(240), "SPARSE": range(0, 240, 15)}
    prices = {
        (ticker, day(n)): float(rng.randrange(100))
        for ticker in days_by_ticker
        for n in days_by_ticker[ticker]
    }
    trends = [("DAILY", day(n), n) for n in range(0, 240, 7)]

    def process_and_verify_batch(
        update_id: int, new_prices: dict, new_trends: list
    ) -> None:
        messages = [
            (update_id, *key, price, at(0)) for key, price in new_prices.items()
        ]
        actual = harness.deliver(
            messages, [(update_id, *trend, at(0)) for trend in new_trends]
        )
        prices.update(new_prices)
        silver_prices = frame(
            spark,
            schemas.SILVER_PRICES,
            [(*key, price) for key, price in prices.items()],
        )
        assert actual == collect_sorted_rows(
            gold.build_from_stored(
                silver_prices, frame(spark, schemas.SILVER_TRENDS, trends)
            )
        )

    process_and_verify_batch(1, prices, trends)
    process_and_verify_batch(2, {("SPARSE", day(100)): 0.5}, [])
    aligned_layer = harness.job.aligned.layer
    with unreadable(
        aligned_layer,
        [
            part
            for part in aligned_layer.current().parts
            if abs(part.month - 202404) > 1
        ],
    ):
        process_and_verify_batch(3, {("DAILY", day(100)): 0.25}, [])


def test_silver_uses_latest_upload_regardless_of_arrival_order(spark, tmp_path):
    manifest = create_manifest(
        spark, [("FILLS", "p", None, "N"), ("DROPS", "p", None, "Y")]
    )
    harness = StreamingJobHarness(
        SilverPrices(spark, str(tmp_path), manifest, generation_length=2),
        "bronze_prices",
    )
    old_upload = make_price_upload(1, "p", [(0, "1"), (9, "1")])
    new_upload = make_price_upload(2, "p", [(1, "-1"), (0, "5")])
    duplicate_date_upload = make_price_upload(3, "p", [(0, "7"), (0, "7")])

    assert harness.deliver([old_upload[1], new_upload[0]]) == [("FILLS", day(1), None)]
    assert harness.deliver([new_upload[1], old_upload[0]]) == [
        ("DROPS", day(0), 5.0),
        ("FILLS", day(0), 5.0),
        ("FILLS", day(1), 5.0),
    ]
    assert harness.deliver(duplicate_date_upload[:1]) == [
        ("DROPS", day(0), 7.0),
        ("FILLS", day(0), 7.0),
    ]
    assert harness.deliver(duplicate_date_upload[1:]) == []


def test_current_prices_deduplicates_and_rejects_invalid_messages(spark, tmp_path):
    harness = StreamingJobHarness(CurrentPrices(spark, str(tmp_path)), PRICES)
    latest = (5, "A", day(0), 2.0, at(1))
    stale = (4, "A", day(0), 1.0, at(2))
    invalid = (6, "A", day(0), -1.0, at(3))
    harness.deliver([latest, latest, invalid])
    assert harness.deliver([stale, latest, invalid]) == [
        ("A", day(0), 2.0, 5, at(1), 2)
    ]
    assert collect_sorted_rows(harness.job.rejected.read()) == [invalid]


@pytest.mark.parametrize("tables_stored", [1, 2])
def test_gold_updates_earlier_rows_and_recovers_from_mid_batch_failure(
    spark, tmp_path, monkeypatch, tables_stored
):
    harness = StreamingJobHarness(GoldSeries(spark, str(tmp_path)), PRICES, TRENDS)
    original_store = ChangeTable._store
    written_tables = []
    harness.deliver(
        [
            (1, "A", day(0), 2.0, at(0)),
            (3, "A", day(1), 4.0, at(0)),
            (4, "B", day(0), 1.0, at(0)),
        ]
    )

    def store_then_fail(table, batch_id, rows):
        original_store(table, batch_id, rows)
        written_tables.append(table)
        if len(written_tables) == tables_stored:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ChangeTable, "_store", store_then_fail)
        harness.deliver([(2, "A", day(1), 99.0, at(0))], [(1, "A", day(2), 30, at(0))])

    assert harness.deliver([(5, "A", day(0), 6.0, at(0))]) == [
        ("A", day(0), 6.0, None, 6.0, 30.0),
        ("A", day(1), 4.0, None, 5.0, 30.0),
        ("A", day(2), 4.0, 30, 14 / 3, 30.0),
        ("B", day(0), 1.0, None, 1.0, None),
    ]


@pytest.mark.parametrize("job", [GoldSeries, PricesWithInterest])
def test_restart_succeeds_when_either_feed_was_initially_empty(spark, tmp_path, job):
    batches = [
        ([(1, "A", day(0), 2.0, at(0))], []),
        ([], [(1, "A", day(0), 30, at(0))]),
    ]
    for name, ordered_batches in {
        "prices first": batches,
        "trends first": batches[::-1],
    }.items():
        harness = StreamingJobHarness(job(spark, str(tmp_path / name)), PRICES, TRENDS)
        for batch in ordered_batches:
            harness.deliver(*batch)
        assert collect_sorted_rows(harness.job.result.read(), "price", "g_trend") == [
            (2.0, 30)
        ]


def test_join_matches_nearest_week_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamingJobHarness(
        PricesWithInterest(spark, str(tmp_path)), PRICES, TRENDS
    )
    assert harness.deliver([], [(5, "A", day(7), 70, at(0))]) == []
    prices = [(n, "A", day(n), 1.0, at(0)) for n in (0, 1, 4)]
    assert [row[3:] for row in harness.deliver(prices)] == [
        (None, None),
        (day(7), 70),
        (day(7), 70),
    ]
    trend_updates = [
        (1, "A", day(3), 30, at(0)),
        (6, "A", day(7), 77, at(0)),
        (2, "A", day(7), 11, at(0)),
    ]
    assert [row[3:] for row in harness.deliver([], trend_updates)] == [
        (day(3), 30),
        (day(3), 30),
        (day(7), 77),
    ]


@pytest.fixture(params=["1", "1000"], ids=["in slices", "in one window"])
def window_rows(spark, request):
    with default_settings(spark, {WINDOW_ROWS_SETTING: request.param}):
        yield


def test_late_message_retracts_and_adds_alerts(spark, tmp_path, window_rows):
    harness = StreamingJobHarness(
        PriceAlerts(spark, str(tmp_path), make_prices_df(spark, A=[100.0])), PRICES
    )
    initial_alerts = harness.deliver(
        [
            (n, "A", day(1), price, at(0))
            for n, price in [(10, 125.0), (11, 90.0), (2, 75.0)]
        ]
    )
    assert [(row[0], *row[4:]) for row in initial_alerts] == [
        (2, 100.0, "down"),
        (10, 100.0, "up"),
    ]
    updated_alerts = harness.deliver(
        [(5, "A", day(0), 120.0, at(0)), (12, "A", day(0), 1.0, at(0))]
    )
    assert [(row[0], *row[4:]) for row in updated_alerts] == [
        (2, 100.0, "down"),
        (11, 120.0, "down"),
    ]


def test_feed_health_counts_late_rows_in_their_original_utc_hour(spark, tmp_path):
    harness = StreamingJobHarness(FeedHealth(spark, str(tmp_path)), PRICES)
    on_time = (1, "A", day(366), 1.0, at(23.5))
    late = (2, "a", day(364), -1.0, at(23.99))
    harness.deliver([on_time, (3, "A", None, 1.0, at(24))])
    assert harness.deliver([on_time, late]) == [
        (at(23), 3, 2, 2, 1, 1),
        (at(24), 1, 1, 1, 1, 0),
    ]


def test_feed_gaps_open_close_and_split(spark, tmp_path):
    harness = StreamingJobHarness(
        FeedSilences(spark, str(tmp_path), generation_length=2), PRICES
    )

    def make_messages(**hours_by_ticker: list[int]) -> list[tuple]:
        return [
            (hour, ticker, None, None, at(hour))
            for ticker, hours in hours_by_ticker.items()
            for hour in hours
        ]

    assert harness.deliver(make_messages(A=[0], B=[72])) == []
    assert harness.deliver(make_messages(B=[200])) == [
        ("A", at(0), None),
        ("B", at(72), at(200)),
    ]
    assert harness.deliver(make_messages(A=[100], B=[140])) == [
        ("A", at(0), at(100)),
        ("A", at(100), None),
    ]
    assert harness.deliver(make_messages(A=[50, 128])) == []


def test_multi_month_feed_gap_closes_when_ticker_resumes(spark, tmp_path):
    harness = StreamingJobHarness(FeedSilences(spark, str(tmp_path)), PRICES)
    harness.deliver([(1, "A", None, None, at(0))])
    assert harness.deliver([(2, "A", None, None, at(5000))]) == [("A", at(0), at(5000))]
