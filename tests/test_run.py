"""End-to-end run tests: per-ticker failure isolation, stale data cleanup on rerun, and resuming interrupted runs."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators import uploads as upload_operators
from quotelake.operators.uploads import filter_latest_upload
from quotelake.plans import silver, updates
from quotelake.plans.ingest import ingest
from quotelake.plans.lake import Lake
from quotelake.plans.run import (
    MarketRun,
    Rerun,
    RunInputs,
    rebuild_gold,
    rebuild_silver,
    refresh,
)
from quotelake.runtime import materialize, write_and_read_back
from quotelake.sources.bronze import BronzeTables
from quotelake.sources.manifest import create_manifest
from quotelake.sources.raw import RawLayer, read_landing_folder, get_raw_file_path
from quotelake.sources.tables import with_date_column
from quotelake.sources.warehouse import Warehouse
from tests.builders import (
    NEW_YEAR,
    day,
    frame,
    make_price_upload,
    collect_sorted_rows,
    make_trend_upload,
)

ONE_WEEK_TREND_UPLOAD = make_trend_upload(1, "week", [(1, "10")])


def _make_bronze_tables(spark, prices, trends=ONE_WEEK_TREND_UPLOAD) -> BronzeTables:
    return BronzeTables(
        frame(spark, schemas.BRONZE_PRICES, prices),
        frame(spark, schemas.BRONZE_TRENDS, trends),
    )


def _make_run_inputs(
    spark, manifest, prices, trends=ONE_WEEK_TREND_UPLOAD
) -> RunInputs:
    return RunInputs.read(
        create_manifest(spark, manifest), _make_bronze_tables(spark, prices, trends)
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="module")
def many_tickers(spark) -> RunInputs:
    manifest = [(f"T{n}", "p", "week", "N") for n in range(20)] + [
        ("BROKEN", "gone", "week", "N")
    ]
    return _make_run_inputs(
        spark, manifest, make_price_upload(1, "p", [(0, "1"), (1, "3")])
    )


def test_run_applies_per_ticker_config_and_isolates_failures(spark, lake, warehouse):
    prices = [
        *make_price_upload(1, "gappy", [(0, "99"), (5, "99")]),
        *make_price_upload(
            2, "gappy", [(2, "-1"), (1, "-1"), (0, "1,000.5"), ("footer", None)]
        ),
        *make_price_upload(3, "other", [(0, "7")]),
        *make_price_upload(4, "twice", [(0, "7"), (0, "7")]),
        *make_price_upload(5, "undated", [("soon", "7")]),
    ]
    trends = (
        ONE_WEEK_TREND_UPLOAD
        + make_trend_upload(2, "twice", [(1, "1"), (1, "2")])
        + make_trend_upload(3, "undated", [("week", "1")])
    )
    manifest = [
        ("FILLS", "gappy", "week", "N"),
        ("DROPS", "gappy", "week", "Y"),
        ("OTHER", "other", "week", None),
        *[
            (f"hist_{name}", name, "twice", "N")
            for name in ("gone", "twice", "undated")
        ],
        *[
            (f"trend_{name}", "other", name, "N")
            for name in ("gone", "twice", "undated")
        ],
    ]
    run = MarketRun(lake, warehouse, run_no=1)
    run.execute(_make_run_inputs(spark, manifest, prices, trends))

    # Day 1 is dropped from the prices but reappears because the trend data has that date.
    assert collect_sorted_rows(
        warehouse.read(), "ticker", "date", "price", "trend"
    ) == [
        ("DROPS", day(0), 1000.5, None),
        ("DROPS", day(1), 1000.5, 10),
        ("FILLS", day(0), 1000.5, None),
        ("FILLS", day(1), 1000.5, 10),
        ("FILLS", day(2), 1000.5, None),
        ("OTHER", day(0), 7.0, None),
        ("OTHER", day(1), 7.0, 10),
    ]
    assert dict(
        collect_sorted_rows(
            run.status().filter("status = 'failed'"), "ticker", "reason"
        )
    ) == {
        "hist_gone": "hist_missing",
        "hist_twice": "hist_repeats_date",
        "hist_undated": "hist_undated",
        "trend_gone": "trend_missing",
        "trend_twice": "trend_repeats_date",
        "trend_undated": "trend_undated",
    }


def test_failed_ticker_keeps_published_rows_but_loses_stale_lake_rows(
    spark, lake, warehouse
):
    manifest = [("A", "a", "week", "N"), ("B", "b", "week", "N")]
    first_uploads = make_price_upload(1, "a", [(1, "1"), (2, "1")]) + make_price_upload(
        2, "b", [(1, "2")]
    )
    second_uploads = make_price_upload(3, "a", [(1, "5")]) + make_price_upload(
        4, "b", [(1, "6"), (1, "6")]
    )
    MarketRun(lake, warehouse, run_no=1).execute(
        _make_run_inputs(spark, manifest, first_uploads)
    )
    MarketRun(lake, warehouse, run_no=2).execute(
        _make_run_inputs(spark, manifest, first_uploads + second_uploads)
    )

    published = collect_sorted_rows(
        warehouse.read(with_run_no=True), "ticker", "date", "price", "run_no"
    )
    assert published == [("A", day(1), 5.0, 2), ("B", day(1), 2.0, 1)]
    assert collect_sorted_rows(lake.contents(), "layer", "ticker", "row_count") == [
        ("gold", "A", 1),
        ("silver_prices", "A", 1),
        ("silver_trends", "A", 1),
        ("silver_trends", "B", 1),
    ]


def test_refresh_clears_previous_run_and_preserves_warehouse_and_unrelated_files(
    spark, lake, warehouse, many_tickers
):
    MarketRun(lake, warehouse, run_no=1).execute(many_tickers)
    unrelated_file = Path(lake.silver_root) / "notes.txt"
    unrelated_file.write_text("not part of any layer")

    refresh(
        lake,
        _make_run_inputs(
            spark, [("NEW", "p", "week", "N")], make_price_upload(1, "p", [(0, "1")])
        ),
    )

    assert collect_sorted_rows(lake.contents().select("ticker").distinct()) == [
        ("NEW",)
    ]
    assert warehouse.read().count() == 40
    assert unrelated_file.exists()
    with pytest.raises(ValueError, match="a later run"):
        MarketRun(lake, warehouse, run_no=1).execute(many_tickers)


def test_resumed_run_skips_completed_steps(lake, warehouse, many_tickers):
    run = MarketRun(lake, warehouse, run_no=1, waves=2)
    for step in ["silver", "gold-1-of-2", "publish-1-of-2"]:
        assert run.execute(many_tickers, stop_after=step) == [step]
    assert 0 < warehouse.read().count() < 40

    assert run.execute(many_tickers) == ["gold-2-of-2", "publish-2-of-2"]
    assert run.execute(many_tickers) == []
    expected = sorted((f"T{n}", mean) for n in range(20) for mean in (1, 2))
    assert collect_sorted_rows(warehouse.read(), "ticker", "pricema") == expected


def test_step_interrupted_after_write_is_retried_without_duplicates(
    lake, warehouse, many_tickers, monkeypatch
):
    run = MarketRun(lake, warehouse, run_no=1)

    def raise_interrupted(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "register", raise_interrupted)
        run.execute(many_tickers)
    assert run.execute(many_tickers) == ["publish-1-of-1"]
    assert (
        warehouse.read().count()
        == warehouse.read().select("ticker", "date").distinct().count()
        == 40
    )


def test_ingest_and_run_tolerate_input_task_retries(spark, lake, warehouse, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    def make_flaky(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    csv_files = [(f"{n}.csv", f"Date,Price\n01/01/2024,{n}") for n in range(12)] + [
        ("week.csv", "Week\n2024-01-01,5")
    ]
    raw = RawLayer(spark, str(tmp_path / "raw"))
    assert (
        ingest(
            make_flaky(frame(spark, "file_path string, body string", csv_files)), raw
        ).count()
        == 13
    )
    manifest = create_manifest(
        spark, [(f"T{n}", f"{n}.csv", "week.csv", "N") for n in range(12)]
    )
    inputs = RunInputs(
        make_flaky(manifest),
        make_flaky(raw.price_lines(manifest)),
        make_flaky(raw.trend_lines(manifest)),
    )

    MarketRun(lake, warehouse, run_no=1).execute(inputs)
    assert collect_sorted_rows(warehouse.read(), "ticker", "price", "trend") == sorted(
        (f"T{n}", n, 5) for n in range(12)
    )


def test_write_prices_reports_excluded_rows_and_rejects_existing_target(
    spark, lake, tmp_path
):
    uploads = make_price_upload(
        1, "a", [(0, "1"), ("x", "1"), ("y", "1")]
    ) + make_price_upload(2, "b", [(0, "1"), (0, "2")])
    lines = filter_latest_upload(
        frame(
            spark,
            schemas.BRONZE_PRICES,
            uploads + make_price_upload(3, "c", [(0, "1")]),
        )
    )
    manifest = create_manifest(
        spark, [(name.upper(), name, None, "N") for name in "abc"]
    )
    silver.write_prices(manifest, lines, lake.silver_prices, str(tmp_path / "report"))

    assert collect_sorted_rows(lake.silver_prices.read(), "ticker") == [("A",), ("C",)]
    report = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_rows(report, "ticker", "undated_rows", "repeats_date") == [
        ("A", 2, False),
        ("B", 0, True),
    ]
    with pytest.raises(FileExistsError, match="already exists"):
        silver.write_prices(
            manifest, lines, lake.silver_prices, str(tmp_path / "second report")
        )


def _collect_run_outputs(run: MarketRun, condition: str = "true") -> list[list[tuple]]:
    lake = run.lake
    tables = [
        lake.silver_prices.read(),
        lake.silver_trends.read(),
        lake.gold.read(),
        run.status(),
        run.warehouse.read(),
    ]
    return [collect_sorted_rows(table.filter(condition)) for table in tables]


def test_rerun_reprocesses_only_selected_tickers(spark, lake, warehouse, many_tickers):
    initial_run = MarketRun(lake, warehouse, run_no=1)
    initial_run.execute(many_tickers)
    other_tickers_filter = "ticker NOT IN ('BROKEN', 'T0')"
    outputs_before = _collect_run_outputs(initial_run, other_tickers_filter)

    rerun = Rerun(lake, warehouse, run_no=2)
    manifest = [("BROKEN", "p", "week", "N"), ("T0", "gone", "week", "N")]
    assert rerun.execute(
        _make_run_inputs(spark, manifest, make_price_upload(2, "p", [(1, "7")]))
    ) == ["silver", "gold", "publish"]

    assert _collect_run_outputs(rerun, other_tickers_filter) == outputs_before
    assert collect_sorted_rows(
        rerun.status().filter(f"NOT {other_tickers_filter}"), "ticker", "status"
    ) == [("BROKEN", "ok"), ("T0", "failed")]
    assert collect_sorted_rows(lake.gold.read(["BROKEN", "T0"])) == [
        ("BROKEN", day(1), 7.0, 10, 7.0, 10.0)
    ]
    published = warehouse.read(["BROKEN", "T0"], with_run_no=True)
    assert collect_sorted_rows(published, "ticker", "price", "run_no") == [
        ("BROKEN", 7.0, 2),
        ("T0", 1.0, 1),
        ("T0", 3.0, 1),
    ]


def test_incremental_update_matches_full_run_on_corrected_files(
    spark, lake, warehouse, tmp_path
):
    manifest = [
        ("FILLS", "p", "week", "N"),
        ("DROPS", "p", "week", "Y"),
        ("FAILED", "p", "gone", "N"),
    ]
    quotes = {
        0: "1",
        1: "-1",
        2: "3",
        **dict.fromkeys(range(3, 16), "-1"),
        20: "5",
        22: "-1",
    }
    corrections = {0: 9.0, 4: 4.0, 21: 6.0}
    MarketRun(lake, warehouse, run_no=1).execute(
        _make_run_inputs(spark, manifest, make_price_upload(1, "p", quotes.items()))
    )
    messages = [
        (n, ticker, day(n), price, NEW_YEAR)
        for ticker, *_ in manifest
        for n, price in corrections.items()
    ]
    feeds = frame(spark, schemas.PRICE_UPDATES, messages), frame(
        spark, schemas.TREND_UPDATES, []
    )
    updates.update_gold(lake, *map(with_date_column, feeds), warehouse)

    full_run = MarketRun(
        Lake.under(spark, str(tmp_path / "fresh")), Warehouse.scratch(spark), run_no=1
    )
    corrected_quotes = quotes | {n: str(price) for n, price in corrections.items()}
    full_run.execute(
        _make_run_inputs(
            spark, manifest, make_price_upload(1, "p", corrected_quotes.items())
        )
    )
    assert collect_sorted_rows(lake.gold.read()) == collect_sorted_rows(
        full_run.lake.gold.read()
    )
    assert collect_sorted_rows(warehouse.read()) == collect_sorted_rows(
        full_run.warehouse.read()
    )
    assert [
        price
        for _, price in collect_sorted_rows(
            lake.gold.read(["FILLS", "FAILED"]), "date", "price"
        )
    ][:3] == [9.0, 9.0, 3.0]


def test_upload_corrections_are_idempotent_and_order_independent(
    spark, lake, warehouse
):
    manifest = create_manifest(
        spark,
        [
            ("FILLS", "p", "week", "N"),
            ("DROPS", "p", "week", "Y"),
            ("BAD", "p", None, "N"),
        ],
    )
    initial_upload = make_price_upload(1, "p", [(29, "1"), (31, "-1"), (32, "3")])
    MarketRun(lake, warehouse, run_no=1).execute(
        RunInputs.read(manifest, _make_bronze_tables(spark, initial_upload))
    )
    latest_upload = make_price_upload(
        2**62, "p", [(29, "9"), (29, "8"), (32, "-1"), ("soon", "4")]
    )
    for lines in (
        latest_upload[1:],
        latest_upload[:1],
        [*make_price_upload(2, "p", [(29, "7")]), *latest_upload[1:]],
    ):
        corrections = updates.extract_price_corrections(
            manifest, frame(spark, schemas.BRONZE_PRICES, lines)
        )
        updates.correct_prices(lake, corrections, warehouse)

    assert collect_sorted_rows(
        warehouse.read().filter("price IS NOT NULL"),
        "ticker",
        "date",
        "price",
        "pricema",
    ) == [
        ("DROPS", day(29), 9.0, 9.0),
        ("DROPS", day(32), 3.0, 6.0),
        ("FILLS", day(29), 9.0, 9.0),
        ("FILLS", day(31), 9.0, 9.0),
        ("FILLS", day(32), 3.0, 7.0),
    ]


def test_rebuild_silver_parses_only_selected_tickers(
    spark, lake, tmp_path, monkeypatch
):
    manifest = create_manifest(
        spark, [("A", "a", "week", "N"), ("B", "b", "week", "N")]
    )
    in_memory_bronze = _make_bronze_tables(
        spark,
        make_price_upload(1, "a", [(1, "1")]) + make_price_upload(2, "b", [(1, "2")]),
    )
    bronze = BronzeTables(
        write_and_read_back(in_memory_bronze.prices, str(tmp_path / "bronze")),
        in_memory_bronze.trends,
    )
    original_parse_date = upload_operators.parse_date

    def parse_selected_file_only(text):
        return F.when(F.col("file_name") == "a", original_parse_date(text)).otherwise(
            F.raise_error("parsed another file")
        )

    monkeypatch.setattr(upload_operators, "parse_date", parse_selected_file_only)
    rebuild_silver(lake, manifest, bronze, ["A"])
    assert collect_sorted_rows(lake.silver_prices.read()) == [("A", day(1), 1.0)]


def test_unreadable_file_fails_only_its_tickers_until_reuploaded(spark, lake, tmp_path):
    landing = tmp_path / "landing"
    raw = RawLayer(spark, str(tmp_path / "raw"))
    landing.mkdir()
    for name in ("fine", "lost", "spoiled"):
        (landing / f"{name}.csv").write_text("header\n01/01/2024,5\n2024-01-07,20\n")
    # Inject faults: delete one file after it is listed, and replace an ingested file with a directory.
    listed_files = materialize(read_landing_folder(spark, str(landing)), "listed")
    (landing / "lost.csv").unlink()
    ingest_report = ingest(listed_files, raw)
    assert collect_sorted_rows(
        ingest_report.filter("fault IS NOT NULL"), "file_name"
    ) == [("lost.csv",)]
    Path(raw.path, get_raw_file_path("spoiled.csv")).unlink()
    Path(raw.path, get_raw_file_path("spoiled.csv")).mkdir()
    files_by_ticker = {
        "A": ("fine.csv", "fine.csv"),
        "B": ("lost.csv", "fine.csv"),
        "C": ("fine.csv", "spoiled.csv"),
    }
    manifest = create_manifest(
        spark, [(ticker, *names, "N") for ticker, names in files_by_ticker.items()]
    )

    status = rebuild_silver(lake, manifest, raw, manifest).status()
    assert collect_sorted_rows(status, "ticker", "reason", "undated_rows") == [
        ("A", None, 2),
        ("B", "hist_unreadable", 1),
        ("C", "trend_unreadable", 1),
    ]
    (landing / "lost.csv").write_text("header\n01/01/2024,6\n")
    ingest(
        read_landing_folder(spark, str(landing)).filter("file_path = 'lost.csv'"), raw
    )
    assert collect_sorted_rows(
        raw.price_lines(manifest.filter("ticker = 'B'")), "price_text"
    ) == [("6",)]


def test_truncated_upload_fails_ticker_until_rerun_without_loss_threshold(
    spark, lake, warehouse
):
    def make_inputs(**days_by_ticker: range) -> RunInputs:
        uploads = [
            make_price_upload(n, name, [(d, "1") for d in days_by_ticker[name]])
            for n, name in enumerate(days_by_ticker)
        ]
        return _make_run_inputs(
            spark,
            [(name, name, "week", "N") for name in days_by_ticker],
            sum(uploads, []),
        )

    def get_published_counts() -> list[tuple]:
        return collect_sorted_rows(
            warehouse.read(with_run_no=True).groupBy("ticker", "run_no").count()
        )

    MarketRun(lake, warehouse, run_no=1, max_lost_percent=10).execute(
        make_inputs(CUT=range(20), ROLLING=range(20))
    )
    new_day_ranges = {"CUT": range(17), "ROLLING": range(3, 30), "NEW": range(2)}
    run_with_threshold = MarketRun(lake, warehouse, run_no=2, max_lost_percent=10)
    run_with_threshold.execute(make_inputs(**new_day_ranges))

    # ROLLING also loses three days, but stays within the threshold because the trend data covers one of them.
    assert collect_sorted_rows(
        run_with_threshold.status().filter("status = 'failed'"), "ticker", "reason"
    ) == [("CUT", "truncated")]
    assert get_published_counts() == [("CUT", 1, 20), ("NEW", 2, 2), ("ROLLING", 2, 28)]
    Rerun(lake, warehouse, run_no=3).execute(make_inputs(CUT=new_day_ranges["CUT"]))
    assert get_published_counts()[0] == ("CUT", 3, 17)
    with pytest.raises(ValueError, match="needs a warehouse"):
        MarketRun(lake, None, run_no=4, max_lost_percent=10)
