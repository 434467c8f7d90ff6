"""Tests for the Parquet layers and the warehouse table. The adversarial ticker names are synthetic."""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.plans import exports, gold
from quotelake.runtime import materialize, create_scratch_folder, scratch_scope
from quotelake.sources import filesystem
from quotelake.sources.layers import Layer
from quotelake.sources.sizing import BUCKETS_SETTING
from quotelake.sources.versions import ConcurrentWriteError
from quotelake.sources.warehouse import Warehouse
from tests.awkward_data import TICKERS
from tests.builders import (
    day,
    list_parquet_files,
    frame,
    get_physical_plan,
    make_prices_df,
    collect_sorted_rows,
    stop,
    unreadable,
)

ADVERSARIAL_TICKERS = [
    *TICKERS,
    "LONG" * 75,
    "x'; DROP TABLE market_data.series; --",
    "`",
    "${env:HOME}",
    "{x}",
    ":ticker",
    "a\\",
]


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    prices_layer = Layer(spark, str(tmp_path / "prices"), schemas.SILVER_PRICES)
    prices_layer.create(make_prices_df(spark, **dict.fromkeys(TICKERS, [1.0, 2.0])))
    return prices_layer


def _make_gold_df(spark, tickers, price=1.5, days=2):
    return frame(
        spark,
        schemas.GOLD,
        [(t, day(n), price, None, 2.5, 3.5) for t in tickers for n in range(days)],
    )


def _get_ticker_partitions(layer: Layer, ticker: str) -> set:
    return set(
        layer.parts_for(
            frame(layer.spark, "ticker string", [(ticker,)]), layer.current()
        )
    )


def test_create_does_not_overwrite_existing_layer(spark, layer):
    with pytest.raises(FileExistsError, match="already exists"):
        layer.create(make_prices_df(spark, NEW=[9.0]))
    assert len(collect_sorted_rows(layer.read())) == 2 * len(TICKERS)


def test_clear_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("years of work")
    with pytest.raises(FileExistsError, match="thesis"):
        Layer(spark, str(tmp_path), schemas.SILVER_PRICES).clear()
    assert (tmp_path / "thesis.txt").exists()


def test_read_by_ticker_prunes_other_buckets(layer):
    with unreadable(
        layer, set(layer.current().parts) - _get_ticker_partitions(layer, "007")
    ):
        assert collect_sorted_rows(layer.read(["007"])) == [
            ("007", day(0), 1.0),
            ("007", day(1), 2.0),
        ]


def test_bucket_count_ignores_config_changes_until_layer_is_cleared(spark, layer):
    original_bucket_count = spark.conf.get(BUCKETS_SETTING)
    spark.conf.set(BUCKETS_SETTING, "7")
    try:
        layer.replace_tickers(make_prices_df(spark, BTC=[5.0]))
        assert layer.current().buckets == 4
        assert collect_sorted_rows(layer.read(TICKERS)) == collect_sorted_rows(
            layer.read()
        )
        layer.clear()
        assert layer.current().buckets == 7
    finally:
        spark.conf.set(BUCKETS_SETTING, original_bucket_count)
    assert collect_sorted_rows(layer.read()) == [] and not list_parquet_files(layer)


def test_replace_tickers_rewrites_only_affected_bucket_once(spark, layer):
    version_before = layer.current()
    other_rows = collect_sorted_rows(layer.read().filter("ticker <> 'BTC'"))
    layer.replace_tickers(make_prices_df(spark, BTC=[5.0]))
    assert collect_sorted_rows(layer.read()) == sorted(
        [*other_rows, ("BTC", day(0), 5.0)]
    )
    assert set(layer.current().parts) - set(
        version_before.parts
    ) == _get_ticker_partitions(layer, "BTC")
    assert len(list_parquet_files(layer)) == version_before.files + 1


def test_single_day_upsert_rewrites_its_partition_once_and_reads_no_others(
    spark, tmp_path
):
    layer = Layer(spark, str(tmp_path), schemas.SILVER_PRICES)
    layer.create(make_prices_df(spark, **dict.fromkeys(TICKERS, [1.0] * 90)))
    version_before = layer.current()
    files_before = list_parquet_files(layer)
    [target_partition] = [
        partition
        for partition in _get_ticker_partitions(layer, "BTC")
        if partition.month == 202402
    ]
    with unreadable(layer, set(version_before.parts) - {target_partition}):
        layer.upsert(frame(spark, layer.schema, [("BTC", day(40), None)]))
    assert (
        set(version_before.parts) - set(layer.current().parts) == {target_partition}
        and len(list_parquet_files(layer) - files_before) == 1
    )
    assert collect_sorted_rows(layer.read().filter("price IS DISTINCT FROM 1")) == [
        ("BTC", day(40), None)
    ]
    assert layer.read().count() == 90 * len(TICKERS)


def test_read_raises_for_missing_layer_but_not_for_missing_ticker(
    spark, layer, tmp_path
):
    assert (
        collect_sorted_rows(layer.read(["NEVER LISTED"]))
        == collect_sorted_rows(layer.read([]))
        == []
    )
    for tickers in (None, ["BTC"]):
        with pytest.raises(FileNotFoundError):
            replace(layer, path=str(tmp_path / "mistyped")).read(tickers)


def test_interrupted_merge_leaves_layer_unchanged_until_retried(
    spark, layer, monkeypatch
):
    rows_before = collect_sorted_rows(layer.read())
    other_rows = collect_sorted_rows(layer.read().filter("ticker <> 'BTC'"))

    def write_partially_and_fail(session, path, text):
        Path(path).write_text(text[: len(text) // 2])
        stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_note", write_partially_and_fail)
        layer.replace_tickers(make_prices_df(spark, BTC=[5.0]))
    assert collect_sorted_rows(layer.read()) == rows_before
    layer.replace_tickers(make_prices_df(spark, BTC=[5.0]))
    assert collect_sorted_rows(layer.read()) == sorted(
        [*other_rows, ("BTC", day(0), 5.0)]
    )


def test_interrupted_create_is_not_visible_until_retried(spark, tmp_path, monkeypatch):
    layer = Layer(spark, str(tmp_path), schemas.SILVER_PRICES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "add_note", stop)
        layer.create(make_prices_df(spark, A=[1.0]))
    with pytest.raises(FileNotFoundError):
        layer.read()
    layer.create(make_prices_df(spark, A=[2.0]))
    assert collect_sorted_rows(layer.read()) == [("A", day(0), 2.0)]
    assert layer.log.sweep() == [] and len(list_parquet_files(layer)) == 1


def test_commit_rejects_stale_draft_after_concurrent_write(spark, layer):
    draft = layer.draft_upsert(make_prices_df(spark, BTC=[5.0]))
    layer.upsert(make_prices_df(spark, BTC=[6.0]))
    with pytest.raises(ConcurrentWriteError):
        layer.commit(draft)
    assert collect_sorted_rows(layer.read(["BTC"]), "price") == [(2.0,), (6.0,)]


def test_snapshot_survives_one_commit_and_is_vacuumed_on_the_next(spark, layer):
    snapshot_df = layer.read(["BTC"])
    file_count = layer.current().files
    layer.upsert(make_prices_df(spark, BTC=[5.0]))
    assert collect_sorted_rows(snapshot_df, "price") == [(1.0,), (2.0,)]
    layer.upsert(make_prices_df(spark, BTC=[6.0]))
    assert [version.number for version in layer.log.kept()] == [2, 3] and len(
        list_parquet_files(layer)
    ) == file_count + 1


def test_orphan_files_from_previous_run_are_reported_but_not_deleted(
    spark, layer, monkeypatch
):
    previous_files = list_parquet_files(layer)
    monkeypatch.setattr(filesystem, "_made_here", set())
    layer.clear()
    layer.append(make_prices_df(spark, NEW=[1.0]))
    orphan_paths = layer.log.sweep()
    assert previous_files < list_parquet_files(layer) and collect_sorted_rows(
        layer.read(), "ticker"
    ) == [("NEW",)]
    assert {
        file for path in orphan_paths for file in Path(path).rglob("*.parquet")
    } == previous_files


def test_upsert_preserves_stored_columns_missing_from_writer_schema(spark, layer):
    evolved_layer = replace(
        layer, schema=schemas.schema(layer.schema, note=schemas.STRING)
    )
    evolved_layer.upsert(
        frame(spark, evolved_layer.schema, [("BTC", day(1), 3.0, "checked")])
    )
    layer.upsert(make_prices_df(spark, BTC=[5.0]))
    assert collect_sorted_rows(
        Layer.open(spark, layer.path).read(["BTC"]), "price", "note"
    ) == [(3.0, "checked"), (5.0, None)]


def test_replace_tickers_can_leave_buckets_empty(spark, layer):
    layer.replace_tickers(
        make_prices_df(spark, BTC=[5.0]),
        frame(spark, "ticker string", [(t,) for t in TICKERS]),
    )
    assert (
        collect_sorted_rows(layer.read())
        == collect_sorted_rows(layer.read(TICKERS))
        == [("BTC", day(0), 5.0)]
    )


def test_write_gold_filters_tickers_and_does_not_overwrite(spark, layer, tmp_path):
    gold_layer = Layer(spark, str(tmp_path / "gold"), schemas.GOLD)
    trends_df = frame(spark, schemas.SILVER_TRENDS, [])
    gold.write_gold(layer.read(), trends_df, gold_layer, tickers=["null", "BTC "])
    assert collect_sorted_rows(gold_layer.read().select("ticker").distinct()) == [
        ("BTC ",),
        ("null",),
    ]
    with pytest.raises(FileExistsError, match="already exists"):
        gold.write_gold(layer.read(), trends_df, gold_layer)


def test_materialize_writes_to_checkpoint_dir(spark):
    [file, *_] = materialize(spark.range(3), "example").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    before_scope = create_scratch_folder(spark, "outside")
    with scratch_scope():
        in_scope = create_scratch_folder(spark, "inside")
        assert filesystem.exists(spark, in_scope)
    after_scope = create_scratch_folder(spark, "later")
    assert [
        filesystem.exists(spark, folder)
        for folder in (before_scope, in_scope, after_scope)
    ] == [True, False, True]


def test_publish_preserves_ticker_names_and_overwrites_only_matching_ticker(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.publish(_make_gold_df(spark, ADVERSARIAL_TICKERS))
    warehouse.publish(_make_gold_df(spark, ADVERSARIAL_TICKERS))
    assert collect_sorted_rows(warehouse.read()) == collect_sorted_rows(
        _make_gold_df(spark, ADVERSARIAL_TICKERS)
    )
    assert warehouse.read().columns == [
        "ticker",
        "date",
        "price",
        "trend",
        "pricema",
        "trend_i",
    ]

    warehouse.publish(_make_gold_df(spark, ["btc"], price=9.0, days=1), run_no=2)
    selected_df = warehouse.read(["btc", "BTC"], with_run_no=True)
    assert collect_sorted_rows(selected_df, "ticker", "price", "run_no") == [
        ("BTC", 1.5, 1),
        ("BTC", 1.5, 1),
        ("btc", 9.0, 2),
    ]
    assert re.search(r"PartitionFilters: \[[^]]*bucket", get_physical_plan(selected_df))


def test_ticker_view_exposes_single_ticker(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.publish(_make_gold_df(spark, ADVERSARIAL_TICKERS))
    warehouse.create_ticker_view("NOT")
    assert collect_sorted_rows(spark.sql("SELECT * FROM market_data.`not`")) == [
        (day(n), 1.5, None, 2.5, 3.5) for n in (0, 1)
    ]
    for ticker in ADVERSARIAL_TICKERS[-6:]:
        warehouse.create_ticker_view(ticker, view="hostile")
        assert spark.table("market_data.hostile").count() == 2
    with pytest.raises(ValueError, match="can't name"):
        warehouse.create_ticker_view(ADVERSARIAL_TICKERS[-6])


def test_publish_rejects_table_registered_at_different_location(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)
    warehouse.publish(_make_gold_df(spark, ["A"]))
    with pytest.raises(ValueError, match="already stands for"):
        replace(warehouse, root=str(tmp_path)).publish(_make_gold_df(spark, ["B"]))


def test_copy_to_database_writes_published_rows_via_jdbc(spark, monkeypatch):
    warehouse, calls = Warehouse.scratch(spark), []
    warehouse.publish(_make_gold_df(spark, ["A"]))
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda writer, *args: calls.append((writer._df, *args))
    )
    warehouse.copy_to_database("jdbc:example:made-up", "market_data.series")
    [(written_df, *jdbc_args)] = calls
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        _make_gold_df(spark, ["A"])
    )
    assert jdbc_args == ["jdbc:example:made-up", "market_data.series", "overwrite", {}]
    with pytest.raises(ValueError, match="can't name"):
        warehouse.copy_to_database("jdbc:example:made-up", "series; DROP TABLE other")


def test_check_columns_detects_schema_mismatch(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.register()
    warehouse.check_columns()
    spark.sql(
        f"CREATE VIEW market_data.widened AS SELECT ticker, date, double(price) AS price FROM {warehouse.name}"
    )
    with pytest.raises(TypeError, match="should have"):
        replace(warehouse, table="widened").check_columns()


def test_publish_folder_reads_ticker_folders_recursively(spark, tmp_path):
    root = tmp_path / "gold"
    warehouse = Warehouse.scratch(spark)
    exports.export_ticker_folders(_make_gold_df(spark, ADVERSARIAL_TICKERS), str(root))
    assert len(list(root.glob("folder=*"))) == len(ADVERSARIAL_TICKERS)
    btc_folder = root / f"folder=t{hashlib.sha256(b'BTC').hexdigest()}"
    _make_gold_df(spark, ["BTC"], days=3).filter(F.col("date") == day(2)).write.parquet(
        str(btc_folder / "late" / "deeper")
    )

    exports.publish_folder(warehouse, str(btc_folder))
    assert collect_sorted_rows(warehouse.read()) == collect_sorted_rows(
        _make_gold_df(spark, ["BTC"], days=3)
    )
    exports.publish_folder(warehouse, str(root))
    assert warehouse.read().count() == 2 * len(ADVERSARIAL_TICKERS) + 1


def test_publish_folder_reads_only_current_layer_version(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "series"), schemas.GOLD)
    warehouse = Warehouse.scratch(spark)
    for price in (1.0, 2.0):
        layer.upsert(_make_gold_df(spark, ["A"], price))
    with pytest.raises(ValueError, match="own folder"):
        exports.publish_folder(warehouse, str(tmp_path))
    exports.publish_folder(warehouse, layer.path)
    assert collect_sorted_rows(warehouse.read()) == collect_sorted_rows(
        _make_gold_df(spark, ["A"], 2.0)
    )


def test_export_is_globally_sorted_when_read_in_file_name_order(spark, tmp_path):
    aligned_df = frame(
        spark,
        schemas.ALIGNED,
        [(ticker, day(n), 1.0, n) for n in range(30) for ticker in TICKERS],
    )
    exports.export_sorted(aligned_df, str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("*.parquet"))
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert len(files) > 1
    assert [row["row_no"] for row in rows] == list(range(1, 30 * len(TICKERS) + 1))
    expected_order = [
        (ticker, day(n))
        for ticker in sorted(TICKERS, key=str.encode)
        for n in range(30)
    ]
    assert [(row["ticker"], row["date"]) for row in rows] == expected_order
    assert [
        (row.ticker, row.date)
        for row in exports.sort_by_ticker_and_date(aligned_df).collect()
    ] == expected_order


def test_ticker_folders_are_compacted_before_publishing(spark, tmp_path, monkeypatch):
    gold_df = _make_gold_df(spark, [f"T{n}" for n in range(30)], days=3)
    root = tmp_path / "gold"
    original_publish = Warehouse.publish
    input_files = []

    def publish_spy(warehouse, gold, run_no):
        input_files.extend(gold.inputFiles())
        return original_publish(warehouse, gold, run_no)

    monkeypatch.setattr(Warehouse, "publish", publish_spy)
    exports.export_ticker_folders(
        gold_df, str(root), subfolder=F.when(F.col("date") == day(0), "old")
    )
    assert (
        len(list(root.glob("folder=*/*.parquet")))
        == len(list(root.glob("folder=*/old/*.parquet")))
        == 30
    )
    with pytest.raises(FileExistsError):
        exports.export_ticker_folders(gold_df, str(root))
    exports.publish_folder(warehouse := Warehouse.scratch(spark), str(root))
    assert (
        collect_sorted_rows(warehouse.read()) == collect_sorted_rows(gold_df)
        and len(input_files) < 30
    )
