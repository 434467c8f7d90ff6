"""Tests for layer compaction and upload retention, including recovery from interrupted runs."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import pytest

from quotelake import schemas
from quotelake.plans.retention import expire_uploads
from quotelake.runtime import default_settings
from quotelake.sources import filesystem
from quotelake.sources.bronze import BronzeTables, UploadArchive
from quotelake.sources.compaction import compact
from quotelake.sources.layers import Layer
from quotelake.sources.manifest import create_manifest
from quotelake.sources.sizing import FILE_BYTES_SETTING
from tests.builders import (
    NEW_YEAR,
    day,
    list_parquet_files,
    frame,
    collect_sorted_rows,
    stop,
    unreadable,
)

INVALID_ROWS = [
    ("A", day(0), 1.0),
    ("A", day(0), 1.0),
    ("A", day(0), math.nan),
    ("a ", None, None),
    ("042", day(40), -1.0),
]


def _get_row_multiset(layer: Layer, tickers: list[str] | None = None) -> Counter:
    return Counter(map(repr, collect_sorted_rows(layer.read(tickers))))


def _make_single_month_df(spark, ticker_expr: str):
    columns = [
        f"{ticker_expr} AS ticker",
        "DATE '2024-01-01' + int(id % 30) AS date",
        "float(sin(id)) AS price",
    ]
    return spark.range(30_000).selectExpr(*columns)


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path / "prices"), schemas.SILVER_PRICES, repeats=True)


def test_compaction_merges_small_files_and_preserves_rows_after_interruption(
    spark, layer, monkeypatch
):
    for _ in range(3):
        layer.append(frame(spark, layer.schema, INVALID_ROWS))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "add_note", stop)
        compact(spark, layer.path)
    assert _get_row_multiset(layer) == Counter(map(repr, INVALID_ROWS * 3))

    result = compact(spark, layer.path)
    assert (result.before.files, result.after.files, result.left_behind) == (9, 3, [])
    assert result.figures()["bytes_after"] == sum(
        file.stat().st_size for file in list_parquet_files(layer)
    )
    assert (
        _get_row_multiset(layer)
        == _get_row_multiset(layer, ["A", "a ", "042"])
        == Counter(map(repr, INVALID_ROWS * 3))
    )
    assert compact(spark, layer.path).after == result.after


def test_compaction_scales_bucket_count_up_and_down_for_target_file_size(spark, layer):
    layer.create(_make_single_month_df(spark, "string(id div 30)"))
    rows_before = _get_row_multiset(layer)
    ticker_rows_before = _get_row_multiset(layer, ["7"])
    rebucketed = compact(spark, layer.path, file_bytes=16_000).after
    assert (
        rebucketed.buckets == 16
        and max(file.stat().st_size for file in list_parquet_files(layer)) < 20_000
    )
    assert (_get_row_multiset(layer), _get_row_multiset(layer, ["7"])) == (
        rows_before,
        ticker_rows_before,
    ) and len(layer.read(["7"]).inputFiles()) == 1
    assert (
        compact(spark, layer.path).after.files == 4
        and _get_row_multiset(layer) == rows_before
    )


def test_compaction_splits_skewed_ticker_across_files(spark, layer):
    layer.create(_make_single_month_df(spark, "'HOT'"))
    rows_before = _get_row_multiset(layer)
    assert compact(spark, layer.path, file_bytes=32_000).after.files >= 4
    assert (
        max(file.stat().st_size for file in list_parquet_files(layer)) < 40_000
        and _get_row_multiset(layer) == rows_before
    )


def test_append_splits_oversized_buckets_in_same_version(spark, layer):
    layer.create(frame(spark, layer.schema, INVALID_ROWS))
    with default_settings(spark, {FILE_BYTES_SETTING: "16000"}):
        layer.append(_make_single_month_df(spark, "string(id div 30)"))
    assert [(version.number, version.buckets) for version in layer.log.kept()] == [
        (1, 4),
        (2, 16),
    ]
    assert len(list_parquet_files(layer)) == sum(
        version.files for version in layer.log.kept()
    )
    assert layer.read().count() == 30_005 and _get_row_multiset(
        layer, ["A"]
    ) == Counter(map(repr, INVALID_ROWS[:3]))


def test_initial_bucket_count_is_derived_from_input_size(spark, layer, tmp_path):
    _make_single_month_df(spark, "string(id div 30)").write.parquet(
        str(tmp_path / "an input")
    )
    with default_settings(spark, {FILE_BYTES_SETTING: "100"}):
        assert (
            layer.base_for(spark.read.parquet(str(tmp_path / "an input"))).buckets == 64
        )
    assert layer.sized_for(100 << 40).current().buckets == 16_384


def _make_bronze_rows(file_name: str, upload_id: int, *days_ago: float) -> list[tuple]:
    return [
        (upload_id, file_name, NEW_YEAR - timedelta(days=days), line_number, "text")
        for line_number, days in enumerate(days_ago, 2)
    ]


@pytest.fixture
def archive(spark, tmp_path) -> UploadArchive:
    price_rows = [
        *[
            *_make_bronze_rows("a", 1, 300, 300),
            *_make_bronze_rows("a", 2, 200),
            *_make_bronze_rows("a", 3, 91),
            *_make_bronze_rows("a", 4, 10),
        ],
        *[
            *_make_bronze_rows("at the cutoff", 5, 200),
            *_make_bronze_rows("at the cutoff", 6, 90),
        ],
        *[*_make_bronze_rows("slow", 7, 200), *_make_bronze_rows("slow", 8, 120, 80)],
        *[*_make_bronze_rows("late", 9, 250, 0), *_make_bronze_rows("late", 10, 400)],
        *_make_bronze_rows("A", 11, 500),
    ]
    trend_rows = [
        *_make_bronze_rows("a", 1, 300),
        *_make_bronze_rows("A", 1, 100),
        *_make_bronze_rows("A", 2, 95),
    ]
    upload_archive = UploadArchive(spark, str(tmp_path / "archive"))
    upload_archive.add(
        BronzeTables(
            frame(spark, schemas.BRONZE_PRICES, price_rows),
            frame(spark, schemas.BRONZE_TRENDS, trend_rows),
        )
    )
    return upload_archive


EXPECTED_RETENTION_REPORT = [
    ("hist", "A", 1, 1, 0, 0, 11),
    ("hist", "a", 2, 2, 2, 3, 3),
    ("hist", "at the cutoff", 2, 2, 0, 0, 5),
    ("hist", "late", 1, 1, 1, 2, 10),
    ("hist", "slow", 2, 3, 0, 0, 7),
    ("trend", "A", 1, 1, 1, 1, 2),
    ("trend", "a", 1, 1, 0, 0, 1),
]


def test_expiration_deletes_uploads_superseded_before_cutoff_and_is_idempotent(
    spark, archive
):
    price_layer = archive.layer("hist")
    unaffected_parts = {
        part for part in price_layer.current().parts if part.month in (202308, 202410)
    }
    assert (
        collect_sorted_rows(expire_uploads(spark, archive.path, keep_days=90).report)
        == EXPECTED_RETENTION_REPORT
    )
    assert spark.read.parquet(*map(str, list_parquet_files(price_layer))).count() == 9
    assert len(unaffected_parts) > 1 and unaffected_parts < set(
        price_layer.current().parts
    )

    version = price_layer.current()
    assert collect_sorted_rows(expire_uploads(spark, archive.path).report) == [
        (*row[:4], 0, 0, row[6]) for row in EXPECTED_RETENTION_REPORT
    ]
    assert price_layer.current() == version


def test_interrupted_expiration_preserves_retained_rows_and_retry_uses_same_cutoff(
    spark, archive, monkeypatch
):
    original_add_note = filesystem.add_note

    def interrupt_trend_commit(session, directory, *args):
        (stop if directory.endswith("trend/_versions") else original_add_note)(
            session, directory, *args
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "add_note", interrupt_trend_commit)
        expire_uploads(spark, archive.path)
    assert [archive.layer(role).read().count() for role in ("hist", "trend")] == [9, 3]
    retained_counts = collect_sorted_rows(
        expire_uploads(spark, archive.path).report,
        "role",
        "file_name",
        "kept_uploads",
        "kept_rows",
    )
    assert retained_counts == [row[:4] for row in EXPECTED_RETENTION_REPORT]


def test_archive_read_prunes_buckets_by_manifest_file_names(spark, archive):
    price_layer = archive.layer("hist")
    matching_parts = price_layer.parts_for(
        frame(spark, "file_name string", [("a",)]), price_layer.current()
    )
    with unreadable(
        price_layer, set(price_layer.current().parts) - set(matching_parts)
    ):
        price_lines_df, _ = archive.price_and_trend_lines(
            create_manifest(spark, [("X", "a", "a", "N")])
        )
        assert collect_sorted_rows(price_lines_df, "upload_id") == [(4,)]
