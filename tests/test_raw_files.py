"""Tests for ingesting and scanning CSV files. All file contents, including the malformed ones, are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException

from quotelake.plans.ingest import ingest, join_uploads_to_tickers
from quotelake.runtime import default_settings
from quotelake.sources import raw as raw_files
from quotelake.sources.manifest import checked, create_manifest
from quotelake.sources.raw import SPLIT_BYTES_SETTING, RawLayer, read_landing_folder
from tests.awkward_data import BOM
from tests.builders import frame, get_physical_plan, collect_sorted_rows

HEADER = '"Date","Price","Open","High","Low","Vol.","Change %"'


def _read_stored_file(raw: RawLayer, file_name: str) -> bytes:
    digest = hashlib.sha256(file_name.encode()).hexdigest()
    return Path(raw.path, digest[:3], f"{digest}.csv").read_bytes()


@pytest.fixture
def raw(spark, tmp_path) -> RawLayer:
    return RawLayer(spark, str(tmp_path / "raw layer"))


def _upload(spark, raw, **contents):
    return ingest(
        frame(
            spark,
            "file_path string, body string",
            [(f"{stem}.csv", body) for stem, body in contents.items()],
        ),
        raw,
    )


def test_ingest_copies_csv_files_verbatim_without_modifying_landing_dir(
    spark, raw, tmp_path
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "old").mkdir(parents=True)
    expected_files = {
        "a+b c%20.csv": b"h\r\n1\r\n\r\n2",
        "_x.csv": b"\xef\xbb\xbf \nh\n",
        "empty.csv": b"",
        "latin [1].csv": b"h\n\xe0\n",
    }
    landing_files = expected_files | {
        "x.CSV": b"h\n1",
        "y.txt": b"h\n1",
        "old/z.csv": b"h\n1",
    }
    for name, body in landing_files.items():
        (landing_dir / name).write_bytes(body)

    summary_df = ingest(read_landing_folder(spark, str(landing_dir)), raw)

    expected_stats = [
        ("_x.csv", 7, 0),
        ("a+b c%20.csv", 9, 2),
        ("empty.csv", 0, 0),
        ("latin [1].csv", 4, 1),
    ]
    assert collect_sorted_rows(summary_df) == [
        (*stats, None) for stats in expected_stats
    ]
    assert {
        name: _read_stored_file(raw, name) for name in expected_files
    } == expected_files
    assert len(list(Path(raw.path).glob("*/*"))) == len(expected_files)
    assert {
        name: (landing_dir / name).read_bytes() for name in landing_files
    } == landing_files


def test_upload_overwrites_only_file_with_same_name(spark, raw):
    _upload(spark, raw, a="h\nold\nolder", b="h\nkept")
    _upload(spark, raw, a="h\nnew")
    assert (_read_stored_file(raw, "a.csv"), _read_stored_file(raw, "b.csv")) == (
        b"h\nnew",
        b"h\nkept",
    )


def test_uploads_join_to_every_referencing_ticker_and_role(spark, raw):
    entries = [
        ("X", "a.csv", "a.csv", "N"),
        ("Y", "a.csv", None, "N"),
        ("Z", "B.csv", "gone.csv", "N"),
    ]
    manifest = create_manifest(spark, entries)
    assert collect_sorted_rows(
        join_uploads_to_tickers(_upload(spark, raw, a="", b=""), manifest),
        "file_name",
        "role",
        "ticker",
    ) == [
        ("a.csv", "hist", "X"),
        ("a.csv", "hist", "Y"),
        ("a.csv", "trend", "X"),
        ("b.csv", "unlisted", None),
    ]


def test_scan_parses_fields_by_position_and_tolerates_malformed_lines(spark, raw):
    lines = [
        '"01/05/2021","1,240.25","",,"-1"," 2K","1%",extra',
        "short",
        "lone\rreturn",
    ]
    lines += ['"1,2",x' + "," * 50_000, '"open quote,1', HEADER]
    _upload(
        spark,
        raw,
        p=f"{BOM}\r\n  \r\n" + "\r\n".join([HEADER, *lines]),
        junk="h\n" + "," * 50_000,
    )
    manifest = create_manifest(
        spark,
        [
            ("X", "p.csv", None, "N"),
            ("Y", "p.csv", None, "N"),
            ("Z", "never.csv", None, "N"),
        ],
    )
    parsed_rows = [row[1:] for row in collect_sorted_rows(raw.price_lines(manifest))]
    assert len(parsed_rows) == len(lines)
    assert ("01/05/2021", "1,240.25", None, None, "-1", " 2K", "1%") in parsed_rows
    assert ("short", *[None] * 6) in parsed_rows
    assert ("1,2", "x", *[None] * 5) in parsed_rows
    assert ("Date", "Price", "Open", "High", "Low", "Vol.", "Change %") in parsed_rows


def test_only_empty_and_all_space_lines_are_blank(spark, raw):
    contents = {
        "first": "\t\nWeek,1\n2024-01-07,2\n",
        "middle": "\n \r\nh\n2024-01-07,3\n\t\n\x1f\r\n  \n2024-01-14,4",
    }
    summary_df = _upload(spark, raw, **contents)
    manifest = create_manifest(
        spark,
        [("X", "first.csv", "middle.csv", "N"), ("Y", "middle.csv", "first.csv", "N")],
    )
    prices_df, trends_df = raw.price_and_trend_lines(manifest)
    assert (
        collect_sorted_rows(trends_df.drop("fault"))
        == collect_sorted_rows(prices_df, "file_name", "date_text", "price_text")
        == [
            ("first.csv", "2024-01-07", "2"),
            ("first.csv", "Week", "1"),
            ("middle.csv", "\t", None),
            ("middle.csv", "\x1f", None),
            ("middle.csv", "2024-01-07", "3"),
            ("middle.csv", "2024-01-14", "4"),
        ]
    )
    assert collect_sorted_rows(
        trends_df.groupBy("file_name").count()
    ) == collect_sorted_rows(summary_df, "file_name", "data_lines")


def test_header_is_skipped_once_across_file_splits(spark, raw):
    _upload(
        spark,
        raw,
        t="Week,Interest\n" + "".join(f"2024-01-07,{n}\n" for n in range(3000)),
    )
    with default_settings(spark, {SPLIT_BYTES_SETTING: "4096"}):
        parsed_rows = collect_sorted_rows(
            raw.trend_lines(create_manifest(spark, [("X", None, "t.csv", "N")])),
            "trend_text",
        )
    assert sorted(int(text) for (text,) in parsed_rows) == list(range(3000))


@pytest.mark.parametrize("chunk_bytes", [3, 4, 7, 1000])
def test_handles_arbitrary_chunk_and_split_boundaries(
    tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(raw_files, "CHUNK_BYTES", chunk_bytes)
    fs = LocalFileSystem()
    rng = random.Random(chunk_bytes)
    source = tmp_path / "source"
    target = tmp_path / "folder" / "target"
    tokens = [b"\n", b"\r\n", b" ", b"    ", b"\r", b"\t", b"a", b"bc,d"]
    for _ in range(200):
        text = b"".join(rng.choices(tokens, k=rng.randrange(16)))
        body = rng.choice([b"", BOM.encode()]) + text
        expected = [line for line in re.split(rb"\r?\n", text) if line.strip(b" ")][1:]
        source.write_bytes(body)
        chunks = list(raw_files._read_chunks(fs, str(source)))
        assert max(map(len, chunks), default=0) <= chunk_bytes
        assert raw_files._store(fs, str(target), chunks) == (
            len(body),
            len(expected),
            None,
        )
        assert target.read_bytes() == body

        split_bytes = rng.randrange(1, 12)
        splits = [
            raw_files._read_split_lines(fs, str(target), start, start + split_bytes)
            for start in range(0, len(body), split_bytes)
        ]
        lines = [
            line
            for split in splits
            for block in split
            for line in re.split(rb"\r?\n", block)
        ]
        assert [line for line in lines if line.strip(b" ")] == expected


def test_scan_opens_only_referenced_files_without_checkpointing_or_shuffling_lines(
    spark, raw
):
    _upload(spark, raw, named="h\n1,2", other="h\n3,4")
    Path(raw.path, raw_files.get_raw_file_path("other.csv")).unlink()
    Path(raw.path, raw_files.get_raw_file_path("other.csv")).mkdir()
    checkpoints_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    trends_df = raw.trend_lines(
        create_manifest(spark, [("X", "other.csv", "named.csv", "N")])
    )
    assert "Exchange" not in get_physical_plan(trends_df).partition("MapInArrow")[0]
    assert collect_sorted_rows(trends_df) == [("named.csv", "1", "2")]
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
        == checkpoints_before
    )
    with pytest.raises(PythonException, match="other.csv"):
        raw.price_lines(
            create_manifest(spark, [("X", "other.csv", "named.csv", "N")])
        ).collect()


@pytest.mark.parametrize("tickers", [["A", "A"], ["A", None]])
def test_manifest_rejects_duplicate_or_null_tickers(spark, tickers):
    with pytest.raises(ValueError, match="ticker of its own"):
        checked(
            create_manifest(
                spark, [(ticker, "p.csv", "t.csv", "N") for ticker in tickers]
            )
        )
