"""Tests for WARC bundles: round trips, random access and compatibility with other tools. All pages are synthetic."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.sql import functions as F

from quotelake.llm.warc import (
    Archive,
    read_frame_bounds,
    parse_record,
    resolve_revisits,
)
from tests.llm.corpora import EDGE_CASE_TEXTS

LARGE, SMALL = "é" * 500, "é" * 499 + "e"
PAGES = [
    *[
        (n, f"http://example.org/{n}", html)
        for n, html in enumerate(
            [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", "long " * 400_000]
        )
    ],
    *[(n, None, LARGE) for n in (21, 20, None, 23, 23, 21)],
    *[(n, "http://example.org/a b\r\nInjected: é", SMALL) for n in (30, 31)],
    *[(n, "", f"page {n} " * 50) for n in range(100, 200)],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Archive:
    archive = Archive(spark, str(tmp_path_factory.mktemp("warc") / "a folder 100%"))
    pages_df = spark.createDataFrame(
        PAGES, "page_id long, url string, html string"
    ).withColumn("digest", F.lit("clash"))
    archive.write(pages_df.repartition(2), frame_bytes=3000)
    return archive


def test_payloads_round_trip_and_large_duplicates_become_revisit_records(archive):
    records = resolve_revisits(archive.read(), "payload").collect()
    expected = [
        (
            page_id,
            (html or "").encode(),
            *(
                ("revisit", 23)
                if html == LARGE and page_id != 23
                else ("response", None)
            ),
        )
        for page_id, _, html in PAGES
    ]
    actual = [
        (row.page_id, bytes(row.payload), row.record_type, row.refers_to)
        for row in records
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(
        row.stated_digest == hashlib.sha1(row.payload).hexdigest() for row in records
    )
    assert {row.url for row in records if row.page_id == 30} == {
        "http://example.org/a%20b%0D%0AInjected:%20%C3%A9"
    }


def test_reads_record_by_id(archive):
    record_ids_df = archive.read().filter("page_id = 150").select("record_id")
    assert [bytes(row.payload) for row in archive.read(record_ids_df).collect()] == [
        b"page 150 " * 50
    ]


def test_bundle_is_a_single_zstandard_stream_with_independent_frames(archive):
    index_entries = archive.index().orderBy("frame", "offset").collect()
    index_entries = [
        entry for entry in index_entries if entry.bundle == index_entries[0].bundle
    ]
    with pa.OSFile(
        f"{archive.folder.removeprefix('file:')}/bundles/{index_entries[0].bundle}"
    ) as file:
        bounds = read_frame_bounds(file)
        data = file.read_at(file.size(), 0)
    frames = [
        zstandard.decompress(data[start:end]) for start, end in zip(bounds, bounds[1:])
    ]
    records = [
        frames[entry.frame][entry.offset : entry.offset + entry.length]
        for entry in index_entries
    ]
    assert len(frames) > 5
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).read() == b"".join(records)
    assert [parse_record(record)["record_id"] for record in records] == [
        entry.record_id for entry in index_entries
    ]
    with pytest.raises(ValueError, match="whole"):
        parse_record(records[0][:-1])


def test_task_retry_writes_each_record_exactly_once(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    pages_df = spark.range(50, numPartitions=2).selectExpr(
        "id AS page_id", "'' AS url", "string(id) AS html"
    )
    archive = Archive(spark, str(tmp_path))
    archive.write(pages_df.mapInArrow(fail_at_end_of_first_attempt, pages_df.schema))
    assert sorted(int(row.payload) for row in archive.read().collect()) == list(
        range(50)
    )
