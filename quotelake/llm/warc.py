"""WARC 1.1 archives stored as seekable Zstandard bundles, with an index from record id to frame and offset.

A bundle is a sequence of independent frames, each containing whole records, followed by a seek table in Zstandard's
seekable format. Any Zstandard tool reads it as one WARC file, while the index allows decompressing individual frames.

Tasks read and write bundles through PyArrow, which needs access to the folder. Each task attempt uses unique bundle
names, and Spark commits the index rows of only one attempt, so files orphaned by a lost executor are never read.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.llm.frames import (
    broadcast_if_small,
    repartition_for_compute,
    working_tables,
)
from quotelake.llm.words import slice_bounds
from quotelake.runtime import materialize
from quotelake.sources import filesystem

# Seekable format: magic numbers of the skippable frame and footer, then struct formats for header/entry and footer.
_SKIPPABLE_FRAME = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_PAIR, _FOOTER = "<II", "<IBI"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_FRAMES_PER_READ = 16

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "stated_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit (HTTP header only) if it refers to another record."""
    is_revisit = page["refers_to_record"] is not None
    block = _HTTP_HEADER % page["size"] + (b"" if is_revisit else page["payload"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_CHARACTERS),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{page['refers_to_record']}>" if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Parse a WARC record into its fields. Raise ValueError if it is malformed."""
    raw_headers, _, body = record.partition(b"\r\n\r\n")
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if version != "WARC/1.1" or body[int(headers["Content-Length"]) :] != b"\r\n\r\n":
        raise ValueError("not a whole WARC record")
    is_revisit = headers["WARC-Type"] == "revisit"
    return {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "stated_digest": base64.b32decode(
            headers["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "refers_to_record": (
            headers["WARC-Refers-To"].strip("<>") if is_revisit else None
        ),
        "payload": None if is_revisit else body[:-4].partition(b"\r\n\r\n")[2],
    }


def _locate(folder: str, bundle: str) -> tuple[fs.FileSystem, str]:
    return filesystem.resolve_arrow_path(f"{folder}/bundles/{bundle}")


class _BundleWriter:
    """Writes records to a new bundle, one frame at a time."""

    def __init__(self, folder: str, frame_bytes: int):
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.frame_bytes = frame_bytes
        arrow_fs, path = _locate(folder, self.name)
        self.stream = arrow_fs.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(write_checksum=True)
        self.frame, self.entries = bytearray(), []

    def add(self, record: bytes) -> dict:
        """Append a record and return its location."""
        location = {
            "bundle": self.name,
            "frame": len(self.entries),
            "offset": len(self.frame),
            "length": len(record),
        }
        self.frame += record
        if len(self.frame) >= self.frame_bytes:
            self._end_frame()
        return location

    def _end_frame(self) -> None:
        compressed_size = self.stream.write(self.compressor.compress(self.frame))
        self.entries.append(struct.pack(_PAIR, compressed_size, len(self.frame)))
        self.frame = bytearray()

    def close(self) -> None:
        """Flush the last frame, write the seek table and close the stream."""
        if self.frame:
            self._end_frame()
        seek_table = b"".join(self.entries) + struct.pack(
            _FOOTER, len(self.entries), 0, _SEEKABLE
        )
        self.stream.write(
            struct.pack(_PAIR, _SKIPPABLE_FRAME, len(seek_table)) + seek_table
        )
        self.stream.close()


def read_frame_bounds(bundle: pa.NativeFile) -> list[int]:
    """Read each frame's start offset and the last frame's end offset from the bundle's trailing seek table."""
    footer_offset = bundle.size() - struct.calcsize(_FOOTER)
    num_frames, _, magic = struct.unpack(
        _FOOTER, bundle.read_at(struct.calcsize(_FOOTER), footer_offset)
    )
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    table_bytes = num_frames * struct.calcsize(_PAIR)
    seek_table = bundle.read_at(table_bytes, footer_offset - table_bytes)
    return [
        0,
        *accumulate(
            compressed_size
            for compressed_size, _ in struct.iter_unpack(_PAIR, seek_table)
        ),
    ]


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and payload digest."""
    md5_hex = F.md5(F.concat_ws(":", F.col(page_id_col).cast("string"), "digest"))
    return F.regexp_replace(
        md5_hex, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


class Archive:
    """A WARC archive stored in a folder containing ``bundles`` and their ``index``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        frame_bytes: int = 256 << 10,
        bundle_bytes: int = 1 << 30,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``. The index must not already exist.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page id is written as a
        response and the others as revisits of it, with null ids sorting lowest. Rows with the same id and payload get
        the same record id and type. Null HTML is written as empty, a null URL becomes ``about:blank``, and invalid
        URI characters are percent-encoded. Other columns are ignored.
        """
        folder = self.folder
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            writer = None
            for chunk in (
                batch[start:end]
                for batch in batches
                for start, end in slice_bounds(batch["payload"])
            ):
                writer = writer or _BundleWriter(folder, frame_bytes)
                index_rows = [
                    {**page, **writer.add(format_record(page, date))}
                    for page in chunk.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)
                if writer.stream.tell() >= bundle_bytes:
                    writer = writer.close()
            if writer:
                writer.close()

        payload = F.coalesce("html", F.lit("")).cast("binary")
        df = pages.select(
            F.col("page_id").cast("long"), "url", payload.alias("payload")
        )
        df = df.withColumns(
            {"digest": F.sha1("payload"), "size": F.octet_length("payload")}
        )
        by_digest = df.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
        duplicates = by_digest.agg(
            F.max("page_id").alias("original"), F.count("*").alias("copies")
        ).where("copies > 1")
        with working_tables(self.spark, "archive"):
            originals = broadcast_if_small(
                materialize(duplicates.dropna().drop("copies"), "originals")
            )
            is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
                F.col("page_id")
            )
            records = df.join(originals, "digest", "left").withColumns(
                {
                    "record_id": _record_id("page_id"),
                    "refers_to_record": F.when(is_revisit, _record_id("original")),
                }
            )
            filesystem.make_folder(self.spark, f"{folder}/bundles")
            records.mapInArrow(
                write_bundles, from_arrow_schema(_INDEX_SCHEMA)
            ).write.parquet(f"{folder}/index")

    def index(self) -> DataFrame:
        """Return ``(record_id, bundle, frame, offset, length)``, with offsets relative to the decompressed frame."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read all records, or those in ``record_ids``, fetching only the frames needed. Revisits have no payload."""
        folder = self.folder

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for request in (
                row for batch in batches for row in batch.to_struct_array()
            ):
                arrow_fs, path = _locate(folder, request["bundle"].as_py())
                with arrow_fs.open_input_file(path) as bundle:
                    bounds, frame_index, records = read_frame_bounds(bundle), None, []
                    for entry in request["places"].as_py():
                        if entry["frame"] != frame_index:
                            frame_index = entry["frame"]
                            start, end = bounds[frame_index : frame_index + 2]
                            frame = zstandard.decompress(
                                bundle.read_at(end - start, start)
                            )
                        records.append(
                            parse_record(
                                frame[
                                    entry["offset"] : entry["offset"] + entry["length"]
                                ]
                            )
                        )
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

        index = (
            self.index()
            if record_ids is None
            else self.index().join(record_ids, "record_id", "left_semi")
        )
        bucketed = index.withColumn(
            "stretch", F.floor(F.col("frame") / _FRAMES_PER_READ)
        )
        entries = F.sort_array(
            F.collect_list(F.struct("frame", "offset", "length"))
        ).alias("places")
        requests = (
            repartition_for_compute(bucketed, "bundle", "stretch")
            .groupBy("bundle", "stretch")
            .agg(entries)
        )
        return requests.mapInArrow(read_frames, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced response and add that response's page id as ``refers_to``."""
    with working_tables(records.sparkSession, "records") as persist:
        records = persist(records)
    revisits = records.where(F.col("record_type") == "revisit").drop(*columns)
    responses = records.where(F.col("record_type") == "response")
    targets = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    resolved = revisits.join(
        targets.dropDuplicates(["refers_to_record"]).hint("rebalance"),
        "refers_to_record",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
