"""The raw layer: uploaded CSV files, stored byte for byte and parsed by column position.

File systems differ in case sensitivity, support for colons and maximum name length. Each file is therefore stored
under the hash of its name, in a folder named after the hash prefix. Paths are derived directly from the manifest's
file names, so a run needs no directory listing and opens only its own files, regardless of the layer's size.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.runtime import materialize, get_shuffle_partitions
from quotelake.sources import filesystem

SPLIT_BYTES_SETTING = "spark.quotelake.splitBytes"
CHUNK_BYTES = 1 << 20
_FOLDER_DIGITS = 3
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_BLANK_LINE = re.compile(rb"^ *\r?\n", re.MULTILINE)

_RECEIPT = pa.schema(
    {
        "file_name": "string",
        "size_bytes": "int64",
        "data_lines": "int64",
        "fault": "string",
    }
)
_SPLITS = pa.schema(
    {"file_name": "string", "start": "int64", "end": "int64", "fault": "string"}
)
_LINES = pa.schema({"file_name": "string", "lines": "binary", "fault": "string"})


class UnreadableFileError(Exception):
    """Raised when a file cannot be read. This fails only its tickers, whereas a write error fails the task."""


def get_raw_file_path(file_name: str) -> str:
    """Return a file's path relative to the raw layer root."""
    digest = hashlib.sha256(file_name.encode()).hexdigest()
    return f"{digest[:_FOLDER_DIGITS]}/{digest}.csv"


def is_uploadable(file_path: Column) -> Column:
    """Check that a file is at the top level of the landing folder and ends in lower-case ``.csv``."""
    return ~file_path.contains("/") & file_path.endswith(".csv")


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's uploadable files as ``(file_path, folder)``, including hidden and empty files.

    A single task lists the names, which are then repartitioned so that the files are copied in parallel.
    """
    location = filesystem.qualify_path(spark, folder)

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = filesystem.resolve_arrow_path(location)
        entries = fs.get_file_info(arrow_fs.FileSelector(path))
        names = [
            entry.base_name
            for entry in entries
            if entry.type != arrow_fs.FileType.Directory
        ]
        yield pa.record_batch([pa.array(names, pa.string())], ["file_path"])

    names_df = spark.range(1, numPartitions=1).mapInArrow(
        list_files, "file_path string"
    )
    files_df = names_df.where(is_uploadable(F.col("file_path"))).repartition(
        get_shuffle_partitions(spark), "file_path"
    )
    return files_df.withColumn("folder", F.lit(location))


class _LineCounter:
    """Counts the bytes and non-blank lines of a file streamed in chunks."""

    def __init__(self) -> None:
        self.size = 0
        self._finished = 0
        self._open_line = b""

    def add(self, chunk: bytes) -> None:
        text = self._open_line + (
            chunk if self.size else chunk.removeprefix(_BYTE_ORDER_MARK)
        )
        self._finished += text.count(b"\n") - len(_BLANK_LINE.findall(text))
        # Two bytes after the leading spaces are enough to tell whether a line of any length is blank.
        self._open_line = text.rpartition(b"\n")[2].lstrip(b" ")[:2]
        self.size += len(chunk)

    @property
    def data_lines(self) -> int:
        return max(self._finished + bool(self._open_line) - 1, 0)


def _read_chunks(fs: arrow_fs.FileSystem, path: str) -> Iterator[bytes]:
    try:
        with fs.open_input_stream(path, compression=None) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                yield chunk
    except OSError as error:
        raise UnreadableFileError(str(error)) from error


def _read_upload_error(fs: arrow_fs.FileSystem, path: str) -> str | None:
    """Return the error message of the latest upload to ``path``, or None if there is none."""
    if not fs.get_file_info(f"{path}.fault").size:
        return None
    return b"".join(_read_chunks(fs, f"{path}.fault")).decode()


def _store(
    fs: arrow_fs.FileSystem, path: str, chunks: Iterable[bytes]
) -> tuple[int | None, int | None, str | None]:
    """Write ``chunks`` to ``path`` and return the byte and data line counts, or an error message if reading fails."""
    folder = path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    counter = _LineCounter()
    error_msg = None
    try:
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
                counter.add(chunk)
        fs.move(temp_path, path)
    except UnreadableFileError as error:
        fs.delete_file(temp_path)
        error_msg = str(error) or "unreadable"
    if error_msg or _read_upload_error(fs, path):
        with fs.open_output_stream(f"{path}.fault", compression=None) as stream:
            stream.write((error_msg or "").encode())
    return (
        (None, None, error_msg)
        if error_msg
        else (counter.size, counter.data_lines, None)
    )


def _read_split_lines(
    fs: arrow_fs.FileSystem, path: str, start: int, end: int
) -> Iterator[bytes]:
    """Yield chunks of complete lines that begin in the byte range ``[start, end)``, skipping the header.

    The header is the first non-blank line. Each split locates it independently, at the cost of one short read.
    """
    with io.BufferedReader(fs.open_input_file(path), 1 << 16) as stream:
        line = stream.readline().removeprefix(_BYTE_ORDER_MARK)
        while _BLANK_LINE.fullmatch(line):
            line = stream.readline()
        if start > stream.tell():
            stream.seek(start - 1)
            stream.readline()
        while stream.tell() < end and (
            chunk := stream.read(min(CHUNK_BYTES, end - stream.tell()))
        ):
            yield chunk if chunk.endswith(b"\n") else chunk + stream.readline()


def _map_partitions_in_batches(
    rows: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each partition's rows and emit the results in Arrow batches of about ``4 * CHUNK_BYTES``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffer_bytes += 256 + sum(
                len(value) for value in result if isinstance(value, bytes)
            )
            if buffer_bytes >= 4 * CHUNK_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(buffer, pa.struct(schema))
                )
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))

    return rows.mapInArrow(map_batches, from_arrow_schema(schema))


def _drop_extra_fields(line: Column, num_fields: int) -> Column:
    """Truncate a line to ``num_fields`` fields. Thousands of extra fields would fail the parser for all tickers."""
    field_pattern = '(?:"[^"]*+")*+[^,]*+'
    return F.regexp_extract(
        line, f"^{field_pattern}(?:,{field_pattern}){{0,{num_fields - 1}}}", 0
    )


@dataclass(frozen=True)
class RawLayer:
    """Stores the latest upload of each file name under ``path``."""

    spark: SparkSession
    path: str

    def upload(self, files_df: DataFrame) -> DataFrame:
        """Upload each ``file_path`` in chunks, from the ``body`` column if present and otherwise from its ``folder``.

        Returns a receipt of ``(file_name, size_bytes, data_lines, fault)``. A file is moved into place only once it is
        complete, replacing any earlier upload, so tasks can safely fail or be retried. An unreadable file gets a
        ``fault``, which is persisted under its name and fails its tickers until an upload succeeds.
        """
        location = filesystem.qualify_path(self.spark, self.path)
        filesystem.make_folder(self.spark, location)

        def upload_partition(files: Iterator[dict]) -> Iterator[tuple]:
            (raw_fs, root), resolved_folders = (
                filesystem.resolve_arrow_path(location),
                {},
            )
            for file in files:
                if "body" in file:
                    chunks = [file["body"] or b""]
                else:
                    if file["folder"] not in resolved_folders:
                        resolved_folders[file["folder"]] = (
                            filesystem.resolve_arrow_path(file["folder"])
                        )
                    landing_fs, folder = resolved_folders[file["folder"]]
                    chunks = _read_chunks(landing_fs, f"{folder}/{file['file_path']}")
                yield file["file_path"], *_store(
                    raw_fs, f"{root}/{get_raw_file_path(file['file_path'])}", chunks
                )

        source_col = (
            F.col("body").cast("binary").alias("body")
            if "body" in files_df.columns
            else "folder"
        )
        return materialize(
            _map_partitions_in_batches(
                files_df.select("file_path", source_col), upload_partition, _RECEIPT
            ),
            "receipt",
        )

    def price_lines(self, manifest: DataFrame) -> DataFrame:
        """Read the data lines of each distinct price file in the manifest as seven string fields."""
        return self.lines(manifest.select("hist_file"), schemas.PRICE_FILE)

    def trend_lines(self, manifest: DataFrame) -> DataFrame:
        """Read the data lines of each distinct trend file in the manifest as two string fields."""
        return self.lines(manifest.select("trend_file"), schemas.TREND_FILE)

    def price_and_trend_lines(self, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Read price and trend lines for a run. An unreadable file yields a row with a ``fault`` instead of raising."""
        prices_df = self.lines(
            manifest.select("hist_file"), schemas.PRICE_FILE, with_faults=True
        )
        return prices_df, self.lines(
            manifest.select("trend_file"), schemas.TREND_FILE, with_faults=True
        )

    def lines(
        self, names_df: DataFrame, schema: StructType, with_faults: bool = False
    ) -> DataFrame:
        """Parse the files listed in the single-column ``names_df`` into ``file_name`` and the fields of ``schema``.

        Empty and space-only lines are skipped, as is the header (the first remaining line). A file that was never
        uploaded yields no rows. Large files are read in parallel splits. Lines are never shuffled or materialized.
        """
        if not filesystem.exists(self.spark, self.path):
            raise FileNotFoundError(f"There is no raw layer at {self.path}.")
        location = filesystem.qualify_path(self.spark, self.path)

        def read_splits(splits: Iterator[dict]) -> Iterator[tuple]:
            fs, root = filesystem.resolve_arrow_path(location)
            for name, start, end, error_msg in map(dict.values, splits):
                try:
                    for chunk in (
                        []
                        if error_msg
                        else _read_split_lines(
                            fs, f"{root}/{get_raw_file_path(name)}", start, end
                        )
                    ):
                        yield name, chunk.replace(b"\r\n", b"\n"), None
                except OSError as error:
                    error_msg = str(error) or "unreadable"
                if error_msg and not with_faults:
                    raise UnreadableFileError(f"{name}: {error_msg}")
                if error_msg:
                    yield name, b"", error_msg

        chunks_df = _map_partitions_in_batches(
            self._splits(names_df, location), read_splits, _LINES
        )
        lines_df = chunks_df.select(
            "file_name",
            "fault",
            F.explode(F.split(F.col("lines").cast("string"), "\n")).alias("line"),
        )
        filtered_df = lines_df.where(
            (F.trim("line") != "") | F.col("fault").isNotNull()
        )
        record = F.from_csv(
            _drop_extra_fields(F.col("line"), len(schema)),
            schema.toDDL(),
            {"escape": '"'},
        )
        parsed_df = filtered_df.withColumn("record", record).select(
            "file_name", "record.*", "fault"
        )
        return parsed_df if with_faults else parsed_df.drop("fault")

    def _splits(self, names_df: DataFrame, location: str) -> DataFrame:
        split_bytes = int(self.spark.conf.get(SPLIT_BYTES_SETTING, str(64 << 20)))
        num_partitions = get_shuffle_partitions(self.spark)

        def plan_splits(rows: Iterator[dict]) -> Iterator[tuple]:
            fs, root = filesystem.resolve_arrow_path(location)
            for (name,) in map(dict.values, rows):
                path = f"{root}/{get_raw_file_path(name)}"
                try:
                    error_msg, entry = _read_upload_error(fs, path), fs.get_file_info(
                        path
                    )
                except (OSError, UnreadableFileError) as error:
                    error_msg, entry = str(error) or "unreadable", None
                if error_msg:
                    yield name, 0, 0, error_msg
                elif entry.type != arrow_fs.FileType.NotFound:
                    yield from (
                        (name, start, start + split_bytes, None)
                        for start in range(0, entry.size or 1, split_bytes)
                    )

        distinct_df = (
            names_df.toDF("file_name")
            .dropna()
            .distinct()
            .repartition(num_partitions, "file_name")
        )
        return _map_partitions_in_batches(
            distinct_df, plan_splits, _SPLITS
        ).repartition(num_partitions, "file_name", "start")
