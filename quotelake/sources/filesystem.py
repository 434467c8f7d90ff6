"""Metadata file and folder utilities that use the Hadoop FileSystem API to support any storage Spark can write to.

Only paths created by this application are ever deleted. No argument, setting or stored metadata can override this.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

_made_here: set[str] = set()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a ``qualify_path`` result, for tasks that do their own file I/O."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A newly created folder that is deleted on application exit at the latest. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._location = resolve_hadoop_path(spark, path)
        if self._files.exists(self._location):
            raise FileExistsError(path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
        self.path: str = self._files.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


def generate_owned_name(parent: str, prefix: str) -> str:
    """Generate a unique name under ``parent`` and register it so that ``remove_if_owned`` can delete it."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    _made_here.add(f"{parent}/{name}")
    return name


def remove_if_owned(spark: SparkSession, parent: str, below: str) -> bool:
    """Delete ``parent/below`` if this application owns the first component of ``below``. Return whether it does."""
    components = below.split("/")
    if f"{parent}/{components[0]}" not in _made_here or ".." in components:
        return False
    fs, hadoop_path = resolve_hadoop_path(spark, f"{parent}/{below}")
    fs.delete(hadoop_path, True)
    _made_here.discard(f"{parent}/{below}")
    return True


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_entry_sizes(spark: SparkSession, folder: str, depth: int) -> dict[str, int]:
    """Return the size in bytes of each entry ``depth`` levels below ``folder``, keyed by relative path."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries, file_util = fs.listStatus(hadoop_path), getattr(
        spark._jvm, "org.apache.hadoop.fs.FileUtil"
    )
    for _ in range(depth - 1):
        entries = fs.listStatus(file_util.stat2Paths(entries))
    return {
        "/".join(entry.getPath().toString().split("/")[-depth:]): entry.getLen()
        for entry in entries
    }


def list_input_files(rows: DataFrame) -> list[str]:
    """Return ``DataFrame.inputFiles`` using one JVM round trip instead of two per file.

    URIs never contain spaces, so a space is a safe delimiter.
    """
    input_files = getattr(rows.sparkSession._jvm, "scala.Predef").genericWrapArray(
        rows._jdf.inputFiles()
    )
    return [uri for uri in input_files.mkString(" ").split(" ") if uri]


def size_of(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI in ``DataFrame.inputFiles`` format."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, getattr(spark._jvm, "java.net.URI")(uri)
    )
    return fs.getFileStatus(hadoop_path).getLen()


def rows_in(spark: SparkSession, uri: str) -> int:
    """Return the row count from a file's Parquet footer, given its URI in ``DataFrame.inputFiles`` format."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, getattr(spark._jvm, "java.net.URI")(uri)
    )
    footer = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter(fs.getConf(), hadoop_path)
    return sum(row_group.getRowCount() for row_group in footer.getBlocks().toArray())


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write ``text`` to a small metadata file, overwriting any existing contents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def add_note(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a metadata file. Raise ``FileExistsError`` if it already exists."""
    temp_name = generate_owned_name(folder, "_draft")
    write_note(spark, f"{folder}/{temp_name}", text)
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    created = not fs.exists(hadoop_path) and fs.rename(
        resolve_hadoop_path(spark, f"{folder}/{temp_name}")[1], hadoop_path
    )
    remove_if_owned(spark, folder, temp_name)
    if not created:
        raise FileExistsError(f"{folder}/{name} already exists.")
    _made_here.add(f"{folder}/{name}")


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Return the contents of the metadata file at ``path``, or an empty string if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
