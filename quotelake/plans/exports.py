"""Previews of the series, and exports in the layouts that downstream tools expect."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators.sliced_windows import SLICE_COLUMN, SlicedWindow, sum_before
from quotelake.operators.windows import date_window
from quotelake.runtime import materialize, scratch_scope, write_and_read_back
from quotelake.sources import filesystem, sizing
from quotelake.sources.layers import Layer, read_folders
from quotelake.sources.versions import MONTH, WRITE
from quotelake.sources.warehouse import Warehouse

# Spark zero-pads the partition number in file names to five digits.
_MAX_SORTED_FILES = 100_000


def preview(aligned_df: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the earliest ``num_rows`` rows of every ticker, numbered from 1."""
    numbered_df = aligned_df.select(
        "ticker",
        F.row_number().over(date_window()).alias("row_no"),
        *aligned_df.columns[1:],
    )
    return numbered_df.filter(F.col("row_no") <= num_rows)


def sort_by_ticker_and_date(df: DataFrame) -> DataFrame:
    """Sort by ticker and then date."""
    return df.orderBy("ticker", "date")


def export_sorted(aligned_df: DataFrame, path: str) -> DataFrame:
    """Number all rows by ticker and date, and write files that preserve that order when read in file name order.

    Each task numbers one range partition; only the partition row counts are summed in a single task.
    """
    global_window = SlicedWindow(keys=[], order=["ticker", "date"])
    sliced_df = global_window.cut(aligned_df)
    files = 1 + (sliced_df.agg(F.max(SLICE_COLUMN)).first()[0] or 0)
    if files > _MAX_SORTED_FILES:
        raise ValueError(
            f"{files} files wouldn't sort by name; lower spark.sql.shuffle.partitions."
        )
    # Slice n goes to partition n, and Spark includes the partition number in the output file name.
    numbered_df = global_window.add(
        sliced_df.repartitionById(files, SLICE_COLUMN), earlier=sum_before(F.lit(1))
    )
    sorted_df = numbered_df.sortWithinPartitions(SLICE_COLUMN, *global_window.order)
    return write_and_read_back(
        sorted_df.select((F.col("earlier") + 1).alias("row_no"), *aligned_df.columns),
        path,
    )


def ticker_folder_name(ticker: Column) -> Column:
    """Build a folder name from the ticker's SHA-256 hash, avoiding file system name collisions and length limits."""
    return F.concat(F.lit("t"), F.sha2(ticker, 256))


def _split_batches_by_folder(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["folder"])
        data = batch.drop_columns("folder")
        start = 0
        for folder, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            yield folder, data.slice(start, end - start)
            start = end


def export_ticker_folders(
    gold_df: DataFrame, path: str, subfolder: Column | None = None
) -> None:
    """Write gold to a new ``path`` with one folder per ticker, for readers that aren't bucket-aware.

    Rows with a ``subfolder`` are written there, under their ticker's folder. ``_SUCCESS`` marks the export as complete.
    Tasks commit their own files, since Spark's writer would move every folder sequentially on the driver.
    """
    spark = gold_df.sparkSession
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} already exists.")
    filesystem.make_folder(spark, path)
    qualified_path = filesystem.qualify_path(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem.resolve_arrow_path(qualified_path)
        # Readers ignore the temporary file, and task retries are idempotent because the final names are fixed.
        temp_name = f"_draft-{uuid.uuid4().hex}"
        for folder, folder_batches in groupby(
            _split_batches_by_folder(batches), itemgetter(0)
        ):
            output_dir = f"{root}/{folder}"
            fs.create_dir(output_dir)
            with fs.open_output_stream(f"{output_dir}/{temp_name}") as stream:
                pq.write_table(
                    pa.Table.from_batches([batch for _, batch in folder_batches]),
                    stream,
                    store_schema=False,
                )
            fs.move(f"{output_dir}/{temp_name}", f"{output_dir}/part-00000.parquet")
        yield from ()

    ticker_folder = F.concat(
        F.lit("folder="),
        F.coalesce(
            ticker_folder_name(F.col("ticker")), F.lit("__HIVE_DEFAULT_PARTITION__")
        ),
    )
    subfolder_col = F.lit(None).cast("string") if subfolder is None else subfolder
    sorted_df = (
        sizing.repartition_by_input_size(gold_df, "ticker")
        .withColumn("below", subfolder_col)
        .sortWithinPartitions("ticker", "below", "date")
    )
    output_df = sorted_df.select(
        *gold_df.columns, F.concat_ws("/", ticker_folder, "below").alias("folder")
    )
    output_df.mapInArrow(write_partition, "folder string").write.format("noop").mode(
        "overwrite"
    ).save()
    filesystem.write_note(spark, f"{path}/_SUCCESS")


def publish_folder(
    warehouse: Warehouse,
    folder: str,
    run_no: int = 1,
    tickers: Sequence[str] | None = None,
) -> None:
    """Recursively publish the gold files under ``folder``, which may be one ticker's folder or the root folder.

    Publishes all tickers unless ``tickers`` is given, and only the current version if ``folder`` is a layer.
    A folder containing a nested layer is rejected, because files from its earlier versions would be included.
    """
    layer = Layer(warehouse.spark, folder, schemas.GOLD)
    ticker_filter = (
        F.lit(True) if tickers is None else F.col("ticker").isin(list(tickers))
    )
    if layer.current().number:
        warehouse.publish(layer.read().filter(ticker_filter), run_no)
        return
    gold_df = read_folders(warehouse.spark, [folder], schemas.GOLD)
    if any(
        re.search(rf"/{WRITE}-\w+/{MONTH}=", file)
        for file in filesystem.list_input_files(gold_df)
    ):
        raise ValueError(
            f"{folder} holds files of a layer. Publish the layer's own folder instead."
        )
    # Compact the small files first: publishing scans its input several times, and per-file overhead dominates.
    with scratch_scope():
        warehouse.publish(
            materialize(gold_df.filter(ticker_filter).hint("rebalance"), "gathered"),
            run_no,
        )
