"""The manifest: one row per ticker with its price and trend file names and its drop flag."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas


def create_manifest(
    spark: SparkSession, entries: Iterable[Sequence[str | None]]
) -> DataFrame:
    """Create a small manifest from in-memory ``(ticker, hist_file, trend_file, drop_flag)`` entries."""
    rows = [dict(zip(schemas.MANIFEST.names, entry, strict=True)) for entry in entries]
    arrow_schema = pa.schema(dict.fromkeys(schemas.MANIFEST.names, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema), schemas.MANIFEST
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest from Parquet, or from a ``.csv`` file with a header and the four columns in schema order."""
    reader = spark.read.schema(schemas.MANIFEST)
    return (
        reader.csv(path, header=True, escape='"')
        if path.endswith(".csv")
        else reader.parquet(path)
    )


def checked(manifest: DataFrame) -> DataFrame:
    """``manifest``, after making sure that every row has a ticker of its own."""
    counts_df = manifest.groupBy("ticker").count()
    invalid = counts_df.filter(F.col("ticker").isNull() | (F.col("count") > 1)).first()
    if invalid is not None:
        raise ValueError(
            f"Each manifest row needs a ticker of its own, but {invalid['count']} have {invalid.ticker!r}."
        )
    return manifest
