"""Raw upload history, read from bronze input tables or from an archive that expires old superseded uploads."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators.uploads import filter_latest_upload
from quotelake.runtime import run_concurrently
from quotelake.sources.layers import Layer
from quotelake.sources.tables import read_table

# Roles match the prefixes of the manifest's hist_file and trend_file columns.
SCHEMAS_BY_ROLE = {"hist": schemas.BRONZE_PRICES, "trend": schemas.BRONZE_TRENDS}


def _select_manifest_files(manifest: DataFrame, role: str) -> DataFrame:
    return manifest.select(F.col(f"{role}_file").alias("file_name"))


@dataclass(frozen=True)
class BronzeTables:
    """Raw price and trend rows from all uploads."""

    prices: DataFrame
    trends: DataFrame

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> BronzeTables:
        """Load the bronze price and trend tables from ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "bronze_prices"),
            read_table(spark, data_dir, "bronze_trends"),
        )

    def price_and_trend_lines(self, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the latest upload of each file in the manifest, filtering out all other rows before parsing."""
        prices = filter_latest_upload(
            self.prices, _select_manifest_files(manifest, "hist")
        )
        return prices, filter_latest_upload(
            self.trends, _select_manifest_files(manifest, "trend")
        )


@dataclass(frozen=True)
class UploadArchive:
    """Raw uploads under ``path``, partitioned by upload month and bucketed by file name so reads can be pruned."""

    spark: SparkSession
    path: str

    def layer(self, role: str) -> Layer:
        """Return the layer for the given file role, either 'hist' or 'trend'."""
        return Layer(
            self.spark,
            f"{self.path}/{role}",
            SCHEMAS_BY_ROLE[role],
            key="file_name",
            time="uploaded_at",
            repeats=True,
        )

    def add(self, uploads: BronzeTables) -> None:
        """Append new uploads to the archive unchanged."""
        price_layer, trend_layer = map(self.layer, SCHEMAS_BY_ROLE)
        run_concurrently(
            self.spark,
            partial(price_layer.append, uploads.prices),
            partial(trend_layer.append, uploads.trends),
        )

    def price_and_trend_lines(self, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the latest upload of each file in the manifest, scanning only those files' buckets."""

        def scan_manifest_buckets(role: str) -> DataFrame:
            layer = Layer.open(self.spark, self.layer(role).path)
            return layer.scan(
                layer.parts_for(_select_manifest_files(manifest, role), layer.current())
            )

        return BronzeTables(
            *map(scan_manifest_buckets, SCHEMAS_BY_ROLE)
        ).price_and_trend_lines(manifest)
