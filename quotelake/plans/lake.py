"""Storage locations for the derived layers and run metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.runtime import run_concurrently, create_scratch_folder
from quotelake.sources.layers import Layer


@dataclass(frozen=True)
class Lake:
    """Root paths for silver, gold and run metadata. Only the datasets defined here are written under them."""

    spark: SparkSession
    silver_root: str
    gold_root: str
    runs_root: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Lake:
        """Create a lake with all three locations under ``root``."""
        return cls(spark, f"{root}/silver", f"{root}/gold", f"{root}/runs")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake that lasts until the application ends."""
        return cls.under(spark, create_scratch_folder(spark, "lake"))

    @property
    def silver_prices(self) -> Layer:
        """Cleaned daily prices."""
        return Layer(self.spark, f"{self.silver_root}/prices", schemas.SILVER_PRICES)

    @property
    def silver_trends(self) -> Layer:
        """Typed weekly search interest."""
        return Layer(self.spark, f"{self.silver_root}/trends", schemas.SILVER_TRENDS)

    @property
    def silver(self) -> tuple[Layer, Layer]:
        """Both silver layers: prices and search interest."""
        return self.silver_prices, self.silver_trends

    @property
    def gold(self) -> Layer:
        """The aligned and averaged series."""
        return Layer(self.spark, f"{self.gold_root}/series", schemas.GOLD)

    def gold_sized_for_silver(self) -> Layer:
        """Return the gold layer with its size estimated at twice the current size of silver."""
        return self.gold.sized_for(
            2 * sum(layer.current().size for layer in self.silver)
        )

    def clear(self) -> None:
        """Truncate silver and gold. Raw files and published tables are not affected."""
        run_concurrently(
            self.spark,
            self.silver_prices.clear,
            self.silver_trends.clear,
            self.gold.clear,
        )

    def contents(self) -> DataFrame:
        """Return the row count, non-null value count and date range per layer and ticker."""

        def summarize_layer(name: str, layer: Layer, value_column: str) -> DataFrame:
            stats = (
                layer.read()
                .groupBy("ticker")
                .agg(
                    F.count("*").alias("row_count"),
                    F.count(value_column).alias("value_count"),
                    F.min("date").alias("first_date"),
                    F.max("date").alias("last_date"),
                )
            )
            return stats.select(F.lit(name).alias("layer"), "*")

        return (
            summarize_layer("silver_prices", self.silver_prices, "price")
            .unionByName(
                summarize_layer("silver_trends", self.silver_trends, "g_trend")
            )
            .unionByName(summarize_layer("gold", self.gold, "price"))
        )
