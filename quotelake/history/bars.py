"""Parse all seven fields of the latest price files into daily bars and aggregate them into longer-period candles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.parsing import (
    parse_date,
    parse_percent,
    parse_price,
    parse_volume,
)
from quotelake.operators.series import drop_null_dates
from quotelake.operators.uploads import filter_latest_upload, keep_first_line_per_date

GRAINS = ("week", "month", "year")


def build_daily_bars(bronze_df: DataFrame) -> DataFrame:
    """Return one typed bar per file and date. Invalid fields become null without affecting others; none are repaired."""
    fields = {
        "open_price": parse_price(F.col("open_text"), "double"),
        "high_price": parse_price(F.col("high_text"), "double"),
        "low_price": parse_price(F.col("low_text"), "double"),
        "close_price": parse_price(F.col("price_text"), "double"),
        "volume": parse_volume(F.col("vol_text")),
        "change_pct": parse_percent(F.col("change_text")),
    }
    parsed_df = filter_latest_upload(bronze_df).withColumns(
        {"date": parse_date(F.col("date_text")), **fields}
    )
    return drop_null_dates(
        keep_first_line_per_date(parsed_df, ["file_name"], list(fields))
    )


def _date_if_present(column: str) -> Column:
    return F.when(F.col(column).isNotNull(), F.col("date"))


def aggregate_candles(bars: DataFrame) -> DataFrame:
    """Aggregate bars into weekly (starting Monday), monthly and yearly candles per file, ignoring null fields."""
    periods = F.array(
        *[
            F.struct(
                F.lit(grain).alias("grain"),
                F.trunc("date", grain).alias("period_start"),
            )
            for grain in GRAINS
        ]
    )
    # Repartition by file before exploding so each bar is shuffled once instead of once per grain.
    return (
        bars.repartition("file_name")
        .select("*", F.inline(periods))
        .groupBy("file_name", "grain", "period_start")
        .agg(
            F.count("*").alias("bars"),
            F.min_by("open_price", _date_if_present("open_price")).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", _date_if_present("close_price")).alias(
                "close_price"
            ),
            F.sum("volume").alias("volume"),
        )
    )
