"""Build clean per-ticker series from stored rows with unvalidated keys.

Stored rows may contain duplicates and be heavily skewed by ticker. These operators first aggregate
by ticker and date, which deduplicates before the shuffle and distributes a hot ticker across its
dates. Only the result, at most one row per day, is ever partitioned by ticker alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numeric import finite_or_null, is_tradable, safe_divide
from quotelake.operators.windows import TICKER_KEYS, date_window


def drop_null_dates(df: DataFrame) -> DataFrame:
    """Drop rows with a null date."""
    return df.filter(F.col("date").isNotNull())


def union_series(prices: DataFrame, trends: DataFrame) -> DataFrame:
    """Union both series, filling missing columns with null and dropping rows with a null date."""
    return drop_null_dates(prices.unionByName(trends, allowMissingColumns=True))


def deduplicate_by_date(
    df: DataFrame, value_cols: Sequence[str], keys: Sequence[str] = TICKER_KEYS
) -> DataFrame:
    """Return one row per series and date, with each column's maximum finite value, or null if there is none."""
    return (
        drop_null_dates(df)
        .groupBy(*keys, "date")
        .agg(*[F.max(finite_or_null(F.col(name))).alias(name) for name in value_cols])
    )


def align(prices: DataFrame, trends: DataFrame) -> DataFrame:
    """Align both series by date, returning ``(ticker, date, price, g_trend)`` for every date in either.

    A single aggregation replaces a date spine and two outer joins, and duplicate dates can't cause fan-out.
    """
    return deduplicate_by_date(union_series(prices, trends), ["price", "g_trend"])


def align_with_row_counts(prices: DataFrame, trends: DataFrame) -> DataFrame:
    """Align both series as in ``align``, adding each table's row count per ticker and date."""
    combined_df = union_series(
        prices.withColumn("is_price", F.lit(True)),
        trends.withColumn("is_price", F.lit(False)),
    )
    return combined_df.groupBy("ticker", "date").agg(
        F.max(finite_or_null(F.col("price"))).alias("price"),
        F.max("g_trend").alias("g_trend"),
        F.count_if("is_price").alias("price_rows"),
        F.count_if(~F.col("is_price")).alias("trend_rows"),
    )


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with a non-null date and a finite, positive price."""
    return drop_null_dates(prices).filter(is_tradable(F.col("price")))


def closes(prices: DataFrame) -> DataFrame:
    """Return the close per ticker and date, defined as the maximum finite, positive price."""
    return (
        filter_valid_prices(prices)
        .groupBy("ticker", "date")
        .agg(F.max("price").alias("price"))
    )


def readings(trends: DataFrame) -> DataFrame:
    """Return the reading per ticker and date, defined as the maximum search interest."""
    return deduplicate_by_date(trends.filter(F.col("g_trend").isNotNull()), ["g_trend"])


def align_closes_and_readings(prices: DataFrame, trends: DataFrame) -> DataFrame:
    """Return one row per ticker and date that has a close, a reading or both."""
    return align(
        filter_valid_prices(prices), trends.filter(F.col("g_trend").isNotNull())
    )


def month_ends(prices: DataFrame) -> DataFrame:
    """Return each ticker's first and last close of every month, using partial aggregation before the shuffle."""
    monthly_groups = filter_valid_prices(prices).groupBy(
        "ticker", F.trunc("date", "month").alias("month_start")
    )
    return monthly_groups.agg(
        (-F.min(F.struct("date", (-F.col("price")).alias("negated")))["negated"]).alias(
            "first_price"
        ),
        F.max(F.struct("date", "price"))["price"].alias("last_price"),
    )


def with_returns(df: DataFrame) -> DataFrame:
    """Add ``daily_return`` and ``log_return`` where the previous calendar day also has a close."""
    is_consecutive_day = F.datediff("date", F.lag("date").over(date_window())) == 1
    price_ratio = F.when(
        is_consecutive_day,
        safe_divide(F.col("price"), F.lag("price").over(date_window())),
    )
    return (
        df.withColumn("growth", price_ratio)
        .withColumns(
            {"daily_return": F.col("growth") - 1, "log_return": F.log("growth")}
        )
        .drop("growth")
    )


def returns(daily_closes: DataFrame) -> DataFrame:
    """Compute daily returns, dated on the later day. Closes without a return, such as after a gap, are dropped."""
    return with_returns(daily_closes).filter(F.col("daily_return").isNotNull())
