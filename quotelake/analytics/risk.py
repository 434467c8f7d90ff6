"""Per-ticker return and risk metrics. Outliers are not removed; see ``quality`` for outlier detection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import safe_divide
from quotelake.operators.windows import (
    date_window,
    calendar_range_window,
    cumulative_window,
    full_ticker_window,
)


def rolling_volatility(returns: DataFrame, window_days: int = 30) -> DataFrame:
    """Return log returns with their annualised standard deviation over the trailing ``window_days`` calendar days."""
    trailing_window = calendar_range_window(1 - window_days, 0)
    return returns.select(
        "ticker",
        "date",
        "log_return",
        F.count("*").over(trailing_window).alias("return_count"),
        (F.stddev_samp("log_return").over(trailing_window) * math.sqrt(365)).alias(
            "volatility"
        ),
    )


def pivot_monthly_returns(month_ends: DataFrame) -> DataFrame:
    """Pivot returns into ``m01`` to ``m12`` per ticker and year. A return is null if the prior month has no close."""
    window = Window.partitionBy("ticker").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(window), 1) == F.col(
        "month_start"
    )
    change = F.when(
        is_consecutive,
        safe_divide(F.col("last_price"), F.lag("last_price").over(window)) - 1,
    )
    month_columns = [
        F.max(F.when(F.month("month_start") == month, F.col("change"))).alias(
            f"m{month:02d}"
        )
        for month in range(1, 13)
    ]
    return (
        month_ends.withColumn("change", change)
        .groupBy("ticker", F.year("month_start").alias("year"))
        .agg(*month_columns)
    )


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Return each ticker's maximum drawdown (the earliest on ties) with its peak, trough and recovery dates."""
    price = F.col("price")
    running_window = cumulative_window(date_window())
    with_peaks = (
        closes.withColumn("peak", F.max("price").over(running_window))
        .withColumn(
            "peak_date",
            F.max(F.when(price == F.col("peak"), F.col("date"))).over(running_window),
        )
        .withColumn("left", safe_divide(price, F.col("peak")))
    )
    trough = F.min(F.struct("left", "date", "peak", "peak_date")).over(
        full_ticker_window()
    )
    is_recovered = (F.col("date") > F.col("trough.date")) & (
        price >= F.col("trough.peak")
    )
    drawdowns = (
        with_peaks.withColumn("trough", trough)
        .groupBy("ticker")
        .agg(
            (1 - F.min("left")).alias("depth"),
            F.max("trough.peak_date").alias("peak_date"),
            F.max("trough.date").alias("trough_date"),
            F.min(F.when(is_recovered, F.col("date"))).alias("recovery_date"),
        )
    )
    date_columns = ("peak_date", "trough_date", "recovery_date")
    return drawdowns.withColumns(
        {name: F.when(F.col("depth") > 0, F.col(name)) for name in date_columns}
    )


def value_at_risk(returns: DataFrame, tail_pcts: Sequence[int] = (1, 5)) -> DataFrame:
    """Compute historical value at risk and expected shortfall per ticker and tail percentage."""
    rank_window = Window.partitionBy("ticker").orderBy("daily_return")
    ranked = returns.withColumns(
        {
            "worse_days": F.row_number().over(rank_window) - 1,
            "return_count": F.count("*").over(full_ticker_window()),
        }
    )

    def aggregate_tail(tail_pct: int) -> Column:
        tail_return = F.when(
            F.col("worse_days") * 100 < F.col("return_count") * tail_pct,
            F.col("daily_return"),
        )
        return F.struct(
            F.lit(tail_pct).alias("tail_pct"),
            F.count("*").alias("return_count"),
            F.max(tail_return).alias("var_return"),
            F.least(F.avg(tail_return), F.max(tail_return)).alias("shortfall"),
        )

    return (
        ranked.groupBy("ticker")
        .agg(F.array(*map(aggregate_tail, tail_pcts)).alias("tails"))
        .select("ticker", F.inline("tails"))
    )
