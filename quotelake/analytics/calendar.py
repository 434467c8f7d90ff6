"""Prices and search interest aligned by calendar date, unlike the gold layer, which uses row offsets.

``aligned`` is always the output of ``align_closes_and_readings``. With both series on one date axis,
a window function can find the nearest reading, which avoids a range join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.numeric import safe_divide
from quotelake.operators.windows import (
    before,
    date_window,
    calendar_range_window,
    date_desc_window,
    cumulative_window,
    full_ticker_window,
)


def _last_reading_value(column: str, window: WindowSpec) -> Column:
    return F.last(
        F.when(F.col("g_trend").isNotNull(), F.col(column)), ignorenulls=True
    ).over(window)


def forward_fill_daily_prices(
    closes: DataFrame, max_fill_days: int = 10, ma_days: int = 14
) -> DataFrame:
    """Forward-fill each close for up to ``max_fill_days`` calendar days, stopping at the ticker's last close."""
    days_to_next = F.datediff(F.lead("date").over(date_window()), "date")
    fill_days = F.least(F.coalesce(days_to_next - 1, F.lit(0)), F.lit(max_fill_days))
    exploded = closes.withColumn("reach", fill_days).withColumn(
        "age_days", F.explode(F.sequence(F.lit(0), "reach"))
    )
    daily_prices = exploded.select(
        "ticker", F.date_add("date", "age_days").alias("date"), "price", "age_days"
    )
    return daily_prices.withColumn(
        f"ma_{ma_days}d", F.avg("price").over(calendar_range_window(1 - ma_days, 0))
    )


def interpolate_interest(aligned: DataFrame) -> DataFrame:
    """Linearly interpolate search interest at each close date from the adjacent readings, without extrapolating."""
    past_window = cumulative_window(date_window())
    future_window = cumulative_window(date_desc_window())
    with_bounds = aligned.withColumns(
        {
            "before_date": _last_reading_value("date", past_window),
            "start": _last_reading_value("g_trend", past_window).cast("double"),
            "after_date": _last_reading_value("date", future_window),
            "end": _last_reading_value("g_trend", future_window).cast("double"),
        }
    )
    weighted_delta = (F.col("end") - F.col("start")) * F.datediff("date", "before_date")
    interpolated = F.col("start") + safe_divide(
        weighted_delta, F.datediff("after_date", "before_date")
    )
    return with_bounds.filter(F.col("price").isNotNull()).select(
        "ticker",
        "date",
        "before_date",
        "after_date",
        F.coalesce(F.col("g_trend"), interpolated).alias("interest"),
    )


def asof_join_interest(aligned: DataFrame) -> DataFrame:
    """As-of join each close to the latest reading dated strictly before it, to avoid look-ahead bias in backtests."""
    preceding_window = before(date_window())
    matched = aligned.select(
        "ticker",
        "date",
        "price",
        _last_reading_value("date", preceding_window).alias("trend_date"),
        _last_reading_value("g_trend", preceding_window).alias("g_trend"),
    )
    return matched.filter(F.col("price").isNotNull()).withColumn(
        "age_days", F.datediff("date", "trend_date")
    )


def summarize_weekly(aligned: DataFrame) -> DataFrame:
    """Return each reading with price statistics for the seven days ending on its date."""
    week_window = calendar_range_window(-6, 0)
    weekly_stats = aligned.select(
        "ticker",
        F.col("date").alias("week_date"),
        "g_trend",
        F.count("price").over(week_window).alias("closes"),
        F.first("price", ignorenulls=True).over(week_window).alias("first_price"),
        F.last("price", ignorenulls=True).over(week_window).alias("last_price"),
        F.min("price").over(week_window).alias("low_price"),
        F.max("price").over(week_window).alias("high_price"),
        F.avg("price").over(week_window).alias("mean_price"),
    )
    return weekly_stats.filter(F.col("g_trend").isNotNull())


def latest_snapshot(aligned: DataFrame) -> DataFrame:
    """Return each ticker's latest close and interest, 7-, 30- and 365-day returns, and 365-day low and high."""
    close_date = F.when(F.col("price").isNotNull(), F.col("date"))
    age_days = F.datediff("last_date", close_date)
    last_price = F.max_by("price", close_date)

    def compute_return(days: int) -> Column:
        base_price = F.max_by("price", F.when(age_days >= days, F.col("date")))
        return (safe_divide(last_price, base_price) - 1).alias(f"change_{days}d")

    trailing_year_price = F.when(age_days < 365, F.col("price"))
    priced = aligned.withColumn(
        "last_date", F.max(close_date).over(full_ticker_window())
    ).filter(F.isnotnull("last_date"))
    return priced.groupBy("ticker", "last_date").agg(
        last_price.alias("price"),
        *[compute_return(days) for days in (7, 30, 365)],
        F.min(trailing_year_price).alias("low_365d"),
        F.max(trailing_year_price).alias("high_365d"),
        F.max_by("g_trend", F.when(F.col("g_trend").isNotNull(), F.col("date"))).alias(
            "g_trend"
        ),
    )
