"""Analyses relating search interest to prices. ``aligned`` is always the output of ``align_closes_and_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numeric import correlation, safe_divide
from quotelake.operators.medians import exact_median
from quotelake.operators.sliced_windows import SlicedWindow, sum_after, sum_before
from quotelake.operators.windows import date_window, value_at_day_offset


def compute_yearly_correlation(gold: DataFrame) -> DataFrame:
    """Correlate the price moving average with smoothed search interest, per ticker and year."""
    complete_pairs = gold.filter(
        F.col("pricema").isNotNull() & F.col("trendma").isNotNull()
    )
    return complete_pairs.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count("*").alias("row_count"),
        F.avg("pricema").alias("mean_pricema"),
        F.avg("trendma").alias("mean_trendma"),
        correlation(F.col("pricema"), F.col("trendma")).alias("correlation"),
    )


def compute_lead_lag_correlation(
    aligned: DataFrame, max_lag_weeks: int = 4
) -> DataFrame:
    """Correlate weekly changes in interest with weekly returns ``lag_weeks`` later, per ticker."""
    positive_interest = aligned.withColumn(
        "g_trend", F.when(F.col("g_trend") > 0, F.col("g_trend"))
    )
    weekly_changes = positive_interest.select(
        "ticker",
        "date",
        F.log(safe_divide(F.col("g_trend"), value_at_day_offset("g_trend", -7))).alias(
            "interest_change"
        ),
        F.log(safe_divide(F.col("price"), value_at_day_offset("price", -7))).alias(
            "week_return"
        ),
    )
    lags = range(-max_lag_weeks, max_lag_weeks + 1)
    lagged = weekly_changes.withColumn(
        "returns",
        F.array(*[value_at_day_offset("week_return", 7 * lag) for lag in lags]),
    )
    pairs = (
        lagged.filter(F.col("interest_change").isNotNull())
        .select(
            "ticker",
            "interest_change",
            F.posexplode("returns").alias("place", "week_return"),
        )
        .filter(F.col("week_return").isNotNull())
    )
    return pairs.groupBy(
        "ticker", (F.col("place") - max_lag_weeks).alias("lag_weeks")
    ).agg(
        F.count("*").alias("pairs"),
        correlation(F.col("interest_change"), F.col("week_return")).alias(
            "correlation"
        ),
    )


def compute_spike_event_study(
    closes: DataFrame,
    readings: DataFrame,
    weeks: int = 8,
    first_offset: int = -14,
    last_offset: int = 28,
) -> DataFrame:
    """Summarize relative prices by day offset from a spike: a reading at least twice the prior ``weeks``' mean."""
    lookback = date_window().rowsBetween(-weeks, -1)
    reading = F.col("g_trend").cast("bigint")
    is_spike = (F.count("*").over(lookback) == weeks) & (
        reading * weeks >= 2 * F.sum("g_trend").over(lookback)
    )
    spikes = readings.withColumn("is_spike", is_spike).filter(
        F.col("is_spike") & (reading > 0)
    )
    spike_offsets = spikes.join(closes, ["ticker", "date"]).select(
        "ticker",
        "date",
        F.col("price").alias("spike_price"),
        F.explode(F.sequence(F.lit(first_offset), F.lit(last_offset))).alias(
            "offset_days"
        ),
    )
    ratios = (
        spike_offsets.withColumn("date", F.date_add("date", "offset_days"))
        .join(closes, ["ticker", "date"])
        .select(
            "offset_days",
            safe_divide(F.col("price"), F.col("spike_price")).alias("growth"),
        )
    )
    up_share = F.avg((F.col("growth") > 1).cast("int")).alias("up_share")
    return exact_median(
        ratios,
        ["offset_days"],
        "growth",
        "median_growth",
        F.count("*").alias("spikes"),
        up_share,
    )


def compute_quintile_returns(aligned: DataFrame) -> DataFrame:
    """Bucket tickers into weekly quintiles by interest growth and compute their median next-week price growth."""
    previous_reading = value_at_day_offset("g_trend", -7)
    weekly_growth = aligned.select(
        F.col("date").alias("week_date"),
        "ticker",
        F.when(
            previous_reading > 0, safe_divide(F.col("g_trend"), previous_reading)
        ).alias("interest_growth"),
        safe_divide(value_at_day_offset("price", 7), F.col("price")).alias("growth"),
    ).dropna()
    rank_window = SlicedWindow(keys=["week_date"], order=["interest_growth", "ticker"])
    ranked = rank_window.add(
        rank_window.cut(weekly_growth),
        lower=sum_before(F.lit(1)),
        higher=sum_after(F.lit(1)),
    )
    quintile = (
        F.floor(5 * F.col("lower") / (F.col("lower") + F.col("higher") + 1)).cast("int")
        + 1
    )
    bucketed = ranked.withColumn("quintile", quintile)
    return exact_median(
        bucketed,
        ["week_date", "quintile"],
        "growth",
        "median_growth",
        F.count("*").alias("tickers"),
    )
