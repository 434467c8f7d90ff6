"""Market-wide metrics. Each date has one row per ticker, so a date's rows are never all shuffled to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import can_correlate, correlation, safe_divide
from quotelake.operators.medians import exact_median
from quotelake.operators.series import filter_valid_prices
from quotelake.operators.windows import cumulative_window


def top_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers, breaking ties by ascending ticker.

    Spark applies the rank limit in each task before the shuffle, so few rows are shuffled.
    """
    daily_return = F.col("daily_return")
    movers = returns.filter(daily_return != 0).withColumn(
        "side", F.when(daily_return > 0, "gainer").otherwise("loser")
    )
    rank = F.row_number().over(
        Window.partitionBy("date", "side").orderBy(F.abs(daily_return).desc(), "ticker")
    )
    ranked = movers.select(
        "date", "side", rank.alias("place"), "ticker", "price", "daily_return"
    )
    return ranked.filter(F.col("place") <= top_n)


def market_index(returns: DataFrame) -> DataFrame:
    """Compound the daily median return into a base-100 index, with counts of advancers and decliners."""
    daily_stats = exact_median(
        returns,
        ["date"],
        "daily_return",
        "median_return",
        F.count("*").alias("tickers"),
        F.count_if(F.col("daily_return") > 0).alias("advancers"),
        F.count_if(F.col("daily_return") < 0).alias("decliners"),
    )
    # Only one row per calendar day remains, so an unpartitioned window is safe.
    cumulative_growth = F.product(1 + F.col("median_return")).over(
        cumulative_window(Window.orderBy("date"))
    )
    return daily_stats.withColumn("index_level", 100 * cumulative_growth)


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add ``market_return``, the date's median log return. One row per calendar day is broadcast."""
    return returns.join(
        F.broadcast(exact_median(returns, ["date"], "log_return", "market_return")),
        "date",
    )


def market_beta(returns: DataFrame) -> DataFrame:
    """Regress each ticker's log returns on the market's by least squares, returning beta, alpha and correlation."""
    asset = F.col("log_return")
    market = F.col("market_return")
    beta = F.when(
        can_correlate(asset, market),
        F.try_divide(F.covar_pop(asset, market), F.var_pop(market)),
    )
    return (
        with_market_return(returns)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("return_count"),
            beta.alias("beta"),
            (F.avg(asset) - beta * F.avg(market)).alias("alpha"),
            correlation(asset, market).alias("correlation"),
        )
    )


def return_cube(returns: DataFrame) -> DataFrame:
    """Aggregate log returns over a cube of year, month and weekday (Monday is 1), with 0 meaning "all".

    Cells are first pre-aggregated per ticker within the existing partitions. The distinct ticker
    count then becomes a plain count, and each task shuffles only one row per cell.
    """
    dimensions = {
        "year": F.year("date"),
        "month": F.month("date"),
        "weekday": F.weekday("date") + 1,
    }
    base_aggregates = returns.groupBy(
        "ticker", *[expr.alias(name) for name, expr in dimensions.items()]
    ).agg(
        F.count("*").alias("returns"),
        F.count_if(F.col("log_return") > 0).alias("rises"),
        F.sum(F.abs("log_return")).alias("movement"),
    )
    dimension_levels = [(F.col(name), F.lit(0).alias(name)) for name in dimensions]
    grouping_sets = F.inline(
        F.array(*[F.struct(*grouping) for grouping in product(*dimension_levels)])
    )
    measures = ["returns", "rises", "movement"]
    per_ticker = (
        base_aggregates.select("ticker", *measures, grouping_sets)
        .groupBy("ticker", *dimensions)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    return per_ticker.groupBy(*dimensions).agg(
        F.sum("returns").alias("return_count"),
        F.count("*").alias("tickers"),
        (F.sum("rises") / F.sum("returns")).alias("up_share"),
        (F.sum("movement") / F.sum("returns")).alias("mean_abs_return"),
    )


def listing_survival(month_ends: DataFrame) -> DataFrame:
    """Return active ticker counts and median growth since listing, by monthly cohort and age in months."""
    ticker_window = Window.partitionBy("ticker").orderBy("month_start")
    cohort = F.first("month_start").over(ticker_window)
    cohorts = month_ends.select(
        cohort.alias("cohort"),
        F.months_between("month_start", cohort).cast("int").alias("age_months"),
        safe_divide(
            F.col("last_price"), F.first("first_price").over(ticker_window)
        ).alias("growth"),
    )
    stats = exact_median(
        cohorts,
        ["cohort", "age_months"],
        "growth",
        "median_growth",
        F.count("*").alias("active"),
    )
    cohort_size = F.first("active").over(
        Window.partitionBy("cohort").orderBy("age_months")
    )
    return stats.select(
        "cohort",
        "age_months",
        cohort_size.alias("cohort_size"),
        "active",
        "median_growth",
    )


def estimate_return_quantiles(
    returns: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate monthly percentiles of all daily returns using mergeable sketches, with at most 0.05% rank error."""
    monthly_stats = returns.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.count("*").alias("return_count"),
        F.percentile_approx(
            "daily_return", [pct / 100 for pct in percentiles], 2000
        ).alias("daily_return"),
    )
    pairs = F.inline(F.arrays_zip("pct", "daily_return"))
    exploded = monthly_stats.withColumn("pct", F.lit(list(percentiles))).select(
        "month_start", "return_count", pairs
    )
    return exploded.select("month_start", "pct", "return_count", "daily_return")


def estimate_active_tickers(
    prices: DataFrame, windows: Sequence[int] = (7, 30, 90), precision: int = 14
) -> DataFrame:
    """Estimate the distinct tickers quoted in each trailing window, per day, typically to within 1%.

    Each task shuffles one HyperLogLog sketch per day, regardless of the number of tickers. Daily sketches are
    then merged in date blocks, each of which also receives the preceding days needed by the longest window.
    """
    sketches = (
        filter_valid_prices(prices)
        .groupBy("date")
        .agg(F.hll_sketch_agg(F.xxhash64("ticker"), precision).alias("sketch"))
    )
    epoch_day = F.unix_date("date")
    block_days = max(windows)
    block_id = F.floor(epoch_day / block_days)
    replicated = sketches.withColumn(
        "block", F.explode(F.array(block_id, block_id + 1))
    )
    # Sketches are small but expensive to merge, so stop AQE from coalescing their partitions by size.
    blocks = replicated.repartition(
        prices.sparkSession.sparkContext.defaultParallelism, "block"
    )

    def estimate_distinct(days: int) -> Column:
        trailing_window = (
            Window.partitionBy("block").orderBy(epoch_day).rangeBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(trailing_window)
        ).alias(str(days))

    estimates = blocks.select("date", "block", *map(estimate_distinct, windows)).filter(
        F.col("block") == block_id
    )
    unpivoted = estimates.unpivot(
        "date", [str(days) for days in windows], "window_days", "tickers"
    )
    return unpivoted.withColumn("window_days", F.col("window_days").cast("int"))
