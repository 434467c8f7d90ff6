"""Individual pipeline steps, for inspecting each transformation on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import parsing
from quotelake.operators import series, windows
from quotelake.operators.uploads import (
    filter_latest_upload,
    aggregate_price_days,
    join_days_to_tickers,
    parse_price_lines,
)
from quotelake.plans import exports, gold, silver
from quotelake.plans.lake import Lake
from quotelake.sources.tables import read_aligned, read_prices, read_table, read_trends
from quotelake.sources.warehouse import apply_mapping


def _select_from_bronze_prices(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return read_table(spark, data_dir, "bronze_prices").select(
        "upload_id", "line_no", *columns
    )


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string with its parsed date."""
    return _select_from_bronze_prices(
        spark,
        data_dir,
        "date_text",
        parsing.parse_date(F.col("date_text")).alias("date"),
    )


def prices_without_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price string before and after stripping thousands separators."""
    stripped_price = parsing.strip_thousands(F.col("price_text"))
    return _select_from_bronze_prices(
        spark, data_dir, "price_text", stripped_price.alias("plain_text")
    )


def parsed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price string with its parsed 32-bit float, keeping the missing-price sentinel."""
    parsed_price = parsing.parse_number(F.col("price_text"), "float")
    return _select_from_bronze_prices(
        spark, data_dir, "price_text", parsed_price.alias("price")
    )


def masked_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parsed price before and after replacing the missing-price sentinel with null."""
    quoted_df = (
        parsed_prices(spark, data_dir)
        .drop("price_text")
        .withColumnRenamed("price", "quoted")
    )
    return quoted_df.withColumn("price", parsing.mask_sentinel(F.col("quoted")))


def dates_and_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates and prices from each price file's latest upload. A run never reads the other five fields."""
    lines = filter_latest_upload(read_table(spark, data_dir, "bronze_prices"))
    return parse_price_lines(lines).select("file_name", "date", "price")


def _read_unfilled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    price_days = aggregate_price_days(
        filter_latest_upload(read_table(spark, data_dir, "bronze_prices"))
    )
    ticker_prices = join_days_to_tickers(
        read_table(spark, data_dir, "ticker_manifest"), "hist_file", price_days
    )
    return silver.exclude_tickers_with_duplicate_dates(ticker_prices).select(
        "ticker", "date", "price"
    )


def prices_if_all_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver prices with missing values dropped for every ticker, regardless of its drop flag."""
    return windows.drop_missing(_read_unfilled_prices(spark, data_dir), "price")


def prices_if_all_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver prices with missing values forward-filled for every ticker, regardless of its drop flag."""
    return _read_unfilled_prices(spark, data_dir).withColumn(
        "price", windows.fill_forward("price", silver.MAX_FILL_ROWS)
    )


def all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker and date of every dated row in both stored series, including duplicates."""
    return series.union_series(
        read_prices(spark, data_dir), read_trends(spark, data_dir)
    ).select("ticker", "date")


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's gold date spine: the distinct dates in either series, not a full calendar."""
    return all_dates(spark, data_dir).distinct()


def prices_on_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join stored prices onto the date spine. Dates with only search interest get a null price."""
    prices = series.deduplicate_by_date(read_prices(spark, data_dir), ["price"])
    return date_spine(spark, data_dir).join(prices, ["ticker", "date"], "left")


def sorted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aligned rows sorted by ticker and date."""
    return exports.sort_by_ticker_and_date(read_aligned(spark, data_dir))


def price_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aligned row's stored price, its fallback from earlier rows, and the coalesced price."""
    fallback_price = F.last("price", ignorenulls=True).over(
        windows.date_window().rowsBetween(-gold.CARRY_ROWS, -1)
    )
    candidates = read_aligned(spark, data_dir).select(
        "ticker",
        "date",
        F.col("price").alias("stored_price"),
        fallback_price.alias("fallback"),
    )
    return candidates.withColumn("price", F.coalesce("stored_price", "fallback"))


def carried_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aligned prices forward-filled by up to two rows."""
    return gold.fill_gaps(read_aligned(spark, data_dir)).select(
        "ticker", "date", "price"
    )


def spread_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search interest with each value backward-filled over the week it covers."""
    return gold.fill_gaps(read_aligned(spark, data_dir)).select(
        "ticker", "date", "g_trend", "week_trend"
    )


def price_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled price with its 14-row moving average."""
    return gold.enrich(read_aligned(spark, data_dir)).select(
        "ticker", "date", "price", "pricema"
    )


def smoothed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly search interest with its smoothed daily series."""
    return gold.enrich(read_aligned(spark, data_dir)).select(
        "ticker", "date", "g_trend", "trendma"
    )


def gold_under_published_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the warehouse column mapping to gold without publishing it."""
    return apply_mapping(gold.enrich(read_aligned(spark, data_dir)))


def prices_as_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored prices to a new silver layer and read them back."""
    layer = Lake.scratch(spark).silver_prices
    layer.create(series.deduplicate_by_date(read_prices(spark, data_dir), ["price"]))
    return layer.read()
