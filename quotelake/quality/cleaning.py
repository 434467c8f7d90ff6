"""Data cleaning audits: fill provenance, row count reconciliation and the impact of cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import prepare_for_join
from quotelake.operators.series import deduplicate_by_date, union_series
from quotelake.operators.uploads import (
    filter_latest_upload,
    should_drop_missing,
    aggregate_price_days,
    join_days_to_tickers,
    aggregate_trend_days,
)
from quotelake.operators.windows import (
    date_window,
    fill_forward,
    moving_average,
    cumulative_window,
    full_ticker_window,
)
from quotelake.plans import gold, silver
from quotelake.plans.run import RunInputs
from quotelake.sources.sizing import repartition_by_input_size


def fill_provenance(manifest: DataFrame, current_lines: DataFrame) -> DataFrame:
    """For each missing price of a forward-filled ticker, return the last quote's date, age and (if in range) price."""
    ticker_prices = join_days_to_tickers(
        manifest.filter(~should_drop_missing()),
        "hist_file",
        aggregate_price_days(current_lines),
    )
    numbered_df = silver.exclude_tickers_with_duplicate_dates(ticker_prices).withColumn(
        "row_no", F.row_number().over(date_window())
    )
    has_price = F.col("price").isNotNull()

    def get_last_quote_value(column: str) -> Column:
        return F.last(F.when(has_price, F.col(column)), ignorenulls=True).over(
            cumulative_window(date_window())
        )

    provenance_df = numbered_df.withColumns(
        {
            "source_date": get_last_quote_value("date"),
            "rows_back": F.col("row_no") - get_last_quote_value("row_no"),
            "source_price": get_last_quote_value("price"),
        }
    )
    return provenance_df.filter(~has_price).select(
        "ticker",
        "date",
        "source_date",
        "rows_back",
        F.datediff("date", "source_date").alias("days_back"),
        F.when(F.col("rows_back") <= silver.MAX_FILL_ROWS, F.col("source_price")).alias(
            "price"
        ),
    )


def reconcile_row_counts(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each ticker's uploaded price lines by outcome. The seven outcomes sum to ``bronze_rows``.

    Lines are counted per file before the drop flag is applied, so a shared file is read only once.
    """
    is_undated = F.col("date").isNull()
    # The null-date row sorts first and its price is nulled, so it is never a fill source or between two dated rows.
    price_days = aggregate_price_days(filter_latest_upload(lines)).withColumn(
        "price", F.when(~is_undated, F.col("price"))
    )
    latest_upload_counts = (
        price_days.withColumn(
            "in_reach",
            fill_forward("price", silver.MAX_FILL_ROWS, ["file_name"]).isNotNull(),
        )
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("current"),
            F.sum(F.when(is_undated, F.col("lines"))).alias("undated"),
            F.count("date").alias("dates"),
            F.count("price").alias("quoted"),
            F.count_if("in_reach").alias("priced"),
        )
    )
    file_counts = (
        lines.groupBy("file_name")
        .agg(F.count("*").alias("bronze_rows"))
        .join(latest_upload_counts, "file_name")
    )
    ticker_counts = manifest.join(
        prepare_for_join(file_counts), F.col("hist_file") == F.col("file_name"), "left"
    ).fillna(0)
    dated_line_count = F.col("current") - F.col("undated")
    has_duplicate_dates = dated_line_count > F.col("dates")
    should_drop = should_drop_missing()
    outcome_counts = {
        "blocked": F.when(has_duplicate_dates, dated_line_count),
        "valid": F.when(~has_duplicate_dates, F.col("quoted")),
        "dropped": F.when(
            ~has_duplicate_dates & should_drop, F.col("dates") - F.col("quoted")
        ),
        "filled": F.when(
            ~has_duplicate_dates & ~should_drop, F.col("priced") - F.col("quoted")
        ),
        "unfilled": F.when(
            ~has_duplicate_dates & ~should_drop, F.col("dates") - F.col("priced")
        ),
    }
    return ticker_counts.select(
        "ticker",
        "bronze_rows",
        (F.col("bronze_rows") - F.col("current")).alias("superseded"),
        "undated",
        *[count.otherwise(0).alias(name) for name, count in outcome_counts.items()],
    )


def _align_valid_tickers(inputs: RunInputs) -> DataFrame:
    """Align prices and trends for tickers that pass validation, recording which files contain each date."""
    manifest = inputs.manifest
    prices = join_days_to_tickers(
        manifest, "hist_file", aggregate_price_days(inputs.price_lines)
    )
    trends = join_days_to_tickers(
        manifest, "trend_file", aggregate_trend_days(inputs.trend_lines)
    )
    combined_df = union_series(
        prices.withColumnRenamed("lines", "price_lines"),
        trends.withColumnRenamed("lines", "trend_lines"),
    )
    aligned_df = deduplicate_by_date(
        repartition_by_input_size(combined_df, "ticker"),
        ["price", "g_trend", "price_lines", "trend_lines"],
    )
    max_line_counts = [
        F.max(column).over(full_ticker_window())
        for column in ("price_lines", "trend_lines")
    ]
    return aligned_df.withColumn(
        "healthy", (max_line_counts[0] == 1) & (max_line_counts[1] == 1)
    ).filter("healthy")


def compare_drop_vs_fill(inputs: RunInputs) -> DataFrame:
    """Compare drop and fill per valid ticker: gold row counts, null prices and the max moving average difference.

    Both variants are computed with a single shuffle by ticker.
    """
    has_price_line = F.col("price_lines").isNotNull()
    has_trend_line = F.col("trend_lines").isNotNull()
    aligned_df = _align_valid_tickers(inputs).withColumn(
        "has_price_line", has_price_line
    )
    filled_price = F.when(
        has_price_line,
        fill_forward("price", silver.MAX_FILL_ROWS, ["ticker", "has_price_line"]),
    )
    variants = F.array(
        F.struct(F.lit(False).alias("drops"), F.col("filled").alias("price")),
        F.struct(F.lit(True).alias("drops"), F.col("price")),
    )
    variants_df = (
        aligned_df.withColumn("filled", filled_price)
        .select("ticker", "date", "g_trend", "trend_lines", F.inline(variants))
        .filter(~F.col("drops") | F.col("price").isNotNull() | has_trend_line)
    )
    is_drop_variant = F.col("drops")
    daily_stats = (
        gold.enrich(variants_df, ["ticker", "drops"])
        .groupBy("ticker", "date")
        .agg(
            F.count_if(is_drop_variant).alias("drop_rows"),
            F.count_if(~is_drop_variant & F.isnull("price")).alias("fill_null_prices"),
            F.count_if(is_drop_variant & F.isnull("price")).alias("drop_null_prices"),
            F.when(F.count("pricema") == 2, F.max("pricema") - F.min("pricema")).alias(
                "gap"
            ),
        )
    )
    return daily_stats.groupBy("ticker").agg(
        F.count("*").alias("fill_rows"),
        *[
            F.sum(name).alias(name)
            for name in ("drop_rows", "fill_null_prices", "drop_null_prices")
        ],
        F.max("gap").alias("max_pricema_gap"),
    )


def lookahead_bias(aligned_df: DataFrame) -> DataFrame:
    """Measure look-ahead bias per ticker: how many gold ``trendma`` rows use future values, and the size of the effect.

    The baseline is the point-in-time value: the latest trend value on or before each row's date.
    """
    smoothed_df = gold.fill_gaps(aligned_df).withColumns(
        {
            "trendma": moving_average("week_trend", gold.WEEK_ROWS),
            "known": F.last("g_trend", ignorenulls=True).over(
                cumulative_window(date_window())
            ),
        }
    )
    abs_diff = F.abs(F.col("trendma") - F.col("known"))
    return (
        smoothed_df.filter(F.col("trendma").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count("*").alias("smoothed_rows"),
            F.count_if(
                F.col("g_trend").isNull() & F.col("week_trend").isNotNull()
            ).alias("looking_ahead"),
            F.avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
        )
    )
