"""Report queries over the series stored in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import calendar, interest, market, risk, signals
from quotelake.operators import series
from quotelake.plans import gold
from quotelake.sources.tables import (
    read_closes,
    read_closes_and_readings,
    read_prices,
    read_readings,
    read_returns,
    read_trends,
)


def calendar_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar-day prices, forward-filled for up to 10 days, with their 14-day moving average."""
    return calendar.forward_fill_daily_prices(read_closes(spark, data_dir))


def trend_linear_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search interest on each price date, linearly interpolated by calendar day."""
    return calendar.interpolate_interest(read_closes_and_readings(spark, data_dir))


def trend_asof_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each price to the latest search interest reading before its date."""
    return calendar.asof_join_interest(read_closes_and_readings(spark, data_dir))


def weekly_price_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search interest reading with price statistics for its week."""
    return calendar.summarize_weekly(read_closes_and_readings(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest dashboard metrics, one row per ticker."""
    return calendar.latest_snapshot(read_closes_and_readings(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily log returns with their annualised 30-day volatility."""
    return risk.rolling_volatility(read_returns(spark, data_dir))


def monthly_return_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each ticker's monthly returns into one row per year and one column per month."""
    return risk.pivot_monthly_returns(series.month_ends(read_prices(spark, data_dir)))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's maximum drawdown and recovery date."""
    return risk.max_drawdown(read_closes(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical one-day value at risk and expected shortfall at 1% and 5%."""
    return risk.value_at_risk(read_returns(spark, data_dir))


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a price crosses its 14-row moving average."""
    return signals.find_crossovers(read_closes(spark, data_dir))


def ma_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding only while above the moving average against buy-and-hold."""
    return signals.backtest_moving_average(read_closes(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages with spans 12 and 26, their ratio and its signal line."""
    return signals.exponential_averages(read_closes(spark, data_dir))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI)."""
    return signals.relative_strength(read_closes(spark, data_dir))


def trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate trades that enter above the moving average and exit on a 10% trailing stop."""
    return signals.trailing_stop_trades(read_closes(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return market.top_movers(read_returns(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily index of median returns, with market breadth."""
    return market.market_index(read_returns(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta, alpha and correlation against the market."""
    return market.market_beta(read_returns(spark, data_dir))


def return_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily returns by year, month and weekday, with all subtotals."""
    return market.return_cube(read_returns(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the survival and median growth of each monthly cohort of newly listed tickers."""
    return market.listing_survival(series.month_ends(read_prices(spark, data_dir)))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of all daily returns."""
    return market.estimate_return_quantiles(read_returns(spark, data_dir))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers quoted in the trailing 7, 30 and 90 days."""
    return market.estimate_active_tickers(read_prices(spark, data_dir))


def price_interest_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the gold table's price and interest moving averages, per ticker and year."""
    return interest.compute_yearly_correlation(
        gold.build_from_stored(
            read_prices(spark, data_dir), read_trends(spark, data_dir)
        )
    )


def interest_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate changes in search interest with returns at leads and lags of up to four weeks."""
    return interest.compute_lead_lag_correlation(
        read_closes_and_readings(spark, data_dir)
    )


def interest_spike_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an event study of prices around spikes in search interest."""
    return interest.compute_spike_event_study(
        read_closes(spark, data_dir), read_readings(spark, data_dir)
    )


def interest_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-week returns by quintile of the current week's search interest growth."""
    return interest.compute_quintile_returns(read_closes_and_readings(spark, data_dir))
