"""Technical indicators and simple trading rules. Each signal uses only closes up to its date (no look-ahead)."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.numeric import safe_divide
from quotelake.operators.histories import Histories, map_histories
from quotelake.operators.windows import date_window, full_moving_average

_TRADE_SCHEMA = schemas.schema(
    ticker=schemas.STRING,
    entry_date=schemas.DATE,
    entry_price=schemas.FLOAT,
    exit_date=schemas.DATE,
    exit_price=schemas.FLOAT,
)


def find_crossovers(closes: DataFrame, period: int = 14) -> DataFrame:
    """Return the closes where the price crosses its moving average, ignoring closes equal to the average."""
    price, moving_avg = F.col("price"), F.col("ma")
    with_direction = (
        closes.withColumn("ma", full_moving_average("price", period))
        .filter(price != moving_avg)
        .withColumn("direction", F.when(price > moving_avg, "up").otherwise("down"))
    )
    flagged = with_direction.withColumn(
        "turned", F.col("direction") != F.lag("direction").over(date_window())
    )
    return flagged.filter("turned").select("ticker", "date", "direction", "price", "ma")


def backtest_moving_average(
    closes: DataFrame, periods: Sequence[int] = (7, 14, 28, 56)
) -> DataFrame:
    """Backtest holding only while above each period's moving average against buy-and-hold, ignoring fees."""
    # Spark recomputes a sliding frame's sum for every row, so build the long averages from short block sums.
    block_size = math.gcd(*periods)
    block_sum = F.sum("price").over(date_window().rowsBetween(1 - block_size, 0))
    summed = closes.withColumn(
        "block_sum", F.when(F.row_number().over(date_window()) >= block_size, block_sum)
    )

    def compute_moving_average(period: int) -> Column:
        return (
            sum(
                F.lag("block_sum", offset).over(date_window())
                for offset in range(0, period, block_size)
            )
            / period
        )

    signals = {
        f"above_{period}": F.col("price") > compute_moving_average(period)
        for period in periods
    }
    signals_df = summed.withColumns(
        {
            "step": safe_divide(F.lead("price").over(date_window()), F.col("price")),
            **signals,
        }
    )
    signals_df = signals_df.withColumns(
        {f"was_{name}": F.lag(name).over(date_window()) for name in signals}
    )

    def summarize_strategy(period: int) -> Column:
        in_position = F.col(f"above_{period}") & F.col("step").isNotNull()
        return F.struct(
            F.lit(period).alias("ma_rows"),
            F.count_if(in_position).alias("held_steps"),
            F.count_if(
                in_position & ~F.col(f"was_above_{period}").eqNullSafe(True)
            ).alias("entries"),
            F.product(F.when(in_position, F.col("step")).otherwise(1.0)).alias(
                "growth"
            ),
        )

    results = signals_df.groupBy("ticker").agg(
        F.array(*map(summarize_strategy, periods)).alias("outcomes"),
        safe_divide(F.max_by("price", "date"), F.min_by("price", "date")).alias(
            "hold_growth"
        ),
    )
    return results.select("ticker", F.inline("outcomes"), "hold_growth")


def _exponential_average(
    histories: Histories, values: np.ndarray, span: int
) -> np.ndarray:
    ema = values.copy()
    for _, row_idx in histories.steps(1):
        ema[row_idx] = ema[row_idx - 1] + (values[row_idx] - ema[row_idx - 1]) * 2 / (
            span + 1
        )
    return ema


def exponential_averages(
    closes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute fast and slow exponential moving averages over the full history, their ratio and its signal line."""

    def compute_emas(histories: Histories) -> pa.RecordBatch:
        prices = histories.values("price")
        fast_ema, slow_ema = (
            _exponential_average(histories, prices, span) for span in (fast, slow)
        )
        return histories.daily_rows(
            **{f"ema_{fast}": fast_ema, f"ema_{slow}": slow_ema},
            ratio=fast_ema / slow_ema,
            signal=_exponential_average(histories, fast_ema / slow_ema, signal),
        )

    output_schema = f"ticker string, date date, ema_{fast} double, ema_{slow} double, ratio double, signal double"
    return map_histories(closes, ["price"], compute_emas, output_schema)


def _wilder_average(
    histories: Histories, values: np.ndarray, period: int
) -> np.ndarray:
    smoothed = np.full_like(values, np.nan)
    seed_idx = histories.starts[histories.lengths > period] + period
    smoothed[seed_idx] = (
        sum(values[seed_idx - offset] for offset in reversed(range(period))) / period
    )
    for _, row_idx in histories.steps(period + 1):
        smoothed[row_idx] = (
            (period - 1) * smoothed[row_idx - 1] + values[row_idx]
        ) / period
    return smoothed


def relative_strength(closes: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI once ``period`` price changes are available. RSI is 50 if there are no gains or losses."""

    def smooth_deltas(histories: Histories) -> pa.RecordBatch:
        deltas = np.diff(histories.values("price"), prepend=np.nan)
        gain, loss = (
            _wilder_average(histories, np.maximum(signed, 0), period)
            for signed in (deltas, -deltas)
        )
        return histories.daily_rows(avg_gain=gain, avg_loss=loss).filter(
            ~np.isnan(gain)
        )

    averages = map_histories(
        closes,
        ["price"],
        smooth_deltas,
        "ticker string, date date, avg_gain double, avg_loss double",
    )
    gain_ratio = safe_divide(F.col("avg_gain"), F.col("avg_gain") + F.col("avg_loss"))
    return averages.withColumn("rsi", F.coalesce(100 * gain_ratio, F.lit(50.0)))


def trailing_stop_trades(
    closes: DataFrame, period: int = 14, stop_percent: int = 10
) -> DataFrame:
    """Simulate buying on a close above the moving average and selling ``stop_percent`` below the peak since entry.

    Open positions have a null exit date and price.
    """

    def simulate_trades(histories: Histories) -> pa.RecordBatch:
        prices = histories.values("price")
        moving_avgs = histories.values("ma")
        buy_mask, sell_mask = np.zeros((2, len(prices)), dtype=bool)
        # Peak price since entry, or NaN for tickers with no open position.
        peaks = np.full(len(histories.lengths), np.nan)
        for ticker_idx, row_idx in histories.steps():
            price = prices[row_idx]
            peak = np.maximum(peaks[ticker_idx], price)
            buy_mask[row_idx] = should_buy = np.isnan(peak) & (
                price > moving_avgs[row_idx]
            )
            sell_mask[row_idx] = should_sell = (
                100 * price <= (100 - stop_percent) * peak
            )
            peaks[ticker_idx] = np.where(
                should_buy, price, np.where(should_sell, np.nan, peak)
            )
        orders = histories.daily_rows(price=histories.batch["price"].flatten()).filter(
            buy_mask | sell_mask
        )
        # Buys and sells alternate within a ticker, so each sell immediately follows its matching buy.
        is_sell = sell_mask[buy_mask | sell_mask]
        entry_idx = np.flatnonzero(~is_sell)
        exits = orders.take(
            pa.array(entry_idx + 1, mask=~np.append(is_sell, False)[entry_idx + 1])
        )
        return pa.record_batch(
            [*orders.take(entry_idx).columns, exits["date"], exits["price"]],
            _TRADE_SCHEMA.names,
        )

    with_moving_avg = closes.withColumn("ma", full_moving_average("price", period))
    trades = map_histories(
        with_moving_avg, ["price", "ma"], simulate_trades, _TRADE_SCHEMA
    )
    return trades.withColumn(
        "growth", safe_divide(F.col("exit_price"), F.col("entry_price"))
    )
