"""Window specs, fills and moving averages over a ticker's rows.

All expect one row per ticker and date, so a window partition is bounded by the number of calendar
days regardless of table size. Row-based frames extend across gaps in the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

TICKER_KEYS = ("ticker",)


def date_window(keys: Sequence[str] = TICKER_KEYS) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("date")


def date_desc_window(keys: Sequence[str] = TICKER_KEYS) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by descending date.

    Spark evaluates unbounded preceding frames in linear time, but unbounded following frames in quadratic time.
    """
    return Window.partitionBy(*keys).orderBy(F.desc("date"))


def full_ticker_window() -> WindowSpec:
    """Return a window over all of a ticker's rows, ordered like ``date_window`` so that both share one sort."""
    return date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame of the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, 0)


def before(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def calendar_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-ticker range window from ``start`` to ``end`` days relative to the current row's date."""
    return (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("date"))
        .rangeBetween(start, end)
    )


def value_at_day_offset(column: str, days: int) -> Column:
    """Return the ticker's ``column`` exactly ``days`` days later (earlier if negative), or null if missing."""
    return F.max(column).over(calendar_range_window(days, days))


def fill_forward(column: str, limit: int, keys: Sequence[str] = TICKER_KEYS) -> Column:
    """Forward-fill nulls in ``column`` from up to ``limit`` preceding rows. Filled values don't propagate further."""
    return F.last(column, ignorenulls=True).over(
        date_window(keys).rowsBetween(-limit, 0)
    )


def fill_backward(column: str, limit: int, keys: Sequence[str] = TICKER_KEYS) -> Column:
    """Backward-fill nulls in ``column`` from up to ``limit`` following rows."""
    return F.first(column, ignorenulls=True).over(
        date_window(keys).rowsBetween(0, limit)
    )


def moving_average(
    column: str, window_size: int, keys: Sequence[str] = TICKER_KEYS
) -> Column:
    """Return the trailing mean over ``window_size`` rows, ignoring nulls and allowing partial windows."""
    return F.avg(column).over(date_window(keys).rowsBetween(1 - window_size, 0))


def full_moving_average(column: str, window_size: int) -> Column:
    """Return the trailing mean over ``window_size`` rows, or null until the window is full."""
    return F.when(
        F.row_number().over(date_window()) >= window_size,
        moving_average(column, window_size),
    )


def drop_missing(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    """Drop rows with a null ``column``, optionally only those matching the ``where`` condition."""
    is_missing = F.col(column).isNull()
    return df.filter(~(is_missing if where is None else is_missing & where))
