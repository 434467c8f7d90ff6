"""Boundary tests for the silver and gold window frames: at each frame's limit and one row past it."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.plans import gold, silver
from tests.builders import (
    collect_column_by_date,
    day,
    frame,
    make_prices_df,
    collect_sorted_rows,
)

N = None


def _build_silver(spark, prices, drop_flag):
    return silver.drop_or_fill(
        make_prices_df(spark, A=prices).withColumn(
            "drop_flag", F.lit(drop_flag).cast("string")
        )
    )


def _build_gold(spark, prices=(), trends=()):
    trends_df = frame(
        spark,
        schemas.SILVER_TRENDS,
        [("A", day(n), value) for n, value in enumerate(trends)],
    )
    return gold.build_from_stored(make_prices_df(spark, A=prices), trends_df)


@pytest.mark.parametrize(
    ("prices", "drop_flag", "expected"),
    [
        ([N, 5, N, N, 7], "N", [N, 5, 5, 5, 7]),
        ([5, *[N] * 11], None, [*[5] * 11, N]),
        ([5, N, 0, -2], "Y", [5, 0, -2]),
        ([5, N], "y", [5, 5]),
    ],
)
def test_null_prices_are_dropped_or_forward_filled_up_to_ten_rows(
    spark, prices, drop_flag, expected
):
    assert (
        collect_column_by_date(_build_silver(spark, prices, drop_flag), "price")
        == expected
    )


def test_gold_forward_fills_prices_up_to_two_rows(spark):
    assert collect_column_by_date(
        _build_gold(spark, prices=[5, N, N, N, 8]), "price"
    ) == [5, 5, 5, N, 8]


def test_silver_and_gold_forward_fill_limits_are_cumulative(spark):
    filled_prices = collect_column_by_date(
        _build_silver(spark, [5, *[N] * 13], "N"), "price"
    )
    assert collect_column_by_date(
        _build_gold(spark, prices=filled_prices), "price"
    ) == [*[5] * 13, N]


def test_price_moving_average_allows_partial_windows_and_spans_fourteen_rows(spark):
    assert collect_column_by_date(_build_gold(spark, prices=[N, 2, 4]), "pricema") == [
        N,
        2,
        3,
    ]
    assert collect_column_by_date(
        _build_gold(spark, prices=[8, *[N] * 16]), "pricema"
    ) == [*[8] * 16, N]


@pytest.mark.parametrize(
    ("trends", "expected"),
    [
        ([*[N] * 6, 10, *[N] * 6, 24], [*[10] * 7, 12, 14, 16, 18, 20, 22, 24]),
        ([0, *[N] * 6, 420], [0, 210, 280, 315, 336, 350, 360, 420]),
        ([*[N] * 7, 10, *[N] * 7], [N, *[10] * 13, N]),
    ],
    ids=["linear between regular weeks", "short first frames", "ends of the readings"],
)
def test_trend_is_smoothed_and_raw_column_stays_sparse(spark, trends, expected):
    gold_df = _build_gold(spark, trends=trends)
    assert collect_column_by_date(gold_df, "trendma") == expected
    assert collect_column_by_date(gold_df, "g_trend") == trends


def test_window_frames_are_row_based_across_calendar_gaps(spark):
    prices_df = frame(
        spark, schemas.SILVER_PRICES, [("A", day(0), 4.0), ("A", day(400), None)]
    )
    assert collect_column_by_date(
        gold.build_from_stored(prices_df, frame(spark, schemas.SILVER_TRENDS, [])),
        "price",
    ) == [4, 4]


def test_gold_is_independent_of_row_order_and_other_tickers(spark):
    rng = random.Random(3)
    rows = [
        (ticker, day(n), rng.choice([None, 1.0, 2.5, 9.0]))
        for ticker in ("A", "a", "A ")
        for n in range(40)
    ]
    trends_df = frame(
        spark, schemas.SILVER_TRENDS, [("A", day(n), n) for n in range(6, 50, 7)]
    )
    single_ticker_df = gold.build_from_stored(
        frame(spark, schemas.SILVER_PRICES, rows[:40]), trends_df
    )
    rng.shuffle(rows)
    all_tickers_df = gold.build_from_stored(
        frame(spark, schemas.SILVER_PRICES, rows), trends_df
    )
    assert collect_sorted_rows(
        all_tickers_df.filter(F.col("ticker") == "A")
    ) == collect_sorted_rows(single_ticker_df)
