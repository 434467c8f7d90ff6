"""Tests for report edge cases, using small tables and hand-computed expected results."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest

from quotelake.cli import get_reports
from tests import awkward_data
from tests.builders import (
    NEW_YEAR,
    day,
    make_price_upload,
    collect_sorted_rows,
    make_trend_upload,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on the given tables and collects the selected columns."""

    def run_report(name: str, *columns: str, **tables: list[tuple]) -> list[tuple]:
        return collect_sorted_rows(
            get_reports()[name](spark, awkward_data.write(tmp_path, tables)), *columns
        )

    return run_report


def stored(**series: list[float | None] | dict[int, float | None]) -> list[tuple]:
    """Build ``(ticker, date, value)`` rows from dicts keyed by day offset or lists starting at day 0."""
    series_by_ticker = {
        ticker: values if isinstance(values, dict) else dict(enumerate(values))
        for ticker, values in series.items()
    }
    return [
        (ticker, day(n), value)
        for ticker, values in series_by_ticker.items()
        for n, value in values.items()
    ]


def approx_rows(*rows: tuple) -> list[tuple]:
    """Wrap the floats in each row in ``pytest.approx`` to tolerate rounding error."""
    return [
        tuple(pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


def bars(*daily_bars: tuple) -> list[tuple]:
    """Build one price upload from ``(day offset, close, open, high, low, volume, change)`` tuples."""
    lines = make_price_upload(1, "p", [bar[:2] for bar in daily_bars])
    return [(*line, *bar[2:]) for line, bar in zip(lines, daily_bars, strict=True)]


def test_max_drawdown_uses_earliest_trough_and_latest_preceding_peak(report):
    prices = stored(
        TIED=[8.0, 8.0, 4.0, 8.0, 16.0, 8.0],
        SUNK=[4.0, 1.0, 3.0],
        RISING=[1.0, 1.0, 2.0],
    )
    assert report("max_drawdown", stored_prices=prices) == [
        ("RISING", 0.0, None, None, None),
        ("SUNK", 0.75, day(0), day(1), None),
        ("TIED", 0.5, day(1), day(2), day(3)),
    ]


def test_top_movers_breaks_ties_by_ticker_and_excludes_zero_returns(report):
    tied_series = {ticker: [1.0, 2.0] for ticker in "abcdefghZé"}
    prices = stored(
        **tied_series,
        TOP=[1.0, 4.0],
        FLAT=[1.0, 1.0],
        DOWN=[2.0, 1.0],
        GAP={-1: 1.0, 1: 9.0},
    )
    gainers = [
        ("gainer", rank, ticker, 1.0) for rank, ticker in enumerate("Zabcdefgh", 2)
    ]
    assert report(
        "top_movers", "side", "place", "ticker", "daily_return", stored_prices=prices
    ) == [
        ("gainer", 1, "TOP", 3.0),
        *gainers,
        ("loser", 1, "DOWN", -0.5),
    ]


def test_value_at_risk_rounds_tail_size_up(report):
    prices = stored(TWENTY=[8.0, 2.0, *[1.0] * 19], ONE_MORE=[8.0, 2.0, *[1.0] * 20])
    assert report("value_at_risk", stored_prices=prices) == [
        ("ONE_MORE", 1, 21, -0.75, -0.75),
        ("ONE_MORE", 5, 21, -0.5, -0.625),
        ("TWENTY", 1, 20, -0.75, -0.75),
        ("TWENTY", 5, 20, -0.75, -0.75),
    ]


def test_trend_stitching_stops_at_non_overlapping_upload(report):
    uploads = {
        1: [(0, "10"), (35, "10")],
        2: [(0, "10"), (7, "10")],
        3: [(14, "10"), (21, "20")],
        4: [(21, "0"), (28, "<1")],
        5: [(21, "40"), (28, "80"), (28, "1")],
        6: [(28, "40"), (35, "100")],
    }
    lines = [
        line
        for upload_id, readings in uploads.items()
        for line in make_trend_upload(upload_id, "t", readings)
    ]
    assert report(
        "stitch_trend_uploads", "date", "upload_id", "interest", bronze_trends=lines
    ) == [
        (day(14), 3, 10.0),
        (day(21), 5, 20.0),
        (day(28), 6, 40.0),
        (day(35), 6, 100.0),
    ]


def test_upload_diff_treats_empty_upload_as_full_delete_and_new_baseline(report):
    uploads = {
        1: [(0, "1,200.50"), (1, "-1"), (2, "3")],
        2: [(0, "1200.5"), (1, "junk"), (2, "-1"), (2, "3"), (3, "4")],
        4: [("no date", "1")],
        7: [(0, "1200.5")],
    }
    lines = [
        line
        for upload_id, prices in uploads.items()
        for line in make_price_upload(upload_id, "p", prices)
    ]
    assert report("upload_diff", bronze_prices=lines) == [
        ("p", 1, None, 3, 0, 0, 0),
        ("p", 2, 1, 1, 0, 1, 2),
        ("p", 4, 2, 0, 4, 0, 0),
        ("p", 7, 4, 1, 0, 0, 0),
    ]


def test_reverting_to_earlier_price_creates_new_version(report):
    uploads = {
        1: (0, "5"),
        2: (0, "5.0"),
        3: ("no date", "9"),
        4: (0, "-1"),
        5: (0, "junk"),
        6: (0, "5"),
    }
    lines = [
        line
        for upload_id, quote in uploads.items()
        for line in make_price_upload(upload_id, "p", [quote])
    ]
    assert [
        row[2:] for row in report("price_revision_history", bronze_prices=lines)
    ] == [
        (1, 5.0, 1, 4, 2),
        (2, None, 4, 6, 2),
        (3, 5.0, 6, None, 1),
    ]


def test_point_in_time_prices_exclude_uploads_at_cutoff(report):
    def make_december_upload(
        upload_id: int, file_name: str, day_of_month: int, prices: list[tuple]
    ) -> list[tuple]:
        uploaded_at = datetime(2024, 12, day_of_month, tzinfo=UTC)
        return [
            (*line[:2], uploaded_at, *line[3:])
            for line in make_price_upload(upload_id, file_name, prices)
        ]

    lines = make_december_upload(
        1, "p", 19, [(0, "1"), (1, "2"), (2, "-1"), (3, "4")]
    ) + make_december_upload(2, "p", 20, [(0, "1"), (1, "3")])
    assert report(
        "prices_as_known_at",
        bronze_prices=lines + make_december_upload(3, "late", 20, [(0, "1")]),
    ) == [
        ("p", day(0), 1.0, 1.0, False),
        ("p", day(1), 2.0, 3.0, True),
        ("p", day(2), None, None, False),
        ("p", day(3), 4.0, None, True),
    ]


def test_relative_strength_starts_at_fifteenth_close(report):
    prices = stored(
        FLAT=[1.0] * 15, SHORT=[1.0] * 14, TURNS=[*map(float, range(1, 16)), 2.0]
    )
    assert report("relative_strength", stored_prices=prices) == [
        ("FLAT", day(14), 0.0, 0.0, 50.0),
        ("TURNS", day(14), 1.0, 0.0, 100.0),
        (
            "TURNS",
            day(15),
            pytest.approx(13 / 14),
            pytest.approx(13 / 14),
            pytest.approx(50.0),
        ),
    ]


def test_ma_crossovers_ignore_initial_signal_and_closes_equal_to_average(report):
    prices = stored(A=[1.0] * 13 + [15.0] * 14 + [1.0, 1.0])
    assert report("ma_crossovers", stored_prices=prices) == [
        ("A", day(27), "down", 1.0, 14.0)
    ]


def test_asof_join_matches_only_strictly_earlier_trends(report):
    tables = {
        "stored_prices": stored(A={6: 1.0, 7: 1.0, 99: 1.0}),
        "stored_trends": stored(A={6: 10, 7: 20, 8: None}),
    }
    assert report(
        "trend_asof_prices", "date", "trend_date", "g_trend", "age_days", **tables
    ) == [
        (day(6), None, None, None),
        (day(7), day(6), 10, 1),
        (day(99), day(7), 20, 92),
    ]


def test_interest_is_interpolated_by_calendar_day_without_extrapolation(report):
    tables = {
        "stored_prices": stored(A=dict.fromkeys([-1, 0, 5, 21], 1.0)),
        "stored_trends": stored(A={0: 10, 20: 50}),
    }
    assert report(
        "trend_linear_interpolation",
        "date",
        "before_date",
        "after_date",
        "interest",
        **tables,
    ) == [
        (day(-1), None, day(0), None),
        (day(0), day(0), day(0), 10.0),
        (day(5), day(0), day(20), 20.0),
        (day(21), day(20), None, None),
    ]


def test_calendar_prices_forward_fill_ten_days_and_average_over_fourteen(report):
    rows = report(
        "calendar_daily_prices",
        "date",
        "price",
        "age_days",
        "ma_14d",
        stored_prices=stored(A={0: 1.0, 21: 5.0}),
    )
    assert rows == [*[(day(n), 1.0, n, 1.0) for n in range(11)], (day(21), 5.0, 0, 2.0)]


def test_weekly_window_covers_seven_days_ending_on_trend_date_and_may_be_empty(report):
    prices = stored(A={-1: 9.0, 0: 4.0, 3: 1.0, 6: 7.0, 7: 2.0})
    trends = stored(A={6: 10, 9: 20, 30: 30})
    assert report(
        "weekly_price_interest", stored_prices=prices, stored_trends=trends
    ) == [
        ("A", day(6), 10, 3, 4.0, 7.0, 1.0, 7.0, 4.0),
        ("A", day(9), 20, 3, 1.0, 2.0, 1.0, 7.0, pytest.approx(10 / 3)),
        ("A", day(30), 30, 0, None, None, None, None, None),
    ]


def test_snapshot_uses_asof_lookbacks_and_365_day_range(report):
    prices = stored(
        A={-365: 16.0, -364: 8.0, -29: 1.0, -7: 2.0, -6: 3.0, 0: 4.0}, NEW=[1.0]
    )
    assert report(
        "latest_snapshot", stored_prices=prices, stored_trends=stored(A={0: 1, 5: 2})
    ) == [
        ("A", day(0), 4.0, 1.0, -0.5, -0.75, 1.0, 8.0, 2),
        ("NEW", day(0), 1.0, None, None, None, 1.0, 1.0, None),
    ]


def test_rolling_volatility_uses_thirty_day_window(report):
    prices = stored(A={0: 1.0, 1: 2.0, 29: 2.0, 30: 1.0, 31: 0.5})
    assert report(
        "rolling_volatility", "date", "return_count", "volatility", stored_prices=prices
    ) == approx_rows(
        (day(1), 1, None),
        (day(30), 2, math.log(2) * math.sqrt(2 * 365)),
        (day(31), 2, 0.0),
    )


def test_monthly_return_spans_year_boundary_and_is_null_after_gap(report):
    prices = stored(A={-20: 9.0, -1: 2.0, 0: 9.0, 30: 3.0, 70: 6.0, 100: 3.0})
    assert report(
        "monthly_return_pivot",
        "year",
        "m01",
        "m02",
        "m03",
        "m04",
        "m12",
        stored_prices=prices,
    ) == [
        (2023, None, None, None, None, None),
        (2024, 0.5, None, None, -0.5, None),
    ]


def test_backtest_holds_position_only_strictly_above_full_window_average(report):
    prices = stored(A=[*[1.0] * 7, 2.0, 4.0, 1.0, 8.0, 16.0])
    assert [
        row[1:] for row in report("ma_strategy_backtest", stored_prices=prices)
    ] == approx_rows(
        (7, 3, 2, 1.0, 16.0),
        *[(window_size, 0, 0, 1.0, 16.0) for window_size in (14, 28, 56)],
    )


def test_exponential_averages_start_at_first_close_and_ignore_gaps(report):
    assert report(
        "exponential_averages", stored_prices=stored(A={0: 1.0, 9: 352.0})
    ) == approx_rows(
        ("A", day(0), 1.0, 1.0, 1.0, 1.0),
        ("A", day(9), 55.0, 27.0, 55 / 27, 1 + 28 / 27 / 5),
    )


def test_trailing_stop_exits_at_ten_percent_below_peak_and_reenters_no_earlier_than_next_close(
    report,
):
    prices = stored(A=[*[1.0] * 13, 10.0, 20.0, 18.5, 18.0, 18.0])
    assert report("trailing_stop_trades", stored_prices=prices) == [
        ("A", day(13), 10.0, day(16), 18.0, 1.8),
        ("A", day(17), 18.0, None, None, None),
    ]


def test_market_index_compounds_median_returns_and_deduplicates_tickers(report):
    prices = stored(A=[1.0, 2.0, 1.0]) * 3 + stored(B=[1.0, 1.0])
    assert report("market_index", stored_prices=prices) == approx_rows(
        (day(1), 2, 1, 0, 0.5, 150.0), (day(2), 1, 0, 1, -0.5, 75.0)
    )


def test_beta_requires_three_returns_with_nonzero_variance(report):
    series = {
        "ONE": [1.0, 2.0, 1.0, 4.0],
        "TWO": [1.0, 4.0, 1.0, 16.0],
        "FLAT": [1.0] * 4,
        "BRIEF": {9: 1.0, 10: 2.0},
    }
    assert report("market_beta", stored_prices=stored(**series)) == approx_rows(
        ("BRIEF", 1, None, None, None),
        ("FLAT", 3, None, None, None),
        ("ONE", 3, 1.0, 0.0, 1.0),
        ("TWO", 3, 2.0, 0.0, 1.0),
    )


def test_return_cube_includes_all_subtotals_with_zero_for_rolled_up_dimensions(report):
    log_return = math.log(2)
    periods = [(year, month) for year in (0, 2024) for month in (0, 1)]
    weekday_stats = [
        (0, 3, 2, 1 / 3, 2 * log_return / 3),
        (1, 1, 1, 0.0, log_return),
        (7, 2, 2, 0.5, log_return / 2),
    ]
    assert report(
        "return_cube",
        stored_prices=stored(A={5: 1.0, 6: 2.0, 7: 1.0}, B={5: 1.0, 6: 1.0}),
    ) == approx_rows(
        *[(*period, *stats) for period in periods for stats in weekday_stats]
    )


def test_listing_survival_counts_ticker_as_active_again_after_gap(report):
    prices = stored(A={0: 1.0, 30: 2.0, 60: 8.0}, B={30: 4.0})
    assert report("listing_survival", stored_prices=prices) == [
        (day(0), 0, 2, 2, 1.5),
        (day(0), 2, 2, 1, 8.0),
    ]


def test_moving_averages_span_year_boundary_and_correlation_requires_three_rows(report):
    prices = {-1: 1.0, 0: 3.0, 1: 5.0, 2: 7.0}
    trends = {-1: 70, 0: 50, 1: 30, 2: 10}
    tables = {"stored_prices": stored(A=prices), "stored_trends": stored(A=trends)}
    assert report("price_interest_correlation", **tables) == approx_rows(
        ("A", 2023, 1, 1.0, 70.0, None), ("A", 2024, 3, 3.0, 50.0, -1.0)
    )


def test_positive_lag_means_interest_leads_price(report):
    trends = stored(A={0: 10, 7: 20, 14: 10, 21: 40, 28: 0})
    prices = stored(A={7: 1.0, 14: 2.0, 21: 1.0, 28: 4.0})
    tables = {"stored_prices": prices, "stored_trends": trends}
    assert report(
        "interest_lead_lag", "lag_weeks", "pairs", "correlation", **tables
    ) == approx_rows(
        (-1, 1, None), (0, 2, None), (1, 3, 1.0), (2, 2, None), (3, 1, None)
    )


def test_interest_spike_requires_at_least_twice_the_mean_of_eight_prior_values(report):
    trends = stored(A=[10] * 8 + [20], B=[10] * 8 + [19], C=[None] + [10] * 7 + [99])
    closes = {-7: 1.0, -6: 1.0, 8: 2.0, 36: 3.0, 37: 1.0}
    assert report(
        "interest_spike_study",
        stored_prices=stored(A=closes, B=closes, C=closes),
        stored_trends=trends,
    ) == [
        (-14, 1, 0.0, 0.5),
        (0, 1, 0.0, 1.0),
        (28, 1, 1.0, 1.5),
    ]


def test_quintiles_may_be_empty_and_break_ties_by_ticker(report):
    trends = stored(
        a={0: 1, 7: 2}, B={0: 2, 7: 4}, FALLS={0: 5, 7: 0}, FROM_ZERO={0: 0, 7: 5}
    )
    prices = stored(
        **{
            ticker: {7: 1.0, 14: end_price}
            for ticker, end_price in {
                "a": 4.0,
                "B": 3.0,
                "FALLS": 2.0,
                "FROM_ZERO": 9.0,
            }.items()
        }
    )
    assert report(
        "interest_quintile_returns", stored_prices=prices, stored_trends=trends
    ) == [
        (day(7), 1, 1, 2.0),
        (day(7), 2, 1, 3.0),
        (day(7), 4, 1, 4.0),
    ]


def test_invalid_bar_field_does_not_affect_other_fields(report):
    lines = bars(
        (0, "1,000.5", "-1", "junk", "0", " 1.5K ", "-1.00%"),
        (0, "9"),
        (1, None, "2", "3", "1", "2k", "5"),
    )
    assert report("parse_daily_bars", bronze_prices=lines) == [
        ("p", day(0), None, None, 0.0, 1000.5, 1500.0, -1.0),
        ("p", day(1), 2.0, 3.0, 1.0, None, None, None),
    ]


def test_candles_skip_nulls_and_weeks_end_on_sunday(report):
    lines = bars(
        (5, "2", "-1", "9", "1", "1K"),
        (6, "3", "4", "5", "0", "2"),
        (7, "-1", "6", "7", "6", None),
    )
    assert [row[1:] for row in report("period_candles", bronze_prices=lines)] == [
        ("month", day(0), 3, 4.0, 9.0, 0.0, 3.0, 1002.0),
        ("week", day(0), 2, 4.0, 9.0, 0.0, 3.0, 1002.0),
        ("week", day(7), 1, 6.0, 7.0, 6.0, None, None),
        ("year", day(0), 3, 4.0, 9.0, 0.0, 3.0, 1002.0),
    ]


def test_manifest_audit_matches_files_by_role_and_exact_name(report):
    manifest = [("A", "p", "t", "N"), ("B", "p", "p", "N"), ("C", None, None, "N")]
    prices = (
        make_price_upload(1, "p", [(0, "1")] * 3)
        + make_price_upload(2, "p", [("junk", "1")])
        + make_price_upload(3, "P", [(0, "1")])
    )
    tables = {
        "ticker_manifest": manifest,
        "bronze_prices": prices,
        "bronze_trends": make_trend_upload(1, "t", [(0, "1")]),
    }
    assert report("audit_manifest_files", **tables) == [
        ("hist", "P", 0, 1, 1, NEW_YEAR, "orphan"),
        ("hist", "p", 2, 2, 1, NEW_YEAR, "shared"),
        ("trend", "p", 1, 0, 0, None, "missing"),
        ("trend", "t", 1, 1, 1, NEW_YEAR, "ok"),
    ]


def test_bar_audit_accepts_boundary_values_and_checks_one_sided_ranges(report):
    lines = bars(
        (0, "4", "4", "4", "4", None, "99%"),
        (1, "6", "9", "8", None, None, "50.25%"),
        (2, "3", None, "1", "2", None, "-49.7%"),
        (4, "6", None, None, None, None, "0%"),
    )
    assert report("audit_daily_bars", "date", "rule", bronze_prices=lines) == [
        (day(1), "open_out_of_range"),
        *[
            (day(2), rule)
            for rule in ("change_mismatch", "close_out_of_range", "high_below_low")
        ],
    ]


TABLES_WITH_GAPS = {
    "ticker_manifest": [
        ("FILLS", "p", "t", "y"),
        ("DROPS", "p", "t", "Y"),
        ("TWICE", "twice", "t", "N"),
    ],
    "bronze_prices": [
        *make_price_upload(1, "p", [(0, "9")]),
        *make_price_upload(
            2,
            "p",
            [
                (-1, "-1"),
                (0, "2"),
                *[(2 * n, "-1") for n in range(1, 12)],
                (30, "16"),
                ("end", ""),
            ],
        ),
        *make_price_upload(3, "twice", [(0, "-1"), (0, "1")]),
    ],
    "bronze_trends": make_trend_upload(1, "t", [(0, "1")]),
}


def test_forward_fill_limit_is_ten_rows_regardless_of_date_gaps(report):
    assert report("fill_provenance", **TABLES_WITH_GAPS) == [
        ("FILLS", day(-1), None, None, None, None),
        *[("FILLS", day(2 * n), day(0), n, 2 * n, 2.0) for n in range(1, 11)],
        ("FILLS", day(22), day(0), 11, 22, None),
    ]


def test_reconciliation_assigns_each_raw_row_to_one_category(report):
    assert report("reconcile_layers", **TABLES_WITH_GAPS) == [
        ("DROPS", 16, 1, 1, 0, 2, 12, 0, 0),
        ("FILLS", 16, 1, 1, 0, 2, 0, 10, 2),
        ("TWICE", 2, 0, 0, 2, 0, 0, 0, 0),
    ]


def test_drop_vs_fill_impact_ignores_drop_flag(report):
    # On the last day, the average covers twelve prices of 2 and one of 16 with forward fill, or one of each with nulls dropped.
    assert report("drop_vs_fill_impact", **TABLES_WITH_GAPS) == approx_rows(
        *[(ticker, 14, 2, 1, 0, 9 - 40 / 13) for ticker in ("DROPS", "FILLS")]
    )


TEN_PRICES = [float(n) for n in range(1, 11)]
DUPLICATE_SERIES = stored(
    b=TEN_PRICES,
    C=TEN_PRICES,
    LONGER=[*TEN_PRICES, 1.0],
    NINE=[*TEN_PRICES[:9], 1.0],
    NINE_TOO=[*TEN_PRICES[:9], 1.0],
    A=dict(enumerate(TEN_PRICES, 31)),
) + stored(b=dict(enumerate(TEN_PRICES, 31)))


def test_duplicate_month_requires_exact_match_and_ten_distinct_closes(report):
    assert report("copied_series", stored_prices=DUPLICATE_SERIES) == [
        ("A", date(2024, 2, 1), 10, 2, "A"),
        ("C", day(0), 10, 2, "C"),
        ("b", day(0), 10, 2, "C"),
        ("b", date(2024, 2, 1), 10, 2, "A"),
    ]


def test_duplicate_series_are_grouped_transitively_across_months(report):
    singleton_groups = [
        (ticker, ticker, 1) for ticker in ("LONGER", "NINE", "NINE_TOO")
    ]
    assert report("copied_series_groups", stored_prices=DUPLICATE_SERIES) == [
        ("A", "A", 3),
        ("C", "A", 3),
        *singleton_groups,
        ("b", "A", 3),
    ]


def test_valid_thousands_separator_is_not_flagged_as_decimal_comma(report):
    lines = make_price_upload(
        1, "p", enumerate(["1.234,5", "12,5", "1,234", "0,234", "1,234.5"])
    )
    assert [row[4:] for row in report("decimal_comma_prices", bronze_prices=lines)] == [
        ("1.234,5", 1.2345, 1234.5),
        ("12,5", 125.0, 12.5),
        ("0,234", 234.0, 0.234),
    ]


def test_row_between_trend_dates_has_lookahead_bias(report):
    tables = {
        "stored_prices": stored(A=[1.0] * 3),
        "stored_trends": stored(A={0: 10, 2: 40}),
    }
    assert report("lookahead_bias", **tables) == approx_rows(("A", 3, 1, 25 / 3, 15.0))
