"""Tests for parsing raw text fields. All malformed values are synthetic."""

from __future__ import annotations

import math
import re
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.functions import parsing
from tests.builders import frame, collect_sorted_rows

CASES = {
    parsing.parse_date: {
        "01/05/2021": date(2021, 1, 5),
        "02/29/2024": date(2024, 2, 29),
        **dict.fromkeys(["1/5/2021", "02/30/2021", "13/01/2021", "2021-01-05"]),
        **dict.fromkeys(["01/05/2021 ", "01/05/2021\n", "", None]),
    },
    parsing.parse_iso_date: {
        "2021-01-10": date(2021, 1, 10),
        **dict.fromkeys(
            [
                "2021-1-10",
                "2021-02-29",
                "2021",
                "2021-01-10T00:00",
                " 2021-01-10",
                "0000-01-01",
                None,
            ]
        ),
    },
    parsing.parse_price: {
        "1,234.5": 1234.5,
        " +1.5E2 ": 150.0,
        "0": 0.0,
        "-2.5": -2.5,
        "101.31": float(np.float32(101.31)),
        "1.234,5": float(np.float32(1.2345)),
        **dict.fromkeys(["-1", "-1.000", " -1 ", "-1.00000001"]),
        **dict.fromkeys(["n/a", "1.2K", "NaN", "Infinity", "1e39", "1f", "\t5", None]),
    },
    parsing.parse_trend: {
        "42": 42,
        "-1": -1,
        "+007": 7,
        **dict.fromkeys(["<1", "12.5", " 7", "2147483648", "1e2", "", None]),
    },
    parsing.parse_volume: {
        "0.25K": 250.0,
        " 1,200M ": 1.2e9,
        "2B": 2e9,
        "-1": -1.0,
        **dict.fromkeys(["-", "1k", "K", "1KK", "1e305B", None]),
    },
    parsing.parse_percent: {
        "-1.00%": -1.0,
        " 1,000.5% ": 1000.5,
        **dict.fromkeys(["5", "%", "1%%", None]),
    },
}


def _parse_texts(spark, parser, texts) -> dict:
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(collect_sorted_rows(df.withColumn("value", parser(F.col("text")))))


@pytest.mark.parametrize("parser", CASES, ids=lambda parser: parser.__name__)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_valid_input_and_returns_null_for_invalid(spark, parser, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert _parse_texts(spark, parser, CASES[parser]) == CASES[parser]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def _reference_parse_number(text: str) -> float | None:
    cleaned = text.replace(",", "").strip(" ")
    if re.fullmatch(r"[0-9.eE+-]+", cleaned):
        try:
            return float(cleaned) if math.isfinite(float(cleaned)) else None
        except ValueError:
            return None
    return None


@settings(max_examples=8, deadline=None, database=None)
@given(st.sets(st.text("0019.,+-eE dN", max_size=7), min_size=60, max_size=120))
def test_parse_number_matches_python_reference(spark, texts):
    assert _parse_texts(spark, parsing.parse_number, texts) == {
        text: _reference_parse_number(text) for text in texts
    }
