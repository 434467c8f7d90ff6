"""Small input tables covering edge cases and invalid data. All data is synthetic, including the corrupted text."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from quotelake.sources.tables import SCHEMAS
from tests.builders import NEW_YEAR, make_arrow_table, day

BOM = "\N{BYTE ORDER MARK}"
# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
TICKERS = [
    "BTC",
    "btc",
    "BTC ",
    "007",
    "7",
    "null",
    "",
    "NOT",
    "O'Q",
    "../up",
    "a=b%20",
    "ÖRQ",
    "Ａ",
    "\U0001d400",
]
FILE_NAMES = [
    "plain.csv",
    "Plain.csv",
    "a+b c.csv",
    "_hidden.csv",
    ".dotted.csv",
    "100% [x] {y,z}*?.csv",
    "at 10:30.csv",
    "attività.csv",
    f"{'very long ' * 30}.csv",
    "upper.CSV",
    "old/nested.csv",
]
INVALID_PRICE_DATES = [
    None,
    "",
    "1/5/2024",
    "02/30/2024",
    "2024-01-05",
    " 01/05/2024",
    "01/05/2024\n",
    "01/05/0000",
    "x" * 5000,
]
INVALID_TREND_DATES = [
    None,
    "",
    "2024-1-7",
    "2023-02-29",
    "01/07/2024",
    "2024-01-07 ",
    "2024-01-07T00:00",
    "0000-01-07",
    "2024",
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "-",
        "n/a",
        "NaN",
        "Infinity",
        "1.2K",
        "1d",
        "0x10",
        "1_0",
        "1 000",
        "\t5",
        "５",
    ),
    *("-1", "-1.0", " -1 ", "-1.00000001", "-,1", "0", "-2.5", "+3", ".5", "5."),
    *("1.234,5", "0,125", "1,2,3", "1.5E+2", "1e-60", "1e", "1e39", "1e400"),
]
EDGE_CASE_VOLUMES = [
    None,
    "-",
    "K",
    "1k",
    "1KK",
    " 2.5M ",
    "-1",
    "1,200B",
    "1e305B",
    "3",
]
EDGE_CASE_CHANGES = [None, "%", "5", "-1.00%", " 1,000.5% ", "1%%", "+0.1%"]
EDGE_CASE_TRENDS = [
    None,
    "",
    "<1",
    "12.5",
    " 7",
    "-1",
    "+8",
    "0",
    "007",
    "2147483647",
    "2147483648",
    "1e2",
]
EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, -7.5]


def _maybe_inject_edge_case(
    rng: random.Random, probability: float, edge_cases: list, default
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_price_lines(rng: random.Random, first: int, repeats: bool) -> list[tuple]:
    days = [n for n in range(first, first + 45) if rng.random() < 0.85]
    days += rng.sample(days, 2) if repeats else []
    rng.shuffle(days)
    outage_days = rng.choice([range(0), range(first + 8, first + 26)])

    def make_line(n: int) -> tuple:
        price = 1200 + n + rng.choice([0, 0, 0, 0.5])
        close = (
            "-1"
            if n in outage_days
            else _maybe_inject_edge_case(rng, 0.25, EDGE_CASE_NUMBERS, f"{price:,}")
        )
        open_high_low = [
            _maybe_inject_edge_case(rng, 0.15, EDGE_CASE_NUMBERS, f"{price + offset:,}")
            for offset in (-1, 2, -2)
        ]
        volume_and_change = _maybe_inject_edge_case(
            rng, 0.3, EDGE_CASE_VOLUMES, "1.25K"
        ), _maybe_inject_edge_case(rng, 0.3, EDGE_CASE_CHANGES, "0.08%")
        return (
            _maybe_inject_edge_case(
                rng, 0.08, INVALID_PRICE_DATES, f"{day(n):%m/%d/%Y}"
            ),
            close,
            *open_high_low,
            *volume_and_change,
        )

    return [*map(make_line, days), ("12/31/1969", "3"), ("03/01/1500", "2")]


def _generate_trend_lines(rng: random.Random, first: int, repeats: bool) -> list[tuple]:
    weeks = [
        n for n in range(first - first % 7 + 6, first + 70, 7) if rng.random() < 0.85
    ]
    weeks += weeks[:1] if repeats else []
    return [
        (
            _maybe_inject_edge_case(rng, 0.08, INVALID_TREND_DATES, str(day(n))),
            _maybe_inject_edge_case(
                rng, 0.25, EDGE_CASE_TRENDS, str(rng.randint(1, 100))
            ),
        )
        for n in weeks
    ]


def _generate_bronze_rows(rng: random.Random, make_lines, prefix: str) -> list[tuple]:
    """Generate bronze rows with many uploads of the first file. Upload timestamps are not ordered by upload ID."""
    upload_ids = iter(rng.sample([*range(-5, 90), 2**62, -(2**62)], 80))
    uploads = [
        (
            next(upload_ids),
            prefix + name,
            make_lines(
                rng, rng.choice([0, 0, 10, 20, 150]), repeats=rng.random() < 0.15
            ),
        )
        for index, name in enumerate(FILE_NAMES)
        for _ in range(20 if index == 0 else rng.randint(1, 3))
    ]
    uploads += [
        (2**62 + 1, prefix + FILE_NAMES[1], [("no date", "5")]),
        (95, prefix + "orphan.csv", [(None, None)]),
    ]
    rows = []
    for upload_id, name, lines in uploads:
        uploaded_at = datetime(2024, 12, 20, tzinfo=UTC) + timedelta(
            hours=rng.randint(-3, 2)
        )
        rows += [
            (upload_id, name, uploaded_at, line_no, *line)
            for line_no, line in enumerate(lines, 2)
        ]
    return rows


def _generate_manifest_rows(rng: random.Random) -> list[tuple]:
    names = [*FILE_NAMES, FILE_NAMES[0], FILE_NAMES[0], FILE_NAMES[2]]
    flags = ["Y", "N", None, "y", "Y ", "Y"]
    rows = [
        (ticker, name, f"t {name}", rng.choice(flags))
        for ticker, name in zip(TICKERS, names, strict=True)
    ]
    return [
        *rows,
        ("NO_NAMES", None, None, None),
        ("NEVER_CAME", "absent.csv", "t plain.csv", "N"),
        ("NO_TREND", "plain.csv", "T PLAIN.csv", "N"),
        ("SAME_FILE", "plain.csv", "plain.csv", "Y"),
        ("EMPTY", "empty.csv", "header only.csv", "N"),
    ]


def _generate_landing_rows(rng: random.Random) -> list[tuple]:
    def render_csv(header: str, lines: list[tuple], quote: str) -> str:
        csv_lines = [
            ",".join(f"{quote}{field or ''}{quote}".replace("\n", "") for field in line)
            for line in lines
        ]
        csv_lines.insert(
            len(csv_lines) // 2,
            rng.choice(["", "   ", header, "#note", "a,b,c,d,e,f,g,h,i", "," * 30_000]),
        )
        newline = rng.choice(["\n", "\r\n"])
        return (
            rng.choice(["", BOM, f"{BOM} {newline}", newline])
            + newline.join([header, *csv_lines])
            + rng.choice(["", newline * 2])
        )

    files = {
        "empty.csv": "",
        "header only.csv": "Week,Interest\n",
        "blank.csv": f"{BOM} \n\n",
        "notes.txt": "a\nb\n",
    }
    for index, name in enumerate(FILE_NAMES):
        files[name] = render_csv(
            '"Date","Price"', _generate_price_lines(rng, 0, repeats=index == 1), '"'
        )
        files[f"t {name}"] = render_csv(
            rng.choice(["Week,x", "2024-01-01,5"]),
            _generate_trend_lines(rng, 0, repeats=index == 3),
            "",
        )
    return [(name, NEW_YEAR, text) for name, text in files.items()]


def _generate_stored_prices(rng: random.Random) -> list[tuple]:
    series = {}
    for ticker, num_days in zip(TICKERS, cycle([420, 150, 1, 150, 16]), strict=False):
        start_day, price = rng.choice([-70, -20, 0, 31]), rng.choice(
            [1e-9, 1.0, 64.0, 1e8]
        )
        series[ticker] = {}
        for n in range(start_day, start_day + num_days):
            price *= (
                rng.choice([1, 1, 0.5, 2])
                if ticker == "7"
                else math.exp(rng.gauss(0, 0.05))
            )
            price *= _maybe_inject_edge_case(rng, 0.01, [1000, 0.01], 1)
            if rng.random() < 0.93 and not 70 <= n < 70 + len(ticker) * 4:
                series[ticker][n] = _maybe_inject_edge_case(
                    rng, 0.04, [*EDGE_CASE_PRICES, price * 10, price / 100], price
                )
    series["PEGGED"] = dict.fromkeys(range(120), 1.0)
    series["NEVER_PRICED"] = dict.fromkeys(range(5), math.nan)
    # Build a chain of tickers, each sharing one month of prices with the next.
    prices_by_month = [
        {n: 10.0 + n for n in range(366) if day(n).month == month}
        for month in range(1, 8)
    ]
    for index, name in enumerate(["L4", "L1", "L6", "L2", "L5", "L3"]):
        series[name] = prices_by_month[index] | prices_by_month[index + 1]
    rows = [
        (ticker, day(n), price)
        for ticker, daily_prices in series.items()
        for n, price in daily_prices.items()
    ]
    duplicates = [
        (*key, rng.choice([price, 3.0, *EDGE_CASE_PRICES]))
        for *key, price in rng.choices(rows, k=400)
    ]
    return [
        *rows,
        *duplicates,
        ("BTC", None, 5.0),
        ("UNDATED", None, 5.0),
        ("NOT", date(1969, 12, 31), 2.0),
    ]


def _generate_stored_trends(rng: random.Random) -> list[tuple]:
    rows = [
        (
            ticker,
            day(n - (rng.random() < 0.1)),
            _maybe_inject_edge_case(
                rng, 0.25, [None, 0, 100, -3, 10, 10], rng.randint(5, 30)
            ),
        )
        for ticker in [*TICKERS[1:], "PEGGED", "L1", "L2", "L6", "ONLY_TREND"]
        for n in range(-85, 400, 7)
        if rng.random() < 0.9
    ]
    return [
        *rows,
        *[
            (ticker, trend_date, 12)
            for ticker, trend_date, _ in rng.choices(rows, k=60)
        ],
        ("BTC", None, 1),
    ]


def _generate_messages(
    rng: random.Random, count: int, make_date, make_value
) -> list[tuple]:
    """Generate skewed messages, with about a third for one ticker. Update IDs are not ordered by send time."""
    rows = []
    for update_id in rng.sample([*range(-50, 5 * count), 2**62], count):
        ticker = _maybe_inject_edge_case(
            rng, 0.33, ["BTC"], rng.choice([*TICKERS, "UNKNOWN"])
        )
        sent_at = NEW_YEAR + timedelta(
            hours=rng.choice([0, 12, 24, 36]) + 72 * rng.randint(0, 12)
        )
        sent_at += timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
        rows.append(
            (
                update_id,
                ticker,
                _maybe_inject_edge_case(rng, 0.05, [None], make_date()),
                make_value(),
                sent_at,
            )
        )
    return rows + rng.choices(rows, k=count // 4)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "ticker_manifest": _generate_manifest_rows(rng),
        "landing_files": _generate_landing_rows(rng),
        "bronze_prices": _generate_bronze_rows(rng, _generate_price_lines, ""),
        "bronze_trends": _generate_bronze_rows(rng, _generate_trend_lines, "t "),
        "stored_prices": _generate_stored_prices(rng),
        "stored_trends": _generate_stored_trends(rng),
        "price_updates": _generate_messages(
            rng,
            400,
            lambda: day(rng.choice([30, 365, 380]) + rng.randint(0, 7)),
            lambda: _maybe_inject_edge_case(
                rng, 0.15, EDGE_CASE_PRICES, rng.choice([48.0, 64.0, 64.0, 80.0, 70.0])
            ),
        ),
        "trend_updates": _generate_messages(
            rng,
            120,
            lambda: day(rng.choice([34, 41, 368, 370, 384])),
            lambda: rng.choice([None, 0, -1, 20, 55]),
        ),
    }


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
