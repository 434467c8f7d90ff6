"""Tests for classifying landed files and matching them to known files. All file contents are synthetic."""

from __future__ import annotations

import random

from quotelake import schemas
from quotelake.operators.uploads import filter_latest_upload
from quotelake.plans import identify
from quotelake.plans.identify import closest_files, identify_files
from quotelake.sources.raw import RawLayer
from tests.builders import day, frame, make_price_upload, collect_sorted_rows


def _make_quotes_df(
    spark, file_column: str, quotes_by_file: dict[str, set[tuple[int, float]]]
):
    rows = [
        (file, day(n), price)
        for file, quotes in quotes_by_file.items()
        for n, price in quotes
    ]
    return frame(spark, f"{file_column} string, date date, price float", rows)


def test_identify_files_matches_hand_computed_results(spark, tmp_path):
    def make_csv(row_count: int, price: str) -> str:
        return "header\n" + "".join(
            f'{day(n):%m/%d/%Y},"{price}"\n' for n in range(row_count)
        )

    file_contents = {
        "old/new.txt": make_csv(6, "1,200.50") + "01/01/2024,1200.5\n2024-01-07,3\n",
        "b": make_csv(5, "1200.5"),
        "few": make_csv(4, "1200.5"),
        "zeros": make_csv(6, "0"),
        "replaced": make_csv(6, "7"),
        "even": make_csv(5, "1200.5") + "2024-01-07\n" * 5,
        "weeks": "2024-01-07,1\n2024-01-14,<1\n",
        "empty": "",
    }
    price_by_upload = {
        (1, "b"): "7",
        (2, "b"): "1200.5",
        (3, "a"): "1.2005e3",
        (4, "z"): "0",
    }
    bronze_rows = [
        row
        for upload, price in price_by_upload.items()
        for row in make_price_upload(*upload, [(n, price) for n in range(9)])
    ]
    raw_layer = RawLayer(spark, str(tmp_path))
    file_names_df = raw_layer.upload(
        frame(spark, "file_path string, body string", file_contents.items())
    ).select("file_name")

    assert collect_sorted_rows(
        identify_files(
            raw_layer,
            file_names_df,
            filter_latest_upload(frame(spark, schemas.BRONZE_PRICES, bronze_rows)),
        )
    ) == [
        ("b", "hist", 5, 0, "b", 5),
        ("empty", "unknown", 0, 0, None, None),
        ("even", "unknown", 5, 5, None, None),
        ("few", "hist", 4, 0, None, None),
        ("old/new.txt", "hist", 7, 1, "a", 6),
        ("replaced", "hist", 6, 0, None, None),
        ("weeks", "trend", 0, 1, None, None),
        ("zeros", "hist", 6, 0, None, None),
    ]


def test_closest_files_matches_brute_force_search(spark):
    rng = random.Random(2)

    def make_random_files(file_ids: range) -> dict:
        days_by_file = {
            f"f{file_id}": rng.sample(range(16), rng.randrange(1, 16))
            for file_id in file_ids
        }
        return {
            name: {
                (n, rng.choice([1.0, 1.0, 1.0, 2.0, 3.0])) for n in days_by_file[name]
            }
            for name in days_by_file
        }

    known, landed = make_random_files(range(60)), make_random_files(range(30, 150))
    known |= {f"f{file_id + 100}": known[f"f{file_id}"] for file_id in range(20)}
    expected = []
    for path, quotes in sorted(landed.items()):
        negated_overlap, _, name = min(
            (-len(quotes & known_quotes), name != path, name)
            for name, known_quotes in known.items()
        )
        expected += [(path, name, -negated_overlap)] if -negated_overlap >= 5 else []
    assert (
        collect_sorted_rows(
            closest_files(
                _make_quotes_df(spark, "file_path", landed),
                _make_quotes_df(spark, "file_name", known),
            )
        )
        == expected
    )


def test_quotes_common_to_all_files_are_excluded_from_join(spark, monkeypatch):
    common_quotes = {(n, 1.0) for n in range(20)}
    original_first_look = identify._first_look
    probes = []
    known = {f"known {n}": common_quotes | {(30, float(n))} for n in range(200)}
    landed = {f"landed {n}": common_quotes | {(30, float(n))} for n in range(200)} | {
        "pegged": common_quotes
    }

    def first_look_spy(*args):
        flagged_df, candidates_df = original_first_look(*args)
        probes.extend(collect_sorted_rows(flagged_df.filter("is_probe"), "date"))
        return flagged_df, candidates_df

    monkeypatch.setattr(identify, "_first_look", first_look_spy)
    matches_df = closest_files(
        _make_quotes_df(spark, "file_path", landed),
        _make_quotes_df(spark, "file_name", known),
    )
    expected_matches = sorted((f"landed {n}", f"known {n}", 21) for n in range(200))
    assert collect_sorted_rows(matches_df) == [
        *expected_matches,
        ("pegged", "known 0", 20),
    ]
    assert probes == []


def test_known_quotes_absent_from_landed_files_are_pruned_before_search(
    spark, tmp_path, monkeypatch
):
    searched_rows = []

    def closest_files_spy(landed, known, min_shared):
        searched_rows.extend(collect_sorted_rows(known, "file_name", "date"))
        return closest_files(landed, known, min_shared)

    monkeypatch.setattr(identify, "closest_files", closest_files_spy)
    raw_layer = RawLayer(spark, str(tmp_path))
    body = "header\n" + "".join(f"{day(n):%m/%d/%Y},2\n" for n in range(6))
    file_names_df = raw_layer.upload(
        frame(spark, "file_path string, body string", [("new", body)])
    ).select("file_name")
    bronze_rows = make_price_upload(
        1, "old", [(n, "2") for n in range(40)]
    ) + make_price_upload(2, "other", [(0, "3")])
    result_df = identify_files(
        raw_layer, file_names_df, frame(spark, schemas.BRONZE_PRICES, bronze_rows)
    )
    assert collect_sorted_rows(result_df) == [("new", "hist", 6, 0, "old", 6)]
    assert searched_rows == [("old", day(n)) for n in range(6)]
