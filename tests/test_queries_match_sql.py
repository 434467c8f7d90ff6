"""Compare every query that can be expressed in SQL with its DuckDB reference query."""

from __future__ import annotations

import importlib

import pytest

from quotelake.cli import get_reports
from quotelake.operators.sliced_windows import WINDOW_ROWS_SETTING
from quotelake.runtime import default_settings
from tests.comparison import assert_matches_sql


def _get_reference_sql(query) -> str | None:
    package = query.__module__.rpartition(".")[0]
    if package == "quotelake.models":
        return None
    return getattr(
        importlib.import_module(f"{package}.sql"), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in get_reports().items() if _get_reference_sql(query)
}
END_TO_END_QUERIES = ["market_full_run", "landing_to_warehouse", "incremental_gold"]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    result_df = QUERIES_WITH_SQL[name](spark, awkward_dir)
    assert_matches_sql(
        result_df, _get_reference_sql(QUERIES_WITH_SQL[name]), awkward_dir, at_least=1
    )


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_matches_sql_on_sample_tables(spark, sample_root, name):
    data_dir = f"{sample_root}/sf0.01"
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        _get_reference_sql(QUERIES_WITH_SQL[name]),
        data_dir,
        at_least=1000,
    )


@pytest.mark.parametrize(
    "name",
    [
        *END_TO_END_QUERIES,
        "export_sorted_history",
        "copied_series_groups",
        "return_cube",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, empty_dir),
        _get_reference_sql(QUERIES_WITH_SQL[name]),
        empty_dir,
    )


def test_revision_history_matches_sql_with_sliced_windows(spark, awkward_dir):
    query = QUERIES_WITH_SQL["price_revision_history"]
    with default_settings(spark, {WINDOW_ROWS_SETTING: "1"}):
        assert_matches_sql(
            query(spark, awkward_dir), _get_reference_sql(query), awkward_dir
        )


def test_only_approximate_and_model_queries_lack_reference_sql():
    queries_without_sql = [
        query for name, query in get_reports().items() if name not in QUERIES_WITH_SQL
    ]
    assert all(
        query.__name__.startswith("approx_") or ".models." in query.__module__
        for query in queries_without_sql
    )
