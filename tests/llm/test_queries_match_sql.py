"""Compare the exact queries with their DuckDB SQL equivalents on sample data with synthetic duplicates and nulls."""

from __future__ import annotations

import duckdb
import pytest

from quotelake.llm import queries, sql
from tests.comparison import assert_same_table

# SQL that generates the synthetic rows appended to each table.
EXTRA_ROWS_SQL = {
    "documents": "SELECT * REPLACE (-1 - doc_id AS doc_id, if(doc_id < 3, NULL, upper(text)) AS text) FROM sample",
    "embeddings": "SELECT -1 - vec_id, [embedding[1] + 0.38::FLOAT] || embedding[2:], label FROM sample",
    "pages": "SELECT -1 - page_id, if(page_id < 3, NULL, upper(url)), if(page_id < 3, NULL, html) FROM sample",
}


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.repeated_passages, "documents"),
        (queries.near_duplicates, "documents"),
        (queries.top_collocations, "documents"),
        (queries.similar_embeddings, "embeddings"),
        (queries.url_verdicts, "pages"),
        (queries.archived_pages, "pages"),
    ],
)
def test_query_matches_reference_sql(spark, sample_root, tmp_path, query, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_root}/sf0.01/{table}.parquet").create_view(
            "sample"
        )
        connection.sql(
            f"CREATE TABLE {table} AS FROM sample UNION ALL ({EXTRA_ROWS_SQL[table]} LIMIT 100)"
        )
        connection.table(table).write_parquet(f"{tmp_path}/{table}.parquet")
        expected = connection.sql(getattr(sql, query.__name__.upper())).to_arrow_table()
    assert_same_table(query(spark, str(tmp_path)).toArrow(), expected)
