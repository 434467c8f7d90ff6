"""Helpers for building small test inputs and inspecting results."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.sources.layers import Layer
from quotelake.sources.versions import Part

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


def day(number: int) -> date:
    """Return the date ``number`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=number)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from positional rows. Missing trailing fields are null."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows],
        to_arrow_schema(schema),
    )


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from positional rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_prices_df(
    spark: SparkSession, **prices_by_ticker: Sequence[float | None]
) -> DataFrame:
    """Build a DataFrame of each ticker's prices on consecutive days, starting at day 0."""
    rows = [
        (ticker, day(n), price)
        for ticker, prices in prices_by_ticker.items()
        for n, price in enumerate(prices)
    ]
    return frame(spark, schemas.SILVER_PRICES, rows)


def make_price_upload(
    upload_id: int, file_name: str, prices: Iterable[tuple[int | str, str | None]]
) -> list[tuple]:
    """Build the bronze rows for one upload from ``(day offset or date string, price string)`` pairs."""
    lines = [
        (
            (
                date_or_offset
                if isinstance(date_or_offset, str)
                else f"{day(date_or_offset):%m/%d/%Y}"
            ),
            price,
        )
        for date_or_offset, price in prices
    ]
    return [
        (upload_id, file_name, NEW_YEAR, line_no, *line)
        for line_no, line in enumerate(lines, 2)
    ]


def make_trend_upload(
    upload_id: int, file_name: str, trends: Iterable[tuple[int | str, str | None]]
) -> list[tuple]:
    """Build the bronze rows for one upload from ``(day offset or date string, trend string)`` pairs."""
    lines = [
        (
            (
                date_or_offset
                if isinstance(date_or_offset, str)
                else str(day(date_or_offset))
            ),
            value,
        )
        for date_or_offset, value in trends
    ]
    return [
        (upload_id, file_name, NEW_YEAR, line_no, *line)
        for line_no, line in enumerate(lines, 2)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column_by_date(df: DataFrame, column: str) -> list:
    """Collect one column of a single-ticker DataFrame, ordered by date."""
    return [value for _, value in collect_sorted_rows(df, "date", column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which includes AQE changes once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_parquet_files(layer: Layer) -> set[Path]:
    """Return all Parquet files under the layer's path, including those not referenced by any version."""
    return set(Path(layer.path).rglob("*.parquet"))


@contextmanager
def unreadable(layer: Layer, parts: Iterable[Part]) -> Iterator[None]:
    """Temporarily corrupt the Parquet files of ``parts`` so that any read of them fails."""
    original_contents = {
        file: file.read_bytes()
        for part in parts
        for file in Path(layer.path, part.folder).glob("*.parquet")
    }
    assert original_contents, "there is nothing to ruin"
    for file in original_contents:
        file.write_bytes(b"ruined on purpose")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def stop(*arguments, **options) -> None:
    """Simulate a job interruption when patched in place of a function."""
    raise InterruptedError


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the Spark stages that ran in the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(job_tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc._jsc.sc().statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(job_tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    stages += [
        stage
        for stage in map(store.lastStageAttempt, sorted(stage_ids))
        if stage.numCompleteTasks()
    ]
