"""Incrementally merge late and corrected values into silver, gold and the warehouse. Cost scales with the change.

Each merged row records the update that set it, and only a newer update can overwrite it. Merges are therefore
idempotent and unaffected by duplicates or arrival order. An update has a ticker, a date, a value and an ``update_id``;
the highest id is the latest. Updates that share an id, such as the lines of one upload, also have a ``line_no``,
and the lowest one breaks the tie.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numeric import finite_or_null
from quotelake.functions.parsing import mask_sentinel
from quotelake.operators.series import deduplicate_by_date
from quotelake.operators.uploads import join_days_to_tickers, parse_price_lines
from quotelake.operators.windows import date_window
from quotelake.plans import gold
from quotelake.plans.lake import Lake
from quotelake.plans.run import read_latest_status, get_last_run_no
from quotelake.plans.silver import (
    MAX_FILL_ROWS,
    refill_missing_prices,
    with_lineage,
    with_missing_flag,
)
from quotelake.plans.validation import exclude_failed_tickers
from quotelake.runtime import run_concurrently, materialize, scratch_scope
from quotelake.sources import filesystem, sizing
from quotelake.sources.layers import Layer
from quotelake.sources.nearby import read_context_rows
from quotelake.sources.warehouse import Warehouse

_MERGE_KEYS = ["ticker", "date"]


def is_valid_update(value: str) -> Column:
    """Check that an update has a date and a ``value``. Prices must also be finite and not the missing-price sentinel."""
    cleaned_value = (
        mask_sentinel(finite_or_null(F.col(value)))
        if value == "price"
        else F.col(value)
    )
    return F.col("date").isNotNull() & cleaned_value.isNotNull()


def _latest_update_value(column: str) -> Column:
    """Aggregate ``column`` to the latest update's value, or null if none. A single numeric ordering key avoids a sort."""
    return F.max_by(
        column,
        F.col("update_id").cast("decimal(19, 0)") * 2**32
        - F.coalesce("line_no", F.lit(0)),
    )


def get_latest_updates(
    updates: DataFrame, value: str, series_key: str = "ticker"
) -> DataFrame:
    """Return the latest valid update for each series and date."""
    numbered_df = (
        updates
        if "line_no" in updates.columns
        else updates.withColumn("line_no", F.lit(None).cast("int"))
    )
    grouped_updates = numbered_df.filter(is_valid_update(value)).groupBy(
        series_key, "date"
    )
    return grouped_updates.agg(
        *[
            _latest_update_value(name).alias(name)
            for name in (value, "update_id", "line_no")
        ]
    )


def extract_price_corrections(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Convert the valid prices in uploaded ``lines`` into updates for every ticker that references their file."""
    updates = parse_price_lines(lines).withColumnRenamed("upload_id", "update_id")
    return join_days_to_tickers(
        manifest, "hist_file", get_latest_updates(updates, "price", "file_name")
    ).drop("drop_flag")


def read_with_origin(layer: Layer) -> DataFrame:
    """Read a silver layer with each row's ``origin`` ('stored', 'updated' or 'inserted') and ``update_id``."""
    origin = (
        F.when(F.col("update_id").isNull(), "stored")
        .when(F.col("inserted"), "inserted")
        .otherwise("updated")
    )
    return (
        with_lineage(layer)
        .read()
        .select(*layer.schema.names, origin.alias("origin"), "update_id")
    )


def _build_merge_aggregates(value: str) -> list[Column]:
    """Build the aggregate expressions that merge a stored row with an update for the same key."""
    return [
        F.coalesce(_latest_update_value(value), F.max(value)).alias(value),
        *[_latest_update_value(name).alias(name) for name in ("update_id", "line_no")],
        F.bool_and(F.col("inserted").eqNullSafe(True)).alias("inserted"),
    ]


def _refill_affected_days(layer: Layer, incoming_df: DataFrame) -> DataFrame:
    """Return merged rows for the dates in ``incoming_df``, plus refilled missing prices within their fill range."""
    context_df = read_context_rows([layer], incoming_df, MAX_FILL_ROWS)
    combined_df = layer.clustered(
        context_df.unionByName(
            incoming_df.withColumn("offered", F.lit(True)), allowMissingColumns=True
        )
    )
    was_missing = (F.bool_or("was_missing") & F.max("update_id").isNull()).alias(
        "was_missing"
    )
    merged_df = combined_df.groupBy(*_MERGE_KEYS).agg(
        *_build_merge_aggregates("price"),
        was_missing,
        F.bool_or("offered").alias("offered"),
    )
    refilled_df = refill_missing_prices(merged_df).withColumn(
        "reached",
        F.bool_or("offered").over(date_window().rowsBetween(-MAX_FILL_ROWS, 0)),
    )
    return refilled_df.filter("offered OR (reached AND was_missing)").select(
        *layer.schema.names
    )


def _size_merge_tasks(
    layers: Sequence[Layer], feeds: Sequence[DataFrame | None]
) -> AbstractContextManager[None]:
    """Size tasks for the updates plus the stored rows they may be joined with."""
    update_bytes = sum(sizing.work_bytes(feed) for feed in feeds if feed is not None)
    return sizing.limit_task_size(
        layers[0].spark, update_bytes + sum(layer.current().size for layer in layers)
    )


def merge_updates(layer: Layer, updates: DataFrame, value: str) -> DataFrame:
    """Upsert a feed's ``value`` into a silver layer and return the ``(ticker, date)`` keys that may have changed.

    Invalid updates never overwrite stored data. Forward-filled prices are recomputed so that they reflect
    corrections to their source price. Only the months containing the returned dates are rewritten.
    """
    layer, incoming_df = with_lineage(layer), get_latest_updates(
        updates, value
    ).withColumn("inserted", F.lit(True))
    with _size_merge_tasks([layer], [updates]):
        incoming_df = materialize(
            incoming_df.select(*[F.col(f.name).cast(f.dataType) for f in layer.schema]),
            "offered",
        )
        if "was_missing" not in layer.current().schema.names:
            layer.upsert(incoming_df, _build_merge_aggregates(value))
            return incoming_df.select(*_MERGE_KEYS)
        layer = with_missing_flag(layer)
        refilled_df = materialize(_refill_affected_days(layer, incoming_df), "refilled")
        layer.upsert(refilled_df)
        return refilled_df.select(*_MERGE_KEYS)


def set_aside(messages: DataFrame, path: str) -> None:
    """Deduplicate ``messages`` and append those whose ``update_id`` is not already stored at ``path``."""
    spark = messages.sparkSession
    new_messages = messages.distinct()
    if filesystem.exists(spark, path):
        new_messages = new_messages.join(
            spark.read.schema(messages.schema).parquet(path), "update_id", "left_anti"
        )
    new_messages.write.mode("append").parquet(path)


def upsert_prices(layer: Layer, updates: DataFrame, rejected_path: str) -> None:
    """Upsert price updates into ``layer`` and append the invalid ones to ``rejected_path``."""
    with scratch_scope():
        run_concurrently(
            layer.spark,
            partial(merge_updates, layer, updates, "price"),
            partial(
                set_aside, updates.filter(~is_valid_update("price")), rejected_path
            ),
        )


def load_stored(lake: Lake, prices: DataFrame, trends: DataFrame) -> None:
    """Bootstrap a lake from typed series with no raw files. Writes run concurrently, as gold needs no stored silver."""
    with sizing.limit_task_size(
        lake.spark, sizing.work_bytes(prices) + sizing.work_bytes(trends)
    ):
        run_concurrently(
            lake.spark,
            partial(gold.write_gold, prices, trends, lake.gold),
            partial(lake.silver_prices.create, deduplicate_by_date(prices, ["price"])),
            partial(
                lake.silver_trends.create, deduplicate_by_date(trends, ["g_trend"])
            ),
        )


def update_gold(
    lake: Lake,
    price_updates: DataFrame | None,
    trend_updates: DataFrame | None,
    warehouse: Warehouse | None = None,
) -> None:
    """Merge one or both feeds into silver, then recompute the affected gold and published rows.

    A changed date affects rows from 6 before it to 15 after it. Dates come from the updates rather than from what
    the merge changed, so a retry also recovers from a failure between stages. Tickers that failed their last run
    are not written to gold. The warehouse must have received all earlier updates or have been republished.
    """
    feeds = zip(
        lake.silver, (price_updates, trend_updates), ("price", "g_trend"), strict=True
    )
    if not (
        merge_tasks := [
            partial(merge_updates, *feed) for feed in feeds if feed[1] is not None
        ]
    ):
        return
    with scratch_scope(), _size_merge_tasks(
        [*lake.silver, lake.gold], [price_updates, trend_updates]
    ):
        first_keys, *other_keys = run_concurrently(lake.spark, *merge_tasks)
        changed_keys = exclude_failed_tickers(
            first_keys.union(*other_keys) if other_keys else first_keys,
            read_latest_status(lake),
        )
        context_df = read_context_rows(lake.silver, changed_keys, gold.CONTEXT_ROWS)
        recomputed_df = materialize(
            gold.around_changes(context_df, changed_keys, lake.gold), "revised"
        )
        write_tasks = [partial(lake.gold.upsert, recomputed_df)]
        if warehouse is not None:
            write_tasks.append(
                partial(warehouse.amend, recomputed_df, max(get_last_run_no(lake), 1))
            )
        run_concurrently(lake.spark, *write_tasks)


def correct_prices(
    lake: Lake, corrections: DataFrame, warehouse: Warehouse | None = None
) -> None:
    """Apply new and corrected prices to a completed run. The result matches a full run on corrected files."""
    update_gold(lake, corrections, None, warehouse)
