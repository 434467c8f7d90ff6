"""Running aggregates over ordered groups that may be too large for one task.

A standard window sends a whole group to one task. That is fine for a ticker's daily rows, but not
for the uploads of a frequently uploaded file, or for all tickers on one date. Here the rows are
first range-partitioned into evenly sized slices. The window is evaluated within each slice, then
combined with the partial aggregates of the group's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.runtime import materialize

SLICE_COLUMN = "slice"
WINDOW_ROWS_SETTING = "spark.quotelake.maxWindowRows"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a group that strictly precede, or strictly follow, each row."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    looks_back: bool


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _null_safe_multiply(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(1.0)) * F.coalesce(right, F.lit(1.0))


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum of ``value`` over preceding rows, 0 if there are none."""
    return RunningAggregate(F.sum, _null_safe_add, value, looks_back=True)


def sum_after(value: Column) -> RunningAggregate:
    """Build a running sum of ``value`` over following rows, 0 if there are none."""
    return RunningAggregate(F.sum, _null_safe_add, value, looks_back=False)


def product_after(value: Column) -> RunningAggregate:
    """Build a running product of ``value`` over following rows, 1 if there are none."""
    return RunningAggregate(F.product, _null_safe_multiply, value, looks_back=False)


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over preceding rows. Acts as ``lag`` on a struct starting with the order columns."""
    return RunningAggregate(F.max, F.greatest, value, looks_back=True)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over following rows. Acts as ``lead`` on a struct starting with the order columns."""
    return RunningAggregate(F.min, F.least, value, looks_back=False)


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by non-null ``keys`` and ordered by columns that are unique within a group."""

    keys: Sequence[str]
    order: Sequence[str]

    def cut(self, df: DataFrame, max_group_size: int | None = None) -> DataFrame:
        """Range-partition rows into slices for ``add``, which also accepts a filtered or extended result.

        Range boundaries are sampled, so the rows are materialised with their ``slice`` to keep it stable.
        Slicing is skipped if the caller passes a ``max_group_size`` that easily fits in one task.
        """
        max_window_rows = int(df.sparkSession.conf.get(WINDOW_ROWS_SETTING, "100000"))
        if max_group_size is not None and max_group_size <= max_window_rows:
            return df
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return materialize(
            partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()), "slices"
        )

    def add(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregate columns to a DataFrame returned by ``cut``."""
        partition_cols = list(self.keys)
        carryover = dict.fromkeys(aggregates, F.lit(None))
        if SLICE_COLUMN in df.columns:
            partition_cols.append(SLICE_COLUMN)
            # Safe to broadcast: only groups that cross a slice boundary carry over, so at most two rows per slice.
            df = df.join(
                F.broadcast(self._carried(df, aggregates)), partition_cols, "left"
            )
            carryover = {name: F.col(f"carried_{name}") for name in aggregates}
        output_cols = {}
        for name, agg in aggregates.items():
            within_slice = agg.aggregate(agg.value).over(
                _build_window_frame(partition_cols, self.order, agg)
            )
            output_cols[name] = agg.combine(within_slice, carryover[name])
        return df.withColumns(output_cols).drop(
            *[f"carried_{name}" for name in aggregates]
        )

    def _carried(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        slice_totals = df.groupBy(*self.keys, SLICE_COLUMN).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        carryover_cols = [
            agg.aggregate(F.col(name))
            .over(_build_window_frame(self.keys, [SLICE_COLUMN], agg))
            .alias(f"carried_{name}")
            for name, agg in aggregates.items()
        ]
        has_carryover = reduce(
            or_, [F.col(f"carried_{name}").isNotNull() for name in aggregates]
        )
        return slice_totals.select(*self.keys, SLICE_COLUMN, *carryover_cols).filter(
            has_carryover
        )


def largest_group(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 if the DataFrame is empty."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def _build_window_frame(
    partition_cols: Sequence[str], order_cols: Sequence[str], agg: RunningAggregate
) -> WindowSpec:
    direction = F.asc if agg.looks_back else F.desc
    window = Window.partitionBy(*partition_cols).orderBy(
        *[direction(name) for name in order_cols]
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)
