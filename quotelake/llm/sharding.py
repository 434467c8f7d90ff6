"""Shuffle a corpus reproducibly into shards of equal row counts, with built-in functions only.

Rows are numbered in id order, and a keyed Feistel network permutes the numbers (Black and Rogaway, 2002). A row's
shuffled position depends only on its row number, the row count and the seed, so the shuffle needs no sort by a
random key, and the inverse permutation gives the row at any position.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.frames import working_tables

ROUNDS = 6
# monotonically_increasing_id() stores a row's position in its partition in these low bits, and the partition id above.
_POSITION_BITS = 33


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation of ``range(size)``, determined by ``seed``.

    The Feistel network permutes the cells of the smallest near-square grid with at least ``size`` cells. Out-of-range
    results are re-encrypted until they are in range (cycle walking), which takes at most ``longest_walk`` steps.
    """

    size: int
    seed: int
    longest_walk: int

    @classmethod
    def of(cls, spark: SparkSession, size: int, seed: int = 0) -> Permutation:
        """Build a permutation, doubling ``longest_walk`` until every cycle walk ends in range.

        Walks start in the padding cells, of which there are fewer than ``sqrt(size)``. Padding cells that no in-range
        value maps to are skipped, because they may lie on a cycle made up entirely of padding cells.
        """
        permutation = cls(size, seed, longest_walk=4)
        cell = F.col("id")
        padding_cells = spark.range(size, math.prod(permutation._grid), numPartitions=1)
        walk_inputs = padding_cells.select(
            permutation._decipher(cell).alias("id")
        ).filter(cell < size)
        while walk_inputs.agg(F.count_if(permutation.place_of(cell) >= size)).first()[
            0
        ]:
            permutation = cls(size, seed, 2 * permutation.longest_walk)
        return permutation

    def place_of(self, row_number: Column) -> Column:
        """Return the shuffled position of ``row_number``."""
        return self._walk(row_number, self._encipher)

    def number_at(self, position: Column) -> Column:
        """Return the original row number at a shuffled ``position``."""
        return self._walk(position, self._decipher)

    @property
    def _grid(self) -> tuple[int, int]:
        width = math.isqrt(max(self.size - 1, 0)) + 1
        return max(-(-self.size // width), 1), width

    def _walk(self, start: Column, step: Callable[[Column], Column]) -> Column:
        def step_if_out_of_range(cell: Column, _: Column) -> Column:
            return F.when(cell < self.size, cell).otherwise(step(cell))

        return F.aggregate(
            F.array_repeat(F.lit(0), self.longest_walk),
            step(start.cast("long")),
            step_if_out_of_range,
        )

    def _encipher(self, cell: Column) -> Column:
        return self._through_rounds(cell, list(range(ROUNDS)), 1)

    def _decipher(self, cell: Column) -> Column:
        return self._through_rounds(cell, list(reversed(range(ROUNDS))), -1)

    def _through_rounds(
        self, cell: Column, rounds: list[int], direction: int
    ) -> Column:
        """Apply Feistel rounds, alternately shifting a cell's row and column by a hash of the other coordinate."""
        height, width = self._grid

        def apply_round(cell: Column, round_index: Column) -> Column:
            def shift_half(half: Column, other: Column, modulus: int) -> Column:
                shift = F.pmod(
                    F.xxhash64(
                        F.lit(self.seed).cast("long"), round_index.cast("long"), other
                    ),
                    F.lit(modulus),
                )
                return F.pmod(half + direction * shift, F.lit(modulus))

            row, column = _div(cell, width), cell % width
            new_row = shift_half(row, column, height)
            new_column = shift_half(column, row, width)
            return F.when(round_index % 2 == 0, new_row * width + column).otherwise(
                row * width + new_column
            )

        return F.aggregate(F.lit(rounds), cell, apply_round)


def _assign_row_numbers(documents: DataFrame, id_column: str) -> tuple[DataFrame, int]:
    """Return each ``document`` as a struct with a zero-based ``row_number``, and the total row count.

    Each task numbers one range of ids. Range boundaries are sampled, so the partitions are materialized, but the row
    numbers don't depend on them. Including the source partition id lets identical rows be split across ranges.
    """
    document = F.struct("*")
    sort_keys = {
        "id": F.col(id_column),
        "content": F.xxhash64(document.cast("string")),
        "origin": F.spark_partition_id(),
    }
    keyed = documents.select(
        document.alias("document"),
        *[column.alias(name) for name, column in sort_keys.items()],
    )
    partitioned = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with working_tables(documents.sparkSession, "shards") as materialize:
        staged = materialize(
            partitioned.select(
                "document", F.monotonically_increasing_id().alias("serial")
            )
        )
    staged = staged.withColumn("range", F.shiftright("serial", _POSITION_BITS))
    # This unpartitioned window only processes one row per shuffle partition.
    offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = F.broadcast(
        staged.groupBy("range").count().select("range", offset.alias("offset"))
    )
    row_number = F.col("offset") + F.col("serial") % (1 << _POSITION_BITS)
    return (
        staged.join(offsets, "range").select(
            "document", row_number.alias("row_number")
        ),
        staged.count(),
    )


def assign_shards(
    documents: DataFrame, num_shards: int, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` (position within the shard), all zero-based and contiguous.

    Position ``p`` of the ``Permutation`` maps to slot ``p div num_shards`` of shard ``p mod num_shards``, so shard row
    counts differ by at most one. The result depends on the rows and the seed, not on input order or partitioning.

    Every row gets its own position, including duplicate rows and texts. Null ids are numbered first, and ties on id
    are broken by a hash of all columns. Texts may be null, empty or of any length. The new columns replace any of the
    same names, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered, row_count = _assign_row_numbers(documents, id_column)
    permutation = Permutation.of(documents.sparkSession, row_count, seed)
    permuted = numbered.withColumn("place", permutation.place_of(F.col("row_number")))
    shard = (F.col("place") % num_shards).cast("int")
    slot = _div(F.col("place"), num_shards)
    passthrough_columns = [
        name
        for name in documents.columns
        if name.lower() not in ("row_number", "shard", "slot")
    ]
    fields = [F.col("document")[name].alias(name) for name in passthrough_columns]
    return permuted.select(
        *fields, "row_number", shard.alias("shard"), slot.alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new folder, partitioned by shard. Reading a shard's files in name order gives slot order.

    A shard may be far too large for one task, so each is range-partitioned by slot.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
