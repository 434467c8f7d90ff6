"""Pack tokenized documents into fixed-capacity sequences using an island-model genetic algorithm.

Pieces are hash-partitioned into shards of bounded size, so all shards have a similar length distribution. Several
islands evolve packings of each shard in separate tasks. After each epoch, every island's best packing migrates to the
next island in a ring topology. A shard is finished once an island reaches the lower bound on its sequence count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.frames import (
    left_join_results,
    limit_arrow_batches,
    with_memory_release,
    temp_column_name,
    repartition_for_compute,
    working_tables,
)
from quotelake.llm.genetic import Island
from quotelake.llm.vocabularies import broadcast_tokenizer
from quotelake.llm.words import binary_array, concat_ranges, slices
from quotelake.runtime import materialize


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian uint32 token ids. A null or
    empty text yields only ``eos_id``. Every row produces its own pieces, even if its id is null or duplicated.
    Other columns are ignored.
    """
    limit_arrow_batches(documents.sparkSession)
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, bounds = tokenizer.value.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            counts = -(-np.diff(bounds) // capacity)
            doc_indices = np.repeat(np.arange(len(counts)), counts)
            piece_indices = concat_ranges(np.zeros_like(counts), counts)
            piece_bounds = np.append(
                bounds[doc_indices] + piece_indices * capacity, len(ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_bounds),
                "ids": binary_array(ids, piece_bounds * 4),
            }
            yield pa.record_batch(columns)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        with_memory_release(tokenize_and_split),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _evolve_islands(
    islands: DataFrame, capacity: int, births: int, epoch: int
) -> DataFrame:
    """Evolve each island for one epoch, adding its best packing's ``bins`` and whether that meets the lower bound."""

    def evolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch[index : index + 1] for index in range(len(batch))):
                rng = np.random.default_rng(
                    [row["shard"][0].as_py(), row["island"][0].as_py(), epoch]
                )
                island = Island(row["lengths"].flatten().to_numpy(), capacity, rng)
                initial_population = [
                    np.array(packing.values) for packing in row["population"].flatten()
                ]
                population = island.evolve(initial_population, births)
                num_bins = island.cost(population[0])[0]
                columns = {
                    "population": pa.array(
                        [population], pa.list_(pa.list_(pa.int32()))
                    ),
                    "bins": [num_bins],
                    "optimal": [num_bins == island.fewest_bins],
                }
                yield pa.record_batch(
                    {name: row[name] for name in ("shard", "island", "lengths")}
                    | columns
                )

    schema = "shard long, island int, lengths array<long>, population array<array<int>>, bins long, optimal boolean"
    return repartition_for_compute(islands, "shard", "island").mapInArrow(
        with_memory_release(evolve), schema
    )


def _migrate_elites(evolved: DataFrame, islands: int) -> DataFrame:
    """Return the islands of unfinished shards, adding the previous island's elite to each population."""
    unfinished = evolved.join(
        evolved.filter("optimal").select("shard"), "shard", "left_anti"
    )
    next_island = ((F.col("island") + 1) % islands).alias("island")
    elites = unfinished.select(
        "shard", next_island, F.slice("population", 1, 1).alias("elite")
    )
    joined = unfinished.join(elites, ["shard", "island"])
    return joined.select(
        "shard",
        "island",
        "lengths",
        F.concat("population", "elite").alias("population"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    shard_size: int = 8192,
    islands: int = 4,
    epochs: int = 4,
    births: int = 50,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` so that no sequence's total ``length`` exceeds ``capacity``.

    Existing columns with those names are overwritten; all others are preserved. Each row is a separate piece, so
    duplicate rows are each packed. A length outside 1 to ``capacity`` raises a ValueError. Each island produces up to
    ``births`` offspring per epoch for up to ``epochs`` epochs; sharding adds at most about one sequence per shard.
    Ties between placements go to the first, and ties between packings to the lexicographically smallest bin
    assignment. Empty input gives empty output.
    """
    key_column = temp_column_name()
    with working_tables(pieces.sparkSession, "packing") as persist_result:
        pieces = persist_result(
            pieces.withColumn(key_column, F.monotonically_increasing_id())
        )
        items = pieces.select(
            F.col(key_column).alias("key"), F.col("length").cast("long")
        )
        is_partial = F.col("length") < capacity
        is_invalid = ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
        num_partial, num_invalid = items.agg(
            F.count_if(is_partial), F.count_if(is_invalid)
        ).first()
        if num_invalid:
            raise ValueError(
                f"{num_invalid} pieces have no length from 1 to {capacity}"
            )
        shard = F.pmod(F.xxhash64("key"), F.lit(num_partial // shard_size + 1)).alias(
            "shard"
        )
        sorted_items = F.sort_array(F.collect_list(F.struct("key", "length"))).alias(
            "items"
        )
        shards = materialize(
            items.filter(is_partial).groupBy(shard).agg(sorted_items), "shards"
        )

        initial_islands = shards.select(
            "shard",
            F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
            F.col("items.length").alias("lengths"),
            F.array().cast("array<array<int>>").alias("population"),
        )
        history = evolved = materialize(
            _evolve_islands(initial_islands, capacity, births, 0), "islands"
        )
        for epoch in range(1, epochs):
            if (
                evolved.groupBy("shard")
                .agg(F.bool_or("optimal").alias("done"))
                .filter("not done")
                .isEmpty()
            ):
                break
            evolved = materialize(
                _evolve_islands(
                    _migrate_elites(evolved, islands), capacity, births, epoch
                ),
                "islands",
            )
            history = history.union(evolved)

        elite = F.struct("bins", F.col("population")[0].alias("bin"))
        best_packings = history.groupBy("shard").agg(F.min(elite)["bin"].alias("bin"))
        bin_assignments = shards.join(best_packings, "shard").select(
            "shard", F.inline(F.arrays_zip("items", "bin"))
        )
        sequence_window = Window.partitionBy("shard", "bin").orderBy("items.key")
        partial_placements = bin_assignments.select(
            "items.key",
            F.first("items.key").over(sequence_window).alias("sequence_id"),
            (F.sum("items.length").over(sequence_window) - F.col("items.length")).alias(
                "offset"
            ),
        )
        full_placements = items.filter(~is_partial).select(
            "key",
            F.col("key").alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
        )
        return left_join_results(
            pieces,
            F.col(key_column),
            persist_result(partial_placements.union(full_placements)),
        ).drop(key_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, offsets)``: the token ids concatenated in order, and each piece's start offset."""
    parts = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return parts.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )
