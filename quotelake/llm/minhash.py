"""Near-duplicate detection using an LSH forest over MinHash signatures (Bawa et al., 2005).

Documents with identical shingle sets are deduplicated first. Each tree of the forest then sorts the signatures,
rotated by its own offset, and generates candidates in two ways:

1. Longest-common-prefix neighbours. These connect a cluster of any size with about one edge per document.
2. Regions (prefix buckets) that still span several components. A region uses the shortest prefix possible, extended
   only while it has too many outsiders: members outside its largest component. Outsiders are compared with all members.

Extending a prefix can separate similar pairs, so members of oversized root regions also go through an exact join
with prefix, length and positional filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection").

Candidate pairs are never materialized. Each document is shuffled to its few candidate groups, where a matrix product
computes the exact intersection sizes of the full shingle sets and only a spanning forest is emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    with_memory_release,
    working_tables,
)
from quotelake.llm.tiles import map_tiles, union_components
from quotelake.llm.words import (
    binary_array,
    sizes_to_bounds,
    list_array,
    mix64,
    concat_ranges,
    run_starts,
    sequence_hashes,
    slices,
    split_words,
    to_utf8_buffers,
)
from quotelake.operators.components import connected_components
from quotelake.operators.joins import prepare_for_join
from quotelake.runtime import materialize

TREES, ROOT_DEPTH, SORTED_DEPTH = 32, 4, 8
SIGNATURE_LENGTH = TREES * ROOT_DEPTH
REGION_DEPTHS = (5, 6, 7, 8, 10, 12, 16, 24, 32, 64, SIGNATURE_LENGTH)
_BLOCK_DOCUMENTS = 512
_BLOCK_BYTES = 4 << 20
_COLUMNS_AT_ONCE = 1024
_SEEDS = mix64(np.arange(1, 2 * SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(
    np.uint32
).reshape(SIGNATURE_LENGTH, 2) | np.uint32(1)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    shingles = sequence_hashes(hashes, shingle_words)
    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count >= shingle_words:
            sorted_shingles = np.sort(
                shingles[start : start + count - shingle_words + 1]
            )
            shingle_sets.append(sorted_shingles[run_starts(sorted_shingles)])
        else:
            shingle_sets.append(
                sequence_hashes(hashes[start : start + count], count)[:1]
            )
    return shingle_sets


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set hash and signature of 16-bit MinHash values."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 512 << 10):
            sets = build_shingle_sets(batch["text"], shingle_words)
            sizes = np.array([len(shingle_set) for shingle_set in sets], np.int64)
            shingles = np.concatenate(sets)
            non_empty = sizes > 0
            starts = sizes_to_bounds(sizes)[:-1][non_empty]
            keys = np.zeros((len(sets), 2), np.uint64)
            min_hashes = np.zeros((len(sets), SIGNATURE_LENGTH), np.uint64)
            keys[non_empty] = np.add.reduceat(
                np.column_stack([shingles, mix64(shingles)]), starts
            )
            hashes32 = shingles.astype(np.uint32)
            for index, (mask, factor) in enumerate(_SEEDS):
                min_hashes[non_empty, index] = np.minimum.reduceat(
                    (hashes32 ^ mask) * factor, starts
                )
            row_bounds = np.arange(len(sets) + 1)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "set_key": binary_array(keys, row_bounds * 16),
                "signature": binary_array(
                    mix64(min_hashes).astype(np.uint16),
                    row_bounds * 2 * SIGNATURE_LENGTH,
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        with_memory_release(compute_batch_signatures),
        "doc_id long, n_shingles long, set_key binary, signature binary",
    )


def _signature_prefix(depth: int | Column) -> Column:
    """Return the first ``depth`` MinHash values of ``signature``, rotated by the offset of ``tree``."""
    return F.substring(
        F.concat("signature", "signature"),
        F.col("tree") * 2 * ROOT_DEPTH + 1,
        depth * 2,
    )


def _find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the minimum id in each document's root region, and in its deepest region that contains a lower id.

    Expects sorted labels. Singleton root regions are dropped, unless they may continue in another batch.
    """
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        trees = batch["tree"].to_numpy()
        labels = np.frombuffer(b"".join(batch["label"].to_pylist()), np.uint16).reshape(
            -1, SORTED_DEPTH
        )
        nearest = ids.copy()
        depths = np.zeros(len(ids), np.int32)
        for depth in range(ROOT_DEPTH, SORTED_DEPTH + 1):
            starts = run_starts(trees, *labels.T[:depth])
            sizes = np.diff(starts, append=len(ids))
            min_ids = np.repeat(np.minimum.reduceat(ids, starts), sizes)
            nearest[min_ids < ids], depths[min_ids < ids] = (
                min_ids[min_ids < ids],
                depth,
            )
            if depth == ROOT_DEPTH:
                hubs = min_ids
                keep_mask = np.repeat(sizes > 1, sizes)
        keep_mask[[0, -1]] = True
        roots = labels[:, :ROOT_DEPTH].copy().view(np.int64).ravel()
        columns = {
            "doc_id": ids,
            "tree": trees,
            "root": roots,
            "hub": hubs,
            "nearest": nearest,
            "depth": depths,
        }
        yield pa.record_batch(columns).filter(keep_mask)


def _build_lsh_forest(distinct_sets: DataFrame) -> DataFrame:
    """Build the trees by sorting signature prefixes. Range partitioning spreads a skewed region across tasks."""
    trees = distinct_sets.select(
        "doc_id",
        "signature",
        F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"),
    )
    sort_keys = ("tree", "label", "doc_id")
    partitioned = trees.select(
        "doc_id", "tree", _signature_prefix(SORTED_DEPTH).alias("label")
    ).repartitionByRange(*sort_keys)
    schema = "doc_id long, tree int, root long, hub long, nearest long, depth int"
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        with_memory_release(_find_neighbours), schema
    )


def _build_neighbour_groups(forest: DataFrame) -> DataFrame:
    """Return ``(group, doc_id, at_home)``, assigning each document to the groups of its two best neighbours."""
    best_neighbours = F.array(
        F.min("hub"), F.max_by("nearest", F.struct("depth", "tree"))
    )
    neighbours = (
        forest.filter(F.col("depth") > 0)
        .groupBy("doc_id")
        .agg(best_neighbours.alias("hosts"))
    )
    assignments = neighbours.select(F.explode("hosts").alias("group"), "doc_id")
    members = assignments.select(
        "group", F.explode(F.array("group", "doc_id")).alias("doc_id")
    ).distinct()
    return members.withColumn("at_home", F.col("group") == F.col("doc_id"))


def _with_region_stats(members: DataFrame) -> DataFrame:
    """Add each ``region``'s minimum id, largest component and outsider count, dropping single-component regions."""
    component_stats = members.groupBy("region", "component").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("group")
    )
    region_stats = component_stats.groupBy("region").agg(
        F.min("group").alias("group"),
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return members.join(
        prepare_for_join(region_stats.filter(F.col("outsiders") > 0)), "region"
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _build_root_regions(forest: DataFrame, components: DataFrame) -> DataFrame:
    members = forest.select(
        "doc_id", "tree", F.xxhash64("tree", "root").alias("region")
    )
    return _with_region_stats(_with_components(members, components))


def _build_region_groups(
    root_regions: DataFrame, distinct_sets: DataFrame, capacity: int
) -> DataFrame:
    """Return ``(group, doc_id, at_home)`` for the shallowest regions with between 1 and ``capacity`` outsiders.

    Regions from different trees that share a minimum id overlap heavily, so they are merged into one group.
    """
    within_capacity = F.col("outsiders") <= capacity
    regions = root_regions.filter(within_capacity)
    oversized = root_regions.filter(~within_capacity)
    if not oversized.isEmpty():
        with_signatures = oversized.join(
            distinct_sets.select("doc_id", "signature"), "doc_id"
        )
        subregions = with_signatures.withColumn(
            "depth", F.explode(F.lit(list(REGION_DEPTHS)))
        ).select(
            "doc_id",
            "tree",
            "component",
            "depth",
            F.xxhash64("tree", _signature_prefix(F.col("depth"))).alias("region"),
        )
        eligible = _with_region_stats(subregions).filter(
            within_capacity | (F.col("depth") == SIGNATURE_LENGTH)
        )
        shallowest = F.min_by(F.struct(*root_regions.columns), "depth").alias("member")
        regions = regions.unionByName(
            eligible.groupBy("doc_id", "tree").agg(shallowest).select("member.*")
        )
    return regions.groupBy("group", "doc_id").agg(
        F.bool_or(F.col("component") != F.col("largest")).alias("at_home")
    )


def _select_prefix_shingles(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return ``(doc_id, region, n_shingles, reach)`` for each shingle that could be the rarest a similar pair shares.

    ``reach`` is the positional filter bound: the largest set size the document can match using that shingle and
    its more frequent ones.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            shingles = list_array(
                np.concatenate(sets).view(np.int64),
                sizes_to_bounds([len(shingle_set) for shingle_set in sets]),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    shingle_sets = materialize(
        texts.mapInArrow(
            with_memory_release(shingle_batches), "doc_id long, shingles array<long>"
        ),
        "sets",
    )
    with_sizes = shingle_sets.withColumn("n_shingles", F.size("shingles").cast("long"))
    postings = with_sizes.select(
        "doc_id", "n_shingles", F.explode("shingles").alias("region")
    )
    shared_postings = postings.join(
        prepare_for_join(postings.groupBy("region").count().filter(F.col("count") > 1)),
        "region",
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("doc_id").orderBy(F.desc("count"), "region"))
        .cast("long")
    )
    set_size = F.col("n_shingles")
    prefix_shingles = shared_postings.withColumn("left", suffix_length).filter(
        100 * F.col("left") >= percent * set_size
    )
    max_match_size = F.floor((100 + percent) * F.col("left") / percent) - set_size
    return prefix_shingles.select(
        "doc_id", "region", "n_shingles", max_match_size.alias("reach")
    )


def _build_prefix_filter_groups(
    texts: DataFrame, components: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return candidate groups ``(group, doc_id, at_home)`` covering every similar pair that spans two components.

    At a pair's rarest shared shingle, the smaller set has ``reach >= n_shingles``, and at least one document is an
    outsider. Either condition therefore suffices for ``at_home``, and each shingle uses the more selective one.
    """
    prefix_shingles = materialize(
        _select_prefix_shingles(texts, shingle_words, percent), "rarest"
    )
    can_be_smaller = F.col("reach") >= F.col("n_shingles")
    smaller_by_region = prefix_shingles.filter(can_be_smaller).groupBy("region")
    bounds = smaller_by_region.agg(
        F.min("n_shingles").alias("least"), F.count("*").alias("smaller")
    )
    candidates = prefix_shingles.join(prepare_for_join(bounds), "region").filter(
        F.col("reach") >= F.col("least")
    )
    members = _with_region_stats(
        materialize(_with_components(candidates, components), "reaching")
    )
    is_probe = F.when(F.col("smaller") < F.col("outsiders"), can_be_smaller).otherwise(
        F.col("component") != F.col("largest")
    )
    return members.groupBy("group", "doc_id").agg(F.bool_or(is_probe).alias("at_home"))


def intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. Only off-diagonal entries are meaningful.

    Shingles that occur in exactly the same sets are collapsed into one weighted column of the incidence matrix.
    """
    order = np.argsort(shingles)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts = run_starts(shingles[order])
    doc_freqs = np.diff(starts, append=len(order))
    shared = np.flatnonzero(doc_freqs > 1)
    posting_hashes = np.add.reduceat(
        mix64(set_indices.astype(np.uint64) + np.uint64(1)), starts
    )[shared]
    _, representatives, weights = np.unique(
        posting_hashes, return_index=True, return_counts=True
    )
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(representatives), _COLUMNS_AT_ONCE):
        chunk = slice(start, start + _COLUMNS_AT_ONCE)
        columns = shared[representatives[chunk]]
        incidence = np.zeros((len(sizes), len(columns)))
        rows = set_indices[concat_ranges(starts[columns], doc_freqs[columns])]
        incidence[rows, np.repeat(np.arange(len(columns)), doc_freqs[columns])] = 1
        intersections += incidence * weights[chunk] @ incidence.T
    return intersections


def _verify_candidates(
    members: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return ``(left, right)`` edges of a spanning forest of each group's matches, by exact Jaccard similarity."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [
                shingle_set.tobytes()
                for shingle_set in build_shingle_sets(batch["text"], shingle_words)
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": pa.array(sets, pa.binary())}
            )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        data, bounds = to_utf8_buffers(tile["shingles"].combine_chunks())
        ids = tile["doc_id"].to_numpy()
        sizes = np.diff(bounds) // 8
        intersections = intersection_sizes(data.view(np.uint64), sizes)
        adjacency = np.triu(
            (100 + percent) * intersections >= percent * (sizes[:, None] + sizes), 1
        )
        roots = ids[union_components(np.arange(len(ids)), *adjacency.nonzero())]
        return pa.table({"left": ids[roots != ids], "right": roots[roots != ids]})

    members = materialize(members, "candidates")
    candidate_texts = texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    with_shingles = candidate_texts.mapInArrow(
        with_memory_release(shingle_batches), "doc_id long, shingles binary"
    ).join(members, "doc_id")
    block_fraction = F.least(
        F.greatest(F.length("shingles") / _BLOCK_BYTES, F.lit(1 / _BLOCK_DOCUMENTS)),
        F.lit(1.0),
    )
    edges = map_tiles(
        materialize(with_shingles, "sets"),
        ["group"],
        "doc_id",
        block_fraction,
        find_tile_edges,
        "left long, right long",
    )
    return materialize(edges, "links")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    region_capacity: int = 1024,
) -> DataFrame:
    """Cluster documents by Jaccard similarity of at least ``percent``.

    Returns ``(doc_id, n_shingles, component_id, kept)``. Text is split on ASCII whitespace, with A-Z lowercased.
    ``component_id`` is the minimum id in the connected component, and that document is marked ``kept``. A pair at
    80% similarity has a 1 in 20 million chance of sharing no root region. ``region_capacity`` is the outsider count
    above which a region is split on a longer prefix. It only affects performance: every similar pair within a root
    region is found.

    A null or blank text has an empty shingle set and matches nothing. Rows are deduplicated by id, keeping the
    maximum text. A row with a null id is kept, with a null component. Other columns are ignored.
    """
    texts = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    with working_tables(documents.sparkSession, "near-duplicates") as persist_result:
        signatures = materialize(
            _compute_signatures(texts, shingle_words), "signatures"
        )
        valid_signatures = signatures.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        representatives = valid_signatures.groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
        )
        distinct_sets = materialize(representatives, "sets")
        forest = materialize(_build_lsh_forest(distinct_sets), "forest")

        edges = _verify_candidates(
            _build_neighbour_groups(forest), texts, shingle_words, percent
        )
        components = connected_components(edges, "left", "right")

        def merge_components(components: DataFrame, candidates: DataFrame) -> DataFrame:
            edges = _verify_candidates(candidates, texts, shingle_words, percent)
            return (
                components
                if edges.isEmpty()
                else connected_components(edges.union(components), "left", "right")
            )

        root_regions = materialize(_build_root_regions(forest, components), "regions")
        components = merge_components(
            components,
            _build_region_groups(root_regions, distinct_sets, region_capacity),
        )
        overflow_ids = root_regions.filter(F.col("outsiders") > region_capacity).select(
            "doc_id"
        )
        if not overflow_ids.isEmpty():
            overflow_texts = texts.join(
                broadcast_if_small(overflow_ids), "doc_id", "left_semi"
            )
            components = merge_components(
                components,
                _build_prefix_filter_groups(
                    overflow_texts, components, shingle_words, percent
                ),
            )

        groups = distinct_sets.join(components.toDF("doc_id", "root"), "doc_id", "left")
        groups = prepare_for_join(
            groups.select("set_key", F.coalesce("root", "doc_id").alias("component_id"))
        )
        component_id = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")
        )
        labelled = signatures.join(groups, "set_key", "left").select(
            "doc_id", "n_shingles", component_id.alias("component_id")
        )
        return persist_result(
            labelled.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one document per cluster found by ``near_duplicate_groups``, preserving all columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    duplicate_ids = (
        near_duplicate_groups(documents, shingle_words, percent)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return documents.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select(documents["*"])
