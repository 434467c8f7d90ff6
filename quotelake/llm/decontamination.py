"""Detect benchmark contamination using SimHash over item-sized sliding windows, in pure Spark SQL expressions.

Each text is represented as a set of word shingles, weighted by character count (capped at 63) to downweight runs of
short words. Benchmark items and windows with the same number of shingles get a 64-bit SimHash (Charikar, 2002).
Fingerprints are split into blocks. Any two within the Hamming radius must nearly match in at least one block (Norouzi
et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012), so an equi-join finds all such pairs.
Candidates are then verified with the exact weighted cosine similarity.

A prefilter skips windows whose weighted overlap with the benchmark's shingles is provably too small for a match. It
does not identify which item a window matches. A few similar pairs fall outside the radius by chance. These are
recovered by joining on each item's rarest shingles, so the result equals a brute-force comparison of every window.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.frames import (
    left_join_results,
    broadcast_if_small,
    content_key,
    temp_column_name,
    working_tables,
)
from quotelake.runtime import materialize

BITS, BLOCKS = 64, 5
_BLOCK_WIDTH = -(-BITS // BLOCKS)
_WEIGHT_MASK = 63
# With 8 item words per shingle word, changing one word affects at most a seventh of the shingles.
_ITEM_WORDS_PER_SHINGLE_WORD = 8


def _tokenize(text_column: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text_column, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _shingle_starts(words: Column, shingle_words: int | Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))


def _shingle_hash(*words: Column) -> Column:
    """Hash a shingle. The result is the same for separate word columns and for a single array column."""
    return F.xxhash64(*words).bitwiseAND(~_WEIGHT_MASK)


def _weighted_shingles(words: Column, shingle_words: int | Column) -> Column:
    """Encode the distinct shingles as longs, with the hash in the high bits and the weight in the low bits."""

    def encode_shingle(shingle: Column) -> Column:
        return _shingle_hash(shingle).bitwiseOR(
            F.least(F.length(F.array_join(shingle, "")), F.lit(_WEIGHT_MASK))
        )

    shingles = F.transform(
        _shingle_starts(words, shingle_words),
        lambda start: F.slice(words, start + 1, shingle_words),
    )
    return F.array_distinct(F.transform(shingles, encode_shingle))


def _with_terms(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``words`` with the ``terms`` to compare. If those are shortened, ``anchors`` holds the full shingles.

    Term length depends on the item's ``size``, even for a window truncated by the end of its text.
    """
    words = F.col("words")
    max_words = F.greatest(
        ((F.col("size") + shingle_words) / _ITEM_WORDS_PER_SHINGLE_WORD).cast("int"),
        F.lit(2),
    )
    terms = _weighted_shingles(words, F.least(max_words, F.lit(shingle_words)))
    anchors = F.when(
        max_words < shingle_words, _weighted_shingles(words, shingle_words)
    )
    return df.withColumns({"terms": terms, "anchors": anchors}).drop("words")


def _weight(term: Column) -> Column:
    return term.bitwiseAND(_WEIGHT_MASK)


def _squared_norm(terms: Column | str) -> Column:
    return F.aggregate(
        terms,
        F.lit(0).cast("long"),
        lambda acc, term: acc + _weight(term) * _weight(term),
    )


def _with_fingerprint(df: DataFrame) -> DataFrame:
    """Add the SimHash of ``terms``. Each bit is a weighted majority vote over that bit of the term hashes."""
    votes = F.transform(
        "terms",
        lambda term: F.struct(
            F.xxhash64(term).alias("bits"), _weight(term).alias("weight")
        ),
    )

    def append_bit(fingerprint: Column, bit: Column) -> Column:
        def add_vote(acc: Column, vote: Column) -> Column:
            return acc + F.when(
                F.getbit(vote["bits"], bit) == 1, vote["weight"]
            ).otherwise(-vote["weight"])

        is_set = F.aggregate("votes", F.lit(0).cast("long"), add_vote) > 0
        return F.shiftleft(fingerprint, 1).bitwiseOR(is_set.cast("long"))

    fingerprint = F.aggregate(
        F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), append_bit
    )
    # Wrapping the votes in a generator makes Spark evaluate them once per row instead of once per bit.
    with_votes = df.select("*", F.explode(F.array(votes)).alias("votes"))
    return with_votes.withColumn("fingerprint", fingerprint).drop("votes")


def _extract_block(bits: Column, block: int) -> Column:
    return F.shiftrightunsigned(bits, block * _BLOCK_WIDTH).bitwiseAND(
        (1 << _BLOCK_WIDTH) - 1
    )


def _explode_blocks() -> Column:
    values = [_extract_block(F.col("fingerprint"), block) for block in range(BLOCKS)]
    return F.posexplode(F.array(*values)).alias("block", "value")


def join_by_hamming_distance(
    probes: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Join rows of equal ``size`` whose ``fingerprint`` differs in at most ``radius`` bits, returning each pair once.

    Every such pair has a block that differs in at most ``radius // BLOCKS`` bits, so ``indexed`` is expanded to all
    block variants within that distance.
    """
    block_radius = radius // BLOCKS
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(block_radius + 1)
        for bits in combinations(range(_BLOCK_WIDTH), n)
    ]
    variants = indexed.select("*", _explode_blocks()).withColumn(
        "flip", F.explode(F.expr(f"array({str(flip_masks)[1:-1]})"))
    )
    index = variants.withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop(
        "flip"
    )
    index = broadcast_if_small(
        index.withColumnRenamed("fingerprint", "other"),
        indexed.count() * BLOCKS * len(flip_masks),
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("other"))
    first_matching_block = F.coalesce(
        *[
            F.when(F.bit_count(_extract_block(diff_bits, n)) <= block_radius, n)
            for n in range(BLOCKS)
        ]
    )
    joined = probes.select("*", _explode_blocks()).join(
        index, ["size", "block", "value"]
    )
    is_first_match = (F.bit_count(diff_bits) <= radius) & (
        F.col("block") == first_matching_block
    )
    return joined.filter(is_first_match).drop("block", "value", "other")


def _deduplicate_items(tokenized_items: DataFrame, shingle_words: int) -> DataFrame:
    """Return one fingerprinted row per distinct word sequence, with its minimum item id and item count."""
    items = tokenized_items.groupBy("words").agg(
        F.min("item_id").alias("item_id"), F.count("*").alias("copies")
    )
    num_shingles = F.size(_shingle_starts(F.col("words"), shingle_words))
    shingled_items = _with_terms(
        items.withColumns({"item": F.xxhash64("words"), "size": num_shingles}),
        shingle_words,
    )
    return _with_fingerprint(shingled_items).withColumn("norm", _squared_norm("terms"))


def _min_overlap(threshold: float) -> Column:
    """Return the minimum weighted overlap for a match: ``threshold`` squared times the item's squared norm."""
    return F.col("norm") * threshold**2 - 1e-6


def _find_candidate_windows(
    texts: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``(key, windows)`` for windows that meet a same-size item's minimum overlap or contain an anchor of it."""
    required_overlap = F.when(
        F.col("anchors").isNull(), _min_overlap(threshold)
    ).otherwise(1)
    min_overlap_by_size = items.groupBy("size").agg(
        F.min(required_overlap).alias("needed")
    )
    full_shingles = items.select(
        "size", F.explode(F.coalesce("anchors", "terms")).alias("term")
    )
    shingles = full_shingles.distinct().join(min_overlap_by_size, "size")
    term = F.col("term")
    weights = shingles.select(
        (term - _weight(term)).alias("shingle"),
        (_weight(term) ** 2).alias("mass"),
        "size",
        "needed",
    )
    tokenized = texts.select("key", _tokenize("text").alias("words"))
    positions = tokenized.select(
        "key",
        "words",
        F.explode(_shingle_starts(F.col("words"), shingle_words)).alias("place"),
    )
    shingle = _shingle_hash(
        *[F.get("words", F.col("place") + offset) for offset in range(shingle_words)]
    )
    hashed = positions.select("key", "place", shingle.alias("shingle"))
    hits = (
        hashed.join(broadcast_if_small(materialize(weights, "shingles")), "shingle")
        .drop("shingle")
        .distinct()
    )
    starts = F.sequence(
        F.greatest(F.col("place") - F.col("size") + 1, F.lit(0)), "place"
    )
    windows = (
        hits.withColumn("start", F.explode(starts))
        .groupBy("key", "size", "start", "needed")
        .sum("mass")
    )
    candidates = windows.filter(F.col("sum(mass)") >= F.col("needed"))
    return candidates.groupBy("key").agg(
        F.collect_list(F.struct("size", "start")).alias("windows")
    )


def _find_candidates_beyond_radius(
    windows: DataFrame, items: DataFrame, threshold: float, radius: int
) -> DataFrame:
    """Pair each window with every ``item`` that could still match despite being outside the Hamming radius.

    Uses prefix filtering: an item's most frequent terms are excluded from the join as long as they cannot reach the
    minimum overlap on their own.
    """
    terms = items.select(
        "item",
        "size",
        "norm",
        F.col("fingerprint").alias("other"),
        F.explode("terms").alias("term"),
    )
    with_counts = terms.join(terms.groupBy("size", "term").count(), ["size", "term"])
    cumulative_mass = F.sum(_weight(F.col("term")) ** 2).over(
        Window.partitionBy("item").orderBy(F.desc("count"), "term")
    )
    rare_terms = with_counts.withColumn("mass", cumulative_mass).filter(
        F.col("mass") >= _min_overlap(threshold)
    )
    index = broadcast_if_small(
        materialize(rare_terms.select("size", "term", "item", "other"), "rarest")
    )
    window_keys = ["key", "size", "start"]
    term_matches = windows.select(
        *window_keys, "fingerprint", F.explode("terms").alias("term")
    ).join(index, ["size", "term"])
    beyond_radius = term_matches.filter(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) > radius
    )
    return windows.join(
        beyond_radius.select(*window_keys, "item").distinct(), window_keys
    )


def _match_benchmark_items(
    texts: DataFrame,
    tokenized_items: DataFrame,
    shingle_words: int,
    threshold: float,
    radius: int,
) -> DataFrame:
    items = materialize(_deduplicate_items(tokenized_items, shingle_words), "items")
    candidate_windows = materialize(
        _find_candidate_windows(texts, items, shingle_words, threshold), "windows"
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_windows.select("key")), "key", "left_semi"
    ).dropDuplicates(["key"])
    tokenized = candidate_texts.join(candidate_windows, "key").select(
        "key", _tokenize("text").alias("words"), "windows"
    )
    windows = tokenized.select("key", "words", F.inline("windows"))
    passage = F.slice("words", F.col("start") + 1, F.col("size") + shingle_words - 1)
    passages = windows.withColumn("words", passage).hint("rebalance")
    windows = materialize(
        _with_fingerprint(_with_terms(passages, shingle_words)), "fingerprints"
    )

    within_radius = join_by_hamming_distance(
        windows, items.select("item", "size", "fingerprint"), radius
    )
    candidates = within_radius.unionByName(
        _find_candidates_beyond_radius(windows, items, threshold, radius)
    )
    item_lookup = items.drop("size", "fingerprint").withColumnsRenamed(
        {"terms": "item_terms", "anchors": "item_anchors"}
    )
    num_values = items.agg(F.sum(2 * F.size("terms"))).first()[0] or 0
    anchor_filter = F.col("anchors").isNull() | F.arrays_overlap(
        "anchors", "item_anchors"
    )
    pairs = candidates.join(broadcast_if_small(item_lookup, num_values), "item").filter(
        anchor_filter
    )
    norm_product = F.sqrt(F.col("norm").cast("double") * _squared_norm("terms"))
    cosine = F.try_divide(
        _squared_norm(F.array_intersect("terms", "item_terms")), norm_product
    )
    verified = pairs.withColumn("similarity", cosine).filter(
        F.col("similarity") >= threshold
    )
    best_match = F.max(
        F.struct("similarity", (-F.col("start")).alias("earliness"))
    ).alias("best")
    leaks = verified.groupBy("key", "item", "item_id", "copies").agg(best_match)
    start = (-F.col("best.earliness")).alias("start")
    return leaks.select("key", "item_id", "copies", "best.similarity", start)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 19,
) -> DataFrame:
    """Return ``(key, item_id, copies, similarity, start)`` for each distinct text and distinct item it contains.

    ``key`` is the text's ``content_key`` and ``start`` is the word offset of its best-matching window. A window has
    as many words as the item, or fewer at the end of the text. It counts as a leak if it shares ``shingle_words``
    consecutive words with the item and their cosine similarity is at least ``threshold``. All such leaks are found;
    ``radius`` only controls how many come from the fingerprint join.

    Short items use shorter shingles for the cosine similarity, so a single changed word doesn't hide a match: 2 words
    for items of up to 22 words, 3 for up to 30 and 4 for up to 38. Items with fewer than ``shingle_words`` words must
    match verbatim, and each such length requires a separate pass.
    """
    texts = documents.select(content_key("text").alias("key"), "text")
    items = benchmark.select("item_id", _tokenize("text").alias("words")).filter(
        F.size("words") > 0
    )
    shingle_length = F.least(F.size("words"), F.lit(shingle_words))
    shingle_lengths = {
        shingle_words,
        *[n for (n,) in items.select(shingle_length).distinct().collect()],
    }
    with working_tables(documents.sparkSession, "leaks") as save_result:
        results = [
            save_result(
                _match_benchmark_items(
                    texts, items.filter(shingle_length == n), n, threshold, radius
                )
            )
            for n in sorted(shingle_lengths)
        ]
    return reduce(lambda acc, df: acc.union(df), results)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the best-matching ``item_id`` and its ``similarity`` to the documents.

    Existing columns with those names are overwritten. ``options`` are passed to ``find_leaks``. Matching ignores
    case, punctuation and whitespace. Only the text is used, so null and duplicate ids are allowed. Documents whose
    text is null or has no words are clean, and such benchmark items are ignored. Texts are searched in full regardless
    of length. Ties are broken by the smallest item id. An empty benchmark leaves all documents clean, and empty input
    returns an empty result.
    """
    leaks = find_leaks(documents, benchmark, **options)
    best_match = F.min(F.struct((-F.col("similarity")).alias("distance"), "item_id"))
    leak_summary = leaks.groupBy("key").agg(
        F.sum("copies").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    flagged = left_join_results(
        documents,
        content_key("text"),
        broadcast_if_small(leak_summary.hint("rebalance"), leaks.count()),
    )
    return flagged.withColumns(
        {
            "contaminated": F.col("n_items").isNotNull(),
            "n_items": F.coalesce("n_items", F.lit(0)),
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents that ``flag_contaminated`` would flag, preserving all columns."""
    temp_column = temp_column_name()
    contaminated_keys = find_leaks(documents, benchmark, **options).select(
        F.col("key").alias(temp_column)
    )
    return documents.join(
        broadcast_if_small(contaminated_keys),
        content_key("text") == F.col(temp_column),
        "left_anti",
    )
