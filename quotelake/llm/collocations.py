"""Find each language's top two- and three-word collocations using best-first branch and bound.

Phrases are built by extending their prefixes. A phrase is no more frequent than any of its parts, so pairs are built
only from frequent words, and the frequent pairs form the search frontier. Split after its first word ``u``, a phrase
starting with ``u v`` scores ``(a / l) * (a / r)``, where ``a <= f(u v)``, ``l = f(u)`` and ``a <= r``. So
``f(u v) / f(u)`` is an upper bound on the score of the pair and all its extensions. Each pass over the corpus (a wave)
expands the pairs with the highest bounds, until every remaining bound is below the top-k score threshold.

Words and phrases are counted by 64-bit hash. Only the final candidates are resolved back to text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm import tallies
from quotelake.llm.frames import working_tables
from quotelake.llm.words import pair_hashes, slices, split_words
from quotelake.operators.joins import prepare_for_join
from quotelake.runtime import default_settings, materialize

SCORE_SCALE = 1_000_000
# Segment delimiters: phrases never span these punctuation marks or a line break.
_MARKS, _LINE_BREAKS = b".,;:!?", b"\n\v\f\r"
_ENDS_PIECE = np.isin(np.arange(256), list(_MARKS + _LINE_BREAKS))
# Sentinel word hash under which a language's total word count is stored.
_ANY_WORD = 0
_SCREEN_CELLS = 1 << 18
_WAVE_GROWTH = 64


class _PhraseKeys:
    """Hash keys of the word, pair and triple starting at each word position in a batch of texts."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words = split_words(batch["text"], lower=True, separators=_MARKS)
        is_segment_start = np.zeros(len(words) + 1, bool)
        is_segment_start[
            np.searchsorted(words.starts, np.flatnonzero(_ENDS_PIECE.take(words.data)))
        ] = True
        is_segment_start[words.bounds] = True
        self.text_languages = batch["language"].to_numpy().view(np.uint64)
        self.languages = np.repeat(self.text_languages, words.counts)
        self.hashes = words.hashes()
        self.singles = pair_hashes(self.languages, self.hashes)
        self.pairs = pair_hashes(self.singles[:-1], self.singles[1:])
        self.is_pair = ~is_segment_start[1:-1]
        self.is_triple = self.is_pair[:-1] & self.is_pair[1:]


def _build_bloom_filter(table: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a fixed-size 2 MB Bloom filter of the ``key`` column and return its membership test.

    The filter is only an optimization. False positives increase with the number of keys, and an exact join removes them.
    """
    bitmask = F.expr(
        "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    )
    block_index = F.shiftright("key", 12).bitwiseAND(_SCREEN_CELLS - 1)
    block_masks = (
        table.groupBy(block_index.cast("int")).agg(F.bit_or(bitmask)).toArrow()
    )
    blocks = np.zeros(_SCREEN_CELLS, np.int64)
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    broadcast_blocks = table.sparkSession.sparkContext.broadcast(blocks)

    def might_contain(keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        key_blocks = broadcast_blocks.value[keys >> 12 & _SCREEN_CELLS - 1]
        return (key_blocks >> (keys & 63)) & (key_blocks >> (keys >> 6 & 63)) & 1 == 1

    return might_contain


@dataclass(frozen=True)
class _Corpus:
    """N-gram scans over a ``(language, text)`` DataFrame. Counts are returned as ``(key, prefix, suffix, a)``."""

    texts: DataFrame
    shards: int
    min_count: int

    def count_words(self) -> DataFrame:
        """Count frequent words, using the language hash as ``prefix``."""

        def count_batch(
            phrases: _PhraseKeys, num_shards: int
        ) -> Iterator[pa.RecordBatch]:
            yield tallies.count_ngrams(phrases.languages, phrases.hashes, num_shards)
            any_word = np.full_like(phrases.text_languages, _ANY_WORD)
            yield tallies.count_ngrams(
                phrases.text_languages, any_word, num_shards, phrases.words.counts
            )

        return self._count(count_batch)

    def count_pairs(self, words: DataFrame) -> DataFrame:
        """Count frequent pairs, which can only consist of the frequent ``words``."""
        might_contain = _build_bloom_filter(words)

        def count_batch(
            phrases: _PhraseKeys, num_shards: int
        ) -> Iterator[pa.RecordBatch]:
            maybe_frequent = might_contain(phrases.singles)
            starts = np.flatnonzero(
                phrases.is_pair & maybe_frequent[:-1] & maybe_frequent[1:]
            )
            yield tallies.count_ngrams(
                phrases.singles[starts], phrases.singles[starts + 1], num_shards
            )

        return self._count(count_batch)

    def count_triples(self, pairs: DataFrame) -> DataFrame:
        """Count frequent triples that start or end with one of ``pairs``. May include Bloom filter false positives."""
        might_contain = _build_bloom_filter(pairs)

        def count_batch(
            phrases: _PhraseKeys, num_shards: int
        ) -> Iterator[pa.RecordBatch]:
            is_candidate = might_contain(phrases.pairs)
            starts = np.flatnonzero(
                phrases.is_triple & (is_candidate[:-1] | is_candidate[1:])
            )
            yield tallies.count_ngrams(
                phrases.pairs[starts], phrases.pairs[starts + 1], num_shards
            )

        return self._count(count_batch)

    def spell(self, candidates: DataFrame) -> DataFrame:
        """Add a ``phrase`` column to ``candidates`` by resolving each hash key to its text."""
        might_contain = _build_bloom_filter(candidates)

        def extract_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for phrases in map(_PhraseKeys, slices(batches)):
                triples = pair_hashes(phrases.pairs[:-1], phrases.pairs[1:])
                for length, keys, within_segment in (
                    (2, phrases.pairs, phrases.is_pair),
                    (3, triples, phrases.is_triple),
                ):
                    starts = np.flatnonzero(within_segment & might_contain(keys))
                    starts = starts[np.unique(keys[starts], return_index=True)[1]]
                    words = [
                        phrases.words.strings(starts + offset)
                        for offset in range(length)
                    ]
                    phrase_texts = pa.array(
                        map(" ".join, zip(*words, strict=True)), pa.string()
                    )
                    yield pa.record_batch(
                        {"key": keys[starts].view(np.int64), "phrase": phrase_texts}
                    )

        return candidates.join(
            self.texts.mapInArrow(
                extract_phrases, "key long, phrase string"
            ).distinct(),
            "key",
        )

    def _count(
        self, count_batch: Callable[[_PhraseKeys, int], Iterator[pa.RecordBatch]]
    ) -> DataFrame:
        num_shards = self.shards
        min_count = self.min_count

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                yield from count_batch(_PhraseKeys(batch), num_shards)

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ngrams, keys = tallies.aggregate_shard(
                batches, tallies.NGRAM_DTYPE, tallies.gram_keys, "count"
            )
            is_frequent = ngrams["count"] >= min_count
            columns = {
                "key": keys,
                "prefix": ngrams["prefix"],
                "suffix": ngrams["suffix"],
                "a": ngrams["count"],
            }
            yield pa.record_batch(
                {
                    name: column[is_frequent].view(np.int64)
                    for name, column in columns.items()
                }
            )

        partial_counts = tallies.repartition_by_shard(
            self.texts.mapInArrow(count_partition, tallies.SHARDED_SCHEMA), num_shards
        )
        return materialize(
            partial_counts.mapInArrow(
                merge_counts, "key long, prefix long, suffix long, a long"
            ),
            "counts",
        )


def _scaled_ratio(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator * SCORE_SCALE, denominator)


def _to_decimal(count_col: str) -> Column:
    """Cast a count column to decimal so that products are exact up to 38 digits."""
    return F.col(count_col).cast("decimal(19, 0)")


def _score_split(split_index: int, first: str, rest: str) -> Column:
    """Score a split from phrase count ``a`` and part counts ``first`` and ``rest``. A phrase uses its minimum split."""
    score = _scaled_ratio(
        _to_decimal("a") * _to_decimal("a"), _to_decimal(first) * _to_decimal(rest)
    ).alias("score")
    return F.struct(
        score,
        F.lit(split_index).alias("k"),
        F.col(first).alias("l"),
        F.col(rest).alias("r"),
    )


def _build_candidates(phrases: DataFrame, cut: Column) -> DataFrame:
    return phrases.withColumn("cut", cut).select(
        "language", "key", "a", "cut.l", "cut.r", "cut.score"
    )


def _with_pair_bounds(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Add each pair's ``first`` and ``last`` word counts and the upper ``bound`` on its score."""
    first_words = words.select(
        F.col("key").alias("prefix"),
        F.col("prefix").alias("language"),
        F.col("a").alias("first"),
    )
    last_words = words.select(F.col("key").alias("suffix"), F.col("a").alias("last"))
    bound = _scaled_ratio(_to_decimal("a"), _to_decimal("first")).alias("bound")
    return (
        pairs.join(first_words, "prefix")
        .join(last_words, "suffix")
        .select("language", "key", "a", "first", "last", bound)
    )


def _expand(
    wave: DataFrame, pairs: DataFrame, corpus: _Corpus, nested_percent: int
) -> DataFrame:
    """Score the pairs in ``wave`` and the triples that extend them, dropping pairs subsumed by a triple."""
    triples = corpus.count_triples(wave)
    nested_pairs = triples.select(
        F.explode(F.array("prefix", "suffix")).alias("key"), "a"
    )
    with_triple_counts = wave.join(
        nested_pairs.groupBy("key").agg(F.max("a").alias("longer")), "key", "left"
    )
    standalone_pairs = with_triple_counts.filter(
        F.col("longer").isNull() | (100 * F.col("longer") < nested_percent * F.col("a"))
    )

    prefixes = wave.select(
        F.col("key").alias("prefix"), "language", F.col("a").alias("head"), "first"
    )
    suffixes = pairs.select(
        F.col("key").alias("suffix"), F.col("a").alias("tail"), "last"
    )
    extensions = triples.join(prefixes, "prefix").join(suffixes, "suffix")
    min_split = F.least(
        _score_split(1, "first", "tail"), _score_split(2, "head", "last")
    )
    return _build_candidates(standalone_pairs, _score_split(1, "first", "last")).union(
        _build_candidates(extensions, min_split)
    )


def _compute_rank_threshold(rows: DataFrame, value_col: str, place: int) -> DataFrame:
    """Return the ``place``-th largest ``value_col`` for each language with at least that many rows.

    The window runs over a histogram, so its size is bounded by the number of distinct scores.
    """
    histogram = rows.groupBy("language", value_col).count()
    cumulative = histogram.withColumn(
        "above",
        F.sum("count").over(Window.partitionBy("language").orderBy(F.desc(value_col))),
    )
    return prepare_for_join(
        cumulative.filter(F.col("above") >= place)
        .groupBy("language")
        .agg(F.max(value_col).alias("bar"))
    )


def _filter_by_threshold(
    rows: DataFrame, value_col: str, thresholds: DataFrame
) -> DataFrame:
    filtered = rows.join(thresholds, "language", "left").filter(
        F.col(value_col) >= F.coalesce("bar", F.lit(0))
    )
    return materialize(filtered.select(*rows.columns), value_col)


def _search_top_candidates(
    pairs: DataFrame, corpus: _Corpus, top: int, nested_percent: int, width: int
) -> DataFrame:
    """Return the ``top`` highest-scoring candidates per language, including ties at the cutoff."""
    frontier, best = pairs, None
    while best is None or not frontier.isEmpty():
        wave = _filter_by_threshold(
            frontier, "bound", _compute_rank_threshold(frontier, "bound", width)
        )
        new_candidates = materialize(
            _expand(wave, pairs, corpus, nested_percent), "candidates"
        )
        candidates = new_candidates if best is None else best.union(new_candidates)
        thresholds = _compute_rank_threshold(candidates, "score", top)
        best = _filter_by_threshold(candidates, "score", thresholds)
        frontier = _filter_by_threshold(
            frontier.join(wave, "key", "left_anti"), "bound", thresholds
        )
        width *= _WAVE_GROWTH
    return best


def mine_collocations(
    documents: DataFrame,
    top: int = 2000,
    min_count: int = 10,
    nested_percent: int = 50,
    first_wave: int = 32_000,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang`` as ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are ASCII-lowercased, split into segments at ``.,;:!?`` and line breaks, and tokenized on spaces and tabs.
    A candidate is a two- or three-word phrase with ``a >= min_count`` occurrences within segments, including
    overlapping ones. A split into parts that occur ``l`` and ``r`` times scores ``floor(1000000 * a * a / (l * r))``.
    The lowest-scoring split is used, or the earlier one on a tie. A pair is dropped if a single candidate triple
    accounts for at least ``nested_percent`` percent of its occurrences. ``n`` is the language's total word count.

    Score ties are broken by descending frequency, then by UTF-8 byte order.
    ``first_wave`` is the number of pairs per language expanded in the first pass; it does not affect the result.

    Null text is treated as empty and a null language as ``und``. Texts are never truncated, and rows are not
    deduplicated. Other columns are ignored. Empty input and languages without candidates produce no rows.
    """
    if min(top, min_count, first_wave) < 1:
        raise ValueError("top, min_count and first_wave must be at least 1.")
    spark = documents.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = documents.select(
        lang.alias("lang"), F.xxhash64(lang).alias("language"), "text"
    )
    # Push down the window limit so each task keeps only ``top`` rows per language before the ranking shuffle.
    group_limit_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(top)}
    with working_tables(spark, "collocations") as persist_result, default_settings(
        spark, group_limit_conf
    ):
        corpus = _Corpus(texts.drop("lang"), tallies.shard_count(texts), min_count)
        words = corpus.count_words()
        pairs = materialize(
            _with_pair_bounds(corpus.count_pairs(words), words), "pairs"
        )
        best = corpus.spell(
            _search_top_candidates(pairs, corpus, top, nested_percent, first_wave)
        )

        totals = words.filter(F.col("suffix") == _ANY_WORD).selectExpr(
            "prefix AS language", "a AS n"
        )
        languages = texts.select("language", "lang").distinct().join(totals, "language")
        rank_window = Window.partitionBy("lang").orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        ranked = best.join(prepare_for_join(languages), "language").withColumn(
            "rank", F.row_number().over(rank_window)
        )
        top_phrases = ranked.filter(F.col("rank") <= top)
        return persist_result(
            top_phrases.select(
                "lang",
                F.col("rank").cast("long"),
                "phrase",
                "a",
                "l",
                "r",
                "n",
                "score",
            )
        )
