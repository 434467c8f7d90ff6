"""Apply URL allowlists and blocklists, prefiltered by a blocked Bloom filter, using only Spark SQL expressions.

A list entry is a canonical host and path: either a rule, which covers subdomains and longer paths, or an exact URL.
Each URL probes the filter for the few entries that could match it. The filter stores an entry's bits in a single
256-bit block (Putze et al., 2007), so a lookup reads one cache line. Only candidate matches reach the exact hash join,
which removes false positives. Lists can be any length: the filter's size is capped, and beyond the cap only its false
positive rate grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.frames import left_join_results, broadcast_if_small, working_tables
from quotelake.operators.joins import prepare_for_join
from quotelake.runtime import materialize

WORDS_PER_BLOCK = 4
ENTRIES_PER_BLOCK = 16
MAX_BLOCKS = 1 << 18
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ENTRY_KEYS = ["host", "path", "exact"]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``, or empty if there is none."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the part of the URL after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Convert a URL to an exact-match entry, dropping the scheme, user, default port, trailing host dot and fragment."""
    host = F.regexp_replace(extract_host(url), r"^.*@|\.?(:80|:443)?$", "")
    path = F.concat(
        F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/")),
        _extract_url_part(url, 3),
    )
    return F.struct(host.alias("host"), path.alias("path"), F.lit(True).alias("exact"))


class BlockedBloomFilter:
    """A Bloom filter over a table's rows, stored as 64-bit words. Each row sets two bits in every word of its block."""

    def __init__(self, entries: DataFrame, max_blocks: int = MAX_BLOCKS):
        self.columns = entries.columns
        self.blocks = min(entries.count() // ENTRIES_PER_BLOCK + 1, max_blocks)
        masks = entries.select(
            F.inline(
                F.array(*[F.struct(*self._word(n)) for n in range(WORDS_PER_BLOCK)])
            )
        )
        zeros = entries.sparkSession.range(self.blocks * WORDS_PER_BLOCK).select(
            "id", F.lit(0).cast("long")
        )
        words = masks.union(zeros).groupBy("place").agg(F.bit_or("mask").alias("bits"))
        sorted_words = F.sort_array(F.collect_list(F.struct("place", "bits")))["bits"]
        self.words = materialize(words.agg(sorted_words.alias("words")), "bloom")

    def _word(self, offset: int) -> tuple[Column, Column]:
        block = F.pmod(F.xxhash64(*self.columns), F.lit(self.blocks))
        bit_hash = F.xxhash64(F.lit(1), *self.columns)
        bits = [
            F.shiftrightunsigned(bit_hash, 12 * offset + shift)
            .bitwiseAND(63)
            .cast("int")
            for shift in (0, 6)
        ]
        first_mask, second_mask = (
            F.call_function("shiftleft", F.lit(1).cast("long"), bit) for bit in bits
        )
        return (block * WORDS_PER_BLOCK + offset).alias("place"), first_mask.bitwiseOR(
            second_mask
        ).alias("mask")

    def might_hold(self) -> Column:
        """Return a predicate for whether a row with the same columns may be in the table. It has no false negatives."""
        all_bits_set = F.lit(True)
        for word_index, mask in map(self._word, range(WORDS_PER_BLOCK)):
            all_bits_set &= (
                F.get(self.words.scalar(), word_index.cast("int")).bitwiseAND(mask)
                == mask
            )
        return all_bits_set


def _entries(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Return one row per distinct entry, with its key columns and whether it blocks."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter(F.col("verdict").isin("allow", "block"))
    entries = valid_rules.select(
        host.alias("host"),
        path.alias("path"),
        F.lit(False).alias("exact"),
        F.col("verdict") == "block",
    )
    if blocked_urls is not None:
        entries = entries.union(
            blocked_urls.select(canonicalize_url(F.col("url")).alias("url")).select(
                "url.*", F.lit(True)
            )
        )
    valid_entries = entries.toDF(*_ENTRY_KEYS, "blocks").filter(F.col("host") != "")
    return valid_entries.groupBy(*_ENTRY_KEYS).agg(F.max("blocks").alias("blocks"))


def _build_lookup_keys(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Build each URL's candidate join keys: its canonical form, and a host suffix and path prefix per rule shape.

    A rule's shape is its number of host labels and its path length.
    """
    shape = F.struct(
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("characters"),
    )
    shapes = materialize(
        entries.filter(~F.col("exact")).agg(F.collect_set(shape).alias("shapes")),
        "shapes",
    )
    url = F.col("url")
    parsed = pages.select(
        "url",
        extract_host(url).alias("whole_host"),
        extract_path(url).alias("whole_path"),
        shapes.scalar().alias("shapes"),
    )
    rule_keys = parsed.select("*", F.inline("shapes")).select(
        "url",
        F.call_function(
            "substring_index", F.col("whole_host"), F.lit("."), -F.col("labels")
        ).alias("host"),
        F.left("whole_path", "characters").alias("path"),
        F.lit(False).alias("exact"),
    )
    if entries.filter("exact").isEmpty():
        return rule_keys
    return rule_keys.union(
        pages.select("url", canonicalize_url(url).alias("entry")).select(
            "url", "entry.*"
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the matching ``rule``, and a ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains if
    its path is a prefix of the URL's. The longest match wins, and block takes precedence on a tie. If no rule matches,
    a page is blocked when its canonical URL equals that of a ``url`` in ``blocked_urls``, and allowed otherwise.

    The four columns replace existing columns of the same names. Each row is evaluated on its URL alone. A URL that is
    null or has no ``://`` gets an empty host and path, and is allowed. A rule without a host or a valid verdict is
    ignored, and one without a path matches every path. ``max_blocks`` caps the Bloom filter's size, at 8 MB by
    default. URLs are never truncated, and empty input gives empty output.
    """
    with working_tables(pages.sparkSession, "urls") as persist_result:
        entries = materialize(_entries(rules, blocked_urls), "entries")
        bloom = BlockedBloomFilter(entries.select(*_ENTRY_KEYS), max_blocks)
        candidates = _build_lookup_keys(pages, entries).filter(bloom.might_hold())
        matches = candidates.join(
            broadcast_if_small(entries.hint("shuffle_hash")), _ENTRY_KEYS
        )
        rule = F.when(~F.col("exact"), F.concat("host", "path"))
        best_match = F.max(
            F.struct(F.length(rule).alias("length"), "blocks", rule.alias("rule"))
        ).alias("best")
        verdicts = persist_result(
            matches.groupBy("url")
            .agg(best_match)
            .select("url", "best.rule", F.col("best.blocks").alias("verdict"))
        )
    url = F.col("url")
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    verdict = F.when(F.col("verdict"), "block").otherwise("allow")
    return left_join_results(parsed, url, prepare_for_join(verdicts)).withColumn(
        "verdict", verdict
    )
