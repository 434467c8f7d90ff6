"""Identify landed files by their content, since their names follow no convention.

A price file is matched to a known file by the quotes they share. Some quotes, such as those of pegged currencies,
appear in many files, and joining on them would pair all of those files. To avoid this, prefix filtering is used: a
cheap first pass computes a lower bound on the overlap of the best match. Any file that reaches the bound must contain
one of the landed file's rarest quotes, so only those are used to generate candidates. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.parsing import parse_iso_date
from quotelake.operators.joins import prepare_for_join
from quotelake.operators.series import filter_valid_prices
from quotelake.operators.uploads import parse_price_lines
from quotelake.runtime import materialize
from quotelake.sources.raw import RawLayer

_QUOTE = ["date", "price"]
_HELD = ["file_name", *_QUOTE]
_PAIR = ["file_path", "file_name"]


def _deduplicate_files(known: DataFrame) -> DataFrame:
    """Deduplicate files with identical quotes, keeping the first by name. The others would lose the tie-break anyway."""
    checksums = [
        F.sum(F.xxhash64(F.lit(seed), *_QUOTE).cast("decimal(20, 0)")).alias(
            f"sum_{seed}"
        )
        for seed in (1, 2)
    ]
    fingerprints = known.groupBy("file_name").agg(*checksums)
    distinct_files = fingerprints.groupBy(*fingerprints.columns[1:]).agg(
        F.min("file_name").alias("file_name")
    )
    return materialize(
        known.join(distinct_files, "file_name", "left_semi"), "distinct-files"
    )


def _shared(matches: DataFrame, *also: str) -> DataFrame:
    return matches.groupBy(*_PAIR, *also).agg(F.count("*").alias("shared"))


def _first_look(
    landed: DataFrame, known: DataFrame, namesakes: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return the landed quotes with an ``is_probe`` flag, and the overlap counts of the initial candidates.

    Any other file that could be the best match contains at least one probe quote. Its overlap must exceed that of the
    same-name file, and reach both that of the first file containing the rarest quote and the partial overlaps of the
    first files containing the other quotes. If the rarest quote's file has all the quotes, no probes are needed.
    """
    quote_frequencies = known.groupBy(*_QUOTE).agg(
        F.count("*").alias("holders"), F.min("file_name").alias("file_name")
    )
    rank = F.row_number().over(
        Window.partitionBy("file_path").orderBy(F.desc("holders"), *_HELD)
    )
    ranked = materialize(
        landed.join(prepare_for_join(quote_frequencies), _QUOTE).withColumn(
            "rank", rank
        ),
        "held-quotes",
    )

    rarest = ranked.groupBy("file_path").agg(
        F.max_by("file_name", "rank").alias("file_name"), F.max("rank").alias("all")
    )
    candidates = materialize(
        _shared(landed.join(rarest, "file_path").join(known, _HELD), "all"), "guesses"
    )
    is_full_match = (F.col("shared") == F.col("all")).cast("int")
    lower_bounds = _shared(ranked).union(
        candidates.select(*_PAIR, F.col("shared") + is_full_match)
    )
    lower_bounds = lower_bounds.union(namesakes.select(*_PAIR, F.col("shared") + 1))
    thresholds = lower_bounds.groupBy("file_path").agg(
        F.greatest(F.max("shared"), F.lit(min_shared)).alias("needed")
    )
    flagged = ranked.join(thresholds, "file_path").withColumn(
        "is_probe", F.col("rank") >= F.col("needed")
    )
    return materialize(
        flagged.select("file_path", *_QUOTE, "is_probe"), "probes"
    ), candidates.drop("all")


def closest_files(
    landed: DataFrame, known: DataFrame, min_shared: int = 5
) -> DataFrame:
    """Return each landed file's best match among the known files as ``(file_path, known_file, shared_quotes)``.

    Both inputs must have distinct ``(date, price)`` per ``file_path`` or ``file_name``. The best match shares the most
    quotes, and at least ``min_shared``. Ties prefer the file with the same name, then the first by name.
    """
    same_name_counts = _shared(
        landed.withColumn("file_name", F.col("file_path")).join(known, _HELD)
    )
    distinct_known = _deduplicate_files(known)
    quotes, initial_counts = _first_look(
        landed, distinct_known, same_name_counts, min_shared
    )
    probe_counts = _shared(quotes.filter("is_probe").join(distinct_known, _QUOTE))
    non_probe_matches = probe_counts.join(
        quotes.filter("NOT is_probe"), "file_path"
    ).join(distinct_known, _HELD)
    candidate_counts = (
        probe_counts.union(_shared(non_probe_matches))
        .groupBy(*_PAIR)
        .agg(F.sum("shared").alias("shared"))
    )
    overlap_counts = candidate_counts.union(initial_counts).union(same_name_counts)
    sort_key = F.struct(
        -F.col("shared"), F.col("file_name") != F.col("file_path"), "file_name"
    )
    return (
        overlap_counts.filter(F.col("shared") >= min_shared)
        .groupBy("file_path")
        .agg(
            F.min_by("file_name", sort_key).alias("known_file"),
            F.max("shared").alias("shared_quotes"),
        )
    )


def identify_files(
    raw: RawLayer, file_names: DataFrame, known_lines: DataFrame, min_shared: int = 5
) -> DataFrame:
    """Return ``(file_path, role, price_rows, trend_rows, known_file, shared_quotes)`` for the uploaded ``file_names``.

    Each file is parsed as both a price file and a trend file. Its role is 'hist' or 'trend', whichever format yields
    more dated rows, or 'unknown' on a tie. For a 'hist' file, ``known_file`` is its predecessor in the current
    ``known_lines``: the file sharing the most pairs of date and positive 32-bit price, and at least ``min_shared``.
    """
    file_names = file_names.toDF("file_path")
    lines = parse_price_lines(
        raw.lines(file_names, schemas.PRICE_FILE)
    ).withColumnRenamed("file_name", "file_path")
    count_exprs = {
        "price_rows": F.count("date"),
        "trend_rows": F.count(parse_iso_date(F.col("date_text"))),
    }
    days = materialize(
        lines.groupBy("file_path", *_QUOTE).agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        ),
        "days",
    )

    row_counts = days.groupBy("file_path").agg(
        *[F.sum(name).alias(name) for name in count_exprs]
    )
    count_diff = F.col("price_rows") - F.col("trend_rows")
    role = (
        F.when(count_diff > 0, "hist")
        .when(count_diff < 0, "trend")
        .otherwise("unknown")
        .alias("role")
    )
    files = (
        file_names.join(row_counts, "file_path", "left")
        .fillna(0)
        .select("file_path", role, *count_exprs)
    )

    landed = (
        filter_valid_prices(days)
        .join(files.filter("role = 'hist'"), "file_path", "left_semi")
        .select("file_path", *_QUOTE)
    )
    # The search shuffles the known quotes repeatedly, so prefilter to those in a landed file. No others can match.
    landed_quotes = prepare_for_join(landed.select(*_QUOTE).distinct()).toDF(
        "landed_date", "landed_price"
    )
    # Use null-safe equality: plain equality would add null filters to the scan, each of which parses the text again.
    join_condition = F.expr("date <=> landed_date AND price <=> landed_price")
    known = (
        filter_valid_prices(parse_price_lines(known_lines))
        .select(*_HELD)
        .join(landed_quotes, join_condition, "left_semi")
    )
    known = materialize(known.distinct(), "known-quotes")
    return files.join(closest_files(landed, known, min_shared), "file_path", "left")
