"""Tests for URL filtering, compared with a linear scan of all rules. All URLs are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.urls import BlockedBloomFilter, apply_url_rules

RULES_SCHEMA = "host string, path string, verdict string"


def reference_url_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(h + p), v, h + p)
        for h, p, v in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter(spark.range(5000))
    candidates_df = spark.range(105_000).filter(bloom.might_hold())
    assert candidates_df.filter("id < 5000").count() == 5000
    assert candidates_df.filter("id >= 5000").count() < 500


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_verdicts_match_linear_scan_even_with_saturated_bloom_filter(spark, max_blocks):
    rules = [
        *queries.URL_RULES,
        ("com", "/", "allow"),
        ("tie.org", "/", "allow"),
        ("tie.org", "/", "block"),
    ]
    rules += [(f"site{n}.org", "/a" * (n % 3), "block") for n in range(200)]
    hosts = [
        "com",
        "Example.COM",
        "www.example.com",
        "a.www.example.com",
        "badexample.com",
        "x.net",
        "É.NET",
        "x.net:80",
    ]
    hosts += ["", ".net", "tie.org", *[f"m.site{n}.org" for n in range(190, 210)]]
    paths = [
        "",
        "/",
        "/en",
        "/en/1?x=/fr/",
        "/EN/",
        "/fr/\n",
        "/a/a",
        "?/en/",
        "#/es/",
        "/es/http://com/",
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "://com/",
        "http://com/" + "x" * 100_000,
        *[f"http://{h}{p}" for h in hosts for p in paths],
    ]
    pages_df = spark.createDataFrame(
        [(url, "clash", 7) for url in urls * 2], "url string, rule string, exact int"
    )
    rules_df = spark.createDataFrame(
        [*rules, (None, "/", "block"), ("org", "/", None)], RULES_SCHEMA
    )
    actual = apply_url_rules(pages_df, rules_df, max_blocks=max_blocks).collect()
    assert len(actual) == 2 * len(urls)
    for row in actual:
        assert (row.host, row.path, row.rule, row.verdict, row.exact) == (
            *reference_url_verdict(row.url, rules),
            7,
        )


def test_blocklist_matches_normalized_urls_unless_a_rule_takes_precedence(spark):
    blocklist_df = spark.createDataFrame(
        [("http://bad.org",), ("https://bad.org/x?a=1",), ("http://a.com/x",), (None,)],
        "url string",
    )
    expected = {
        "HTTPS://me@Bad.ORG.:443/#top": "block",
        "http://bad.org/x?a=1#b": "block",
        "http://bad.org/x?a=2": "allow",
        "http://www.bad.org/": "allow",
        "http://a.com/x": "allow",
    }
    pages_df = spark.createDataFrame(
        [(url,) for url in expected], "url string"
    ).withColumn("verdict", F.lit(1))
    actual_df = apply_url_rules(
        pages_df, spark.createDataFrame(queries.URL_RULES, RULES_SCHEMA), blocklist_df
    )
    assert dict(actual_df.select("url", "verdict").collect()) == expected
