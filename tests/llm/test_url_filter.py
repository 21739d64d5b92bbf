"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import lit

from changeflow.llm.url_filter import filter_urls
from changeflow.plans.settings import BROADCAST_BYTES
from tests.llm.corpus import collect_sorted_by_id

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def reference_verdict(
    url: str | None, rules: list[tuple[str, str, str]]
) -> dict[str, str | None]:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return {
        "host": host,
        "path": path,
        "rule": best_rule and best_rule[0] + best_rule[1],
        "verdict": best_rule[2] if best_rule else "allow",
    }


def test_applies_longest_matching_rule_for_host_or_parent_domain(spark):
    rules = [
        ("net", "/", "block"),
        ("Example.NET", "/en/", "allow"),
        (None, "/", "block"),
        ("org", None, None),
    ]
    cases = {
        "https://A.EXAMPLE.net/en/1?x=/#y": ("example.net/en/", "allow"),
        "https://badexample.net/en/1": ("net/", "block"),
        "https://example.net/EN/": ("net/", "block"),
        "https://example.net?/en/": (None, "allow"),
        "https://example.net:80/": (None, "allow"),
        "https://example.com/?to=http://example.net/": (None, "allow"),
        "ftp://org": ("org", "block"),
        "example.net/": (None, "allow"),
        None: (None, "allow"),
    }
    pages_df = spark.createDataFrame(enumerate(cases), PAGES).withColumns(
        {"host": lit(1), "digest": lit(2)}
    )
    actual = collect_sorted_by_id(
        filter_urls(pages_df.union(pages_df), spark.createDataFrame(rules, RULES)),
        "page_id",
    )
    assert [(row["rule"], row["verdict"]) for row in actual] == [
        case for case in cases.values() for _ in range(2)
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_assigns_verdict_to_every_row_including_duplicates(
    spark, configure, fine_splits, broadcast_bytes
):
    configure(BROADCAST_BYTES.name, broadcast_bytes)
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow")]
    rows = (
        [(1, "http://example.net/en/")] * 500
        + [(2, "http://a.net/?x"), (2, "http://a.net/?y")]
        + [(None, None)] * 3
    )
    actual = collect_sorted_by_id(
        filter_urls(
            spark.createDataFrame(rows, PAGES), spark.createDataFrame(rules, RULES)
        ),
        "page_id",
    )
    assert actual == [
        {"page_id": page_id, **reference_verdict(url, rules)} for page_id, url in rows
    ]


@pytest.mark.parametrize("prefix_bytes, broadcast_bytes", [(4, 1 << 20), (1, 0)])
def test_verdicts_match_brute_force_with_hash_prefix_collisions(
    spark, configure, fine_splits, prefix_bytes, broadcast_bytes
):
    configure(BROADCAST_BYTES.name, broadcast_bytes)
    rng = random.Random(0)

    def generate_host(labels: str) -> str:
        return ".".join(rng.choices(labels, k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "/" + "".join(rng.choices("xyé//", k=rng.randint(0, 5)))

    rules = [
        (generate_host("abcÉ"), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [
        f"http://{generate_host('aAbcÉd')}{generate_path()}{rng.choice(['', '?x/', '#y'])}"
        for _ in range(600)
    ]
    urls += [
        "",
        "://",
        "http://.a/",
        "http://a./",
        "http://" + "a." * 5000 + "b" + "/x" * 5000,
    ]
    pages_df = spark.createDataFrame(enumerate(urls), PAGES)
    rules_df = spark.createDataFrame(rules, RULES)
    actual = collect_sorted_by_id(
        filter_urls(pages_df, rules_df, prefix_bytes=prefix_bytes), "page_id"
    )
    assert actual == [
        {"page_id": page_id, **reference_verdict(url, rules)}
        for page_id, url in enumerate(urls)
    ]


def test_handles_empty_tables(spark):
    pages_df = spark.createDataFrame([(1, "http://a/")], PAGES)
    rules_df = spark.createDataFrame([("a", "/", "allow")], RULES)
    assert filter_urls(pages_df.limit(0), rules_df).collect() == []
    assert filter_urls(pages_df, rules_df.limit(0), default="block").collect() == [
        (1, "a", "/", None, "block")
    ]
