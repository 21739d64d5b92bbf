"""URL allowlists and blocklists, matched with an equi-join regardless of list size.

Each URL is expanded into the host-suffix and path-prefix expressions that a rule could match. These are joined to
the rules on a 32-bit hash prefix, the few candidate matches are verified against their full SHA-256 digest, and
the longest rule takes precedence.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    left,
    lit,
    posexplode_outer,
    regexp_extract,
    right,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from changeflow.plans.reuse import with_pushdown_barrier
from changeflow.plans.skew import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    url: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each page's `key` as `page_id`, its `host` and `path`, the best matching `rule`, and the `verdict`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence; ties go to the longer host, then to `block`. If no
    rule matches, the verdict is `default`. Rules without a host are ignored, a null path is treated as empty, and
    any verdict other than `allow` blocks. Rules are broadcast if their measured size is small; otherwise the join
    salts hot keys.

    The host follows the first `://`, is lowercased (ASCII only) and includes any port or user info. A null URL, or
    one without `://`, has an empty host and path. Duplicate rows and null keys are kept. Other columns are ignored.
    """
    rules = rules.select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter(col("host") != "")
    host, path = (
        regexp_extract(coalesce(col(url), lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_urls = pages.select(
        col(key).alias("page_id"),
        with_pushdown_barrier({"host": _lower_ascii(host), "path": path}),
    )
    # Count duplicates per input partition, so no single task has to restore every copy of a heavily duplicated row.
    parsed_urls = parsed_urls.withColumn("origin", spark_partition_id())

    digest = col("digest")
    digests = transform(_lookup_expressions(rules), _digest)
    exploded = parsed_urls.select(
        "*", posexplode_outer(digests).alias("place", "digest")
    )
    with_candidates = lookup_join(
        exploded.withColumn("prefix", _prefix(digest, prefix_bytes)),
        _rules_by_prefix(rules, prefix_bytes),
        keys=["prefix"],
        spread_by=["page_id"],
        how="left",
    )
    match_precedence = array_max(
        F.filter("candidates", lambda rule: rule["digest"] == digest)["precedence"]
    )
    copy_count = count_if(coalesce("place", lit(0)) == 0)
    best_matches = (
        with_candidates.groupBy(*parsed_urls.columns)
        .agg(F.max(match_precedence).alias("precedence"), copy_count.alias("copies"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )

    rule_length, host_length, is_blocked = _unpack_precedence(col("precedence"))
    rule = concat(right("host", host_length), left("path", rule_length - host_length))
    verdict = when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return best_matches.select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict")
    )


def _lookup_expressions(rules: DataFrame) -> Column:
    """Build every combination of host suffix and path prefix whose shapes occur in the rules.

    A shape is a host's label count, or a path's length and whether it ends in a slash. Using only these shapes
    bounds the number of expressions regardless of URL length.
    """
    label_counts, non_slash_lengths, slash_lengths = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(when(~col("path").endswith("/"), F.length("path"))),
        collect_set(when(col("path").endswith("/"), F.length("path"))),
    ).first()
    host, path = col("host"), col("path")

    def get_prefixes(lengths: list[int]) -> Column:
        return transform(_int_array_literal(lengths), lambda length: left(path, length))

    suffixes = transform(
        _int_array_literal(label_counts),
        lambda n: call_function("substring_index", host, lit("."), -n),
    )
    prefixes = array_union(
        get_prefixes(non_slash_lengths),
        F.filter(get_prefixes(slash_lengths), lambda prefix: prefix.endswith("/")),
    )
    return flatten(
        transform(
            array_distinct(suffixes),
            lambda suffix: transform(prefixes, lambda prefix: _joined(suffix, prefix)),
        )
    )


def _rules_by_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group the rules into one row per hash prefix, so that the join cannot fan out a URL's expressions."""
    is_blocked = ~col("verdict").eqNullSafe(ALLOW)
    rule_length, host_length = (
        F.length(text).cast("long") for text in (concat("host", "path"), "host")
    )
    precedence = (
        shiftleft(rule_length, 32) + shiftleft(host_length, 1) + is_blocked.cast("long")
    )
    return (
        rules.groupBy(_digest(_joined(col("host"), col("path"))).alias("digest"))
        .agg(F.max(precedence).alias("precedence"))
        .groupBy(_prefix(col("digest"), prefix_bytes).alias("prefix"))
        .agg(collect_list(struct("digest", "precedence")).alias("candidates"))
    )


def _unpack_precedence(precedence: Column) -> tuple[Column, Column, Column]:
    rule_length = shiftright(precedence, 32)
    low_bits = precedence % (1 << 32)
    return (
        rule_length.cast("int"),
        shiftright(low_bits, 1).cast("int"),
        low_bits % 2 == 1,
    )


def _joined(host: Column, path: Column) -> Column:
    """Concatenate host and path with `#`. Neither can contain it, so distinct pairs never collide."""
    return concat(host, lit("#"), path)


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _prefix(digest: Column, length: int) -> Column:
    return substring(digest, 1, length)


def _int_array_literal(values: list[int]) -> Column:
    return lit(sorted(values)).cast("array<int>")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
