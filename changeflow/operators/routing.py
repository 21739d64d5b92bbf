"""Fan out changes to subscribers according to their filter rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    first,
    isnan,
    lit,
    struct,
    when,
)

from changeflow.contract import FEED_TYPE, FEED_VERSION, Contract
from changeflow.operators.feed import STATE_CHANGES, deduplicate_feed
from changeflow.plans.skew import lookup_join


def route_subscriptions(
    feed: DataFrame,
    rules: DataFrame,
    contract: Contract,
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Return one feed row per subscriber and state change that matches any of the subscriber's rules.

    A rule has a `rule_id`, a `subscriber` and a `change_type` (null matches all types). `predicate` takes
    the rule as a struct and returns its additional filter on the table's columns. The result includes the
    number of matching rules (`rule_count`) and their lowest ID (`first_rule_id`).
    """
    id_columns = [contract.key, FEED_VERSION, FEED_TYPE]
    changes = deduplicate_feed(
        feed.filter(col(FEED_TYPE).isin(*STATE_CHANGES)), contract
    )
    # String columns go into the grouping key, since aggregating them would force a sort.
    group_columns = [
        name
        for name, dtype in changes.dtypes
        if name in id_columns or dtype == "string"
    ]
    return (
        with_matching_rule(changes, rules, predicate, id_columns)
        .groupBy(*group_columns, "_rule.subscriber")
        .agg(
            *(
                first(name).alias(name)
                for name in changes.columns
                if name not in group_columns
            ),
            count("*").alias("rule_count"),
            F.min("_rule.rule_id").alias("first_rule_id"),
        )
    )


def with_matching_rule(
    changes: DataFrame,
    rules: DataFrame,
    predicate: Callable[[Column], Column],
    id_columns: Sequence[str],
) -> DataFrame:
    """Return one row per change and matching `_rule`. `id_columns` uniquely identify a change."""
    types = when(col("change_type").isNull(), lit(list(STATE_CHANGES))).otherwise(
        array("change_type")
    )
    rules_by_type = rules.select(
        explode(types).alias(FEED_TYPE), struct(*rules.columns).alias("_rule")
    )
    return lookup_join(changes, rules_by_type, [FEED_TYPE], id_columns).filter(
        predicate(col("_rule"))
    )


def equals(value: Column, expected: Column) -> Column:
    """Check that `value` equals `expected`. A null `expected` matches everything."""
    return expected.isNull() | (value == expected)


def starts_with(text: Column, prefix: Column) -> Column:
    """Check that `text` starts with the literal `prefix`. A null `prefix` matches everything."""
    return prefix.isNull() | text.startswith(prefix)


def within(value: Column, lower: Column, upper: Column) -> Column:
    """Check that `value` is within inclusive bounds. Null bounds are ignored; any comparison with NaN fails."""

    def is_at_most(left: Column, right: Column) -> Column:
        return (left <= right) & ~isnan(right)

    return (lower.isNull() | is_at_most(lower, value)) & (
        upper.isNull() | is_at_most(value, upper)
    )
