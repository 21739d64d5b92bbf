"""Envelope validation rules, applied to received message bodies and to change rows before publishing."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    nullif,
    substring_index,
)
from pyspark.sql.types import DoubleType, StringType

from changeflow.contract import Contract
from changeflow.functions.checks import (
    first_true_name,
    null_as_false,
    is_finite,
    true_condition_names,
)
from changeflow.functions.identity import event_id
from changeflow.functions.text import (
    SAFE_KEY_PATTERN,
    is_blank,
    is_safe_key,
    full_match,
)
from changeflow.functions.times import has_four_digit_year
from changeflow.operators.decoding import parse_envelopes
from changeflow.operators.feed import deduplicate_feed, rename_feed_columns
from changeflow.plans.reuse import with_pushdown_barrier


def validate_envelopes(parsed: DataFrame, contract: Contract) -> DataFrame:
    """Keep successfully decoded rows from `parse_envelopes` and list their rule violations in `errors`."""
    return (
        parsed.filter(col("decode_error").isNull())
        .withColumn("errors", violated_rules(contract))
        .withColumn("first_error", nullif(substring_index("errors", ",", 1), lit("")))
        .withColumn("is_valid", col("errors") == "")
    )


def validate_bodies(messages: DataFrame, contract: Contract) -> DataFrame:
    """Parse `body` into `envelope` and add `reason`: the decode error or first violated rule, null if valid."""
    return parse_envelopes(messages, contract).select(
        *messages.columns, "envelope", _rejection_reason(contract)
    )


def violated_rules(contract: Contract) -> Column:
    """List the rules that the `envelope` column violates."""
    return true_condition_names(_envelope_violations(contract))


def validate_changes(feed: DataFrame, contract: Contract) -> DataFrame:
    """Deduplicate the feed and list in `errors` every reason a receiver would reject each row."""
    year_checks = array(
        *map(has_four_digit_year, ("commit_timestamp", *contract.time_columns))
    )
    violations = content_violations(contract) | {
        "change_type": ~null_as_false(col("change_type").isin(*contract.publishable)),
        "timestamps": col("commit_timestamp").isNull()
        | array_contains(year_checks, False),
    }
    return (
        rename_feed_columns(deduplicate_feed(feed, contract))
        .select(
            contract.key,
            "commit_version",
            "change_type",
            true_condition_names(violations).alias("errors"),
        )
        .withColumn("publishable", col("errors") == "")
    )


def content_violations(contract: Contract) -> dict[str, Column]:
    """Return violation conditions for a change row's columns and commit version, after `rename_feed_columns`."""
    violations = {
        name: col(name).isNull() for name in contract.required_columns
    } | _column_violations(contract, "")
    return violations | {"commit_version": ~null_as_false(col("commit_version") >= 0)}


def _column_violations(contract: Contract, prefix: str) -> dict[str, Column]:
    """Return conditions that flag an unsafe key, blank required strings and non-finite required doubles."""
    violations = {}
    for field in contract.payload:
        value = col(prefix + field.name)
        if field.name == contract.key:
            violations[field.name] = ~is_safe_key(value)
        elif not field.nullable and field.dataType == StringType():
            violations[field.name] = is_blank(value)
        elif not field.nullable and field.dataType == DoubleType():
            violations[field.name] = ~is_finite(value)
    return violations


@cache
def _envelope_violations(contract: Contract) -> dict[str, Column]:
    """Return each rule's violation condition in reporting order. A null fails every rule that checks it."""
    envelope = col("envelope")
    key = envelope["payload"][contract.key].cast("string")
    expected_id = event_id(
        contract, key, envelope["commit_version"], envelope["change_type"]
    )
    id_pattern = f"{contract.table}-{SAFE_KEY_PATTERN}-v[0-9]+-(?:{'|'.join(contract.publishable)})"
    header_checks = {
        "event_id": is_blank(envelope["event_id"]),
        "source": ~null_as_false(envelope["source"] == contract.source),
        "catalog": ~null_as_false(envelope["catalog"] == contract.catalog),
        "schema": ~null_as_false(envelope["schema"] == contract.schema),
        "table": ~null_as_false(envelope["table"] == contract.table),
        "primary_key": ~is_safe_key(envelope["primary_key"]),
        "change_type": ~null_as_false(
            envelope["change_type"].isin(*contract.publishable)
        ),
        "commit_version": ~null_as_false(envelope["commit_version"] >= 0),
        "payload": envelope["payload"].isNull(),
    }
    cross_field_checks = {
        "key_match": ~null_as_false(envelope["primary_key"] == key),
        "id_match": ~null_as_false(envelope["event_id"] == expected_id),
        "id_pattern": ~full_match(envelope["event_id"], id_pattern),
    }
    payload_checks = {
        (
            f"payload_{name}"
            if name in header_checks or name in cross_field_checks
            else name
        ): check
        for name, check in _column_violations(contract, "envelope.payload.").items()
    }
    return header_checks | payload_checks | cross_field_checks


@cache
def _rejection_reason(contract: Contract) -> Column:
    # Skip the expensive pattern check: an ID that passes all other rules also matches it, so it never fails first.
    violations = {
        rule: check
        for rule, check in _envelope_violations(contract).items()
        if rule != "id_pattern"
    }
    return with_pushdown_barrier(
        {"reason": coalesce("decode_error", first_true_name(violations))}
    )
