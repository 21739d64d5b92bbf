"""Receiver-side delivery processing: partition resolution, validation and duplicate detection."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get_json_object,
    lit,
    max_by,
    when,
)

from changeflow.contract import Contract
from changeflow.functions.checks import first_true_name
from changeflow.functions.identity import audit_path
from changeflow.functions.strict_json import first_member_text
from changeflow.functions.text import is_blank
from changeflow.functions.times import utc_date
from changeflow.operators.validation import validate_bodies
from changeflow.plans.reuse import with_pushdown_barrier
from changeflow.plans.skew import first_per_key, lookup_join

# Broker offsets are strings, so they are excluded from the sort order.
ARRIVAL_ORDER = ("enqueued_time", "sequence_number", "delivery_id")
BROKER_POSITION = ("partition_id", "sequence_number")


def with_delivery_metadata(deliveries: DataFrame) -> DataFrame:
    """Resolve `partition_id` and record its source in `found_in`: `direct`, `context` or `none`.

    A blank partition id falls back to the first `PartitionId` field in the JSON `partition_context`.
    """
    from_context, resolved = _partition_columns()
    other_columns = [name for name in deliveries.columns if name != "partition_id"]
    return deliveries.withColumn("_from_context", from_context).select(
        *other_columns, resolved
    )


def filter_deliveries_with_partition(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with a resolved partition id, without validating their bodies."""
    return with_delivery_metadata(deliveries).filter(col("partition_id").isNotNull())


def with_audit_path(envelopes: DataFrame, contract: Contract) -> DataFrame:
    """Add the `event_id` and target `audit_path` of each `envelope`."""
    event_id = col("envelope.event_id")
    path = audit_path(contract, event_id, col("envelope.commit_timestamp"))
    return envelopes.withColumns({"event_id": event_id, "audit_path": path})


def validate_deliveries(deliveries: DataFrame, contract: Contract) -> DataFrame:
    """Add a rejection `reason`, which is null if the delivery has a partition and a valid body.

    The added `envelope`, `event_id` and `audit_path` are only reliable when `reason` is null.
    """
    validated = validate_bodies(with_delivery_metadata(deliveries), contract)
    reason = when(col("partition_id").isNull(), "no_partition").otherwise(col("reason"))
    return with_audit_path(validated.withColumn("reason", reason), contract)


def filter_accepted_deliveries(deliveries: DataFrame, contract: Contract) -> DataFrame:
    """Return the deliveries that pass `validate_deliveries`."""
    return (
        validate_deliveries(deliveries, contract)
        .filter(col("reason").isNull())
        .drop("reason")
    )


def quarantine(validated: DataFrame) -> DataFrame:
    """Return rejected deliveries as dead letters with their reason, broker position and original body."""
    return validated.filter(col("reason").isNotNull()).select(
        "delivery_id",
        "reason",
        *BROKER_POSITION,
        "broker_offset",
        "enqueued_time",
        "partition_key",
        "body",
    )


def get_latest_rejection_reasons(dead_letters: DataFrame) -> DataFrame:
    """Return the latest rejection reason, as `refusal`, for each `event_id` found in the rejected bodies."""
    event_id = get_json_object(col("body").cast("string"), "$.event_id").alias(
        "event_id"
    )
    return dead_letters.groupBy(event_id).agg(
        max_by("reason", "enqueued_time").alias("refusal")
    )


def only_deliveries(deliveries: DataFrame, chosen: DataFrame) -> DataFrame:
    """Filter deliveries to the ids in `chosen`. Bodies are shuffled only if there are too many ids to broadcast."""
    return lookup_join(
        deliveries,
        chosen.select("delivery_id"),
        ["delivery_id"],
        ["delivery_id"],
        "left_semi",
    )


def get_earliest_deliveries(
    accepted: DataFrame, key: str, *columns: Column | str
) -> DataFrame:
    """Return the earliest delivery per `key`, with the arrival order columns and the given columns."""
    return first_per_key(
        accepted.select(key, *ARRIVAL_ORDER, *columns), [key], ARRIVAL_ORDER
    )


def message_columns() -> tuple[Column, Column]:
    """Return the `key` and `value` columns for forwarding a valid body unchanged."""
    return col("envelope.primary_key").alias("key"), col("body").cast("string").alias(
        "value"
    )


def flag_duplicates(validated: DataFrame, created: DataFrame) -> DataFrame:
    """Add `duplicate`: false for deliveries in `created`, true for other accepted ones, otherwise null.

    The join key includes the unique delivery id, so heavily duplicated messages do not cause skew.
    """
    created_keys = created.select(
        "delivery_id", "audit_path", lit(True).alias("_created")
    )
    return (
        validated.join(created_keys, ["delivery_id", "audit_path"], "left")
        .withColumn("duplicate", when(col("reason").isNull(), col("_created").isNull()))
        .drop("_created")
    )


def classify_duplicates(validated: DataFrame, audit: DataFrame) -> DataFrame:
    """Flag deliveries whose audit path appears in `audit` or an earlier delivery, without writing anything.

    The deduplication key is the path, so an event id counts as new once per commit date. `validated` is read twice.
    """
    earliest = get_earliest_deliveries(
        validated.filter(col("reason").isNull()), "audit_path"
    )
    return flag_duplicates(
        validated, earliest.join(audit.select("audit_path"), "audit_path", "left_anti")
    )


def count_daily_captures(accepted: DataFrame) -> DataFrame:
    """Count deliveries, distinct captured events and duplicates per commit date and change type."""
    return (
        accepted.groupBy(
            utc_date("envelope.commit_timestamp").alias("commit_date"),
            "envelope.change_type",
        )
        .agg(
            count("*").alias("delivery_count"),
            count_distinct("event_id").alias("captured_count"),
        )
        .withColumn("duplicate_count", col("delivery_count") - col("captured_count"))
    )


@cache
def _partition_columns() -> tuple[Column, Column]:
    direct = col("partition_id")
    from_context = col("_from_context")
    is_present = {"direct": ~is_blank(direct), "context": ~is_blank(from_context)}
    resolved = {
        "partition_id": when(is_present["direct"], direct).when(
            is_present["context"], from_context
        ),
        "found_in": first_true_name(is_present, "none"),
    }
    context_partition_id = first_member_text(col("partition_context"), "PartitionId")
    return when(is_blank(direct), context_partition_id), with_pushdown_barrier(resolved)
