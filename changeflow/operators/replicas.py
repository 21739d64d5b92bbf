"""Build and reconcile consumer replicas, which hold the table's columns and each row's last `commit_version`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from changeflow.contract import DELETE, INSERT, POSTIMAGE, Commit, Contract
from changeflow.functions.checks import (
    is_distinct_from,
    first_true_name,
    null_as_false,
    true_condition_names,
)
from changeflow.functions.times import truncate_to_millis, timestamp_literal
from changeflow.operators.audit import get_table_records
from changeflow.operators.feed import (
    STATE_CHANGES,
    distinct_changes,
    get_latest_changes,
)
from changeflow.operators.validation import validate_bodies
from changeflow.plans.reuse import materialize
from changeflow.plans.skew import descending_sort_key, first_per_key, lookup_join


def get_latest_state(
    valid_messages: DataFrame, contract: Contract, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the latest `envelope` payload per key, with its commit version and tie-breaker columns.

    Probe events are excluded. Deletes are not published by default, so deleted keys remain.
    """
    payloads = valid_messages.filter(
        col("envelope.event_id") != contract.probe_id
    ).select("envelope.payload.*", "envelope.commit_version", *tie_breakers)
    latest = first_per_key(
        payloads, [contract.key], [descending_sort_key("commit_version"), *tie_breakers]
    )
    return latest.select(*payloads.columns)


def state_from_audit(
    audit: DataFrame, contract: Contract, as_of: datetime
) -> DataFrame:
    """Rebuild the table at `as_of` from the audit store alone, using the latest valid record for each key."""
    records = validate_bodies(get_table_records(audit, contract), contract)
    valid = records.filter(
        col("reason").isNull()
        & (col("envelope.commit_timestamp") <= timestamp_literal(as_of))
    )
    candidates = valid.withColumnRenamed("created_at", "_stored_at")
    return get_latest_state(candidates, contract, ["_stored_at", "audit_path"]).drop(
        "_stored_at"
    )


def merge_feed(replica: DataFrame, feed: DataFrame, contract: Contract) -> DataFrame:
    """Merge each key's latest change into the replica if it is newer than the existing row.

    The `merge_action` is `inserted`, `updated` or `kept`. The merge is idempotent: a rerun marks every row `kept`.
    """
    row = struct(*contract.columns, "commit_version")
    existing = col("_held")
    incoming = col("_offered")
    should_apply = incoming.isNotNull() & ~null_as_false(
        existing["commit_version"] >= incoming["commit_version"]
    )
    changes = get_latest_changes(feed, contract).select(
        contract.key, row.alias("_offered"), "change_type"
    )
    return (
        replica.select(contract.key, row.alias("_held"))
        .join(changes, contract.key, "full")
        .filter(~should_apply | (col("change_type") != DELETE))
        .select(
            when(should_apply, incoming).otherwise(existing).alias("_row"),
            first_true_name(
                {"inserted": existing.isNull(), "updated": should_apply}, "kept"
            ).alias("merge_action"),
        )
        .select("_row.*", "merge_action")
    )


def reconcile_replica(
    replica: DataFrame, table: DataFrame, feed: DataFrame, contract: Contract
) -> DataFrame:
    """Find `missing`, `extra` and `different` keys in a replica, and flag those the feed cannot repair.

    Timestamps are compared at millisecond precision, which is all that messages preserve.
    """
    key = contract.key
    target = col("_held")
    source = col("_source")
    row = _truncate_to_wire_precision(struct(*contract.columns), contract)
    diff = true_condition_names(
        {
            name: is_distinct_from(target[name], source[name])
            for name in contract.value_columns
        }
    )
    mismatches = materialize(
        replica.select(
            key, row.alias("_held"), col("commit_version").alias("replica_version")
        )
        .join(table.select(key, row.alias("_source")), key, "full")
        .filter(is_distinct_from(target, source))
        .select(
            key,
            first_true_name(
                {"missing": target.isNull(), "extra": source.isNull()}, "different"
            ).alias("status"),
            when(target.isNotNull() & source.isNotNull(), diff).alias(
                "differing_columns"
            ),
            "replica_version",
        )
    )
    changes = distinct_changes(feed, contract, STATE_CHANGES).select(
        key, "commit_version"
    )
    pending_counts = (
        lookup_join(
            changes,
            mismatches.select(key, "replica_version"),
            [key],
            ["commit_version"],
        )
        .groupBy(key)
        .agg(
            count_if(
                ~null_as_false(col("commit_version") <= col("replica_version"))
            ).alias("pending_count")
        )
    )
    return (
        mismatches.join(pending_counts, key, "left")
        .fillna(0, ["pending_count"])
        .withColumn("needs_resync", col("pending_count") == 0)
    )


def build_corrective_changes(
    replica: DataFrame, table: DataFrame, contract: Contract, commit: Commit
) -> DataFrame:
    """Build one change per key that differs between replica and source, with the `replica_version` it overrides."""
    key = contract.key
    row = struct(*contract.columns)
    target = col("_held")
    source = col("_source")
    return (
        replica.select(
            key, row.alias("_held"), col("commit_version").alias("replica_version")
        )
        .join(table.select(key, row.alias("_source")), key, "full")
        .filter(
            is_distinct_from(
                _truncate_to_wire_precision(target, contract),
                _truncate_to_wire_precision(source, contract),
            )
        )
        .withColumn("_row", coalesce(source, target))
        .select(
            "_row.*",
            first_true_name(
                {INSERT: target.isNull(), DELETE: source.isNull()}, POSTIMAGE
            ).alias("change_type"),
            "replica_version",
            lit(commit.version).cast("bigint").alias("commit_version"),
            timestamp_literal(commit.at).alias("commit_timestamp"),
        )
    )


def apply_corrections(
    replica: DataFrame, corrections: DataFrame, contract: Contract
) -> DataFrame:
    """Apply the output of `build_corrective_changes` to the replica, regardless of existing row versions."""
    columns = [*contract.columns, "commit_version"]
    unchanged = replica.join(corrections, contract.key, "left_anti").select(*columns)
    return unchanged.union(
        corrections.filter(col("change_type") != DELETE).select(*columns)
    )


def _truncate_to_wire_precision(row: Column, contract: Contract) -> Column:
    """Truncate a row's timestamps to the millisecond precision used in messages."""
    timestamps = {name: truncate_to_millis(row[name]) for name in contract.time_columns}
    return struct(
        *(timestamps.get(name, row[name]).alias(name) for name in contract.columns)
    )
