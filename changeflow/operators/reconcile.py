"""Reconcile the change feed, the audit store and receiver telemetry.

Duplicates are removed or aggregated before each join to avoid fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    timestamp_seconds,
    when,
)

from changeflow.contract import FEED_TYPE, PROBE_COMMIT, Contract
from changeflow.functions.checks import (
    any_true,
    is_distinct_from,
    first_true_name,
    true_condition_names,
    null_as_zero,
)
from changeflow.functions.identity import audit_path
from changeflow.functions.times import (
    HOUR,
    truncate_to_millis,
    timestamp_literal,
    time_bucket,
)
from changeflow.operators.audit import get_table_records
from changeflow.operators.decoding import parse_envelopes
from changeflow.operators.deliveries import filter_accepted_deliveries
from changeflow.operators.feed import (
    distinct_events,
    deduplicate_feed,
    with_event_id,
    rename_feed_columns,
)
from changeflow.operators.telemetry import (
    FAILED,
    PROCESSED,
    get_processed_events,
    parse_receiver_events,
)
from changeflow.operators.validation import content_violations
from changeflow.plans.ordered import total, with_preceding_aggregates
from changeflow.plans.reuse import materialize
from changeflow.plans.skew import salted_join


def reconcile_capture(
    feed: DataFrame, audit: DataFrame, contract: Contract
) -> DataFrame:
    """Check that each event ID in the feed or audit store has exactly one record, at the expected path.

    The `status` is `probe`, `unexpected`, `missing`, `multiple`, `misplaced` or `ok`. Bodies are not read.
    """
    record_stats = (
        get_table_records(audit, contract)
        .groupBy("event_id")
        .agg(count("*").alias("record_count"), F.min("audit_path").alias("first_path"))
    )
    statuses = {
        "probe": col("event_id") == contract.probe_id,
        "unexpected": col("expected_path").isNull(),
        **placement_violations(),
    }
    return (
        distinct_events(feed, contract)
        .select("event_id", "expected_path")
        .join(record_stats, "event_id", "full")
        .fillna(0)
        .select(
            "event_id",
            first_true_name(statuses, "ok").alias("status"),
            "record_count",
            "expected_path",
            "first_path",
        )
    )


def placement_violations() -> dict[str, Column]:
    """Return placement violation conditions based on `record_count`, `first_path` and `expected_path`."""
    return {
        "missing": null_as_zero("record_count") == 0,
        "multiple": col("record_count") > 1,
        "misplaced": col("first_path") != col("expected_path"),
    }


def reconcile_content(
    feed: DataFrame, audit: DataFrame, contract: Contract
) -> DataFrame:
    """Compare each audit record's body with its matching change event and list the failed checks."""
    records = get_table_records(audit, contract).select(
        "audit_path", "event_id", "body"
    )
    matched = salted_join(
        records, distinct_events(feed, contract), ["event_id"], ["audit_path"]
    )
    return (
        parse_envelopes(matched, contract)
        .select(
            "audit_path",
            "event_id",
            content_differences(contract).alias("failed_checks"),
        )
        .withColumn("content_ok", col("failed_checks") == "")
    )


def content_differences(contract: Contract) -> Column:
    """Return `decode_error` if set, otherwise the fields that differ between `envelope` and the change row.

    Payload timestamps only need to parse, because messages have lower precision than the table.
    """
    envelope = col("envelope")
    location = {
        "catalog": contract.catalog,
        "schema": contract.schema,
        "table": contract.table,
    }
    differences = {
        "event_id": is_distinct_from(envelope["event_id"], col("event_id")),
        "source": is_distinct_from(envelope["source"], contract.source),
        "location": any_true(
            is_distinct_from(envelope[name], value) for name, value in location.items()
        ),
        "primary_key": is_distinct_from(
            envelope["primary_key"], col(contract.key).cast("string")
        ),
        "change_type": is_distinct_from(envelope["change_type"], col("change_type")),
        "commit_version": is_distinct_from(
            envelope["commit_version"], col("commit_version")
        ),
        "commit_timestamp": is_distinct_from(
            truncate_to_millis(envelope["commit_timestamp"]),
            truncate_to_millis("commit_timestamp"),
        ),
    }
    for name in contract.columns:
        if name not in contract.time_columns:
            differences[f"payload_{name}"] = is_distinct_from(
                envelope["payload"][name], col(name)
            )
    return coalesce("decode_error", true_condition_names(differences))


def find_leaked_changes(
    feed: DataFrame, audit: DataFrame, contract: Contract
) -> DataFrame:
    """Return audit records for changes that must never be published, such as pre-images and deletes."""
    unpublishable = deduplicate_feed(
        feed.filter(~col(FEED_TYPE).isin(*contract.publishable)), contract
    )
    changes = rename_feed_columns(with_event_id(unpublishable, contract))
    id_columns = ["event_id", contract.key, "commit_version", "change_type"]
    records = get_table_records(audit, contract).select(
        "audit_path", "event_id", "created_at"
    )
    leaked = salted_join(
        records, changes.select(*id_columns), ["event_id"], ["audit_path"]
    )
    return leaked.select("audit_path", *id_columns, "created_at")


def reconcile_audit_telemetry(
    audit: DataFrame, telemetry: DataFrame, contract: Contract
) -> DataFrame:
    """Compare the audit record count with the number of logged non-duplicate captures for each event ID.

    The `status` is `ok`, `unlogged` (more records than logged captures) or `unstored` (fewer, or none at all).
    """
    is_duplicate = col("duplicate")
    is_log_row = col("time_generated").isNotNull()
    record_count = col("record_count")
    created_count = col("created_count")
    statuses = {
        "ok": (record_count == created_count) & (record_count > 0),
        "unlogged": record_count > created_count,
    }
    return (
        get_processed_events(telemetry)
        .select(
            "event_id", "time_generated", "partition_id", "sequence_number", "duplicate"
        )
        .distinct()
        .unionByName(
            get_table_records(audit, contract).select("event_id"),
            allowMissingColumns=True,
        )
        .groupBy("event_id")
        .agg(
            count_if(~is_log_row).alias("record_count"),
            count_if(~is_duplicate).alias("created_count"),
            count_if(is_duplicate).alias("duplicate_count"),
            count_if(is_log_row & is_duplicate.isNull()).alias("unknown_count"),
        )
        .withColumn("status", first_true_name(statuses, "unstored"))
    )


def explain_missing_events(
    feed: DataFrame,
    audit: DataFrame,
    accepted: DataFrame,
    telemetry: DataFrame,
    contract: Contract,
) -> DataFrame:
    """Classify each event that has no audit record by the pipeline stage it reached.

    The `cause` is `invalid_at_source`, `record_lost` (it was processed), `storage_failed`, `waiting` (the
    broker has it) or `no_trace`.
    """
    trace = col("trace")
    trace_counts = (
        _union_event_traces(accepted, audit, telemetry, contract)
        .groupBy("event_id")
        .agg(
            count_if(trace == "record").alias("_records"),
            count_if(trace == PROCESSED).alias("_processings"),
            count_if(trace == "delivery").alias("delivery_count"),
            count_if(trace == FAILED).alias("failed_count"),
        )
    )
    causes = {
        "invalid_at_source": col("_invalid"),
        "record_lost": col("_processings") > 0,
        "storage_failed": col("failed_count") > 0,
        "waiting": col("delivery_count") > 0,
    }
    id_columns = ["event_id", contract.key, "commit_version"]
    return (
        distinct_events(feed, contract)
        .select(
            *id_columns,
            any_true(content_violations(contract).values()).alias("_invalid"),
        )
        .join(trace_counts, "event_id", "left")
        .fillna(0, ["_records", "delivery_count", "failed_count"])
        .filter(col("_records") == 0)
        .select(
            *id_columns,
            first_true_name(causes, "no_trace").alias("cause"),
            "delivery_count",
            "failed_count",
        )
    )


def trace_probe(
    deliveries: DataFrame, audit: DataFrame, telemetry: DataFrame, contract: Contract
) -> DataFrame:
    """Summarize all connectivity probes in one row. They must share a single record at the expected path."""
    probe_id = lit(contract.probe_id)
    trace = col("trace")
    body = col("body").cast("string")
    # Only decode bodies that contain the probe ID or Unicode escapes that could encode it.
    accepted = filter_accepted_deliveries(
        deliveries.filter(body.contains(probe_id) | body.contains("\\u")), contract
    )
    record_count = count_if(trace == "record")
    path_matches = count_if(
        col("audit_path")
        == audit_path(contract, probe_id, timestamp_literal(PROBE_COMMIT.at))
    )
    placeholder_row = audit.sparkSession.range(1, numPartitions=1).select(
        probe_id.alias("event_id")
    )
    return (
        _union_event_traces(accepted, audit, telemetry, contract)
        .filter(col("event_id") == probe_id)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            count_if(trace == "delivery").alias("delivery_count"),
            record_count.alias("record_count"),
            count_if(trace == PROCESSED).alias("processed_count"),
            ((record_count == 1) & (path_matches == 1)).alias("captured_once"),
        )
    )


def with_capture_time(
    feed: DataFrame, audit: DataFrame, contract: Contract
) -> DataFrame:
    """Return each event with `stored_at`, the creation time of the record at its expected path, or null if absent."""
    capture_times = audit.select(
        col("audit_path").alias("expected_path"), col("created_at").alias("stored_at")
    )
    return distinct_events(feed, contract).join(capture_times, "expected_path", "left")


def check_commit_completeness(
    feed: DataFrame, audit: DataFrame, contract: Contract
) -> DataFrame:
    """Count captured events per commit. The audit store is complete up to a commit if `missing_so_far` is 0."""
    is_complete = count("*") == count("stored_at")
    commits = materialize(
        with_capture_time(feed, audit, contract)
        .groupBy("commit_version")
        .agg(
            count("*").alias("event_count"),
            count("stored_at").alias("captured_count"),
            is_complete.alias("is_complete"),
            when(is_complete, F.max("stored_at")).alias("completed_at"),
        )
    )
    missing_count = col("event_count") - col("captured_count")
    cumulative = with_preceding_aggregates(
        commits, [], ["commit_version"], {"missing_so_far": total(missing_count)}
    )
    return cumulative.withColumn(
        "missing_so_far", col("missing_so_far") + missing_count
    )


def capture_backlog_by_hour(
    feed: DataFrame, audit: DataFrame, contract: Contract
) -> DataFrame:
    """Count committed events, captured events and the end-of-hour backlog for every hour, including idle ones.

    Capture times earlier than the commit are clamped to the commit time, so the backlog is never negative.
    """
    captured_at = when(
        col("stored_at").isNotNull(), greatest("stored_at", "commit_timestamp")
    )
    hours = array(time_bucket("commit_timestamp", HOUR), time_bucket(captured_at, HOUR))
    hourly_counts = materialize(
        with_capture_time(feed, audit, contract)
        .select(posexplode(hours).alias("step", "hour"))
        .filter(col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            count_if(col("step") == 0).alias("committed_count"),
            count_if(col("step") == 1).alias("captured_count"),
        )
    )
    start_hour, end_hour = hourly_counts.agg(
        null_as_zero(F.min("hour")), null_as_zero(F.max("hour") + 1)
    ).first()
    all_hours = (
        feed.sparkSession.range(start_hour, end_hour)
        .toDF("hour")
        .join(hourly_counts, "hour", "left")
        .fillna(0)
    )
    backlog_change = col("committed_count") - col("captured_count")
    return with_preceding_aggregates(
        all_hours, [], ["hour"], {"carried": total(backlog_change)}
    ).select(
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        "committed_count",
        "captured_count",
        (col("carried") + backlog_change).alias("backlog_count"),
    )


def _union_event_traces(
    accepted: DataFrame, audit: DataFrame, telemetry: DataFrame, contract: Contract
) -> DataFrame:
    """Union event IDs from all sources. `trace` is `delivery`, `record` (with its path) or a telemetry event name."""
    logs = parse_receiver_events(telemetry, PROCESSED, FAILED).select(
        "event_id", col("event_name").alias("trace")
    )
    records = get_table_records(audit, contract).select(
        "event_id", lit("record").alias("trace"), "audit_path"
    )
    return logs.union(accepted.select("event_id", lit("delivery"))).unionByName(
        records, allowMissingColumns=True
    )
