"""Run a deployment's acceptance checks on every event, restart and replay, and summarise the results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    when,
)

from changeflow.contract import INSERT, POSTIMAGE, PREIMAGE, Contract
from changeflow.functions.checks import first_true_name, null_as_false, null_as_zero
from changeflow.functions.times import (
    HOUR,
    add_seconds,
    truncate_to_millis,
    elapsed_ms,
    time_bucket,
)
from changeflow.operators.audit import get_table_records
from changeflow.operators.decoding import parse_envelopes
from changeflow.operators.feed import (
    distinct_events,
    filter_publishable,
    rename_feed_columns,
)
from changeflow.operators.reconcile import content_differences, placement_violations
from changeflow.operators.telemetry import get_processed_events, property_errors
from changeflow.plans.ordered import (
    POSITION,
    running_min,
    total,
    with_position,
    with_preceding_aggregates,
)
from changeflow.plans.skew import lookup_join

PASSED = "passed"

# How long to monitor the receiver for reprocessing after a restart.
WATCH_SECONDS = 60

SUMMARY_SCHEMA = (
    "check_name string, checked_count bigint, failed_count bigint, passed boolean, duplicate_observations bigint, "
    "mean_latency_ms double, max_latency_ms double"
)


def verify_changes(
    feed: DataFrame, audit: DataFrame, telemetry: DataFrame, contract: Contract
) -> DataFrame:
    """Return a `verdict` per event: `passed`, with its latency, or the name of the first failed check.

    An event passes if its version exceeds that of earlier inserts of its key; it has one audit record, with the
    expected path and content; its pre-image has none; and it has telemetry, all complete and not before its commit.
    """
    is_insert = col("change_type") == INSERT
    is_update = col("change_type") == POSTIMAGE
    # Duplicates cannot change a minimum timestamp, so `carry_from` needs neither a second deduplication nor the payload.
    events = with_preceding_aggregates(
        distinct_events(feed, contract).withColumn("_is_insert", is_insert),
        [contract.key],
        ["commit_version", "_is_insert"],
        {"_higher_insert_at": running_min(when(is_insert, col("commit_timestamp")))},
        descending=True,
        carry_from=rename_feed_columns(filter_publishable(feed, contract)),
    )
    processed = (
        get_processed_events(telemetry)
        .groupBy("event_id")
        .agg(
            F.min("time_generated").alias("_processed_at"),
            bool_or(property_errors() != "").alias("_incomplete"),
        )
    )
    latency = elapsed_ms(truncate_to_millis("commit_timestamp"), "_processed_at")
    failure_rules = {
        "out_of_order": is_update
        & (col("_higher_insert_at") < col("commit_timestamp")),
        **placement_violations(),
        "content": content_differences(contract) != "",
        "preimage_captured": col("_preimage_stored"),
        "no_telemetry": col("_processed_at").isNull(),
        "bad_telemetry": col("_incomplete"),
        "negative_latency": latency < 0,
    }
    return (
        events.join(_aggregate_audit_evidence(audit, contract), "event_id", "left")
        .join(processed, "event_id", "left")
        .withColumn("verdict", first_true_name(failure_rules, PASSED))
        .select(
            "event_id",
            "change_type",
            "verdict",
            when(col("verdict") == PASSED, latency).alias("latency_ms"),
        )
    )


def check_restart(
    restarts: DataFrame,
    feed: DataFrame,
    audit: DataFrame,
    telemetry: DataFrame,
    contract: Contract,
    watch_seconds: int = WATCH_SECONDS,
) -> DataFrame:
    """Check each publisher restart over the window from the stop until `watch_seconds` after the restart.

    The `verdict` is `reprocessed` if an event stored before the stop was processed again without being
    flagged as a duplicate, `records_changed` if records appeared while the source was idle, otherwise `passed`.
    """
    windows = restarts.withColumn(
        "watch_end", add_seconds("restarted_at", watch_seconds)
    )
    records = get_table_records(audit, contract).select(
        "event_id", "audit_path", "created_at"
    )
    timeline = records.select(
        "audit_path", col("created_at").alias("time"), lit(True).alias("is_record")
    ).union(
        distinct_events(feed, contract).select(
            "expected_path", "commit_timestamp", lit(False)
        )
    )
    failure_rules = {
        "reprocessed": col("unflagged_count") > 0,
        "records_changed": (col("source_event_count") == 0)
        & (col("baseline_count") != col("final_count")),
    }
    return (
        _count_at_window_bounds(windows, timeline)
        .join(
            _count_reprocessed_events(windows, records, telemetry, watch_seconds),
            "restart_id",
            "left",
        )
        .fillna(0)
        .withColumn("verdict", first_true_name(failure_rules, PASSED))
    )


def check_replay(
    requests: DataFrame, audit: DataFrame, telemetry: DataFrame, contract: Contract
) -> DataFrame:
    """Check that each replayed event still has one record and was flagged as a duplicate since the replay started.

    Requests and evidence are unioned into one timeline per event and aggregated in reverse order, so the cost
    for a hot event is the sum of its request and observation counts rather than their product.
    """
    evidence = (
        get_processed_events(telemetry)
        .filter("duplicate")
        .select("event_id", col("time_generated").alias("time"))
        .unionByName(
            get_table_records(audit, contract).select("event_id"),
            allowMissingColumns=True,
        )
        .groupBy("event_id", "time")
        .agg(count("*").alias("copies"))
    )
    matched_evidence = lookup_join(
        evidence,
        requests.select("event_id").distinct(),
        ["event_id"],
        ["time"],
        "left_semi",
    )
    replay_starts = requests.select(
        "event_id", col("started_at").alias("time"), "replay_id"
    )
    time = col("time")
    is_request = col("replay_id").isNotNull()
    # Audit records have a null time and sort last, so every request's aggregates include them.
    timeline = with_position(
        replay_starts.unionByName(matched_evidence, allowMissingColumns=True),
        ["event_id", time.isNull(), time, ~is_request, "replay_id"],
    )
    following_aggs = {
        "record_count": total(when(time.isNull(), col("copies"))),
        "duplicate_count": total(when(time.isNotNull(), col("copies"))),
        "first_duplicate_at": running_min(when(~is_request, time)),
    }
    failure_rules = {
        "no_record": col("record_count") == 0,
        "multiple_records": col("record_count") > 1,
        "no_duplicate_seen": col("duplicate_count") == 0,
    }
    return (
        with_preceding_aggregates(
            timeline, ["event_id"], [POSITION], following_aggs, descending=True
        )
        .filter(is_request)
        .select(
            "replay_id",
            "event_id",
            *following_aggs,
            first_true_name(failure_rules, PASSED).alias("verdict"),
        )
    )


def evidence_summary(
    spark: SparkSession, contract: Contract, **check_results: DataFrame
) -> DataFrame:
    """Roll up check results into one row per change type, plus `restart`, `replay`, `secrets` and `overall`.

    Accepts any of `changes`, `restarts`, `replays`, `secrets` and `scanned`, whose `body_count` is the number of
    bodies scanned for secrets. A check with no input rows passes.
    """
    check_name = col("check_name")
    verdict_counts = (
        lit(1).alias("checked"),
        (col("verdict") != PASSED).cast("int").alias("failed"),
    )
    projections = {
        "changes": (
            col("change_type").alias("check_name"),
            *verdict_counts,
            "latency_ms",
        ),
        "restarts": (
            lit("restart").alias("check_name"),
            *verdict_counts,
            "duplicate_count",
        ),
        "replays": (
            lit("replay").alias("check_name"),
            *verdict_counts,
            "duplicate_count",
        ),
        "scanned": (
            lit("secrets").alias("check_name"),
            col("body_count").alias("checked"),
        ),
        "secrets": (lit("secrets").alias("check_name"), lit(1).alias("failed")),
    }
    all_check_names = explode(
        lit([*contract.publishable, "restart", "replay", "secrets"])
    ).alias("check_name")
    zero_counts = (
        lit(0).alias(name) for name in ("checked", "failed", "duplicate_count")
    )
    parts = [
        spark.range(1, numPartitions=1).select(
            all_check_names, *zero_counts, lit(None).cast("double").alias("latency_ms")
        ),
        *(df.select(*projections[check]) for check, df in check_results.items()),
    ]
    failed_count = null_as_zero(F.sum("failed"))
    is_change = check_name.isin(*contract.publishable)
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
        )
        .rollup("check_name")
        .agg(
            null_as_zero(F.sum("checked")).alias("checked_count"),
            failed_count.alias("failed_count"),
            (failed_count == 0).alias("passed"),
            when(
                check_name.isin("restart", "replay"),
                null_as_zero(F.sum("duplicate_count")),
            ).alias("duplicate_observations"),
            when(is_change, avg("latency_ms")).alias("mean_latency_ms"),
            when(is_change, F.max("latency_ms")).alias("max_latency_ms"),
        )
        .fillna({"check_name": "overall"})
    )


def _aggregate_audit_evidence(audit: DataFrame, contract: Contract) -> DataFrame:
    """Return the record count and first record per event ID. A leaked pre-image is flagged on its update event."""
    records = parse_envelopes(get_table_records(audit, contract), contract)
    is_leaked = col("event_id").endswith(f"-{PREIMAGE}") & lit(
        PREIMAGE not in contract.publishable
    )
    target_event_id = when(
        is_leaked, regexp_replace("event_id", rf"{PREIMAGE}\z", POSTIMAGE)
    ).otherwise(col("event_id"))
    record = struct(col("audit_path").alias("first_path"), "decode_error", "envelope")
    return (
        records.withColumns({"_leaked": is_leaked, "event_id": target_event_id})
        .groupBy("event_id")
        .agg(
            count_if(~col("_leaked")).alias("record_count"),
            min_by(record, when(~col("_leaked"), col("audit_path"))).alias("_record"),
            bool_or("_leaked").alias("_preimage_stored"),
        )
        .select("event_id", "record_count", "_record.*", "_preimage_stored")
    )


def _count_at_window_bounds(windows: DataFrame, timeline: DataFrame) -> DataFrame:
    """Compute cumulative record and event counts at the start and end of each restart window.

    Full hours come from a running total of hourly counts. Only timeline rows in the same hour as a bound are joined.
    """
    bounds = windows.select(
        "restart_id", posexplode(array("stopped_at", "watch_end")).alias("end", "until")
    )
    bounds = bounds.withColumn("hour", time_bucket("until", HOUR))
    timeline = timeline.withColumn("hour", time_bucket("time", HOUR))
    counts = (
        count_if("is_record").alias("records"),
        count_if(~col("is_record")).alias("events"),
    )
    hourly_counts = (
        timeline.unionByName(bounds.select("hour"), allowMissingColumns=True)
        .groupBy("hour")
        .agg(*counts)
    )
    preceding_aggs = {
        "earlier_records": total("records"),
        "earlier_events": total("events"),
    }
    full_hour_counts = bounds.join(
        with_preceding_aggregates(hourly_counts, [], ["hour"], preceding_aggs), "hour"
    )
    partial_hour_counts = (
        lookup_join(timeline, bounds, ["hour"], ["audit_path"])
        .filter(col("time") <= col("until"))
        .groupBy("restart_id", "end")
        .agg(*counts)
    )

    def sum_at_bound(bound_index: int, name: str) -> Column:
        return F.sum(when(col("end") == bound_index, col(name)))

    return (
        partial_hour_counts.union(
            full_hour_counts.select("restart_id", "end", *preceding_aggs)
        )
        .groupBy("restart_id")
        .agg(
            sum_at_bound(0, "records").alias("baseline_count"),
            sum_at_bound(1, "records").alias("final_count"),
            greatest(
                sum_at_bound(1, "events") - sum_at_bound(0, "events"), lit(0)
            ).alias("source_event_count"),
        )
    )


def _count_reprocessed_events(
    windows: DataFrame, records: DataFrame, telemetry: DataFrame, watch_seconds: int
) -> DataFrame:
    """Count how often events stored before the stop were processed within `watch_seconds` after each restart."""
    buckets = sequence(
        time_bucket("restarted_at", watch_seconds),
        time_bucket("watch_end", watch_seconds),
    )
    processed = get_processed_events(telemetry).withColumn(
        "slot", time_bucket("time_generated", watch_seconds)
    )
    is_flagged = null_as_false(col("duplicate"))
    event_counts = (
        lookup_join(
            processed,
            windows.withColumn("slot", explode(buckets)),
            ["slot"],
            ["time_generated", "event_id"],
        )
        .filter(col("time_generated").between(col("restarted_at"), col("watch_end")))
        .groupBy("restart_id", "stopped_at", "event_id")
        .agg(
            count_if(is_flagged).alias("flagged"),
            count_if(~is_flagged).alias("unflagged"),
        )
    )
    return (
        event_counts.join(
            records.groupBy("event_id").agg(F.min("created_at").alias("stored_at")),
            "event_id",
        )
        .filter(col("stored_at") <= col("stopped_at"))
        .groupBy("restart_id")
        .agg(
            F.sum("flagged").alias("duplicate_count"),
            F.sum("unflagged").alias("unflagged_count"),
        )
    )
