"""Broker diagnostics from deliveries: consumer lag, peak load, sequence gaps, key affinity and duplicate causes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    timestamp_seconds,
    when,
)

from changeflow.functions.checks import (
    any_true,
    is_distinct_from,
    first_true_name,
    null_as_false,
)
from changeflow.functions.times import (
    add_seconds,
    elapsed_ms,
    timestamp_literal,
    time_bucket,
    utc_date,
)
from changeflow.operators.deliveries import (
    ARRIVAL_ORDER,
    BROKER_POSITION,
    filter_deliveries_with_partition,
    with_delivery_metadata,
)
from changeflow.operators.telemetry import REJECTED, get_events_with_position
from changeflow.plans.ordered import running_max, with_preceding_aggregates
from changeflow.plans.reuse import materialize
from changeflow.plans.skew import (
    descending_sort_key,
    first_per_key,
    lookup_join,
    salted_join,
)

RETENTION = timedelta(days=1)


def consumer_lag(
    deliveries: DataFrame,
    telemetry: DataFrame,
    report_time: datetime,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Compute the receiver's backlog per partition, and how much of it is past the broker's retention period.

    Both failures and successes advance the receiver's position.
    """
    sequence = col("sequence_number")
    receiver_positions = (
        get_events_with_position(telemetry)
        .groupBy("partition_id")
        .agg(F.max(sequence).alias("handled_sequence"))
    )
    positions = (
        filter_deliveries_with_partition(deliveries)
        .groupBy(*BROKER_POSITION)
        .agg(F.min("enqueued_time").alias("since"))
    )
    waiting_since = when(
        ~null_as_false(sequence <= col("handled_sequence")), col("since")
    )
    retention_cutoff = add_seconds(
        timestamp_literal(report_time), -int(retention.total_seconds())
    )
    return (
        lookup_join(
            positions, receiver_positions, ["partition_id"], ["sequence_number"], "left"
        )
        .groupBy("partition_id")
        .agg(
            F.max(sequence).alias("head_sequence"),
            F.max("handled_sequence").alias("handled_sequence"),
            count(waiting_since).alias("backlog_count"),
            F.min(waiting_since).alias("oldest_waiting_at"),
            count_if(waiting_since < retention_cutoff).alias("past_retention_count"),
        )
    )


def compute_peak_load(deliveries: DataFrame) -> DataFrame:
    """Compute message and byte totals and per-second peaks, for each partition and for the whole `broker`.

    Deliveries are deduplicated by broker position. Those without a partition count toward the broker only.
    """
    partition = col("partition_id")
    second = col("second")
    delivery_sizes = with_delivery_metadata(deliveries).select(
        "partition_id",
        *ARRIVAL_ORDER,
        when(partition.isNull(), col("delivery_id")).alias("unplaced"),
        coalesce(octet_length("body"), lit(0)).alias("bytes"),
    )
    load_per_second = (
        first_per_key(delivery_sizes, [*BROKER_POSITION, "unplaced"], ARRIVAL_ORDER)
        .withColumn("second", time_bucket("enqueued_time", 1))
        .groupingSets(
            [["second", "partition_id"], ["second"]], "second", "partition_id"
        )
        .agg(
            first_true_name(
                {"broker": grouping("partition_id") == 1}, "partition"
            ).alias("load_scope"),
            count("*").alias("messages"),
            F.sum("bytes").alias("bytes"),
        )
        .filter(partition.isNotNull() | (col("load_scope") == "broker"))
    )

    def build_peak_aggs(metric: str) -> tuple[Column, Column]:
        first_peak_at = timestamp_seconds(
            min_by(second, struct(descending_sort_key(metric), second))
        )
        return F.max(metric).alias(f"peak_{metric}"), first_peak_at.alias(
            f"peak_{metric}_at"
        )

    return load_per_second.groupBy(
        "load_scope", coalesce(partition, lit("all")).alias("partition_id")
    ).agg(
        F.sum("messages").alias("message_count"),
        F.sum("bytes").alias("byte_count"),
        count("*").alias("active_seconds"),
        *build_peak_aggs("messages"),
        *build_peak_aggs("bytes"),
    )


def find_sequence_gaps(deliveries: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Find each range of missing sequence numbers between two deliveries, and count how many the receiver logged."""
    sequence = col("sequence_number")
    is_delivered = col("landed")
    delivered = filter_deliveries_with_partition(deliveries).select(
        *BROKER_POSITION, lit(True).alias("landed")
    )
    logged = get_events_with_position(telemetry).select(
        *BROKER_POSITION, lit(False).alias("landed")
    )
    positions = materialize(
        delivered.union(logged)
        .groupBy(*BROKER_POSITION)
        .agg(F.max("landed").alias("landed"))
    )
    last_missing = F.max(when(is_delivered, sequence)) - 1
    return (
        with_preceding_aggregates(
            positions,
            ["partition_id"],
            ["sequence_number"],
            {"before": running_max(when(is_delivered, sequence))},
        )
        .withColumn("first_missing", col("before") + 1)
        .filter(
            col("before").isNotNull()
            & (~is_delivered | (sequence > col("first_missing")))
        )
        .groupBy("partition_id", "first_missing")
        .agg(
            last_missing.alias("last_missing"),
            (last_missing - col("first_missing") + 1).alias("missing_count"),
            count_if(~is_delivered).alias("handled_count"),
        )
        .filter(col("last_missing").isNotNull())
    )


def check_receiver_decisions(validated: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Compare the receiver's logged decision for each delivery with this library's validation result.

    Run this before replacing a receiver. The `finding` is `not_logged`, `processed_invalid`, `rejected_valid`,
    `other_event` (the log has a different event at the delivery's position) or `agreed`.
    """
    event_name = col("event_name")
    is_invalid = col("reason").isNotNull()
    decisions = (
        get_events_with_position(telemetry)
        .groupBy(*BROKER_POSITION)
        .agg(
            bool_or(event_name == REJECTED).alias("rejected"),
            bool_or(event_name != REJECTED).alias("passed"),
            F.min("event_id").alias("least_id"),
            F.max("event_id").alias("greatest_id"),
        )
    )
    findings = {
        "not_logged": col("passed").isNull(),
        "processed_invalid": is_invalid & col("passed"),
        "rejected_valid": ~is_invalid & col("rejected"),
        "other_event": ~is_invalid
        & any_true(
            col(name) != col("event_id") for name in ("least_id", "greatest_id")
        ),
    }
    validation_results = materialize(
        validated.select("delivery_id", *BROKER_POSITION, "event_id", "reason")
    )
    joined = salted_join(
        validation_results, decisions, BROKER_POSITION, ["delivery_id"], "left"
    )
    return joined.select(
        *validation_results.columns,
        first_true_name(findings, "agreed").alias("finding"),
    )


def check_key_affinity(accepted: DataFrame) -> DataFrame:
    """Find primary keys at risk of reordering: spread across partitions, or sent with a different partition key."""
    key = col("envelope.primary_key")
    return (
        accepted.groupBy(key.alias("primary_key"), "partition_id")
        .agg(
            count("*").alias("sent"),
            count_if(is_distinct_from(key, col("partition_key"))).alias("miskeyed"),
        )
        .groupBy("primary_key")
        .agg(
            F.sum("sent").alias("delivery_count"),
            count("*").alias("partition_count"),
            min_by(
                "partition_id", struct(descending_sort_key("sent"), "partition_id")
            ).alias("main_partition"),
            (F.sum("sent") - F.max("sent")).alias("stray_count"),
            F.sum("miskeyed").alias("wrong_key_count"),
        )
        .filter((col("partition_count") > 1) | (col("wrong_key_count") > 0))
    )


def explain_duplicates(accepted: DataFrame) -> DataFrame:
    """Classify each duplicate of an event id by comparing it with the first delivery, the only one capture keeps.

    The `cause` is `reread` (a previously seen position), `redated` (different commit date), `conflict` (different
    values), `respelled` (different serialization only) or `resent`. Bodies are shuffled as SHA-256 digests.
    """
    arrival_cols = ["event_id", "partition_id", *ARRIVAL_ORDER]
    # In a valid envelope, the event id determines every field except these two.
    content = struct("envelope.commit_timestamp", "envelope.payload")
    deliveries = materialize(
        accepted.select(
            *arrival_cols, content.alias("content"), sha2("body", 256).alias("digest")
        )
    )
    first_delivery = min_by(
        struct("delivery_id", "enqueued_time", "content", "digest"),
        struct(*ARRIVAL_ORDER),
    )
    first_deliveries = deliveries.groupBy("event_id").agg(
        first_delivery.alias("first"), count("*").alias("copies")
    )
    duplicates = materialize(
        salted_join(
            deliveries,
            first_deliveries.filter(col("copies") > 1),
            ["event_id"],
            ["delivery_id"],
        )
    )
    first_reads = first_per_key(
        duplicates.select(*arrival_cols), ["event_id", *BROKER_POSITION], ARRIVAL_ORDER
    )
    causes = {
        "reread": col("first_read").isNull(),
        "redated": utc_date("content.commit_timestamp")
        != utc_date("first.content.commit_timestamp"),
        "conflict": col("content") != col("first.content"),
        "respelled": col("digest") != col("first.digest"),
    }
    return (
        duplicates.filter(col("delivery_id") != col("first.delivery_id"))
        .join(
            first_reads.select("delivery_id", lit(True).alias("first_read")),
            "delivery_id",
            "left",
        )
        .select(
            "delivery_id",
            "event_id",
            col("first.delivery_id").alias("first_delivery_id"),
            first_true_name(causes, "resent").alias("cause"),
            elapsed_ms("first.enqueued_time", "enqueued_time").alias("delay_ms"),
        )
    )
