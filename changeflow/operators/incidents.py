"""Group a receiver's storage failures into incidents using gap-based sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, when

from changeflow.functions.checks import null_as_false
from changeflow.functions.times import MINUTE, add_seconds, time_bucket
from changeflow.operators.telemetry import (
    FAILED,
    partition_label,
    parse_receiver_events,
)
from changeflow.plans.skew import salted_join

# Maximum gap between consecutive failures in the same incident.
GAP_SECONDS = MINUTE

FAILURES_SCHEMA = "partition_id string, slot bigint, event_id string, first_at timestamp, last_at timestamp, failures bigint"
INCIDENTS_SCHEMA = "partition_id string, started_at timestamp, ended_at timestamp, failure_count bigint, event_count bigint"


def aggregate_failures(telemetry: DataFrame) -> DataFrame:
    """Aggregate storage failures by partition, event and `slot`, a time bucket too short to span two incidents."""
    event_time = col("time_generated")
    return (
        parse_receiver_events(telemetry, FAILED)
        .groupBy(
            partition_label(),
            time_bucket(event_time, GAP_SECONDS).alias("slot"),
            "event_id",
        )
        .agg(
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            count("*").alias("failures"),
        )
    )


def detect_storage_incidents(failures: DataFrame) -> DataFrame:
    """Group aggregated failures into incidents. The window processes one row per minute, regardless of volume."""
    slot_keys = ["partition_id", "slot"]
    window = Window.partitionBy("partition_id").orderBy("slot")
    is_continuation = null_as_false(
        col("first_at") <= add_seconds(lag("last_at").over(window), GAP_SECONDS)
    )
    incident_starts = (
        failures.groupBy(*slot_keys)
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opened_at", when(~is_continuation, col("first_at")))
        .select(*slot_keys, F.max("opened_at").over(window).alias("started_at"))
    )
    return (
        salted_join(failures, incident_starts, slot_keys, ["event_id"])
        .groupBy("partition_id", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("failures").alias("failure_count"),
            count_distinct("event_id").alias("event_count"),
        )
    )
