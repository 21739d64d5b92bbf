"""Build receiver telemetry, parse its string properties into typed columns, and validate it."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
    window,
)

from changeflow.functions.checks import first_true_name, true_condition_names
from changeflow.functions.text import (
    is_blank,
    parse_boolean,
    parse_integer,
    parse_double,
)
from changeflow.functions.times import elapsed_ms, timestamp_literal, parse_timestamp
from changeflow.functions.wire import format_timestamp_micros
from changeflow.operators.deliveries import BROKER_POSITION
from changeflow.plans.skew import lookup_join, sort_with_duplicates

# Existing dashboards and log queries depend on these event names and the invalid-body failure type.
PROCESSED = "DeltaChangeProcessed"
REJECTED = "DeltaChangeValidationFailed"
FAILED = "DeltaChangePersistenceFailed"
INVALID_BODY_ERROR = "EnvelopeValidationException"

# The initial attempt plus five retries.
MAX_ATTEMPTS = 6


def with_receiver_latency(outcomes: DataFrame) -> DataFrame:
    """Add `receiver_latency_ms` from `enqueued_time` to `time_generated`, floored at 0 to handle clock skew."""
    elapsed = elapsed_ms("enqueued_time", "time_generated")
    return outcomes.withColumn(
        "receiver_latency_ms", when(elapsed < 0, 0.0).otherwise(elapsed)
    )


def build_telemetry(
    outcomes: DataFrame, log_time: Column, storage_error: Column | None = None
) -> DataFrame:
    """Build one log row per delivery that has a partition, after validation and duplicate detection.

    `storage_error` is the failure type for valid messages that could not be stored, and null otherwise.
    """
    failure_type = lit(None).cast("string") if storage_error is None else storage_error
    deliveries = outcomes.filter(col("partition_id").isNotNull())
    logs = with_receiver_latency(
        deliveries.withColumns(
            {"time_generated": log_time, "_storage_error": failure_type}
        )
    )
    path = when(col("reason").isNull(), col("audit_path")).alias("audit_path")
    return logs.select("time_generated", *_name_and_properties(), "delivery_id", path)


def parse_receiver_events(telemetry: DataFrame, *event_names: str) -> DataFrame:
    """Filter to `event_names` (all three by default) and parse their properties. Unparseable values become null."""
    events = telemetry.filter(
        col("event_name").isin(*(event_names or (PROCESSED, REJECTED, FAILED)))
    )
    return events.withColumns(_typed_properties()).drop("props")


def get_processed_events(telemetry: DataFrame) -> DataFrame:
    """Return processed events with a non-null event ID."""
    return parse_receiver_events(telemetry, PROCESSED).filter(
        col("event_id").isNotNull()
    )


def get_events_with_position(telemetry: DataFrame, *event_names: str) -> DataFrame:
    """Return the rows from `parse_receiver_events` that have a partition ID and a sequence number."""
    has_position = ~is_blank(col("partition_id")) & col("sequence_number").isNotNull()
    return parse_receiver_events(telemetry, *event_names).filter(has_position)


def partition_label() -> Column:
    """Return `partition_id`, or `unknown` if it is blank, for reports that must count every row."""
    partition = col("partition_id")
    return (
        when(is_blank(partition), "unknown").otherwise(partition).alias("partition_id")
    )


def property_errors() -> Column:
    """List the required properties that are missing from a processed receiver event."""
    typed_columns = (
        "enqueued_time",
        "sequence_number",
        "receiver_latency_ms",
        "duplicate",
    )
    return true_condition_names(
        {
            "partition": is_blank(col("partition_id")),
            "offset": is_blank(col("broker_offset")),
            **{name: col(name).isNull() for name in typed_columns},
        }
    )


def check_telemetry(telemetry: DataFrame) -> DataFrame:
    """Return processed events that lack a valid broker position, enqueue time, latency or duplicate flag."""
    return (
        parse_receiver_events(telemetry, PROCESSED)
        .select("time_generated", "event_id", property_errors().alias("errors"))
        .filter(col("errors") != "")
    )


def query_telemetry(
    telemetry: DataFrame, event_ids: DataFrame, start_time: datetime
) -> DataFrame:
    """Return processed events for the given IDs logged at or after `start_time`, in time order."""
    recent = get_processed_events(
        telemetry.filter(col("time_generated") >= timestamp_literal(start_time))
    ).select(
        "time_generated",
        "event_id",
        "partition_id",
        "broker_offset",
        "sequence_number",
        "enqueued_time",
        "receiver_latency_ms",
        "duplicate",
        "change_type",
        "commit_version",
    )
    matched = lookup_join(
        recent,
        event_ids.select("event_id").distinct(),
        ["event_id"],
        recent.columns,
        "left_semi",
    )
    return sort_with_duplicates(matched.select(*recent.columns), ["time_generated"])


def get_first_processed_events(telemetry: DataFrame) -> DataFrame:
    """Return each event's earliest processed row (`kind` is `any`) and its earliest `duplicate` row, if present."""
    detail_columns = ["partition_id", "sequence_number", "receiver_latency_ms"]
    nulls_last = chain.from_iterable(
        (isnull(name).alias(f"no_{name}"), name) for name in detail_columns
    )
    row = struct("time_generated", *nulls_last)
    earliest = create_map(
        lit("any"), F.min(row), lit("duplicate"), F.min(when(col("duplicate"), row))
    )
    return (
        get_processed_events(telemetry)
        .groupBy("event_id")
        .agg(earliest.alias("earliest"))
        .select("event_id", explode("earliest").alias("kind", "row"))
        .filter(col("row").isNotNull())
        .select(
            "event_id",
            "kind",
            *(f"row.{name}" for name in ["time_generated", *detail_columns]),
        )
    )


def retry_outcomes(telemetry: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Classify each broker position with at least one failure as `processed`, `exhausted` or `unfinished`."""
    event_name = col("event_name")
    log_time = col("time_generated")
    failed_at = when(event_name != PROCESSED, log_time)
    outcomes = {
        "processed": col("processed_at").isNotNull(),
        "exhausted": col("failure_count") >= max_attempts,
    }
    return (
        get_events_with_position(telemetry)
        .groupBy(*BROKER_POSITION)
        .agg(
            first_true_name(
                {"validation": bool_or(event_name == REJECTED)}, "storage"
            ).alias("failure_kind"),
            count_distinct(failed_at).alias("failure_count"),
            F.min(failed_at).alias("first_failure_at"),
            F.max(failed_at).alias("last_failure_at"),
            F.min(when(event_name == PROCESSED, log_time)).alias("processed_at"),
        )
        .filter(col("failure_count") > 0)
        .withColumn("outcome", first_true_name(outcomes, "unfinished"))
    )


def compute_receiver_health(telemetry: DataFrame) -> DataFrame:
    """Aggregate throughput, duplicates, failures and latency per hour and partition, for batch or streaming input."""
    event_name = col("event_name")
    latency = when(event_name == PROCESSED, col("receiver_latency_ms"))
    return (
        parse_receiver_events(telemetry)
        .groupBy(
            window("time_generated", "1 hour")["start"].alias("window_start"),
            partition_label(),
        )
        .agg(
            count_if(event_name == PROCESSED).alias("processed_count"),
            count_if((event_name == PROCESSED) & col("duplicate")).alias(
                "duplicate_count"
            ),
            count_if(event_name == REJECTED).alias("rejected_count"),
            count_if(event_name == FAILED).alias("failed_count"),
            avg(latency).alias("mean_latency_ms"),
            F.max(latency).alias("max_latency_ms"),
        )
    )


def classify_delivery_outcomes(
    telemetry: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Classify each delivery as `created`, `duplicate` or `rejected` using the receiver's output tables."""
    processed = get_processed_events(telemetry).select(
        "delivery_id",
        first_true_name({"duplicate": col("duplicate")}, "created").alias("outcome"),
        "event_id",
        "audit_path",
    )
    rejected = dead_letters.select(
        "delivery_id", lit("rejected").alias("outcome"), "reason"
    )
    return rejected.unionByName(processed, allowMissingColumns=True)


@cache
def _typed_properties() -> dict[str, Column]:
    props = col("props")
    return {
        "event_id": props["event_id"],
        "partition_id": props["partition"],
        "broker_offset": props["offset"],
        "sequence_number": parse_integer(props["sequence_number"]),
        "enqueued_time": parse_timestamp(props["enqueued_time"]),
        "receiver_latency_ms": parse_double(props["receiver_latency_ms"]),
        "duplicate": parse_boolean(props["duplicate"]),
        "change_type": props["change_type"],
        "commit_version": parse_integer(props["commit_version"]),
        "commit_timestamp": parse_timestamp(props["commit_timestamp"]),
        "failure_type": props["failure_type"],
    }


@cache
def _name_and_properties() -> tuple[Column, Column]:
    envelope = col("envelope")
    position_props = {
        "partition": col("partition_id"),
        "offset": col("broker_offset"),
        "sequence_number": col("sequence_number"),
    }
    event_props = position_props | {
        name: envelope[name] for name in ("event_id", "catalog", "schema", "table")
    }
    processed_props = event_props | {
        **{
            name: envelope[name]
            for name in ("primary_key", "change_type", "commit_version")
        },
        "commit_timestamp": format_timestamp_micros(envelope["commit_timestamp"]),
        "enqueued_time": format_timestamp_micros("enqueued_time"),
        "receiver_latency_ms": col("receiver_latency_ms"),
        "duplicate": col("duplicate"),
    }
    invalid = col("reason").isNotNull()
    write_failed = col("_storage_error").isNotNull()
    props = (
        when(
            invalid,
            _to_string_map(position_props | {"failure_type": lit(INVALID_BODY_ERROR)}),
        )
        .when(
            write_failed,
            _to_string_map(event_props | {"failure_type": col("_storage_error")}),
        )
        .otherwise(_to_string_map(processed_props))
    )
    return first_true_name({REJECTED: invalid, FAILED: write_failed}, PROCESSED).alias(
        "event_name"
    ), props.alias("props")


def _to_string_map(columns: Mapping[str, Column]) -> Column:
    return map_from_arrays(
        lit(list(columns)),
        array(*(column.cast("string") for column in columns.values())),
    )
