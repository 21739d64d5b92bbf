"""Commit-to-processing latency metrics for change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from changeflow.contract import Contract
from changeflow.functions.checks import first_true_name
from changeflow.functions.times import truncate_to_millis, elapsed_ms, utc_date
from changeflow.operators.feed import distinct_events
from changeflow.operators.telemetry import get_processed_events
from changeflow.plans.ordered import running_max, total
from changeflow.plans.percentiles import exact_percentiles, build_sorted_histogram

PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}

STAGES = {
    "publish": ("commit_timestamp", "enqueued_time"),
    "receive": ("enqueued_time", "time_generated"),
    "total": ("commit_timestamp", "time_generated"),
}


def compute_end_to_end_latency(
    feed: DataFrame, telemetry: DataFrame, contract: Contract
) -> DataFrame:
    """Compute each event's latency from commit to first processing. Unlike receiver latency, it can be `negative`."""
    first_processed = (
        get_processed_events(telemetry)
        .groupBy("event_id")
        .agg(F.min("time_generated").alias("first_processed_at"))
    )
    latency = col("latency_ms")
    return (
        distinct_events(feed, contract)
        .select(
            "event_id",
            "change_type",
            truncate_to_millis("commit_timestamp").alias("commit_timestamp"),
        )
        .join(first_processed, "event_id", "left")
        .withColumn("latency_ms", elapsed_ms("commit_timestamp", "first_processed_at"))
        .withColumn(
            "status",
            first_true_name(
                {"no_telemetry": latency.isNull(), "negative": latency < 0}, "ok"
            ),
        )
    )


def compute_latency_by_stage(telemetry: DataFrame, contract: Contract) -> DataFrame:
    """Compute exact latency percentiles per stage and commit date over first captures, including negative values."""
    captures = (
        get_processed_events(telemetry)
        .filter(~col("duplicate") & (col("event_id") != contract.probe_id))
        .select("event_id", "commit_timestamp", "enqueued_time", "time_generated")
        .dropna()
        .distinct()
    )
    stages = [
        struct(lit(name).alias("stage"), elapsed_ms(*bounds).alias("ms"))
        for name, bounds in STAGES.items()
    ]
    durations = captures.select(
        utc_date("commit_timestamp").alias("commit_date"), inline(array(*stages))
    )
    group_keys = ["commit_date", "stage"]
    histogram = build_sorted_histogram(durations, group_keys, col("ms"), lit(1))
    aggregates = {
        "sample_count": total("weight"),
        "negative_count": total(when(col("value") < 0, col("weight")).otherwise(0)),
        "max_ms": running_max("value"),
    }
    stats = exact_percentiles(histogram, group_keys, PERCENTILES, **aggregates)
    return stats.select(
        *group_keys, "sample_count", "negative_count", *PERCENTILES, "max_ms"
    )
