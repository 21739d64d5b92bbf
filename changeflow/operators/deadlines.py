"""Deadline checks for an event's audit record and telemetry. Accepts both batch and streaming DataFrames."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, lit, when

from changeflow.contract import FEED_TIME, Contract
from changeflow.functions.checks import null_as_false
from changeflow.functions.identity import day_folder, split_audit_path
from changeflow.functions.times import add_seconds, timestamp_literal
from changeflow.operators.audit import get_table_records
from changeflow.operators.feed import filter_publishable, with_event_id
from changeflow.operators.telemetry import get_processed_events

# Maximum seconds after commit for an event to be stored and to be logged as processed, respectively.
RECORD_DEADLINE_SECONDS = 300
TELEMETRY_DEADLINE_SECONDS = 600

FACTS_SCHEMA = (
    "event_id string, day string, commit_timestamp timestamp, seen_at timestamp"
)
WAITS_SCHEMA = (
    "event_id string, awaited string, commit_timestamp timestamp, deadline timestamp"
)
ALERTS_SCHEMA = "event_id string, commit_timestamp timestamp, record_overdue boolean, telemetry_overdue boolean"


def build_deadline_facts(
    feed: DataFrame, audit: DataFrame, telemetry: DataFrame, contract: Contract
) -> DataFrame:
    """Union expected events (with `commit_timestamp`) and observed events (with `seen_at`) into one fact table.

    `day` is the date folder of the audit path for record facts, and null for telemetry facts.
    """
    days = array(day_folder(col(FEED_TIME)), lit(None))
    expected = with_event_id(filter_publishable(feed, contract), contract).select(
        "event_id", explode(days).alias("day"), col(FEED_TIME).alias("commit_timestamp")
    )
    day, event_id = split_audit_path(contract, col("audit_path"))
    stored = get_table_records(audit, contract).select(
        event_id.alias("event_id"), day.alias("day"), col("created_at").alias("seen_at")
    )
    logged = get_processed_events(telemetry).select(
        "event_id", col("time_generated").alias("seen_at")
    )
    return expected.unionByName(stored, allowMissingColumns=True).unionByName(
        logged, allowMissingColumns=True
    )


def get_earliest_facts(facts: DataFrame) -> DataFrame:
    """Return the earliest `commit_timestamp` and `seen_at` per event and day. Deadline checks need only these."""
    return facts.groupBy("event_id", "day").agg(
        *(F.min(name).alias(name) for name in ("commit_timestamp", "seen_at"))
    )


def match_evidence(facts: DataFrame) -> DataFrame:
    """Compute the `deadline` and whether it was `met`, per event and `awaited` type (`record` or `telemetry`).

    Aggregating instead of joining yields one row per deadline, even if either side contains duplicates.
    """
    is_record_fact = col("day").isNotNull()
    deadline = when(
        is_record_fact, add_seconds("commit_timestamp", RECORD_DEADLINE_SECONDS)
    ).otherwise(add_seconds("commit_timestamp", TELEMETRY_DEADLINE_SECONDS))
    return (
        get_earliest_facts(facts)
        .filter(col("commit_timestamp").isNotNull())
        .select(
            "event_id",
            when(is_record_fact, "record").otherwise("telemetry").alias("awaited"),
            "commit_timestamp",
            deadline.alias("deadline"),
            null_as_false(col("seen_at") <= deadline).alias("met"),
        )
    )


def find_overdue_events(
    unmet_deadlines: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return one alert per event with an unmet deadline. If `as_of` is given, only deadlines before it count."""
    if as_of is not None:
        unmet_deadlines = unmet_deadlines.filter(
            col("deadline") < timestamp_literal(as_of)
        )
    return unmet_deadlines.groupBy("event_id", "commit_timestamp").agg(
        *(
            bool_or(col("awaited") == name).alias(f"{name}_overdue")
            for name in ("record", "telemetry")
        )
    )
