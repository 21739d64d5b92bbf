"""Consumers that monitor a running deployment's health, missed deadlines and storage incidents."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from changeflow.functions.identity import record_version
from changeflow.functions.times import timestamp_literal
from changeflow.operators.deadlines import (
    ALERTS_SCHEMA,
    FACTS_SCHEMA,
    WAITS_SCHEMA,
    get_earliest_facts,
    match_evidence,
    find_overdue_events,
)
from changeflow.operators.incidents import (
    FAILURES_SCHEMA,
    GAP_SECONDS,
    INCIDENTS_SCHEMA,
    aggregate_failures,
    detect_storage_incidents,
)
from changeflow.operators.telemetry import compute_receiver_health
from changeflow.plans.reuse import cached, materialize
from changeflow.sources import schemas
from changeflow.sources.first_write_table import WRITE_ID, InsertIfAbsentTable
from changeflow.sources.folders import (
    append_once,
    create_empty_dataframe,
    read_appended,
)
from changeflow.sources.upsert_table import UpsertTable
from changeflow.streaming.dedupe import with_version_folder
from changeflow.streaming.runner import Consumer


class HealthMonitor(Consumer):
    """Maintains the `compute_receiver_health` metrics from a telemetry stream.

    There is no watermark, so late rows are still counted. The state is one small row per hour and partition.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = compute_receiver_health(
            create_empty_dataframe(spark, schemas.TELEMETRY)
        ).schema
        self._windows = UpsertTable(
            spark, path, schema, ["window_start", "partition_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_receiver_health(stream)

    def apply(self, batch: DataFrame, write_id: str) -> None:
        with cached(batch) as windows:
            # Force evaluation: streaming state advances only when the batch is computed, which a retried write skips.
            windows.count()
            self._windows.upsert(windows, write_id)

    def read(self) -> DataFrame:
        """Return the hourly metrics computed so far."""
        return self._windows.read()


class TimeoutMonitor(Consumer):
    """Maintains alerts for events whose record or telemetry is overdue, from a `build_deadline_facts` stream.

    Deadlines are checked against event time, so late-arriving evidence with an on-time timestamp retracts its alert.
    Facts are partitioned by commit version range, and a batch reads only the facts for its own events. The only state
    scanned by every batch is the table of pending waits, which are removed once they are satisfied or overdue.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        facts_schema = StructType.fromDDL(
            f"{FACTS_SCHEMA}, commit_version bigint, version_folder bigint"
        )
        self._facts = InsertIfAbsentTable(
            spark,
            f"{path}/facts",
            facts_schema,
            ["event_id", WRITE_ID],
            "version_folder",
        )
        self._open = UpsertTable(
            spark,
            f"{path}/open",
            WAITS_SCHEMA,
            ["event_id", "awaited"],
            found_by=["event_id"],
        )
        self._alerts = UpsertTable(spark, f"{path}/alerts", ALERTS_SCHEMA, ["event_id"])

    def apply(self, batch: DataFrame, write_id: str) -> None:
        facts = materialize(_with_version_columns(get_earliest_facts(batch)))
        now = datetime.now(UTC)
        self._facts.add(facts, write_id)
        overdue = self._open.read().filter(col("deadline") < timestamp_literal(now))
        self._reassess(facts.select("event_id").union(overdue.select("event_id")), now)

    def settle(self, as_of: datetime | None = None) -> None:
        """Alert on waits overdue at `as_of`, or on all pending waits by default. The stream must be stopped."""
        if not self.open_waits().isEmpty():
            self._reassess(self.open_waits().select("event_id"), as_of)

    def open_waits(self) -> DataFrame:
        """Return the waits that are neither satisfied nor overdue."""
        return self._open.read()

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self._alerts.read()

    def _reassess(self, event_ids: DataFrame, as_of: datetime | None) -> None:
        """Re-evaluate the events from all their facts. This is idempotent, so each attempt uses a new write ID."""
        events = materialize(_with_version_columns(event_ids.distinct()))
        attempt_id = uuid.uuid4().hex
        facts = self._facts.near(events).join(events, "event_id", "left_semi")
        unmet = materialize(match_evidence(facts).filter(~col("met")))
        pending = unmet.filter(
            col("deadline") >= timestamp_literal(as_of) if as_of else lit(False)
        )
        self._alerts.upsert(
            find_overdue_events(unmet, as_of),
            attempt_id,
            replacing=self._alerts.find(events),
        )
        # Update pending waits last: an overdue wait must not be removed until its alert is written.
        self._open.upsert(pending, attempt_id, replacing=self._open.find(events))


class IncidentMonitor(Consumer):
    """Maintains the `detect_storage_incidents` results, including open incidents, from a telemetry stream.

    A late failure can extend or merge incidents, so each batch recomputes those that end no earlier
    than `GAP_SECONDS` before its earliest failure.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._failures = f"{path}/failures"
        self._incidents = UpsertTable(
            spark, f"{path}/incidents", INCIDENTS_SCHEMA, ["partition_id", "started_at"]
        )

    def apply(self, batch: DataFrame, write_id: str) -> None:
        with cached(aggregate_failures(batch)) as failures:
            earliest_micros = _min_timestamp_micros(failures, "first_at")
            if earliest_micros is None:
                return
            append_once(failures, self._failures, write_id)
        cutoff_micros = earliest_micros - GAP_SECONDS * 1_000_000
        is_affected = col("ended_at") >= timestamp_micros(lit(cutoff_micros))
        stale_incidents = self._incidents.read().filter(is_affected)
        since = timestamp_micros(
            least(
                lit(cutoff_micros),
                lit(_min_timestamp_micros(stale_incidents, "started_at")),
            )
        )
        recent_failures = read_appended(
            self._spark, self._failures, FAILURES_SCHEMA
        ).filter(col("last_at") >= since)
        self._incidents.upsert(
            detect_storage_incidents(recent_failures).filter(is_affected),
            write_id,
            replacing=stale_incidents,
        )

    def read(self) -> DataFrame:
        """Return the incidents detected so far."""
        return self._incidents.read()


def _with_version_columns(events: DataFrame) -> DataFrame:
    """Add the `commit_version` parsed from `event_id` and the `version_folder` partition column."""
    return with_version_folder(
        events.withColumn("commit_version", record_version(col("event_id")))
    )


def _min_timestamp_micros(df: DataFrame, timestamp_column: str) -> int | None:
    return df.agg(unix_micros(F.min(timestamp_column))).first()[0]
