"""Queries for monitoring the receiver and broker: telemetry, latency, backlog, incidents and capacity."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from changeflow.jobs.models import predict_publish_delays
from changeflow.operators import broker, estimates, latency, telemetry
from changeflow.operators.deadlines import build_deadline_facts
from changeflow.queries.fleet import SIGNALS, FleetTables
from changeflow.sources.folders import create_scratch_folder
from changeflow.streaming.monitors import HealthMonitor, IncidentMonitor, TimeoutMonitor

TELEMETRY_SINCE = datetime(2026, 3, 4, tzinfo=UTC)
DELAY_TRAINING_END = datetime(2026, 3, 10, tzinfo=UTC)
REPORT_TIME = datetime(2026, 3, 15, tzinfo=UTC)


def query_telemetry(
    spark: SparkSession, folder: str, since: datetime = TELEMETRY_SINCE
) -> DataFrame:
    """Return typed processing telemetry for events with a replay request, ordered by time."""
    fleet = FleetTables(spark, folder)
    return telemetry.query_telemetry(
        fleet.telemetry, fleet.read("replay_requests"), since
    )


def check_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Return processing telemetry with a missing or invalid position, enqueue time, latency or duplicate flag."""
    return telemetry.check_telemetry(FleetTables(spark, folder).telemetry)


def first_processing(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each event was first processed and when it was first processed as a duplicate."""
    return telemetry.get_first_processed_events(FleetTables(spark, folder).telemetry)


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each failed message succeeded on retry or exhausted its retries."""
    return telemetry.retry_outcomes(FleetTables(spark, folder).telemetry)


def end_to_end_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each event's latency from commit to first processing, flagging missing or invalid telemetry."""
    fleet = FleetTables(spark, folder)
    return latency.compute_end_to_end_latency(fleet.feed, fleet.telemetry, SIGNALS)


def latency_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily percentiles of commit-to-broker, broker-to-receiver and end-to-end latency."""
    return latency.compute_latency_by_stage(
        FleetTables(spark, folder).telemetry, SIGNALS
    )


def consumer_lag(
    spark: SparkSession, folder: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Compute the receiver's lag per partition and how much of its backlog is past the retention period."""
    fleet = FleetTables(spark, folder)
    return broker.consumer_lag(fleet.read("deliveries"), fleet.telemetry, report_time)


def size_broker_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak messages and bytes per second, per partition and broker-wide, for capacity planning."""
    return broker.compute_peak_load(FleetTables(spark, folder).read("deliveries"))


def find_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of broker sequence numbers missing from the deliveries, and count those the receiver still logged."""
    fleet = FleetTables(spark, folder)
    return broker.find_sequence_gaps(fleet.read("deliveries"), fleet.telemetry)


def check_receiver_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Check the receiver's logged decision and event ID for each delivery against the validation rules."""
    fleet = FleetTables(spark, folder)
    return broker.check_receiver_decisions(fleet.screened, fleet.telemetry)


def check_key_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return keys whose messages span multiple partitions or were sent with a mismatched message key."""
    return broker.check_key_affinity(FleetTables(spark, folder).accepted)


def explain_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each duplicate delivery as harmless or conflicting with the retained record."""
    return broker.explain_duplicates(FleetTables(spark, folder).accepted)


def receiver_health_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the receiver's telemetry stream into hourly throughput, duplicates, failures and latency by partition."""
    work_dir = create_scratch_folder(spark)
    monitor = HealthMonitor(spark, f"{work_dir}/health")
    monitor.catch_up(
        FleetTables(spark, folder).stream("receiver_telemetry"),
        f"{work_dir}/checkpoint",
    )
    return monitor.read()


def capture_timeouts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return events that missed the five-minute audit record deadline or the ten-minute telemetry deadline."""
    fleet = FleetTables(spark, folder)
    work_dir = create_scratch_folder(spark)
    streams = (
        fleet.stream(name)
        for name in ("signal_changes", "audit_records", "receiver_telemetry")
    )
    monitor = TimeoutMonitor(spark, f"{work_dir}/timeouts")
    monitor.catch_up(build_deadline_facts(*streams, SIGNALS), f"{work_dir}/checkpoint")
    monitor.settle()
    return monitor.read()


def storage_incidents_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Group the receiver's storage failures into incidents, with their duration and affected events."""
    work_dir = create_scratch_folder(spark)
    monitor = IncidentMonitor(spark, f"{work_dir}/incidents")
    monitor.catch_up(
        FleetTables(spark, folder).stream("receiver_telemetry"),
        f"{work_dir}/checkpoint",
    )
    return monitor.read()


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate receiver latency percentiles per day and overall."""
    return estimates.approx_latency_percentiles(FleetTables(spark, folder).telemetry)


def approx_active_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of changed signals and vehicles per day, and of changed signals per trailing week."""
    return estimates.approx_active_keys(
        FleetTables(spark, folder).feed, SIGNALS, "vehicle_id"
    ).withColumnsRenamed(
        {
            "key_count": "signal_count",
            "owner_count": "vehicle_count",
            "trailing_key_count": "week_signal_count",
        }
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which message keys account for at least 1% of all traffic and therefore overload their partitions."""
    return estimates.approx_hot_keys(FleetTables(spark, folder).read("deliveries"))


def learn_publish_delay(
    spark: SparkSession, folder: str, train_before: datetime = DELAY_TRAINING_END
) -> DataFrame:
    """Train on commits before `train_before` and return actual and predicted publish delays for later commits."""
    fleet = FleetTables(spark, folder)
    model_path = f"{create_scratch_folder(spark)}/model"
    return predict_publish_delays(
        fleet.feed,
        fleet.read("deliveries", costly=True),
        SIGNALS,
        train_before,
        model_path,
    )
