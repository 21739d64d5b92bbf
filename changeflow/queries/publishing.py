"""Queries that publish changes as messages: from a stream, archive or snapshot, in key order, or per subscriber."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changeflow.contract import FEED_TIME, FEED_TYPE, FEED_VERSION
from changeflow.jobs import sending
from changeflow.operators import envelopes
from changeflow.operators.envelopes import describe_messages, rename_message_columns
from changeflow.operators.ordering import with_key_position
from changeflow.operators.reconcile import trace_probe
from changeflow.queries.fleet import (
    CURRENT_COMMIT,
    PROBE_VALUES,
    SIGNALS,
    FleetTables,
    rule_accepts,
)
from changeflow.sources.endpoints import Endpoint, publish_batch, read_messages
from changeflow.sources.folders import create_scratch_folder
from changeflow.streaming.publisher import archive_changes, publish_stream, read_archive
from changeflow.streaming.runner import AVAILABLE_NOW

REPUBLISH_DATE_RANGE = (date(2026, 3, 4), date(2026, 3, 6))
COMPACT_FIELDS = (
    FEED_TYPE,
    FEED_VERSION,
    FEED_TIME,
    "vehicle_id",
    "signal_id",
    "signal_value",
)


def publish_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed's inserts and post-images as keyed envelopes and return the published messages."""
    work_dir = create_scratch_folder(spark)
    source = FleetTables(spark, folder).source("signal_changes")
    sink = Endpoint(f"{work_dir}/messages")
    publish_stream(
        spark, SIGNALS, source, sink, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return describe_messages(read_messages(spark, sink)).drop("commit_version")


def publish_initial_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every row of the source table as an insert to bootstrap a new subscriber."""
    work_dir = create_scratch_folder(spark)
    source_df = FleetTables(spark, folder).read("vehicle_signals")
    sink = Endpoint(f"{work_dir}/messages")
    sending.publish_snapshot(
        source_df, SIGNALS, CURRENT_COMMIT, sink, f"{work_dir}/handover"
    )
    return describe_messages(read_messages(spark, sink)).drop("commit_version")


def publish_in_key_order(
    spark: SparkSession, folder: str, partitions: int = 2
) -> DataFrame:
    """Publish events partitioned by key, with each key's messages in commit version order."""
    sent_df = sending.publish_ordered(
        FleetTables(spark, folder).feed,
        SIGNALS,
        f"{create_scratch_folder(spark)}/sink",
        partitions,
    )
    return describe_messages(with_key_position(sent_df)).select(
        "event_id",
        "message_key",
        "message_value",
        "commit_version",
        "key_position",
        "sink_partition",
        "sink_position",
    )


def archive_and_republish_changes(
    spark: SparkSession, folder: str, days: tuple[date, date] = REPUBLISH_DATE_RANGE
) -> DataFrame:
    """Archive the feed, then republish the commit versions spanned by a date range using only the archive."""
    work_dir = create_scratch_folder(spark)
    source = FleetTables(spark, folder).source("signal_changes")
    archive_changes(
        spark,
        SIGNALS,
        source,
        f"{work_dir}/archive",
        f"{work_dir}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    archive_df = read_archive(spark, SIGNALS, f"{work_dir}/archive")
    sink = Endpoint(f"{work_dir}/messages")
    in_range_df = archive_df.filter(col("commit_date").between(*days))
    first, last = in_range_df.agg(F.min(FEED_VERSION), F.max(FEED_VERSION)).first()
    sending.republish_versions(
        archive_df, SIGNALS, range(0) if first is None else range(first, last + 1), sink
    )
    return describe_messages(read_messages(spark, sink))


def compact_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a compact, flat message for each feed row, keyed by vehicle ID."""
    sink = Endpoint(f"{create_scratch_folder(spark)}/messages")
    publish_batch(
        envelopes.build_compact_messages(
            FleetTables(spark, folder).feed, "vehicle_id", COMPACT_FIELDS
        ),
        sink,
    )
    return rename_message_columns(read_messages(spark, sink))


def route_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Fan out changes to subscriber folders and return each with its matching rule count and first rule ID."""
    fleet = FleetTables(spark, folder)
    output_path = f"{create_scratch_folder(spark)}/subscriptions"
    routed_df = sending.fan_out(
        fleet.feed, fleet.read("subscription_rules"), SIGNALS, rule_accepts, output_path
    )
    return rename_message_columns(routed_df).select(
        "subscriber",
        "event_id",
        "message_key",
        "change_type",
        "rule_count",
        "first_rule_id",
    )


def send_probe_message(spark: SparkSession, folder: str) -> DataFrame:
    """Send the connectivity probe and report whether all previous probes resulted in a single audit record."""
    fleet = FleetTables(spark, folder)
    sink = Endpoint(f"{create_scratch_folder(spark)}/messages")
    sending.send_probe(spark, SIGNALS, PROBE_VALUES, sink)
    sent_df = describe_messages(read_messages(spark, sink)).drop("commit_version")
    return sent_df.join(
        trace_probe(fleet.read("deliveries"), fleet.audit, fleet.telemetry, SIGNALS),
        "event_id",
    )


def replay_requested_events(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the requested events from the audit store and return the status of each request."""
    fleet = FleetTables(spark, folder)
    sink = Endpoint(f"{create_scratch_folder(spark)}/messages")
    return rename_message_columns(
        sending.replay_requested(
            fleet.read("replay_requests"), fleet.audit, SIGNALS, sink
        )
    )


def replay_supplied_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each delivery body as an operator-supplied envelope, or report the rejection reason if it is invalid."""
    envelopes_df = (
        FleetTables(spark, folder)
        .read("deliveries", costly=True)
        .select("delivery_id", "body")
    )
    results_df = sending.replay_supplied(
        envelopes_df, SIGNALS, Endpoint(f"{create_scratch_folder(spark)}/messages")
    )
    return rename_message_columns(
        results_df.select("delivery_id", "status", "reason", "event_id", "key", "value")
    )


def redrive_failed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Redrive valid messages that are missing from the audit store because of storage failures."""
    fleet = FleetTables(spark, folder)
    sink = Endpoint(f"{create_scratch_folder(spark)}/messages")
    sent_df = sending.redrive_abandoned(
        fleet.read("deliveries"), fleet.telemetry, fleet.audit, SIGNALS, sink
    )
    return rename_message_columns(sent_df)
