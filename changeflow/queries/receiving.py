"""Queries that parse, validate and capture broker deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.operators import decoding, deliveries, triage, validation
from changeflow.queries.fleet import SIGNALS, FleetTables
from changeflow.sources.folders import create_scratch_folder
from changeflow.streaming.receiver import (
    DeadLetterSplitter,
    Receiver,
    ReceiverLocations,
    receive_stream,
)
from changeflow.streaming.runner import AVAILABLE_NOW


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each delivery body into typed columns, reporting failures in `decode_error`."""
    return decoding.parse_envelopes(
        _read_delivery_bodies(spark, folder), SIGNALS
    ).select(
        "delivery_id",
        "decode_error",
        "envelope.event_id",
        *(
            col(f"envelope.{name}").alias(f"{name}_name")
            for name in ("source", "catalog", "schema", "table")
        ),
        *(
            f"envelope.{name}"
            for name in (
                "primary_key",
                "change_type",
                "commit_version",
                "commit_timestamp",
            )
        ),
        "envelope.payload.*",
    )


def validate_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each decoded delivery against the sixteen envelope rules and list all violations."""
    validated_df = validation.validate_envelopes(
        decoding.parse_envelopes(_read_delivery_bodies(spark, folder), SIGNALS), SIGNALS
    )
    return validated_df.select(
        "delivery_id", "envelope.event_id", "errors", "first_error", "is_valid"
    )


def field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect producer schema drift by listing each delivery's missing and unexpected fields."""
    return decoding.detect_field_drift(
        _read_delivery_bodies(spark, folder), SIGNALS
    ).drop("body")


def resolve_delivery_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's broker position and the metadata field that supplied its partition."""
    return deliveries.with_delivery_metadata(
        FleetTables(spark, folder).read("deliveries")
    ).select(
        "delivery_id",
        "partition_id",
        "found_in",
        "sequence_number",
        "broker_offset",
        "enqueued_time",
        "partition_key",
    )


def daily_capture_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count captured changes and duplicate deliveries by commit date and change type."""
    return deliveries.count_daily_captures(FleetTables(spark, folder).accepted)


def receive_delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest deliveries into a copy of the audit store and report each as created, duplicate or rejected."""
    fleet = FleetTables(spark, folder)
    scratch_dir = create_scratch_folder(spark)
    locations = ReceiverLocations.under(scratch_dir)
    receiver = Receiver(spark, SIGNALS, locations)
    receiver.store.adopt(fleet.audit)
    for source in fleet.arrivals(scratch_dir):
        receive_stream(
            spark,
            SIGNALS,
            source,
            locations,
            f"{scratch_dir}/checkpoint",
            AVAILABLE_NOW,
        ).awaitTermination()
    return receiver.outcomes()


def capture_concurrent_receivers(spark: SparkSession, folder: str) -> DataFrame:
    """Run two concurrent receivers over all deliveries and return the stored records with their reported outcomes."""
    scratch_dir = create_scratch_folder(spark)
    source = FleetTables(spark, folder).source("deliveries", costly=True)
    locations = ReceiverLocations.under(scratch_dir)
    streams = [
        receive_stream(
            spark,
            SIGNALS,
            source,
            locations,
            f"{scratch_dir}/checkpoints/{name}",
            AVAILABLE_NOW,
        )
        for name in ("outgoing", "replacement")
    ]
    try:
        for stream in streams:
            stream.awaitTermination()
    finally:
        for stream in streams:
            stream.stop()
    return Receiver(spark, SIGNALS, locations).reported_records()


def quarantine_rejects_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build the delivery stream's dead-letter table, with the position and reason for each rejected message."""
    scratch_dir = create_scratch_folder(spark)
    splitter = DeadLetterSplitter(
        spark, SIGNALS, f"{scratch_dir}/dead_letters", f"{scratch_dir}/accepted"
    )
    splitter.catch_up(
        FleetTables(spark, folder).stream("deliveries", costly=True),
        f"{scratch_dir}/checkpoint",
    )
    return splitter.dead_letters()


def cluster_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Group rejected messages by likely root cause, with a count and an example for each group."""
    return triage.group_rejected_messages(FleetTables(spark, folder).screened, SIGNALS)


def _read_delivery_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return (
        FleetTables(spark, folder)
        .read("deliveries", costly=True)
        .select("delivery_id", "body")
    )
