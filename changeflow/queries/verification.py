"""Reconciliation queries and acceptance checks that verify committed changes were captured."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from changeflow.jobs.acceptance import run_acceptance
from changeflow.jobs.chain import run_pipeline
from changeflow.jobs.evidence import Verifier, prove_changes
from changeflow.operators import credentials, proofs, reconcile
from changeflow.queries.fleet import SIGNALS, FleetTables
from changeflow.sources.folders import create_scratch_folder


def capture_changes_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, receive and reconcile the whole feed, accounting for every message by day and change type."""
    return run_pipeline(
        spark,
        SIGNALS,
        FleetTables(spark, folder).source("signal_changes"),
        create_scratch_folder(spark),
    )


def reconcile_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each event has exactly one audit record at its expected path, and flag unexpected records."""
    fleet = FleetTables(spark, folder)
    return reconcile.reconcile_capture(fleet.feed, fleet.audit, SIGNALS)


def reconcile_content(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each stored envelope with its source change and list which of the eleven checks fail."""
    fleet = FleetTables(spark, folder)
    return reconcile.reconcile_content(
        fleet.feed, fleet.read("audit_records", costly=True), SIGNALS
    )


def find_leaked_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find audit records for pre-images and deletes, which must never be captured."""
    fleet = FleetTables(spark, folder)
    return reconcile.find_leaked_changes(fleet.feed, fleet.audit, SIGNALS)


def reconcile_audit_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the audit store and telemetry agree on the number of records created for each event."""
    fleet = FleetTables(spark, folder)
    return reconcile.reconcile_audit_telemetry(fleet.audit, fleet.telemetry, SIGNALS)


def explain_missing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the pipeline stage where each event without an audit record stopped."""
    fleet = FleetTables(spark, folder)
    return reconcile.explain_missing_events(
        fleet.feed, fleet.audit, fleet.accepted, fleet.telemetry, SIGNALS
    )


def commit_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each commit is fully captured and report the version through which the store has no gaps."""
    fleet = FleetTables(spark, folder)
    return reconcile.check_commit_completeness(fleet.feed, fleet.audit, SIGNALS)


def capture_backlog_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly backlog of committed events awaiting capture."""
    fleet = FleetTables(spark, folder)
    return reconcile.capture_backlog_by_hour(fleet.feed, fleet.audit, SIGNALS)


def verify_change_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Verify that each event has one correct record, no pre-image, complete telemetry and a plausible latency."""
    fleet = FleetTables(spark, folder)
    audit_df = fleet.read("audit_records", costly=True)
    return prove_changes(
        fleet.feed,
        audit_df,
        fleet.telemetry,
        SIGNALS,
        f"{create_scratch_folder(spark)}/verdicts",
    )


def verify_publisher_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Verify per restart that an idle source produced no records and all reprocessed events were flagged duplicate."""
    fleet = FleetTables(spark, folder)
    return proofs.check_restart(
        fleet.read("publisher_restarts"),
        fleet.feed,
        fleet.audit,
        fleet.telemetry,
        SIGNALS,
    )


def verify_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Verify that each replayed event still has one record and was reported as a duplicate after the replay."""
    fleet = FleetTables(spark, folder)
    return proofs.check_replay(
        fleet.read("replay_requests"), fleet.audit, fleet.telemetry, SIGNALS
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find delivered and stored message bodies that contain credentials, omitting the secrets from the output."""
    fleet = FleetTables(spark, folder)
    bodies_df = credentials.union_message_bodies(
        fleet.read("deliveries", costly=True), fleet.read("audit_records", costly=True)
    )
    return credentials.scan_secrets(bodies_df, "body")


def evidence_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all acceptance checks into one verdict, with counts and latency per change type."""
    return (
        Verifier(spark, SIGNALS, create_scratch_folder(spark))
        .verify(FleetTables(spark, folder).deployment)
        .summary()
    )


def run_acceptance_scenario(spark: SparkSession, folder: str) -> DataFrame:
    """Run change requests through a new deployment, with a restart and a replay, and verify each applied change."""
    schema = f"acceptance_{uuid.uuid4().hex}"
    requests_df = FleetTables(spark, folder).read("change_requests")
    try:
        return run_acceptance(
            requests_df,
            SIGNALS,
            f"{schema}.{SIGNALS.table}",
            create_scratch_folder(spark),
        )
    finally:
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
