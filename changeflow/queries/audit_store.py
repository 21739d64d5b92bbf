"""Queries for inspecting and maintaining the audit store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changeflow.jobs import store
from changeflow.operators import audit
from changeflow.queries.fleet import SIGNALS, FleetTables
from changeflow.sources.endpoints import Endpoint
from changeflow.sources.folders import create_scratch_folder
from changeflow.streaming.receiver import Receiver, ReceiverLocations

SEARCH_DATE_RANGE = (date(2026, 3, 2), date(2026, 3, 8))
EXPORT_DATE = date(2026, 3, 5)


def read_audit_records(
    spark: SparkSession, folder: str, days: tuple[date, date] = SEARCH_DATE_RANGE
) -> DataFrame:
    """Return the raw and decoded audit records in a date range for events with a replay request."""
    fleet = FleetTables(spark, folder)
    return audit.read_audit(
        fleet.audit, SIGNALS, days, fleet.read("replay_requests")
    ).select(
        "audit_path",
        "event_id",
        "body",
        "created_at",
        "decode_error",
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


def diff_audit_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paths added to or removed from the audit store since the last listing."""
    fleet = FleetTables(spark, folder)
    return audit.diff_audit_sets(fleet.read("audit_listing"), fleet.audit, SIGNALS)


def compact_audit_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the audit store into a few large files per folder and summarize each folder's contents."""
    return store.compact_store(
        FleetTables(spark, folder).audit, SIGNALS, create_scratch_folder(spark)
    )


def export_audit_day_files(
    spark: SparkSession, folder: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Export one day's records as individual files and report whether each is a valid envelope."""
    return store.export_day(
        FleetTables(spark, folder).audit, SIGNALS, day, create_scratch_folder(spark)
    )


def screen_missing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing events per commit date, using a compact summary of the audit store."""
    fleet = FleetTables(spark, folder)
    work_dir = create_scratch_folder(spark)
    summary = store.save_store_summary(fleet.audit, SIGNALS, f"{work_dir}/summary")
    return store.find_missing_events(
        fleet.feed, summary, SIGNALS, f"{work_dir}/missing"
    )


def repair_audit_store(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing events into a copy of the audit store and report whether each was captured."""
    fleet = FleetTables(spark, folder)
    work_dir = create_scratch_folder(spark)
    receiver = Receiver(spark, SIGNALS, ReceiverLocations.under(work_dir))
    receiver.store.adopt(fleet.audit)
    return store.repair_store(
        fleet.feed,
        SIGNALS,
        receiver,
        Endpoint(f"{work_dir}/messages"),
        f"{work_dir}/checkpoint",
    )
