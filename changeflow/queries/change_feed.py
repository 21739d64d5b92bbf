"""Queries for validating the change feed and deriving tables from it."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import feed, history, validation
from changeflow.queries.fleet import SIGNALS, FleetTables
from changeflow.sources.folders import create_scratch_folder, write_table

RESTORE_POINT = datetime(2026, 3, 3, tzinfo=UTC)


def validate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return all reasons the receiver would reject each change row."""
    return validation.validate_changes(FleetTables(spark, folder).feed, SIGNALS)


def commit_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected ID and audit path of each event, for use in verification."""
    return feed.build_commit_receipts(FleetTables(spark, folder).feed, SIGNALS)


def latest_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's latest commit, which publishers and verifiers must catch up to."""
    return feed.latest_commit(FleetTables(spark, folder).feed, SIGNALS)


def commit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commit's timestamp, operation and counts of inserted, updated and deleted rows."""
    return feed.commit_history(FleetTables(spark, folder).feed, SIGNALS)


def check_version_order(spark: SparkSession, folder: str) -> DataFrame:
    """Report for each event whether its key's versions strictly increase with commit time."""
    return history.check_version_order(FleetTables(spark, folder).feed, SIGNALS)


def pair_update_images(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each update's pre-image and post-image, flagging unpaired images and updates to the wrong columns."""
    return history.pair_update_images(
        FleetTables(spark, folder).feed, SIGNALS, "signal_value"
    )


def check_feed_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Return changes that are inconsistent with their key's previous change, indicating missing feed rows."""
    return history.check_feed_continuity(
        FleetTables(spark, folder).feed, SIGNALS, "signal_value"
    )


def build_signal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an SCD Type 2 table with the validity range of every signal version."""
    return write_table(
        history.build_history(FleetTables(spark, folder).feed, SIGNALS),
        f"{create_scratch_folder(spark)}/history",
    )


def signals_at_time(
    spark: SparkSession, folder: str, moment: datetime = RESTORE_POINT
) -> DataFrame:
    """Return a snapshot of the signals in the feed as of `moment`, for rolling back later writes."""
    return history.get_snapshot_as_of(FleetTables(spark, folder).feed, SIGNALS, moment)


def net_changes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return one net change per signal per day, for consumers that sync daily."""
    return history.compute_daily_net_changes(FleetTables(spark, folder).feed, SIGNALS)
