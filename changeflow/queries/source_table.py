"""Queries that load and modify the source table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from changeflow.jobs.tables import run_requests, load_table, write_mutation
from changeflow.operators import extracts, mutations
from changeflow.operators.feed import rename_feed_columns
from changeflow.queries.fleet import NEXT_COMMIT, SIGNALS, FleetTables
from changeflow.sources.folders import create_scratch_folder


def drive_change_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply insert and update requests in order and return a receipt or rejection for each."""
    fleet = FleetTables(spark, folder)
    signals_df = fleet.read("vehicle_signals")
    requests_df = fleet.read("change_requests")
    receipts_df = run_requests(
        signals_df,
        requests_df,
        SIGNALS,
        NEXT_COMMIT.version,
        f"{create_scratch_folder(spark)}/commits",
    )
    return receipts_df.withColumnRenamed("previous_signal_value", "previous_value")


def insert_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all insert requests in one commit and return the source table with new rows flagged."""
    fleet = FleetTables(spark, folder)
    requests_df = fleet.read("change_requests").filter(
        mutations.has_change_mode("insert")
    )
    mutation = mutations.insert_rows(
        fleet.read("vehicle_signals"), requests_df, SIGNALS, NEXT_COMMIT
    )
    signals_df = write_mutation(
        mutation, f"{create_scratch_folder(spark)}/commit"
    ).table
    return signals_df.select(
        *SIGNALS.columns, (col("merge_action") == "inserted").alias("inserted")
    )


def update_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Apply update requests in one commit and return the pre-image and post-image of each changed row."""
    fleet = FleetTables(spark, folder)
    requests_df = fleet.read("change_requests").filter(
        mutations.has_change_mode("update")
    )
    mutation = mutations.update_rows(
        fleet.read("vehicle_signals"), requests_df, SIGNALS, NEXT_COMMIT
    )
    return rename_feed_columns(
        write_mutation(mutation, f"{create_scratch_folder(spark)}/commit").changes
    )


def upsert_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest valid request per key and return the source table with each row's merge action."""
    fleet = FleetTables(spark, folder)
    mutation = mutations.upsert_rows(
        fleet.read("vehicle_signals"),
        fleet.read("change_requests"),
        SIGNALS,
        NEXT_COMMIT,
    )
    return write_mutation(mutation, f"{create_scratch_folder(spark)}/commit").table


def derive_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the change rows that transform the replica snapshot into the source table snapshot."""
    fleet = FleetTables(spark, folder)
    before_df = fleet.read("signal_replica")
    after_df = fleet.read("vehicle_signals")
    return rename_feed_columns(
        mutations.derive_changes(before_df, after_df, SIGNALS, NEXT_COMMIT)
    )


def load_signal_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid rows from the raw extract into a new source table and quarantine the rest."""
    extract_df = FleetTables(spark, folder).read("signal_imports")
    return load_table(
        extract_df, SIGNALS, "import_id", f"{create_scratch_folder(spark)}/load"
    ).table


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Report not-null and key pattern violations for each row of the raw extract."""
    validated_df = extracts.check_constraints(
        FleetTables(spark, folder).read("signal_imports"), SIGNALS
    )
    return validated_df.select("import_id", "signal_id", "errors", "is_valid")


def key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, invalid keys and distinct keys in the source table, replica and raw extract."""
    fleet = FleetTables(spark, folder)
    profiles = (
        extracts.profile_keys(fleet.read(name), SIGNALS).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("vehicle_signals", "signal_replica", "signal_imports")
    )
    return reduce(DataFrame.union, profiles)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null, empty and duplicate primary keys in the raw extract."""
    return extracts.find_duplicate_keys(
        FleetTables(spark, folder).read("signal_imports"), SIGNALS, "import_id"
    )


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the raw extract's timestamps to UTC with millisecond precision and flag unparseable values."""
    timestamps_df = (
        FleetTables(spark, folder)
        .read("signal_imports")
        .select("import_id", *SIGNALS.time_columns)
    )
    return extracts.normalize_timestamps(timestamps_df, SIGNALS.time_columns)
