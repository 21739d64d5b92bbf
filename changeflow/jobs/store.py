"""Audit store maintenance jobs: compaction, export, missing event detection and repair."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, when, xxhash64

from changeflow.contract import FEED_TIME, Contract
from changeflow.functions.checks import first_true_name
from changeflow.functions.identity import (
    audit_path,
    is_record,
    record_folder,
    record_id,
)
from changeflow.functions.text import safe_folder_name
from changeflow.operators.audit import filter_records_by_date_range, get_table_records
from changeflow.operators.deliveries import get_latest_rejection_reasons
from changeflow.operators.envelopes import build_change_messages
from changeflow.operators.feed import (
    deduplicate_feed,
    filter_publishable,
    with_event_id,
)
from changeflow.operators.fingerprints import (
    flag_missing_events,
    build_fingerprint_summary,
)
from changeflow.operators.validation import validate_bodies
from changeflow.plans.reuse import materialize
from changeflow.sources.endpoints import Endpoint, publish_batch, subscribe
from changeflow.sources.event_files import read_event_files, write_event_files
from changeflow.sources.folders import write_filed, write_once, write_table
from changeflow.streaming.receiver import Receiver

_OBJECT_COLUMNS = ("audit_path", "body", "created_at")


def compact_store(audit: DataFrame, contract: Contract, output: str) -> DataFrame:
    """Compact a store's records into a few large files per folder and return a manifest of the output.

    Writes the `records` and a list of `foreign` (non-record) files to `output`, keeping any output that an earlier
    run completed. Raises if the written records do not match the store exactly.
    """
    path = col("audit_path")
    records = get_table_records(audit, contract).select(*_OBJECT_COLUMNS)
    records_with_folder = records.withColumn("folder", record_folder(contract, path))
    output_df = records_with_folder.withColumn("shelf", safe_folder_name(col("folder")))
    with suppress(FileExistsError):
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        write_filed(output_df.hint("rebalance", "shelf"), f"{output}/records", "shelf")
    write_once(
        audit.filter(~is_record(contract, path)).select("audit_path", "created_at"),
        f"{output}/foreign",
    )
    written_df = audit.sparkSession.read.schema(output_df.schema).parquet(
        f"{output}/records"
    )
    if _content_checksum(records) != _content_checksum(written_df):
        raise RuntimeError(f"the records in {output} differ from those of the store")
    return written_df.groupBy("folder").agg(
        count("*").alias("record_count"),
        F.sum(octet_length("body")).alias("body_bytes"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def export_day(audit: DataFrame, contract: Contract, day: date, root: str) -> DataFrame:
    """Export one day's records under `root`, one file per record, then read the files back and validate them."""
    records = filter_records_by_date_range(
        get_table_records(audit, contract), contract, day, day
    )
    write_event_files(records, root)
    files = read_event_files(records, root, [contract.day_folder(day)])
    return validate_bodies(files, contract).select(
        "audit_path",
        record_id(col("audit_path")).alias("event_id"),
        octet_length("body").cast("bigint").alias("byte_count"),
        col("reason").isNull().alias("is_valid"),
        "reason",
    )


def save_store_summary(audit: DataFrame, contract: Contract, path: str) -> DataFrame:
    """Write a reusable fingerprint summary of a store's records for checking feeds for missing events."""
    return write_table(build_fingerprint_summary(audit, contract), path)


def find_missing_events(
    feed: DataFrame, summary: DataFrame, contract: Contract, missing: str
) -> DataFrame:
    """Write the ids of events absent from the store summary to `missing` and return counts per commit date."""
    flagged_events = materialize(flag_missing_events(feed, summary, contract))
    write_table(flagged_events.filter("missing").drop("missing"), missing)
    return flagged_events.groupBy("commit_date").agg(
        count("*").alias("event_count"), count_if("missing").alias("missing_count")
    )


def repair_store(
    feed: DataFrame,
    contract: Contract,
    receiver: Receiver,
    sink: Endpoint,
    checkpoint: str,
) -> DataFrame:
    """Republish events missing from their expected audit path, let the receiver catch up, and reconcile again.

    Returns each republished event as `captured` (with its stored body) or `rejected` (with the receiver's reason).
    Raises if any event is neither. Existing objects are never modified, even if they are corrupt.
    """
    events = with_event_id(
        deduplicate_feed(filter_publishable(feed, contract), contract), contract
    )
    expected_df = events.withColumn(
        "audit_path", audit_path(contract, col("event_id"), col(FEED_TIME))
    )
    missing_df = materialize(
        expected_df.join(
            receiver.store.read().select("audit_path"), "audit_path", "left_anti"
        )
    )
    publish_batch(build_change_messages(missing_df, contract), sink)
    receiver.catch_up(
        subscribe(
            feed.sparkSession, sink.in_batches(feed.sparkSession), streaming=True
        ),
        checkpoint,
    )

    is_stored = col("body").isNotNull()
    outcomes = materialize(
        missing_df.select("event_id", "audit_path")
        .join(receiver.store.read().select("audit_path", "body"), "audit_path", "left")
        .join(get_latest_rejection_reasons(receiver.dead_letters()), "event_id", "left")
        .select(
            "event_id",
            "audit_path",
            first_true_name(
                {"captured": is_stored, "rejected": col("refusal").isNotNull()}
            ).alias("outcome"),
            when(~is_stored, col("refusal")).alias("reason"),
            "body",
        )
    )
    if unresolved_count := outcomes.filter(col("outcome").isNull()).count():
        raise RuntimeError(
            f"{unresolved_count} events were published again but neither captured nor rejected"
        )
    return outcomes


def _content_checksum(records: DataFrame) -> tuple:
    """Return the record count and the sum of row hashes, to compare two stores without shuffling their records."""
    return tuple(
        records.agg(
            count("*"), F.sum(xxhash64(*_OBJECT_COLUMNS).cast("decimal(38,0)"))
        ).first()
    )
