"""Audit store queries: record lookups, listing diffs, and selecting messages to replay or redrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, struct, when

from changeflow.contract import Contract
from changeflow.functions.checks import first_true_name
from changeflow.functions.identity import is_record, record_date, record_id
from changeflow.operators.decoding import parse_envelopes
from changeflow.operators.deliveries import (
    BROKER_POSITION,
    message_columns,
    get_earliest_deliveries,
    filter_deliveries_with_partition,
    with_audit_path,
)
from changeflow.operators.telemetry import FAILED, PROCESSED, get_events_with_position
from changeflow.operators.validation import validate_bodies
from changeflow.plans.skew import first_per_key, lookup_join, salted_join


def get_table_records(audit: DataFrame, contract: Contract) -> DataFrame:
    """Return the table's audit records, excluding unrelated files, with `event_id` parsed from each path."""
    path = col("audit_path")
    return audit.filter(is_record(contract, path)).withColumn(
        "event_id", record_id(path)
    )


def read_audit(
    audit: DataFrame,
    contract: Contract,
    date_range: tuple[date, date] | None = None,
    event_ids: DataFrame | None = None,
) -> DataFrame:
    """Return records with their decoded `envelope`, optionally filtered by an inclusive date range and event ids.

    Only matching records are decoded. If the store is partitioned by `commit_date`, other dates are pruned.
    """
    records = get_table_records(audit, contract)
    if date_range:
        records = filter_records_by_date_range(records, contract, *date_range)
    if event_ids is not None:
        records = _filter_by_event_ids(records, event_ids)
    return parse_envelopes(records, contract)


def filter_records_by_date_range(
    records: DataFrame, contract: Contract, start_date: date, end_date: date
) -> DataFrame:
    """Return the records stored directly under a date folder in the inclusive range."""
    if "commit_date" in records.columns:
        return records.filter(col("commit_date").between(start_date, end_date))
    path = col("audit_path")
    # The path range filter is redundant, but it is pushed down to the scan. `0` is the character after `/`.
    in_path_range = path.between(
        f"{contract.day_folder(start_date)}/", f"{contract.day_folder(end_date)}0"
    )
    return records.filter(
        in_path_range & record_date(contract, path).between(start_date, end_date)
    )


def diff_audit_sets(
    before: DataFrame, after: DataFrame, contract: Contract
) -> DataFrame:
    """Return the paths under the table's prefix that were `added` or `removed` between two listings."""
    listings = before.select("audit_path", lit(False).alias("later")).union(
        after.select("audit_path", lit(True))
    )
    return (
        listings.filter(col("audit_path").startswith(contract.audit_prefix))
        .groupBy("audit_path")
        .agg(
            first_true_name(
                {"added": bool_and("later"), "removed": ~bool_or("later")}
            ).alias("side")
        )
        .filter(col("side").isNotNull())
    )


def replay_events(
    requests: DataFrame, audit: DataFrame, contract: Contract
) -> DataFrame:
    """Build a message for each replay request, unless the event is `not_found` or its record is `invalid`.

    The earliest record for the event id is revalidated and replayed verbatim with its original key.
    """
    matched = _filter_by_event_ids(get_table_records(audit, contract), requests).select(
        "event_id", "audit_path", "body", "created_at"
    )
    earliest_records = first_per_key(
        matched, ["event_id"], ["created_at", "audit_path"]
    )
    is_valid = col("reason").isNull()
    responses = validate_bodies(earliest_records, contract).select(
        "event_id",
        "reason",
        "audit_path",
        when(is_valid, struct(*message_columns())).alias("message"),
    )
    status = first_true_name(
        {"not_found": col("audit_path").isNull(), "invalid": ~is_valid}, "replayed"
    )
    return salted_join(
        requests.select("replay_id", "event_id"),
        responses,
        ["event_id"],
        ["replay_id"],
        "left",
    ).select(
        "replay_id",
        "event_id",
        status.alias("status"),
        "reason",
        "audit_path",
        "message.*",
    )


def find_redrive_messages(
    deliveries: DataFrame, telemetry: DataFrame, audit: DataFrame, contract: Contract
) -> DataFrame:
    """Return one message per missing audit path whose valid delivery failed on every storage attempt."""
    failed_positions = (
        get_events_with_position(telemetry, FAILED, PROCESSED)
        .groupBy(*BROKER_POSITION)
        .agg(bool_and(col("event_name") == FAILED).alias("only_failed"))
        .filter("only_failed")
    )
    candidates = lookup_join(
        filter_deliveries_with_partition(deliveries),
        failed_positions,
        BROKER_POSITION,
        ["delivery_id"],
        "left_semi",
    )
    valid_deliveries = with_audit_path(
        validate_bodies(candidates, contract).filter(col("reason").isNull()), contract
    )
    return (
        get_earliest_deliveries(
            valid_deliveries,
            "audit_path",
            "event_id",
            "partition_id",
            *message_columns(),
        )
        .join(audit.select("audit_path"), "audit_path", "left_anti")
        .select(
            "audit_path", "event_id", "delivery_id", *BROKER_POSITION, "key", "value"
        )
    )


def _filter_by_event_ids(records: DataFrame, event_ids: DataFrame) -> DataFrame:
    return lookup_join(
        records,
        event_ids.select("event_id").distinct(),
        ["event_id"],
        ["audit_path"],
        "left_semi",
    )
