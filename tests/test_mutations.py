"""Tests for source table mutations and setup."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from random import Random

import pytest

from changeflow.jobs.setup import (
    SetupRefused,
    prepare_source,
    get_required_alter_clauses,
)
from changeflow.jobs.tables import run_requests, load_table
from changeflow.operators.mutations import (
    apply_changes,
    derive_changes,
    insert_rows,
    update_rows,
    upsert_rows,
)
from changeflow.queries.fleet import NEXT_COMMIT, SIGNALS, FleetTables
from changeflow.queries.source_table import drive_change_requests
from tests.comparison import assert_same_rows, sample_tables_dir
from tests.odd_fleet import generate_edge_case_requests
from tests.rows import (
    NOON,
    collect,
    collect_column,
    event_id,
    make_df,
    signal,
    format_wire_timestamp,
)

RECEIPT_SCHEMA = (
    "request_id bigint, signal_id string, outcome string, commit_version bigint, commit_timestamp string, "
    "change_type string, expected_event_id string, previous_value double"
)


def reference_rejection_reason(request: dict, existing_row: dict | None) -> str | None:
    mode = (request["change_mode"] or "").lower()
    key = request["signal_id"]
    value = request["signal_value"]
    if mode not in ("insert", "update"):
        return "bad_mode"
    if not key or not all(
        char.isascii() and (char.isalnum() or char in "._-") for char in key
    ):
        return "bad_key"
    if value is None or (
        mode == "insert" and None in (request["vehicle_id"], request["signal_type"])
    ):
        return "null_value"
    if mode == "insert":
        return "key_exists" if existing_row else None
    if not existing_row:
        return "key_absent"
    is_unchanged = value == existing_row["signal_value"] or (
        math.isnan(value) and math.isnan(existing_row["signal_value"])
    )
    return "unchanged" if is_unchanged else None


def apply_requests_sequentially(
    rows: list[dict], requests: list[dict], version: int
) -> tuple[list, list, list]:
    """Apply requests one at a time and return the expected table rows, change feed and receipts."""
    table = {row["signal_id"]: row for row in rows}
    feed = []
    receipts = []
    for request in sorted(
        requests, key=lambda request: (request["requested_at"], request["request_id"])
    ):
        key = request["signal_id"]
        requested_at = request["requested_at"]
        existing_row = table.get(key)
        receipts.append(
            {
                "request_id": request["request_id"],
                "signal_id": key,
                "outcome": reference_rejection_reason(request, existing_row),
            }
        )
        if receipts[-1]["outcome"]:
            continue
        base_row = existing_row or request | {"event_timestamp": requested_at}
        table[key] = base_row | {
            "signal_value": request["signal_value"],
            "updated_at": requested_at,
        }
        images = (
            {"update_preimage": existing_row, "update_postimage": table[key]}
            if existing_row
            else {"insert": table[key]}
        )
        commit = {"_commit_version": version, "_commit_timestamp": requested_at}
        feed += [
            row | commit | {"_change_type": change_type}
            for change_type, row in images.items()
        ]
        receipts[-1] |= {
            "outcome": "updated" if existing_row else "inserted",
            "commit_version": version,
            "commit_timestamp": format_wire_timestamp(requested_at),
            "change_type": feed[-1]["_change_type"],
            "expected_event_id": event_id(feed[-1]),
            "previous_value": existing_row and existing_row["signal_value"],
        }
        version += 1
    return list(table.values()), feed, receipts


def test_run_requests_matches_sequential_reference(spark, fine_splits, tmp_path):
    rows = [signal("a", 1.0), signal("d", math.nan), signal("idle")]
    requests = generate_edge_case_requests(Random(4), 600)
    table, feed, receipts = apply_requests_sequentially(rows, requests, 7)
    actual_df = run_requests(
        make_df(spark, "vehicle_signals", rows),
        make_df(spark, "change_requests", requests),
        SIGNALS,
        7,
        f"{tmp_path}/out",
    )
    actual_df = actual_df.withColumnRenamed("previous_signal_value", "previous_value")
    assert_same_rows(actual_df, make_df(spark, RECEIPT_SCHEMA, receipts))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/table"),
        make_df(spark, "vehicle_signals", table),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/changes"),
        make_df(spark, "signal_changes", feed),
    )
    rejection_counts = Counter(
        receipt["outcome"] for receipt in receipts if "commit_version" not in receipt
    )
    assert len(rejection_counts) == 6
    assert (
        Counter(
            collect_column(spark.read.parquet(f"{tmp_path}/out/refused"), "outcome")
        )
        == rejection_counts
    )


def test_sample_requests_match_sequential_reference(spark):
    fleet = FleetTables(spark, sample_tables_dir("sf0.01"))
    rows = collect(fleet.read("vehicle_signals"))
    requests = collect(fleet.read("change_requests"))
    *_, receipts = apply_requests_sequentially(rows, requests, NEXT_COMMIT.version)
    assert_same_rows(
        drive_change_requests(spark, sample_tables_dir("sf0.01")),
        make_df(spark, RECEIPT_SCHEMA, receipts),
    )


@pytest.mark.parametrize(
    "write, reasons, values",
    [
        (
            insert_rows,
            [
                "key_exists",
                "key_exists",
                "bad_key",
                "repeated_key",
                "repeated_key",
                "null_value",
            ],
            [1, 1, 3],
        ),
        (
            update_rows,
            [
                "unchanged",
                "key_absent",
                "bad_key",
                "repeated_key",
                "repeated_key",
                "null_value",
            ],
            [1, 2],
        ),
        (upsert_rows, ["bad_key", "null_value", "null_value"], [1, 2, 3, 5]),
    ],
)
def test_batch_write_reports_rejections_and_is_idempotent(
    spark, write, reasons, values
):
    target_df = make_df(spark, "vehicle_signals", [signal("a", 1.0), signal("b", 1.0)])
    key_value_pairs = [
        ("a", 1.0),
        ("b", 2.0),
        ("c", 3.0),
        ("c/", 4.0),
        ("d", 5.0),
        ("d", None),
        ("e", None),
    ]
    request_fields = {"requested_at": NOON, "change_mode": "update"}
    requests_df = make_df(
        spark,
        "change_requests",
        [
            signal(*pair, request_id=n, **request_fields)
            for n, pair in enumerate(key_value_pairs)
        ],
    )
    mutation = write(target_df, requests_df, SIGNALS, NEXT_COMMIT)
    assert collect_column(mutation.refused, "reason", "request_id") == reasons
    assert collect_column(mutation.table, "signal_value", "signal_id") == values
    assert write(mutation.table, requests_df, SIGNALS, NEXT_COMMIT).changes.isEmpty()


def test_applying_derived_changes_reproduces_target_snapshot(spark, odd_tables):
    before_df, after_df = (
        FleetTables(spark, odd_tables).read(name)
        for name in ("signal_replica", "vehicle_signals")
    )
    assert_same_rows(
        apply_changes(
            before_df,
            derive_changes(before_df, after_df, SIGNALS, NEXT_COMMIT),
            SIGNALS,
        ),
        after_df,
    )


def test_every_extract_row_is_loaded_or_quarantined(spark, odd_tables, tmp_path):
    extract_df = FleetTables(spark, odd_tables).read("signal_imports")
    loaded_df, quarantine_df = load_table(
        extract_df, SIGNALS, "import_id", f"{tmp_path}/out"
    )
    assert_same_rows(
        loaded_df.select("import_id").union(quarantine_df.select("import_id")),
        extract_df.select("import_id"),
    )
    reasons = set(collect_column(quarantine_df, "reason"))
    assert {
        "repeated_row",
        "conflicting_key",
        "unsafe_key",
        "unreadable_updated_at",
    } <= reasons


def test_setup_creates_missing_resources_and_validates_existing_state(spark, tmp_path):
    table = f"signals_{uuid.uuid4().hex}"
    checkpoint = tmp_path / "checkpoint"

    def run_setup(require_empty: bool, *keys_to_insert: str) -> str:
        if keys_to_insert:
            make_df(
                spark, "vehicle_signals", map(signal, keys_to_insert)
            ).write.insertInto(table)
        try:
            return prepare_source(
                spark, SIGNALS, table, str(checkpoint), require_empty
            ).status
        except SetupRefused as error:
            return error.report.status

    assert [run_setup(True), run_setup(True)] == ["ready", "ready"]
    assert checkpoint.is_dir() and spark.table(table).columns == SIGNALS.columns
    (checkpoint / ".leftover").touch()
    assert [run_setup(True), run_setup(False)] == ["checkpoint_not_empty", "ready"]
    assert [run_setup(True, "a", "A", " "), run_setup(False)] == [
        "table_not_empty",
        "ready",
    ]
    assert [run_setup(True, "a"), run_setup(True, "")] == [
        "duplicate_key",
        "invalid_key",
    ]


@pytest.mark.parametrize(
    "table", ["signals; DROP TABLE signals", "a`b", "main.", "1st"]
)
def test_setup_rejects_invalid_table_names(spark, tmp_path, table):
    with pytest.raises(ValueError):
        prepare_source(spark, SIGNALS, table, str(tmp_path))


def test_setup_creates_missing_schema_and_rejects_mismatched_columns(spark, tmp_path):
    schema = f"fleet_{uuid.uuid4().hex}"
    assert (
        prepare_source(spark, SIGNALS, f"{schema}.signals", str(tmp_path)).status
        == "ready"
    )
    spark.sql(f"CREATE TABLE {schema}.narrow (signal_id string) USING parquet")
    with pytest.raises(ValueError, match="has the columns"):
        prepare_source(spark, SIGNALS, f"{schema}.narrow", str(tmp_path))


def test_alter_clauses_add_missing_change_feed_and_key_constraint_for_delta(spark):
    feed_clause, constraint_clause = get_required_alter_clauses(SIGNALS, "delta", {})
    assert feed_clause == "SET TBLPROPERTIES ('delta.enableChangeDataFeed' = 'true')"
    signals_df = make_df(
        spark, "vehicle_signals", map(signal, ["a.B_1-", "", "a/b", "a\n"])
    )
    assert collect_column(
        signals_df.filter(constraint_clause.partition("CHECK")[2]), "signal_id"
    ) == ["a.B_1-"]
    assert (
        get_required_alter_clauses(
            SIGNALS,
            "delta",
            {"delta.enableChangeDataFeed": "true", "delta.constraints.safe_key": "x"},
        )
        == []
    )
    assert get_required_alter_clauses(SIGNALS, "parquet", {}) == []
