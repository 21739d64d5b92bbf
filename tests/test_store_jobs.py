"""Tests for audit store compaction, export, missing-event detection and repair."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from changeflow import Endpoint
from changeflow.jobs import store
from changeflow.operators.audit import read_audit
from changeflow.queries.audit_store import screen_missing_events
from changeflow.queries.catalog import prepend_shared_ctes
from changeflow.queries.fleet import SIGNALS, FleetTables
from changeflow.sources.audit_store import AuditStore
from changeflow.sources.event_files import read_event_files
from changeflow.sources.folders import write_filed
from changeflow.streaming.receiver import Receiver, ReceiverLocations
from tests.comparison import run_sql, sample_tables_dir
from tests.rows import (
    at,
    body,
    change,
    collect,
    collect_column,
    make_df,
    get_audit_path,
    record,
)

DAY = date(2026, 3, 5)


def test_compaction_reports_foreign_files_and_detects_modified_body(
    spark, tmp_path, monkeypatch
):
    audit_df = make_df(
        spark,
        "audit_records",
        [record(change()), record(change(), audit_path="notes.txt")],
    )
    for _ in range(2):
        assert collect_column(
            store.compact_store(audit_df, SIGNALS, f"{tmp_path}/good"), "record_count"
        ) == [1]
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/good/foreign"), "audit_path"
    ) == ["notes.txt"]
    assert len(list(tmp_path.glob("good/records/*/*.parquet"))) == 1

    monkeypatch.setattr(
        store,
        "write_filed",
        lambda df, *args: write_filed(df.withColumn("body", lit("")), *args),
    )
    with pytest.raises(RuntimeError, match="differ"):
        store.compact_store(audit_df, SIGNALS, f"{tmp_path}/bad")


def test_export_writes_exact_bytes_and_never_overwrites(spark, tmp_path):
    existing_change = change("kept")
    new_change = change("new", vehicle_id="Kühl")
    root = tmp_path / "hand over"
    (root / get_audit_path(existing_change)).parent.mkdir(parents=True)
    (root / get_audit_path(existing_change)).write_text("already here")
    audit_df = make_df(
        spark,
        "audit_records",
        [
            record(existing_change),
            record(new_change),
            record(change("later", time=at(86_400))),
        ],
    )
    for _ in range(2):
        assert collect_column(
            store.export_day(audit_df, SIGNALS, DAY, str(root)), "reason", "event_id"
        ) == ["malformed", None]
    files = {
        str(file.relative_to(root)): file.read_bytes()
        for file in root.rglob("*")
        if file.is_file()
    }
    assert files == {
        get_audit_path(existing_change): b"already here",
        get_audit_path(new_change): body(new_change).encode(),
    }


def test_export_reports_externally_written_files(spark, tmp_path):
    audit_df = make_df(spark, "audit_records", [record(change("own"))])
    assert collect_column(
        store.export_day(audit_df, SIGNALS, DAY, str(tmp_path)), "is_valid"
    ) == [True]
    (tmp_path / get_audit_path(change("stray"))).touch()
    assert collect_column(
        store.export_day(audit_df, SIGNALS, DAY, str(tmp_path)), "is_valid", "event_id"
    ) == [True, False]


def test_finds_all_foreign_files_in_large_and_nested_directories(spark, tmp_path):
    (tmp_path / "day/deeper").mkdir(parents=True)
    paths = sorted(
        ["day/deeper/.hidden", *(f"day/{number}.json" for number in range(10_001))]
    )
    for path in paths:
        (tmp_path / path).touch()
    files_df = read_event_files(
        make_df(spark, "audit_records", []), str(tmp_path), ["day", "absent"]
    )
    assert collect_column(files_df, "audit_path", "audit_path") == paths


def test_audit_lookup_prunes_date_partitions(spark, tmp_path, capsys):
    audit_store = AuditStore(spark, str(tmp_path), SIGNALS)
    audit_store.adopt(
        make_df(
            spark,
            "audit_records",
            [record(change("a")), record(change("b", time=at(86_400)))],
        )
    )
    result_df = read_audit(audit_store.read(), SIGNALS, (DAY, DAY)).select(
        "envelope.primary_key"
    )
    result_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(commit_date" in capsys.readouterr().out
    assert collect_column(result_df, "primary_key") == ["a"]


def test_repair_is_idempotent_and_leaves_corrupt_records_unchanged(spark, tmp_path):
    feed_df = make_df(
        spark,
        "signal_changes",
        [change("damaged"), change("lost"), change("unsound", vehicle_id="")],
    )
    receiver = Receiver(spark, SIGNALS, ReceiverLocations.under(str(tmp_path)))
    receiver.store.adopt(
        make_df(spark, "audit_records", [record(change("damaged"), body="{")])
    )
    repair_args = (
        feed_df,
        SIGNALS,
        receiver,
        Endpoint(f"{tmp_path}/messages"),
        f"{tmp_path}/checkpoint",
    )
    assert collect_column(store.repair_store(*repair_args), "outcome", "event_id") == [
        "captured",
        "rejected",
    ]
    assert collect_column(store.repair_store(*repair_args), "reason") == ["vehicle_id"]
    assert collect_column(receiver.store.read(), "body", "audit_path") == [
        "{",
        body(change("lost")),
    ]


def test_finds_missing_events_from_compact_summary(spark, tmp_path):
    tables_dir = sample_tables_dir("sf0.1")
    fleet = FleetTables(spark, tables_dir)
    summary = store.save_store_summary(fleet.audit, SIGNALS, f"{tmp_path}/summary")
    store.find_missing_events(fleet.feed, summary, SIGNALS, f"{tmp_path}/missing")
    statement = (
        "SELECT event_id FROM feed_events ANTI JOIN records ON record_id = event_id"
    )
    expected_ids = set(
        run_sql(prepend_shared_ctes(statement), tables_dir)["event_id"].to_pylist()
    )
    actual_ids = set(
        collect_column(spark.read.parquet(f"{tmp_path}/missing"), "event_id")
    )
    assert (
        actual_ids <= expected_ids and len(actual_ids) >= 0.999 * len(expected_ids) > 0
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "summary").iterdir())
        <= 4 * fleet.audit.count()
    )


def test_daily_missing_event_counts_match_reference_sql_on_edge_cases(
    spark, odd_tables
):
    statement = """
        SELECT commit_date, count(*) AS event_count,
               count(*) FILTER (event_id NOT IN (SELECT record_id FROM records)) AS missing_count
        FROM feed_events GROUP BY 1 ORDER BY 1"""
    expected = run_sql(prepend_shared_ctes(statement), odd_tables).to_pylist()
    assert collect(screen_missing_events(spark, odd_tables), "commit_date") == expected
