"""Tests that compare each query with its reference SQL."""

from __future__ import annotations

import pytest

from changeflow.queries.catalog import get_all_queries, load_sql_statements
from tests.comparison import assert_same_rows, run_sql, sample_tables_dir
from tests.event_log import recorded
from tests.rows import write_tables

QUERIES = get_all_queries()
STATEMENTS = load_sql_statements()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql_on_edge_cases(
    spark, odd_tables, fine_splits, tmp_path, name
):
    expected = run_sql(STATEMENTS[name], odd_tables)
    assert expected.num_rows > 0
    with recorded(spark, tmp_path) as execution:
        assert_same_rows(QUERIES[name](spark, odd_tables), expected)
    assert "Scan parquet" in execution.steps
    assert [
        operator
        for operator in execution.steps
        if operator.startswith(UNSCALABLE_OPERATORS)
    ] == []


@pytest.mark.parametrize(
    "name, verdict, rare",
    [
        ("commit_history", "operation", "insert"),
        ("explain_missing_events", "cause", "storage_failed"),
        ("pair_update_images", "status", "same_value"),
        ("retry_outcomes", "outcome", "exhausted"),
        ("verify_change_proofs", "verdict", "preimage_captured"),
    ],
)
def test_rare_outcomes_match_reference_sql_on_sample_tables(spark, name, verdict, rare):
    expected = run_sql(STATEMENTS[name], sample_tables_dir("sf0.01"))
    assert rare in expected[verdict].to_pylist()
    assert_same_rows(QUERIES[name](spark, sample_tables_dir("sf0.01")), expected)


@pytest.mark.parametrize(
    "name",
    [
        "archive_and_republish_changes",
        "bridge_to_queues_stream",
        "capture_backlog_by_hour",
        "evidence_summary",
        "latest_commit",
        "receive_delivery_stream",
        "send_probe_message",
        "size_broker_partitions",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    tables_dir = write_tables(tmp_path, {})
    assert_same_rows(
        QUERIES[name](spark, tables_dir), run_sql(STATEMENTS[name], tables_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_capture",
        "reconcile_audit_telemetry",
        "diff_audit_sets",
        "consumer_lag",
    ],
)
def test_unused_body_column_is_pruned(spark, odd_tables, capsys, name):
    QUERIES[name](spark, odd_tables).explain("formatted")
    assert "body" not in capsys.readouterr().out


def test_every_sql_statement_has_a_documented_query():
    assert set(STATEMENTS) <= set(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())
