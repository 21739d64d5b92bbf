"""Streaming consumers produce the same result however their input is batched, including after a mid-batch failure."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from changeflow import Endpoint
from changeflow.operators.aggregates import compute_net_totals
from changeflow.operators.deadlines import build_deadline_facts
from changeflow.operators.deliveries import ARRIVAL_ORDER
from changeflow.operators.telemetry import FAILED, PROCESSED
from changeflow.queries.catalog import load_sql_statements, prepend_shared_ctes
from changeflow.queries.consuming import dedupe_event_stream
from changeflow.queries.fleet import SIGNALS, FleetTables, rule_accepts
from changeflow.sources.endpoints import read_messages
from changeflow.streaming.bridge import QueueBridge
from changeflow.streaming.dedupe import Deduplicator, dedupe_stream
from changeflow.streaming.mirrors import KeyOrderTracker, Replica, SearchIndex
from changeflow.streaming.monitors import HealthMonitor, IncidentMonitor, TimeoutMonitor
from changeflow.streaming.runner import AVAILABLE_NOW
from changeflow.streaming.tallies import CommitDigest, NetTotals, WindowDashboard
from tests.comparison import assert_same_rows, run_sql
from tests.faults import failing_write
from tests.rows import (
    at,
    body,
    change,
    collect,
    collect_column,
    make_delivery,
    event_id,
    make_df,
    append_parquet_file,
    make_telemetry_row,
    record,
    write_tables,
)

MEASURE_COLUMNS = {"group": "signal_type", "value": "signal_value"}
DOCUMENT_COLUMNS = {
    "owner": "vehicle_id",
    "label": "signal_type",
    "value": "signal_value",
}
DEADLINE_TABLES = ("signal_changes", "audit_records", "receiver_telemetry")
NUM_PARTS = 3


@pytest.fixture
def consume_in_parts(spark, odd_tables, tmp_path):
    """Stream the edge-case tables to a consumer in three batches; the second fails once writing to the given path."""

    def consume(
        consumer, table_names, failing_subdir, combine_streams=lambda stream: stream
    ):
        landing_dir = write_tables(tmp_path / "landing", {})
        stream = combine_streams(
            *map(FleetTables(spark, landing_dir).stream, table_names)
        )
        rows_by_table = {
            name: collect(FleetTables(spark, odd_tables).read(name))
            for name in table_names
        }
        rows_by_table.get("deliveries", []).sort(key=itemgetter(*ARRIVAL_ORDER))
        for part in range(NUM_PARTS):
            for name, rows in rows_by_table.items():
                start, end = (
                    len(rows) * boundary // NUM_PARTS for boundary in (part, part + 1)
                )
                append_parquet_file(
                    tmp_path / "landing" / f"{name}.parquet", name, rows[start:end]
                )
            if part == 1:
                with failing_write(f"{tmp_path}/out/{failing_subdir}"), pytest.raises(
                    StreamingQueryException
                ):
                    consumer.catch_up(stream, f"{tmp_path}/checkpoint")
            consumer.catch_up(stream, f"{tmp_path}/checkpoint")
        return consumer

    return consume


@pytest.fixture
def assert_result(odd_tables):
    def assert_matches_reference(actual_df, query_name):
        expected = run_sql(load_sql_statements()[query_name], odd_tables)
        assert_same_rows(actual_df.toDF(*expected.column_names), expected)

    return assert_matches_reference


@pytest.fixture
def out(tmp_path):
    return f"{tmp_path}/out"


def test_replica(spark, odd_tables, out, consume_in_parts, assert_result):
    fleet = FleetTables(spark, odd_tables)
    replica = Replica(spark, SIGNALS, out)
    replica.seed(fleet.read("signal_replica"))
    consume_in_parts(replica, ["deliveries"], "")
    replica.seed(fleet.read("signal_replica"))
    replica.apply(fleet.read("deliveries"), "everything-again")
    assert_result(replica.read(), "upsert_replica_stream")


def test_search_index(spark, out, consume_in_parts, assert_result):
    index = consume_in_parts(
        SearchIndex(spark, SIGNALS, out, **DOCUMENT_COLUMNS),
        ["signal_changes"],
        "states",
    )
    assert_result(index.read(), "vehicle_index_stream")


def test_key_order(spark, out, fine_splits, consume_in_parts, assert_result):
    tracker = consume_in_parts(
        KeyOrderTracker(spark, SIGNALS, out), ["deliveries"], "highest"
    )
    assert_result(tracker.read(), "track_key_order_stream")


def test_commit_digest(spark, out, consume_in_parts, assert_result):
    digest = consume_in_parts(
        CommitDigest(spark, SIGNALS, out), ["signal_changes"], "counted"
    )
    assert_result(digest.read(), "commit_digest_stream")


def test_net_totals(spark, odd_tables, out, consume_in_parts, assert_result):
    totals = consume_in_parts(
        NetTotals(spark, SIGNALS, out, **MEASURE_COLUMNS), ["signal_changes"], "results"
    )
    totals.apply(FleetTables(spark, odd_tables).feed, "everything-again")
    assert_result(totals.read(), "signal_totals_stream")


def test_dashboard(spark, out, consume_in_parts, assert_result):
    dashboard = consume_in_parts(
        WindowDashboard(spark, SIGNALS, out, **MEASURE_COLUMNS),
        ["deliveries"],
        "results",
    )
    assert_result(dashboard.read().drop("value_sum"), "signal_dashboard_stream")


def test_dashboard_means_avoid_overflow_and_precision_loss_across_batches(spark, out):
    series = {
        "huge": [1.5e308, 1.5e308, 1.7976931348623157e308],
        "cancelling": [1e17, 3.0, -1e17],
        "across": [2.0**90, 0.1, -(2.0**89), -(2.0**89) + 2.0**37, -(2.0**37)],
        "tiny": [0.0, -1e-200, 4e-200],
    }
    dashboard = WindowDashboard(spark, SIGNALS, out, **MEASURE_COLUMNS)
    for part in (slice(2), slice(2, None)):
        readings = [
            (name, *reading)
            for name in series
            for reading in [*enumerate(series[name])][part]
        ]
        bodies = [
            body(change(name, version, value=value, signal_type=name))
            for name, version, value in readings
        ]
        dashboard.apply(
            make_df(
                spark, "deliveries", [make_delivery(*row) for row in enumerate(bodies)]
            ),
            f"from-{part.start}",
        )
    expected_means = {
        name: float(sum(map(Fraction, values)) / len(values))
        for name, values in series.items()
    }
    actual_means = dict(dashboard.read().select("signal_type", "mean_value").collect())
    assert actual_means == pytest.approx(expected_means, rel=1e-15, abs=0)


def test_net_totals_use_shortest_decimal_representation_on_any_jvm(spark):
    rows = [("insert", "big", 2.82879384806159e17), ("delete", "half", 1.0000005)]
    totals_df = compute_net_totals(
        spark.createDataFrame(rows, "change_type string, kind string, amount double"),
        "kind",
        "amount",
    )
    assert collect_column(totals_df, "value_delta", "kind") == [
        Decimal("282879384806159000"),
        Decimal("-1.000001"),
    ]


def test_queue_bridge(
    spark, odd_tables, out, fine_splits, consume_in_parts, assert_result
):
    rules_df = FleetTables(spark, odd_tables).read("subscription_rules")
    bridge = QueueBridge(
        SIGNALS, rules_df, rule_accepts, "vehicle_id", out, f"{out}/dead_letters"
    )
    consume_in_parts(bridge, ["deliveries"], "sessions")
    assert_result(bridge.read(), "bridge_to_queues_stream")
    assert_result(bridge.dead_letters(), "quarantine_rejects_stream")


def test_health_monitor(spark, out, consume_in_parts, assert_result):
    monitor = consume_in_parts(HealthMonitor(spark, out), ["receiver_telemetry"], "")
    assert_result(monitor.read(), "receiver_health_stream")


def test_incident_monitor(spark, out, consume_in_parts, assert_result):
    monitor = consume_in_parts(
        IncidentMonitor(spark, out), ["receiver_telemetry"], "incidents"
    )
    assert_result(monitor.read(), "storage_incidents_stream")


def test_timeout_monitor(spark, out, consume_in_parts, assert_result):
    monitor = TimeoutMonitor(spark, out)
    consume_in_parts(
        monitor,
        DEADLINE_TABLES,
        "alerts",
        lambda *streams: build_deadline_facts(*streams, SIGNALS),
    )
    monitor.settle()
    assert_result(monitor.read(), "capture_timeouts_stream")


def test_search_index_drops_vehicle_on_last_signal_delete_and_ignores_stale_replay(
    spark, out
):
    index = SearchIndex(spark, SIGNALS, out, **DOCUMENT_COLUMNS)
    steps = [
        (change(version=1), ["VAN-1"]),
        (change(version=2, kind="update_postimage", vehicle_id="TRK-2"), ["TRK-2"]),
        (change(version=3, kind="delete"), []),
        (change(version=1), []),
    ]
    for batch_id, (row, expected_vehicles) in enumerate(steps):
        index.apply(make_df(spark, "signal_changes", [row]), f"write-{batch_id}")
        assert collect_column(index.read(), "vehicle_id") == expected_vehicles


def test_late_failure_merges_adjacent_incidents_and_preserves_older_ones(spark, out):
    monitor = IncidentMonitor(spark, out)
    batches = [
        [
            ("0", 0),
            ("0", 50),
            ("0", 200),
            ("0", 320),
            ("1", 40),
            ("1", 100),
            ("1", 150),
        ],
        [("0", 260)],
    ]
    for batch_id, batch in enumerate(batches):
        rows = [
            make_telemetry_row(FAILED, at(second), partition=partition, event_id="e")
            for partition, second in batch
        ]
        monitor.apply(make_df(spark, "receiver_telemetry", rows), f"write-{batch_id}")
    assert [
        tuple(row.values())
        for row in collect(monitor.read(), "partition_id", "started_at")
    ] == [
        ("0", at(0), at(50), 2, 1),
        ("0", at(200), at(320), 3, 1),
        ("1", at(40), at(150), 3, 1),
    ]


def test_alert_fires_after_deadline_and_is_retracted_by_on_time_events(
    spark, out, tmp_path
):
    future_offset = 100 * 365 * 86_400
    row = change(time=at(future_offset))
    monitor = TimeoutMonitor(spark, out)
    fleet = FleetTables(spark, write_tables(tmp_path, {"signal_changes": [row]}))
    facts_df = build_deadline_facts(*map(fleet.stream, DEADLINE_TABLES), SIGNALS)
    monitor.catch_up(facts_df, f"{tmp_path}/checkpoint")
    assert monitor.read().isEmpty()
    assert collect_column(monitor.open_waits(), "awaited", "awaited") == [
        "record",
        "telemetry",
    ]
    monitor.settle(at(future_offset + 301))
    assert collect_column(monitor.open_waits(), "awaited") == ["telemetry"]
    assert [
        (alert.record_overdue, alert.telemetry_overdue)
        for alert in monitor.read().collect()
    ] == [(True, False)]
    append_parquet_file(
        tmp_path / "audit_records.parquet", "audit_records", [record(row)]
    )
    processed_row = make_telemetry_row(
        PROCESSED, at(future_offset + 600), event_id=event_id(row)
    )
    append_parquet_file(
        tmp_path / "receiver_telemetry.parquet", "receiver_telemetry", [processed_row]
    )
    monitor.catch_up(facts_df, f"{tmp_path}/checkpoint")
    assert monitor.open_waits().isEmpty()
    monitor.settle()
    assert monitor.read().isEmpty()


def test_deduplicator_state_survives_restarts_and_expires_after_retention(
    spark, tmp_path
):
    source = Endpoint(f"{tmp_path}/in")
    sink = Endpoint(f"{tmp_path}/out")
    runs = [
        ([("a", 0), ("a", 1)], {"a": 1}),
        ([("a", 23), ("b", 72)], {"a": 1, "b": 1}),
        ([("a", 73)], {"a": 2, "b": 1}),
    ]
    for arrivals, expected_counts in runs:
        append_parquet_file(
            tmp_path / "in",
            "deliveries",
            [make_delivery(hour * 3600, body(change(key))) for key, hour in arrivals],
        )
        dedupe_stream(
            spark, SIGNALS, source, sink, f"{tmp_path}/checkpoint", AVAILABLE_NOW
        ).awaitTermination()
        assert (
            Counter(collect_column(read_messages(spark, sink), "key"))
            == expected_counts
        )


def test_deduplicator_emits_new_events_from_lagging_partition_once_after_failure(
    spark, out, tmp_path
):
    deduplicator = Deduplicator(spark, SIGNALS, Endpoint(out), f"{tmp_path}/memory")

    def make_batch(*arrivals):
        return make_df(
            spark,
            "deliveries",
            [make_delivery(hour * 3600, body(change(key))) for key, hour in arrivals],
        )

    deduplicator.apply(make_batch(("a", 13), ("b", 60)), "first")
    with failing_write(out), pytest.raises(OSError):
        deduplicator.apply(make_batch(("c", 1), ("a", 2)), "lagging")
    for _ in range(2):
        deduplicator.apply(make_batch(("c", 1), ("a", 2)), "lagging")
    assert collect_column(read_messages(spark, Endpoint(out)), "key", "key") == [
        "a",
        "b",
        "c",
    ]


def test_deduplicator_emits_each_event_id_once(spark, odd_tables):
    sql = "SELECT DISTINCT event_id, primary_key, change_type, commit_version, 1::BIGINT AS emitted_count FROM accepted"
    assert_same_rows(
        dedupe_event_stream(spark, odd_tables),
        run_sql(prepend_shared_ctes(sql), odd_tables),
    )
