"""Test each verdict of the validation operators with a single injected fault and hand-written expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from changeflow.operators import (
    broker,
    history,
    latency,
    normal_ranges,
    proofs,
    reconcile,
    replicas,
)
from changeflow.operators.deliveries import (
    filter_accepted_deliveries,
    validate_deliveries,
)
from changeflow.operators.telemetry import FAILED, PROCESSED, REJECTED
from changeflow.queries.fleet import CURRENT_COMMIT, SIGNALS
from tests.rows import (
    at,
    body,
    change,
    collect,
    make_delivery,
    event_id,
    make_df,
    make_telemetry_row,
    get_audit_path,
    record,
    signal,
    format_wire_timestamp,
)

SECONDS_PER_DAY = 86_400
PRE, POST = "update_preimage", "update_postimage"


class TableFactory:
    """Builds DataFrames for the deployment's tables from test rows."""

    def __init__(self, spark):
        self.feed = lambda *rows: make_df(spark, "signal_changes", rows)
        self.audit = lambda *rows: make_df(spark, "audit_records", rows)
        self.log = lambda *rows: make_df(spark, "receiver_telemetry", rows)
        self.deliveries = lambda *rows: make_df(spark, "deliveries", rows)
        self.accepted = lambda *rows: filter_accepted_deliveries(
            self.deliveries(*rows), SIGNALS
        )
        self.replica = lambda *rows: make_df(spark, "signal_replica", rows)
        self.source = lambda *rows: make_df(spark, "vehicle_signals", rows)


@pytest.fixture
def given(spark):
    return TableFactory(spark)


def make_processed_row(row, offset_seconds=2.0, **overrides):
    props = {
        "event_id": event_id(row),
        "partition": "0",
        "offset": "0",
        "sequence_number": "1",
        "duplicate": "false",
    }
    timestamps = {
        "commit_timestamp": format_wire_timestamp(row["_commit_timestamp"]),
        "enqueued_time": format_wire_timestamp(at(1)),
    }
    return make_telemetry_row(
        PROCESSED,
        at(offset_seconds),
        **props | timestamps | {"receiver_latency_ms": "1000"} | overrides,
    )


def elsewhere(row):
    return record(
        row, audit_path=get_audit_path(row | {"_commit_timestamp": at(SECONDS_PER_DAY)})
    )


def collect_tuples(df, *columns):
    return [tuple(row.values()) for row in collect(df.select(*columns), *columns)]


def collect_by_key(df, *columns):
    """Collect column values by the key parsed from the event ID. Tests name keys after their expected verdict."""
    return {
        row[0].split("-")[1]: row[1] if len(row) == 2 else row[1:]
        for row in collect_tuples(df, "event_id", *columns)
    }


def test_capture_statuses(given):
    ok, missing, multiple, misplaced, unexpected = map(
        change, ["ok", "missing", "multiple", "misplaced", "unexpected"]
    )
    records = [
        record(ok),
        record(multiple),
        elsewhere(multiple),
        elsewhere(misplaced),
        record(unexpected),
    ]
    audit_df = given.audit(
        *records,
        record(change("__kafka_smoke__", 0)),
        record(missing, audit_path="notes.txt"),
    )
    result_df = reconcile.reconcile_capture(
        given.feed(ok, ok, missing, multiple, misplaced), audit_df, SIGNALS
    )
    assert collect_by_key(result_df, "status", "record_count") == {
        "ok": ("ok", 1),
        "missing": ("missing", 0),
        "multiple": ("multiple", 2),
        "misplaced": ("misplaced", 1),
        "unexpected": ("unexpected", 1),
        "__kafka_smoke__": ("probe", 1),
    }


def test_reconcile_content_reports_failed_checks(given):
    members = dict.fromkeys(
        ["event_id", "source", "table", "primary_key", "change_type"], "x"
    ) | {"commit_version": 1}
    members["commit_timestamp"] = format_wire_timestamp(at(0.001))
    columns = {
        "signal_id": "x",
        "vehicle_id": "van-1",
        "signal_type": "x",
        "signal_value": 12.6,
        "updated_at": at(9),
    }
    records = [
        record(change(name), body=body(change(name), **{name: value}))
        for name, value in members.items()
    ]
    for name, value in columns.items():
        altered_body = body(
            change(name) | {name: value},
            event_id=event_id(change(name)),
            primary_key=name,
        )
        records.append(record(change(name), body=altered_body))
    audit_df = given.audit(*records, record(change("broken"), body="{"))
    result_df = reconcile.reconcile_content(
        given.feed(*map(change, [*members, *columns, "broken"])), audit_df, SIGNALS
    )
    expected = {name: name for name in members} | {
        name: f"payload_{name}" for name in columns
    }
    assert collect_by_key(result_df, "failed_checks") == expected | {
        "table": "location",
        "updated_at": "",
        "broken": "malformed",
    }


def test_leaked_changes(given):
    rows = [
        change("a", kind=PRE),
        change("b", kind="delete"),
        change("c"),
        change("d", kind=PRE),
    ]
    result_df = reconcile.find_leaked_changes(
        given.feed(*rows), given.audit(*map(record, rows[:3])), SIGNALS
    )
    assert collect_by_key(result_df, "change_type") == {"a": PRE, "b": "delete"}


def test_reconciles_audit_records_with_telemetry(given):
    ok, unlogged, unstored = map(change, ["ok", "unlogged", "unstored"])
    telemetry_df = given.log(
        make_processed_row(ok),
        make_processed_row(ok),
        make_processed_row(unlogged, duplicate="TRUE"),
        make_processed_row(unstored),
    )
    result_df = reconcile.reconcile_audit_telemetry(
        given.audit(record(ok), record(unlogged)), telemetry_df, SIGNALS
    )
    assert collect_by_key(
        result_df, "status", "record_count", "created_count", "duplicate_count"
    ) == {
        "ok": ("ok", 1, 1, 0),
        "unlogged": ("unlogged", 1, 0, 1),
        "unstored": ("unstored", 0, 1, 0),
    }


def test_causes_of_missing_events(given):
    causes = ["record_lost", "storage_failed", "waiting", "no_trace"]
    lost, failed, waiting, no_trace = map(change, causes)
    feed_df = given.feed(
        lost,
        failed,
        waiting,
        no_trace,
        change("invalid_at_source", vehicle_id=" "),
        change("stored"),
    )
    telemetry_df = given.log(
        make_processed_row(lost),
        make_telemetry_row(FAILED, at(2), event_id=event_id(failed)),
    )
    accepted_df = given.accepted(
        make_delivery(1, body(failed)), make_delivery(2, body(waiting))
    )
    result_df = reconcile.explain_missing_events(
        feed_df,
        given.audit(record(change("stored"))),
        accepted_df,
        telemetry_df,
        SIGNALS,
    )
    assert collect_by_key(result_df, "cause") == {
        cause: cause for cause in [*causes, "invalid_at_source"]
    }


def test_commit_completeness_and_hourly_backlog(given):
    rows = [
        change("a", 1),
        change("b", 2),
        change("lost", 2),
        change("c", 3, time=at(7200)),
    ]
    feed_df = given.feed(*rows)
    audit_df = given.audit(
        record(rows[0]), record(rows[1], created_at=at(7200)), record(rows[3])
    )
    commits_df = reconcile.check_commit_completeness(feed_df, audit_df, SIGNALS)
    actual = collect_tuples(
        commits_df, "commit_version", "is_complete", "missing_so_far"
    )
    assert actual == [(1, True, 0), (2, False, 1), (3, True, 1)]
    backlog_df = reconcile.capture_backlog_by_hour(feed_df, audit_df, SIGNALS)
    assert collect_tuples(backlog_df, *backlog_df.columns) == [
        (at(0), 3, 1, 2),
        (at(3600), 0, 0, 2),
        (at(7200), 1, 2, 1),
    ]


def test_change_verification_verdicts(given, fine_splits):
    verdicts = "passed multiple no_telemetry bad_telemetry negative_latency missing misplaced content".split()
    passed, multiple, _, bad_telemetry, negative_latency, _, misplaced, altered = (
        rows
    ) = list(map(change, verdicts))
    leaked = change("preimage_captured", kind=POST)
    feed_df = given.feed(
        *rows,
        leaked,
        change("out_of_order", 50, time=at(-9)),
        change("out_of_order", 40, POST),
    )
    records = [
        *map(record, [*rows[:5], leaked, leaked | {"_change_type": PRE}]),
        *map(elsewhere, [multiple, misplaced]),
    ]
    audit_df = given.audit(
        *records, record(altered, body=body(altered, source="other"))
    )
    telemetry_df = given.log(
        make_processed_row(passed, 2.5),
        make_processed_row(passed, 9),
        make_processed_row(bad_telemetry, offset=" "),
        make_processed_row(negative_latency, -1),
    )
    result_df = proofs.verify_changes(feed_df, audit_df, telemetry_df, SIGNALS).filter(
        "event_id NOT LIKE '%-v50-%'"
    )
    expected = {
        verdict: (verdict, None)
        for verdict in [*verdicts, "preimage_captured", "out_of_order"]
    }
    assert collect_by_key(result_df, "verdict", "latency_ms") == expected | {
        "passed": ("passed", 2500.0)
    }


def test_restart_verdicts(spark, given):
    old = change("old")
    unexpected = change("stray")
    new = change("new", time=at(4005))
    restarts = [
        {"restart_id": n, "stopped_at": at(1000 * n), "restarted_at": at(1000 * n + 10)}
        for n in (1, 2, 3, 4)
    ]
    audit_df = given.audit(
        record(old), record(unexpected, created_at=at(3070)), record(new)
    )
    telemetry_df = given.log(
        make_processed_row(old, 1020, duplicate="true"),
        make_processed_row(old, 1071),
        make_processed_row(old, 2070),
    )
    result_df = proofs.check_restart(
        make_df(spark, "publisher_restarts", restarts),
        given.feed(old, new),
        audit_df,
        telemetry_df,
        SIGNALS,
    )
    assert collect_tuples(
        result_df,
        "restart_id",
        "verdict",
        "baseline_count",
        "final_count",
        "duplicate_count",
    ) == [
        (1, "passed", 1, 1, 1),
        (2, "reprocessed", 1, 1, 0),
        (3, "records_changed", 1, 2, 0),
        (4, "passed", 2, 3, 0),
    ]


def test_replay_verdicts(spark, given):
    verdicts = ["passed", "no_record", "multiple_records", "no_duplicate_seen"]
    passed, _, multiple, no_duplicate = rows = list(map(change, verdicts))
    requests = [
        {"replay_id": n, "started_at": at(100), "event_id": event_id(row)}
        for n, row in enumerate(rows)
    ]
    audit_df = given.audit(
        record(passed), record(multiple), elsewhere(multiple), record(no_duplicate)
    )
    duplicates = [
        make_processed_row(passed, 100, duplicate="true"),
        make_processed_row(no_duplicate, 99, duplicate="true"),
    ]
    telemetry_df = given.log(*duplicates, make_processed_row(no_duplicate, 101))
    result_df = proofs.check_replay(
        make_df(spark, "replay_requests", requests), audit_df, telemetry_df, SIGNALS
    )
    assert collect_by_key(result_df, "verdict") == {
        verdict: verdict for verdict in verdicts
    }


def test_version_order(given):
    feed_df = given.feed(
        change("a", 5), change("a", 4, POST, at(1)), change("b", 1, time=at(2))
    )
    actual = collect_tuples(
        history.check_version_order(feed_df, SIGNALS),
        "commit_version",
        "previous_version",
        "in_order",
    )
    assert actual == [(1, None, True), (4, 5, False), (5, None, True)]


def test_update_image_statuses(given):
    preimages = [
        change(key, kind=PRE)
        for key in ("ok", "no_postimage", "forbidden_column", "same_value")
    ]
    updates = {
        "ok": {"value": 1.0},
        "no_preimage": {},
        "forbidden_column": {"vehicle_id": "x"},
        "same_value": {"updated_at": at(0)},
    }
    postimages = [change(key, kind=POST, **update) for key, update in updates.items()]
    result_df = history.pair_update_images(
        given.feed(*preimages, *postimages), SIGNALS, "signal_value"
    )
    assert collect_tuples(result_df, "signal_id", "status", "changed_columns") == [
        ("forbidden_column", "forbidden_column", "vehicle_id"),
        ("no_postimage", "no_postimage", None),
        ("no_preimage", "no_preimage", None),
        ("ok", "ok", "signal_value"),
        ("same_value", "same_value", "updated_at"),
    ]


def test_feed_continuity_violations(given):
    feed_df = given.feed(
        *(change(key, 1) for key in "abcd"),
        *(change("a", 2), change("b", 2, "delete"), change("b", 3, PRE)),
        *(change("c", 2, PRE, value=9.0), change("d", 2, PRE)),
    )
    result_df = history.check_feed_continuity(feed_df, SIGNALS, "signal_value")
    assert collect_tuples(result_df, "signal_id", "problem", "previous_version") == [
        ("a", "insert_of_live_key", 1),
        ("b", "change_of_deleted_key", 2),
        ("c", "value_mismatch", 1),
    ]


def test_history_as_of_snapshot_and_daily_net_changes(given):
    feed_df = given.feed(
        *(
            change("a", 1, value=1.0),
            change("a", 2, POST, at(5), value=2.0),
            change("a", 3, "delete", at(SECONDS_PER_DAY)),
        ),
        *(change("b", 1), change("b", 2, "delete", at(5))),
        *(change("c", 2, PRE, at(5), value=7.0), change("c", 2, POST, at(5))),
    )
    versions = collect_tuples(
        history.build_history(feed_df, SIGNALS),
        "signal_id",
        "from_version",
        "to_version",
        "closed_by",
    )
    assert versions == [
        ("a", 1, 2, POST),
        ("a", 2, 3, "delete"),
        ("b", 1, 2, "delete"),
        ("c", 2, None, None),
    ]
    snapshot = collect_tuples(
        history.get_snapshot_as_of(feed_df, SIGNALS, at(4)),
        "signal_id",
        "signal_value",
        "commit_version",
    )
    assert snapshot == [("a", 1.0, 1), ("b", 12.5, 1), ("c", 7.0, None)]
    net_changes = collect_tuples(
        history.compute_daily_net_changes(feed_df, SIGNALS),
        "signal_id",
        "commit_version",
        "net_change",
    )
    assert net_changes == [("a", 2, "insert"), ("a", 3, "delete"), ("c", 2, "update")]


def test_consumer_lag_and_sequence_gaps(given):
    deliveries_df = given.deliveries(*(make_delivery(n, "") for n in (1, 2, 6, 7, 9)))
    telemetry_df = given.log(
        make_telemetry_row(REJECTED, at(9), partition="0", sequence_number="4")
    )
    lag_df = broker.consumer_lag(deliveries_df, telemetry_df, at(SECONDS_PER_DAY + 7))
    gaps_df = broker.find_sequence_gaps(deliveries_df, telemetry_df)
    assert collect_tuples(lag_df, *lag_df.columns) == [("0", 9, 4, 3, at(6), 1)]
    assert collect_tuples(gaps_df, *gaps_df.columns) == [
        ("0", 3, 5, 3, 1),
        ("0", 8, 8, 1, 0),
    ]


def test_peak_load(given):
    result_df = broker.compute_peak_load(
        given.deliveries(
            make_delivery(1, "abc"),
            make_delivery(2, "handed over again", sequence_number=1),
            make_delivery(3, "abcd"),
            make_delivery(4, None, partition_id="all", enqueued_time=at(3.9)),
            make_delivery(5, "xy", partition_id=None, enqueued_time=at(1)),
        )
    )
    assert collect_tuples(result_df, *result_df.columns) == [
        ("broker", "all", 4, 9, 2, 2, at(1), 5, at(1)),
        ("partition", "0", 2, 7, 2, 1, at(1), 4, at(3)),
        ("partition", "all", 1, 0, 1, 1, at(3), 0, at(3)),
    ]


def test_receiver_decisions(given):
    deliveries_df = given.deliveries(
        *(make_delivery(n, "{" if n == 2 else body()) for n in range(1, 6))
    )
    telemetry_df = given.log(
        *(
            make_processed_row(change(key), sequence_number=str(n))
            for n, key in ((2, "s-1"), (4, "other"), (5, "s-1"))
        ),
        make_telemetry_row(REJECTED, at(3), partition="0", sequence_number="3"),
    )
    result_df = broker.check_receiver_decisions(
        validate_deliveries(deliveries_df, SIGNALS), telemetry_df
    )
    findings = [
        "not_logged",
        "processed_invalid",
        "rejected_valid",
        "other_event",
        "agreed",
    ]
    assert collect_tuples(result_df, "delivery_id", "finding") == list(
        enumerate(findings, 1)
    )


def test_duplicate_causes_and_key_affinity_violations(given):
    accepted_df = given.accepted(
        make_delivery(1, body()),
        make_delivery(2, body(), sequence_number=1),
        make_delivery(3, body(change(time=at(SECONDS_PER_DAY)))),
        make_delivery(4, body(change(value=1.0)), partition_key="other"),
        make_delivery(5, body() + " ", partition_id="1"),
        make_delivery(6, body()),
        make_delivery(7, body(change("sound")), partition_key="sound"),
    )
    causes = ["reread", "redated", "conflict", "respelled", "resent"]
    assert collect_tuples(
        broker.explain_duplicates(accepted_df), "delivery_id", "cause"
    ) == list(enumerate(causes, 2))
    violations_df = broker.check_key_affinity(accepted_df)
    assert collect_tuples(violations_df, *violations_df.columns) == [
        ("s-1", 6, 2, "0", 1, 1)
    ]


def test_latency_statuses_and_percentiles(given):
    ok = change("ok", time=at(0.0009))
    negative = change("negative")
    telemetry_df = given.log(
        make_processed_row(ok, 2.0005),
        make_processed_row(ok, 8, duplicate="true"),
        make_processed_row(negative, -1),
    )
    result_df = latency.compute_end_to_end_latency(
        given.feed(ok, negative, change("no_telemetry")), telemetry_df, SIGNALS
    )
    assert collect_by_key(result_df, "status", "latency_ms") == {
        "ok": ("ok", 2000.5),
        "negative": ("negative", -1000.0),
        "no_telemetry": ("no_telemetry", None),
    }
    stages_df = latency.compute_latency_by_stage(telemetry_df, SIGNALS)
    day = date(2026, 3, 5)
    assert collect_tuples(stages_df, *stages_df.columns) == [
        (day, "publish", 2, 0, 1000.0, 1000.0, 1000.0, 1000.0),
        (day, "receive", 2, 1, -2000.0, 1000.5, 1000.5, 1000.5),
        (day, "total", 2, 1, -1000.0, 2000.5, 2000.5, 2000.5),
    ]


def test_merge_actions(given):
    replica_df = given.replica(
        *(signal(key, 1.0, commit_version=5) for key in ("kept", "updated", "deleted"))
    )
    feed_df = given.feed(
        change("kept", 5, POST),
        change("updated", 6, POST),
        change("deleted", 6, "delete"),
        change("inserted", 1),
    )
    assert collect_tuples(
        replicas.merge_feed(replica_df, feed_df, SIGNALS),
        "signal_id",
        "merge_action",
        "signal_value",
    ) == [
        ("inserted", "inserted", 12.5),
        ("kept", "kept", 1.0),
        ("updated", "updated", 12.5),
    ]


def test_replica_reconciliation_and_corrective_changes(given):
    replica_df = given.replica(
        *(signal(key, commit_version=5) for key in ("same", "extra", "different"))
    )
    source_df = given.source(
        signal("same", updated_at=at(-0.9991)),
        signal("missing"),
        signal("different", 1.0),
    )
    feed_df = given.feed(change("different", 6, POST), change("extra", 5))
    result_df = replicas.reconcile_replica(replica_df, source_df, feed_df, SIGNALS)
    assert collect_tuples(
        result_df, "signal_id", "status", "differing_columns", "needs_resync"
    ) == [
        ("different", "different", "signal_value", False),
        ("extra", "extra", None, True),
        ("missing", "missing", None, True),
    ]
    corrections_df = replicas.build_corrective_changes(
        replica_df, source_df, SIGNALS, CURRENT_COMMIT
    )
    assert collect_tuples(
        corrections_df, "signal_id", "change_type", "signal_value", "replica_version"
    ) == [
        ("different", POST, 1.0, 5),
        ("extra", "delete", 12.5, 5),
        ("missing", "insert", 12.5, None),
    ]


def test_state_from_audit_skips_malformed_and_post_cutoff_records(given):
    malformed = record(change("a", 2, POST), body="{")
    after_cutoff = record(change("a", 3, POST, at(9)))
    audit_df = given.audit(record(change("a", 1)), malformed, after_cutoff)
    assert collect_tuples(
        replicas.state_from_audit(audit_df, SIGNALS, at(8)),
        "signal_id",
        "commit_version",
    ) == [("a", 1)]


def test_outlier_is_flagged_without_widening_normal_range(spark):
    values = [
        ("heat", 1.0),
        ("heat", 2.0),
        ("heat", 3.0),
        ("heat", 4.0),
        ("heat", 900.0),
        ("flat", 5.0),
        ("new", 1.0),
    ]
    rows = [(str(n), *row) for n, row in enumerate(values)]
    readings_df = spark.createDataFrame(
        rows, "event_id string, kind string, reading double"
    )
    ranges_df = normal_ranges.fit_normal_ranges(
        readings_df.filter("kind <> 'new'"), "kind", "reading"
    )
    assert collect_tuples(ranges_df, "kind", "centre", "spread") == [
        ("flat", 5.0, 0.0),
        ("heat", 3.0, 1.4826),
    ]
    scores = collect_tuples(
        normal_ranges.score_readings(readings_df, ranges_df, "kind", "reading"),
        "event_id",
        "score",
        "is_alert",
    )
    assert scores[3:] == [
        ("3", 1 / 1.4826, False),
        ("4", 897 / 1.4826, True),
        ("5", None, False),
        ("6", None, False),
    ]
