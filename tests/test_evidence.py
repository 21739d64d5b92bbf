"""Tests for verification runs, the acceptance scenario and replay of supplied envelopes."""

from __future__ import annotations

import json
import math
from dataclasses import replace

import pytest

from changeflow import Endpoint
from changeflow.jobs.evidence import RunRefused, Verifier
from changeflow.jobs.sending import replay_supplied
from changeflow.queries.fleet import SIGNALS, FleetTables
from changeflow.queries.publishing import replay_supplied_envelopes
from changeflow.queries.verification import run_acceptance_scenario
from changeflow.sources.endpoints import read_messages
from tests.faults import failing_write
from tests.rows import (
    at,
    body,
    change,
    collect,
    collect_column,
    make_delivery,
    make_df,
    append_parquet_file,
    get_audit_path,
    signal,
    write_tables,
)


def get_rejection_reason(verifier: Verifier, *args, **kwargs) -> str:
    with pytest.raises(RunRefused) as exc_info:
        verifier.verify(*args, **kwargs)
    return exc_info.value.reason


def test_interrupted_run_requires_explicit_resume_and_same_target(
    spark, odd_tables, tmp_path
):
    verifier = Verifier(spark, SIGNALS, str(tmp_path))
    deployment = FleetTables(spark, odd_tables).deployment
    run_dir = tmp_path / "run=000000000000"
    assert (
        get_rejection_reason(verifier, deployment, resume=True) == "nothing_to_resume"
    )
    with failing_write(f"{run_dir}/proofs/secrets"), pytest.raises(OSError):
        verifier.verify(deployment)
    completed_files = set(run_dir.glob("proofs/changes/*/*"))
    assert get_rejection_reason(verifier, deployment) == "unfinished_run"
    assert (
        get_rejection_reason(
            verifier, replace(deployment, target="elsewhere"), resume=True
        )
        == "other_target"
    )

    summary = collect(verifier.verify(deployment, resume=True).summary(), "check_name")
    assert (
        completed_files and set(run_dir.glob("proofs/changes/*/*")) == completed_files
    )
    lines = (run_dir / "summary.json").read_text().splitlines()
    assert len(summary) == 6 and [json.loads(line) for line in sorted(lines)] == summary
    assert (
        get_rejection_reason(verifier, deployment, resume=True) == "nothing_to_resume"
    )


def test_run_cannot_resume_after_inputs_change(spark, tmp_path):
    verifier = Verifier(spark, SIGNALS, f"{tmp_path}/evidence")
    fleet = FleetTables(spark, write_tables(tmp_path, {}))
    with failing_write(
        f"{tmp_path}/evidence/run=000000000000/proofs/secrets"
    ), pytest.raises(OSError):
        verifier.verify(fleet.deployment)
    interrupted_run = verifier.latest_run()
    append_parquet_file(
        tmp_path / "signal_changes.parquet", "signal_changes", [change()]
    )
    assert (
        get_rejection_reason(verifier, fleet.deployment, resume=True)
        == "changed_inputs"
    )
    new_run = verifier.verify(fleet.deployment, abandon=True)
    assert (
        new_run.state["run_id"] != interrupted_run.state["run_id"]
        and not interrupted_run.is_finished
    )
    assert collect_column(
        new_run.summary().filter("NOT passed"), "check_name", "check_name"
    ) == ["insert", "overall"]


def test_acceptance_scenario_passes_valid_changes_and_reports_rejection_reasons(
    spark, tmp_path
):
    operations = [
        ("insert", signal("a", 1.0)),
        ("update", signal("a", 2.0)),
        ("update", signal("absent")),
    ]
    operations += [
        ("update", signal("a", math.inf)),
        ("insert", signal("b", vehicle_id=" ")),
    ]
    requests = [
        dict(row, request_id=n, requested_at=at(n), change_mode=mode)
        for n, (mode, row) in enumerate(operations)
    ]
    actual_df = run_acceptance_scenario(
        spark, write_tables(tmp_path, {"change_requests": requests})
    )
    inserted = change(
        "a", 1, "insert", at(0), value=1.0, event_timestamp=at(0), updated_at=at(0)
    )
    updated = change(
        "a",
        2,
        "update_postimage",
        at(1),
        value=2.0,
        event_timestamp=at(0),
        updated_at=at(1),
    )
    assert [
        tuple(row.values()) for row in collect(actual_df.drop("event_id"), "request_id")
    ] == [
        (
            0,
            "insert",
            1,
            "passed",
            None,
            get_audit_path(inserted),
            body(inserted),
            1,
            1,
            0,
        ),
        (
            1,
            "update_postimage",
            2,
            "passed",
            None,
            get_audit_path(updated),
            body(updated),
            1,
            1,
            1,
        ),
        (3, "update_postimage", 3, "missing", "types", None, None, 0, 0, 0),
        (4, "insert", 4, "missing", "vehicle_id", None, None, 0, 0, 0),
    ]


def test_acceptance_scenario_without_requests(spark, tmp_path):
    assert run_acceptance_scenario(spark, write_tables(tmp_path, {})).collect() == []


def test_replay_sends_compact_ascii_json_and_rejects_invalid_envelopes(spark, tmp_path):
    replacements = [
        (":12.5,", ": 12.50 ,", ":12.5,"),
        (":12.5,", ":-0,", ":0,"),
        (":12.5,", ":50,", ":50,"),
        (":12.5,", ":1.0E7,", ":10000000.0,"),
        (":12.5,", ":1E16,", ":1e+16,"),
        (":12.5,", ":2.5E-5,", ":2.5e-05,"),
        ("VAN-1", "Kühl \N{DELIVERY TRUCK}\x7f", r"K\u00fchl \ud83d\ude9a\u007f"),
        ("VAN-1", r"a\/\u001F\u000A", r"a/\u001f\n"),
    ]
    input_bodies = [
        body(),
        body(),
        *(body().replace(old, new) for old, new, _ in replacements),
        None,
        body(source="other"),
    ]
    expected = [
        body(),
        body(),
        *(body().replace(old, normalized) for old, _, normalized in replacements),
    ]
    envelopes_df = make_df(
        spark,
        "deliveries",
        [make_delivery(*row, partition_key="wrong") for row in enumerate(input_bodies)],
    )
    sink = Endpoint(f"{tmp_path}/messages")
    results = collect(replay_supplied(envelopes_df, SIGNALS, sink), "delivery_id")
    assert [row["value"] for row in results] == [*expected, None, None]
    outcomes = [(row["status"], row["reason"]) for row in results[-3:]]
    assert outcomes == [
        ("replayed", None),
        ("invalid", "malformed"),
        ("invalid", "source"),
    ]
    assert sorted(read_messages(spark, sink).collect()) == sorted(
        ("s-1", value) for value in expected
    )


def test_replayed_edge_case_bodies_match_reference_serializer(spark, odd_tables):
    deliveries_df = FleetTables(spark, odd_tables).read("deliveries")
    results_df = replay_supplied_envelopes(spark, odd_tables).join(
        deliveries_df, "delivery_id"
    )
    replayed_rows = collect(results_df.filter("status = 'replayed'"))
    expected = [
        json.dumps(json.loads(row["body"]), separators=(",", ":"))
        for row in replayed_rows
    ]
    assert replayed_rows and [row["message_value"] for row in replayed_rows] == expected
