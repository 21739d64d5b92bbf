"""End-to-end CLI acceptance tests for a deployment, using a dedicated table."""

from __future__ import annotations

import json
import uuid

import pytest

from changeflow.cli import main
from tests.comparison import sample_tables_dir
from tests.rows import at, collect, append_parquet_file

CARTS_CONTRACT = {
    "source": "shop",
    "catalog": "main",
    "schema": "sales",
    "table": "carts",
    "key": "cart",
    "payload": [
        {"name": "cart", "type": "string"},
        {"name": "status", "type": "string"},
        {"name": "value", "type": "double", "nullable": True},
        {"name": "touched_at", "type": "timestamp"},
    ],
    "updatable": ["status", "value"],
    "updated_column": "touched_at",
}
REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, change_mode string, cart string, status string, value double"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that uses the carts contract. `@name` expands to a path under `tmp_path`."""
    (tmp_path / "carts.json").write_text(json.dumps(CARTS_CONTRACT))
    return lambda command: main(
        f"--contract @carts.json {command}".replace("@", f"{tmp_path}/").split()
    )


def test_verifies_insert_update_restart_and_replay(spark, run, tmp_path):
    request = {
        "request_id": 1,
        "requested_at": at(1),
        "change_mode": "insert",
        "cart": "c-1",
        "status": "open",
    }
    append_parquet_file(tmp_path / "inserts", REQUEST_SCHEMA, [request])
    append_parquet_file(
        tmp_path / "updates",
        REQUEST_SCHEMA,
        [request | {"request_id": 2, "change_mode": "update", "value": 60.0}],
    )
    replay = {
        "replay_id": 1,
        "started_at": at(2),
        "event_id": "carts-c-1-v2-update_postimage",
    }
    append_parquet_file(tmp_path / "replays", "replay_requests", [replay])
    table_args = "--audit @audit --telemetry @telemetry"
    receive_cmd = f"receive --from-sink {table_args} --quarantine @quarantine --trigger available-now"
    verify_cmd = (
        f"verify --source @history/write=*/changes {table_args} --replays @replays"
    )

    table = f"carts_{uuid.uuid4().hex}"
    run(f"setup --table {table} --checkpoint @publisher")
    snapshot_args = f"--table {table}"
    for version, requests_dir in enumerate(("inserts", "updates", "inserts"), 1):
        run(
            f"drive {snapshot_args} --requests @{requests_dir} --first-version {version} --output @history/write={version}"
        )
        snapshot_args = f"--rows @history/write={version}/table"
        run(
            "publish --source @history/write=*/changes --sink @live --checkpoint @publisher --trigger available-now"
        )
    snapshot_df = spark.read.parquet(f"{tmp_path}/history/write=3/table")
    assert collect(snapshot_df) == [
        {"cart": "c-1", "status": "open", "value": 60.0, "touched_at": at(1)}
    ]
    run(f"{receive_cmd} --source @live --checkpoint @live-receiver")
    with pytest.raises(SystemExit, match="some proofs failed"):
        run(f"{verify_cmd} --output @too-early")
    run("replay --requests @replays --audit @audit --sink @resent")
    run('probe --sink @resent --values {"status":"probe","value":0.0}')
    run(f"{receive_cmd} --source @resent --checkpoint @replay-receiver")
    assert run(f"{verify_cmd} --output @evidence") == 0

    (summary_path,) = tmp_path.glob("evidence/*/summary.json")
    summary = map(json.loads, summary_path.read_text().splitlines())
    checked_counts = {row["check_name"]: row["checked_count"] for row in summary}
    assert checked_counts == {
        "insert": 1,
        "update_postimage": 1,
        "restart": 0,
        "replay": 1,
        "secrets": 3,
        "overall": 6,
    }

    append_parquet_file(
        tmp_path / "uncaptured",
        REQUEST_SCHEMA,
        [request | {"request_id": 3, "cart": "c-2"}],
    )
    run(
        f"drive {snapshot_args} --requests @uncaptured --first-version 3 --output @history/write=4"
    )
    with pytest.raises(SystemExit, match="some proofs failed"):
        run(f"{verify_cmd} --output @evidence")
    with pytest.raises(SystemExit, match="nothing_to_resume"):
        run(f"{verify_cmd} --output @evidence --resume")


def test_drive_starts_at_given_version_and_leaves_orc_source_table_unchanged(
    spark, run, tmp_path
):
    table = f"carts_{uuid.uuid4().hex}"
    run(f"setup --table {table} --checkpoint @publisher --format orc")
    request = {
        "request_id": 1,
        "requested_at": at(1),
        "change_mode": "insert",
        "cart": "c-1",
        "status": "open",
    }
    append_parquet_file(tmp_path / "inserts", REQUEST_SCHEMA, [request])
    run(
        f"drive --table {table} --requests @inserts --first-version 42 --output @driven"
    )
    for name, version_column in (
        ("changes", "_commit_version"),
        ("receipts", "commit_version"),
    ):
        assert spark.read.parquet(f"{tmp_path}/driven/{name}").select(
            "cart", version_column
        ).collect() == [("c-1", 42)]
    assert spark.read.parquet(f"{tmp_path}/driven/table").select(
        "cart", "status"
    ).collect() == [("c-1", "open")]
    assert spark.table(table).collect() == []


def test_setup_exits_on_non_empty_checkpoint_without_in_use_flag(run, tmp_path):
    setup_cmd = f"setup --table carts_{uuid.uuid4().hex} --checkpoint @checkpoint"
    assert run(setup_cmd) == 0
    (tmp_path / "checkpoint" / "metadata").touch()
    with pytest.raises(SystemExit, match="checkpoint_not_empty"):
        run(setup_cmd)
    assert run(f"{setup_cmd} --in-use") == 0


def test_queries_can_be_listed_and_run(spark, run, tmp_path, capsys):
    run("list")
    assert "latest_commit: " in capsys.readouterr().out
    run(f"query latest_commit --tables {sample_tables_dir('sf0.001')} --output @result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1
