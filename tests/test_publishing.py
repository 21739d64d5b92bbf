"""Tests for the streaming publisher, the change archive and the batch publishing jobs."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from changeflow import Endpoint
from changeflow.jobs import sending
from changeflow.jobs.chain import run_pipeline
from changeflow.operators.validation import validate_bodies
from changeflow.queries.catalog import prepend_shared_ctes
from changeflow.queries.fleet import (
    CURRENT_COMMIT,
    PROBE_VALUES,
    SIGNALS,
    FleetTables,
    rule_accepts,
)
from changeflow.queries.publishing import publish_in_key_order
from changeflow.sources.endpoints import read_messages
from changeflow.streaming.publisher import archive_changes, publish_stream, read_archive
from changeflow.streaming.runner import AVAILABLE_NOW
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    at,
    body,
    change,
    collect,
    collect_column,
    make_df,
    append_parquet_file,
    signal,
)

INPUT_BATCHES = [
    [change(version=2), change(version=2, kind="delete")],
    [change(version=1, time=at(-86_400))] * 2,
    None,
]


@pytest.fixture
def source(tmp_path):
    (tmp_path / "feed").mkdir()
    return Endpoint(f"{tmp_path}/feed")


@pytest.fixture
def sink(tmp_path):
    return Endpoint(f"{tmp_path}/sink")


def test_publisher_resumes_from_checkpoint_and_sends_nothing_when_idle(
    spark, source, sink, tmp_path
):
    sink_snapshots = []
    for rows in INPUT_BATCHES:
        if rows:
            append_parquet_file(tmp_path / "feed", "signal_changes", rows)
        publish_stream(
            spark, SIGNALS, source, sink, f"{tmp_path}/checkpoint", AVAILABLE_NOW
        ).awaitTermination()
        sink_snapshots.append(
            collect_column(read_messages(spark, sink), "value", "value")
        )
    first_body = body(INPUT_BATCHES[0][0])
    late_body = body(INPUT_BATCHES[1][0])
    assert sink_snapshots == [
        [first_body],
        [late_body, late_body, first_body],
        [late_body, late_body, first_body],
    ]


def test_running_publisher_picks_up_new_changes(spark, source, sink, tmp_path):
    query = publish_stream(
        spark, SIGNALS, source, sink, f"{tmp_path}/checkpoint", "100 milliseconds"
    )
    try:
        for version in (1, 2):
            append_parquet_file(
                tmp_path / "feed", "signal_changes", [change(version=version)]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_messages(spark, sink).count() == 2


def test_publisher_validates_arguments_before_starting(spark, source, sink, tmp_path):
    checkpoint = f"{tmp_path}/checkpoint"
    for invalid_args in [
        (sink, ""),
        (sink, sink.path),
        (source, checkpoint),
        (sink, checkpoint, "often"),
    ]:
        with pytest.raises(ValueError):
            publish_stream(spark, SIGNALS, source, *invalid_args)
    assert [path.name for path in tmp_path.iterdir()] == ["feed"]


def test_publisher_supports_catalog_tables_as_source_and_sink(spark, tmp_path):
    source, sink = (
        Endpoint(table=f"{name}_{uuid.uuid4().hex}") for name in ("feed", "sink")
    )
    make_df(spark, "signal_changes", [change()]).write.saveAsTable(source.table)
    publish_stream(
        spark, SIGNALS, source, sink, f"{tmp_path}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    assert collect_column(read_messages(spark, sink), "value") == [body()]


def test_batch_write_to_streaming_sink_is_rejected(spark, source, sink, tmp_path):
    publish_stream(
        spark, SIGNALS, source, sink, f"{tmp_path}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    with pytest.raises(ValueError, match="belongs to a stream"):
        sending.send_probe(spark, SIGNALS, PROBE_VALUES, sink)


def test_archive_writes_each_row_exactly_once_across_restarts(
    spark, source, sink, tmp_path
):
    archive_path = f"{tmp_path}/archive"
    for rows in INPUT_BATCHES:
        if rows:
            append_parquet_file(tmp_path / "feed", "signal_changes", rows)
        archive_changes(
            spark,
            SIGNALS,
            source,
            archive_path,
            f"{tmp_path}/checkpoint",
            AVAILABLE_NOW,
        ).awaitTermination()
    archived_df = read_archive(spark, SIGNALS, archive_path)
    assert_same_rows(
        archived_df.drop("commit_date"),
        make_df(spark, "signal_changes", INPUT_BATCHES[0] + INPUT_BATCHES[1]),
    )
    assert len(list((tmp_path / "archive").glob("commit_date=2026-03-0[45]"))) == 2
    sending.republish_versions(archived_df, SIGNALS, range(0, 2), sink)
    assert collect_column(read_messages(spark, sink), "value") == [
        body(INPUT_BATCHES[1][0])
    ]


def test_pipeline_resumes_from_previous_run(spark, source, tmp_path):
    for rows in (
        [change(), change(vehicle_id=" ", version=1)],
        [change(), change(version=43)],
    ):
        append_parquet_file(tmp_path / "feed", "signal_changes", rows)
        report_df = run_pipeline(spark, SIGNALS, source, f"{tmp_path}/chain")
    assert [tuple(row.values())[2:] for row in collect(report_df)] == [(4, 2, 1, 1, 1)]


def test_probe_message_is_deterministic_and_valid(spark, sink):
    for _ in range(2):
        sending.send_probe(spark, SIGNALS, PROBE_VALUES, sink)
    first, second = collect(
        validate_bodies(
            read_messages(spark, sink).withColumnRenamed("value", "body"), SIGNALS
        )
    )
    assert first == second
    assert (first["reason"], first["envelope"]["event_id"]) == (None, SIGNALS.probe_id)


def test_snapshot_records_version_for_stream_handover(spark, sink, tmp_path):
    signals_df = make_df(spark, "vehicle_signals", [signal()])
    for _ in range(2):
        sending.publish_snapshot(
            signals_df, SIGNALS, CURRENT_COMMIT, sink, f"{tmp_path}/handover"
        )
    assert read_messages(spark, sink).distinct().count() == 1
    assert collect_column(
        spark.read.json(f"{tmp_path}/handover"), "snapshot_version"
    ) == [CURRENT_COMMIT.version]


def test_only_valid_stored_events_are_replayed(spark, odd_tables, sink):
    fleet = FleetTables(spark, odd_tables)
    results_df = sending.replay_requested(
        fleet.read("replay_requests"), fleet.audit, SIGNALS, sink
    )
    assert set(collect_column(results_df, "status")) == {
        "replayed",
        "invalid",
        "not_found",
    }
    assert_same_rows(
        read_messages(spark, sink),
        results_df.filter("status = 'replayed'").select("key", "value"),
    )


def test_fan_out_partitions_output_by_subscriber(spark, odd_tables, tmp_path):
    fleet = FleetTables(spark, odd_tables)
    routed_df = sending.fan_out(
        fleet.feed,
        fleet.read("subscription_rules"),
        SIGNALS,
        rule_accepts,
        f"{tmp_path}/out",
    )
    subscribers_per_folder = [
        set(pq.read_table(folder)["subscriber"].to_pylist())
        for folder in tmp_path.glob("out/subscription=*")
    ]
    assert sorted(map(list, subscribers_per_folder)) == [
        [name] for name in sorted(set(collect_column(routed_df, "subscriber")))
    ]
    assert all(
        json.loads(row["value"])["event_id"] == row["event_id"]
        for row in collect(routed_df)
    )


def test_each_key_is_published_to_one_partition_in_feed_order(
    spark, odd_tables, fine_splits
):
    statement = """
        SELECT event_id, message_key, message_value, commit_version,
               row_number() OVER (PARTITION BY signal_id ORDER BY feed_order) AS key_position
        FROM feed_events JOIN wire_envelopes USING (event_id)"""
    published = publish_in_key_order(spark, odd_tables).toArrow()
    expected = run_sql(prepend_shared_ctes(statement), odd_tables)
    assert_same_rows(published.select(expected.column_names), expected)
    partitions_by_key = defaultdict(set)
    for row in published.to_pylist():
        partitions_by_key[row["message_key"]].add(row["sink_partition"])
    assert set(map(frozenset, partitions_by_key.values())) == {
        frozenset([0]),
        frozenset([1]),
    }


def test_ordered_sink_files_have_consecutive_positions(
    spark, odd_tables, fine_splits, tmp_path
):
    sending.publish_ordered(
        FleetTables(spark, odd_tables).feed,
        SIGNALS,
        f"{tmp_path}/out",
        2,
        segment_messages=16,
    )
    for partition in (0, 1):
        files = tmp_path.glob(f"out/sink_partition={partition}/*/*.parquet")
        sorted_files = sorted(
            files, key=lambda file: int(file.parent.name.removeprefix("sink_segment="))
        )
        positions = [
            position
            for file in sorted_files
            for position in pq.ParquetFile(file).read()["sink_position"].to_pylist()
        ]
        assert len(sorted_files) > 1 and positions == list(range(len(positions)))
