"""Tests that the receiver stores each message body exactly once across failures and restarts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, when

from changeflow import Endpoint
from changeflow.operators.deadlines import build_deadline_facts
from changeflow.operators.deliveries import classify_duplicates, validate_deliveries
from changeflow.operators.telemetry import (
    FAILED,
    PROCESSED,
    REJECTED,
    build_telemetry,
    check_telemetry,
)
from changeflow.queries.catalog import prepend_shared_ctes
from changeflow.queries.fleet import SIGNALS, FleetTables
from changeflow.queries.receiving import capture_concurrent_receivers
from changeflow.sources.endpoints import read_deliveries
from changeflow.streaming.receiver import (
    DeadLetterSplitter,
    Receiver,
    ReceiverLocations,
)
from changeflow.streaming.runner import AVAILABLE_NOW, start_append_stream
from tests.comparison import run_sql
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
    record,
)

FIRST_BATCH = [
    make_delivery(1, body()),
    make_delivery(2, body(change(value=99.0))),
    make_delivery(3, "{"),
]
SECOND_BATCH = [
    make_delivery(4, body(commit_timestamp="2026-03-06T00:30:00+02:00")),
    make_delivery(5, body(commit_timestamp="2026-03-05T00:30:00+02:00")),
    make_delivery(6, body(change(version=43)), partition_id=None),
]
EXPECTED_OUTCOMES = [
    "created",
    "duplicate",
    "rejected",
    "duplicate",
    "created",
    "rejected",
]


@pytest.fixture
def receiver(spark, tmp_path):
    return Receiver(spark, SIGNALS, ReceiverLocations.under(str(tmp_path)))


@pytest.fixture
def stream(spark, tmp_path):
    append_parquet_file(tmp_path / "in", "deliveries", FIRST_BATCH)
    return read_deliveries(spark, Endpoint(f"{tmp_path}/in"), streaming=True)


@pytest.mark.parametrize("table", ["audit", "telemetry", "quarantine"])
def test_recovers_from_write_failure_without_data_loss_or_duplicates(
    receiver, stream, tmp_path, table
):
    receiver.catch_up(stream, f"{tmp_path}/checkpoint")
    append_parquet_file(tmp_path / "in", "deliveries", SECOND_BATCH)
    with failing_write(f"{tmp_path}/{table}"), pytest.raises(
        StreamingQueryException, match="storage is unavailable"
    ):
        receiver.catch_up(stream, f"{tmp_path}/checkpoint")
    receiver.catch_up(stream, f"{tmp_path}/checkpoint")

    assert (
        collect_column(receiver.outcomes(), "outcome", "delivery_id")
        == EXPECTED_OUTCOMES
    )
    stored_records = collect(receiver.store.read(), "delivery_id")
    assert [row["body"].encode() for row in stored_records] == [
        FIRST_BATCH[0]["body"],
        SECOND_BATCH[1]["body"],
    ]
    assert [str(row["commit_date"]) for row in stored_records] == [
        "2026-03-05",
        "2026-03-04",
    ]
    failures = [
        row
        for row in collect(receiver.telemetry(), "delivery_id")
        if row["event_name"] == FAILED
    ]
    expected = [(4, "OSError"), (5, "OSError")] if table == "audit" else []
    assert [
        (row["delivery_id"], row["props"]["failure_type"]) for row in failures
    ] == expected


def test_query_name_is_stable_across_restarts(receiver, stream, tmp_path):
    names = []
    for checkpoint in ("one", "one", "other"):
        query = receiver.start(stream, f"{tmp_path}/{checkpoint}", AVAILABLE_NOW)
        query.awaitTermination()
        names.append(query.name)
    assert names[0].startswith("Receiver-") and names[0] == names[1] != names[2]


def test_reprocessing_after_checkpoint_loss_is_deduplicated(receiver, stream, tmp_path):
    receiver.catch_up(stream, f"{tmp_path}/checkpoint")
    initial_records = collect(receiver.store.read())
    receiver.catch_up(stream, f"{tmp_path}/checkpoint")
    receiver.catch_up(stream, f"{tmp_path}/new-checkpoint")
    assert collect(receiver.store.read()) == initial_records
    assert Counter(collect_column(receiver.outcomes(), "outcome")) == {
        "created": 1,
        "duplicate": 3,
        "rejected": 2,
    }
    assert check_telemetry(receiver.telemetry()).isEmpty()


def test_monitoring_streams_can_be_defined_before_receiver_starts(
    spark, receiver, stream, tmp_path
):
    append_parquet_file(
        tmp_path / "signal_changes.parquet", "signal_changes", [change()]
    )
    feed_df = FleetTables(spark, str(tmp_path)).stream("signal_changes")
    facts_df = build_deadline_facts(
        feed_df, receiver.store.follow(), receiver.telemetry(streaming=True), SIGNALS
    )
    receiver.catch_up(stream, f"{tmp_path}/checkpoint")
    start_append_stream(
        facts_df, Endpoint(f"{tmp_path}/facts"), f"{tmp_path}/follower", AVAILABLE_NOW
    ).awaitTermination()
    evidence_df = spark.read.parquet(f"{tmp_path}/facts").filter(
        col("seen_at").isNotNull()
    )
    assert Counter(collect_column(evidence_df, "day")) == {"2026/03/05": 1, None: 2}
    assert set(collect_column(evidence_df, "event_id")) == {event_id(change())}


def test_detects_duplicates_at_boundary_timestamps(spark, receiver):
    timestamps = [
        "0001-01-01T00:00:00+14:00",
        "1582-10-10T00:00:00Z",
        "1969-12-31T23:59:59Z",
        "9999-12-31T23:59:59-14:00",
    ]
    batch_df = make_df(
        spark,
        "deliveries",
        [
            make_delivery(n, body(commit_timestamp=timestamp))
            for n, timestamp in enumerate(timestamps)
        ],
    )
    for write_id in ("first", "second"):
        receiver.apply(batch_df, write_id)
    assert Counter(collect_column(receiver.outcomes(), "outcome")) == {
        "created": 4,
        "duplicate": 4,
    }
    stored_paths = collect_column(
        receiver.store.read().select("audit_path"), "audit_path"
    )
    assert sorted(collect_column(receiver.outcomes(), "audit_path")) == sorted(
        2 * stored_paths
    )


def test_job_cancellation_is_not_reported_as_storage_failure(spark, receiver, tmp_path):
    with failing_write(f"{tmp_path}/audit", "[SPARK_JOB_CANCELLED]"), pytest.raises(
        OSError
    ):
        receiver.apply(make_df(spark, "deliveries", FIRST_BATCH), "write")
    assert receiver.telemetry().isEmpty()


def test_concurrent_receivers_create_each_record_once(spark, odd_tables):
    accepted = run_sql(
        prepend_shared_ctes("SELECT delivery_id, audit_path, text FROM accepted"),
        odd_tables,
    ).to_pylist()
    delivery_counts = Counter(row["audit_path"] for row in accepted)
    stored_records = collect(
        capture_concurrent_receivers(spark, odd_tables), "audit_path"
    )
    assert [row["audit_path"] for row in stored_records] == sorted(delivery_counts)
    for row in stored_records:
        assert {
            "delivery_id": row["delivery_id"],
            "audit_path": row["audit_path"],
            "text": row["body"],
        } in accepted
        assert (row["created_count"], row["duplicate_count"]) == (
            1,
            2 * delivery_counts[row["audit_path"]] - 1,
        )


def test_every_delivery_is_accepted_or_dead_lettered(spark, stream, tmp_path):
    splitter = DeadLetterSplitter(
        spark, SIGNALS, f"{tmp_path}/dead", f"{tmp_path}/accepted"
    )
    append_parquet_file(tmp_path / "in", "deliveries", SECOND_BATCH)
    with failing_write(f"{tmp_path}/accepted"), pytest.raises(StreamingQueryException):
        splitter.catch_up(stream, f"{tmp_path}/checkpoint")
    splitter.catch_up(stream, f"{tmp_path}/checkpoint")
    assert collect_column(splitter.dead_letters(), "reason", "delivery_id") == [
        "malformed",
        "no_partition",
    ]
    assert collect_column(splitter.accepted(), "delivery_id", "delivery_id") == [
        1,
        2,
        4,
        5,
    ]


def test_telemetry_properties_match_event_type(spark):
    deliveries = [
        make_delivery(1, body(), enqueued_time=at(1.0005)),
        make_delivery(2, body()),
        *FIRST_BATCH[2:],
        *SECOND_BATCH[1:],
    ]
    validated_df = validate_deliveries(
        make_df(spark, "deliveries", deliveries), SIGNALS
    )
    outcomes_df = classify_duplicates(
        validated_df, make_df(spark, "audit_records", [record(change())])
    )
    rows = collect(
        build_telemetry(
            outcomes_df, lit(at(2)), when(col("delivery_id") == 2, "Timeout")
        ),
        "delivery_id",
    )
    assert [(row["event_name"], len(row["props"])) for row in rows] == [
        (PROCESSED, 14),
        (FAILED, 8),
        (REJECTED, 4),
        (PROCESSED, 14),
    ]
    processed_props = [
        (row["props"]["duplicate"], row["props"]["receiver_latency_ms"])
        for row in (rows[0], rows[3])
    ]
    assert processed_props == [("true", "999.5"), ("false", "0.0")]
