"""Tests that per-task input size is bounded for a decoded batch, even if it comes from a single partition."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, sha2

from changeflow.operators.telemetry import FAILED
from changeflow.plans.settings import BROADCAST_BYTES, PARTITION_BYTES, ROW_GROUP_BYTES
from changeflow.queries.catalog import get_all_queries, load_sql_statements
from changeflow.queries.fleet import SIGNALS, FleetTables
from changeflow.session import shared_folder
from changeflow.sources.folders import Folder, staged
from changeflow.streaming.receiver import Receiver, ReceiverLocations
from tests.comparison import assert_same_rows, run_sql
from tests.event_log import recorded
from tests.faults import failing_write
from tests.rows import (
    body,
    change,
    collect_column,
    make_delivery,
    event_id,
    make_df,
    write_tables,
)

CHANGES = [change(f"s-{n}", n, vehicle_id=f"VAN-{n % 50}") for n in range(4000)]
DELIVERIES = [make_delivery(i, body(row)) for i, row in enumerate(CHANGES)]
BODY_BYTES = sum(len(row["body"]) for row in DELIVERIES)
SPLIT_BYTES = 128 << 10
FETCH_BYTES = 32 << 10


@pytest.fixture(autouse=True)
def small_splits(configure):
    configure("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    configure(ROW_GROUP_BYTES.name, SPLIT_BYTES)
    # Vectored reads are not counted in a task's bytes-read metric.
    configure("parquet.hadoop.vectored.io.enabled", "false")


@pytest.fixture
def backlog(spark, tmp_path):
    rules = [{"rule_id": i, "subscriber": f"desk-{i}"} for i in range(2)]
    return write_tables(
        tmp_path,
        {
            "signal_changes": CHANGES,
            "deliveries": DELIVERIES,
            "subscription_rules": rules,
        },
    )


@pytest.fixture
def outgrown_session(configure):
    """Configure too few shuffle partitions for the data and disable broadcast joins."""
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", FETCH_BYTES)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    configure(BROADCAST_BYTES.name, 0)
    configure(PARTITION_BYTES.name, FETCH_BYTES)


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_staged_rows_are_read_in_bounded_splits(spark, tmp_path, count):
    df = spark.range(count, numPartitions=1).select(sha2(col("id").cast("string"), 256))
    with staged(df) as staged_df, recorded(spark, tmp_path) as metrics:
        actual = staged_df.collect()
    assert sorted(actual) == sorted(df.collect())
    assert 0 < metrics.largest_read < 3 * SPLIT_BYTES


@pytest.mark.parametrize(
    "name",
    [
        "bridge_to_queues_stream",
        "capture_changes_end_to_end",
        "quarantine_rejects_stream",
        "receive_delivery_stream",
    ],
)
def test_no_task_reads_most_of_a_batch(spark, backlog, tmp_path, name):
    with recorded(spark, tmp_path) as metrics:
        result_df = get_all_queries()[name](spark, backlog)
    assert_same_rows(result_df, run_sql(load_sql_statements()[name], backlog))
    assert 0 < metrics.largest_read < BODY_BYTES / 3
    assert "body" not in metrics.broadcast_columns


def test_deduplicator_reads_batch_in_bounded_splits(spark, backlog, tmp_path):
    with recorded(spark, tmp_path) as metrics:
        deduplicated_df = get_all_queries()["dedupe_event_stream"](spark, backlog)
    assert sorted(collect_column(deduplicated_df, "event_id")) == sorted(
        map(event_id, CHANGES)
    )
    assert 0 < metrics.largest_read < BODY_BYTES / 3


def test_concurrent_receivers_read_batches_in_bounded_splits(spark, backlog, tmp_path):
    with recorded(spark, tmp_path) as metrics:
        stored_df = get_all_queries()["capture_concurrent_receivers"](spark, backlog)
    assert stored_df.select("created_count", "duplicate_count").collect() == [
        (1, 1)
    ] * len(DELIVERIES)
    assert 0 < metrics.largest_read < BODY_BYTES / 3


def test_concurrent_receivers_shuffle_large_batch_in_bounded_partitions(
    spark, backlog, tmp_path, outgrown_session
):
    with recorded(spark, tmp_path) as metrics:
        stored_df = get_all_queries()["capture_concurrent_receivers"](spark, backlog)
    assert stored_df.select("created_count", "duplicate_count").collect() == [
        (1, 1)
    ] * len(DELIVERIES)
    assert 0 < metrics.largest_fetch < 3 * FETCH_BYTES


@pytest.mark.parametrize("chosen", [None, "3"])
def test_staging_restores_session_config(spark, configure, outgrown_session, chosen):
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if chosen:
        configure(config_key, chosen)
    with pytest.raises(OSError), staged(spark.range(100_000)):
        value_during_staging = spark.conf.get(config_key)
        raise OSError("made up for the test")
    assert (
        (value_during_staging == chosen) if chosen else (int(value_during_staging) > 3)
    )
    assert spark.conf.get(config_key, None) == chosen


def test_staging_error_is_reported_as_storage_failure(spark, tmp_path):
    receiver = Receiver(spark, SIGNALS, ReceiverLocations.under(str(tmp_path)))
    # Simulate a shared storage outage.
    with patch(
        "changeflow.sources.folders.shared_folder", side_effect=OSError
    ), pytest.raises(OSError):
        receiver.apply(make_df(spark, "deliveries", DELIVERIES[:2]), "write")
    assert collect_column(receiver.telemetry(), "event_name") == [FAILED, FAILED]
    assert receiver.store.read().isEmpty()


def test_retried_batch_is_read_in_bounded_splits_and_leaves_no_staging_files(
    spark, backlog, tmp_path
):
    receiver = Receiver(spark, SIGNALS, ReceiverLocations.under(str(tmp_path)))
    stream_df = FleetTables(spark, backlog).stream("deliveries")
    staging_root = Folder(spark, shared_folder(spark))
    initial_staging_dirs = staging_root.names("_draft-*")
    with recorded(spark, tmp_path) as metrics:
        with failing_write(f"{tmp_path}/telemetry"), pytest.raises(
            StreamingQueryException, match="unavailable"
        ):
            receiver.catch_up(stream_df, f"{tmp_path}/checkpoint")
        receiver.catch_up(stream_df, f"{tmp_path}/checkpoint")
    assert collect_column(receiver.outcomes(), "outcome") == ["created"] * len(
        DELIVERIES
    )
    assert staging_root.names("_draft-*") == initial_staging_dirs
    assert 0 < metrics.largest_read < BODY_BYTES / 3


def test_large_store_is_read_with_bounded_shuffle_partitions(
    spark, tmp_path, outgrown_session
):
    receiver = Receiver(spark, SIGNALS, ReceiverLocations.under(str(tmp_path)))
    duplicates = [
        make_delivery(len(DELIVERIES) + i, body(CHANGES[0])) for i in range(2000)
    ]
    batch_df = FleetTables(
        spark, write_tables(tmp_path, {"deliveries": DELIVERIES + duplicates})
    ).read("deliveries")
    for write_id in ("first", "second"):
        receiver.apply(batch_df, write_id)
    with recorded(spark, tmp_path) as metrics:
        actual = (
            receiver.reported_records()
            .select("delivery_id", "body", "created_count", "duplicate_count")
            .collect()
        )
    first, *others = [
        (row["delivery_id"], row["body"].decode(), 1) for row in DELIVERIES
    ]
    assert sorted(actual) == [
        (*first, 2 * len(duplicates) + 1),
        *((*row, 1) for row in others),
    ]
    assert 0 < metrics.largest_fetch < 3 * FETCH_BYTES
