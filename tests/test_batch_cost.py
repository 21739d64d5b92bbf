"""Test that small batches scan only a fraction of a large state and that query results are independent of batch size."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import col

from changeflow.operators.deadlines import build_deadline_facts
from changeflow.operators.history import build_history, check_feed_continuity
from changeflow.plans.pruning import within_ranges
from changeflow.plans.settings import BATCH_BYTES
from changeflow.queries.catalog import get_all_queries, load_sql_statements
from changeflow.queries.fleet import SIGNALS, FleetTables
from changeflow.sources.folders import Folder
from changeflow.streaming.mirrors import KeyOrderTracker, Replica, SearchIndex
from changeflow.streaming.monitors import TimeoutMonitor
from changeflow.streaming.receiver import DeadLetterSplitter, Receiver
from changeflow.streaming.tallies import NetTotals
from tests.comparison import assert_same_rows, run_sql
from tests.event_log import recorded
from tests.odd_fleet import generate_edge_case_tables
from tests.rows import (
    body,
    change,
    make_delivery,
    make_df,
    append_parquet_file,
    write_tables,
)

STATE_ROWS = 20_000


def feed(spark, rows):
    return make_df(spark, "signal_changes", rows)


def deliveries(spark, rows):
    return make_df(
        spark,
        "deliveries",
        [make_delivery(delivery_id, body(row)) for delivery_id, row in enumerate(rows)],
    )


def facts(spark, rows):
    empty_dfs = (
        make_df(spark, table, []) for table in ("audit_records", "receiver_telemetry")
    )
    return build_deadline_facts(feed(spark, rows), *empty_dfs, SIGNALS)


CONSUMERS = {
    "replica": (lambda spark, path: Replica(spark, SIGNALS, path), deliveries),
    "key_order": (
        lambda spark, path: KeyOrderTracker(spark, SIGNALS, path),
        deliveries,
    ),
    "index": (
        lambda spark, path: SearchIndex(
            spark, SIGNALS, path, "vehicle_id", "signal_type", "signal_value"
        ),
        feed,
    ),
    "totals": (
        lambda spark, path: NetTotals(
            spark, SIGNALS, path, "signal_type", "signal_value"
        ),
        feed,
    ),
    "timeouts": (TimeoutMonitor, facts),
}


@pytest.mark.parametrize("build, as_batch", CONSUMERS.values(), ids=CONSUMERS)
def test_batch_with_new_and_late_rows_scans_fraction_of_state(
    spark, tmp_path, build, as_batch
):
    consumer = build(spark, f"{tmp_path}/state")
    backlog = [
        change(f"s-{n}", n, vehicle_id=f"VAN-{n // 4}") for n in range(STATE_ROWS)
    ]
    consumer.apply(as_batch(spark, backlog), "backlog")
    batch_df = as_batch(
        spark,
        [
            change("s-7", STATE_ROWS, "update_postimage"),
            change("s-1", 3, "update_postimage"),
        ],
    )
    with recorded(spark, tmp_path) as metrics:
        consumer.apply(batch_df, "small")
    assert 0 < metrics.scanned_rows < STATE_ROWS / 10


@pytest.mark.parametrize(
    "name, consumer",
    [
        ("receive_delivery_stream", Receiver),
        ("quarantine_rejects_stream", DeadLetterSplitter),
    ],
)
def test_out_of_order_backlog_is_processed_in_multiple_batches(
    spark, configure, monkeypatch, tmp_path, name, consumer
):
    tables = generate_edge_case_tables(seed=1)
    tables_dir = write_tables(
        tmp_path, tables | {"deliveries": tables["deliveries"][::3]}
    )
    for start in (1, 2):
        append_parquet_file(
            tmp_path / "deliveries.parquet",
            "deliveries",
            tables["deliveries"][start::3],
        )
    configure(
        BATCH_BYTES.name,
        Folder(spark, f"{tables_dir}/deliveries.parquet").size() * 2 // 5,
    )
    batches, original_apply = [], consumer.apply
    monkeypatch.setattr(
        consumer, "apply", lambda *args: batches.append(original_apply(*args))
    )
    assert_same_rows(
        get_all_queries()[name](spark, tables_dir),
        run_sql(load_sql_statements()[name], tables_dir),
    )
    assert len(batches) == 3


@pytest.mark.parametrize(
    "operator", [build_history, partial(check_feed_continuity, value="signal_value")]
)
def test_feed_is_scanned_once(spark, odd_tables, tmp_path, operator):
    feed_df = FleetTables(spark, odd_tables).feed
    with recorded(spark, tmp_path) as metrics:
        operator(feed_df, SIGNALS).collect()
    assert metrics.scanned_rows == feed_df.count()


def test_within_ranges_covers_all_ranges_and_prunes_widest_gaps(spark):
    ranges = [(start, start + 1) for start in range(0, 3000, 3)] + [
        (9000, 9500),
        (9100, 9200),
    ]
    matched_ids = {
        row.id
        for row in spark.range(10_000)
        .filter(within_ranges(col("id"), ranges))
        .collect()
    }
    assert {n for low, high in ranges for n in range(low, high + 1)} <= matched_ids
    assert matched_ids <= {*range(3000), *range(9000, 9501)}
    assert spark.range(9).filter(within_ranges(col("id"), [])).isEmpty()
