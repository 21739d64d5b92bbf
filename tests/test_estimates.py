"""Tests for sketch error bounds, delay model accuracy on held-out commits and grouping of rejected messages."""

from __future__ import annotations

import math
from datetime import timedelta
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from changeflow.operators import estimates
from changeflow.operators.deliveries import validate_deliveries
from changeflow.operators.publish_delay import fit_delay_model, predict_delays
from changeflow.operators.triage import group_rejected_messages
from changeflow.queries import monitoring
from changeflow.queries.catalog import prepend_shared_ctes
from changeflow.queries.fleet import SIGNALS
from changeflow.queries.receiving import cluster_rejected_messages
from tests.comparison import assert_same_rows, run_sql, sample_tables_dir
from tests.rows import at, body, change, collect, collect_column, make_delivery, make_df

COMMIT_SCHEMA = "committed_at timestamp, event_count bigint, actual_ms double"


@pytest.fixture(params=["odd rows", "sf0.1"])
def tables(request, odd_tables):
    return (
        odd_tables if request.param == "odd rows" else sample_tables_dir(request.param)
    )


def run_reference_sql(sql: str, tables_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(prepend_shared_ctes(sql), tables_dir).to_pylist()
    ]


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, tables):
    sql = """
        SELECT coalesce(strftime(day, '%Y-%m-%d'), 'all'), list(receiver_latency_ms ORDER BY receiver_latency_ms)
        FROM (SELECT *, CAST(time_generated AS DATE) AS day FROM processed WHERE receiver_latency_ms IS NOT NULL)
        GROUP BY ROLLUP (day)"""
    latencies_by_period = dict(run_reference_sql(sql, tables))
    actual = collect(monitoring.approx_latency_percentiles(spark, tables), "period")
    assert [row["period"] for row in actual] == sorted(latencies_by_period)
    for row in actual:
        values = latencies_by_period[row["period"]]
        assert (row["sample_count"], row["max_ms"]) == (len(values), values[-1])
        for name, quantile in [("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)]:
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_active_key_counts_are_within_five_percent(spark, tables):
    sql = """
        SELECT commit_date, list(signal_id), list(vehicle_id) FROM feed_rows
        WHERE change_type IN ('insert', 'update_postimage') GROUP BY 1 ORDER BY 1"""
    daily_keys = run_reference_sql(sql, tables)
    actual = collect(monitoring.approx_active_keys(spark, tables), "commit_date")
    for row, (day, signals, vehicles) in zip(actual, daily_keys, strict=True):
        week_signals = [
            key
            for other_day, keys, _ in daily_keys
            if day - timedelta(days=6) <= other_day <= day
            for key in keys
        ]
        assert (row["commit_date"], row["message_count"]) == (day, len(signals))
        for name, keys in [
            ("signal_count", signals),
            ("vehicle_count", vehicles),
            ("week_signal_count", week_signals),
        ]:
            assert row[name] == pytest.approx(len(set(keys)), rel=0.05)


def test_hot_keys_include_frequent_keys_and_exclude_rare_keys(spark, tables):
    sql = "SELECT partition_key, count(*) FROM deliveries WHERE partition_key IS NOT NULL GROUP BY 1"
    counts = dict(run_reference_sql(sql, tables))
    total = sum(counts.values())
    actual = collect(monitoring.approx_hot_keys(spark, tables))
    assert {key for key, count in counts.items() if count >= 0.01 * total} <= {
        row["partition_key"] for row in actual
    }
    for row in actual:
        assert (
            counts[row["partition_key"]] >= 0.005 * total == 0.005 * row["total_count"]
        )
        assert row["estimated_count"] == pytest.approx(
            counts[row["partition_key"]], abs=0.002 * total
        )


def test_hot_key_is_detected_in_high_cardinality_input(spark):
    row_id = col("id")
    key = (
        when(row_id < 3000, "")
        .when(row_id < 4400, "warm")
        .otherwise(row_id.cast("string"))
    )
    deliveries_df = spark.range(300_000, numPartitions=3).select(
        key.alias("partition_key")
    )
    (hot_key,) = estimates.approx_hot_keys(deliveries_df).collect()
    assert (hot_key.partition_key, hot_key.estimated_count) == (
        "",
        pytest.approx(3000, abs=600),
    )


def test_delay_model_halves_baseline_error_on_held_out_commits(spark):
    tables_dir = sample_tables_dir("sf0.01")
    sql = """
        SELECT sent.commit_version, count(DISTINCT event_id),
               (epoch_us(min(enqueued_time)) - epoch_us(min(sent.commit_timestamp))) / 1000 AS delay,
               min(sent.commit_timestamp) < TIMESTAMPTZ '2026-03-10 00:00:00+00'
        FROM feed_events AS sent LEFT JOIN accepted USING (event_id) GROUP BY 1 HAVING delay IS NOT NULL ORDER BY 1"""
    commits = run_reference_sql(sql, tables_dir)
    baseline_ms = median(delay for _, _, delay, is_training in commits if is_training)
    predictions = collect(
        monitoring.learn_publish_delay(spark, tables_dir), "commit_version"
    )
    assert [tuple(row.values())[:3] for row in predictions] == [
        commit[:3] for commit in commits if not commit[3]
    ]
    model_error = median(
        abs(row["predicted_ms"] - row["actual_ms"]) for row in predictions
    )
    assert model_error <= 0.5 * median(
        abs(baseline_ms - row["actual_ms"]) for row in predictions
    )


def test_delay_model_is_robust_to_outliers_and_independent_of_row_order(spark):
    rng, rows = Random(8), []
    for _ in range(400):
        second = rng.uniform(0, 5000)
        event_count = rng.choice([1, 2, 5, 40, 900])
        outlier_ms = rng.choice([0, 0, 0, 0, 0, 0, 2e8, -9e4])
        delay_ms = (
            300
            + (5 - second % 5) * 1000
            + 30 * event_count
            + rng.gauss(0, 40)
            + outlier_ms
        )
        rows.append(
            {
                "committed_at": at(second),
                "event_count": event_count,
                "actual_ms": delay_ms,
            }
        )
    model = fit_delay_model(make_df(spark, COMMIT_SCHEMA, rows), 5000).first()
    assert model[1:4] == pytest.approx((300, 1, 30), rel=0.05)
    assert (
        fit_delay_model(make_df(spark, COMMIT_SCHEMA, reversed(rows)), 5000).first()
        == model
    )
    assert (
        model.settled
        and not fit_delay_model(make_df(spark, COMMIT_SCHEMA, rows), 5000, max_passes=1)
        .first()
        .settled
    )


def test_delay_model_handles_zero_or_one_training_commit(spark):
    commit_df = make_df(
        spark,
        COMMIT_SCHEMA,
        [{"committed_at": at(1), "event_count": 3, "actual_ms": 4500.0}],
    )
    assert collect_column(
        predict_delays(commit_df, fit_delay_model(commit_df.limit(0), 5000)),
        "predicted_ms",
    ) == [0.0]
    assert collect_column(
        predict_delays(commit_df, fit_delay_model(commit_df, 5000)), "predicted_ms"
    ) == [pytest.approx(4500)]


def test_rejected_messages_are_grouped_by_cause(spark):
    # The corrupted bodies and the credential-like text are synthetic test data.
    corruptions = {
        "cut off": lambda row: body(row)[: 50 + row["_commit_version"]],
        "text after the object": lambda row: body(row) + " ok",
        "single quotes": lambda row: body(row).replace('"', "'"),
        "not JSON": lambda row: f"client_secret=made-up-{row['signal_id']}",
        "adds trace_#": lambda row: body(row, **{f"trace_{row['_commit_version']}": 1}),
        "lacks payload.signal_value; adds payload.reading": lambda row: body(
            row
        ).replace("signal_value", "reading"),
        "wrong type of payload.vehicle_id": lambda row: body(row | {"vehicle_id": 7}),
        "breaks source,table": lambda row: body(
            row, source=row["signal_id"], table="trailers"
        ),
    }
    bodies = [
        make_body(change(f"key-{n}", n))
        for make_body in (*corruptions.values(), body)
        for n in range(3)
    ]
    deliveries_df = make_df(
        spark,
        "deliveries",
        [make_delivery(n, content) for n, content in enumerate(bodies)],
    )
    groups = collect(
        group_rejected_messages(validate_deliveries(deliveries_df, SIGNALS), SIGNALS),
        "example_delivery_id",
    )
    assert [(group["symptom"], group["message_count"]) for group in groups] == [
        (symptom, 3) for symptom in corruptions
    ]
    for group in groups:
        expected_body = (
            None
            if group["symptom"] == "not JSON"
            else bodies[group["example_delivery_id"]]
        )
        assert group["example_body"] == expected_body


def test_groups_cover_all_rejected_messages(spark, odd_tables):
    counts_df = (
        cluster_rejected_messages(spark, odd_tables)
        .groupBy("reason")
        .agg(F.sum("message_count").alias("size"))
    )
    sql = "SELECT reason, count(*) AS size FROM screened WHERE reason IS NOT NULL GROUP BY 1"
    assert_same_rows(counts_df, run_sql(prepend_shared_ctes(sql), odd_tables))
