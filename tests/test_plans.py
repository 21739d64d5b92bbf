"""Tests that skew-safe plans match their standard equivalents and spread hot keys across partitions."""

from __future__ import annotations

from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    nullif,
    spark_partition_id,
)

from changeflow.plans.ordered import (
    POSITION,
    running_max,
    running_min,
    total,
    with_position,
    with_preceding_aggregates,
)
from changeflow.plans.percentiles import exact_percentiles, build_sorted_histogram
from changeflow.plans.reuse import materialize
from changeflow.plans.settings import BROADCAST_BYTES
from changeflow.plans.skew import (
    descending_sort_key,
    first_per_key,
    lookup_join,
    salted_join,
    sort_with_duplicates,
)
from changeflow.session import shared_folder
from changeflow.sources.folders import Folder
from tests.comparison import assert_same_rows
from tests.rows import collect, collect_column, make_df

RANDOM = Random(5)
ROWS = [
    {
        "key": RANDOM.choice(["hot", "hot", "hot", "b", f"k{step % 40}"]),
        "step": step,
        "value": value,
    }
    for step in RANDOM.sample(range(-700, 700), 1000)
    for value in [RANDOM.choice([None, 3, RANDOM.randrange(-500, 500)])]
]


@pytest.fixture
def rows(spark):
    return make_df(spark, "key string, step bigint, value bigint", ROWS)


@pytest.fixture
def table(spark):
    return make_df(
        spark,
        "key string, label int",
        [{"key": key, "label": 1} for key in ("hot", "k1", "k1", "z", None)],
    )


@pytest.fixture
def fixed_shuffles(configure):
    """Disable AQE and automatic broadcasts so small shuffle partitions stay intact for measuring skew."""
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def largest_partition_fraction(df) -> float:
    partition_sizes = collect_column(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "keys, descending", [(["key"], False), (["key"], True), ([], False)]
)
def test_preceding_aggregates_match_window_functions(
    rows, fine_splits, keys, descending
):
    order = desc("step") if descending else asc("step")
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_columns = {
        "sum": coalesce(F.sum("value").over(window), lit(0)),
        "max": F.max("value").over(window),
        "min": F.min("value").over(window),
    }
    aggregates = {
        "sum": total("value"),
        "max": running_max("value"),
        "min": running_min("value"),
    }
    assert_same_rows(
        with_preceding_aggregates(
            rows, keys, ["step"], aggregates, descending=descending
        ),
        rows.withColumns(window_columns),
    )


def test_preceding_aggregates_spread_hot_key_across_partitions(
    rows, fine_splits, fixed_shuffles
):
    assert (
        largest_partition_fraction(
            materialize(
                with_preceding_aggregates(
                    rows, ["key"], ["step"], {"sum": total("value")}
                )
            )
        )
        < 0.4
    )


def test_with_position_follows_sort_order_and_balances_partitions(rows, fixed_shuffles):
    positioned_df = with_position(rows, ["key", "step"])
    assert largest_partition_fraction(positioned_df) < 0.4
    assert collect_column(positioned_df, "step", POSITION) == collect_column(
        rows, "step", "key", "step"
    )


def test_materialize_checkpoints_to_shared_folder(spark, rows):
    shared_dir = Folder(spark, shared_folder(spark))
    checkpoint_dir = Folder(spark, spark.sparkContext.getCheckpointDir())
    existing_checkpoints = set(checkpoint_dir.names())
    materialized_df = materialize(rows)
    assert urlparse(checkpoint_dir.uri).path.startswith(urlparse(shared_dir.uri).path)
    assert set(checkpoint_dir.names()) - existing_checkpoints
    assert_same_rows(materialized_df, rows)


def test_first_per_key_returns_complete_rows(rows):
    latest_by_key = {
        row["key"]: row for row in sorted(ROWS, key=lambda row: row["step"])
    }
    assert collect(
        first_per_key(rows, ["key"], [descending_sort_key("step")]), "key"
    ) == [latest_by_key[key] for key in sorted(latest_by_key)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, table, fine_splits, how):
    rows = rows.withColumn("key", nullif("key", lit("b")))
    assert_same_rows(
        salted_join(rows, table, ["key"], ["step"], how), rows.join(table, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    rows, table, fine_splits, fixed_shuffles
):
    assert largest_partition_fraction(rows.join(table, "key", "left")) > 0.55
    assert (
        largest_partition_fraction(salted_join(rows, table, ["key"], ["step"], "left"))
        < 0.45
    )


@pytest.mark.parametrize("limit, broadcast", [(10_000, True), (100, False)])
def test_lookup_join_broadcasts_only_below_size_threshold(
    rows, table, fixed_shuffles, configure, capsys, limit, broadcast
):
    configure(BROADCAST_BYTES.name, limit)
    joined_df = lookup_join(rows, table, ["key"], ["step"], "left")
    joined_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == broadcast
    assert_same_rows(joined_df, rows.join(table, "key", "left"))


def test_sort_spreads_duplicate_rows_across_partitions(spark, fixed_shuffles):
    skewed_df = spark.range(60_000).select(
        greatest(col("id") % 1000, lit(900)).alias("step")
    )
    sorted_df = materialize(sort_with_duplicates(skewed_df, ["step"]))
    assert collect_column(sorted_df, "step") == collect_column(
        skewed_df, "step", "step"
    )
    assert largest_partition_fraction(sorted_df) < 0.45


def test_percentiles_are_exact(rows, fine_splits, fixed_shuffles):
    percentiles = {f"p{percent}": percent for percent in (1, 50, 95, 99, 100)}
    histogram = build_sorted_histogram(rows.dropna(), ["key"], col("value"), lit(1))
    results = collect(exact_percentiles(histogram, ["key"], percentiles))
    assert {row["key"] for row in results} == {
        row["key"] for row in ROWS if row["value"] is not None
    }
    for result in results:
        values = sorted(
            row["value"]
            for row in ROWS
            if row["key"] == result["key"] and row["value"] is not None
        )
        for name, percent in percentiles.items():
            assert result[name] == values[-(-percent * len(values) // 100) - 1]
