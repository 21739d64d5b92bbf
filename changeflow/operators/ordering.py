"""Assign per-key message order when publishing and check it when consuming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from changeflow.contract import FEED_TYPE, FEED_VERSION, Contract
from changeflow.functions.checks import first_true_name
from changeflow.operators.deliveries import ARRIVAL_ORDER
from changeflow.operators.feed import (
    deduplicate_feed,
    change_type_rank,
    filter_publishable,
)
from changeflow.plans.ordered import (
    POSITION,
    running_max,
    total,
    with_position,
    with_preceding_aggregates,
)


def assign_sink_positions(
    feed: DataFrame, contract: Contract, num_partitions: int
) -> DataFrame:
    """Deduplicate publishable changes and assign each a `sink_partition` by key hash and a `sink_position` in it.

    Positions are consecutive from 0 and preserve feed order within each key.
    """
    events = deduplicate_feed(filter_publishable(feed, contract), contract).withColumn(
        "sink_partition",
        pmod(F.hash(col(contract.key).cast("string")), lit(num_partitions)),
    )
    ordered = with_position(
        events,
        ["sink_partition", FEED_VERSION, contract.key, change_type_rank(FEED_TYPE)],
    )
    return with_preceding_aggregates(
        ordered, ["sink_partition"], [POSITION], {"sink_position": total(lit(1))}
    ).drop(POSITION)


def with_key_position(messages: DataFrame) -> DataFrame:
    """Add `key_position`, the 1-based row number within each `key`, ordered by `sink_position`."""
    numbered = with_preceding_aggregates(
        messages, ["key"], ["sink_position"], {"key_position": total(lit(1))}
    )
    return numbered.withColumn("key_position", col("key_position") + 1)


def track_key_order(
    messages: DataFrame, high_water_marks: DataFrame | None = None
) -> DataFrame:
    """Label each message `advance`, `repeat` or `stale` relative to the highest version already seen for its key.

    `messages` has `primary_key`, `commit_version` and the arrival order columns. `high_water_marks` has the
    highest `commit_version` per `primary_key` from earlier messages.
    """
    ordered = with_position(messages, ["primary_key", *ARRIVAL_ORDER])
    if high_water_marks is not None:
        initial_state = high_water_marks.select(
            "primary_key", "commit_version", lit(-1).cast("bigint").alias(POSITION)
        )
        ordered = ordered.unionByName(initial_state, allowMissingColumns=True)
    version = col("commit_version")
    previous_max = col("highest_before")
    return (
        with_preceding_aggregates(
            ordered,
            ["primary_key"],
            [POSITION],
            {"highest_before": running_max(version)},
        )
        .filter(col(POSITION) >= 0)
        .withColumn(
            "order_status",
            first_true_name(
                {"stale": version < previous_max, "repeat": version == previous_max},
                "advance",
            ),
        )
        .drop(POSITION)
    )
