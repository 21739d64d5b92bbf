"""Pack each broker partition's messages, in order, into batches under a size limit.

Every batch boundary depends on the previous one, but a partition is too large for a single task. However, how a
run of consecutive messages is packed depends only on the remaining capacity of the batch open at its start.
Each run is therefore summarised for every possible starting capacity, the summaries are composed to find each
run's actual start state, and all runs are then packed in parallel. The result is identical to a sequential pass.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, min_by, octet_length

from changeflow.operators.deliveries import (
    ARRIVAL_ORDER,
    filter_deliveries_with_partition,
)
from changeflow.plans.ordered import BLOCK, POSITION, with_block, with_position
from changeflow.plans.reuse import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel capacity for a batch that accepts no more messages, not even zero-byte ones.
_NO_OPEN_BATCH = -1

# `rooms` holds ascending starting-capacity thresholds. For each threshold, `opens` is the number of batches
# the run opens and `leaves` is the remaining capacity of the last one.
_SUMMARY_SCHEMA = "partition_id string, run long, bytes long, rooms array<long>, opens array<long>, leaves array<long>"
_START_STATE_SCHEMA = "partition_id string, run long, room long, batches long"
_ASSIGNMENT_SCHEMA = (
    "partition_id string, place long, delivery_id long, size long, batch_number long"
)


def assign_batches(
    deliveries: DataFrame, max_bytes: int, fan_in: int = 256
) -> DataFrame:
    """Assign a `batch_number`, starting at 1 per partition, to each delivery with a partition and a body.

    A message is added to the open batch if the total stays within `max_bytes`; an oversized message gets its
    own batch. No task handles more than one block of messages or `fan_in` summaries at a time.
    """
    if max_bytes < 1 or fan_in < 2:
        raise ValueError("the limit must be at least 1 and the fan-in at least 2")
    messages = (
        filter_deliveries_with_partition(deliveries)
        .where(col("body").isNotNull())
        .select(
            "partition_id",
            *ARRIVAL_ORDER,
            octet_length("body").cast("long").alias("size"),
        )
    )
    indexed_messages = with_position(
        materialize(messages), ["partition_id", *ARRIVAL_ORDER]
    )
    runs = with_block(indexed_messages, POSITION).select(
        "partition_id",
        col(BLOCK).alias("run"),
        col(POSITION).alias("place"),
        "delivery_id",
        "size",
    )
    summaries = runs.groupBy("partition_id", "run").applyInPandas(
        lambda run: _summarise_run(run, max_bytes), _SUMMARY_SCHEMA
    )
    return (
        runs.join(
            _compute_start_states(summaries, max_bytes, fan_in), ["partition_id", "run"]
        )
        .groupBy("partition_id", "run")
        .applyInPandas(lambda run: _pack_run(run, max_bytes), _ASSIGNMENT_SCHEMA)
    )


def pack_message_batches(
    deliveries: DataFrame, max_bytes: int, fan_in: int = 256
) -> DataFrame:
    """Return one row per batch from `assign_batches`, with its first and last delivery IDs and its totals."""
    return (
        assign_batches(deliveries, max_bytes, fan_in)
        .groupBy("partition_id", "batch_number")
        .agg(
            min_by("delivery_id", "place").alias("first_delivery_id"),
            max_by("delivery_id", "place").alias("last_delivery_id"),
            count("*").alias("message_count"),
            F.sum("size").alias("byte_count"),
        )
        .withColumn("oversized", col("byte_count") > max_bytes)
    )


def _compute_start_states(
    summaries: DataFrame, max_bytes: int, fan_in: int
) -> DataFrame:
    """Compute each run's starting capacity and batch count with a tree-based prefix scan over the summaries."""
    summaries = materialize(summaries)
    parent_keys = ["partition_id", "parent"]
    if summaries.groupBy("partition_id").count().where(col("count") > fan_in).isEmpty():
        children = summaries.withColumns(
            {"parent": lit(0), "room": lit(_NO_OPEN_BATCH), "batches": lit(0)}
        )
    else:
        children = summaries.withColumn("parent", expr(f"run div {fan_in:d}"))
        parents = children.groupBy(*parent_keys).applyInPandas(
            lambda runs: _merge_summaries(runs, max_bytes), _SUMMARY_SCHEMA
        )
        children = children.join(
            _compute_start_states(parents, max_bytes, fan_in).withColumnRenamed(
                "run", "parent"
            ),
            parent_keys,
        )
    return children.groupBy(*parent_keys).applyInPandas(
        _propagate_start_states, _START_STATE_SCHEMA
    )


def _find_next_batch_starts(cumulative_bytes: np.ndarray, max_bytes: int) -> np.ndarray:
    """For a batch starting at each message, return the next batch's start index. `cumulative_bytes` begins at 0."""
    batch_ends = (
        np.searchsorted(
            cumulative_bytes, cumulative_bytes[:-1] + max_bytes, side="right"
        )
        - 1
    )
    return np.maximum(batch_ends, np.arange(1, len(cumulative_bytes)))


def _summarise_run(run: pd.DataFrame, max_bytes: int) -> pd.DataFrame:
    """Simulate packing a run for each starting capacity at which another leading message fits the open batch."""
    cumulative_bytes = np.append(0, run.sort_values("place")["size"].cumsum())
    next_starts = _find_next_batch_starts(cumulative_bytes, max_bytes)
    capacities = np.union1d(
        [_NO_OPEN_BATCH], cumulative_bytes[cumulative_bytes <= max_bytes]
    )
    starts = np.searchsorted(cumulative_bytes[1:], capacities, side="right")
    batch_counts = np.zeros_like(capacities)
    remaining_capacities = np.zeros_like(capacities)
    while (active := starts < len(run)).any():
        batch_counts[active] += 1
        remaining_capacities[active] = np.maximum(
            max_bytes - (cumulative_bytes[-1] - cumulative_bytes[starts[active]]),
            _NO_OPEN_BATCH,
        )
        starts[active] = next_starts[starts[active]]
    return pd.DataFrame(
        [
            (
                run["partition_id"].iat[0],
                run["run"].iat[0],
                cumulative_bytes[-1],
                capacities,
                batch_counts,
                remaining_capacities,
            )
        ]
    )


def _apply_summary(
    summary: tuple, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of batches a run opens and the capacity remaining after it, for each starting capacity."""
    threshold_index = np.searchsorted(summary.rooms, capacity, side="right") - 1
    batch_counts = summary.opens[threshold_index]
    return batch_counts, np.where(
        batch_counts == 0, capacity - summary.bytes, summary.leaves[threshold_index]
    )


def _merge_summaries(runs: pd.DataFrame, max_bytes: int) -> pd.DataFrame:
    """Merge the summaries of consecutive runs into a single parent summary."""
    runs = runs.sort_values("run")
    offsets = runs["bytes"].cumsum() - runs["bytes"]
    shifted_capacities = np.concatenate(
        [capacities[1:] + offset for capacities, offset in zip(runs["rooms"], offsets)]
    )
    capacities = np.union1d(
        [_NO_OPEN_BATCH], shifted_capacities[shifted_capacities <= max_bytes]
    )
    batch_counts = np.zeros_like(capacities)
    remaining_capacities = capacities
    for summary in runs.itertuples():
        batches_opened, remaining_capacities = _apply_summary(
            summary, remaining_capacities
        )
        batch_counts += batches_opened
    first_run = runs.iloc[0]
    return pd.DataFrame(
        [
            (
                first_run["partition_id"],
                first_run["parent"],
                runs["bytes"].sum(),
                capacities,
                batch_counts,
                remaining_capacities,
            )
        ]
    )


def _propagate_start_states(runs: pd.DataFrame) -> pd.DataFrame:
    """Compute each run's start state by applying the summaries in order from the group's initial state."""
    capacity = np.int64(runs["room"].iat[0])
    batch_count = int(runs["batches"].iat[0])
    start_states = []
    for summary in runs.sort_values("run").itertuples():
        start_states.append(
            (summary.partition_id, summary.run, int(capacity), batch_count)
        )
        batches_opened, capacity = _apply_summary(summary, capacity)
        batch_count += int(batches_opened)
    return pd.DataFrame(start_states)


def _pack_run(run: pd.DataFrame, max_bytes: int) -> pd.DataFrame:
    """Assign batch numbers to the messages in a run, given its start state."""
    run = run.sort_values("place")
    cumulative_bytes = np.append(0, run["size"].cumsum())
    next_starts = _find_next_batch_starts(cumulative_bytes, max_bytes)
    batch_start_flags = np.zeros(len(run), dtype=np.int64)
    start = np.searchsorted(cumulative_bytes[1:], run["room"].iat[0], side="right")
    while start < len(run):
        batch_start_flags[start] = 1
        start = next_starts[start]
    return run[["partition_id", "place", "delivery_id", "size"]].assign(
        batch_number=run["batches"] + batch_start_flags.cumsum()
    )
