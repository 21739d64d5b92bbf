"""Skew-resistant running aggregates over ordered rows.

A window partitioned by key sorts all of a key's rows in a single task. This module splits each key's rows
into consecutive blocks of bounded size. One window runs within each block, and a second, over one summary
row per block, carries the result of earlier blocks forward.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    shiftright,
)

from changeflow.functions.checks import null_as_zero
from changeflow.plans.reuse import materialize
from changeflow.plans.settings import BLOCK_BITS

POSITION = "_position"
BLOCK = "_block"


class RunningAggregate(NamedTuple):
    """An aggregate that can be reapplied to partial results, with a function to combine two of them."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum that is 0 when there are no rows."""
    return RunningAggregate(
        value, F.sum, lambda left, right: null_as_zero(left) + null_as_zero(right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum that ignores nulls. A struct led by an ascending sort key yields the nearest row."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum that ignores nulls. A struct led by a descending sort key yields the nearest row."""
    return RunningAggregate(value, F.min, least)


def with_block(df: DataFrame, sequence_column: str) -> DataFrame:
    """Add `BLOCK`, an increasing index that buckets the integer `sequence_column` into fixed-width ranges."""
    return df.withColumn(
        BLOCK, shiftright(sequence_column, BLOCK_BITS.value(df.sparkSession))
    )


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `POSITION`, a unique integer that increases with `order_by`, for data without a sequence column.

    Range partitioning adapts to the data distribution, so bursts and hot keys are split too. The result
    is materialized, because recomputing it could produce different range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumn(POSITION, monotonically_increasing_id()))


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    *,
    descending: bool = False,
    carry_from: DataFrame | None = None,
) -> DataFrame:
    """Add each measure, aggregated per key over the rows strictly preceding the current row in `order_by`.

    `order_by` must start with an integer column with few ties per key: a commit version, a sequence number
    or `POSITION`. Keys must not be null; with no keys, all rows form one sequence. `df` is read twice, unless
    `carry_from` provides a cheaper DataFrame with the same blocks and the same per-block aggregates.
    """
    direction = desc if descending else asc
    frame = (Window.unboundedPreceding, -1)
    in_block_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*map(direction, order_by))
        .rowsBetween(*frame)
    )
    cross_block_window = (
        Window.partitionBy(*keys).orderBy(direction(BLOCK)).rowsBetween(*frame)
    )

    local_aggs = {}
    block_aggs = []
    carry_aggs = {}
    combined_aggs = {}
    for name, measure in measures.items():
        carry_column = f"_carried_{name}"
        local_aggs[name] = measure.aggregate(measure.value).over(in_block_window)
        block_aggs.append(measure.aggregate(measure.value).alias(carry_column))
        carry_aggs[carry_column] = measure.aggregate(carry_column).over(
            cross_block_window
        )
        combined_aggs[name] = measure.combine(col(name), col(carry_column))

    blocked_df = with_block(df, order_by[0])
    carry_df = (
        (blocked_df if carry_from is None else with_block(carry_from, order_by[0]))
        .groupBy(*keys, BLOCK)
        .agg(*block_aggs)
        .withColumns(carry_aggs)
        .dropna(how="all", subset=list(carry_aggs))
    )
    joined_df = blocked_df.withColumns(local_aggs).join(
        carry_df, [*keys, BLOCK], "left"
    )
    return joined_df.withColumns(combined_aggs).select(*df.columns, *measures)
