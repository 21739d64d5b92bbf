"""Exact percentiles for groups of any size. Spark's built-in exact percentile collects each group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, expr, when

from changeflow.plans.ordered import (
    BLOCK,
    POSITION,
    RunningAggregate,
    with_block,
    with_position,
)


def build_sorted_histogram(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column
) -> DataFrame:
    """Sum `weight` per key and distinct `value`, and add each row's position in a range-partitioned sort."""
    counts = df.groupBy(*keys, value.alias("value")).agg(F.sum(weight).alias("weight"))
    return with_position(counts, [*keys, "value"])


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    **totals: RunningAggregate,
) -> DataFrame:
    """Compute the named nearest-rank percentiles per key from the output of `build_sorted_histogram`.

    The rank is ceil(percent * n / 100), where n is the key's total weight. Block totals identify the few
    blocks that contain those ranks, and only those are searched. `totals` are additional aggregates over
    each key's whole histogram, computed alongside the block totals without an extra pass.
    """
    ranks = {
        name: expr(f"(_size * {percent:d} + 99) div 100")
        for name, percent in percentiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (col("_before") < rank) & (rank <= col("_before") + col("weight"))

    blocked_df = with_block(histogram, POSITION)
    key_window = Window.partitionBy(*keys)
    block_totals = [
        measure.aggregate(measure.value).alias(name) for name, measure in totals.items()
    ]
    target_blocks = (
        blocked_df.groupBy(*keys, BLOCK)
        .agg(F.sum("weight").alias("weight"), *block_totals)
        .withColumns(
            {
                name: measure.aggregate(name).over(key_window)
                for name, measure in totals.items()
            }
        )
        .withColumn(
            "_before", F.sum("weight").over(key_window.orderBy(BLOCK)) - col("weight")
        )
        .withColumn("_size", F.sum("weight").over(key_window))
        .filter(exists(array(*ranks.values()), contains_rank))
        .drop("weight")
    )
    in_block_window = Window.partitionBy(*keys, BLOCK).orderBy(POSITION)
    return (
        blocked_df.join(target_blocks, [*keys, BLOCK])
        .withColumn(
            "_before",
            col("_before") + F.sum("weight").over(in_block_window) - col("weight"),
        )
        .groupBy(*keys, *totals)
        .agg(
            *(
                F.max(when(contains_rank(rank), col("value"))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
