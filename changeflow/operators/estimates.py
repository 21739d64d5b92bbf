"""Approximate sizing metrics computed with mergeable sketches in bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from changeflow.contract import FEED_TIME, Contract
from changeflow.functions.times import utc_date
from changeflow.operators.feed import filter_publishable
from changeflow.operators.latency import PERCENTILES
from changeflow.operators.telemetry import PROCESSED, parse_receiver_events

# 2 ** 15 registers give a standard error of about 0.6 percent.
_DISTINCT_SKETCH_BITS = 15


def approx_latency_percentiles(
    telemetry: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate receiver latency percentiles per day and overall (`all`), within `rank_error` of the true rank."""
    latency = col("receiver_latency_ms")
    quantiles = [percent / 100 for percent in PERCENTILES.values()]
    return (
        parse_receiver_events(telemetry, PROCESSED)
        .select(utc_date("time_generated").alias("day"), latency)
        .rollup("day")
        .agg(
            count(latency).alias("sample_count"),
            percentile_approx(latency, quantiles, math.ceil(1 / rank_error)).alias(
                "estimates"
            ),
            F.max(latency).alias("max_ms"),
        )
        .filter(col("sample_count") > 0)
        .select(
            coalesce(col("day").cast("string"), lit("all")).alias("period"),
            "sample_count",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
            "max_ms",
        )
    )


def approx_active_keys(
    feed: DataFrame, contract: Contract, owner_column: str, window_days: int = 7
) -> DataFrame:
    """Estimate distinct changed keys and owners per commit date, and distinct keys over the trailing `window_days`.

    The trailing count merges the daily sketches, so the feed is read once.
    """

    def build_sketch(name: str) -> Column:
        # Hash the values first, because the HLL sketch ignores empty strings.
        return hll_sketch_agg(xxhash64(name), _DISTINCT_SKETCH_BITS)

    def get_current_day_value(value: Column) -> Column:
        return F.max(when(col("age") == 0, value))

    return (
        filter_publishable(feed, contract)
        .groupBy(utc_date(FEED_TIME).alias("day"))
        .agg(
            count("*").alias("messages"),
            build_sketch(contract.key).alias("keys"),
            build_sketch(owner_column).alias("owners"),
        )
        .withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("day", "age").alias("commit_date"))
        .agg(
            get_current_day_value(col("messages")).alias("message_count"),
            get_current_day_value(hll_sketch_estimate("keys")).alias("key_count"),
            get_current_day_value(hll_sketch_estimate("owners")).alias("owner_count"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("trailing_key_count"),
        )
        .filter(col("message_count").isNotNull())
    )


def approx_hot_keys(deliveries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all message keys with at least `min_share` of the traffic. Keys below half that share are never returned.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total, regardless of row order.
    """
    threshold = 0.75 * min_share
    num_counters = math.ceil(100 / min_share)
    top_keys = expr(
        f"approx_top_k(partition_key, {math.ceil(2 / min_share):d}, {num_counters:d})"
    )
    return (
        deliveries.filter(col("partition_key").isNotNull())
        .agg(top_keys.alias("frequent"), count("*").alias("total_count"))
        .select(
            inline("frequent").alias("partition_key", "estimated_count"), "total_count"
        )
        .filter(col("estimated_count") >= threshold * col("total_count"))
    )
