"""Table aggregates that can be maintained incrementally from the change feed alone.

Functions that accept `previous` merge new changes into their own result from other batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    sort_array,
    struct,
    typeof,
    when,
    window,
)

from changeflow.contract import INSERT, POSTIMAGE
from changeflow.functions.checks import null_as_false
from changeflow.functions.wire import format_shortest_double
from changeflow.plans.skew import descending_sort_key

AMOUNT_TYPE = "decimal(38,6)"

# Values below this limit can be summed over a trillion rows without overflowing `AMOUNT_TYPE`.
_MAX_AMOUNT = 1e20

# At or above this magnitude, older JVMs may format a double with extra digits, which a cast to decimal would keep.
_AMOUNT_REFORMAT_THRESHOLD = 1e15

# Exact sums of doubles are stored as one integer digit sum per place in base 2 ** bits. A double spans three places.
_DIGIT_BITS = 30
_LOWEST_PLACE = -30

# Digit sums are scaled down by this many bits while they are combined, to avoid overflow.
_HEADROOM_BITS = 64


def compute_net_totals(
    changes: DataFrame, group_key: str, value: str, previous: DataFrame | None = None
) -> DataFrame:
    """Compute the net change in row count and in the exact sum of `value` per group, from deduplicated changes.

    Inserts and post-images add; deletes and pre-images subtract. Each value uses its shortest decimal
    representation, rounded to six decimal places. Non-finite or oversized values are skipped and counted.
    """
    sign = when(col("change_type").isin(INSERT, POSTIMAGE), 1).otherwise(-1)
    is_summable = null_as_false(F.abs(value) < _MAX_AMOUNT)
    double_value = col(value).cast("double")
    needs_reformat = (typeof(value) == "double") & (
        F.abs(double_value) >= _AMOUNT_REFORMAT_THRESHOLD
    )
    amount = (
        when(~is_summable, lit(0).cast(AMOUNT_TYPE))
        .when(needs_reformat, format_shortest_double(double_value).cast(AMOUNT_TYPE))
        .otherwise(col(value).cast(AMOUNT_TYPE))
    )
    deltas = changes.withColumn("_amount", amount).select(
        group_key,
        lit(1).alias("change_count"),
        sign.alias("row_delta"),
        when(sign > 0, col("_amount")).otherwise(-col("_amount")).alias("value_delta"),
        (~is_summable).cast("int").alias("skipped_count"),
    )
    if previous is not None:
        deltas = deltas.unionByName(previous)
    return deltas.groupBy(group_key).agg(
        *(F.sum(name).alias(name) for name in deltas.columns[1:])
    )


def assign_sliding_windows(
    events: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Return one row per event and sliding window containing its `commit_timestamp`, adding `window_start`."""
    return events.withColumn(
        "window_start",
        window("commit_timestamp", window_duration, slide_duration)["start"],
    )


def compute_window_statistics(
    windowed: DataFrame, group_key: str, value: str, previous: DataFrame | None = None
) -> DataFrame:
    """Compute the event count and the min, max and mean of the finite `value` per window and group.

    `value_sum` holds the exact sum, so the mean neither overflows nor depends on the order or batching of events.
    """
    keys = ["window_start", group_key]
    double_value = col(value).cast("double")
    bounds = (double_value.alias(name) for name in ("min_value", "max_value"))
    partials = windowed.select(
        *keys,
        lit(1).alias("event_count"),
        *bounds,
        _split_into_digits(double_value).alias("value_sum"),
    )
    if previous is not None:
        partials = partials.union(previous.select(*partials.columns))
    min_max_aggs = (
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    return (
        partials.select("*", posexplode("value_sum").alias("_index", "_term"))
        .groupBy(*keys, col("_term.place").alias("_place"))
        .agg(
            F.sum(when(col("_index") == 0, col("event_count"))).alias("event_count"),
            *min_max_aggs,
            F.sum("_term.digit").alias("digit"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("event_count").alias("event_count"),
            *min_max_aggs,
            sort_array(
                collect_list(struct(col("_place").alias("place"), "digit")), False
            ).alias("value_sum"),
        )
        .select(
            *keys,
            "event_count",
            "min_value",
            "max_value",
            _exact_mean().alias("mean_value"),
            "value_sum",
        )
    )


def build_index_documents(
    df: DataFrame, key: str, group_key: str, label: str, value: str
) -> DataFrame:
    """Build one document per `group_key` with its row count, distinct labels and latest row by `commit_version`."""
    latest_fields = struct(
        col(key).alias("latest_key"),
        col(value).alias("latest_value"),
        col("commit_version").alias("latest_version"),
    )
    return (
        df.groupBy(group_key)
        .agg(
            count("*").alias("row_count"),
            array_join(sort_array(collect_set(label)), ",").alias("labels"),
            min_by(
                latest_fields, struct(descending_sort_key("commit_version"), key)
            ).alias("newest"),
        )
        .select(group_key, "row_count", "labels", "newest.*")
    )


def _split_into_digits(value: Column) -> Column:
    """Decompose a double into three (place, signed digit) terms in base `2 ** _DIGIT_BITS`."""
    highest_place = greatest(
        floor(log2(F.abs(value)) / _DIGIT_BITS), lit(_LOWEST_PLACE)
    )
    remainder = value / F.pow(2.0, highest_place * _DIGIT_BITS)
    terms = []
    for i in range(3):
        terms.append(
            struct(
                (highest_place - i).alias("place"),
                remainder.cast("bigint").cast("decimal(38,0)").alias("digit"),
            )
        )
        remainder = remainder % 1.0 * 2.0**_DIGIT_BITS
    return array(*terms)


def _exact_mean() -> Column:
    """Compute the mean, summing from the highest place so large terms cancel before small ones are lost to rounding."""

    def add_term(acc: Column, term: Column) -> Column:
        return acc + term["digit"].cast("double") * F.pow(
            2.0, term["place"] * _DIGIT_BITS - _HEADROOM_BITS
        )

    mean = (
        aggregate("value_sum", lit(0.0), add_term)
        / col("event_count")
        * 2.0**_HEADROOM_BITS
    )
    return greatest("min_value", least("max_value", mean))
