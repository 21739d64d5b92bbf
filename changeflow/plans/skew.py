"""Skew-resistant aggregations, joins and sorts that avoid sending all rows of a hot key to one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from changeflow.plans.reuse import materialize
from changeflow.plans.settings import BROADCAST_BYTES, HOT_KEY_ROWS, salt_count

_ROW_OVERHEAD_BYTES = 64
_COPIES_PER_CHUNK = 10_000

# Number of frequent-items sketch counters per salt bucket. The total is capped at Spark's limit.
_COUNTERS_PER_SALT = 16
_MAX_COUNTERS = 1_000_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ascending `order_by`. With partial aggregation, tasks emit one row per key."""
    value_columns = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_columns), struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_row")).select(*keys, "_row.*")


def counts_per_key(
    df: DataFrame,
    key: str,
    conditions: Mapping[str, Column],
    spread_by: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Count the rows per key that match each named condition, using `num_partitions` or the session default.

    Spark does no partial aggregation before an explicit repartition, so in that case keys are salted by `spread_by`.
    """
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    if num_partitions is None:
        return df.groupBy(key).agg(*count_exprs)
    return (
        df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_partitions)))
        .repartition(num_partitions, key, "_salt")
        .groupBy(key, "_salt")
        .agg(*count_exprs)
        .repartition(num_partitions, key)
        .groupBy(key)
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def descending_sort_key(column: Column | str) -> Column:
    """Return a sort key that reverses the order of an integer column. Unlike negation, it cannot overflow."""
    return bitwise_not(column)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to one with few rows per key, salting each hot key in proportion to its row count.

    Hot keys in `df` are detected eagerly with a sketch; if there are none, this is a plain join. Otherwise the
    salt is derived from the `spread_by` columns and the input partition ID, which spreads exact duplicates and
    is stable across task retries. `how` must be `inner`, `left`, `left_semi` or `left_anti`.
    """
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    hot_keys_df = _find_hot_keys(df.select(key_hash.alias("_key_hash")))
    if hot_keys_df is None:
        return df.join(lookup_df, list(keys), how)

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.withColumn("_key_hash", key_hash).join(
            broadcast(hot_keys_df), "_key_hash", "left"
        )
        return joined_df.select(*input_df.columns, salt.alias("_salt"))

    num_salts = coalesce("_salts", lit(1))
    salted_df = add_salt(
        df, pmod(xxhash64(spark_partition_id(), *spread_by), num_salts)
    )
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table, broadcasting it if it is small enough and falling back to `salted_join` otherwise.

    The lookup table is materialized eagerly, and its measured size is compared with the session's `BROADCAST_BYTES`.
    """
    lookup_df = materialize(lookup_df)
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.value(
        df.sparkSession
    ):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, spread_by, how)


def sort_with_duplicates(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort a DataFrame that may contain many identical rows, which a plain sort would send to a single task.

    Duplicates are counted, redistributed in chunks and expanded again with an index that serves as the tiebreaker.
    """
    start = col("_first")
    num_copies = col("_copies")
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first", explode(sequence(lit(1), num_copies, lit(_COPIES_PER_CHUNK)))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *df.columns
        )
        .withColumn(
            "_copy",
            explode(
                sequence(start, least(start + (_COPIES_PER_CHUNK - 1), num_copies))
            ),
        )
        .orderBy(*order_by, xxhash64("_copy", *df.columns))
        .select(*df.columns)
    )


def _find_hot_keys(key_hashes_df: DataFrame) -> DataFrame | None:
    """Return the hash and salt bucket count (`_salts`) of each hot key, or None if there are no hot keys.

    A hot key must exceed a quarter of the average partition's rows, so there are at most `salt_count` of them. This
    bounds the broadcast size and lets a frequent-items sketch find them without shuffling the keys.
    """
    spark = key_hashes_df.sparkSession
    num_salts = salt_count(spark)
    capacity = min(_COUNTERS_PER_SALT * num_salts, _MAX_COUNTERS)
    sketch = call_function(
        "approx_top_k", col("_key_hash"), lit(min(num_salts, capacity)), lit(capacity)
    )
    row_count, frequent_items = key_hashes_df.agg(F.count("*"), sketch).first()
    threshold = max(HOT_KEY_ROWS.value(spark), row_count / num_salts)
    hot_key_counts = {
        key_hash: count for key_hash, count in frequent_items if count > threshold
    }
    if not hot_key_counts:
        return None
    rows_per_salt = sum(hot_key_counts.values()) / num_salts
    salts_per_key = [
        math.ceil(count / rows_per_salt) for count in hot_key_counts.values()
    ]
    return spark.createDataFrame(
        pa.table({"_key_hash": list(hot_key_counts), "_salts": salts_per_key})
    )
