"""Filter and sample rows by id, without shuffling text when the id set is small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, crc32, row_number, xxhash64

from changeflow.llm.tasks import unique_column_name
from changeflow.plans.reuse import materialize
from changeflow.plans.skew import lookup_join

# Extra rows so that sampling variance does not leave a group short when the sample size is small.
_OVERSAMPLE_ROWS = 50


def exclude_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose `key` is null or not in the single-column DataFrame `ids`."""
    # Join on a copy of the key to preserve the column order.
    join_key = unique_column_name(df, "id")
    return lookup_join(
        df.withColumn(join_key, col(key)),
        ids.toDF(join_key),
        [join_key],
        [join_key],
        "left_anti",
    ).drop(join_key)


def sample_by_hash(
    df: DataFrame, key: str, size: int, group: Column | None = None
) -> DataFrame:
    """Sample up to `size` rows per `group`, or from the whole table, by a hash of `key`, independent of row order.

    Each group is prefiltered to about twice that size, which bounds the rows a task must rank for any group size.
    Groups smaller than `size` are returned in full.
    """
    hashed = df.withColumn("_draw", xxhash64(key) / 2.0**64 + 0.5)
    key_hash = col("_draw")
    n_candidates = 2 * size + _OVERSAMPLE_ROWS
    if group is None:
        candidates = hashed.filter(key_hash * df.count() <= n_candidates)
        return materialize(
            candidates.orderBy(key_hash, *df.columns).limit(size).select(*df.columns)
        )
    hashed = hashed.withColumn("_group", group)
    group_sizes = hashed.groupBy("_group").agg(count("*").alias("_rows"))
    candidates = lookup_join(hashed, group_sizes, ["_group"], [key]).filter(
        key_hash * col("_rows") <= n_candidates
    )
    rank = row_number().over(
        Window.partitionBy("_group").orderBy(key_hash, *df.columns)
    )
    return materialize(
        candidates.withColumn("_rank", rank)
        .filter(col("_rank") <= size)
        .select(*df.columns)
    )


def hash_fold(key: str, n_folds: int) -> Column:
    """Assign a fold deterministically across runs and engines: the CRC-32 of the key as a string, modulo `n_folds`."""
    return crc32(col(key).cast("string")) % n_folds
