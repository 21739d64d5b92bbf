"""Test hash-based sampling with a bounded sample size."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col, when

from changeflow.llm.selection import sample_by_hash
from tests.event_log import recorded


def test_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    df = spark.range(50_000).withColumn(
        "kind", when(col("id") < 7, "rare").otherwise("common")
    )
    first_sample, second_sample = (
        sample_by_hash(df.repartition(num_partitions), "id", 20, col("kind")).collect()
        for num_partitions in (2, 5)
    )
    assert Counter(row.kind for row in first_sample) == {"common": 20, "rare": 7}
    assert sorted(first_sample) == sorted(second_sample)


def test_ungrouped_sample_matches_single_group_sample_and_avoids_join(spark, tmp_path):
    df = spark.range(50_000, numPartitions=3)
    with recorded(spark, tmp_path) as metrics:
        ungrouped_sample = sample_by_hash(df, "id", 20).collect()
    assert not [step for step in metrics.steps if "Join" in step or "Cartesian" in step]
    assert sorted(ungrouped_sample) == sorted(
        sample_by_hash(df, "id", 20, col("id") >= 0).collect()
    )
    assert sample_by_hash(df.filter("id < 7"), "id", 20).count() == 7
