"""Scale shuffle partitions with input size. Spark coalesces small partitions but does not add more on its own."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from changeflow.plans.settings import PARTITION_BYTES
from changeflow.session import set_defaults

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_shuffle_partitions(spark: SparkSession, size: int) -> int | None:
    """Return the shuffle partition count for `size` bytes of files, or None if the session setting is sufficient."""
    num_partitions = math.ceil(size / PARTITION_BYTES.value(spark))
    return (
        num_partitions
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


@contextmanager
def sized_shuffles(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily set AQE's initial partition count from `estimate_shuffle_partitions`, unless already configured.

    Each stream runs its micro-batches in its own session, so concurrent streams do not affect each other.
    """
    num_partitions = estimate_shuffle_partitions(spark, size)
    added_keys = (
        set_defaults(spark, {_INITIAL_PARTITIONS: str(num_partitions)})
        if num_partitions
        else []
    )
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
