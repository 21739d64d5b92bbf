"""Session settings for tuning partitioning, batching and joins. None of them affects query results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer Spark config entry with a default value."""

    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size of a lookup table for a broadcast join.
BROADCAST_BYTES = Setting("spark.changeflow.broadcastBytes", 32 << 20)

# Join keys with at most this many rows are never salted.
HOT_KEY_ROWS = Setting("spark.changeflow.hotKeyRows", 1000)

# Each block of sorted rows spans 2 ** bits consecutive values of the leading sort column.
BLOCK_BITS = Setting("spark.changeflow.blockBits", 13)

# Target micro-batch size when streaming a file backlog. Limits reprocessing after a failure.
BATCH_BYTES = Setting("spark.changeflow.batchBytes", 16 << 30)

# Target row group size for staged batches. A row group is the smallest unit that a task can read.
ROW_GROUP_BYTES = Setting("spark.changeflow.rowGroupBytes", 8 << 20)

# Shuffles of staged or stored data get at least one partition per this many bytes of input files.
PARTITION_BYTES = Setting("spark.changeflow.partitionBytes", 32 << 20)


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets for hot keys, sized to give each shuffle partition a few."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
