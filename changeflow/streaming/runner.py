"""Helpers for starting streaming queries, and the base class for `foreachBatch` consumers."""

from __future__ import annotations

import json
import re
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changeflow.session import set_defaults
from changeflow.sources.endpoints import Endpoint
from changeflow.sources.folders import Folder

TRIGGER_SECONDS = 5
DEFAULT_TRIGGER = f"{TRIGGER_SECONDS} seconds"

# Alternative to a trigger interval: process all available data, then stop.
AVAILABLE_NOW = "available-now"

_ROCKSDB_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for streams started in this context, unless the session overrides it."""
    added_keys = set_defaults(
        spark,
        {
            f"spark.sql.streaming.stateStore.{key}": value
            for key, value in _ROCKSDB_CONFIG.items()
        },
    )
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def configure_stream_writer(
    writer: DataStreamWriter, checkpoint: str, trigger: str, name_prefix: str
) -> DataStreamWriter:
    """Set the checkpoint location, trigger and query name. `trigger` is an interval or `AVAILABLE_NOW`.

    The query name shown in logs and metrics is `name_prefix` plus a hash of the checkpoint path, which is stable
    across restarts and distinguishes queries with the same prefix.
    """
    if not checkpoint:
        raise ValueError("a stream needs a checkpoint folder to resume from")
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif re.fullmatch("[0-9]+ (millisecond|second|minute|hour)s?", trigger):
        writer = writer.trigger(processingTime=trigger)
    else:
        raise ValueError(
            f"the trigger must be an interval such as {DEFAULT_TRIGGER!r}, or {AVAILABLE_NOW!r}"
        )
    return writer.queryName(
        f"{name_prefix}-{zlib.crc32(checkpoint.encode()):08x}"
    ).option("checkpointLocation", checkpoint)


def start_append_stream(
    stream_df: DataFrame,
    sink: Endpoint,
    checkpoint: str,
    trigger: str,
    name_prefix: str = "Appender",
) -> StreamingQuery:
    """Start a streaming query that appends rows to a sink."""
    writer = configure_stream_writer(
        stream_df.writeStream.format(sink.format).options(**sink.write_options),
        checkpoint,
        trigger,
        name_prefix,
    )
    with state_on_disk(stream_df.sparkSession):
        return writer.toTable(sink.table) if sink.table else writer.start()


class Consumer(ABC):
    """Base class for applying a stream to target tables one micro-batch at a time.

    Spark replays the last batch after a failure, so `apply` must be idempotent for a given write ID.
    The write ID includes the checkpoint's query ID, because batch IDs restart at 0 with a new checkpoint.
    """

    output_mode = "append"

    @abstractmethod
    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        """Update the target tables with one micro-batch of the output of `prepare`."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before `foreachBatch`, where Spark can maintain state across batches."""
        return stream_df

    def start(
        self, stream_df: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Consume a stream, resuming from this consumer's own checkpoint."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                Folder(stream_df.sparkSession, checkpoint).read_text("metadata")
            )["id"]
            self.apply(batch_df, f"{query_id}-{batch_id}")

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(apply_batch)
        )
        with state_on_disk(stream_df.sparkSession):
            return configure_stream_writer(
                writer, checkpoint, trigger, type(self).__name__
            ).start()

    def catch_up(self, stream_df: DataFrame, checkpoint: str) -> None:
        """Process all data available since the checkpoint and block until the query terminates."""
        self.start(stream_df, checkpoint, AVAILABLE_NOW).awaitTermination()
