"""Streaming jobs that publish and archive a table's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from changeflow.contract import FEED_TIME, Contract
from changeflow.functions.times import utc_date
from changeflow.operators.envelopes import build_change_messages
from changeflow.sources.endpoints import Endpoint, read_changes
from changeflow.streaming.runner import (
    DEFAULT_TRIGGER,
    configure_stream_writer,
    start_append_stream,
)


def publish_stream(
    spark: SparkSession,
    contract: Contract,
    source: Endpoint,
    sink: Endpoint,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Publish each eligible change as a keyed envelope, with at-least-once delivery and no state or shuffle.

    Restarting from the same checkpoint publishes the changes that arrived since the last run, if any.
    """
    locations = [
        location.rstrip("/")
        for location in (source.path, source.table, sink.path, sink.table, checkpoint)
        if location
    ]
    if len(set(locations)) < len(locations):
        raise ValueError("source, sink and checkpoint must be different places")
    feed = read_changes(spark, source, contract, streaming=True)
    return start_append_stream(
        build_change_messages(feed, contract),
        sink,
        checkpoint,
        trigger,
        f"Publisher-{contract.table}",
    )


def archive_changes(
    spark: SparkSession,
    contract: Contract,
    source: Endpoint,
    archive_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Archive each change feed row exactly once, partitioned by commit date, to keep it beyond broker retention."""
    feed = read_changes(spark, source, contract, streaming=True).withColumn(
        "commit_date", utc_date(FEED_TIME)
    )
    writer = feed.writeStream.format("parquet").partitionBy("commit_date")
    return configure_stream_writer(
        writer, checkpoint, trigger, f"Archiver-{contract.table}"
    ).start(archive_path)


def read_archive(
    spark: SparkSession, contract: Contract, archive_path: str
) -> DataFrame:
    """Read the archived change feed rows with their `commit_date`."""
    return spark.read.schema(
        contract.feed_schema.add("commit_date", DateType())
    ).parquet(archive_path)
