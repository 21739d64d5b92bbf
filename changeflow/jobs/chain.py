"""End-to-end pipeline from change feed to reconciled audit store, in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, from_json, inline, lit, when

from changeflow.contract import FEED_TIME, FEED_TYPE, Contract
from changeflow.functions.times import utc_date
from changeflow.operators.feed import filter_publishable
from changeflow.operators.reconcile import with_capture_time
from changeflow.operators.telemetry import get_processed_events
from changeflow.sources.endpoints import Endpoint, read_changes, subscribe
from changeflow.streaming.publisher import publish_stream
from changeflow.streaming.receiver import Receiver, ReceiverLocations
from changeflow.streaming.runner import AVAILABLE_NOW

_COUNT_NAMES = ("message", "captured", "duplicate", "rejected", "missing")


def run_pipeline(
    spark: SparkSession, contract: Contract, source: Endpoint, output_dir: str
) -> DataFrame:
    """Publish a change feed to a file sink, consume it from that sink, and reconcile the message counts.

    Messages, tables and checkpoints are stored in `output_dir`. Subsequent runs process only new data.
    """
    batched_source = source.in_batches(spark)
    sink = Endpoint(f"{output_dir}/messages")
    publish_stream(
        spark,
        contract,
        batched_source,
        sink,
        f"{output_dir}/checkpoints/publisher",
        AVAILABLE_NOW,
    ).awaitTermination()
    receiver = Receiver(spark, contract, ReceiverLocations.under(output_dir))
    messages_df = subscribe(
        spark, sink.using_all_cores(spark).in_batches(spark), streaming=True
    )
    receiver.catch_up(messages_df, f"{output_dir}/checkpoints/receiver")
    return reconcile_message_counts(
        read_changes(spark, source, contract), receiver, contract
    )


def reconcile_message_counts(
    feed_df: DataFrame, receiver: Receiver, contract: Contract
) -> DataFrame:
    """Count feed messages, their outcomes and missing events by commit date and change type.

    The message, captured, duplicate and rejected counts each come from a separate table, so
    `message = captured + duplicate + rejected` is an independent check rather than true by construction.
    """
    header = from_json(
        col("body").cast("string"), "commit_timestamp timestamp, change_type string"
    )
    capture_status = when(col("stored_at").isNull(), "missing").otherwise("captured")
    sent_df = filter_publishable(feed_df, contract).select(
        FEED_TIME, FEED_TYPE, lit("message")
    )
    capture_status_df = with_capture_time(
        feed_df, receiver.store.read(), contract
    ).select("commit_timestamp", "change_type", capture_status)
    duplicates_df = get_processed_events(receiver.telemetry()).filter("duplicate")
    return (
        sent_df.toDF("commit_timestamp", "change_type", "counted")
        .union(capture_status_df)
        .union(
            duplicates_df.select("commit_timestamp", "change_type", lit("duplicate"))
        )
        .union(receiver.dead_letters().select(inline(array(header)), lit("rejected")))
        .groupBy(utc_date("commit_timestamp").alias("commit_date"), "change_type")
        .agg(
            *(
                count_if(col("counted") == name).alias(f"{name}_count")
                for name in _COUNT_NAMES
            )
        )
    )
