"""End-to-end acceptance test: set up a new deployment, run requests through it, and verify every change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by

from changeflow.contract import POSTIMAGE, Contract
from changeflow.functions.checks import first_true_name
from changeflow.jobs.sending import replay_requested
from changeflow.jobs.setup import prepare_source
from changeflow.jobs.tables import run_requests
from changeflow.operators.audit import diff_audit_sets, get_table_records
from changeflow.operators.decoding import parse_envelopes
from changeflow.operators.deliveries import get_latest_rejection_reasons
from changeflow.operators.feed import distinct_events
from changeflow.operators.proofs import PASSED
from changeflow.operators.reconcile import (
    content_differences,
    find_leaked_changes,
    placement_violations,
)
from changeflow.operators.telemetry import get_processed_events
from changeflow.sources.endpoints import Endpoint, read_changes, subscribe
from changeflow.sources.folders import write_table
from changeflow.streaming.publisher import publish_stream
from changeflow.streaming.receiver import Receiver, ReceiverLocations
from changeflow.streaming.runner import AVAILABLE_NOW

_COUNT_COLUMNS = ["record_count", "created_count", "duplicate_count"]


def run_acceptance(
    requests_df: DataFrame,
    contract: Contract,
    table: str,
    output_dir: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Set up `table`, apply the requests, publish, receive, restart while idle, and replay every stored update.

    All output is written under the new `output_dir`. Returns the `evidence` table, with one verdict per applied
    request. Raises if the table is in use, the restart changed the audit store, or a pre-image was stored.
    """
    spark = requests_df.sparkSession
    checkpoint_dir = f"{output_dir}/checkpoints"
    locations = {
        "location": f"{output_dir}/table",
        "schema_location": f"{output_dir}/schema",
    }
    prepare_source(
        spark,
        contract,
        table,
        f"{checkpoint_dir}/publisher",
        table_format=table_format,
        **locations,
    )
    receipts_df = run_requests(
        spark.table(table), requests_df, contract, 1, f"{output_dir}/commits"
    )
    spark.read.parquet(f"{output_dir}/commits/table").write.insertInto(table)

    source, live_sink, replay_sink = (
        Endpoint(f"{output_dir}/{name}")
        for name in ("commits/changes", "messages", "replays")
    )
    receiver = Receiver(spark, contract, ReceiverLocations.under(output_dir))

    def receive(sink: Endpoint, checkpoint_name: str) -> None:
        receiver.catch_up(
            subscribe(spark, sink.in_batches(spark), streaming=True),
            f"{checkpoint_dir}/{checkpoint_name}",
        )

    def publish_and_receive() -> DataFrame:
        batched_source = source.in_batches(spark)
        publish_stream(
            spark,
            contract,
            batched_source,
            live_sink,
            f"{checkpoint_dir}/publisher",
            AVAILABLE_NOW,
        ).awaitTermination()
        receive(live_sink, "receiver")
        return receiver.store.read()

    # Each DataFrame is a snapshot of the files that were in the store when it was read.
    captured_df = publish_and_receive()
    after_restart_df = publish_and_receive()
    if not diff_audit_sets(captured_df, after_restart_df, contract).isEmpty():
        raise RuntimeError(
            "restarting the publisher on an idle source changed the audit store"
        )

    updates_df = get_table_records(captured_df, contract).filter(
        col("event_id").endswith(f"-{POSTIMAGE}")
    )
    replay_requested(
        updates_df.select(col("delivery_id").alias("replay_id"), "event_id"),
        captured_df,
        contract,
        replay_sink,
    )
    receive(replay_sink, "replay_receiver")

    feed_df = read_changes(spark, source, contract)
    if not find_leaked_changes(feed_df, receiver.store.read(), contract).isEmpty():
        raise RuntimeError("a change that must not be published was stored")
    return write_table(
        _build_verdicts(receipts_df, feed_df, receiver, contract),
        f"{output_dir}/evidence",
    )


def _build_verdicts(
    receipts_df: DataFrame, feed_df: DataFrame, receiver: Receiver, contract: Contract
) -> DataFrame:
    records_df = (
        get_table_records(receiver.store.read(), contract)
        .groupBy("event_id")
        .agg(
            count("*").alias("record_count"),
            F.min("audit_path").alias("first_path"),
            min_by("body", "audit_path").alias("body"),
        )
    )
    telemetry_counts_df = (
        get_processed_events(receiver.telemetry())
        .groupBy("event_id")
        .agg(
            count_if(~col("duplicate")).alias("created_count"),
            count_if("duplicate").alias("duplicate_count"),
        )
    )
    joined_df = (
        distinct_events(feed_df, contract)
        .join(
            receipts_df.select(
                "request_id", col("expected_event_id").alias("event_id")
            ),
            "event_id",
        )
        .join(records_df, "event_id", "left")
        .join(telemetry_counts_df, "event_id", "left")
        .join(get_latest_rejection_reasons(receiver.dead_letters()), "event_id", "left")
        .fillna(0, _COUNT_COLUMNS)
    )
    failure_conditions = {
        **placement_violations(),
        "content": content_differences(contract) != "",
        "not_created_once": col("created_count") != 1,
        "no_duplicate_seen": (col("change_type") == POSTIMAGE)
        & (col("duplicate_count") == 0),
    }
    return parse_envelopes(joined_df, contract).select(
        "request_id",
        "event_id",
        "change_type",
        "commit_version",
        first_true_name(failure_conditions, PASSED).alias("verdict"),
        col("refusal").alias("reason"),
        col("first_path").alias("audit_path"),
        "body",
        *_COUNT_COLUMNS,
    )
