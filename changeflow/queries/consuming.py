"""Consumer queries that build replicas, indexes, totals, dashboards and alerts from change events."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, from_json, inline

from changeflow.jobs import tables
from changeflow.jobs.models import detect_value_anomalies
from changeflow.operators import packing, replicas
from changeflow.queries.fleet import CURRENT_COMMIT, SIGNALS, FleetTables, rule_accepts
from changeflow.sources.endpoints import Endpoint, read_messages
from changeflow.sources.folders import create_scratch_folder, write_table
from changeflow.streaming.bridge import QueueBridge
from changeflow.streaming.dedupe import dedupe_stream
from changeflow.streaming.mirrors import KeyOrderTracker, Replica, SearchIndex
from changeflow.streaming.runner import AVAILABLE_NOW
from changeflow.streaming.tallies import CommitDigest, NetTotals, WindowDashboard

ALERT_TRAINING_END = datetime(2026, 3, 8, tzinfo=UTC)
REBUILD_AS_OF = datetime(2026, 3, 10, tzinfo=UTC)
QUEUE_BATCH_BYTES = 65_536


def upsert_replica_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivery stream into the replica and return each row with the delivery that last wrote it."""
    fleet = FleetTables(spark, folder)
    work_dir = create_scratch_folder(spark)
    replica = Replica(spark, SIGNALS, f"{work_dir}/replica")
    replica.seed(fleet.read("signal_replica"))
    fleet.deliver(replica, work_dir)
    return replica.read()


def merge_changes_into_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Write a new copy of the replica with the feed's newer inserts, updates and deletes applied."""
    fleet = FleetTables(spark, folder)
    merged_df = replicas.merge_feed(fleet.read("signal_replica"), fleet.feed, SIGNALS)
    return write_table(merged_df, f"{create_scratch_folder(spark)}/replica")


def rebuild_state_from_audit(
    spark: SparkSession, folder: str, as_of: datetime = REBUILD_AS_OF
) -> DataFrame:
    """Rebuild a point-in-time snapshot of the table using only the audit store."""
    state_df = replicas.state_from_audit(
        FleetTables(spark, folder).read("audit_records", costly=True), SIGNALS, as_of
    )
    return write_table(state_df, f"{create_scratch_folder(spark)}/replica")


def reconcile_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Report keys that differ between the replica and source table, and whether the feed has newer changes for them."""
    fleet = FleetTables(spark, folder)
    return replicas.reconcile_replica(
        fleet.read("signal_replica"), fleet.read("vehicle_signals"), fleet.feed, SIGNALS
    )


def resync_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corrective changes needed to sync the replica with the source table after applying the feed."""
    fleet = FleetTables(spark, folder)
    replica_df = fleet.read("signal_replica")
    source_df = fleet.read("vehicle_signals")
    return tables.resync_replica(
        replica_df,
        fleet.feed,
        source_df,
        SIGNALS,
        CURRENT_COMMIT,
        create_scratch_folder(spark),
    )


def bridge_to_queues_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Route matching events to each subscriber's queue, deduplicated and sequenced per vehicle session."""
    fleet = FleetTables(spark, folder)
    work_dir = create_scratch_folder(spark)
    rules_df = fleet.read("subscription_rules")
    bridge = QueueBridge(
        SIGNALS,
        rules_df,
        rule_accepts,
        "vehicle_id",
        f"{work_dir}/queues",
        f"{work_dir}/dead_letters",
    )
    for source in fleet.arrivals(work_dir):
        bridge.follow(
            source, f"{work_dir}/checkpoint", AVAILABLE_NOW
        ).awaitTermination()
    return bridge.read()


def dedupe_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each event reaches the sink after deduplicating by event ID with one day of state retention."""
    work_dir = create_scratch_folder(spark)
    sink = Endpoint(f"{work_dir}/messages")
    for source in FleetTables(spark, folder).arrivals(work_dir):
        dedupe_stream(
            spark, SIGNALS, source, sink, f"{work_dir}/checkpoint", AVAILABLE_NOW
        ).awaitTermination()
    id_fields = from_json(
        "value",
        "event_id string, primary_key string, change_type string, commit_version bigint",
    )
    emitted_df = read_messages(spark, sink).select(inline(array(id_fields)))
    return emitted_df.groupBy(*emitted_df.columns).agg(
        count("*").alias("emitted_count")
    )


def track_key_order_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each accepted delivery as an advance, repeat or stale relative to its key's highest prior version."""
    work_dir = create_scratch_folder(spark)
    tracker = KeyOrderTracker(spark, SIGNALS, f"{work_dir}/order")
    FleetTables(spark, folder).deliver(tracker, work_dir)
    return tracker.read()


def commit_digest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return one change notification per commit, with the number of changed rows."""
    work_dir = create_scratch_folder(spark)
    digest = CommitDigest(spark, SIGNALS, f"{work_dir}/digest")
    digest.catch_up(
        FleetTables(spark, folder).stream("signal_changes"), f"{work_dir}/checkpoint"
    )
    return digest.read()


def vehicle_index_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build a search index with one current document for each vehicle that has a non-deleted signal."""
    work_dir = create_scratch_folder(spark)
    index = SearchIndex(
        spark,
        SIGNALS,
        f"{work_dir}/index",
        owner="vehicle_id",
        label="signal_type",
        value="signal_value",
    )
    index.catch_up(
        FleetTables(spark, folder).stream("signal_changes"), f"{work_dir}/checkpoint"
    )
    return index.read().withColumnsRenamed(
        {
            "row_count": "signal_count",
            "labels": "signal_types",
            "latest_key": "latest_signal_id",
        }
    )


def signal_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net change in row count and total value per signal type since the start of the feed."""
    work_dir = create_scratch_folder(spark)
    totals = NetTotals(
        spark, SIGNALS, f"{work_dir}/totals", group="signal_type", value="signal_value"
    )
    totals.catch_up(
        FleetTables(spark, folder).stream("signal_changes"), f"{work_dir}/checkpoint"
    )
    return totals.read()


def signal_dashboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute value statistics per signal type over one-hour windows that slide every 15 minutes."""
    work_dir = create_scratch_folder(spark)
    dashboard = WindowDashboard(
        spark,
        SIGNALS,
        f"{work_dir}/dashboard",
        group="signal_type",
        value="signal_value",
    )
    FleetTables(spark, folder).deliver(dashboard, work_dir)
    return dashboard.read().drop("value_sum")


def pack_message_batches(
    spark: SparkSession, folder: str, limit: int = QUEUE_BATCH_BYTES
) -> DataFrame:
    """Pack each partition's messages, in order, into batches for a queue with a batch size limit."""
    return packing.pack_message_batches(
        FleetTables(spark, folder).read("deliveries"), limit
    )


def learn_signal_alerts(
    spark: SparkSession, folder: str, train_before: datetime = ALERT_TRAINING_END
) -> DataFrame:
    """Fit a normal range per signal type on readings before `train_before` and score later readings against it."""
    feed_df = FleetTables(spark, folder).feed
    model_path = f"{create_scratch_folder(spark)}/ranges"
    return detect_value_anomalies(
        feed_df, SIGNALS, "signal_type", "signal_value", train_before, model_path
    )
