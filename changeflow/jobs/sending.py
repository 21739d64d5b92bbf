"""Jobs that publish messages outside the live stream: probes, snapshots, replays and fan-out."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from changeflow.contract import (
    FEED_TYPE,
    FEED_VERSION,
    INSERT,
    PROBE_COMMIT,
    PROBE_KEY,
    Commit,
    Contract,
)
from changeflow.functions.checks import first_true_name
from changeflow.functions.compact_json import compact_ascii
from changeflow.functions.text import safe_folder_name
from changeflow.functions.times import timestamp_literal
from changeflow.functions.wire import format_wire_timestamp
from changeflow.operators.audit import find_redrive_messages, replay_events
from changeflow.operators.envelopes import (
    build_envelopes,
    build_change_messages,
    encode_messages,
)
from changeflow.operators.feed import as_changes, deduplicate_feed, rename_feed_columns
from changeflow.operators.ordering import assign_sink_positions
from changeflow.operators.routing import route_subscriptions
from changeflow.operators.validation import validate_bodies
from changeflow.plans.reuse import materialize
from changeflow.sources.endpoints import Endpoint, publish_batch
from changeflow.sources.folders import write_filed, write_json_once

SEGMENT_MESSAGES = 100_000


def send_probe(
    spark: SparkSession,
    contract: Contract,
    values: Mapping[str, object],
    sink: Endpoint,
) -> None:
    """Test a sink by publishing one insert at version 0. `values` supplies the non-key, non-timestamp columns.

    The message is deterministic, so repeated probes produce a single audit record.
    """
    row = {name: PROBE_COMMIT.at for name in contract.time_columns} | {
        contract.key: PROBE_KEY,
        **values,
    }
    probe = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in row.items())
    )
    publish_batch(
        build_change_messages(
            as_changes(probe, INSERT, contract, PROBE_COMMIT), contract
        ),
        sink,
    )


def publish_snapshot(
    table: DataFrame,
    contract: Contract,
    commit: Commit,
    sink: Endpoint,
    handover_dir: str,
) -> None:
    """Bootstrap a new subscriber by publishing every row as an insert at the table's current commit.

    Once all rows are published, a JSON file in `handover_dir` records the version after which streaming starts.
    """
    publish_batch(
        build_change_messages(as_changes(table, INSERT, contract, commit), contract),
        sink,
    )
    metadata = table.sparkSession.range(1, numPartitions=1).select(
        lit(contract.table).alias("table"),
        lit(commit.version).alias("snapshot_version"),
        format_wire_timestamp(timestamp_literal(commit.at)).alias("snapshot_time"),
    )
    write_json_once(metadata, f"{handover_dir}/version-{commit.version}.json")


def republish_versions(
    archive: DataFrame, contract: Contract, versions: range, sink: Endpoint
) -> None:
    """Republish the deduplicated events in a version range, in the same format as the live publisher."""
    changes = deduplicate_feed(
        archive.filter(col(FEED_VERSION).between(versions.start, versions.stop - 1)),
        contract,
    )
    publish_batch(build_change_messages(changes, contract), sink)


def replay_requested(
    requests: DataFrame, audit: DataFrame, contract: Contract, sink: Endpoint
) -> DataFrame:
    """Publish the stored body of each requested event that exists and is valid. Return a result per request."""
    results = materialize(replay_events(requests, audit, contract))
    publish_batch(results.filter(col("status") == "replayed"), sink)
    return results


def replay_supplied(
    envelopes: DataFrame, contract: Contract, sink: Endpoint
) -> DataFrame:
    """Validate each supplied `body`, such as a corrected dead letter, and publish valid ones by primary key.

    Returns the remaining columns plus a `status`: `replayed` (with `event_id`, `key` and `value`) or `invalid` (with
    `reason`). Each message is its envelope serialised as compact ASCII JSON. Duplicates are not removed.
    """
    is_valid = col("reason").isNull()
    results = materialize(
        validate_bodies(envelopes.drop("reason", "event_id"), contract)
        .withColumns(
            {
                "status": first_true_name({"replayed": is_valid}, "invalid"),
                "event_id": when(is_valid, col("envelope.event_id")),
                "key": when(is_valid, col("envelope.primary_key")),
                "value": compact_ascii(
                    when(is_valid, col("body").cast("string")), col("envelope")
                ),
            }
        )
        .drop("body", "envelope")
    )
    publish_batch(results.filter(is_valid), sink)
    return results


def redrive_abandoned(
    deliveries: DataFrame,
    telemetry: DataFrame,
    audit: DataFrame,
    contract: Contract,
    sink: Endpoint,
) -> DataFrame:
    """Republish and return the valid messages that a receiver abandoned after storage failures."""
    messages = materialize(
        find_redrive_messages(deliveries, telemetry, audit, contract)
    )
    publish_batch(messages, sink)
    return messages


def publish_ordered(
    feed: DataFrame,
    contract: Contract,
    path: str,
    num_partitions: int,
    segment_messages: int = SEGMENT_MESSAGES,
) -> DataFrame:
    """Write deduplicated events to a new file sink, keeping each key's messages ordered within one partition.

    Each partition is a sequence of segment files, each written by a single task in `sink_position` order.
    """
    position_cols = ["sink_partition", "sink_segment", "sink_position"]
    sorted_changes = (
        assign_sink_positions(feed, contract, num_partitions)
        .withColumn("sink_segment", expr(f"sink_position div {segment_messages:d}"))
        .repartition("sink_partition", "sink_segment")
        .sortWithinPartitions(*position_cols)
    )
    messages = build_change_messages(sorted_changes, contract, keep=position_cols)
    messages.write.partitionBy("sink_partition", "sink_segment").parquet(path)
    return feed.sparkSession.read.schema(messages.schema).parquet(path)


def fan_out(
    feed: DataFrame,
    rules: DataFrame,
    contract: Contract,
    predicate: Callable[[Column], Column],
    path: str,
) -> DataFrame:
    """Route events with `route_subscriptions` and write their envelopes to `path`, partitioned by subscriber."""
    envelopes = build_envelopes(
        route_subscriptions(feed, rules, contract, predicate), contract
    )
    messages = encode_messages(
        envelopes,
        keep=["subscriber", "event_id", FEED_TYPE, "rule_count", "first_rule_id"],
    )
    output_df = rename_feed_columns(messages).withColumn(
        "subscription", safe_folder_name(col("subscriber"))
    )
    return write_filed(output_df, path, "subscription")
