"""Convert change rows to keyed messages without a shuffle, for both batch and streaming DataFrames.

The publisher does no validation: invalid rows are published as is, and the receiver rejects and reports them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, inline, lit, struct
from pyspark.sql.types import DoubleType

from changeflow.contract import FEED_TIME, FEED_TYPE, FEED_VERSION, Contract
from changeflow.functions.wire import to_wire_json
from changeflow.operators.feed import filter_publishable, with_event_id


def build_envelopes(feed: DataFrame, contract: Contract) -> DataFrame:
    """Add `event_id` and the ten-field `envelope` struct, with the full row as its payload."""
    envelope = struct(
        "event_id",
        lit(contract.source).alias("source"),
        lit(contract.catalog).alias("catalog"),
        lit(contract.schema).alias("schema"),
        lit(contract.table).alias("table"),
        col(contract.key).cast("string").alias("primary_key"),
        col(FEED_TYPE).alias("change_type"),
        col(FEED_VERSION).cast("bigint").alias("commit_version"),
        col(FEED_TIME).alias("commit_timestamp"),
        struct(*contract.columns).alias("payload"),
    )
    return with_event_id(feed, contract).withColumn("envelope", envelope)


def encode_messages(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each envelope to a JSON `value` with its primary key as `key`, retaining the `keep` columns."""
    payload_schema = envelopes.schema["envelope"].dataType["payload"].dataType
    double_columns = {
        field.name: col(f"envelope.payload.{field.name}")
        for field in payload_schema
        if field.dataType == DoubleType()
    }
    return envelopes.select(
        *keep,
        col("envelope.primary_key").alias("key"),
        to_wire_json(col("envelope"), double_columns).alias("value"),
    )


def build_change_messages(
    feed: DataFrame, contract: Contract, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one message per publishable feed row."""
    return encode_messages(
        build_envelopes(filter_publishable(feed, contract), contract), keep
    )


def build_compact_messages(
    feed: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Build one flat message per feed row of any type, for consumers that need no envelope or full row."""
    double_columns = {
        name: col(name)
        for name in columns
        if feed.schema[name].dataType == DoubleType()
    }
    return feed.select(
        col(key).cast("string").alias("key"),
        to_wire_json(struct(*columns), double_columns).alias("value"),
    )


def rename_message_columns(messages: DataFrame) -> DataFrame:
    """Rename `key` and `value` to the report column names `message_key` and `message_value`."""
    return messages.withColumnsRenamed({"key": "message_key", "value": "message_value"})


def describe_messages(messages: DataFrame) -> DataFrame:
    """Extract `event_id` and `commit_version` from published messages and apply the report column names."""
    header = from_json("value", "event_id string, commit_version bigint")
    return rename_message_columns(
        messages.select(inline(array(header)), *messages.columns)
    )
