"""Consumers that maintain the latest state per key: a replica, a search index and a key order tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StringType

from changeflow.contract import DELETE, Contract
from changeflow.functions.checks import null_as_false
from changeflow.operators.aggregates import build_index_documents
from changeflow.operators.deliveries import ARRIVAL_ORDER, filter_accepted_deliveries
from changeflow.operators.feed import get_latest_changes
from changeflow.operators.ordering import track_key_order
from changeflow.operators.replicas import get_latest_state
from changeflow.plans.reuse import cached, materialize
from changeflow.sources.folders import (
    append_once,
    create_empty_dataframe,
    read_appended,
)
from changeflow.sources.upsert_table import UpsertTable
from changeflow.streaming.runner import Consumer

LABELLED_MESSAGE_SCHEMA = (
    "delivery_id bigint, event_id string, primary_key string, commit_version bigint, "
    "highest_before bigint, order_status string"
)


class Replica(Consumer):
    """Maintains a table replica from deliveries. A row is replaced only by a higher commit version."""

    def __init__(self, spark: SparkSession, contract: Contract, path: str) -> None:
        schema = contract.row_schema(commit_version=LongType(), delivery_id=LongType())
        self._rows = UpsertTable(spark, path, schema, [contract.key])
        self._contract = contract

    def seed(self, snapshot: DataFrame) -> None:
        """Initialize from a snapshot with a `commit_version` per row. No-op if the replica has been written to."""
        if self._rows.is_new():
            self._rows.upsert(
                snapshot.withColumn("delivery_id", lit(None).cast("bigint")), "seed"
            )

    def apply(self, batch: DataFrame, write_id: str) -> None:
        key = self._contract.key
        accepted = filter_accepted_deliveries(batch, self._contract)
        with cached(
            get_latest_state(accepted, self._contract, ARRIVAL_ORDER)
        ) as incoming:
            existing = self._rows.find(incoming).select(
                key, col("commit_version").alias("_held")
            )
            updates = incoming.join(existing, key, "left").filter(
                ~null_as_false(col("_held") >= col("commit_version"))
            )
            self._rows.upsert(updates, write_id)

    def read(self) -> DataFrame:
        """Return the current rows with their commit version and source delivery ID."""
        return self._rows.read()


class SearchIndex(Consumer):
    """Maintains a search index from the change feed, with one document per `owner` that has active rows.

    The latest change per key, including deletes, is stored alongside the index so that late or duplicate rows
    cannot restore stale state. Active rows are also indexed by owner, so a batch reads and rebuilds only the
    documents of affected owners.
    """

    def __init__(
        self,
        spark: SparkSession,
        contract: Contract,
        path: str,
        owner: str,
        label: str,
        value: str,
    ) -> None:
        contract.ensure_required(owner)
        self._contract = contract
        self._owner = owner
        self._label = label
        self._value = value
        state_schema = contract.row_schema(
            change_type=StringType(), commit_version=LongType()
        )
        self._state_columns = state_schema.fieldNames()
        self._states = UpsertTable(
            spark, f"{path}/states", state_schema, [contract.key]
        )
        self._members = UpsertTable(
            spark,
            f"{path}/members",
            state_schema,
            [owner, contract.key],
            found_by=[owner],
        )
        self._index = UpsertTable(
            spark,
            f"{path}/documents",
            self._documents(create_empty_dataframe(spark, state_schema)).schema,
            [owner],
        )

    def apply(self, batch: DataFrame, write_id: str) -> None:
        incoming = materialize(
            get_latest_changes(batch, self._contract).select(*self._state_columns)
        )
        existing = self._states.find(incoming)
        latest_changes = materialize(
            get_latest_changes(incoming.union(existing), self._contract)
        )
        affected_owners = (
            latest_changes.unionByName(existing).select(self._owner).distinct()
        )
        self._members.upsert(
            latest_changes.filter(col("change_type") != DELETE),
            write_id,
            replacing=existing,
        )
        self._index.upsert(
            self._documents(self._members.find(affected_owners)),
            write_id,
            replacing=affected_owners,
        )
        # Update the state table last so a retried batch still sees the previous owner of each key.
        self._states.upsert(latest_changes, write_id)

    def read(self) -> DataFrame:
        """Return the current documents."""
        return self._index.read()

    def _documents(self, active_rows: DataFrame) -> DataFrame:
        return build_index_documents(
            active_rows, self._contract.key, self._owner, self._label, self._value
        )


class KeyOrderTracker(Consumer):
    """Labels deliveries with `track_key_order`, retaining each key's highest version indefinitely.

    State is stored in a table because keyed streaming state would send all of a hot key's rows in a batch to one task.
    """

    def __init__(self, spark: SparkSession, contract: Contract, path: str) -> None:
        self._spark = spark
        self._contract = contract
        self._labelled = f"{path}/labelled"
        self._highest = UpsertTable(
            spark,
            f"{path}/highest",
            "primary_key string, commit_version bigint",
            ["primary_key"],
        )

    def apply(self, batch: DataFrame, write_id: str) -> None:
        accepted = filter_accepted_deliveries(batch, self._contract)
        versions = accepted.select(
            *ARRIVAL_ORDER,
            "event_id",
            "envelope.primary_key",
            "envelope.commit_version",
        )
        with cached(versions) as messages:
            stored_versions = self._highest.find(messages)
            # Write the labels before updating the state so a retried batch is not compared against itself.
            append_once(
                track_key_order(messages, stored_versions), self._labelled, write_id
            )
            all_versions = messages.select(*stored_versions.columns).union(
                stored_versions
            )
            max_versions = all_versions.groupBy("primary_key").agg(
                F.max("commit_version").alias("commit_version")
            )
            self._highest.upsert(max_versions, write_id)

    def read(self) -> DataFrame:
        """Return the messages labelled so far."""
        return read_appended(self._spark, self._labelled, LABELLED_MESSAGE_SCHEMA)
