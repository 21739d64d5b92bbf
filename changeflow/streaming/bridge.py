"""Routes broker messages to a dedicated queue for each downstream application."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from changeflow.contract import FEED_TYPE, Contract
from changeflow.functions.text import safe_folder_name
from changeflow.operators.deliveries import (
    ARRIVAL_ORDER,
    get_earliest_deliveries,
    only_deliveries,
    quarantine,
    validate_deliveries,
)
from changeflow.operators.routing import with_matching_rule
from changeflow.plans.ordered import (
    POSITION,
    total,
    with_position,
    with_preceding_aggregates,
)
from changeflow.plans.reuse import materialize
from changeflow.sources import schemas
from changeflow.sources.endpoints import Endpoint, read_deliveries
from changeflow.sources.folders import (
    append_partitioned_once,
    append_once,
    read_appended,
    staged,
)
from changeflow.sources.upsert_table import UpsertTable
from changeflow.streaming.dedupe import EventLedger
from changeflow.streaming.runner import DEFAULT_TRIGGER, Consumer

QUEUED_MESSAGE_SCHEMA = (
    "subscriber string, event_id string, delivery_id bigint, session_id string, session_position bigint, "
    "message_value string"
)

_SESSION_KEY_COLUMNS = ["subscriber", "session_id"]


class QueueBridge(Consumer):
    """Routes the first valid delivery of each event to every subscriber with a matching rule.

    Each subscriber has a folder under `queues_path`. Its messages are grouped into sessions by the payload column
    `session_column` and numbered from 1 in arrival order. See `route_subscriptions` for `rules` and `accepts`.
    Rejected deliveries are written to `dead_letter_path` and do not block processing.
    """

    def __init__(
        self,
        contract: Contract,
        rules: DataFrame,
        accepts: Callable[[Column], Column],
        session_column: str,
        queues_path: str,
        dead_letter_path: str,
    ) -> None:
        contract.ensure_required(session_column)
        self._spark = rules.sparkSession
        self._contract = contract
        self._rules = rules
        self._accepts = accepts
        self._session = session_column
        self._queues = f"{queues_path}/messages"
        self._dead_letters = dead_letter_path
        self._ledger = EventLedger(self._spark, f"{queues_path}/routed")
        lengths_schema = "subscriber string, session_id string, length bigint"
        self._lengths = UpsertTable(
            self._spark, f"{queues_path}/sessions", lengths_schema, _SESSION_KEY_COLUMNS
        )

    def follow(
        self, source: Endpoint, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start a streaming query that routes deliveries from `source`."""
        return self.start(
            read_deliveries(self._spark, source, streaming=True), checkpoint, trigger
        )

    def apply(self, batch: DataFrame, write_id: str) -> None:
        with staged(
            validate_deliveries(batch, self._contract).drop("audit_path")
        ) as validated:
            append_once(quarantine(validated), self._dead_letters, write_id)
            accepted = validated.filter(
                col("reason").isNull() & (col("event_id") != self._contract.probe_id)
            )
            first_deliveries = materialize(
                get_earliest_deliveries(accepted, "event_id", "envelope.commit_version")
            )
            new_events = self._ledger.admit(
                first_deliveries.select("event_id", "commit_version", "delivery_id"),
                write_id,
            )
            new_deliveries = only_deliveries(accepted, new_events)
            numbered = materialize(self._number(self._route(new_deliveries)))
            bodies = new_deliveries.select(
                "delivery_id",
                "event_id",
                col("body").cast("string").alias("message_value"),
            )
            # Force a sort-merge join: compressed bodies can appear small enough to broadcast when they are not.
            joined = numbered.join(bodies.hint("merge"), "delivery_id")
            messages = joined.withColumn("queue", safe_folder_name(col("subscriber")))
            append_partitioned_once(messages, self._queues, write_id, by="queue")
        # Update session lengths last so a retried batch assigns the same positions in queues it has not yet written.
        self._lengths.upsert(
            numbered.groupBy(*_SESSION_KEY_COLUMNS).agg(
                F.max("session_position").alias("length")
            ),
            write_id,
        )

    def read(self) -> DataFrame:
        """Return the messages in all queues."""
        return read_appended(self._spark, self._queues, QUEUED_MESSAGE_SCHEMA)

    def dead_letters(self) -> DataFrame:
        """Return the deliveries rejected so far."""
        return read_appended(self._spark, self._dead_letters, schemas.QUARANTINE)

    def _route(self, deliveries: DataFrame) -> DataFrame:
        """Return one row per delivery and matching subscriber, without the message body."""
        change_type = col("envelope.change_type").alias(FEED_TYPE)
        arrival = struct(*ARRIVAL_ORDER).alias("_arrival")
        changes = deliveries.select("envelope.payload.*", change_type, arrival)
        matches = with_matching_rule(changes, self._rules, self._accepts, ["_arrival"])
        session_id = col(self._session).cast("string").alias("session_id")
        return matches.select("_rule.subscriber", session_id, "_arrival.*").distinct()

    def _number(self, routed: DataFrame) -> DataFrame:
        """Assign session positions using a running total seeded with each session's stored length."""
        positioned = with_position(
            routed, [*_SESSION_KEY_COLUMNS, *ARRIVAL_ORDER]
        ).withColumn("length", lit(1).cast("bigint"))
        stored_lengths = self._lengths.find(positioned).withColumn(
            POSITION, lit(-1).cast("bigint")
        )
        increments = positioned.unionByName(stored_lengths, allowMissingColumns=True)
        return (
            with_preceding_aggregates(
                increments, _SESSION_KEY_COLUMNS, [POSITION], {"ahead": total("length")}
            )
            .filter(col(POSITION) >= 0)
            .select(
                *_SESSION_KEY_COLUMNS,
                "delivery_id",
                (col("ahead") + 1).alias("session_position"),
            )
        )
