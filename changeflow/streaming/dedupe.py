"""Event deduplication, either within a time horizon or against a permanent ledger."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, shiftright
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changeflow.contract import Contract
from changeflow.functions.times import elapsed_ms, time_bucket
from changeflow.operators.deliveries import (
    filter_accepted_deliveries,
    message_columns,
    get_earliest_deliveries,
    only_deliveries,
)
from changeflow.plans.reuse import materialize
from changeflow.sources.endpoints import Endpoint, publish_once, read_deliveries
from changeflow.sources.first_write_table import WRITE_ID, InsertIfAbsentTable
from changeflow.sources.folders import staged
from changeflow.streaming.runner import DEFAULT_TRIGGER, Consumer

DEDUPE_HORIZON = timedelta(hours=24)

# Each ledger partition holds 2 ** bits consecutive commit versions.
_VERSION_FOLDER_BITS = 16

_SEEN_EVENTS_SCHEMA = (
    "event_id string, commit_version bigint, passed_at timestamp, period bigint"
)


class Deduplicator(Consumer):
    """Forwards accepted messages to a sink, dropping IDs already forwarded within `horizon` of their `enqueued_time`.

    Seen IDs are stored in one partition per horizon, and a batch reads only its own and adjacent time partitions.
    Older partitions are never read again and can be expired. A watermark would also bound the state, but it would
    drop first deliveries from a lagging broker partition. This approach never drops a message for being late.
    """

    def __init__(
        self,
        spark: SparkSession,
        contract: Contract,
        sink: Endpoint,
        state_path: str,
        horizon: timedelta = DEDUPE_HORIZON,
    ) -> None:
        self._contract = contract
        self._sink = sink
        self._seconds = horizon.total_seconds()
        self._passed = InsertIfAbsentTable(
            spark,
            state_path,
            StructType.fromDDL(_SEEN_EVENTS_SCHEMA),
            ["event_id", "period"],
            "period",
        )

    def apply(self, batch: DataFrame, write_id: str) -> None:
        accepted = filter_accepted_deliveries(batch, self._contract).select(
            "event_id",
            "envelope.commit_version",
            "enqueued_time",
            "sequence_number",
            "delivery_id",
            *message_columns(),
        )
        period = time_bucket("enqueued_time", self._seconds)
        with staged(accepted) as messages:
            first_deliveries = materialize(
                get_earliest_deliveries(messages, "event_id", "commit_version")
            )
            candidates = self._passed.near(
                first_deliveries.withColumn(
                    "period", explode(sequence(period - 1, period + 1))
                )
            )
            seen_events = candidates.filter(
                col(WRITE_ID) != write_id
            ).withColumnRenamed("event_id", "passed_id")
            within_horizon = (
                F.abs(elapsed_ms("passed_at", "enqueued_time")) < 1000 * self._seconds
            )
            new_events = materialize(
                first_deliveries.join(
                    seen_events,
                    (col("event_id") == col("passed_id")) & within_horizon,
                    "left_anti",
                )
            )
            self._passed.add(
                new_events.withColumns(
                    {"passed_at": col("enqueued_time"), "period": period}
                ),
                write_id,
            )
            publish_once(only_deliveries(messages, new_events), self._sink, write_id)


def dedupe_stream(
    spark: SparkSession,
    contract: Contract,
    source: Endpoint,
    sink: Endpoint,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    horizon: timedelta = DEDUPE_HORIZON,
) -> StreamingQuery:
    """Start a `Deduplicator`. Its state is stored in the checkpoint folder so the two stay in sync across restarts."""
    deduplicator = Deduplicator(spark, contract, sink, f"{checkpoint}/passed", horizon)
    return deduplicator.start(
        read_deliveries(spark, source, streaming=True), checkpoint, trigger
    )


def with_version_folder(events: DataFrame) -> DataFrame:
    """Add the ledger partition column `version_folder`, derived from `commit_version`."""
    return events.withColumn(
        "version_folder", shiftright("commit_version", _VERSION_FOLDER_BITS)
    )


class EventLedger:
    """A permanent record of the events a consumer has processed, partitioned by commit version range.

    Unlike a watermark, the ledger never evicts old IDs or drops late first deliveries. It keeps no state in
    memory and checks each batch only against the version ranges in that batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._table: InsertIfAbsentTable | None = None

    def admit(self, events: DataFrame, write_id: str) -> DataFrame:
        """Record unseen events and return the rows inserted by this write.

        Each input row must have a unique `event_id` and the corresponding `commit_version`.
        """
        entries = with_version_folder(events)
        if self._table is None:
            self._table = InsertIfAbsentTable(
                self._spark, self._path, entries.schema, ["event_id"], "version_folder"
            )
        return self._table.add(entries, write_id).select(*events.columns)
