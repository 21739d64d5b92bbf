"""Streaming receiver that validates deliveries, stores each body once, and emits telemetry."""

from __future__ import annotations

import logging
import uuid
from contextlib import ExitStack
from dataclasses import astuple, dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from changeflow.contract import Contract
from changeflow.operators.audit import get_table_records
from changeflow.operators.deliveries import (
    flag_duplicates,
    quarantine,
    validate_deliveries,
)
from changeflow.operators.telemetry import build_telemetry, classify_delivery_outcomes
from changeflow.plans.sizing import estimate_shuffle_partitions
from changeflow.plans.skew import counts_per_key
from changeflow.session import run_concurrently
from changeflow.sources import schemas
from changeflow.sources.audit_store import AuditStore
from changeflow.sources.endpoints import Endpoint, read_deliveries
from changeflow.sources.folders import (
    append_once,
    get_partitioned_size,
    read_appended,
    staged,
)
from changeflow.streaming.runner import DEFAULT_TRIGGER, Consumer

logger = logging.getLogger(__name__)

# Error message substrings that indicate a stopped stream rather than a storage failure.
_CANCELLATION_MARKERS = (
    "SPARK_JOB_CANCELLED",
    "InterruptedException",
    "InterruptedIOException",
    "ClosedByInterrupt",
)


@dataclass(frozen=True)
class ReceiverLocations:
    """Output paths for a receiver. Multiple receivers may share all three."""

    audit: str
    telemetry: str
    quarantine: str

    @classmethod
    def under(cls, base_path: str) -> ReceiverLocations:
        """Return the three table paths under a common base directory."""
        return cls(
            f"{base_path}/audit", f"{base_path}/telemetry", f"{base_path}/quarantine"
        )


def capture_audit(
    validated_df: DataFrame, store: AuditStore, write_id: str
) -> DataFrame:
    """Store the first accepted body for each new audit path and flag other accepted deliveries as `duplicate`.

    Each record stores its write ID, so retrying a write does not flag the original deliveries as duplicates.
    """
    return flag_duplicates(
        validated_df,
        store.add_first_arrivals(validated_df.filter(col("reason").isNull()), write_id),
    )


class Receiver(Consumer):
    """Consumes deliveries into an audit store, a telemetry table and a dead-letter table.

    Deliveries are deduplicated against the audit store, so duplicates are detected however late they arrive.
    Storage errors are recorded in telemetry and re-raised; the batch is retried when the stream restarts.
    """

    def __init__(
        self, spark: SparkSession, contract: Contract, locations: ReceiverLocations
    ) -> None:
        self.store = AuditStore(spark, locations.audit, contract)
        self._spark = spark
        self._contract = contract
        self._locations = locations

    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        header = col("envelope").dropFields("payload")
        validated_df = validate_deliveries(batch_df, self._contract).withColumn(
            "envelope", header
        )
        with ExitStack() as stack:
            try:
                validated_df = stack.enter_context(staged(validated_df))
                outcomes_df = capture_audit(validated_df, self.store, write_id)
            except Exception as error:
                self._report_storage_error(validated_df, write_id, error)
                raise
            run_concurrently(
                self._spark,
                lambda: self.report(outcomes_df, write_id),
                lambda: append_once(
                    quarantine(validated_df), self._locations.quarantine, write_id
                ),
            )

    def report(self, outcomes_df: DataFrame, write_id: str) -> None:
        """Write one telemetry row for each delivery that has a partition."""
        append_once(
            build_telemetry(outcomes_df, current_timestamp()),
            self._locations.telemetry,
            write_id,
        )

    def telemetry(
        self, streaming: bool = False, since: date | None = None
    ) -> DataFrame:
        """Read telemetry as a batch, optionally since a UTC date, or as a stream for monitoring."""
        return read_appended(
            self._spark,
            self._locations.telemetry,
            schemas.TRACED_TELEMETRY,
            streaming,
            since,
        )

    def dead_letters(self, since: date | None = None) -> DataFrame:
        """Read rejected deliveries, optionally since a UTC date."""
        return read_appended(
            self._spark, self._locations.quarantine, schemas.QUARANTINE, since=since
        )

    def outcomes(self) -> DataFrame:
        """Classify each processed delivery as `created`, `duplicate` or `rejected`."""
        return classify_delivery_outcomes(self.telemetry(), self.dead_letters())

    def reported_records(self) -> DataFrame:
        """Return each audit record with its `created_count` (which must be 1) and `duplicate_count`.

        The join shuffles every stored body, so the partition count scales with the size of the tables.
        """
        total_bytes = sum(
            get_partitioned_size(self._spark, path) for path in astuple(self._locations)
        )
        num_partitions = estimate_shuffle_partitions(self._spark, total_bytes)
        count_conditions = {
            f"{outcome}_count": col("outcome") == outcome
            for outcome in ("created", "duplicate")
        }
        counts_df = counts_per_key(
            self.outcomes(),
            "audit_path",
            count_conditions,
            "delivery_id",
            num_partitions,
        )
        records_df = get_table_records(self.store.read(), self._contract)
        if num_partitions:
            records_df = records_df.repartition(num_partitions, "audit_path")
        return (
            records_df.select("audit_path", "event_id", "delivery_id", "body")
            .join(counts_df, "audit_path", "left")
            .fillna(0, list(count_conditions))
        )

    def _report_storage_error(
        self, validated_df: DataFrame, write_id: str, error: Exception
    ) -> None:
        """Write best-effort telemetry for each failed attempt without masking the original error."""
        if any(marker in str(error) for marker in _CANCELLATION_MARKERS):
            return
        failed_df = validated_df.filter(col("reason").isNull()).withColumn(
            "duplicate", lit(None).cast("boolean")
        )
        telemetry_df = build_telemetry(
            failed_df, current_timestamp(), lit(_error_name(error))
        )
        try:
            append_once(
                telemetry_df,
                self._locations.telemetry,
                f"{write_id}-failed-{uuid.uuid4().hex}",
            )
        except Exception:
            logger.exception("could not report the storage error of write %s", write_id)


class DeadLetterSplitter(Consumer):
    """Routes accepted and rejected deliveries to separate tables, for consumers without an audit store."""

    def __init__(
        self,
        spark: SparkSession,
        contract: Contract,
        dead_letter_path: str,
        accepted_path: str,
    ) -> None:
        self._spark = spark
        self._contract = contract
        self._dead_letters = dead_letter_path
        self._accepted = accepted_path

    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        with staged(
            validate_deliveries(batch_df, self._contract).select(
                *batch_df.columns, "reason"
            )
        ) as validated_df:
            append_once(quarantine(validated_df), self._dead_letters, write_id)
            append_once(
                validated_df.filter(col("reason").isNull()).drop("reason"),
                self._accepted,
                write_id,
            )

    def dead_letters(self) -> DataFrame:
        """Read rejected deliveries."""
        return read_appended(self._spark, self._dead_letters, schemas.QUARANTINE)

    def accepted(self, streaming: bool = False) -> DataFrame:
        """Read accepted deliveries, with their partitions resolved, as a batch or a stream."""
        return read_appended(self._spark, self._accepted, schemas.DELIVERIES, streaming)


def receive_stream(
    spark: SparkSession,
    contract: Contract,
    source: Endpoint,
    locations: ReceiverLocations,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a `Receiver` on a source of deliveries."""
    deliveries_df = read_deliveries(spark, source, streaming=True)
    return Receiver(spark, contract, locations).start(
        deliveries_df, checkpoint, trigger
    )


def _error_name(error: Exception) -> str:
    if isinstance(error, Py4JJavaError):
        return error.java_exception.getClass().getSimpleName()
    return type(error).__name__
