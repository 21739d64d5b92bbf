"""Data contract, tables and query parameters for the vehicle-signal deployment."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from changeflow.contract import Commit, Contract
from changeflow.jobs.evidence import Deployment
from changeflow.operators.deliveries import (
    filter_accepted_deliveries,
    validate_deliveries,
)
from changeflow.operators.routing import equals, starts_with, within
from changeflow.sources import schemas
from changeflow.sources.backlog import iter_backlog_slices
from changeflow.sources.endpoints import Endpoint, read_deliveries
from changeflow.streaming.runner import Consumer

# Source metadata and payload schema shared by every envelope in the deployment.
SIGNALS = Contract(
    source="azure-databricks",
    catalog="poc_notifications",
    schema="main",
    table="vehicle_signals",
    key="signal_id",
    payload=StructType(
        [
            StructField("signal_id", StringType(), False),
            StructField("vehicle_id", StringType(), False),
            StructField("signal_type", StringType(), False),
            StructField("signal_value", DoubleType(), False),
            StructField("event_timestamp", TimestampType(), False),
            StructField("updated_at", TimestampType(), False),
        ]
    ),
    updatable=("signal_value",),
    created_column="event_timestamp",
    updated_column="updated_at",
)

# Payload values for the connectivity probe.
PROBE_VALUES = {
    "vehicle_id": "connectivity-probe",
    "signal_type": "connectivity",
    "signal_value": 0.0,
}

# The current commit of `vehicle_signals` and the commit assigned to its next write.
CURRENT_COMMIT = Commit(10_000_000, datetime(2026, 3, 16, tzinfo=UTC))
NEXT_COMMIT = Commit(10_000_001, datetime(2026, 3, 17, tzinfo=UTC))

_READING_SCHEMA = (
    "signal_id string, vehicle_id string, signal_type string, signal_value double"
)

TABLE_SCHEMAS: dict[str, StructType | str] = {
    "signal_changes": SIGNALS.feed_schema,
    "vehicle_signals": SIGNALS.row_schema(),
    "signal_replica": SIGNALS.row_schema(commit_version=LongType()),
    "signal_imports": f"import_id bigint, {_READING_SCHEMA}, event_timestamp string, updated_at string",
    "change_requests": f"request_id bigint, requested_at timestamp, change_mode string, {_READING_SCHEMA}",
    "deliveries": schemas.DELIVERIES,
    "audit_records": schemas.AUDIT_OBJECTS,
    "audit_listing": schemas.AUDIT_LISTING,
    "receiver_telemetry": schemas.TELEMETRY,
    "replay_requests": schemas.REPLAY_REQUESTS,
    "publisher_restarts": schemas.RESTARTS,
    "subscription_rules": (
        "rule_id bigint, subscriber string, change_type string, signal_type string, vehicle_prefix string, "
        "min_value double, max_value double"
    ),
}


class FleetTables:
    """Reader for the deployment's tables, each stored at `{folder}/{name}.parquet` as a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def source(self, name: str, costly: bool = False) -> Endpoint:
        """Return a table's endpoint. Set `costly` to use all cores when every row will be parsed or encoded."""
        endpoint = Endpoint(f"{self._folder}/{name}.parquet").in_batches(self._spark)
        return endpoint.using_all_cores(self._spark) if costly else endpoint

    def read(self, name: str, costly: bool = False) -> DataFrame:
        """Read a table with its declared schema."""
        return self.source(name, costly).read(self._spark, TABLE_SCHEMAS[name])

    def stream(self, name: str, costly: bool = False) -> DataFrame:
        """Stream a table with its declared schema in size-limited micro-batches, with no ordering guarantee."""
        return self.source(name, costly).read(
            self._spark, TABLE_SCHEMAS[name], streaming=True
        )

    def arrivals(self, work_dir: str) -> Iterator[Endpoint]:
        """Iterate over the deliveries in arrival order using `iter_backlog_slices`, for order-sensitive streams."""
        source = Endpoint(f"{self._folder}/deliveries.parquet").using_all_cores(
            self._spark
        )
        return iter_backlog_slices(self._spark, source, f"{work_dir}/inbox")

    def deliver(self, consumer: Consumer, work_dir: str) -> None:
        """Stream all deliveries to a consumer in arrival order, checkpointing under `work_dir`."""
        for source in self.arrivals(work_dir):
            consumer.catch_up(
                read_deliveries(self._spark, source, streaming=True),
                f"{work_dir}/checkpoint",
            )

    @property
    def deployment(self) -> Deployment:
        """The input tables for the acceptance checks."""
        return Deployment(
            target=self._folder,
            feed=self.feed,
            deliveries=self.read("deliveries", costly=True),
            audit=self.read("audit_records", costly=True),
            telemetry=self.telemetry,
            restarts=self.read("publisher_restarts"),
            replays=self.read("replay_requests"),
        )

    @property
    def feed(self) -> DataFrame:
        """The source table's change feed."""
        return self.read("signal_changes")

    @property
    def audit(self) -> DataFrame:
        """The records in the audit store."""
        return self.read("audit_records")

    @property
    def telemetry(self) -> DataFrame:
        """The receiver's telemetry log."""
        return self.read("receiver_telemetry")

    @property
    def screened(self) -> DataFrame:
        """All deliveries, each with its rejection reason, if any."""
        return validate_deliveries(self.read("deliveries", costly=True), SIGNALS)

    @property
    def accepted(self) -> DataFrame:
        """The deliveries that have a partition and a valid body."""
        return filter_accepted_deliveries(self.read("deliveries", costly=True), SIGNALS)


def rule_accepts(rule: Column) -> Column:
    """Return a predicate that is true when a signal matches a `subscription_rules` row."""
    return (
        equals(col("signal_type"), rule["signal_type"])
        & starts_with(col("vehicle_id"), rule["vehicle_prefix"])
        & within(col("signal_value"), rule["min_value"], rule["max_value"])
    )
