"""Builders for small test tables of the vehicle-signal deployment."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.queries.fleet import SIGNALS, TABLE_SCHEMAS

NOON = datetime(2026, 3, 5, 12, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after `NOON`."""
    return NOON + timedelta(seconds=seconds)


def signal(key: str = "s-1", value: float = 12.5, **overrides: object) -> dict:
    """Build a source table row."""
    row = {
        "signal_id": key,
        "vehicle_id": "VAN-1",
        "signal_type": "coolant_temp",
        "signal_value": value,
    }
    return row | {"event_timestamp": at(-60), "updated_at": at(-1)} | overrides


def change(
    key: str = "s-1",
    version: int = 42,
    kind: str = "insert",
    time: datetime = NOON,
    **overrides,
) -> dict:
    """Build a change feed row."""
    return signal(key, **overrides) | {
        "_change_type": kind,
        "_commit_version": version,
        "_commit_timestamp": time,
    }


def event_id(row: Mapping) -> str:
    """Return the event ID of a change feed row."""
    return f"vehicle_signals-{row['signal_id']}-v{row['_commit_version']}-{row['_change_type']}"


def get_audit_path(row: Mapping) -> str:
    """Return the audit path of a change feed row."""
    return f"{SIGNALS.audit_prefix}{row['_commit_timestamp']:%Y/%m/%d}/{event_id(row)}.json"


def format_wire_timestamp(time: datetime) -> str:
    """Format a timestamp for messages: ISO 8601 in UTC with millisecond precision."""
    return (
        time.astimezone(UTC).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )


def make_envelope(row: Mapping) -> dict:
    """Build the message envelope of a change feed row as a dictionary."""
    payload = {
        name: (
            format_wire_timestamp(row[name])
            if name in SIGNALS.time_columns
            else row[name]
        )
        for name in SIGNALS.columns
    }
    return {
        "event_id": event_id(row),
        "source": SIGNALS.source,
        "catalog": SIGNALS.catalog,
        "schema": SIGNALS.schema,
        "table": SIGNALS.table,
        "primary_key": row["signal_id"],
        "change_type": row["_change_type"],
        "commit_version": row["_commit_version"],
        "commit_timestamp": format_wire_timestamp(row["_commit_timestamp"]),
        "payload": payload,
    }


def body(row: Mapping | None = None, **members: object) -> str:
    """Serialize a change feed row's envelope as compact JSON, overriding the given members."""
    return json.dumps(
        make_envelope(row or change()) | members,
        separators=(",", ":"),
        ensure_ascii=False,
    )


def make_delivery(
    delivery_id: int, content: str | bytes | None, **overrides: object
) -> dict:
    """Build a delivery on partition 0, deriving its sequence number, offset and enqueued time from `delivery_id`."""
    return {
        "delivery_id": delivery_id,
        "partition_key": "s-1",
        "body": content.encode() if isinstance(content, str) else content,
        "partition_id": "0",
        "partition_context": None,
        "sequence_number": delivery_id,
        "broker_offset": str(100 * delivery_id),
        "enqueued_time": at(delivery_id),
    } | overrides


def record(row: Mapping, **overrides: object) -> dict:
    """Build the audit record of a change feed row."""
    return {
        "audit_path": get_audit_path(row),
        "body": body(row),
        "created_at": row["_commit_timestamp"],
    } | overrides


def make_telemetry_row(name: str, time: datetime, **props: str | None) -> dict:
    """Build a telemetry row."""
    return {"time_generated": time, "event_name": name, "props": props}


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from rows, using the schema of a deployment table or a DDL string."""
    return spark.createDataFrame(_to_arrow_table(table_or_ddl, rows))


def collect(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a DataFrame as dictionaries with UTC timestamps, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist(maps_as_pydicts="strict")


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect the values of one column, sorted by the `order_by` columns."""
    return [row[name] for row in collect(df, *order_by)]


def append_parquet_file(
    directory: Path, table_or_ddl: str, rows: Iterable[Mapping]
) -> None:
    """Atomically add a Parquet file to a directory, so a running stream never reads a partial file."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_or_ddl, rows), directory / "_landing")
    (directory / "_landing").rename(directory / f"{uuid.uuid4().hex}.parquet")


def write_tables(directory: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every deployment table and return the directory. Tables missing from `tables` are written empty."""
    for name in TABLE_SCHEMAS:
        append_parquet_file(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def _to_arrow_table(table_or_ddl: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = TABLE_SCHEMAS.get(table_or_ddl, table_or_ddl)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type))
