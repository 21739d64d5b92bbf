"""The data contract between the publisher of a keyed table and the consumers of its changes."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

# Change types, in the order they are applied to a key within a single commit.
CHANGE_TYPES = (PREIMAGE, DELETE, INSERT, POSTIMAGE)

# Metadata columns that the change feed adds to the table's columns.
FEED_TYPE = "_change_type"
FEED_VERSION = "_commit_version"
FEED_TIME = "_commit_timestamp"

PAYLOAD_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
}

# Operators add these columns alongside the payload, so payload columns cannot use these names.
RESERVED_COLUMNS = frozenset(
    "audit_path body change_type commit_date commit_timestamp commit_version delivery_id envelope errors event_id "
    "expected_path is_valid merge_action outcome reason sink_partition sink_position sink_segment".split()
)


def require_identifier(name: str) -> str:
    """Return `name` if it is safe to use unquoted in SQL, paths and event IDs; otherwise raise ValueError."""
    if not re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain identifier")
    return name


@dataclass(frozen=True)
class Commit:
    """The commit version and timestamp of a batch of changes."""

    version: int
    at: datetime

    def __post_init__(self) -> None:
        if self.version < 0:
            raise ValueError("a commit version cannot be negative")
        if self.at.utcoffset() is None:
            raise ValueError("a commit time needs a time zone")


# Key and commit of the connectivity probe, a synthetic message with no corresponding table row.
PROBE_KEY = "__kafka_smoke__"
PROBE_COMMIT = Commit(0, datetime(2000, 1, 1, tzinfo=UTC))


@dataclass(frozen=True)
class Contract:
    """The identifiers, key and strict schema (no extra fields) of a published table.

    A non-nullable payload field is *required*: receivers reject null, blank or non-finite values.
    `updatable` lists the columns that an update request may set. `created_column` and
    `updated_column`, if given, hold the timestamps of a row's first and latest write.
    """

    source: str
    catalog: str
    schema: str
    table: str
    key: str
    payload: StructType
    publishable: tuple[str, ...] = (INSERT, POSTIMAGE)
    updatable: tuple[str, ...] = ()
    created_column: str | None = None
    updated_column: str | None = None

    def __post_init__(self) -> None:
        for name in (self.catalog, self.schema, self.table, *self.columns):
            require_identifier(name)
        for field in self.payload:
            if field.dataType not in PAYLOAD_TYPES.values():
                raise ValueError(
                    f"column {field.name} must have one of the types {list(PAYLOAD_TYPES)}"
                )
            if field.name.startswith("_") or field.name.lower() in RESERVED_COLUMNS:
                raise ValueError(f"the column name {field.name} is reserved")
        for name in (self.key, *self.updatable, *self.stamp_columns):
            if name not in self.columns:
                raise ValueError(f"{name} is not a payload column")
        if not self.publishable or not set(self.publishable) <= set(CHANGE_TYPES):
            raise ValueError(f"publishable must name some of {CHANGE_TYPES}")

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Contract:
        """Build a contract from parsed JSON, where `payload` is a list of {name, type, nullable}."""
        fields = [
            StructField(
                column["name"],
                PAYLOAD_TYPES[column["type"]],
                column.get("nullable", False),
            )
            for column in config["payload"]
        ]
        tuple_options = {
            name: tuple(config[name])
            for name in ("publishable", "updatable")
            if name in config
        }
        return cls(**{**config, **tuple_options, "payload": StructType(fields)})

    @property
    def columns(self) -> list[str]:
        """The table's columns, in payload order."""
        return self.payload.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.columns if name != self.key]

    @property
    def stamp_columns(self) -> list[str]:
        """The created and updated columns, which are set from the write timestamp."""
        return [name for name in (self.created_column, self.updated_column) if name]

    @property
    def time_columns(self) -> list[str]:
        """The columns of timestamp type."""
        return [
            field.name for field in self.payload if field.dataType == TimestampType()
        ]

    @property
    def required_columns(self) -> list[str]:
        """The non-nullable columns."""
        return [field.name for field in self.payload if not field.nullable]

    def ensure_required(self, *names: str) -> None:
        """Raise ValueError unless all given columns are required, for jobs that partition or group by them."""
        if optional_columns := sorted(set(names) - set(self.required_columns)):
            raise ValueError(
                f"{optional_columns} must be required columns of {self.table}"
            )

    @property
    def feed_schema(self) -> StructType:
        """The schema of the table's change feed."""
        return self.row_schema(
            **{
                FEED_TYPE: StringType(),
                FEED_VERSION: LongType(),
                FEED_TIME: TimestampType(),
            }
        )

    def row_schema(self, **extra: DataType) -> StructType:
        """Return the table's fields followed by `extra`, all nullable so invalid rows can be read and reported."""
        column_types = {field.name: field.dataType for field in self.payload} | extra
        return StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )

    @property
    def audit_prefix(self) -> str:
        """The audit path prefix shared by all of the table's events."""
        return f"events/{self.catalog}/{self.schema}/{self.table}/"

    def day_folder(self, commit_date: date) -> str:
        """Return the partition directory for events committed on the given date."""
        return self.audit_prefix + commit_date.isoformat().replace("-", "/")

    @property
    def probe_id(self) -> str:
        """The event ID of the connectivity probe."""
        return f"{self.table}-{PROBE_KEY}-v0-{INSERT}"
