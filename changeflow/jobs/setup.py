"""Prepare and validate a source table and its publisher's checkpoint folder before startup."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from changeflow.contract import Contract, require_identifier
from changeflow.functions.text import SAFE_KEY_PATTERN
from changeflow.operators.extracts import profile_keys
from changeflow.sources.folders import Folder


class SetupReport(NamedTuple):
    """A table's row and key counts, and the resulting setup `status`."""

    row_count: int
    invalid_key_count: int
    distinct_key_count: int
    status: str


class SetupRefused(RuntimeError):
    """Raised when the state of the table or checkpoint makes it unsafe to start a publisher."""

    def __init__(self, table: str, report: SetupReport) -> None:
        super().__init__(f"{table} is not ready: {report}")
        self.report = report


def prepare_source(
    spark: SparkSession,
    contract: Contract,
    table: str,
    checkpoint: str,
    require_empty: bool = True,
    location: str | None = None,
    table_format: str = "parquet",
    schema_location: str | None = None,
) -> SetupReport:
    """Create the catalog table, its schema and the checkpoint folder if missing. Existing data is not modified.

    Raises `ValueError` if an existing table's columns do not match the contract. Raises `SetupRefused` for
    `invalid_key` or `duplicate_key` and then, if `require_empty` is set, for `table_not_empty` or
    `checkpoint_not_empty`. A stale checkpoint would make the publisher skip the first changes of a new table.
    Any table that passes validation, new or existing, is altered with the clauses from `get_required_alter_clauses`.
    """
    parts = [f"`{require_identifier(part)}`" for part in table.split(".")]
    quoted_table = ".".join(parts)
    schema = ".".join(parts[:-1])
    if schema and schema_location:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION ?",
            [Folder(spark, schema_location).qualified],
        )
    elif schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    if not spark.catalog.tableExists(quoted_table):
        if location:
            Folder(spark, location).create()
        spark.catalog.createTable(
            quoted_table, location, table_format, contract.payload
        )

    expected_dtypes = {
        field.name: field.dataType.simpleString() for field in contract.payload
    }
    if (actual_dtypes := dict(spark.table(quoted_table).dtypes)) != expected_dtypes:
        raise ValueError(
            f"{table} has the columns {actual_dtypes}, but the contract has {expected_dtypes}"
        )
    row_count, invalid_key_count, distinct_key_count = profile_keys(
        spark.table(quoted_table), contract
    ).first()
    checkpoint_dir = Folder(spark, checkpoint)
    failure_conditions = {
        "invalid_key": invalid_key_count > 0,
        "duplicate_key": row_count != distinct_key_count,
        "table_not_empty": require_empty and row_count > 0,
        "checkpoint_not_empty": require_empty
        and checkpoint_dir.last_name() is not None,
    }
    status = next(
        (name for name, failed in failure_conditions.items() if failed), "ready"
    )
    report = SetupReport(row_count, invalid_key_count, distinct_key_count, status)
    if status != "ready":
        raise SetupRefused(table, report)
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {quoted_table}").collect())
    for clause in get_required_alter_clauses(
        contract, get_table_format(spark, quoted_table), properties
    ):
        spark.sql(f"ALTER TABLE {quoted_table} {clause}")
    checkpoint_dir.create()
    return report


def get_table_format(spark: SparkSession, table: str) -> str:
    """Return a catalog table's format in lowercase, or an empty string for a view."""
    details = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [table]).select(
        "col_name", "data_type"
    )
    return dict(details.collect()).get("Provider", "").lower()


def get_required_alter_clauses(
    contract: Contract, table_format: str, properties: Mapping[str, str]
) -> list[str]:
    """Return the `ALTER TABLE` clauses still needed for the change data feed and key constraint (Delta only)."""
    if table_format != "delta":
        return []
    clauses = []
    if properties.get("delta.enableChangeDataFeed") != "true":
        clauses.append("SET TBLPROPERTIES ('delta.enableChangeDataFeed' = 'true')")
    if "delta.constraints.safe_key" not in properties:
        clauses.append(
            rf"ADD CONSTRAINT safe_key CHECK (string(`{contract.key}`) RLIKE r'\A{SAFE_KEY_PATTERN}\z')"
        )
    return clauses
