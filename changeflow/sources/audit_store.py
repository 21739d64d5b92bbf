"""Audit store that keeps one unmodified copy of each captured message body, partitioned by commit date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructType

from changeflow.contract import Contract
from changeflow.functions.identity import record_date, record_version
from changeflow.operators.deliveries import get_earliest_deliveries, only_deliveries
from changeflow.sources import schemas
from changeflow.sources.first_write_table import InsertIfAbsentTable
from changeflow.sources.folders import read_appended

_SCHEMA = f"{schemas.AUDIT_OBJECTS}, delivery_id bigint, commit_version bigint, commit_date date"


class AuditStore:
    """First-write-wins store with one row per audit path. Content is never compared or overwritten."""

    def __init__(self, spark: SparkSession, path: str, contract: Contract) -> None:
        self._table = InsertIfAbsentTable(
            spark, path, StructType.fromDDL(_SCHEMA), ["audit_path"], "commit_date"
        )
        self._spark = spark
        self._path = path
        self._filing: dict[str, Column] = {
            "commit_version": record_version(col("audit_path")),
            "commit_date": record_date(contract, col("audit_path")),
        }

    def read(self) -> DataFrame:
        """Read each record's path, body, creation time and delivery ID. Filters on `commit_date` prune partitions."""
        return self._table.read()

    def follow(self) -> DataFrame:
        """Stream audit records as they are created."""
        return read_appended(
            self._spark, self._path, schemas.AUDIT_OBJECTS, streaming=True
        )

    def add(self, records_df: DataFrame, write_id: str) -> DataFrame:
        """Insert records whose audit path is not yet stored, and return those created by `write_id`."""
        return self._table.add(records_df.withColumns(self._filing), write_id)

    def add_first_arrivals(self, accepted_df: DataFrame, write_id: str) -> DataFrame:
        """Deduplicate deliveries by audit path, keeping the earliest, and insert them as in `add`.

        Deduplication and the anti-join against the store use only paths and IDs, so only new bodies are shuffled.
        """
        content_columns = {
            "body": col("body").cast("string"),
            "created_at": current_timestamp(),
        }
        records_df = accepted_df.withColumns(self._filing | content_columns)
        earliest_df = get_earliest_deliveries(accepted_df, "audit_path")
        return self._table.add(
            earliest_df,
            write_id,
            extent=records_df,
            complete=partial(only_deliveries, records_df),
        )

    def adopt(self, records_df: DataFrame) -> None:
        """Import records from an existing store without validating their paths or bodies."""
        self.add(
            records_df.withColumn("delivery_id", lit(None).cast("bigint")), "adopted"
        )
