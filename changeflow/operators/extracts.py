"""Load raw extracts into a keyed table, with constraint checks, key profiling and timestamp normalization."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, min_by, struct

from changeflow.contract import Contract
from changeflow.functions.checks import first_true_name, true_condition_names
from changeflow.functions.text import is_safe_key
from changeflow.functions.times import parse_timestamp
from changeflow.functions.wire import format_wire_timestamp
from changeflow.plans.reuse import materialize
from changeflow.plans.skew import salted_join


class LoadResult(NamedTuple):
    """The accepted rows of an extract, and the quarantined rows with their rejection `reason`."""

    table: DataFrame
    quarantine: DataFrame


def check_constraints(df: DataFrame, contract: Contract) -> DataFrame:
    """Add `errors`, listing each row's not-null and key pattern violations, and an `is_valid` flag."""
    checked = df.withColumn("errors", true_condition_names(_violations(contract)))
    return checked.withColumn("is_valid", col("errors") == "")


def profile_keys(table: DataFrame, contract: Contract) -> DataFrame:
    """Return a single row with counts of all rows, null or empty keys, and distinct keys."""
    key = col(contract.key).cast("string")
    return table.agg(
        count("*").alias("row_count"),
        count_if(key.isNull() | (key == "")).alias("invalid_key_count"),
        count_distinct(key).alias("distinct_key_count"),
    )


def find_duplicate_keys(df: DataFrame, contract: Contract, line_id: str) -> DataFrame:
    """Return each null, empty or duplicate key with its row count and first and last `line_id`."""
    key = col(contract.key).cast("string")
    reasons = {
        "null_key": key.isNull(),
        "empty_key": key == "",
        "duplicate_key": count("*") > 1,
    }
    return (
        df.groupBy(contract.key)
        .agg(
            first_true_name(reasons).alias("reason"),
            count("*").alias("row_count"),
            F.min(line_id).alias(f"first_{line_id}"),
            F.max(line_id).alias(f"last_{line_id}"),
        )
        .filter(col("reason").isNotNull())
    )


def normalize_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert timestamp or string columns to the wire format, listing null or unparseable ones in `errors`."""
    dtypes = dict(df.dtypes)
    timestamps = {
        name: col(name) if dtypes[name] == "timestamp" else parse_timestamp(col(name))
        for name in columns
    }
    normalized = df.withColumns(timestamps).withColumns(
        {name: format_wire_timestamp(name) for name in columns}
    )
    return normalized.withColumn(
        "errors", true_condition_names({name: col(name).isNull() for name in columns})
    )


def load_extract(extract: DataFrame, contract: Contract, line_id: str) -> LoadResult:
    """Split an extract with string timestamps into a table with unique keys and a quarantine.

    Identical valid rows are deduplicated, keeping the lowest `line_id`; the rest are quarantined as
    `repeated_row`. If the valid rows for a key differ, all of them are quarantined as `conflicting_key`.
    """
    key = contract.key
    timestamps = {name: parse_timestamp(col(name)) for name in contract.time_columns}
    row = struct(
        *(timestamps.get(name, col(name)).alias(name) for name in contract.columns)
    )
    parse_failures = {
        f"unreadable_{name}": col(name).isNotNull() & col(f"_row.{name}").isNull()
        for name in timestamps
    }
    checked = materialize(
        extract.withColumn("_row", row).withColumn(
            "reason", first_true_name(_violations(contract) | parse_failures)
        )
    )
    valid_rows = checked.filter(col("reason").isNull())
    key_summary = valid_rows.groupBy(key).agg(
        min_by("_row", line_id).alias("_first_row"),
        F.min(line_id).alias("_first_line"),
        (F.min("_row") == F.max("_row")).alias("_agreed"),
        count("*").alias("_lines"),
    )
    duplicate_keys = key_summary.filter(col("_lines") > 1).select(
        key, "_first_line", "_agreed"
    )
    duplicate_reasons = {
        "conflicting_key": ~col("_agreed"),
        "repeated_row": col(line_id) != col("_first_line"),
    }
    duplicates = salted_join(valid_rows, duplicate_keys, [key], [line_id]).withColumn(
        "reason", first_true_name(duplicate_reasons)
    )
    quarantine_candidates = checked.select(*extract.columns, "reason").union(
        duplicates.select(*extract.columns, "reason")
    )
    return LoadResult(
        table=key_summary.filter("_agreed").select(
            "_first_row.*", col("_first_line").alias(line_id)
        ),
        quarantine=quarantine_candidates.filter(col("reason").isNotNull()),
    )


def _violations(contract: Contract) -> dict[str, Column]:
    key = col(contract.key)
    not_null_columns = [
        name
        for name in contract.columns
        if name in (contract.key, *contract.required_columns)
    ]
    return {
        **{f"null_{name}": col(name).isNull() for name in not_null_columns},
        "unsafe_key": key.isNotNull() & ~is_safe_key(key),
    }
