"""Detect credentials in message bodies or settings without exposing them in the output."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower

from changeflow.functions.checks import true_condition_names
from changeflow.plans.reuse import with_pushdown_barrier

# Fragments of connection strings and secret settings. Reports identify each pattern by its 1-based index.
SECRET_PATTERNS = (
    r"SharedAccessKey\p{IsWhite_Space}*=",
    r"SharedAccessSignature",
    r"Endpoint=sb://",
    r"AccountKey\p{IsWhite_Space}*=",
    r"sasl\.jaas\.config",
    r"kafka\.sasl",
    r"client[_-]?secret",
    r"sas[_-]?token",
)


def matched_patterns(content: Column) -> Column:
    """List the `SECRET_PATTERNS` that match anywhere in a string or binary column, ignoring ASCII case."""
    text = content.cast("string")

    def contains_pattern(pattern: str) -> Column:
        # The substring prefilter rules out nearly all texts and is much faster than the regex.
        return lower(text).contains(_extract_prefilter_literal(pattern)) & text.rlike(
            f"(?i){pattern}"
        )

    return true_condition_names(
        {
            str(i): contains_pattern(pattern)
            for i, pattern in enumerate(SECRET_PATTERNS, start=1)
        }
    )


def scan_secrets(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose `column` contains credentials, replacing that column with `matched_patterns`."""
    return (
        df.withColumn(column, matched_patterns(col(column)))
        .select("*", with_pushdown_barrier({"matched_patterns": col(column)}))
        .filter(col("matched_patterns") != "")
        .drop(column)
    )


def union_message_bodies(deliveries: DataFrame, audit: DataFrame) -> DataFrame:
    """Union the `body` of every delivery and audit record, identified by `source_table` and `row_id`."""

    def select_bodies(df: DataFrame, table_name: str, id_col: str) -> DataFrame:
        return df.select(
            lit(table_name).alias("source_table"),
            col(id_col).cast("string").alias("row_id"),
            col("body").cast("string"),
        )

    return select_bodies(deliveries, "deliveries", "delivery_id").union(
        select_bodies(audit, "audit_records", "audit_path")
    )


def _extract_prefilter_literal(pattern: str) -> str:
    """Return the pattern's longest run of literal letters, excluding `i` because its lowercasing is locale-dependent."""
    literal = re.sub(r"\\p\{.*?\}|\[.*?\]", " ", pattern)
    return max(re.findall("[a-hj-z]+", literal.lower()), key=len)
