"""Checkpointing, caching and optimizer barriers that avoid recomputation in query plans."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from changeflow.session import shared_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint folder so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. It must be deterministic, as lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive columns for a `select` so that predicate pushdown does not inline them into later filters.

    Catalyst pushes a filter below a projection by substituting the projected expressions, which would parse
    a message once per field reference. A single-row generator prevents this, while filters on other columns
    are still pushed down to the scan.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
