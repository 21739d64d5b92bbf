"""The queries by name, and the plain SQL that states what many of them return."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from changeflow.queries import (
    audit_store,
    change_feed,
    consuming,
    monitoring,
    publishing,
    receiving,
    source_table,
    verification,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    source_table,
    change_feed,
    publishing,
    receiving,
    audit_store,
    verification,
    monitoring,
    consuming,
)

_SQL_DIR = files("changeflow.queries") / "sql"


def get_all_queries() -> dict[str, Query]:
    """Every public function of the `AREAS`."""
    return {
        name: function
        for area in AREAS
        for name, function in vars(area).items()
        if inspect.isfunction(function)
        and function.__module__ == area.__name__
        and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """For each query whose result can be stated exactly, DuckDB SQL over views named after the tables.

    The SQL says each result in the most direct way and gives no thought to scale. Tests compare the two.
    """
    return {
        name: prepend_shared_ctes(text)
        for name, text in _read_sql_files(_SQL_DIR).items()
    }


def prepend_shared_ctes(statement: str) -> str:
    """Put in front of a statement the definitions from `sql/terms`, and the other queries, that it reads."""
    terms = _read_sql_files(_SQL_DIR / "terms") | _read_sql_files(_SQL_DIR)
    needed = {}

    def include(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if name in terms and name not in needed:
                include(terms[name])
                needed[name] = f"{name} AS MATERIALIZED (\n{terms[name]})"

    include(statement)
    definitions = ",\n".join(needed.values())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})" if needed else statement


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    entries = sorted(
        (entry for entry in folder.iterdir() if entry.name.endswith(".sql")),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }
