"""Shared fixtures, including a session-scoped Spark session and edge-case tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from changeflow import build_session
from changeflow.plans.settings import BLOCK_BITS, HOT_KEY_ROWS
from tests.odd_fleet import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a non-UTC Spark session, since results must not depend on the session time zone."""
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    """Write the tables from `generate_edge_case_tables` and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd-fleet"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values: dict[str, str | None] = {}

    def set_config(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_config
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def fine_splits(configure: Callable[[str, object], None]) -> None:
    """Force large-input partitioning: use blocks of four ordered rows and treat keys with three or more rows as hot."""
    configure(BLOCK_BITS.name, 2)
    configure(HOT_KEY_ROWS.name, 2)
