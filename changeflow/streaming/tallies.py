"""Incremental aggregation consumers. Each event is counted exactly once, even if it is late or redelivered."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, TimestampType

from changeflow.contract import Contract
from changeflow.operators.aggregates import (
    assign_sliding_windows,
    compute_net_totals,
    compute_window_statistics,
)
from changeflow.operators.deliveries import (
    ARRIVAL_ORDER,
    filter_accepted_deliveries,
    get_earliest_deliveries,
)
from changeflow.operators.feed import build_commit_digest, distinct_changes
from changeflow.plans.reuse import cached
from changeflow.sources.folders import create_empty_dataframe
from changeflow.sources.upsert_table import UpsertTable
from changeflow.streaming.dedupe import EventLedger
from changeflow.streaming.runner import Consumer


class IncrementalAggregator(Consumer):
    """Deduplicates each batch against an event ledger and upserts the affected aggregates."""

    def __init__(
        self, spark: SparkSession, contract: Contract, path: str, keys: Sequence[str]
    ) -> None:
        self._contract = contract
        self._ledger = EventLedger(spark, f"{path}/counted")
        event_schema = contract.row_schema(
            change_type=StringType(),
            commit_version=LongType(),
            commit_timestamp=TimestampType(),
        )
        result_schema = self.summarise(
            self.with_keys(create_empty_dataframe(spark, event_schema)), None
        ).schema
        self._results = UpsertTable(spark, f"{path}/results", result_schema, keys)

    @abstractmethod
    def events(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's deduplicated events with `event_id`, `commit_version` and the columns to aggregate."""

    @abstractmethod
    def summarise(
        self, events_df: DataFrame, previous_df: DataFrame | None
    ) -> DataFrame:
        """Merge new events into the previous aggregates and return the result."""

    def with_keys(self, events_df: DataFrame) -> DataFrame:
        """Add any aggregation key columns that are missing from the events."""
        return events_df

    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        with cached(self.events(batch_df)) as events_df:
            new_events_df = self.with_keys(self._ledger.admit(events_df, write_id))
        self._results.upsert(
            self.summarise(new_events_df, self._results.find(new_events_df)), write_id
        )

    def read(self) -> DataFrame:
        """Read the current aggregates."""
        return self._results.read()


class CommitDigest(IncrementalAggregator):
    """Maintains one change notification per commit in the change feed."""

    def __init__(self, spark: SparkSession, contract: Contract, path: str) -> None:
        super().__init__(spark, contract, path, ["commit_version"])

    def events(self, batch_df: DataFrame) -> DataFrame:
        return distinct_changes(batch_df, self._contract).select(
            "event_id", "commit_version", "change_type"
        )

    def summarise(
        self, events_df: DataFrame, previous_df: DataFrame | None
    ) -> DataFrame:
        return build_commit_digest(events_df, self._contract, previous_df)


class NetTotals(IncrementalAggregator):
    """Maintains the net row count and net sum of `value` per `group`, using only the change feed."""

    def __init__(
        self, spark: SparkSession, contract: Contract, path: str, group: str, value: str
    ) -> None:
        contract.ensure_required(group)
        self._group, self._value = group, value
        super().__init__(spark, contract, path, [group])

    def events(self, batch_df: DataFrame) -> DataFrame:
        changes_df = distinct_changes(batch_df, self._contract)
        return changes_df.select(
            "event_id", "commit_version", "change_type", self._group, self._value
        )

    def summarise(
        self, events_df: DataFrame, previous_df: DataFrame | None
    ) -> DataFrame:
        return compute_net_totals(events_df, self._group, self._value, previous_df)


class WindowDashboard(IncrementalAggregator):
    """Maintains sliding-window statistics of `value` per `group`, using the first delivery of each event."""

    def __init__(
        self,
        spark: SparkSession,
        contract: Contract,
        path: str,
        group: str,
        value: str,
        length: str = "60 minutes",
        slide: str = "15 minutes",
    ) -> None:
        contract.ensure_required(group, value)
        self._group, self._value = group, value
        self._length, self._slide = length, slide
        super().__init__(spark, contract, path, ["window_start", group])

    def events(self, batch_df: DataFrame) -> DataFrame:
        accepted_df = filter_accepted_deliveries(batch_df, self._contract).filter(
            col("event_id") != self._contract.probe_id
        )
        fields = (
            "commit_version",
            "commit_timestamp",
            f"payload.{self._group}",
            f"payload.{self._value}",
        )
        return get_earliest_deliveries(
            accepted_df, "event_id", *(f"envelope.{name}" for name in fields)
        ).drop(*ARRIVAL_ORDER)

    def with_keys(self, events_df: DataFrame) -> DataFrame:
        return assign_sliding_windows(events_df, self._length, self._slide)

    def summarise(
        self, events_df: DataFrame, previous_df: DataFrame | None
    ) -> DataFrame:
        return compute_window_statistics(
            events_df, self._group, self._value, previous_df
        )
