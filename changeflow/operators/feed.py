"""Filter, deduplicate, order and summarize change feed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    substring_index,
    to_json,
)

from changeflow.contract import (
    CHANGE_TYPES,
    DELETE,
    FEED_TIME,
    FEED_TYPE,
    FEED_VERSION,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    Commit,
    Contract,
)
from changeflow.functions.checks import first_true_name
from changeflow.functions.identity import audit_path, event_id
from changeflow.functions.times import timestamp_literal
from changeflow.functions.wire import format_wire_timestamp
from changeflow.plans.skew import descending_sort_key, first_per_key

# Change types that modify a key's state. A pre-image only records the previous state.
STATE_CHANGES = (DELETE, INSERT, POSTIMAGE)

_FEED_COLUMN_RENAMES = {
    FEED_TYPE: "change_type",
    FEED_VERSION: "commit_version",
    FEED_TIME: "commit_timestamp",
}


def change_type_rank(change_type: str = "change_type") -> Column:
    """Return a change's sort rank within its key and commit. The feed is ordered by version, then by this rank."""
    return array_position(lit(list(CHANGE_TYPES)), col(change_type))


def as_changes(
    df: DataFrame, change_type: str, contract: Contract, commit: Commit
) -> DataFrame:
    """Convert table rows to change feed rows for a single commit."""
    return df.select(
        *contract.columns,
        lit(change_type).alias(FEED_TYPE),
        lit(commit.version).cast("bigint").alias(FEED_VERSION),
        timestamp_literal(commit.at).alias(FEED_TIME),
    )


def rename_feed_columns(feed: DataFrame) -> DataFrame:
    """Strip the leading underscore from the feed's metadata columns to match envelopes and reports."""
    return feed.withColumnsRenamed(_FEED_COLUMN_RENAMES)


def filter_publishable(feed: DataFrame, contract: Contract) -> DataFrame:
    """Return rows with a publishable change type: inserts and post-images by default."""
    return feed.filter(col(FEED_TYPE).isin(*contract.publishable))


def with_event_id(feed: DataFrame, contract: Contract) -> DataFrame:
    """Add a deterministic `event_id` that stays the same when a change is republished."""
    return feed.withColumn(
        "event_id",
        event_id(contract, col(contract.key), col(FEED_VERSION), col(FEED_TYPE)),
    )


def deduplicate_feed(feed: DataFrame, contract: Contract) -> DataFrame:
    """Deduplicate by key, version and change type, since the feed is delivered at least once."""
    return feed.dropDuplicates([contract.key, FEED_VERSION, FEED_TYPE])


def distinct_changes(
    feed: DataFrame, contract: Contract, change_types: Sequence[str] = CHANGE_TYPES
) -> DataFrame:
    """Return deduplicated changes of the given types, with `event_id` and renamed metadata columns."""
    changes = deduplicate_feed(
        feed.filter(col(FEED_TYPE).isin(*change_types)), contract
    )
    return rename_feed_columns(with_event_id(changes, contract))


def distinct_events(feed: DataFrame, contract: Contract) -> DataFrame:
    """Return deduplicated publishable changes with their audit path as `expected_path`."""
    return distinct_changes(feed, contract, contract.publishable).withColumn(
        "expected_path", audit_path(contract, col("event_id"), col("commit_timestamp"))
    )


def get_latest_changes(feed: DataFrame, contract: Contract) -> DataFrame:
    """Return the latest state change per key in feed order, with renamed metadata columns."""
    changes = rename_feed_columns(feed).filter(col("change_type").isin(*STATE_CHANGES))
    return first_per_key(
        changes,
        [contract.key],
        [
            descending_sort_key("commit_version"),
            descending_sort_key(change_type_rank()),
        ],
    )


def build_commit_receipts(feed: DataFrame, contract: Contract) -> DataFrame:
    """Return each event's expected id and audit path for verification."""
    return distinct_events(feed, contract).select(
        col("event_id").alias("expected_event_id"),
        contract.key,
        "commit_version",
        format_wire_timestamp("commit_timestamp").alias("commit_timestamp"),
        "change_type",
        "expected_path",
    )


def latest_commit(feed: DataFrame, contract: Contract) -> DataFrame:
    """Return the latest commit's version, timestamp and distinct key count, or no rows if the feed is empty."""
    return (
        feed.filter(col(FEED_VERSION) == feed.select(F.max(FEED_VERSION)).scalar())
        .groupBy(col(FEED_VERSION).alias("commit_version"))
        .agg(
            F.max(FEED_TIME).alias("commit_timestamp"),
            count_distinct(contract.key).alias("key_count"),
        )
    )


def commit_history(feed: DataFrame, contract: Contract) -> DataFrame:
    """Summarize each commit in the feed with its timestamp, `operation` and row counts per operation.

    The operation is `insert`, `update`, `delete`, or `merge` if mixed. An unpaired image counts as an update.
    """
    count_columns = {
        "insert": "inserted_count",
        "update": "updated_count",
        "delete": "deleted_count",
    }
    operation = col("_kind")
    return (
        feed.filter(col(FEED_TYPE).isin(*CHANGE_TYPES))
        .groupBy(
            FEED_VERSION,
            contract.key,
            substring_index(FEED_TYPE, "_", 1).alias("_kind"),
        )
        .agg(F.max(FEED_TIME).alias(FEED_TIME))
        .groupBy(col(FEED_VERSION).alias("commit_version"))
        .agg(
            F.max(FEED_TIME).alias("commit_timestamp"),
            *(
                count_if(operation == name).alias(count_column)
                for name, count_column in count_columns.items()
            ),
            first_true_name(
                {name: bool_and(operation == name) for name in count_columns}, "merge"
            ).alias("operation"),
        )
    )


def build_commit_digest(
    changes: DataFrame, contract: Contract, previous_digest: DataFrame | None = None
) -> DataFrame:
    """Build one change notification per commit from `distinct_changes` output, counting each update once.

    `previous_digest` holds notifications for other rows of the same commits; its counts are added to the totals.
    """
    counts = changes.select(
        "commit_version", (col("change_type") != PREIMAGE).cast("bigint").alias("rows")
    )
    if previous_digest is not None:
        counts = counts.union(previous_digest.select("commit_version", "change_count"))
    notification = struct(
        lit(contract.table).alias("table"),
        col("commit_version").alias("version"),
        col("change_count").alias("changeCount"),
    )
    return (
        counts.groupBy("commit_version")
        .agg(F.sum("rows").alias("change_count"))
        .select(
            lit(contract.table).alias("table_name"),
            "*",
            to_json(notification).alias("message_value"),
        )
    )
