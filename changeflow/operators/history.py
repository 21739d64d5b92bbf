"""Validate per-key change sequences and derive history tables, snapshots and net changes from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, max_by, min_by, struct, when

from changeflow.contract import (
    DELETE,
    FEED_TIME,
    FEED_TYPE,
    FEED_VERSION,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    Contract,
)
from changeflow.functions.checks import (
    any_true,
    is_distinct_from,
    first_true_name,
    null_as_false,
    true_condition_names,
)
from changeflow.functions.times import timestamp_literal, utc_date
from changeflow.operators.feed import (
    STATE_CHANGES,
    distinct_changes,
    distinct_events,
    change_type_rank,
    rename_feed_columns,
)
from changeflow.plans.ordered import (
    POSITION,
    running_max,
    running_min,
    with_position,
    with_preceding_aggregates,
)
from changeflow.plans.reuse import materialize
from changeflow.plans.skew import descending_sort_key, first_per_key

_FEED_ORDER = ("commit_version", "_rank")


def check_version_order(feed: DataFrame, contract: Contract) -> DataFrame:
    """Flag whether each event's version is greater than that of the key's previous event by commit time."""
    key = contract.key
    events = distinct_events(feed, contract).select(
        "event_id",
        key,
        "commit_timestamp",
        "commit_version",
        change_type_rank().alias("_rank"),
    )
    ordered = with_position(events, [key, "commit_timestamp", *_FEED_ORDER])
    with_previous = with_preceding_aggregates(
        ordered,
        [key],
        [POSITION],
        {"_previous": running_max(struct(POSITION, "commit_version"))},
    )
    previous_version = col("_previous.commit_version")
    return with_previous.select(
        "event_id",
        key,
        "commit_version",
        previous_version.alias("previous_version"),
        (~null_as_false(previous_version >= col("commit_version"))).alias("in_order"),
    )


def pair_update_images(feed: DataFrame, contract: Contract, value: str) -> DataFrame:
    """Pair each update's pre-image and post-image, reporting the old and new values of the column named by `value`.

    The `status` is `no_preimage`, `no_postimage`, `forbidden_column` (an immutable column changed),
    `same_value` (no updatable column changed) or `ok`.
    """
    old, new = col("_old"), col("_new")
    changed = {
        name: is_distinct_from(old[name], new[name]) for name in contract.value_columns
    }
    immutable_columns = [
        name
        for name in changed
        if name not in (*contract.updatable, contract.updated_column)
    ]
    violations = {
        "no_preimage": old.isNull(),
        "no_postimage": new.isNull(),
        "forbidden_column": any_true(changed[name] for name in immutable_columns),
        "same_value": ~any_true(changed[name] for name in contract.updatable),
    }
    change_type = col(FEED_TYPE)
    row = struct(*contract.value_columns)
    return (
        feed.filter(change_type.isin(PREIMAGE, POSTIMAGE))
        .groupBy(contract.key, col(FEED_VERSION).alias("commit_version"))
        .agg(
            first(when(change_type == PREIMAGE, row), ignorenulls=True).alias("_old"),
            first(when(change_type == POSTIMAGE, row), ignorenulls=True).alias("_new"),
        )
        .select(
            contract.key,
            "commit_version",
            old[value].alias("old_value"),
            new[value].alias("new_value"),
            when(
                old.isNotNull() & new.isNotNull(), true_condition_names(changed)
            ).alias("changed_columns"),
            first_true_name(violations, "ok").alias("status"),
        )
    )


def check_feed_continuity(feed: DataFrame, contract: Contract, value: str) -> DataFrame:
    """Return changes that are inconsistent with the key's previous state, indicating gaps in the feed.

    A pre-image or delete must match the previous state in the column named by `value`.
    """
    key = contract.key
    change_type = col("change_type")
    previous = col("_previous")
    changes = distinct_changes(feed, contract).select(
        key, "commit_version", "change_type", value, change_type_rank().alias("_rank")
    )
    state = when(
        change_type != PREIMAGE,
        struct(*_FEED_ORDER, (change_type == DELETE).alias("_deleted"), value),
    )
    is_preimage_or_delete = change_type.isin(PREIMAGE, DELETE)
    violations = {
        "insert_of_live_key": (change_type == INSERT) & ~previous["_deleted"],
        "change_of_deleted_key": is_preimage_or_delete & previous["_deleted"],
        "value_mismatch": is_preimage_or_delete
        & previous.isNotNull()
        & is_distinct_from(col(value), previous[value]),
    }
    return (
        with_preceding_aggregates(
            materialize(changes), [key], _FEED_ORDER, {"_previous": running_max(state)}
        )
        .select(
            key,
            "commit_version",
            "change_type",
            first_true_name(violations).alias("problem"),
            value,
            previous["commit_version"].alias("previous_version"),
            previous[value].alias("previous_value"),
        )
        .filter(col("problem").isNotNull())
    )


def build_history(feed: DataFrame, contract: Contract) -> DataFrame:
    """Build an SCD Type 2 table where each row version is valid from its commit until the key's next state change."""
    changes = distinct_changes(feed, contract, STATE_CHANGES).withColumn(
        "_rank", change_type_rank()
    )
    next_change = running_min(struct(*_FEED_ORDER, "commit_timestamp", "change_type"))
    return (
        with_preceding_aggregates(
            materialize(changes),
            [contract.key],
            _FEED_ORDER,
            {"_next": next_change},
            descending=True,
        )
        .filter(col("change_type") != DELETE)
        .select(
            "event_id",
            *contract.columns,
            col("commit_version").alias("from_version"),
            col("_next.commit_version").alias("to_version"),
            col("commit_timestamp").alias("valid_from"),
            col("_next.commit_timestamp").alias("valid_to"),
            col("_next.change_type").alias("closed_by"),
            col("_next").isNull().alias("is_current"),
        )
    )


def get_snapshot_as_of(
    feed: DataFrame, contract: Contract, as_of: datetime
) -> DataFrame:
    """Return a snapshot of the feed's keys at the latest version committed at or before `as_of`.

    Each row comes from the key's latest change up to that version. A key that only changes later is read from
    its first pre-image or delete, and has a null `commit_version` because its last write predates the feed.
    """
    change_type = col("change_type")
    version = col("commit_version")
    snapshot_version = (
        feed.filter(col(FEED_TIME) <= timestamp_literal(as_of))
        .select(F.max(FEED_VERSION))
        .scalar()
    )
    is_past = col("_past")
    sort_keys = [
        ~is_past,
        *(
            when(is_past, descending_sort_key(column)).otherwise(column)
            for column in (version, change_type_rank())
        ),
    ]
    changes = rename_feed_columns(feed).withColumn(
        "_past", null_as_false(version <= snapshot_version)
    )
    candidates = changes.filter(
        change_type.isin(*STATE_CHANGES) | ((change_type == PREIMAGE) & ~is_past)
    )
    return (
        first_per_key(candidates, [contract.key], sort_keys)
        .filter(change_type.isin(INSERT, POSTIMAGE) == is_past)
        .select(*contract.columns, when(is_past, version).alias("commit_version"))
    )


def compute_daily_net_changes(feed: DataFrame, contract: Contract) -> DataFrame:
    """Return one net `insert`, `update` or `delete` per key and day, omitting keys created and deleted that day."""
    sort_key = struct("commit_version", change_type_rank())
    existed_before = col("_first_type") != INSERT
    exists_after = col("_last.change_type") != DELETE
    return (
        distinct_changes(feed, contract, STATE_CHANGES)
        .groupBy(utc_date("commit_timestamp").alias("commit_date"), contract.key)
        .agg(
            min_by("change_type", sort_key).alias("_first_type"),
            max_by(
                struct(*contract.value_columns, "change_type", "commit_version"),
                sort_key,
            ).alias("_last"),
            count("*").alias("change_count"),
        )
        .filter(existed_before | exists_after)
        .select(
            "commit_date",
            contract.key,
            *(f"_last.{name}" for name in contract.value_columns),
            first_true_name(
                {"insert": ~existed_before, "delete": ~exists_after}, "update"
            ).alias("net_change"),
            "_last.commit_version",
            "change_count",
        )
    )
