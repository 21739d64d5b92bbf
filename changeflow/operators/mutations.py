"""Write operations on a keyed table, each returning the resulting table and its change feed rows.

A request has `request_id`, `requested_at`, `change_mode` and the table's columns except the
timestamps. The caller supplies the commit, so rerunning a write produces the same changes.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from changeflow.contract import (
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
from changeflow.functions.checks import any_true, is_distinct_from, first_true_name
from changeflow.functions.identity import event_id
from changeflow.functions.text import is_safe_key, equals_ignore_case
from changeflow.functions.times import timestamp_literal
from changeflow.functions.wire import format_wire_timestamp
from changeflow.operators.feed import get_latest_changes
from changeflow.plans.ordered import (
    POSITION,
    running_max,
    running_min,
    total,
    with_position,
    with_preceding_aggregates,
)
from changeflow.plans.reuse import materialize
from changeflow.plans.skew import descending_sort_key, first_per_key, salted_join


class MutationResult(NamedTuple):
    """The resulting table, change feed rows and rejected requests of a write.

    After a single-commit write, each row of the table has a `merge_action`: `inserted`, `updated` or `unchanged`.
    """

    table: DataFrame
    changes: DataFrame
    refused: DataFrame


def has_change_mode(mode: str) -> Column:
    """Check whether a request's `change_mode` equals `mode` (`insert` or `update`), ignoring case."""
    return equals_ignore_case(col("change_mode"), mode)


def insert_rows(
    table: DataFrame, requests: DataFrame, contract: Contract, commit: Commit
) -> MutationResult:
    """Insert rows in one commit. Rejection reasons are `bad_key`, `repeated_key`, `null_value` and `key_exists`."""
    rejection_rules = {
        "bad_key": ~is_safe_key(col(contract.key)),
        "repeated_key": col("_requests") > 1,
        "null_value": _has_missing_required(contract, contract.value_columns),
        "key_exists": col("_old").isNotNull(),
    }
    valid, rejected = _validate_requests(table, requests, contract, rejection_rules)
    return _commit_batch(table, valid, rejected, contract, commit)


def update_rows(
    table: DataFrame, requests: DataFrame, contract: Contract, commit: Commit
) -> MutationResult:
    """Set the updatable columns in one commit.

    Rejection reasons are `bad_key`, `repeated_key`, `null_value`, `key_absent` and `unchanged`.
    """
    rejection_rules = {
        "bad_key": ~is_safe_key(col(contract.key)),
        "repeated_key": col("_requests") > 1,
        "null_value": _has_missing_required(contract, contract.updatable),
        "key_absent": col("_old").isNull(),
        "unchanged": ~_would_change(contract, col("_old")),
    }
    valid, rejected = _validate_requests(table, requests, contract, rejection_rules)
    return _commit_batch(table, valid, rejected, contract, commit)


def upsert_rows(
    table: DataFrame, requests: DataFrame, contract: Contract, commit: Commit
) -> MutationResult:
    """Upsert the latest valid request per key in one commit, inserting new keys and updating changed rows."""
    is_new_key = col("_old").isNull()
    valid, rejected = _validate_requests(
        table, requests, contract, _request_violations(contract, inserts=is_new_key)
    )
    latest = first_per_key(
        valid,
        [contract.key],
        [
            descending_sort_key(unix_micros("requested_at")),
            descending_sort_key("request_id"),
        ],
    )
    upserts = materialize(
        latest.filter(is_new_key | _would_change(contract, col("_old")))
    )
    return _commit_batch(table, upserts, rejected, contract, commit)


def apply_in_order(
    table: DataFrame, requests: DataFrame, contract: Contract, first_version: int
) -> tuple[MutationResult, DataFrame]:
    """Apply requests as if sequentially, one commit each, and return the result and a receipt per request.

    Requests are ordered by `requested_at`, then `request_id`, and versions are consecutive from `first_version`.
    No loop is needed because requests never delete: a row exists from its first valid insert onward, and after
    any later update, whether applied or rejected as `unchanged`, it holds that update's values.
    """
    outcome = col("outcome")
    violation = first_true_name(
        _request_violations(contract, inserts=has_change_mode("insert"))
    )
    ordered = with_position(
        requests.withColumn("outcome", violation), ["requested_at", "request_id"]
    )
    resolved = materialize(
        _resolve_outcomes_in_order(table, ordered.filter(outcome.isNull()), contract)
    )
    is_applied = outcome.isin("inserted", "updated")
    commits = materialize(
        _assign_commit_versions(resolved.filter(is_applied), contract, first_version)
    )

    output_columns = [*requests.columns, "outcome"]
    rejected = (
        ordered.filter(outcome.isNotNull())
        .select(*output_columns)
        .union(resolved.filter(~is_applied).select(*output_columns))
    )
    receipts = _build_receipts(commits, contract).unionByName(
        rejected.select("request_id", contract.key, "outcome"), allowMissingColumns=True
    )
    changes = _build_change_rows(commits, col("commit_version"), col("requested_at"))
    return (
        MutationResult(apply_changes(table, changes, contract), changes, rejected),
        receipts,
    )


def derive_changes(
    before: DataFrame, after: DataFrame, contract: Contract, commit: Commit
) -> DataFrame:
    """Diff the `before` and `after` snapshots and return the differences as feed rows of one commit."""
    key = contract.key
    row = struct(*contract.columns)
    pairs = before.select(key, row.alias("_old")).join(
        after.select(key, row.alias("_new")), key, "full"
    )
    return _build_change_rows(
        pairs.filter(is_distinct_from(col("_old"), col("_new"))),
        lit(commit.version),
        timestamp_literal(commit.at),
    )


def apply_changes(table: DataFrame, feed: DataFrame, contract: Contract) -> DataFrame:
    """Return the table with all changes in the feed applied."""
    latest_changes = get_latest_changes(feed, contract)
    unchanged = table.join(
        latest_changes.select(contract.key), contract.key, "left_anti"
    ).select(*contract.columns)
    return unchanged.union(
        latest_changes.filter(col("change_type") != DELETE).select(*contract.columns)
    )


def _request_violations(contract: Contract, inserts: Column) -> dict[str, Column]:
    """Return the rejection rules for both modes. Where `inserts` is true, all required values must be present."""
    return {
        "bad_mode": ~(has_change_mode("insert") | has_change_mode("update")),
        "bad_key": ~is_safe_key(col(contract.key)),
        "null_value": _has_missing_required(contract, contract.updatable)
        | (inserts & _has_missing_required(contract, contract.value_columns)),
    }


def _validate_requests(
    table: DataFrame,
    requests: DataFrame,
    contract: Contract,
    rejection_rules: dict[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid and rejected. Rules can use the key's row (`_old`) and request count (`_requests`)."""
    key = contract.key
    current = table.select(key, struct(*contract.columns).alias("_old"))
    key_state = (
        requests.groupBy(key)
        .agg(count("*").alias("_requests"))
        .join(current, key, "left")
    )
    enriched = salted_join(requests, key_state, [key], ["request_id"], "left")
    validated = materialize(
        enriched.select(
            *requests.columns, first_true_name(rejection_rules).alias("reason"), "_old"
        )
    )
    return validated.filter(col("reason").isNull()), validated.filter(
        col("reason").isNotNull()
    ).drop("_old")


def _commit_batch(
    table: DataFrame,
    applied: DataFrame,
    rejected: DataFrame,
    contract: Contract,
    commit: Commit,
) -> MutationResult:
    old = col("_old")
    commit_time = timestamp_literal(commit.at)
    new = when(old.isNull(), _inserted_row(contract, commit_time)).otherwise(
        _updated_row(contract, old, commit_time)
    )
    pairs = applied.withColumn("_new", new)
    written = pairs.select(
        "_new.*",
        first_true_name({"inserted": old.isNull()}, "updated").alias("merge_action"),
    )
    unchanged = table.join(applied, contract.key, "left_anti").select(
        *contract.columns, lit("unchanged")
    )
    return MutationResult(
        written.union(unchanged),
        _build_change_rows(pairs, lit(commit.version), commit_time),
        rejected,
    )


def _resolve_outcomes_in_order(
    table: DataFrame, valid_requests: DataFrame, contract: Contract
) -> DataFrame:
    """Add `outcome` and `_origin` (the key's existing row or first earlier insert) to valid requests.

    Existing rows are unioned in as inserts that precede all requests, which avoids a join on a hot key.
    """
    key = contract.key
    is_insert = col("_row").isNotNull()
    existing = table.join(
        valid_requests.select(key).distinct(), key, "left_semi"
    ).select(
        key,
        lit(-1).cast("bigint").alias(POSITION),
        struct(*contract.columns).alias("_row"),
    )
    operations = valid_requests.withColumn(
        "_row",
        when(has_change_mode("insert"), _inserted_row(contract, col("requested_at"))),
    )
    preceding_aggs = {
        "_origin": running_min(when(is_insert, struct(POSITION, "_row"))),
        "_update": running_max(when(~is_insert, struct(POSITION, *contract.updatable))),
    }
    origin = col("_origin")
    last_update = col("_update")
    has_changes = when(
        last_update[POSITION] > origin[POSITION], _would_change(contract, last_update)
    ).otherwise(_would_change(contract, origin["_row"]))
    outcomes = {
        "inserted": is_insert & origin.isNull(),
        "key_exists": is_insert,
        "key_absent": origin.isNull(),
        "updated": has_changes,
    }
    return (
        with_preceding_aggregates(
            operations.unionByName(existing, allowMissingColumns=True),
            [key],
            [POSITION],
            preceding_aggs,
        )
        .filter(col(POSITION) >= 0)
        .withColumn("outcome", first_true_name(outcomes, "unchanged"))
        .drop("_update")
    )


def _assign_commit_versions(
    applied: DataFrame, contract: Contract, first_version: int
) -> DataFrame:
    """Add `commit_version`, the pre-image (`_old`) and the post-image (`_new`) to applied requests."""
    original = col("_origin._row")
    operations = applied.withColumn(
        "_new", coalesce("_row", _updated_row(contract, original, col("requested_at")))
    )
    operations = with_preceding_aggregates(
        operations,
        [contract.key],
        [POSITION],
        {"_last": running_max(struct(POSITION, "_new"))},
    )
    return with_preceding_aggregates(
        operations, [], [POSITION], {"_commits": total(lit(1))}
    ).select(
        "request_id",
        "requested_at",
        contract.key,
        "outcome",
        (col("_commits") + first_version).alias("commit_version"),
        coalesce("_last._new", original).alias("_old"),
        "_new",
    )


def _build_receipts(commits: DataFrame, contract: Contract) -> DataFrame:
    change_type = first_true_name({INSERT: col("_old").isNull()}, POSTIMAGE)
    return commits.select(
        "request_id",
        contract.key,
        "outcome",
        "commit_version",
        format_wire_timestamp("requested_at").alias("commit_timestamp"),
        change_type.alias("change_type"),
        event_id(contract, col(contract.key), col("commit_version"), change_type).alias(
            "expected_event_id"
        ),
        *(col(f"_old.{name}").alias(f"previous_{name}") for name in contract.updatable),
    )


def _build_change_rows(
    pairs: DataFrame, version: Column, commit_time: Column
) -> DataFrame:
    """Build feed rows from pairs of `_old` and `_new` rows, either of which may be null."""
    old, new = col("_old"), col("_new")
    images = array(
        struct(
            old.alias("_image"),
            first_true_name({DELETE: new.isNull()}, PREIMAGE).alias(FEED_TYPE),
        ),
        struct(
            new.alias("_image"),
            first_true_name({INSERT: old.isNull()}, POSTIMAGE).alias(FEED_TYPE),
        ),
    )
    return (
        pairs.select(
            inline(images),
            version.cast("bigint").alias(FEED_VERSION),
            commit_time.alias(FEED_TIME),
        )
        .filter(col("_image").isNotNull())
        .select("_image.*", FEED_TYPE, FEED_VERSION, FEED_TIME)
    )


def _inserted_row(contract: Contract, commit_time: Column) -> Column:
    return struct(
        *(
            commit_time.alias(name) if name in contract.stamp_columns else name
            for name in contract.columns
        )
    )


def _updated_row(contract: Contract, old: Column, commit_time: Column) -> Column:
    updates = {name: col(name) for name in contract.updatable} | {
        contract.updated_column: commit_time
    }
    return struct(
        *(updates.get(name, old[name]).alias(name) for name in contract.columns)
    )


def _would_change(contract: Contract, row: Column) -> Column:
    return any_true(
        is_distinct_from(col(name), row[name]) for name in contract.updatable
    )


def _has_missing_required(contract: Contract, columns: Iterable[str]) -> Column:
    """Check whether any required column in `columns` is null, excluding the generated timestamps."""
    required = set(contract.required_columns) - set(contract.stamp_columns)
    return any_true(col(name).isNull() for name in columns if name in required)
