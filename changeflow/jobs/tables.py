"""Jobs that write a new snapshot of a keyed table. The previous one is only read, so a failure leaves it intact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeflow.contract import Commit, Contract
from changeflow.operators.extracts import LoadResult, profile_keys, load_extract
from changeflow.operators.mutations import MutationResult, apply_in_order
from changeflow.operators.replicas import (
    apply_corrections,
    build_corrective_changes,
    merge_feed,
)
from changeflow.plans.reuse import materialize
from changeflow.sources.folders import write_table, write_tables_atomically


def write_mutation(mutation: MutationResult, output: str) -> MutationResult:
    """Write a mutation's `table`, `changes` and `refused` requests to a new folder and return the written tables."""
    return MutationResult(**write_tables_atomically(mutation._asdict(), output))


def run_requests(
    table: DataFrame,
    requests: DataFrame,
    contract: Contract,
    first_version: int,
    output: str,
) -> DataFrame:
    """Apply requests one commit at a time, write the mutation and its `receipts`, and return the receipts."""
    mutation, receipts = apply_in_order(table, requests, contract, first_version)
    return write_tables_atomically(mutation._asdict() | {"receipts": receipts}, output)[
        "receipts"
    ]


def load_table(
    extract: DataFrame, contract: Contract, line_id_col: str, output: str
) -> LoadResult:
    """Load an extract into `table` and `quarantine` outputs, and verify that the written keys are unique."""
    result = LoadResult(
        **write_tables_atomically(
            load_extract(extract, contract, line_id_col)._asdict(), output
        )
    )
    profile = profile_keys(result.table, contract).first()
    if profile.row_count != profile.distinct_key_count:
        raise RuntimeError(f"the table loaded to {output} has repeated keys: {profile}")
    return result


def resync_replica(
    replica: DataFrame,
    feed: DataFrame,
    source: DataFrame,
    contract: Contract,
    commit: Commit,
    output: str,
) -> DataFrame:
    """Merge the feed into a replica and correct any remaining differences from the source table as of `commit`.

    Writes `corrections` and the new `replica` to `output` and returns the corrections. Raises if differences remain.
    """
    merged_df = materialize(merge_feed(replica, feed, contract))
    corrections = write_table(
        build_corrective_changes(merged_df, source, contract, commit),
        f"{output}/corrections",
    )
    corrected_df = write_table(
        apply_corrections(merged_df, corrections, contract), f"{output}/replica"
    )
    if not build_corrective_changes(corrected_df, source, contract, commit).isEmpty():
        raise RuntimeError(
            f"the replica written to {output} still differs from its source"
        )
    return corrections
