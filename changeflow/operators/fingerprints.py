"""A cheap probabilistic check for missing events between full reconciliations, using about three bytes per record.

The summary is a distributed table rather than one large filter, so it is never collected on one node. Event ids
are hashed into shards of about 64 ids, with a 24-bit fingerprint per id. A stored event always matches its
fingerprint; a missing event matches with a false positive rate of about 1 in 90,000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    contains,
    lit,
    lpad,
    shiftrightunsigned,
    sort_array,
    unhex,
    xxhash64,
)

from changeflow.contract import Contract
from changeflow.functions.checks import null_as_false
from changeflow.functions.times import utc_date
from changeflow.operators.audit import get_table_records
from changeflow.operators.feed import distinct_events

_IDS_PER_SHARD = 64


def build_fingerprint_summary(audit: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per `shard` with its concatenated `fingerprints` and the total `shard_count`."""
    records = get_table_records(audit, contract)
    shard_count = records.count() // _IDS_PER_SHARD + 1
    return (
        records.select(_shard(shard_count), _fingerprint().alias("fingerprint"))
        .groupBy("shard")
        .agg(
            unhex(array_join(sort_array(collect_set("fingerprint")), "")).alias(
                "fingerprints"
            )
        )
        .withColumn("shard_count", lit(shard_count).cast("bigint"))
    )


def flag_missing_events(
    feed: DataFrame, summary: DataFrame, contract: Contract
) -> DataFrame:
    """Return each event's id and commit date, flagged as `missing` if its fingerprint is not in the summary."""
    shard_count = next(
        (row.shard_count for row in summary.select("shard_count").take(1)), 1
    )
    has_match = null_as_false(contains("fingerprints", unhex(_fingerprint())))
    return (
        distinct_events(feed, contract)
        .select(
            "event_id",
            utc_date("commit_timestamp").alias("commit_date"),
            _shard(shard_count),
        )
        .join(summary, "shard", "left")
        .select("event_id", "commit_date", (~has_match).alias("missing"))
    )


def _shard(shard_count: int) -> Column:
    """Derive the shard number from the upper 40 bits of the event id hash."""
    return (shiftrightunsigned(xxhash64("event_id"), 24) % shard_count).alias("shard")


def _fingerprint() -> Column:
    """Return the lower 24 bits of the event id hash as six hexadecimal digits."""
    return lpad(F.hex(xxhash64("event_id").bitwiseAND(0xFFFFFF)), 6, "0")
