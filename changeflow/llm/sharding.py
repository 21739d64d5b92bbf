"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., "Maglev", NSDI 2016).

Each shard has its own permutation of the slots of a prime-sized lookup table, and the shards claim their next free
slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard remaps few
keys between the other shards. The table is broadcast, so assignment takes one lookup per row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from changeflow.llm.tasks import unique_column_name
from changeflow.sources.folders import write_filed

TABLE_SIZE = 65_537

# Caps the broadcast size while allowing for 10,000 shards of 100 slots each.
MAX_TABLE_SIZE = 1 << 20


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. The result depends on the set of shards, not on their order."""
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime up to {MAX_TABLE_SIZE}")
    if not 1 <= len(shards) <= size:
        raise ValueError("there must be at least one shard, and a slot for each")
    table: list[int | None] = [None] * size
    for shard, permutation in islice(
        cycle([(shard, _slot_permutation(shard, size)) for shard in shards]), size
    ):
        table[next(slot for slot in permutation if table[slot] is None)] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add each row's `slot`, from the XXH64 of its key as a string, and the matching `shard`, without a shuffle.

    Rows with equal keys share a shard, as do all rows with a null key. Duplicate rows are preserved. Existing
    `slot` and `shard` columns are overwritten and all other columns are preserved.
    """
    slot = unique_column_name(df, "table_slot")
    shard = unique_column_name(df, "table_shard")
    table = pa.table(
        {
            slot: range(table_size),
            shard: pa.array(build_lookup_table(shards, table_size), pa.int32()),
        }
    )
    key_slot = pmod(xxhash64(col(key).cast("string")), lit(table_size))
    joined = df.join(
        broadcast(df.sparkSession.createDataFrame(table)), key_slot == col(slot), "left"
    )
    return joined.withColumns(
        {"slot": col(slot).cast("int"), "shard": col(shard)}
    ).drop(slot, shard)


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the output of `assign_shards` to a new folder, partitioned by shard, and read it back.

    A shard that is oversized or contains a hot key is split across several tasks. The write is atomic. Empty shards
    have no partition folder, and an empty input returns an empty DataFrame.
    """
    return write_filed(
        assign_shards(df, shards, key, table_size).hint("rebalance", "shard"),
        path,
        "shard",
    )


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Generate the shard's permutation of the slots. Any step visits every slot because `size` is prime."""
    offset, step = (
        xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
    )
    offset, step = offset % size, step % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))
