"""Test the balance and stability of the shard lookup table, and the partitioned output files."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit

from changeflow.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents_df


def test_slot_counts_per_shard_differ_by_at_most_one():
    slot_counts = Counter(build_lookup_table(range(100)))
    assert set(slot_counts) == set(range(100))
    assert set(slot_counts.values()) == {TABLE_SIZE // 100, TABLE_SIZE // 100 + 1}
    assert build_lookup_table([3, 1, 2, 1], 13) == build_lookup_table([1, 2, 3], 13)


def test_removing_shard_reassigns_few_slots_of_remaining_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    "shards, size", [([1], 15), ([1], 1), ([], 13), (range(14), 13), ([1], 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_is_reproducible_without_spark_and_avoids_shuffle(
    spark, capsys
):
    sharded_df = assign_shards(spark.range(-50, 50), range(5), key="id", table_size=101)
    lookup_table = build_lookup_table(range(5), 101)
    for row in sharded_df.collect():
        slot = (
            int.from_bytes(xxhash.xxh64_digest(str(row.id).encode(), 42), signed=True)
            % 101
        )
        assert (row.slot, row.shard) == (slot, lookup_table[slot])
    sharded_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_writes_each_row_once_to_its_shard_partition(spark, tmp_path):
    docs = make_documents_df(
        spark, EDGE_CASE_TEXTS * 3, [None, *range(1, len(EDGE_CASE_TEXTS))] * 3
    ).withColumn("shard", lit("old"))
    written_df = write_shards(docs, f"{tmp_path}/shards", range(3))
    assert collect_sorted_by_id(written_df) == collect_sorted_by_id(
        assign_shards(docs, range(3))
    )
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert write_shards(docs.limit(0), f"{tmp_path}/none", range(3)).collect() == []
