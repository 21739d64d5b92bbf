"""Tests for tables on shared storage: atomic writes, first-write-wins inserts and upserts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import lit, raise_error

from changeflow.queries.fleet import SIGNALS
from changeflow.sources.audit_store import AuditStore
from changeflow.sources.endpoints import kafka_records_to_deliveries
from changeflow.sources.folders import (
    StagingFolder,
    Folder,
    append_once,
    drafting,
    read_appended,
    write_tables_atomically,
)
from changeflow.sources.upsert_table import UpsertTable
from tests.rows import (
    NOON,
    at,
    change,
    collect,
    collect_column,
    make_df,
    append_parquet_file,
    record,
)

COUNT_SCHEMA = "key string, count bigint"


def make_records_df(spark, versions, body):
    """Build audit records with the same body, split across two commit dates by version parity."""
    rows = [
        record(change(version=version, time=at(version % 2 * 86_400)), body=body)
        for version in versions
    ]
    return make_df(spark, "audit_records", rows).withColumn(
        "delivery_id", lit(1).cast("bigint")
    )


def test_append_is_idempotent_per_write_id(spark, tmp_path):
    path = str(tmp_path / "log")
    assert read_appended(spark, path, "id bigint").count() == 0
    for write_id, start in [("first", 0), ("first", 10), ("second", 20)]:
        append_once(spark.range(start, start + 2), path, write_id)
    assert collect_column(read_appended(spark, path, "id bigint"), "id", "id") == [
        0,
        1,
        20,
        21,
    ]


def test_append_partitions_by_date_and_is_idempotent_across_dates(spark, tmp_path):
    append_parquet_file(
        tmp_path / "written_on=2020-01-01" / "write_id=old", "id bigint", [{"id": 1}]
    )
    for write_id, start in [("old", 2), ("new", 3)]:
        append_once(spark.range(start, start + 1), str(tmp_path), write_id)
    assert collect_column(
        read_appended(spark, str(tmp_path), "id bigint"), "id", "id"
    ) == [1, 3]
    assert collect_column(
        read_appended(spark, str(tmp_path), "id bigint", since=date(2020, 1, 2)), "id"
    ) == [3]


def test_multi_table_write_is_atomic_and_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "out")
    with pytest.raises(Exception, match="second table"):
        write_tables_atomically(
            {
                "a": spark.range(3),
                "b": spark.range(3).filter(raise_error("second table").isNull()),
            },
            path,
        )
    assert not (tmp_path / "out").exists()
    assert write_tables_atomically({"a": spark.range(3)}, path)["a"].count() == 3
    with pytest.raises(FileExistsError):
        write_tables_atomically({"a": spark.range(5)}, path)


def test_exactly_one_concurrent_publish_succeeds_per_target(spark, tmp_path):
    root = Folder(spark, str(tmp_path))

    def try_publish(writer_id: int) -> bool:
        with drafting(root) as staging:
            staging.touch(f"from-{writer_id}")
            published = staging.publish(root / f"prize-{writer_id // 8}")
            assert published != (staging / f"from-{writer_id}").exists()
            return published

    with ThreadPoolExecutor(8) as pool:
        published_ids = [
            writer_id
            for writer_id, published in enumerate(pool.map(try_publish, range(160)))
            if published
        ]
    assert [writer_id // 8 for writer_id in published_ids] == list(range(20))
    assert {path.name for path in tmp_path.rglob("from-*")} == {
        f"from-{writer_id}" for writer_id in published_ids
    }


def test_first_write_wins_and_retries_are_idempotent(spark, tmp_path):
    store = AuditStore(spark, str(tmp_path), SIGNALS)
    assert store.add(make_records_df(spark, [1, 2], "old"), "a").count() == 2
    for _ in range(2):
        assert collect_column(
            store.add(make_records_df(spark, [1, 2, 3], "new"), "b"), "commit_version"
        ) == [3]
    assert collect_column(store.read(), "body", "commit_version") == [
        "old",
        "old",
        "new",
    ]
    assert {path.name for path in tmp_path.glob("commit*")} == {
        "commit_date=2026-03-05",
        "commit_date=2026-03-06",
    }


def test_write_reads_only_affected_date_partitions(spark, tmp_path):
    store = AuditStore(spark, str(tmp_path), SIGNALS)
    store.add(make_records_df(spark, [1, 2], "old"), "a")
    files = store.add(make_records_df(spark, [4], "new"), "b").inputFiles()
    assert files and all("commit_date=2026-03-05" in file for file in files)


def test_concurrent_writers_create_each_path_once(spark, tmp_path):
    def write(name: str) -> list[int]:
        store = AuditStore(spark, str(tmp_path), SIGNALS)
        return collect_column(
            store.add(
                make_records_df(spark, range(int(name), int(name) + 6), name), name
            ),
            "commit_version",
        )

    with ThreadPoolExecutor(4) as pool:
        created = dict(zip("0246", pool.map(write, "0246")))
    stored = [
        (row["commit_version"], row["body"])
        for row in collect(AuditStore(spark, str(tmp_path), SIGNALS).read())
    ]
    assert sorted(version for version, _ in stored) == list(range(12))
    assert sorted(stored) == sorted(
        (version, name) for name, versions in created.items() for version in versions
    )


@pytest.mark.parametrize("rival, created, drafts", [([3], [1, 2], 1), ([2, 3], [1], 2)])
def test_write_conflict_restages_only_if_keys_overlap(
    spark, tmp_path, monkeypatch, rival, created, drafts
):
    original_publish = StagingFolder.publish
    attempted_paths = []

    def publish_after_concurrent_write(staging: StagingFolder, target: Folder) -> bool:
        attempted_paths.append(staging.path)
        if len(attempted_paths) == 1:
            AuditStore(spark, str(tmp_path), SIGNALS).add(
                make_records_df(spark, rival, "rival"), "rival"
            )
            attempted_paths.pop()
        return original_publish(staging, target)

    monkeypatch.setattr(StagingFolder, "publish", publish_after_concurrent_write)
    store = AuditStore(spark, str(tmp_path), SIGNALS)
    assert (
        collect_column(
            store.add(make_records_df(spark, [1, 2], "own"), "own"),
            "commit_version",
            "commit_version",
        )
        == created
    )
    assert collect_column(store.read(), "commit_version", "commit_version") == [1, 2, 3]
    assert len(set(attempted_paths)) == drafts


def test_next_writer_recovers_partially_applied_write(spark, tmp_path, monkeypatch):
    store = AuditStore(spark, str(tmp_path), SIGNALS)
    original_move_to = Folder.move_to

    def fail_on_second_partition(folder: Folder, target: Folder) -> None:
        if "2026-03-06" in target.path:
            raise OSError("lost the connection")
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_on_second_partition)
        store.add(make_records_df(spark, [1, 2], "old"), "a")
    assert store.add(make_records_df(spark, [1, 2], "new"), "b").count() == 0
    assert collect_column(store.read(), "body") == ["old", "old"]


def test_upserts_and_deletes_match_reference_dict_across_snapshots(spark, tmp_path):
    rng, expected = Random(2), {}
    table = UpsertTable(spark, str(tmp_path), COUNT_SCHEMA, ["key"], snapshot_every=3)
    for step in range(7):
        upserts = dict.fromkeys(rng.sample("abcdefgh", 3), step)
        deleted_keys = rng.sample("abcdefgh", 2)
        upserts_df = make_df(
            spark,
            COUNT_SCHEMA,
            [{"key": key, "count": count} for key, count in upserts.items()],
        )
        table.upsert(
            upserts_df,
            f"write-{step}",
            replacing=make_df(
                spark, COUNT_SCHEMA, [{"key": key} for key in deleted_keys]
            ),
        )
        table.upsert(upserts_df.withColumn("count", lit(99)), f"write-{step}")
        expected = {
            key: count for key, count in expected.items() if key not in deleted_keys
        } | upserts
        assert dict(table.read().collect()) == expected
    assert all(
        "table_revision=000000000006" in file for file in table.read().inputFiles()
    )


def test_find_returns_only_current_values(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNT_SCHEMA, ["key"])
    initial_df = make_df(
        spark, COUNT_SCHEMA, [{"key": key, "count": 1} for key in "abc"]
    )
    table.upsert(initial_df, "first")
    table.upsert(
        make_df(spark, COUNT_SCHEMA, [{"key": "a", "count": 2}]),
        "second",
        replacing=initial_df.filter("key = 'b'"),
    )
    assert dict(table.find(initial_df.filter("key < 'c'")).collect()) == {"a": 2}


def test_find_supports_partial_key_lookup(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), COUNT_SCHEMA, ["count", "key"], found_by=["count"]
    )
    initial_df = make_df(
        spark, COUNT_SCHEMA, [{"key": key, "count": 1} for key in "abc"]
    )
    table.upsert(initial_df, "first")
    table.upsert(
        make_df(spark, COUNT_SCHEMA, [{"key": "a", "count": 2}]),
        "second",
        replacing=initial_df.filter("key < 'c'"),
    )
    assert dict(table.find(initial_df).collect()) == {"c": 1}


def test_converts_kafka_records_to_deliveries(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = [
        {
            "key": b"k",
            "value": b"v",
            "partition": partition,
            "offset": 9,
            "timestamp": NOON,
        }
        for partition in (0, 1)
    ]
    deliveries_df = kafka_records_to_deliveries(make_df(spark, schema, records))
    first, second = collect(deliveries_df, "partition_id")
    assert deliveries_df.dtypes == make_df(spark, "deliveries", []).dtypes
    assert first["delivery_id"] != second["delivery_id"]
    assert (
        second["partition_id"],
        second["sequence_number"],
        second["broker_offset"],
    ) == ("1", 9, "9")
