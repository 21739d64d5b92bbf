"""Tests that parallel message packing produces the same batches as a sequential pass."""

from __future__ import annotations

from random import Random

import pytest

from changeflow.operators.packing import pack_message_batches
from changeflow.queries import consuming
from changeflow.queries.catalog import prepend_shared_ctes
from tests.comparison import run_sql, sample_tables_dir
from tests.rows import at, collect, make_delivery, make_df


def reference_pack_messages(messages: list[dict], max_bytes: int) -> list[dict]:
    batches = []
    sort_columns = ("partition_id", "enqueued_time", "sequence_number", "delivery_id")
    eligible_messages = [
        message
        for message in messages
        if message["partition_id"] and message["body"] is not None
    ]
    for message in sorted(
        eligible_messages, key=lambda message: [message[name] for name in sort_columns]
    ):
        size = len(message["body"])
        partition = message["partition_id"]
        batch = (
            batches[-1]
            if batches and batches[-1]["partition_id"] == partition
            else None
        )
        if not batch or batch["byte_count"] + size > max_bytes:
            batch_number = batch["batch_number"] + 1 if batch else 1
            batch = {
                "partition_id": partition,
                "batch_number": batch_number,
                "first_delivery_id": message["delivery_id"],
            }
            batches.append(batch)
        batch["last_delivery_id"] = message["delivery_id"]
        batch["message_count"] = batch.get("message_count", 0) + 1
        batch["byte_count"] = batch.get("byte_count", 0) + size
        batch["oversized"] = batch["byte_count"] > max_bytes
    return batches


@pytest.mark.parametrize("limit, fan_in", [(10, 256), (10, 6), (150, 6)])
def test_packing_matches_reference_for_edge_case_sizes_across_splits(
    spark, fine_splits, limit, fan_in
):
    rng = Random(limit)
    messages = [
        make_delivery(
            delivery_id,
            rng.choice(
                [None, *(b"x" * size for size in (0, 0, 1, 1, 2, 3, 3, 5, 9, 10, 11))]
            ),
            partition_id=rng.choice(["0", "0", "0", "1", None]),
            enqueued_time=at(rng.randrange(20)),
            sequence_number=rng.randrange(20),
        )
        for delivery_id in range(500)
    ]
    batches_df = pack_message_batches(
        make_df(spark, "deliveries", messages), limit, fan_in
    )
    assert collect(
        batches_df, "partition_id", "batch_number"
    ) == reference_pack_messages(messages, limit)


def test_packing_matches_reference_on_sample_deliveries(spark):
    tables_dir = sample_tables_dir("sf0.1")
    messages = run_sql(
        prepend_shared_ctes("SELECT * FROM placed"), tables_dir
    ).to_pylist()
    batches = collect(
        consuming.pack_message_batches(spark, tables_dir),
        "partition_id",
        "batch_number",
    )
    assert batches == reference_pack_messages(messages, consuming.QUEUE_BATCH_BYTES)
