"""Tests for contract, commit and endpoint validation, session defaults and the shared checkpoint directory."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from changeflow import Commit, Contract, Endpoint
from changeflow.queries.fleet import SIGNALS
from changeflow.session import set_defaults, shared_folder
from changeflow.streaming.runner import state_on_disk
from tests.rows import NOON


def extend_payload_schema(name, data_type):
    return StructType([*SIGNALS.payload, StructField(name, data_type)])


@pytest.mark.parametrize(
    "changes",
    [
        {"table": "signals; DROP TABLE signals"},
        {"catalog": "a.b"},
        {"schema": "main\n"},
        {"key": "absent"},
        {"updatable": ("absent",)},
        {"publishable": ()},
        {"publishable": ("upsert",)},
        {"payload": extend_payload_schema("event_id", StringType())},
        {"payload": extend_payload_schema("_rank", StringType())},
        {"payload": extend_payload_schema("tags", ArrayType(StringType()))},
    ],
)
def test_invalid_contract_is_rejected(changes):
    with pytest.raises(ValueError):
        replace(SIGNALS, **changes)


def test_probe_id_and_day_folder_are_derived_from_contract():
    assert SIGNALS.probe_id == "vehicle_signals-__kafka_smoke__-v0-insert"
    assert (
        SIGNALS.day_folder(date(2026, 8, 5))
        == "events/poc_notifications/main/vehicle_signals/2026/08/05"
    )


def test_contract_from_dict():
    columns = [
        {"name": "id", "type": "bigint"},
        {"name": "note", "type": "string", "nullable": True},
    ]
    base_config = {
        "source": "shop",
        "catalog": "main",
        "schema": "sales",
        "table": "carts",
        "key": "id",
    }
    contract = Contract.from_dict(
        base_config | {"payload": columns, "updatable": ["note"]}
    )
    assert (contract.columns, contract.required_columns, contract.updatable) == (
        ["id", "note"],
        ["id"],
        ("note",),
    )
    with pytest.raises(ValueError, match="note"):
        contract.ensure_required("id", "note")


@pytest.mark.parametrize("version, time", [(-1, NOON), (1, datetime(2026, 3, 5))])
def test_commit_rejects_negative_version_or_naive_timestamp(version, time):
    with pytest.raises(ValueError):
        Commit(version, time)


def test_endpoint_requires_location_and_omits_options_from_repr():
    with pytest.raises(ValueError):
        Endpoint()
    assert "changes" not in repr(Endpoint(format="kafka", options={"topic": "changes"}))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_defaults_do_not_override_session_config(spark):
    assert set_defaults(spark, {"spark.sql.session.timeZone": "UTC"}) == []
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with state_on_disk(spark):
        assert "RocksDB" in spark.conf.get(provider_key)
    assert spark.conf.get(provider_key, None) is None


def test_shared_folder_uses_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/some-application"
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert shared_folder(session) == "hdfs:///shared"
