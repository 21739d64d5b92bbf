"""Edge-case data for a small deployment: ties, duplicates, boundary values and malformed records.

All data is synthetic, including the corrupted bodies and the credential-like text.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from changeflow.contract import CHANGE_TYPES, PROBE_COMMIT, PROBE_KEY
from changeflow.operators.telemetry import FAILED, PROCESSED, REJECTED
from changeflow.queries.fleet import SIGNALS
from tests.rows import (
    body,
    change,
    make_delivery,
    make_envelope,
    event_id,
    make_telemetry_row,
    get_audit_path,
    record,
    signal,
)

SAFE_KEYS = ["hot"] * 8 + ["a", "A", "b.1", "c_2", "d", "e", "x-v12-insert"]
KEYS = [*SAFE_KEYS, "line\n", "two words", "é", "", "x/y", 'q"\\']
VEHICLES = ["VAN-1", "VAN_2", "TRK-3", "van-1"] * 4 + [
    "Kühl-4",
    "\N{DELIVERY TRUCK}",
    "",
    "\N{NO-BREAK SPACE}",
    "\x1f",
]
SIGNAL_TYPES = ["coolant_temp", "speed", "level"] * 5 + [
    "SPEED",
    "\t",
    "a,b",
    "\N{FULLWIDTH TILDE}",
]
VALUES = [0.0, 1.0, 2.5, -14.0, 95.0, 60.0] * 5 + [
    5e-4,
    1e7,
    2e23,
    1.0000005,
    -2.5e-6,
    math.nan,
    math.inf,
    -math.inf,
]
DAYS = [datetime(2026, 3, day, tzinfo=UTC) for day in (2, 4, 5, 5, 7, 8, 10, 13, 14)]
OFFSET_SECONDS = [
    0,
    0,
    1e-6,
    -1e-6,
    0.9995,
    1,
    59,
    60,
    60.000001,
    120,
    300,
    300.000001,
    600,
    600.000001,
    900,
    3600,
]
TIMESTAMP_STRINGS = ["2026-03-04T09:15:02Z", "2026-03-04T11:15:02.000+02:00"] * 8 + [
    "2026-03-08T02:30:00.999999999-03:30",
    "0001-01-01T00:00:00Z",
    "2024-02-29T23:59:59.9+14:00",
    "2026-03-04T09:15:02+14:01",
    "2026-02-30T00:00:00Z",
    "2026-03-04T24:00:00Z",
    "2026-03-04T09:15:02",
    "2026-03-04T09:15:02Z\n",
    "2026",
    "",
    None,
]
PARTITION_METADATA = [("0", None), ("1", None), ("1", '{"PartitionId":"7"}')] * 5 + [
    (" 1", None),
    (None, '{"partitionId":"0"}'),
    ("", '{"Last":{"PartitionId":"9"},"PARTITIONID":10}'),
    ("\t", '{"partitionid":" ","PartitionId":"1"}'),
    (None, '{"PartitionId":1.5}'),
    (None, '["1"]'),
    (None, None),
]
WRONG_FOLDERS = ["", "2026/03/05/", "2026/02/30/", "ältere =%/"]
PROBE = change(PROBE_KEY, 0, time=PROBE_COMMIT.at)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    feed = _generate_feed(rng)
    return {
        "signal_changes": feed,
        "vehicle_signals": _generate_snapshot(rng),
        "signal_replica": [
            row | {"commit_version": rng.choice([-5, 40, 58, 59, 99])}
            for row in _generate_snapshot(rng)
        ],
        "signal_imports": _generate_imports(rng),
        "change_requests": generate_edge_case_requests(rng, 150),
        "deliveries": _generate_deliveries(rng, feed),
        "audit_records": (records := _generate_audit_records(rng, feed)),
        "audit_listing": [
            {"audit_path": row["audit_path"], "listed_at": _random_timestamp(rng)}
            for row in rng.choices(records + _generate_audit_records(rng, feed), k=250)
        ],
        "receiver_telemetry": [
            _generate_telemetry_row(rng, rng.choice([*feed, PROBE, PROBE]))
            for _ in range(900)
        ],
        "replay_requests": _generate_replays(rng, feed),
        "publisher_restarts": _generate_restarts(rng),
        "subscription_rules": _rules(rng),
    }


def generate_edge_case_requests(rng: Random, count: int) -> list[dict]:
    """Generate change requests with tied timestamps, a hot key, repeated values and invalid fields."""
    return [
        {
            "request_id": request_id,
            "requested_at": _add_random_offset(rng, DAYS[0]),
            "change_mode": rng.choice(
                ["update"] * 8 + ["insert"] * 4 + ["Insert", "UPDATE", "update ", None]
            ),
            "signal_id": rng.choice([*KEYS, None] + [f"rare-{rng.randrange(40)}"] * 20),
            "vehicle_id": rng.choice([*VEHICLES, None, None]),
            "signal_type": rng.choice([*SIGNAL_TYPES, None]),
            "signal_value": rng.choice(
                [1.0, 1.0, 2.5, math.nan, rng.choice([*VALUES, None, None])]
            ),
        }
        for request_id in rng.sample(range(10_000), count)
    ]


def fuzz_body(rng: Random, row: dict) -> bytes | None:
    """Return a randomly reformatted or corrupted variant of the row's message body."""
    text, envelope = body(row), make_envelope(row)
    payload = envelope["payload"]
    commit_time = row["_commit_timestamp"]
    invalid_values = [None, 1, "1", " ", True, [], {}]
    variants = [
        json.dumps(envelope, indent=2, sort_keys=True),
        body(
            row,
            commit_timestamp=commit_time.astimezone(
                timezone(timedelta(hours=-9))
            ).isoformat(timespec="milliseconds"),
        ),
        body(row, commit_timestamp=(commit_time + timedelta(days=1)).isoformat()),
        body(row, commit_timestamp=rng.choice(TIMESTAMP_STRINGS[-8:])),
        body(row, payload=payload | {"signal_value": 7}),
        body(row, payload=payload | {"updated_at": rng.choice(TIMESTAMP_STRINGS)}),
        body(
            row,
            payload=payload
            | {rng.choice([*payload, "unit"]): rng.choice(invalid_values)},
        ),
        body(
            row,
            **{
                rng.choice([*envelope, "Event_Id"]): rng.choice(
                    [None, 1, -1, 4.0, "x", "", False, [], {}]
                )
            },
        ),
        body(row, payload=None),
        text.replace(
            '"schema":"main",',
            rng.choice(["", '"schema":"m\\u0061in",', '"schema":"main",' * 2]),
        ),
        text + rng.choice([" ", "\n", " ok", ",", "]", text]),
        rng.choice(
            [
                text[:-1],
                text[:-1] + ",}",
                f"[{text}]",
                text.replace('"', "'"),
                "\N{BYTE ORDER MARK}" + text,
            ]
        ),
        rng.choice(
            [
                "",
                "null",
                "{}",
                '{"note":"AccountKey =made-up; SAS-TOKEN"}',
                "kafka.sasl clientsecret",
            ]
        ),
    ]
    return rng.choice(
        [variant.encode() for variant in variants]
        + [text.encode().replace(b"main", b"m\xffn"), None]
    )


def _random_timestamp(rng: Random) -> datetime:
    return _add_random_offset(rng, rng.choice(DAYS))


def _add_random_offset(rng: Random, timestamp: datetime) -> datetime:
    return timestamp + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _content(rng: Random) -> dict:
    return {
        "value": rng.choice(VALUES),
        "vehicle_id": rng.choice(["VAN-1", rng.choice(VEHICLES)]),
        "signal_type": rng.choice(["speed", rng.choice(SIGNAL_TYPES)]),
        "updated_at": DAYS[0] + timedelta(microseconds=rng.choice([0, 0, 1, 1000])),
    }


def _generate_feed(rng: Random) -> list[dict]:
    commit_times = {version: _random_timestamp(rng) for version in range(-1, 60)}
    rows = {}
    for _ in range(330):
        key, version = rng.choice(KEYS), rng.choice(list(commit_times))
        change_type = rng.choice([*CHANGE_TYPES, "update_postimage"] * 8 + ["INSERT"])
        commit_time = (
            _random_timestamp(rng) if rng.random() < 0.1 else commit_times[version]
        )
        rows[key, version, change_type] = change(
            key, version, change_type, commit_time, **_content(rng)
        )
    return rng.sample(list(rows.values()) * 2, int(1.5 * len(rows)))


def _generate_snapshot(rng: Random) -> list[dict]:
    keys = sorted({*KEYS, *(f"rare-{i}" for i in range(30))})
    return [
        signal(key, **rng.choice([{"value": 1.0}, _content(rng)]))
        for key in rng.sample(keys, 32)
    ]


def _generate_imports(rng: Random) -> list[dict]:
    rows = [
        {
            name: request[name]
            for name in ("signal_id", "vehicle_id", "signal_type", "signal_value")
        }
        for request in generate_edge_case_requests(rng, 70)
    ]
    return [
        row
        | {"import_id": import_id}
        | {name: rng.choice(TIMESTAMP_STRINGS) for name in SIGNALS.time_columns}
        for import_id, row in enumerate(rng.choices(rows, k=130))
    ]


def _is_publishable_with_safe_key(row: dict) -> bool:
    return row["_change_type"] in SIGNALS.publishable and row["signal_id"] in SAFE_KEYS


def _generate_deliveries(rng: Random, feed: list[dict]) -> list[dict]:
    rows = []
    candidates = (
        feed
        + [row for row in feed if _is_publishable_with_safe_key(row)] * 10
        + [PROBE] * 20
    )
    for delivery_id in rng.sample(range(10_000), 900):
        row = rng.choice(candidates)
        partition, context = rng.choice(PARTITION_METADATA)
        delivery = make_delivery(
            delivery_id,
            fuzz_body(rng, row) if rng.random() < 0.4 else body(row),
            partition_key=rng.choice([row["signal_id"]] * 20 + ["other", None]),
            partition_id=partition,
            partition_context=context,
            sequence_number=rng.randrange(-3, 240),
            enqueued_time=_add_random_offset(
                rng, rng.choice([row["_commit_timestamp"], rng.choice(DAYS)])
            ),
        )
        rows.append(
            rng.choice(rows) | {"delivery_id": delivery_id}
            if rows and rng.random() < 0.1
            else delivery
        )
    return rows


def _generate_audit_records(rng: Random, feed: list[dict]) -> list[dict]:
    day_prefix = f"{SIGNALS.audit_prefix}2026/03/05/"
    edge_case_names = ["_hidden", ".dot", "", "n" * 240, "n" * 241, "deeper/x", "../x"]
    records_by_path = {
        f"{day_prefix}{name}.json": record(feed[0], body=rng.choice(["", "a\nb"]))
        for name in edge_case_names
    }
    for row in [*rng.sample(feed, 300), PROBE]:
        path, name = get_audit_path(row), f"{event_id(row)}.json"
        misplaced_paths = [
            SIGNALS.audit_prefix + folder + name for folder in WRONG_FOLDERS
        ]
        unrelated_paths = [f"{path}.tmp", path.replace("/main/", "/staging/")]
        text = (
            (fuzz_body(rng, row) or b"").decode(errors="ignore")
            if rng.random() < 0.25
            else body(row)
        )
        created_at = _add_random_offset(rng, row["_commit_timestamp"])
        records_by_path[rng.choice([path] * 25 + misplaced_paths + unrelated_paths)] = (
            record(row, body=text, created_at=created_at)
        )
    return [row | {"audit_path": path} for path, row in records_by_path.items()]


def _generate_telemetry_row(rng: Random, row: dict) -> dict:
    props = {
        "event_id": event_id(row),
        "partition": rng.choice("0011"),
        "offset": "100",
        "sequence_number": str(rng.randrange(-5, 200)),
        "enqueued_time": _add_random_offset(rng, row["_commit_timestamp"]).isoformat(),
        "receiver_latency_ms": rng.choice(["0", "12.5", "1e3", "-1", "250.125"]),
        "duplicate": rng.choice(["False", "false", "TRUE"]),
        "change_type": row["_change_type"],
        "commit_version": str(row["_commit_version"]),
        "commit_timestamp": row["_commit_timestamp"].isoformat(),
    }
    if rng.random() < 0.2:
        props[rng.choice(list(props))] = rng.choice(
            [None, "", " ", "+1", "1 ", "1e999", "9" * 19, "NaN", "01"]
        )
    event_name = rng.choice([PROCESSED] * 6 + [FAILED] * 3 + [REJECTED, "Heartbeat"])
    entry = make_telemetry_row(
        event_name, _add_random_offset(rng, row["_commit_timestamp"]), **props
    )
    return entry | {"props": None} if rng.random() < 0.01 else entry


def _generate_replays(rng: Random, feed: list[dict]) -> list[dict]:
    event_ids = [event_id(row) for row in rng.sample(feed, 60)] + [
        None,
        "",
        "unknown",
        "_hidden",
    ]
    return [
        {
            "replay_id": replay_id,
            "started_at": _random_timestamp(rng),
            "event_id": rng.choice(event_ids),
        }
        for replay_id in range(150)
    ]


def _generate_restarts(rng: Random) -> list[dict]:
    stop_times = [_random_timestamp(rng) for _ in range(40)]
    return [
        {
            "restart_id": restart_id,
            "stopped_at": stopped_at,
            "restarted_at": _add_random_offset(rng, stopped_at),
        }
        for restart_id, stopped_at in enumerate(stop_times)
    ]


def _rules(rng: Random) -> list[dict]:
    return [
        {
            "rule_id": rule_id,
            "subscriber": rng.choice(
                ["workshop", "Workshop", "", "a/b", "Kühlung", "007"]
            ),
            "change_type": rng.choice([None, None, *CHANGE_TYPES, "INSERT"]),
            "signal_type": rng.choice([None, None, "speed", "level"]),
            "vehicle_prefix": rng.choice([None, None, "", "VAN_", "VAN", "Kü"]),
            "min_value": rng.choice([None, None, None, 1.0, -math.inf, math.nan]),
            "max_value": rng.choice([None, None, None, 60.0, math.inf, math.nan]),
        }
        for rule_id in range(25)
    ]
