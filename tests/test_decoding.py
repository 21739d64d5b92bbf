"""Strict decoding, the envelope rules and partition metadata. All corrupted text is made up for the tests."""

from __future__ import annotations

import json
import re
from datetime import datetime
from random import Random

import pytest

from changeflow import Contract
from changeflow.functions.oversized_json import read_oversized
from changeflow.operators import decoding
from changeflow.operators.decoding import detect_field_drift, parse_envelopes
from changeflow.operators.deliveries import (
    filter_accepted_deliveries,
    validate_deliveries,
    with_delivery_metadata,
)
from changeflow.operators.triage import group_rejected_messages
from changeflow.operators.validation import validate_bodies, validate_envelopes
from changeflow.queries.fleet import SIGNALS, FleetTables
from tests.rows import (
    body,
    change,
    collect,
    collect_column,
    make_delivery,
    make_envelope,
    make_df,
)

VALID_BODY = body()
VALID_ENVELOPE = make_envelope(change())
VALID_PAYLOAD = VALID_ENVELOPE["payload"]
TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))"
)


def make_deliveries_df(spark, bodies):
    return make_df(
        spark,
        "deliveries",
        [make_delivery(n, content) for n, content in enumerate(bodies)],
    )


def with_value(token: str) -> str:
    return VALID_BODY.replace(":12.5,", f":{token},")


def with_version(token: str) -> str:
    return VALID_BODY.replace(":42,", f":{token},")


def with_vehicle(token: str) -> str:
    return VALID_BODY.replace('"VAN-1"', token)


BODIES_BY_REASON = {
    None: [
        VALID_BODY,
        f" {VALID_BODY}\r\n",
        json.dumps(VALID_ENVELOPE, indent=2, sort_keys=True),
        VALID_BODY.replace('"schema"', r'"sch\u0065ma"'),
        body(commit_timestamp="2026-03-05T00:30:00+02:00"),
        body(change(version=0)),
        body(change(version=2**63 - 1)),
        body(change("x-v12-insert")),
        *map(with_value, ["50", "-0", "1e2", "1E-999", "1" + "0" * 40]),
        *map(
            with_vehicle,
            [
                '"Kühl \N{DELIVERY TRUCK}"',
                r'"\u001C"',
                r'"\u200B"',
                f'"{"long" * 50_000}"',
            ],
        ),
        with_value("12.5" + "0" * 1100),
    ],
    "malformed": [
        *(
            None,
            "",
            " ",
            "null",
            "42",
            '"text"',
            "[]",
            f"[{VALID_BODY}]",
            VALID_BODY[:-1],
            VALID_BODY[:-1] + ",}",
        ),
        *(
            VALID_BODY + suffix
            for suffix in (
                " ok",
                ",",
                "]",
                "}",
                "\0",
                VALID_BODY,
                f",{VALID_BODY}",
                ',"x"]',
                "/**/",
            )
        ),
        VALID_BODY + "\N{NO-BREAK SPACE}",
        "\N{BYTE ORDER MARK}" + VALID_BODY,
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace('"schema"', "schema"),
        VALID_BODY.replace('"schema":"main"', r'"schema":"main","sch\u0065ma":"main"'),
        VALID_BODY.encode().replace(b"VAN", b"V\xc3N"),
        VALID_BODY.encode().replace(b"VAN", b"\xed\xa0\x80"),
        VALID_BODY.encode("utf-16"),
        "[" * 5000,
        with_vehicle("[" * 2000 + '{"a":1,"a":1}' + "]" * 2000),
        with_vehicle("[" * 2000 + "]" * 1999 + "}"),
        *map(with_value, ["NaN", "-Infinity", "012", "+1", ".5", "1.", "0x10"]),
        *map(with_vehicle, ['"a\tb"', r'"\x"', '[{"a":1,"a":1}]']),
    ],
    "fields": [
        "{}",
        r'{"\ud800":1,"\ud801":2,"a":3}',
        body(trace="t"),
        body(trace="t").replace('"t"', "[" * 50_000 + "]" * 50_000),
        body(**{"long" * 20_000: 1}),
        body(payload=VALID_PAYLOAD | {"unit": "bar"}),
        body(payload={}),
        VALID_BODY.replace("event_id", "Event_Id"),
        VALID_BODY.replace('"commit_version":42,', ""),
        with_version('"42"').replace('"schema":"main",', ""),
    ],
    "types": [
        *map(
            with_version,
            ['"42"', "42.0", "4e1", "true", "null", '""', str(2**63), "4" * 5000],
        ),
        with_vehicle('{"a":' * 1100 + "1" + "}" * 1100),
        *map(
            with_value, ['"NaN"', '"Infinity"', '"12.5"', '""', "null", "false", "[1]"]
        ),
        *map(
            with_vehicle,
            [
                "7",
                "1e999",
                "true",
                "[]",
                "{}",
                r'{"\ud800":1,"a":2}',
                r'[{"\ud800":1,"a":2}]',
            ],
        ),
        *(
            body(commit_timestamp=time)
            for time in ("2026-03-05T12:00:00", "2026", "2026-02-30T00:00:00Z", None, 0)
        ),
        *(
            body(payload=payload)
            for payload in (json.dumps(VALID_PAYLOAD), [VALID_PAYLOAD], [], "", 1)
        ),
    ],
    "event_id": [body(event_id=None), body(event_id="\N{IDEOGRAPHIC SPACE}")],
    "source": [body(source="other"), body(source=None)],
    "catalog": [body(catalog="other")],
    "schema": [body(schema="Main")],
    "table": [body(table="other")],
    "primary_key": [
        body(change("s-1\n")),
        body(change("signal/001")),
        body(change("")),
    ],
    "change_type": [body(change(kind="delete")), body(change(kind="update_preimage"))],
    "commit_version": [body(change(version=-1))],
    "payload": [body(payload=None), json.dumps(VALID_ENVELOPE | {"payload": None})],
    "signal_id": [body(payload=VALID_PAYLOAD | {"signal_id": None})],
    "vehicle_id": list(map(with_vehicle, ["null", '""', r'"\u0085\u00a0"'])),
    "signal_type": [body(change(signal_type="\t"))],
    "signal_value": list(map(with_value, ["1e999", "-1" + "0" * 400, "1" * 5000])),
    "key_match": [body(primary_key="other")],
    "id_match": [body(event_id="wrong"), body(commit_version=43)],
}


def test_validate_bodies_returns_expected_rejection_reasons(spark):
    cases = [
        (content, reason)
        for reason, bodies in BODIES_BY_REASON.items()
        for content in bodies
    ]
    reasons = collect_column(
        validate_bodies(
            make_deliveries_df(spark, [content for content, _ in cases]), SIGNALS
        ),
        "reason",
        "delivery_id",
    )
    assert [
        case for case, reason in zip(cases, reasons, strict=True) if case[1] != reason
    ] == []


def test_null_payload_fails_all_payload_rules(spark):
    validated_df = validate_envelopes(
        parse_envelopes(make_deliveries_df(spark, [body(payload=None), "{"]), SIGNALS),
        SIGNALS,
    )
    assert collect_column(validated_df, "errors") == [
        "payload,signal_id,vehicle_id,signal_type,signal_value,key_match,id_match"
    ]


def reference_decoding_error(content: bytes) -> str | None:
    """Return the expected decode error, or None, using Python's JSON parser as the reference."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    def has_valid_type(name, value):
        if name in ("commit_timestamp", *SIGNALS.time_columns):
            return (
                isinstance(value, str)
                and re.fullmatch(TIMESTAMP_PATTERN, value, re.ASCII)
                and datetime.fromisoformat(value)
            )
        allowed_types = {
            "commit_version": [int],
            "signal_value": [int, float],
            "payload": [dict, type(None)],
        }
        return type(value) in allowed_types.get(name, [str, type(None)])

    try:
        envelope = json.loads(
            content.decode(),
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=int,
        )
    except ValueError:
        return "malformed"
    if not isinstance(envelope, dict):
        return "malformed"
    payload = (
        envelope["payload"]
        if isinstance(envelope.get("payload"), dict)
        else VALID_PAYLOAD
    )
    if (
        envelope.keys() != VALID_ENVELOPE.keys()
        or payload.keys() != VALID_PAYLOAD.keys()
    ):
        return "fields"
    try:
        return (
            None
            if all(has_valid_type(*field) for field in (envelope | payload).items())
            else "types"
        )
    except ValueError:
        return "types"


def test_values_exceeding_jvm_parser_limits_are_not_truncated(spark):
    bodies = [
        with_value("12.5" + "0" * 1100),
        with_vehicle('"' + "x" * 20_000_001 + r'\u00e9"'),
    ]
    parsed_df = parse_envelopes(make_deliveries_df(spark, bodies), SIGNALS).select(
        "delivery_id", "envelope.payload.*"
    )
    actual_df = parsed_df.orderBy("delivery_id").selectExpr(
        "signal_value", "length(vehicle_id)", "right(vehicle_id, 2)"
    )
    assert actual_df.collect() == [(12.5, 5, "-1"), (12.5, 20_000_002, "xé")]


@pytest.mark.parametrize(
    "original",
    [VALID_BODY, with_value("12.5" + "0" * 1100)],
    ids=["plain", "oversized"],
)
def test_fuzzed_bodies_match_reference_parser(spark, original):
    rng = Random(3)
    tokens = re.findall(rb'"[^"]*"|[0-9.]+|.', original.encode())
    replacements = [
        *tokens,
        b"",
        b" ",
        b"null",
        b"NaN",
        b"[",
        b"]",
        b"{}",
        b"[]",
        b"\\",
        b"'",
        b"-",
        b"e",
        b"\xff",
        b"\n",
    ]
    bodies = []
    for _ in range(8000):
        parts = (
            list(tokens)
            if rng.random() < 0.6
            else [bytes([byte]) for byte in original.encode()]
        )
        for _ in range(rng.choice([1, 1, 2])):
            parts[rng.randrange(len(parts))] = rng.choice(
                rng.choice([replacements, parts])
            )
        bodies.append(b"".join(parts))
    errors = collect_column(
        parse_envelopes(make_deliveries_df(spark, bodies), SIGNALS),
        "decode_error",
        "delivery_id",
    )
    assert set(errors) == {None, "malformed", "fields", "types"}
    assert [
        content
        for content, error in zip(bodies, errors)
        if reference_decoding_error(content) != error
    ] == []


def test_nullable_columns_accept_null_but_reject_wrong_types(spark):
    types = {
        "id": "bigint",
        "count": "int",
        "open": "boolean",
        "due": "timestamp",
        "fee": "double",
        "source": "string",
    }
    columns = [
        {"name": name, "type": dtype, "nullable": name not in ("id", "source")}
        for name, dtype in types.items()
    ]
    base_config = {
        name: VALID_ENVELOPE[name] for name in ("source", "catalog", "schema", "table")
    }
    contract = Contract.from_dict(base_config | {"key": "id", "payload": columns})
    base_payload = dict.fromkeys(types) | {"id": 7, "source": "web"}
    overrides = [
        {},
        {"open": True},
        {"count": 2**31},
        {"open": "true"},
        {"due": "soon"},
        {"id": "7"},
        {"source": " "},
    ]
    overrides += [{"fee": fee} for fee in ("NaN", "-Infinity", "+INF", "1.5")]
    bodies = [
        body(change("7"), payload=base_payload | override) + suffix
        for suffix in ("", " ")
        for override in overrides
    ]
    expected = [
        None,
        None,
        "types",
        "types",
        "types",
        "types",
        "payload_source",
        None,
        None,
        "types",
        "types",
    ]
    assert (
        collect_column(
            validate_bodies(make_deliveries_df(spark, bodies), contract),
            "reason",
            "delivery_id",
        )
        == 2 * expected
    )


def test_field_drift_sorts_names_by_code_point(spark):
    drifted_body = body(
        payload={"unit": None},
        **{"\N{DELIVERY TRUCK}": 1, "\N{FULLWIDTH TILDE}": 1, "Z": 1},
    )
    messages_df = make_deliveries_df(
        spark, [VALID_BODY, "{", drifted_body, body(**{"": 1})]
    )
    actual = collect(
        detect_field_drift(messages_df, SIGNALS), "delivery_id", "drift_level"
    )
    assert [
        (row["drift_level"], row["missing_fields"], row["extra_fields"])
        for row in actual
    ] == [
        ("envelope", "", "Z,\N{FULLWIDTH TILDE},\N{DELIVERY TRUCK}"),
        ("payload", ",".join(sorted(VALID_PAYLOAD)), "unit"),
        ("envelope", "", ""),
    ]


def test_partition_id_uses_first_matching_context_field(spark):
    expected_by_context = {
        '{"partitionId":"1"}': "1",
        ' {"PARTITIONID" : -12345678901234567890} ': "-12345678901234567890",
        '{"PartitionId":"1","PartitionId":"2"}': "1",
        '{"a":{"PartitionId":"2","PartitionId":3},"b":"\\"","PartitionId":" s\\"1"}': ' s"1',
        r'{"Partition\u0049d":"true"}': "true",
        '{"PartitionId":" ","partitionid":"1"}': None,
        '{"PartitionId":null,"partitionid":"1"}': None,
        '{"Part\N{LATIN SMALL LETTER DOTLESS I}tionId":"1"}': None,
        **{
            f'{{"PartitionId":{value}}}': None
            for value in ("1.0", "1e2", "true", '["1"]', '""', "NaN")
        },
        **{f'{{"PartitionId":"1"}}{suffix}': None for suffix in (" ok", ",{}", "]")},
        **dict.fromkeys(
            [
                "{'PartitionId':'1'}",
                '[{"PartitionId":"1"}]',
                '{"PartitionId":"',
                "{}",
                "null",
                "",
                None,
            ]
        ),
    }
    rows = [
        make_delivery(n, VALID_BODY, partition_id=" ", partition_context=context)
        for n, context in enumerate(expected_by_context)
    ]
    actual = collect(with_delivery_metadata(make_df(spark, "deliveries", rows)))
    assert {
        row["partition_context"]: row["partition_id"] for row in actual
    } == expected_by_context
    assert all(
        row["found_in"] == ("context" if row["partition_id"] else "none")
        for row in actual
    )


def test_large_adversarial_bodies_do_not_crash_or_hang(spark):
    bodies = [
        body(event_id="vehicle_signals-" + "-v1" * 100_000),
        body(event_id="vehicle_signals-a-v" + "1" * 300_000),
        '{"a":' + ", " * 100_000 + " " * 300_000,
        '{"' + " " * 300_000,
    ]
    groups_df = group_rejected_messages(
        validate_deliveries(make_deliveries_df(spark, bodies), SIGNALS), SIGNALS
    )
    assert [
        (row["reason"], row["message_count"]) for row in collect(groups_df, "reason")
    ] == [
        ("id_match", 2),
        ("malformed", 2),
    ]


def test_large_partition_contexts_do_not_crash_or_hang(spark):
    valid_context = json.dumps({"note": 'a"' * 100_000, "PartitionId": "3"})
    assert collect_partition_ids(
        spark, [valid_context, valid_context[:-40], "[" * 100_000]
    ) == ["3", None, None]


def collect_partition_ids(spark, contexts):
    rows = [
        make_delivery(n, None, partition_id=None, partition_context=context)
        for n, context in enumerate(contexts)
    ]
    return collect_column(
        with_delivery_metadata(make_df(spark, "deliveries", rows)),
        "partition_id",
        "delivery_id",
    )


def test_partition_id_is_extracted_from_oversized_contexts(spark):
    long_text = "x" * 20_000_001
    long_number = "7" * 500_000
    extra_fields = [
        f'"a":{long_number}',
        '"a":' + "[" * 5000 + "]" * 5000,
        f'"{"n" * 60_000}":1',
        f'"a":"{long_text}"',
    ]
    assert (
        collect_partition_ids(
            spark, [f'{{{field},"PartitionId":"3"}}' for field in extra_fields]
        )
        == ["3"] * 4
    )
    partition_ids = collect_partition_ids(
        spark,
        [f'{{"PartitionId":{value}}}' for value in (f'"{long_text}"', long_number)],
    )
    assert list(map(len, partition_ids)) == [len(long_text), len(long_number)]


def reference_partition_id(context):
    try:
        fields = json.loads(context, object_pairs_hook=tuple, parse_constant=int)
    except ValueError:
        return None
    matches = (
        [value for name, value in fields if name.lower() == "partitionid"]
        if isinstance(fields, tuple)
        else []
    )
    return (
        str(matches[0])
        if matches and type(matches[0]) in (str, int) and str(matches[0]).strip()
        else None
    )


def test_fuzzed_contexts_match_reference_parser(spark):
    original = r'{"a":{"PartitionId":1},"b":["]",{"c":"\"\\"}],"\u0070artiti\u004FnId":"2\u00e9","PARTITIONID":-30}'
    rng = Random(4)
    tokens = re.findall(r'"(?:[^"\\]|\\.)*"|-?[0-9]+|.', original)
    contexts = ['{"PartitionId":-0}']
    replacements = [
        *tokens,
        "",
        " ",
        "\t",
        "null",
        "NaN",
        "{}",
        "[]",
        "\\",
        '"',
        "'",
        "-0",
        "1.5",
        "1e2",
        "01",
        '"end"',
    ]
    for _ in range(6000):
        parts = list(tokens if rng.random() < 0.6 else original)
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.randrange(len(parts))
            parts[index] = rng.choice(["", "", parts[index]]) + rng.choice(replacements)
        contexts.append("".join(parts))
    actual = collect_partition_ids(spark, contexts)
    assert {None, "2é", "-30", "0"} <= set(actual)
    assert [
        context
        for context, partition in zip(contexts, actual)
        if reference_partition_id(context) != partition
    ] == []


def test_filters_do_not_duplicate_json_parsing(spark, odd_tables, capsys):
    accepted_df = filter_accepted_deliveries(
        FleetTables(spark, odd_tables).read("deliveries"), SIGNALS
    )
    accepted_df.filter("envelope.commit_version > 3 AND sequence_number > 5").select(
        "audit_path"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("from_json(StructField(event_id") == 1
    assert "GreaterThan(sequence_number,5)" in plan
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


def test_python_fallback_receives_only_long_bodies_rejected_by_jvm(spark, monkeypatch):
    captured_columns = []
    monkeypatch.setattr(
        decoding,
        "read_oversized",
        lambda *args: captured_columns.append(args[0]) or read_oversized(*args),
    )
    oversized_body = with_value("1" * 1100)
    messages_df = make_deliveries_df(
        spark,
        [
            VALID_BODY,
            "{",
            VALID_BODY + " " * 5000,
            with_vehicle(f'"{"long" * 50_000}"'),
            oversized_body,
        ],
    )
    parse_envelopes(messages_df, SIGNALS)
    assert collect_column(
        messages_df.withColumn("sent", captured_columns[0]), "sent", "delivery_id"
    ) == [None, None, None, None, oversized_body]
