"""Tests for the wire format: serialization of envelopes, timestamps and numbers."""

from __future__ import annotations

import math
import struct
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changeflow.contract import CHANGE_TYPES
from changeflow.functions.wire import to_wire_json
from changeflow.operators.decoding import parse_envelopes
from changeflow.operators.envelopes import build_envelopes, build_change_messages
from changeflow.operators.extracts import normalize_timestamps
from changeflow.queries.fleet import SIGNALS, FleetTables
from tests.rows import at, change, collect, collect_column, make_df


def test_only_inserts_and_post_images_are_published(spark):
    feed_df = make_df(
        spark,
        "signal_changes",
        [change(kind=change_type) for change_type in (*CHANGE_TYPES, "INSERT", None)],
    )
    messages_df = build_change_messages(feed_df, SIGNALS, keep=["event_id"])
    assert [
        (row["event_id"], row["key"]) for row in collect(messages_df, "event_id")
    ] == [
        ("vehicle_signals-s-1-v42-insert", "s-1"),
        ("vehicle_signals-s-1-v42-update_postimage", "s-1"),
    ]


def test_envelope_is_compact_ordered_and_keeps_nulls(spark):
    row = change(
        time=at(0.999999), vehicle_id='Kühl "1"\n\x1f', signal_type=None, value=math.nan
    )
    assert collect_column(
        build_change_messages(make_df(spark, "signal_changes", [row]), SIGNALS), "value"
    ) == [
        '{"event_id":"vehicle_signals-s-1-v42-insert",'
        f'"source":"{SIGNALS.source}","catalog":"{SIGNALS.catalog}","schema":"main","table":"vehicle_signals",'
        '"primary_key":"s-1","change_type":"insert","commit_version":42,'
        '"commit_timestamp":"2026-03-05T12:00:00.999Z",'
        r'"payload":{"signal_id":"s-1","vehicle_id":"Kühl \"1\"\n\u001F","signal_type":null,"signal_value":"NaN",'
        '"event_timestamp":"2026-03-05T11:59:00.000Z","updated_at":"2026-03-05T11:59:59.000Z"}}'
    ]


def test_envelope_serialization_round_trips(spark):
    rows = [
        change(version=i, value=1.5**i, vehicle_id=chr(abs(i) * 7))
        for i in range(-90, 90)
    ]
    feed_df = make_df(spark, "signal_changes", rows)
    encoded_df = build_change_messages(
        feed_df, SIGNALS, keep=["event_id"]
    ).withColumnRenamed("value", "body")
    decoded = collect_column(
        parse_envelopes(encoded_df, SIGNALS), "envelope", "event_id"
    )
    assert decoded == collect_column(
        build_envelopes(feed_df, SIGNALS), "envelope", "event_id"
    )


def format_shortest_scientific(number: float) -> str:
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    normalized = Decimal(repr(number)).normalize()
    leading_digit, *fraction_digits = map(str, normalized.as_tuple().digits)
    return f"{'-' * (number < 0)}{leading_digit}.{''.join(fraction_digits) or 0}E{normalized.adjusted()}"


def test_doubles_use_shortest_round_trip_representation(spark):
    rng = Random(7)
    numbers = [
        0.0,
        -0.0,
        60.0,
        1e7,
        9999999.999,
        1e-3,
        5e-4,
        2e23,
        1e23,
        2.82879384806159e17,
        1.7976931348623157e308,
    ]
    numbers += [
        float(f"{rng.randrange(-10**9, 10**9)}e{rng.randrange(-40, 40)}")
        for _ in range(5000)
    ]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randrange(-8, 26) for _ in range(5000)]
    numbers += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(5000)]
    numbers = [
        number
        for number in numbers
        if math.isfinite(number) and not 0 < abs(number) < 1e-307
    ]
    df = make_df(spark, "x double", [{"x": number} for number in numbers])
    for row in collect(
        df.withColumn("text", to_wire_json(F.struct("x"), {"x": col("x")}))
    ):
        assert row["text"] == f'{{"x":{format_shortest_scientific(row["x"])}}}'


def test_normalizes_timestamp_strings_to_utc_milliseconds(spark):
    expected = {
        "2026-08-05T00:30:00+02:00": "2026-08-04T22:30:00.000Z",
        "2026-03-08T02:30:00.999999999Z": "2026-03-08T02:30:00.999Z",
        "1969-12-31T23:59:59.9999Z": "1969-12-31T23:59:59.999Z",
        "1582-10-10T00:00:00-14:00": "1582-10-10T14:00:00.000Z",
        "0001-01-01T00:00:00-00:00": "0001-01-01T00:00:00.000Z",
    }
    invalid = [
        "2026-08-05T00:30:00",
        "2026-08-05 00:30:00Z",
        "2026-08-05t00:30:00z",
        " 2026-08-05T00:30:00Z",
    ]
    invalid += [
        "0000-01-01T00:00:00Z",
        "2026-02-29T00:00:00Z",
        "2026-08-05T23:59:60Z",
        "2026-08-05T00:30:00.Z",
    ]
    invalid += [
        "2026-08-05T00:30:00+14:01",
        "2026-08-05T00:30:00.1234567890Z",
        "1772625302",
        "2026",
        "",
        None,
    ]
    rows = [{"given": text, "time": text} for text in [*expected, *invalid]]
    for row in collect(
        normalize_timestamps(
            make_df(spark, "given string, time string", rows), ["time"]
        )
    ):
        assert (row["time"], row["errors"]) == (
            expected.get(row["given"]),
            "" if row["given"] in expected else "time",
        )


def test_publishing_avoids_shuffle_and_pushes_down_filter(spark, odd_tables, capsys):
    build_change_messages(FleetTables(spark, odd_tables).feed, SIGNALS).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters: [In(_change_type" in plan
