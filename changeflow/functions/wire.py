"""The JSON wire format: compact, with nulls preserved and UTC timestamps truncated to milliseconds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    isnull,
    java_method,
    lit,
    replace,
    to_json,
    when,
)

from changeflow.functions.checks import is_finite

WIRE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def format_wire_timestamp(time: Column | str) -> Column:
    """The instant as a message spells it, such as `2026-03-04T09:15:02.120Z`."""
    return _format_with_json_writer(time, WIRE_OPTIONS)


def format_timestamp_micros(time: Column | str) -> Column:
    """Format a timestamp like `format_wire_timestamp`, but with microsecond precision."""
    return _format_with_json_writer(
        time, WIRE_OPTIONS | {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    )


def to_wire_json(value: Column, double_fields: Mapping[str, Column]) -> Column:
    """Serialize a struct to wire JSON. `double_fields` maps its floating-point field names to their values.

    Before version 19, Java formats some very large and very small doubles with extra digits (2e23 as
    1.9999999999999998E23). These are normalized so that a change serializes to the same bytes on every cluster.
    """
    text = to_json(value, WIRE_OPTIONS)
    for name, number in double_fields.items():
        key_prefix = lit(f'"{name}":')
        needs_reformat = (
            is_finite(number) & (number != 0) & ~F.abs(number).between(1e-3, 1e15)
        )
        original = when(
            needs_reformat, concat(key_prefix, number.cast("string"))
        ).otherwise("")
        replacement = when(
            needs_reformat, concat(key_prefix, format_shortest_double(number))
        ).otherwise("")
        text = replace(text, original, replacement)
    return text


def format_shortest_double(number: Column) -> Column:
    """Format a double as its shortest round-trip string on any JVM, using the Jackson library bundled with Spark."""
    return java_method(
        lit("com.fasterxml.jackson.core.io.NumberOutput"),
        lit("toString"),
        number,
        lit(True),
    )


def _format_with_json_writer(time: Column | str, options: Mapping[str, str]) -> Column:
    """Format a timestamp with `to_json`, which accepts a time zone; `date_format` uses the session time zone."""
    return when(~isnull(time), btrim(to_json(array(time), options), lit('["]')))
