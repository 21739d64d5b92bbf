"""Fallback parser for JSON that exceeds Spark's limits on nesting depth or on number, key and string length.
Only long bodies that Spark rejected are sent to the Python worker; all other rows are passed as null.
"""

from __future__ import annotations

import json
import re
import sys
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import MapType, StringType, StructType

# Pickle the functions below by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Input of at most this many bytes cannot hit any of Spark's parser limits.
SAFE_BYTES = 1000

_STRING_OR_BRACKET = r'(?s)"(?:[^"\\]++|\\.)*+"?|[\[\]{}]'
_QUOTED_NUMBERS = ("NaN", "Infinity", "-Infinity")
_LONGEST_INTEGER = len(str(-(2**63)))


class _RawNumber(NamedTuple):
    text: str


def read_oversized(text: Column, schema: StructType, nested_key: str) -> Column:
    """Parse a single strict JSON object into a struct of `values`, `members` and `nested_members`.

    `values` follows `schema`, with null for any value that does not match its type. `members` maps each top-level
    key to a short JSON placeholder of the value's type; `nested_members` does the same for the object at
    `nested_key`. The result is null for any other input.
    """
    members_type = MapType(StringType(), StringType())
    result_schema = (
        StructType()
        .add("values", schema)
        .add("members", members_type)
        .add("nested_members", members_type)
    )
    arrow_type = to_arrow_type(result_schema)

    def parse_record(content: str | None) -> dict | None:
        members = content and _parse_shallow(content)
        if not isinstance(members, dict):
            return None
        values = _coerce_to_type(members, arrow_type.field("values").type)
        return {
            "values": values,
            "members": _summarize_members(members),
            "nested_members": _summarize_members(members.get(nested_key)),
        }

    def parse_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        return pa.array(map(parse_record, texts.to_pylist()), arrow_type)

    return arrow_udf(parse_batch, result_schema)(text)


def _parse_shallow(text: str) -> object:
    """Parse the top two levels of strict JSON, leaving arrays and deeper objects empty. Return None if invalid.

    Each container is validated separately when it closes, with its children replaced by their bracketed indexes.
    This avoids recursion and takes linear time at any nesting depth.
    """
    decoder = json.JSONDecoder(
        object_pairs_hook=_require_unique_keys,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=int,
    )
    stack, offset = [(["["], [])], 0
    text += "]"
    try:
        for token in re.finditer(_STRING_OR_BRACKET, text):
            if token[0] in "[{":
                stack[-1][0].append(text[offset : token.start()])
                stack.append(([], []))
                offset = token.start()
            elif token[0] in "]}":
                parts, children = stack.pop()
                value, offset = (
                    decoder.decode("".join(parts) + text[offset : token.end()]),
                    token.end(),
                )
                if not stack:
                    return (
                        children[0]
                        if offset == len(text) and len(value) == len(children) == 1
                        else None
                    )
                if isinstance(value, dict) and len(stack) <= 2:
                    value = {
                        name: children[int(v[0].text)] if isinstance(v, list) else v
                        for name, v in value.items()
                    }
                else:
                    value = type(value)()
                parts, children = stack[-1]
                parts.append(f"[{len(children)}]")
                children.append(value)
    except ValueError:
        return None
    return None


def _require_unique_keys(members: list[tuple[str, object]]) -> dict:
    members_by_name = dict(members)
    if len(members_by_name) < len(members):
        raise ValueError("a name occurs twice")
    return members_by_name


def _coerce_to_type(value: object, target_type: pa.DataType) -> object:
    if pa.types.is_struct(target_type) and isinstance(value, dict):
        return {
            field.name: _coerce_to_type(value.get(field.name), field.type)
            for field in target_type
        }
    if pa.types.is_string(target_type) and isinstance(value, str):
        return value.encode(errors="replace")
    if pa.types.is_floating(target_type) and (
        isinstance(value, _RawNumber) or value in _QUOTED_NUMBERS
    ):
        return float(value.text if isinstance(value, _RawNumber) else value)
    if (
        pa.types.is_integer(target_type)
        and isinstance(value, _RawNumber)
        and value.text.lstrip("-").isdigit()
    ):
        limit = 1 << target_type.bit_width - 1
        return (
            int(value.text)
            if len(value.text) <= _LONGEST_INTEGER and -limit <= int(value.text) < limit
            else None
        )
    return (
        value if pa.types.is_boolean(target_type) and isinstance(value, bool) else None
    )


def _summarize_members(members: object) -> list[tuple[bytes, str]] | None:
    def to_placeholder(value: object) -> object:
        if value is None or value in _QUOTED_NUMBERS:
            return value
        return 0 if isinstance(value, _RawNumber) else type(value)()

    if not isinstance(members, dict):
        return None
    return list(
        {
            name.encode(errors="replace"): json.dumps(to_placeholder(value))
            for name, value in members.items()
        }.items()
    )
