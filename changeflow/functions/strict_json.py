"""Parse JSON object members more strictly than Spark's JSON functions do.

Spark's parsers stop after the first value and ignore the rest. To detect trailing content, the input is
parsed as the first element of an array whose second element is a random sentinel that senders cannot
predict. The sentinel stays in second position only if the input is exactly one JSON value.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    from_json,
    get,
    is_valid_utf8,
    is_variant_null,
    lit,
    map_filter,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

MEMBERS = "map<string,variant>"

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UNLIMITED_SIZE_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
_END_SENTINEL = secrets.token_hex(8)

_OPEN_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+'
_COLON = r"\s*+:\s*+"

# Matches a bracket, a string, or a key together with its value if that value is a scalar.
_TOKEN = rf'[\[\]{{}}]|{_OPEN_STRING}"(?:{_COLON}(?:{_OPEN_STRING}"|[-+.\w]*+))?'


def parse_framed(text: Column) -> Column:
    """Parse the text wrapped in an array with the end sentinel. Pass the result to `framed_members`."""
    framed = concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))
    return when(is_valid_utf8(text), try_parse_json(framed))


def framed_members(framed: Column) -> Column:
    """Return the members as a map, or null unless the text was one JSON object with no duplicate keys at any level."""
    is_single_value = try_variant_get(framed, "$[1]", "string") == _END_SENTINEL
    return when(is_single_value, try_variant_get(framed, "$[0]", MEMBERS))


def has_value(member: Column) -> Column:
    """Check whether the member is present and not JSON null."""
    return member.isNotNull() & ~is_variant_null(member)


def is_text(member: Column) -> Column:
    """Check whether the member is a string or JSON null."""
    # Only pass scalars to `schema_of_variant`, which raises on some escaped member names.
    is_scalar = (
        member.try_cast("struct<>").isNull()
        & member.try_cast("array<variant>").isNull()
    )
    return when(is_scalar, schema_of_variant(member).isin("STRING", "VOID")).otherwise(
        False
    )


def non_text_names(members: Column, names: Sequence[str]) -> Column:
    """Return the subset of `names` whose values are neither strings nor null."""
    return map_keys(
        map_filter(members, lambda name, member: name.isin(*names) & ~is_text(member))
    )


def first_member_text(text: Column, name: str) -> Column:
    """Return the value of the first top-level member matching `name`, ignoring ASCII case.

    The result is null or empty unless the value is a string or an integer. Duplicate keys are allowed, which rules
    out the variant parser, so the text is validated as JSON and its tokens are then scanned for the member.
    Neither step has a length or nesting depth limit.
    """
    key_pattern = rf'\A"{_spellings(name)}"{_COLON}'

    def build_state(depth: Column, member: Column) -> Column:
        return struct(depth.alias("depth"), member.alias("member"))

    def scan_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        matched_token = when((acc["depth"] == 1) & token.rlike(key_pattern), token)
        return build_state(
            acc["depth"] + depth_delta, coalesce(acc["member"], matched_token)
        )

    def extract_value(acc: Column) -> Column:
        string_literal = regexp_extract(acc["member"], rf'(?s){key_pattern}(".*)', 1)
        integer_literal = regexp_extract(
            acc["member"], rf"{key_pattern}(?:-(?=0))?+(-?[0-9]++)\z", 1
        )
        unescaped = from_json(
            concat(lit("["), string_literal, lit("]")),
            "array<string>",
            _UNLIMITED_SIZE_OPTIONS,
        )
        return coalesce(get(unescaped, 0), integer_literal)

    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    initial_state = build_state(lit(0), lit(None).cast("string"))
    return when(
        _is_object(text), aggregate(tokens, initial_state, scan_token, extract_value)
    )


def _is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object, allowing duplicate keys."""
    # Strip string contents because no option lifts the key length limit. A malformed string keeps its first invalid
    # character, and the closing quote is optional so the regex does not rescan from each quote inside that string.
    stripped = regexp_replace(text, f'{_OPEN_STRING}("?)', '"$1')
    framed = concat(lit("["), stripped, lit(f',{{"end":"{_END_SENTINEL}"}}]'))
    parsed = from_json(
        framed, "array<struct<end: string>>", _STRICT_OPTIONS | _UNLIMITED_SIZE_OPTIONS
    )
    return (
        to_json(parsed, {"ignoreNullFields": "true"})
        == f'[{{}},{{"end":"{_END_SENTINEL}"}}]'
    )


def _spellings(name: str) -> str:
    """Build a regex for `name` inside JSON quotes, matching each character in either ASCII case, literal or escaped."""
    return "".join(
        rf"(?:(?i:\Q{c}\E)|\\u(?i:{ord(c.lower()):04x}|{ord(c.upper()):04x}))"
        for c in name
    )
