"""Strict validation and parsing of untrusted strings. Predicates never return null; parsers return null on failure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    sha1,
    substring,
    when,
)

from changeflow.functions.checks import null_as_false, is_finite

# Characters allowed in keys, and therefore in event IDs and file names.
SAFE_KEY_PATTERN = "[A-Za-z0-9._-]+"
INTEGER_PATTERN = "-?[0-9]+"
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike `$`, this does not ignore a trailing newline."""
    return null_as_false(text.rlike(rf"\A(?:{pattern})\z"))


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only Unicode whitespace."""
    return ~null_as_false(text.rlike(r"\P{IsWhite_Space}"))


def is_safe_key(key: Column) -> Column:
    """Check whether the key, cast to a string, is safe to use in an event ID."""
    return full_match(key.cast("string"), SAFE_KEY_PATTERN)


def equals_ignore_case(text: Column, expected: str) -> Column:
    """Check whether the string equals `expected`, ignoring ASCII case."""
    return full_match(text, rf"(?i)\Q{expected}\E")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional minus sign."""
    return when(full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a finite double from a JSON number."""
    number = text.try_cast("double")
    return when(full_match(text, JSON_NUMBER_PATTERN) & is_finite(number), number)


def parse_boolean(text: Column) -> Column:
    """Parse `true` or `false`, ignoring ASCII case."""
    return when(equals_ignore_case(text, "false"), False).when(
        equals_ignore_case(text, "true"), True
    )


def safe_folder_name(text: Column) -> Column:
    """Return a filesystem-safe directory name that is unique to the input string.

    Short, safe strings are returned unchanged. Others become a sanitized prefix plus a hash of the full string.
    """
    prefix = substring(regexp_replace(text, "[^A-Za-z0-9]+", "-"), 1, 40)
    return when(is_safe_key(text) & (length(text) <= 100), text).otherwise(
        concat(prefix, lit("~"), sha1(text))
    )
