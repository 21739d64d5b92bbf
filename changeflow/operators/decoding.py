"""Strict decoding of message bodies against a contract's closed schema.

`from_json` parses the values but is too lenient for validation: it skips unknown fields, coerces numbers
to strings and ignores trailing content. Most bodies take a fast path: if serializing the parsed values
reproduces the input, the body is strict JSON with exactly the expected fields. Only bodies that fail this
round trip are parsed again, as variants, to diagnose the difference. The few that are too large or too
deeply nested for Spark's parser use a fallback parser, so size never affects the validation result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    is_valid_utf8,
    lit,
    map_keys,
    octet_length,
    parse_json,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from changeflow.contract import Contract
from changeflow.functions.checks import (
    any_true,
    first_true_name,
    null_as_false,
    is_finite,
)
from changeflow.functions.oversized_json import SAFE_BYTES, read_oversized
from changeflow.functions.strict_json import (
    MEMBERS,
    framed_members,
    has_value,
    is_text,
    non_text_names,
    parse_framed,
)
from changeflow.functions.times import parse_timestamp
from changeflow.functions.wire import WIRE_OPTIONS
from changeflow.plans.reuse import with_pushdown_barrier


def envelope_schema(contract: Contract) -> StructType:
    """Return the envelope schema in serialization order. Nullable fields accept null when decoding."""
    string_fields = (
        "event_id",
        "source",
        "catalog",
        "schema",
        "table",
        "primary_key",
        "change_type",
    )
    return StructType(
        [
            *(StructField(name, StringType()) for name in string_fields),
            StructField("commit_version", LongType(), False),
            StructField("commit_timestamp", TimestampType(), False),
            StructField("payload", contract.payload),
        ]
    )


def parse_envelopes(messages: DataFrame, contract: Contract) -> DataFrame:
    """Parse the string or binary `body` into `envelope`, or set `decode_error` to the first failed check.

    - `malformed`: not exactly one strict JSON object in UTF-8, or an object has duplicate keys.
    - `fields`: the envelope or payload has a missing or unknown field.
    - `types`: a field has the wrong JSON type, or a timestamp is invalid or has no offset.

    Null strings and a null payload decode successfully; envelope validation rejects them.
    """
    error = col("_fault")
    decoded = with_pushdown_barrier(
        {"decode_error": error, "envelope": when(error.isNull(), col("_typed"))}
    )
    return (
        _with_members(messages, contract)
        .withColumn("_fault", _fault(contract))
        .select(*messages.columns, decoded)
    )


def detect_field_drift(messages: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per drifted envelope or payload, with `drift_level`, `missing_fields` and `extra_fields`."""
    drift_by_level = [
        struct(
            lit(level.name).alias("drift_level"),
            level.missing.alias("missing"),
            level.extra.alias("extra"),
        )
        for level in _build_object_checks(contract)
    ]
    field_lists = (
        array_join(f"_drift.{name}", ",").alias(f"{name}_fields")
        for name in ("missing", "extra")
    )
    return (
        _with_members(messages, contract)
        .withColumn("_drift", explode(array(*drift_by_level)))
        .filter(array_size("_drift.missing") + array_size("_drift.extra") > 0)
        .select(*messages.columns, "_drift.drift_level", *field_lists)
    )


def with_decode_details(messages: DataFrame, contract: Contract) -> DataFrame:
    """List the invalid fields in `missing_members`, `extra_members` and `mistyped_members`."""
    levels = _build_object_checks(contract)
    details = {
        "missing_members": concat_ws(
            ",", *(level.paths(level.missing) for level in levels)
        ),
        "extra_members": concat_ws(
            ",", *(level.paths(level.extra) for level in levels)
        ),
        "mistyped_members": btrim(
            concat_ws(",", *(level.mistyped for level in levels)), lit(",")
        ),
    }
    return (
        _with_members(messages, contract)
        .withColumns(details)
        .select(*messages.columns, *details)
    )


@dataclass(frozen=True)
class _JsonObjectChecks:
    """Schema checks for one JSON object (envelope or payload), using the columns added by `_with_members`."""

    name: str
    prefix: str
    schema: StructType
    members: Column
    is_object: Column

    @property
    def missing(self) -> Column:
        return sort_array(
            array_except(lit(self.schema.fieldNames()), map_keys(self.members))
        )

    @property
    def extra(self) -> Column:
        return sort_array(
            array_except(map_keys(self.members), lit(self.schema.fieldNames()))
        )

    @property
    def has_wrong_names(self) -> Column:
        return sort_array(map_keys(self.members)) != lit(
            sorted(self.schema.fieldNames())
        )

    @property
    def mistyped(self) -> Column:
        """Paths of mistyped fields. `from_json` coerces any value to a string, but nulls other type mismatches."""
        string_fields = [
            field.name for field in self.schema if field.dataType == StringType()
        ]
        parse_failures = {
            self.prefix + field.name: self._is_unread(field)
            for field in self.schema
            if field.name not in string_fields
        }
        failed_paths = (
            when(condition, path) for path, condition in parse_failures.items()
        )
        return concat_ws(
            ",", self.paths(non_text_names(self.members, string_fields)), *failed_paths
        )

    def paths(self, names: Column) -> Column:
        return transform(names, lambda name: concat(lit(self.prefix), name))

    def _is_unread(self, field: StructField) -> Column:
        path = self.prefix + field.name
        value = col(f"_typed.{path}")
        member = self.members[field.name]
        parse_failed = value.isNull() & self.is_object
        if field.nullable:
            parse_failed &= col(f"_raw.{path}").isNotNull() | has_value(member)
        if field.dataType != DoubleType():
            return parse_failed
        # NaN and infinities are serialized as quoted strings and are only allowed in nullable columns.
        is_quoted = (
            value.isNotNull() & ~is_finite(value) & (col("_verbatim") | is_text(member))
        )
        return parse_failed | (
            is_quoted & (member.cast("string") != value.cast("string"))
            if field.nullable
            else is_quoted
        )


def _build_object_checks(
    contract: Contract,
) -> tuple[_JsonObjectChecks, _JsonObjectChecks]:
    payload_members = col("_payload_members")
    has_payload = col("_typed.payload").isNotNull() | payload_members.isNotNull()
    return (
        _JsonObjectChecks(
            "envelope", "", envelope_schema(contract), col("_members"), lit(True)
        ),
        _JsonObjectChecks(
            "payload", "payload.", contract.payload, payload_members, has_payload
        ),
    )


def _with_members(messages: DataFrame, contract: Contract) -> DataFrame:
    text = col("body").cast("string")
    needs_fallback = (
        (octet_length(text) > SAFE_BYTES)
        & is_valid_utf8(text)
        & parse_framed(text).isNull()
    )
    fallback_result = read_oversized(
        when(needs_fallback, text), _to_wire_type(envelope_schema(contract)), "payload"
    )
    steps = [{"_oversized": fallback_result}, *_parsing_steps(contract)]
    return reduce(lambda df, step: df.withColumns(step), steps, messages)


@cache
def _parsing_steps(contract: Contract) -> list[dict[str, Column]]:
    """Build projections that add the parsed values, plus member maps for bodies that fail the round trip."""
    schema = envelope_schema(contract)
    text = col("body").cast("string")
    raw = col("_raw")

    def coalesce_oversized(members: Column, name: str) -> Column:
        return coalesce(
            transform_values(f"_oversized.{name}", lambda _, value: parse_json(value)),
            members,
        )

    return [
        {
            "_raw": coalesce(
                "_oversized.values",
                from_json(text, _to_wire_type(schema), WIRE_OPTIONS),
            )
        },
        {
            "_verbatim": null_as_false(to_json(raw, WIRE_OPTIONS) == text),
            "_typed": _parse_timestamps(raw, schema),
        },
        {"_framed": when(~col("_verbatim"), parse_framed(text))},
        {"_members": coalesce_oversized(framed_members(col("_framed")), "members")},
        {
            "_payload_members": coalesce_oversized(
                col("_members.payload").try_cast(MEMBERS), "nested_members"
            )
        },
    ]


@cache
def _fault(contract: Contract) -> Column:
    levels = _build_object_checks(contract)
    return first_true_name(
        {
            "malformed": ~col("_verbatim") & col("_members").isNull(),
            "fields": any_true(level.has_wrong_names for level in levels),
            "types": any_true(level.mistyped != "" for level in levels),
        }
    )


def _to_wire_type(data_type: DataType) -> DataType:
    """Replace timestamp types with strings, because `from_json` parses timestamps too leniently."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_wire_type(field.dataType))
                for field in data_type
            ]
        )
    return StringType() if data_type == TimestampType() else data_type


def _parse_timestamps(raw: Column, data_type: DataType) -> Column:
    """Parse the timestamp fields that `_to_wire_type` mapped to strings."""
    if isinstance(data_type, StructType):
        fields = (
            _parse_timestamps(raw[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(raw.isNotNull(), struct(*fields))
    return parse_timestamp(raw) if data_type == TimestampType() else raw
