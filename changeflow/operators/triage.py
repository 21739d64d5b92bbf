"""Group rejected messages by error pattern to reduce a large dead-letter table to a few root causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    is_valid_utf8,
    json_object_keys,
    lit,
    make_valid_utf8,
    min_by,
    regexp_count,
    regexp_replace,
    struct,
    try_parse_json,
    when,
)

from changeflow.contract import Contract
from changeflow.functions.checks import first_true_name
from changeflow.functions.text import is_blank
from changeflow.operators.credentials import matched_patterns
from changeflow.operators.decoding import with_decode_details
from changeflow.operators.deliveries import ARRIVAL_ORDER
from changeflow.operators.validation import violated_rules


def group_rejected_messages(
    validated_deliveries: DataFrame, contract: Contract
) -> DataFrame:
    """Return the message count, time range and earliest example for each `reason` and `symptom`.

    The symptom omits details that vary between messages from the same faulty producer, such as keys,
    values and digits in field names. Example bodies that contain credentials are replaced with null.
    """
    rejected = with_decode_details(
        validated_deliveries.filter(col("reason").isNotNull()), contract
    )
    body = col("example.body")
    return (
        rejected.withColumn("symptom", _symptom(contract))
        .groupBy("reason", "symptom")
        .agg(
            count("*").alias("message_count"),
            F.min("enqueued_time").alias("first_seen_at"),
            F.max("enqueued_time").alias("last_seen_at"),
            min_by(struct("delivery_id", "body"), struct(*ARRIVAL_ORDER)).alias(
                "example"
            ),
        )
        .withColumn("example_delivery_id", col("example.delivery_id"))
        .withColumn(
            "example_body",
            when(matched_patterns(body) == "", make_valid_utf8(body.cast("string"))),
        )
        .drop("example")
    )


def _symptom(contract: Contract) -> Column:
    reason = col("reason")
    extra_fields = regexp_replace("extra_members", "[0-9]+", "#")
    redacted_fields = when(
        matched_patterns(extra_fields) == "", extra_fields
    ).otherwise("credential settings")
    schema_drift = concat_ws(
        "; ",
        _format_symptom("lacks", col("missing_members")),
        _format_symptom("adds", redacted_fields),
    )
    return (
        when(reason == "no_partition", _metadata_symptom(col("partition_context")))
        .when(reason == "malformed", _syntax_symptom(col("body").cast("string")))
        .when(reason == "fields", schema_drift)
        .when(
            reason == "types", _format_symptom("wrong type of", col("mistyped_members"))
        )
        .otherwise(_format_symptom("breaks", violated_rules(contract)))
    )


def _format_symptom(prefix: str, names: Column) -> Column:
    return when(names != "", concat(lit(f"{prefix} "), names))


def _metadata_symptom(context: Column) -> Column:
    symptoms = {
        "no partition context": is_blank(context),
        "partition context is no JSON object": json_object_keys(context).isNull(),
    }
    return first_true_name(symptoms, "partition context names no partition")


def _syntax_symptom(text: Column) -> Column:
    is_object = text.rlike(r"\A\s*\{")
    has_json_prefix = try_parse_json(text).isNotNull()
    symptoms = {
        "no body": text.isNull(),
        "not UTF-8": ~is_valid_utf8(text),
        "empty body": is_blank(text),
        "byte order mark": text.startswith("\N{BYTE ORDER MARK}"),
        "text after the object": has_json_prefix & is_object,
        "JSON but no object": has_json_prefix,
        "not JSON": ~is_object,
        "single quotes": text.rlike(r"\A\s*\{\s*'"),
        "repeated member or raw control character": json_object_keys(text).isNotNull(),
        "bare NaN or Infinity": text.rlike(r'"\s*:\s*-?(?:NaN|Infinity)'),
        "trailing comma": text.rlike(r",\s*[}\]]"),
        "cut off": regexp_count(text, lit(r"\{")) > regexp_count(text, lit(r"\}")),
    }
    return first_true_name(symptoms, "other syntax error")
