"""Re-encode JSON as compact ASCII, the format used to send manually edited envelopes."""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, to_json, when

from changeflow.functions.wire import WIRE_OPTIONS

# Pickle the UDF by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches what wire JSON encodes differently: characters outside printable ASCII, escapes and exponents.
_NEEDS_REENCODING_PATTERN = r"[^ -~]|\\|[0-9]E"


def compact_ascii(text: Column, parsed: Column) -> Column:
    """Minify valid JSON, escaping characters outside printable ASCII and writing doubles in their shortest form.

    Member order and string values are preserved. `parsed` is `text` parsed as a struct. If it serializes back to
    the same text, re-encoding is usually unnecessary and the text is not sent to the Python worker.
    """
    is_normalized = (to_json(parsed, WIRE_OPTIONS) == text) & ~text.rlike(
        _NEEDS_REENCODING_PATTERN
    )
    return coalesce(
        arrow_udf(_reencode_json, "string")(when(~is_normalized, text)), text
    )


def _reencode_json(texts: pa.Array) -> pa.Array:
    reencoded = (
        text and json.dumps(json.loads(text), separators=(",", ":"))
        for text in texts.to_pylist()
    )
    return pa.array(reencoded, pa.string())
