"""Event IDs and audit paths. Keys may contain `-`, so IDs are compared whole and never split to extract the key."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    substring_index,
)

from changeflow.contract import Contract
from changeflow.functions.times import utc_date

RECORD_SUFFIX = ".json"


def event_id(
    contract: Contract, key: Column, version: Column, change_type: Column
) -> Column:
    """Build the event ID `{table}-{key}-v{version}-{change type}`, or return null if any part is null."""
    return concat(
        lit(f"{contract.table}-"),
        key.cast("string"),
        lit("-v"),
        version.cast("string"),
        lit("-"),
        change_type,
    )


def day_folder(commit_time: Column) -> Column:
    """Return the commit's UTC date partition as `yyyy/MM/dd`."""
    return replace(utc_date(commit_time).cast("string"), lit("-"), lit("/"))


def audit_path(contract: Contract, event_id_col: Column, commit_time: Column) -> Column:
    """Build the audit path `events/{catalog}/{schema}/{table}/{date partition}/{event ID}.json`."""
    return concat(
        lit(contract.audit_prefix),
        day_folder(commit_time),
        lit("/"),
        event_id_col,
        lit(RECORD_SUFFIX),
    )


def split_audit_path(contract: Contract, path: Column) -> tuple[Column, Column]:
    """Split an `audit_path` into its date partition and event ID. Unlike `record_id`, this ID may contain `/`."""
    pattern = rf"(?s)\A{contract.audit_prefix}([^/]*/[^/]*/[^/]*)/(.*){re.escape(RECORD_SUFFIX)}\z"
    return regexp_extract(path, pattern, 1), regexp_extract(path, pattern, 2)


def is_record(contract: Contract, path: Column) -> Column:
    """Check whether the path is one of the table's audit records rather than an unrelated file."""
    return path.startswith(contract.audit_prefix) & path.endswith(RECORD_SUFFIX)


def record_id(path: Column) -> Column:
    """Extract a record's event ID, which is its file name without the extension."""
    file_name = substring_index(path, "/", -1)
    return left(file_name, length(file_name) - len(RECORD_SUFFIX))


def record_folder(contract: Contract, path: Column) -> Column:
    """Extract the directory between the table's prefix and the file name, normally `yyyy/MM/dd/`."""
    return regexp_extract(path, rf"(?s)\A{contract.audit_prefix}(.*/)", 1)


def record_date(contract: Contract, path: Column) -> Column:
    """Extract the partition date, or return null if the path is not directly under a date partition."""
    date_partition = regexp_extract(
        path,
        rf"\A{contract.audit_prefix}([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/[^/]*+\z",
        1,
    )
    return replace(date_partition, lit("/"), lit("-")).try_cast("date")


def record_version(path: Column) -> Column:
    """Extract the commit version from the file name, or return null if the name does not end like an event ID."""
    return regexp_extract(substring_index(path, "-", -2), r"\Av([0-9]+)-", 1).try_cast(
        "bigint"
    )
