"""Read and write the one-file-per-event layout used to export evidence to consumers without Spark.

Tasks access the files through Arrow filesystems. Spark's file sources are unsuitable because they generate
their own output file names and, on read, skip empty files and names that start with `_` or `.`.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changeflow.functions.text import full_match
from changeflow.sources.folders import Folder, drafting

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Restrict directory names to prevent path traversal, and require a filesystem-safe file name.
_FILE_PATH_PATTERN = r"(?:[A-Za-z0-9_]+/)+[A-Za-z0-9._-]{1,240}\.json"

_PATHS_PER_BATCH = 10_000


def write_event_files(records_df: DataFrame, root: str) -> int:
    """Write each `body` to its `audit_path` under `root` and return the number of files created.

    Existing files are skipped and new files become visible only when complete, so tasks are safe to retry.
    Records with invalid file paths are skipped.
    """
    root_dir = Folder(records_df.sparkSession, root)
    exportable_df = _filter_exportable(records_df).select("audit_path", "body")
    with drafting(root_dir) as staging_dir:
        staging_dir.create()
        root_uri = root_dir.uri
        staging_uri = staging_dir.uri
        counts_df = _repartition_files(exportable_df).mapInArrow(
            lambda batches: _write_files(batches, root_uri, staging_uri), "written long"
        )
        return counts_df.agg(F.sum("written")).first()[0] or 0


def read_event_files(
    exported_df: DataFrame, root: str, subdirs: Sequence[str]
) -> DataFrame:
    """Recursively read the files in `subdirs` of `root`, returning `audit_path` and binary `body`.

    `exported_df` holds the records written by `write_event_files`. A directory can only be listed by one task, so
    files are opened by their known paths, falling back to a listing if the file count differs.
    """
    spark = exported_df.sparkSession
    paths_df = _filter_exportable(exported_df).select("audit_path")
    root_dir = Folder(spark, root)
    root_uri = root_dir.uri
    if sum((root_dir / subdir).file_count() for subdir in subdirs) != paths_df.count():
        subdir_indices_df = spark.range(
            len(subdirs), numPartitions=max(len(subdirs), 1)
        )
        paths_df = subdir_indices_df.mapInArrow(
            lambda batches: _list_files(batches, root_uri, subdirs), "audit_path string"
        )
    return _repartition_files(paths_df).mapInArrow(
        lambda batches: _read_files(batches, root_uri), "audit_path string, body binary"
    )


def _filter_exportable(records_df: DataFrame) -> DataFrame:
    return records_df.filter(full_match(col("audit_path"), _FILE_PATH_PATTERN))


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism regardless of data size, since the cost is per file, not per byte."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "audit_path"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], root_uri: str, staging_uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(root_uri)
    temp_path = f"{fs.FileSystem.from_uri(staging_uri)[1]}/{uuid.uuid4().hex}"
    for batch in batches:
        target_paths = [f"{root}/{path}" for path in batch["audit_path"].to_pylist()]
        for parent in {target_path.rpartition("/")[0] for target_path in target_paths}:
            filesystem.create_dir(parent)
        num_written = 0
        for file_info, body in zip(
            filesystem.get_file_info(target_paths), batch["body"]
        ):
            if file_info.type == fs.FileType.NotFound:
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                filesystem.move(temp_path, file_info.path)
                num_written += 1
        yield pa.record_batch({"written": [num_written]})


def _list_files(
    batches: Iterator[pa.RecordBatch], root_uri: str, subdirs: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(root_uri)
    for batch in batches:
        for index in batch["id"].to_pylist():
            paths = (
                path.removeprefix(f"{root}/")
                for path in _walk(filesystem, f"{root}/{subdirs[index]}")
            )
            while chunk := list(islice(paths, _PATHS_PER_BATCH)):
                yield pa.record_batch({"audit_path": chunk})


def _walk(filesystem: fs.FileSystem, directory: str) -> Iterator[str]:
    """Yield file paths recursively. Local filesystems are scanned lazily; Arrow lists other stores in one call."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        selector = fs.FileSelector(directory, allow_not_found=True, recursive=True)
        yield from (
            entry.path for entry in filesystem.get_file_info(selector) if entry.is_file
        )
    elif os.path.isdir(directory):
        with os.scandir(directory) as entries:
            for entry in entries:
                yield from (
                    [entry.path] if entry.is_file() else _walk(filesystem, entry.path)
                )


def _read_files(
    batches: Iterator[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(root_uri)
    for batch in batches:
        bodies = []
        for path in batch["audit_path"].to_pylist():
            with filesystem.open_input_file(f"{root}/{path}") as stream:
                bodies.append(stream.read())
        yield batch.append_column("body", pa.array(bodies, pa.binary()))
