"""Hadoop file system utilities and atomic writes.

Like streaming checkpoints, these writes require a file system with atomic folder renames, such as HDFS,
a hierarchical object store or a shared disk. Existing data is never overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.plans.settings import ROW_GROUP_BYTES
from changeflow.plans.sizing import sized_shuffles
from changeflow.session import run_concurrently, shared_folder

_WRITTEN_ON = "written_on"


class Folder:
    """A path on a Hadoop file system, resolved using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The `qualified` path, escaped for libraries that expect a URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names matching a glob pattern. The list is empty if the folder does not exist."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the lexicographically last matching name without fetching the others, or None if nothing matches."""
        entries = self._entries(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def file_count(self) -> int:
        """Return the number of files at or below this path."""
        return (
            self._files.getContentSummary(self._path).getFileCount()
            if self.exists()
            else 0
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def touch(self, name: str) -> None:
        """Create an empty file in the folder if the file does not exist."""
        self._files.createNewFile((self / name)._path)

    def read_text(self, name: str) -> str:
        """Read a small file in the folder as text."""
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file to the folder, failing if the file already exists."""
        stream = self._files.create((self / name)._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename the folder to `target`. Does not fail if a concurrent writer created the target first."""
        target.parent.create()
        try:
            self._files.rename(self._path, target._path)
        except Py4JJavaError:
            if not target.exists():
                raise
        if not target.exists():
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _entries(self, pattern: str) -> list:
        return self._files.globStatus((self / pattern)._path) or []


class FolderSeries:
    """Folders numbered sequentially from 0. They are listed only once, so appending to a long series stays cheap."""

    def __init__(self, parent: Folder, label: str) -> None:
        self._parent = parent
        self._label = label
        self._length: int | None = None

    def __getitem__(self, index: int) -> Folder:
        return self._parent / f"{self._label}={index:012d}"

    def next_number(self) -> int:
        """Return the next sequence number, accounting for folders created by other writers."""
        if self._length is None:
            latest_name = self._parent.last_name(f"{self._label}=*")
            self._length = int(latest_name.partition("=")[2]) + 1 if latest_name else 0
        while self[self._length].exists():
            self._length += 1
        return self._length


class StagingFolder(Folder):
    """A hidden temporary folder that is either published under its final name or discarded."""

    def __init__(self, parent: Folder) -> None:
        self._name = f"_draft-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self._name}")

    def publish(self, target: Folder) -> bool:
        """Atomically rename to `target` unless it exists, and return whether this succeeded.

        Only one concurrent writer succeeds; the others keep their staging folders.
        """
        if target.exists():
            return False
        owner_marker = f"{self._name}.owner"
        self.touch(owner_marker)
        self.move_to(target)
        if (target / owner_marker).exists():
            return True
        # Renaming onto an existing folder nests the staging folder inside it, where readers skip it as hidden.
        if not self.exists():
            (target / self._name).move_to(self)
        return False

    def discard(self) -> None:
        """Delete the staging folder if it still exists."""
        self._files.delete(self._path, True)


@contextmanager
def drafting(parent: Folder) -> Iterator[StagingFolder]:
    """Yield a staging folder under `parent` that is deleted on exit unless it was published."""
    staging = StagingFolder(parent)
    try:
        yield staging
    finally:
        staging.discard()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the session's shared folder. It is deleted when the application exits."""
    folder = Folder(spark, shared_folder(spark)) / f"changeflow-{uuid.uuid4().hex}"
    folder.create()
    folder._files.deleteOnExit(folder._path)
    return folder.path


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize large rows as Parquet in the session's shared folder for the duration of the context.

    A cache retains the source partitioning no matter how much decoding inflates the data, and every scan fetches
    entire partitions. Staged data is re-split by `spark.sql.files.maxPartitionBytes` and supports column pruning.
    Joins and aggregations inside the context use a shuffle partition count proportional to the staged size.
    """
    spark = rows.sparkSession
    with drafting(Folder(spark, shared_folder(spark))) as staging:
        path = f"{staging.path}/rows"
        rows.write.option("parquet.block.size", ROW_GROUP_BYTES.value(spark)).parquet(
            path
        )
        with sized_shuffles(spark, staging.size()):
            yield spark.read.schema(rows.schema).parquet(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Atomically write a new Parquet table and read it back. Fails if `path` already exists."""
    with _staged_folder(rows.sparkSession, path) as staging:
        rows.write.parquet(staging.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_filed(rows: DataFrame, path: str, by: str) -> DataFrame:
    """Like `write_table`, but partitioned by the column `by`."""
    with _staged_folder(rows.sparkSession, path) as staging:
        rows.write.partitionBy(by).parquet(staging.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables_atomically(
    tables: Mapping[str, DataFrame], path: str
) -> dict[str, DataFrame]:
    """Write all tables to the new folder `path` in one atomic commit and read them back."""
    spark = next(iter(tables.values())).sparkSession
    with _staged_folder(spark, path) as staging:
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{staging.path}/{name}")
                for name, df in tables.items()
            ),
        )
    return {
        name: spark.read.schema(df.schema).parquet(f"{path}/{name}")
        for name, df in tables.items()
    }


def write_once(rows: DataFrame, path: str) -> None:
    """Write a table unless a previous attempt already committed it."""
    target = Folder(rows.sparkSession, path)
    if not target.exists():
        with drafting(target.parent) as staging:
            rows.write.parquet(staging.path)
            staging.publish(target)


def write_json_once(report: DataFrame, path: str) -> None:
    """Write a small report as a single JSON Lines file unless a previous attempt already committed it."""
    target = Folder(report.sparkSession, path)
    if not target.exists():
        with drafting(target.parent) as staging:
            report.repartition(1).write.json(staging.path, ignoreNullFields=False)
            (staging / staging.last_name("part-*")).move_to(target)


def append_once(rows: DataFrame, path: str, write_id: str) -> None:
    """Append rows to a table partitioned by the UTC date of write completion. Idempotent per `write_id`."""
    table = Folder(rows.sparkSession, path)
    if table.last_name(f"{_WRITTEN_ON}=*/write_id={write_id}") is None:
        with drafting(table) as staging:
            rows.write.parquet(staging.path)
            staging.publish(
                table / f"{_WRITTEN_ON}={datetime.now(UTC).date()}/write_id={write_id}"
            )


def append_partitioned_once(rows: DataFrame, path: str, write_id: str, by: str) -> None:
    """Append rows to a table partitioned by the column `by`, skipping partitions that already have `write_id`."""
    table = Folder(rows.sparkSession, path)
    with drafting(table) as staging:
        rows.write.partitionBy(by).parquet(staging.path)
        for name in staging.names(f"{by}=*"):
            target = table / f"{name}/write_id={write_id}"
            if not target.exists():
                (staging / name).move_to(target)


def read_appended(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    streaming: bool = False,
    since: date | None = None,
) -> DataFrame:
    """Read an append-only table as a batch or a stream. The table does not need to exist yet.

    With `since`, a batch read prunes the partitions that `append_once` wrote before that UTC date,
    without listing or opening their files.
    """
    folder = Folder(spark, path)
    if streaming:
        folder.create()
        return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)
    if since:
        paths = [
            f"{path}/{name}"
            for name in folder.names(f"{_WRITTEN_ON}=*")
            if name >= f"{_WRITTEN_ON}={since}"
        ]
    else:
        paths = [path] if folder.exists() else []
    return (
        spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if paths
        else create_empty_dataframe(spark, schema)
    )


def get_partitioned_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a table's `column=value` partitions.

    Staging folders are excluded because other writers may rename them concurrently.
    """
    table = Folder(spark, path)
    return sum((table / name).size() for name in table.names("*=*"))


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def _staged_folder(spark: SparkSession, path: str) -> Iterator[StagingFolder]:
    """Yield a staging folder that is published to `path` on successful exit."""
    target = Folder(spark, path)
    if target.exists():
        raise FileExistsError(path)
    with drafting(target.parent) as staging:
        yield staging
        if not staging.publish(target):
            raise FileExistsError(path)
