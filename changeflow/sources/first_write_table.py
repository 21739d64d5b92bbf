"""A Parquet table that keeps the first row written for each key, even with concurrent writers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright
from pyspark.sql.types import LongType, StringType, StructField, StructType

from changeflow.plans.pruning import SMALL_PAGE_OPTIONS, within_ranges
from changeflow.sources.folders import (
    Folder,
    FolderSeries,
    drafting,
    create_empty_dataframe,
)

WRITE_ID = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum version ranges per partition for a write. Versions are bucketed in blocks of 2 ** _RANGE_BITS.
_RANGES_PER_PARTITION = 256
_RANGE_BITS = 8

# Smaller version gaps rarely span a Parquet page, so they do not justify a separate predicate.
_MIN_RANGE_GAP = 16


class InsertIfAbsentTable:
    """Table that inserts only new keys using an anti-join, partitioned as `{partition_column}=.../batch=N/`.

    The key must determine both the partition column and `commit_version`. A write then compares its keys
    only against the partitions and version ranges it touches, regardless of how much history the table holds.

    Writes use optimistic concurrency: a writer stages its new rows and claims the next batch ID by renaming
    the staging directory. If that ID is taken, it tries the next, and restages only if the keys conflict. Every
    writer first moves the last claimed batch into place, so a crash after a claim does not block other writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_column: str,
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._claims = FolderSeries(self._root / "_claims", "batch")
        self._schema = StructType(
            [
                *schema,
                StructField(WRITE_ID, StringType()),
                StructField("batch", LongType()),
            ]
        )
        self._columns = schema.fieldNames()
        self._keys = list(keys)
        self._filed_by = partition_column

    def read(self) -> DataFrame:
        """Read all rows, including the `write_id` and `batch` of the write that inserted each."""
        return self._scan([self._root])

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the stored rows in the partitions and version ranges covered by `df`."""
        return self._within(self._ranges(df))

    def add(
        self,
        df: DataFrame,
        write_id: str,
        extent: DataFrame | None = None,
        complete: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Insert rows with new keys and return all rows stored under `write_id`.

        Keys in `df` must be unique. Writes are idempotent: a retry inserts nothing and returns the same rows.
        `extent` is an optional cheaper source for the partition column and `commit_version` values. If `df` omits
        large columns, `complete` adds them to the rows that remain after the anti-join.
        """
        ranges = self._ranges(df if extent is None else extent)
        while not self._try_add(df, write_id, ranges, complete):
            continue
        return self._within(ranges).filter(col(WRITE_ID) == write_id)

    def _ranges(self, df: DataFrame) -> list[Row]:
        version_bucket = pmod(
            shiftright("commit_version", _RANGE_BITS), lit(_RANGES_PER_PARTITION)
        )
        return (
            df.groupBy(
                col(self._filed_by).cast("string").alias("label"), version_bucket
            )
            .agg(
                F.min("commit_version").alias("low"),
                F.max("commit_version").alias("high"),
            )
            .collect()
        )

    def _try_add(
        self,
        df: DataFrame,
        write_id: str,
        ranges: Sequence[Row],
        complete: Callable[[DataFrame], DataFrame] | None,
    ) -> bool:
        """Try to insert rows with new keys. Return False if a concurrent writer inserted any of those keys first."""
        batch_id = self._next_batch()
        write_id_column = lit(write_id).alias(WRITE_ID)
        new_df = df.select("*", write_id_column).join(
            self._within(ranges).select(*self._keys), self._keys, "left_anti"
        )
        new_df = (complete(new_df) if complete else new_df).select(
            *self._columns, write_id_column
        )
        with drafting(self._root) as staging_dir:
            (
                new_df.hint("rebalance", self._filed_by)
                .sortWithinPartitions(self._filed_by, "commit_version")
                .write.options(**SMALL_PAGE_OPTIONS)
                .partitionBy(self._filed_by)
                .parquet(staging_dir.path)
            )
            while not staging_dir.publish(self._claims[batch_id]):
                conflicting_batch_id, batch_id = batch_id, self._next_batch()
                concurrent_df = self._within(ranges).filter(
                    col("batch") >= conflicting_batch_id
                )
                staged_df = df.sparkSession.read.schema(new_df.schema).parquet(
                    staging_dir.path
                )
                if not staged_df.join(concurrent_df, self._keys, "left_semi").isEmpty():
                    return False
        self._move_into_place(batch_id)
        return True

    def _next_batch(self) -> int:
        """Return the next unclaimed batch ID after ensuring all earlier batches are in place."""
        batch_id = self._claims.next_number()
        self._move_into_place(batch_id - 1)
        return batch_id

    def _move_into_place(self, batch_id: int) -> None:
        claim_dir = self._claims[batch_id]
        for partition_name in claim_dir.names(f"{self._filed_by}=*"):
            (claim_dir / partition_name).move_to(
                self._root / f"{partition_name}/batch={batch_id}"
            )

    def _within(self, ranges: Sequence[Row]) -> DataFrame:
        """Read stored rows that could share a key with rows in the given partitions and version ranges."""
        partition_values = sorted(
            {bounds.label or _NULL_PARTITION for bounds in ranges}
        )
        version = col("commit_version")
        stored_df = self._scan(
            [self._root / f"{self._filed_by}={value}" for value in partition_values]
        )
        in_range = within_ranges(
            version,
            ((bounds.low, bounds.high) for bounds in ranges if bounds.low is not None),
            _MIN_RANGE_GAP,
        )
        return stored_df.filter(version.isNull() | in_range)

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return create_empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._root.path
        )
        return reader.parquet(*paths).select(*self._schema.fieldNames())
