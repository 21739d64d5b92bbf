"""A Parquet table with upserts by key, for streams that would otherwise need a table format with MERGE."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from changeflow.plans.pruning import SMALL_PAGE_OPTIONS, within_ranges
from changeflow.plans.reuse import materialize
from changeflow.plans.skew import descending_sort_key, first_per_key, lookup_join
from changeflow.sources.folders import (
    Folder,
    FolderSeries,
    drafting,
    create_empty_dataframe,
)

_REVISION = "table_revision"
_TOMBSTONE = "_removed"
_SNAPSHOT_MARKER = "_snapshot"
_BUCKET_COLUMN = "_bucket"

# Also limits the number of bucket IDs that a lookup collects to the driver.
_NUM_BUCKETS = 1 << 16


class UpsertTable:
    """A merge-on-read table in which each write adds a revision folder containing only the changed rows.

    Reads return the latest row per key. Writes are atomic, and their cost is proportional to the rows changed.
    Every `snapshot_every`-th write stores a full snapshot instead. Readers start from the latest snapshot, so
    older revisions can be expired. Only one writer at a time is supported, and keys must not be null.

    Files are sorted by a hash bucket of `found_by`, a subset of the key columns that defaults to all of them.
    A lookup reads only the Parquet pages for the requested buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 32,
        found_by: Sequence[str] | None = None,
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._revisions = FolderSeries(self._root, _REVISION)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._found_by = list(found_by or keys)
        key_hash = F.hash(
            *(col(name).cast(self._schema[name].dataType) for name in self._found_by)
        )
        self._bucket = pmod(key_hash, lit(_NUM_BUCKETS)).alias(_BUCKET_COLUMN)

    def read(self) -> DataFrame:
        """Return all current rows."""
        revisions = self._live_revisions()
        return (
            self._current(self._scan(revisions), revisions)
            if revisions
            else create_empty_dataframe(self._spark, self._schema)
        )

    def find(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows that match `lookup_keys` on the `found_by` columns.

        The result is materialized eagerly, so reusing it does not rescan the table.
        """
        revisions = self._live_revisions()
        if not revisions:
            return create_empty_dataframe(self._spark, self._schema)
        distinct_keys = lookup_keys.select(*self._found_by).distinct()
        buckets = (
            lookup_keys.select(self._bucket)
            .distinct()
            .toArrow()[_BUCKET_COLUMN]
            .to_pylist()
        )
        candidates = self._scan(revisions).filter(
            within_ranges(col(_BUCKET_COLUMN), zip(buckets, buckets))
        )
        return materialize(
            self._current(
                lookup_join(
                    candidates, distinct_keys, self._found_by, self._keys, "left_semi"
                ),
                revisions,
            )
        )

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not self._live_revisions()

    def upsert(
        self, updates: DataFrame, write_id: str, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `updates` and delete the keys in `replacing` that are absent from `updates`.

        Repeating the latest `write_id` is a no-op, so a stream can safely retry its last batch.
        """
        revisions = self._live_revisions()
        write_marker = f"_write-{write_id}"
        if revisions and (self._revisions[revisions[-1]] / write_marker).exists():
            return
        changes = updates.select(
            *self._schema.fieldNames(), lit(False).alias(_TOMBSTONE)
        )
        if replacing is not None:
            deleted_keys = replacing.select(*self._keys).join(
                updates, self._keys, "left_anti"
            )
            changes = changes.unionByName(
                deleted_keys.withColumn(_TOMBSTONE, lit(True)), allowMissingColumns=True
            )
        is_snapshot = not 0 < len(revisions) < self._snapshot_every
        if is_snapshot and revisions:
            unchanged_rows = self.read().join(changes, self._keys, "left_anti")
            changes = changes.unionByName(
                unchanged_rows.withColumn(_TOMBSTONE, lit(False))
            )
        bucketed_rows = (
            changes.filter(~col(_TOMBSTONE)) if is_snapshot else changes
        ).select("*", self._bucket)
        with drafting(self._root) as staging:
            sorted_rows = bucketed_rows.hint(
                "rebalance", _BUCKET_COLUMN
            ).sortWithinPartitions(_BUCKET_COLUMN)
            sorted_rows.write.options(**SMALL_PAGE_OPTIONS).parquet(staging.path)
            staging.touch(write_marker)
            if is_snapshot:
                staging.touch(_SNAPSHOT_MARKER)
            if not staging.publish(self._revisions[revisions.stop]):
                raise RuntimeError(f"{self._root.path} has a second writer")

    def _scan(self, revisions: range) -> DataFrame:
        metadata_types = {
            _TOMBSTONE: BooleanType(),
            _BUCKET_COLUMN: IntegerType(),
            _REVISION: LongType(),
        }
        fields = [
            *self._schema,
            *(StructField(*field) for field in metadata_types.items()),
        ]
        reader = self._spark.read.schema(StructType(fields)).option(
            "basePath", self._root.path
        )
        return reader.parquet(
            *(self._revisions[revision].path for revision in revisions)
        )

    def _current(self, stored_rows: DataFrame, revisions: range) -> DataFrame:
        latest_rows = (
            first_per_key(stored_rows, self._keys, [descending_sort_key(_REVISION)])
            if len(revisions) > 1
            else stored_rows
        )
        return latest_rows.filter(~col(_TOMBSTONE)).select(*self._schema.fieldNames())

    def _live_revisions(self) -> range:
        """Return the revision numbers from the latest snapshot onward."""
        end = self._revisions.next_number()
        for start in reversed(range(end)):
            if (self._revisions[start] / _SNAPSHOT_MARKER).exists():
                return range(start, end)
        return range(end)
