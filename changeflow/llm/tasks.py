"""Run vectorized functions on the executors, over memory-bounded batch slices that never split a text."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.llm.arrays import iter_slices
from changeflow.session import set_defaults
from changeflow.sources.folders import Folder, create_scratch_folder, write_table

Columns = Mapping[str, np.ndarray | pa.Array]
Built = TypeVar("Built")

# Small enough for a slice's arrays to fit in the CPU cache.
SLICE_SIZE = 1 << 18

# A batch is copied several times on its way to Python, so Spark's default size would cost hundreds of megabytes.
_ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}

_PACKAGE = __name__.partition(".")[0]
_PREPARED_CONTEXTS = weakref.WeakSet()


class LazyValue(Generic[Built]):
    """A lazily built broadcast value. Each worker builds it on first use and releases it with the broadcast."""

    def __init__(self, build: Callable[[bytes], Built], content: bytes) -> None:
        self._build, self._content = build, content

    @cached_property
    def built(self) -> Built:
        """The cached result of `build(content)`."""
        return self._build(self._content)


def text_or_empty(column: str) -> Column:
    """Convert a column to a valid UTF-8 string, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns of `schema`, computed from the string or array column `source`, without a shuffle.

    Only `source` is sent to Python. Existing output columns are overwritten and all other columns are preserved.
    """
    prepare_workers(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(_value_lengths(batch), slice_size):
                yield _to_record_batch(
                    compute(batch[chunk]), arrow_schema
                ).to_struct_array()
        _release_unused_memory()

    # Exploding a single-element array stops Catalyst from duplicating the UDF call in downstream filters.
    udf_expr = explode(array(arrow_udf(process_batches, return_type)(source)))
    struct_col = unique_column_name(df, "computed")
    output_cols = {name: col(struct_col)[name] for name in return_type.names}
    return df.withColumn(struct_col, udf_expr).withColumns(output_cols).drop(struct_col)


def map_slices(
    df: DataFrame,
    size_col: str,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `compute` to slices with about `size` bytes or items in `size_col`. Each may yield any number of rows."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(_value_lengths(batch[size_col]), size):
                yield _to_record_batch(compute(batch[chunk]), arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(process_batches, schema)


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch folder as Parquet, which is smaller than a checkpoint, and read it back."""
    return write_table(df, f"{create_scratch_folder(df.sparkSession)}/rows")


def prepare_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured, and ship this package to the executors."""
    set_defaults(spark, _ARROW_DEFAULTS)
    if spark.sparkContext in _PREPARED_CONTEXTS:
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for path, module in _iter_modules(files(_PACKAGE), _PACKAGE):
            archive.writestr(path, module.read_bytes())
    folder = Folder(spark, create_scratch_folder(spark))
    name = f"{_PACKAGE}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, content.getvalue())
    spark.sparkContext.addPyFile((folder / name).uri)
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def _release_unused_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_modules(folder: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry


def _value_lengths(values: pa.Array) -> np.ndarray:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)
