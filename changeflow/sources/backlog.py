"""Stage landed deliveries for streaming in arrival order, in batches of bounded size."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, format_string, spark_partition_id

from changeflow.operators.deliveries import ARRIVAL_ORDER
from changeflow.plans.settings import BATCH_BYTES
from changeflow.sources.endpoints import Endpoint, read_deliveries
from changeflow.sources.folders import Folder, drafting

_FILE_BYTES = 64 << 20


def iter_backlog_slices(
    spark: SparkSession, source: Endpoint, landing_path: str
) -> Iterator[Endpoint]:
    """Slice a source with `stage_in_slices`. A source that fits in one batch needs no ordering and is used as is."""
    total_bytes = Folder(spark, source.path).size()
    if total_bytes <= BATCH_BYTES.value(spark):
        return iter([source])
    return stage_in_slices(read_deliveries(spark, source), total_bytes, landing_path)


def stage_in_slices(
    deliveries_df: DataFrame, total_bytes: int, landing_path: str
) -> Iterator[Endpoint]:
    """Add deliveries to `landing_path` in slices of about `BATCH_BYTES`, yielding its endpoint after each slice.

    The caller must let its stream catch up after each slice. File order does not reflect arrival order, so
    rows are first range-partitioned by arrival order.
    """
    spark = deliveries_df.sparkSession
    landing_dir = Folder(spark, landing_path)
    num_slices = max(math.ceil(total_bytes / BATCH_BYTES.value(spark)), 1)
    files_per_slice = max(
        math.ceil(total_bytes / num_slices / _FILE_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    partitioned_df = deliveries_df.repartitionByRange(
        num_slices * files_per_slice, *ARRIVAL_ORDER
    )
    slice_id = format_string(
        f"{uuid.uuid4().hex}-%012d", floor(spark_partition_id() / files_per_slice)
    )
    with drafting(landing_dir.parent) as staging_dir:
        partitioned_df.withColumn("slice", slice_id).write.partitionBy("slice").parquet(
            staging_dir.path
        )
        for slice_name in sorted(staging_dir.names("slice=*")):
            (staging_dir / slice_name).move_to(landing_dir / slice_name)
            yield Endpoint(landing_path, options={"recursiveFileLookup": "true"})
