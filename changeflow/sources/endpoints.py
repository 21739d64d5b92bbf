"""Change feeds, message sinks and delivery sources, in any format that Spark has a connector for."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft, xxhash64
from pyspark.sql.types import StructType

from changeflow.contract import Contract
from changeflow.plans.settings import BATCH_BYTES
from changeflow.sources import schemas
from changeflow.sources.folders import Folder, drafting

# Formats that require an explicit schema; other connectors provide their own.
FILE_FORMATS = frozenset({"parquet", "orc", "json", "csv"})

# A Kafka delivery ID packs the offset into the high bits and the partition number into this many low bits.
_KAFKA_PARTITION_BITS = 16

# Compressed sizes: the minimum that justifies a task, and the size at which a scan already creates one.
_MIN_BYTES_PER_TASK = 256 << 10
_SCAN_SPLIT_THRESHOLD_BYTES = 4 << 20


@dataclass(frozen=True)
class Endpoint:
    """A source or sink identified by a path, a catalog `table` or connector options.

    `read_tasks` repartitions the input across that many tasks. This helps when a source has fewer files or
    broker partitions than the cluster has cores and its rows are expensive to process.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table: str | None = None
    read_tasks: int | None = None

    def __post_init__(self) -> None:
        if not (self.path or self.table) and (
            self.format in FILE_FORMATS or not self.options
        ):
            raise ValueError(f"this {self.format} endpoint needs a path or a table")

    def using_all_cores(self, spark: SparkSession) -> Endpoint:
        """Return this endpoint with `read_tasks` set if the input is too small for a scan to use every core."""
        total_bytes = Folder(spark, self.path).size()
        num_cores = spark.sparkContext.defaultParallelism
        num_tasks = min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)
        return (
            replace(self, read_tasks=num_tasks)
            if num_tasks > 1 and total_bytes < num_cores * _SCAN_SPLIT_THRESHOLD_BYTES
            else self
        )

    def in_batches(self, spark: SparkSession) -> Endpoint:
        """Return this endpoint configured to stream about `BATCH_BYTES` of files per trigger, oldest first."""
        if self.format not in FILE_FORMATS or "maxFilesPerTrigger" in self.options:
            return self
        return replace(
            self,
            options={
                "maxBytesPerTrigger": str(BATCH_BYTES.value(spark)),
                **self.options,
            },
        )

    def read(
        self, spark: SparkSession, schema: StructType | str, streaming: bool = False
    ) -> DataFrame:
        """Read the endpoint as a batch or streaming DataFrame."""
        return self.spread(self.scan(spark, schema, streaming))

    def scan(
        self, spark: SparkSession, schema: StructType | str, streaming: bool = False
    ) -> DataFrame:
        """Read the endpoint without repartitioning, keeping its metadata columns accessible."""
        reader = (
            (spark.readStream if streaming else spark.read)
            .format(self.format)
            .options(**self.options)
        )
        if self.table:
            return reader.table(self.table)
        if self.format not in FILE_FORMATS:
            return reader.load(self.path)
        if streaming and Folder(spark, self.path).is_file():
            # A file stream treats a plain path as a directory, so a single file must be passed as a glob.
            return reader.schema(schema).load(f"{self.path[:-1]}[{self.path[-1]}]")
        return reader.schema(schema).load(self.path)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition the output of `scan` into `read_tasks` partitions, if set."""
        return df.repartition(self.read_tasks) if self.read_tasks else df

    @property
    def write_options(self) -> dict[str, str]:
        """Options for a batch or streaming writer targeting this endpoint."""
        return {**self.options, "path": self.path} if self.path else dict(self.options)


def read_changes(
    spark: SparkSession, source: Endpoint, contract: Contract, streaming: bool = False
) -> DataFrame:
    """Read a table's change feed, including change type, commit version and commit timestamp.

    For a Delta table, pass `Endpoint(table=name, format="delta", options={"readChangeFeed": "true"})`.
    """
    return source.read(spark, contract.feed_schema, streaming).select(
        *contract.feed_schema.fieldNames()
    )


def publish_batch(messages_df: DataFrame, sink: Endpoint) -> None:
    """Append the `key` and `value` of each row to the sink."""
    writer = (
        messages_df.select("key", "value")
        .write.mode("append")
        .format(sink.format)
        .options(**sink.write_options)
    )
    if sink.table:
        writer.saveAsTable(sink.table)
    elif (
        sink.path
        and (Folder(messages_df.sparkSession, sink.path) / "_spark_metadata").exists()
    ):
        raise ValueError(
            f"{sink.path} belongs to a stream; its readers would never see files added from outside"
        )
    else:
        writer.save()


def publish_once(messages_df: DataFrame, sink: Endpoint, write_id: str) -> None:
    """Publish a micro-batch. File sinks are idempotent per `write_id`; other sinks receive duplicates on retry."""
    if sink.table or sink.format not in FILE_FORMATS:
        publish_batch(messages_df, sink)
        return
    target_dir = Folder(messages_df.sparkSession, sink.path) / f"write_id={write_id}"
    with drafting(target_dir.parent) as staging_dir:
        publish_batch(messages_df, replace(sink, path=staging_dir.path))
        staging_dir.publish(target_dir)


def read_messages(spark: SparkSession, sink: Endpoint) -> DataFrame:
    """Read the `key` and `value` of every message in a sink."""
    return sink.read(spark, schemas.MESSAGES).select(
        col("key").cast("string"), col("value").cast("string")
    )


def read_deliveries(
    spark: SparkSession, source: Endpoint, streaming: bool = False
) -> DataFrame:
    """Read messages and their broker positions from a Kafka topic or landed delivery rows."""
    df = source.read(spark, schemas.DELIVERIES, streaming)
    return kafka_records_to_deliveries(df) if source.format == "kafka" else df


def subscribe(
    spark: SparkSession, sink: Endpoint, streaming: bool = False
) -> DataFrame:
    """Read each message published to a sink as a delivery.

    For file sinks, the file name is the partition ID and the row index is the sequence number.
    """
    if sink.format not in FILE_FORMATS:
        return read_deliveries(spark, sink, streaming)
    if sink.format != "parquet":
        raise ValueError("of the file formats, only Parquet gives messages a position")
    file_name = col("_metadata.file_name")
    row_index = col("_metadata.row_index")
    deliveries_df = sink.scan(spark, schemas.MESSAGES, streaming).select(
        xxhash64(file_name, row_index).alias("delivery_id"),
        col("key").alias("partition_key"),
        col("value").cast("binary").alias("body"),
        file_name.alias("partition_id"),
        lit(None).cast("string").alias("partition_context"),
        row_index.alias("sequence_number"),
        row_index.cast("string").alias("broker_offset"),
        col("_metadata.file_modification_time").alias("enqueued_time"),
    )
    return sink.spread(deliveries_df)


def kafka_records_to_deliveries(records_df: DataFrame) -> DataFrame:
    """Convert records from a single Kafka topic to deliveries, using the offset as the sequence number."""
    return records_df.select(
        (shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")).alias(
            "delivery_id"
        ),
        col("key").cast("string").alias("partition_key"),
        col("value").alias("body"),
        col("partition").cast("string").alias("partition_id"),
        lit(None).cast("string").alias("partition_context"),
        col("offset").alias("sequence_number"),
        col("offset").cast("string").alias("broker_offset"),
        col("timestamp").alias("enqueued_time"),
    )
