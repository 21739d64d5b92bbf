"""Capture Spark execution metrics from an event log scoped to a block of test code."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Node names from all executed plans, and the number of rows that tasks scanned from Parquet files.

    `largest_read` is the maximum input bytes (files and caches) of any task, and `largest_fetch` is the maximum
    shuffle read bytes. `broadcast_columns` holds the columns scanned to build a broadcast.
    """

    steps: set[str] = field(default_factory=set)
    scanned_rows: int = 0
    largest_read: int = 0
    largest_fetch: int = 0
    broadcast_columns: set[str] = field(default_factory=set)


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Yield an `ExecutionMetrics` that is populated on exit. It covers writes and streaming micro-batches too."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    scan_metric_ids = set()
    with (folder / log_name).open(encoding="utf-8") as log_file:
        for event in map(json.loads, log_file):
            for node in (
                _iter_plan_nodes(event["sparkPlanInfo"])
                if "sparkPlanInfo" in event
                else ()
            ):
                metrics.steps.add(node["nodeName"].strip())
                if node["nodeName"].startswith("Scan parquet"):
                    accumulator_ids = {
                        metric["name"]: metric["accumulatorId"]
                        for metric in node["metrics"]
                    }
                    scan_metric_ids.add(accumulator_ids["number of output rows"])
                if node["nodeName"] == "BroadcastExchange":
                    scans = (
                        child["simpleString"]
                        for child in _iter_plan_nodes(node)
                        if "Scan" in child["nodeName"]
                    )
                    metrics.broadcast_columns.update(
                        re.findall(r"(\w+)#", " ".join(scans))
                    )
            if event["Event"] == "SparkListenerTaskEnd":
                accumulators = event["Task Info"]["Accumulables"]
                metrics.scanned_rows += sum(
                    int(acc["Update"])
                    for acc in accumulators
                    if acc["ID"] in scan_metric_ids
                )
                if "Task Metrics" in event:
                    metrics.largest_read = max(
                        metrics.largest_read,
                        event["Task Metrics"]["Input Metrics"]["Bytes Read"],
                    )
                    shuffle_metrics = event["Task Metrics"]["Shuffle Read Metrics"]
                    shuffle_bytes = (
                        shuffle_metrics["Local Bytes Read"]
                        + shuffle_metrics["Remote Bytes Read"]
                    )
                    metrics.largest_fetch = max(metrics.largest_fetch, shuffle_bytes)


def _iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)
