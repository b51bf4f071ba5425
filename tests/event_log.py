"""Collect input and shuffle metrics from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """I/O metrics, with one list entry per completed stage."""

    bytes_read: list[int] = field(default_factory=list)
    rows_read: list[int] = field(default_factory=list)
    rows_shuffled: list[int] = field(default_factory=list)
    bytes_shuffled: list[int] = field(default_factory=list)
    bytes_collected: list[int] = field(default_factory=list)


@contextmanager
def measuring_work(spark: SparkSession) -> Iterator[StageMetrics]:
    """Capture metrics for stages that complete inside the block. They are populated on exit."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    metrics = StageMetrics()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as events:
        events.seek(0, 2)
        yield metrics
        listener_bus.waitUntilEmpty()
        for line in events:
            if line.startswith(b'{"Event":"SparkListenerStageCompleted"'):
                accumulables = json.loads(line)["Stage Info"]["Accumulables"]
                totals = {metric["Name"]: metric["Value"] for metric in accumulables}
                metrics.bytes_read.append(
                    totals.get("internal.metrics.input.bytesRead", 0)
                )
                metrics.rows_read.append(
                    totals.get("internal.metrics.input.recordsRead", 0)
                )
                shuffle_rows = totals.get(
                    "internal.metrics.shuffle.write.recordsWritten", 0
                )
                metrics.rows_shuffled.append(shuffle_rows)
                shuffle_bytes = totals.get(
                    "internal.metrics.shuffle.write.bytesWritten", 0
                )
                metrics.bytes_shuffled.append(shuffle_bytes)
                metrics.bytes_collected.append(
                    totals.get("internal.metrics.resultSize", 0)
                )
