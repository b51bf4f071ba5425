"""A local Spark session tuned for short jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from roadstead.runtime import start_session

# Jobs last only seconds, too short to benefit from the JVM's optimizing compiler or heap resizing.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m "
    "-XX:+UseParallelGC -Xms2g -Xmn1g -XX:+UseTransparentHugePages"
)


def create_local_session(
    name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session on all local cores that logs only errors. ``config`` overrides the defaults."""
    defaults = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = start_session(name, {**defaults, **(config or {})})
    spark.sparkContext.setLogLevel("ERROR")
    return spark
