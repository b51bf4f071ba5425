"""Spark runtime utilities for session setup, shared scratch storage and concurrent actions."""

from __future__ import annotations

import io
import math
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar
from urllib.parse import unquote
from zipfile import ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from roadstead.sources.files import HadoopPath

Result = TypeVar("Result")

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

TASK_INPUT_BYTES_CONF_KEY = "spark.roadstead.inputBytesPerTask"
# During a sort, pings with their feature columns expand to 30 to 50 times their Parquet size.
DEFAULT_TASK_INPUT_BYTES = 8 * 1024 * 1024

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the INT96 default, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of every Column costs more than building the plan does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates several hundred classes, and streaming queries reuse theirs every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Over TCP, each Python task waits 40 ms for an ACK, and boosting runs thousands of tasks.
    "spark.python.unix.domain.socket.enabled": "true",
}

_MAX_SAMPLED_FILES = 64
_PACKAGE_DIR = Path(__file__).parent
_scratch_lock = threading.RLock()


def start_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Its settings do not affect results."""
    options = {**SESSION_DEFAULTS, **(config or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch root, setting the context's checkpoint directory if unset.

    Uses ``spark.checkpoint.dir``, then the existing checkpoint directory, and otherwise falls
    back to a directory in the SQL warehouse.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        root = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
        if root is None:
            root = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
            if root.startswith("file:") and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
                )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(_create_dir(spark, root, "checkpoints"))
    return root


def _create_dir(spark: SparkSession, root: str, prefix: str) -> str:
    directory = HadoopPath(spark, root) / f"{prefix}-{uuid.uuid4().hex}"
    directory.create_temporary()
    return directory.path


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a shared temporary directory that exists for the lifetime of the application."""
    return _create_dir(spark, _get_scratch_root(spark), prefix)


def distribute_package(spark: SparkSession) -> None:
    """Distribute this package to executors once, so tasks can import it without installing it."""
    zip_name = f"{_PACKAGE_DIR.name}.zip"
    with _scratch_lock:
        if any(file.endswith(f"/{zip_name}") for file in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
            for module in _PACKAGE_DIR.rglob("*.py"):
                zip_file.write(module, module.relative_to(_PACKAGE_DIR.parent))
        zip_path = HadoopPath(spark, create_scratch_dir(spark, "library")) / zip_name
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri())


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it is computed once and survives executor loss."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which is smaller than a checkpoint and allows column pruning."""
    path = f"{create_scratch_dir(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by ``key_columns`` into ``estimate_sort_partitions`` partitions.

    Each partition corresponds to one bucket in ``materialize_bucketed``.
    """
    return df.repartition(estimate_sort_partitions(df), *key_columns)


def repartition_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by ``key_columns`` into ``estimate_sort_partitions`` partitions.

    Adaptive execution may coalesce small inputs into fewer partitions.
    """
    num_partitions = estimate_sort_partitions(df)
    if num_partitions > get_shuffle_partitions(df.sparkSession):
        return df.repartition(num_partitions, *key_columns)
    return df.repartition(*key_columns)


def materialize_bucketed(
    df: DataFrame, key_columns: Sequence[str], num_buckets: int
) -> DataFrame:
    """Materialize ``df`` as bucketed Parquet so joins on ``key_columns`` avoid a shuffle.

    The input should already be partitioned by ``key_columns`` using ``spread``.
    """
    spark = df.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    path = HadoopPath(spark, create_scratch_dir(spark, "table")) / "rows"
    writer = df.write.bucketBy(num_buckets, *key_columns)
    writer.saveAsTable(table_name, "parquet", path=path.qualified(), compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog table. The files and DataFrame remain valid after the drop.
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its size in bytes, measured in the same pass."""
    row_size_expr = " + ".join(
        _size_in_bytes(f"`{field.name}`", field.dataType) for field in df.schema
    )
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(f"coalesce(sum({row_size_expr}), 0) AS size"))
    )
    return materialized_df, observation.get["size"]


def _size_in_bytes(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_in_bytes(f"{expr}.{field.name}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        item_size_expr = _size_in_bytes("item", data_type.elementType)
        return f"8 + coalesce(aggregate({expr}, 0L, (size, item) -> size + {item_size_expr}), 0)"
    if isinstance(data_type, AtomicType):
        return "8"
    raise TypeError(f"cannot measure {expr} of type {data_type.simpleString()}")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the partitions needed to sort ``df``, at least ``get_shuffle_partitions``.

    Adaptive execution coalesces small partitions but does not split those required by a window,
    so a fixed partition count makes sorts spill once the input is large enough. For inputs with
    many files, the total size is extrapolated from a sample.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    sampled_files = files[:: 1 + len(files) // _MAX_SAMPLED_FILES]
    input_bytes = sum(HadoopPath(spark, unquote(file)).size() for file in sampled_files)
    input_bytes *= len(files) / max(len(sampled_files), 1)
    bytes_per_task = int(
        spark.conf.get(TASK_INPUT_BYTES_CONF_KEY, str(DEFAULT_TASK_INPUT_BYTES))
    )
    return max(get_shuffle_partitions(spark), math.ceil(input_bytes / bytes_per_task))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
