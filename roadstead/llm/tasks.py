"""Helpers for running NumPy code on bounded-size chunks inside Spark tasks.

Each helper takes a Python function that returns named columns, along with its output schema.
They also lower the Arrow batch size limit in bytes unless the session already sets one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadstead.frames import Expression, as_column
from roadstead.llm.arrays import run_start_mask, chunk_slices
from roadstead.llm.texts import TextBatch
from roadstead.runtime import distribute_package

Columns = Mapping[str, Any]

MEGABYTE = 1 << 20

# A task holds several copies of a batch, which dominate memory usage at Spark's 64 MB default.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * MEGABYTE


def as_bytes(text: Expression) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def apply_text_udf(
    func: Callable[..., Columns],
    schema: str,
    text: Expression,
    *extra_cols: Expression,
    portion_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func(TextBatch, *arrays)`` as an Arrow UDF that returns one struct per row.

    A text is never split across chunks.
    """
    spark_schema, arrow_schema = _parse_schema(schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = (func(*chunk) for chunk in _iter_text_chunks(arrays, portion_bytes))
        batches = [
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        ]
        return pa.concat_batches(batches).to_struct_array()

    return arrow_udf(process_batch, spark_schema)(
        as_bytes(text), *map(as_column, extra_cols)
    )


def map_texts(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    text: Expression,
    *extra_cols: Expression,
    portion_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` as in ``apply_text_udf``, but allow any number of output rows."""
    spark_schema, arrow_schema = _parse_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_text_chunks(batch.columns, portion_bytes):
                yield pa.RecordBatch.from_pydict(func(*chunk), arrow_schema)

    input_cols = [as_bytes(text), *map(as_column, extra_cols)]
    aliased_cols = [column.alias(f"input_{i}") for i, column in enumerate(input_cols)]
    return df.select(aliased_cols).mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    min_rows: int = 1,
) -> DataFrame:
    """Apply ``func`` without a shuffle, in batches of at least ``min_rows`` where possible."""
    spark_schema, arrow_schema = _parse_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < min_rows
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
            yield pa.RecordBatch.from_pydict(
                func(pa.concat_batches(buffer)), arrow_schema
            )

    return df.mapInArrow(process_partition, spark_schema)


def map_buckets(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_of: Callable[[pa.RecordBatch], np.ndarray],
    portion_size: int,
) -> DataFrame:
    """Repartition by ``bucket`` and apply ``func`` to chunks of complete buckets.

    The caller must bound the bucket size. ``size_of`` returns the size of each row, in the same
    units as the target chunk size ``portion_size``.
    """
    spark_schema, arrow_schema = _parse_schema(schema)

    def iter_bucket_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            buffer = pa.concat_batches([*pending, batch])
            starts = np.flatnonzero(run_start_mask(buffer["bucket"].to_numpy()))
            *complete, last = chunk_slices(
                np.add.reduceat(size_of(buffer), starts), portion_size
            )
            yield from (
                buffer[starts[span.start] : starts[span.stop]] for span in complete
            )
            pending = [buffer[starts[last.start] :]]
        yield from pending

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_bucket_chunks(batches):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return (
        df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(process_partition, spark_schema)
    )


def _parse_schema(schema: str) -> tuple[StructType, pa.Schema]:
    spark = SparkSession.active()
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _iter_text_chunks(
    arrays: Sequence[pa.Array], portion_bytes: int
) -> Iterator[tuple]:
    texts, *extra_arrays = arrays
    for span in chunk_slices(pc.binary_length(texts).to_numpy(), portion_bytes):
        yield TextBatch.of(texts[span].to_pylist()), *(
            array[span] for array in extra_arrays
        )
