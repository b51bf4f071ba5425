"""Read daily report files from the landing directory as lines of text.

Spark's CSV reader applies one header to all files and does not expose source line numbers.
Column order varies between these files, and both deduplication and quarantine need line positions,
so the files are read as text and parsed in ``roadstead.sources.delivery``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from datetime import date
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import concat, lit, regexp_extract, replace, url_decode

from roadstead.frames import Expression, as_column, create_small_df, summarize
from roadstead.operators.joins import LookupTable
from roadstead.runtime import run_concurrently, materialize
from roadstead.schemas import STRING, struct
from roadstead.sources.files import HadoopPath

_FILE_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

# Use the file_name=... partition value for files written by Spark, otherwise the base name.
_FILE_NAME_PATTERN = r"(?:/file_name=([^/]+)/[^/]+|/([^/]+))\z"
_FILE_DATE_PATTERN = r"ais-((?!0000)\d{4}-\d\d-\d\d)"
_PATH_DATE_PATTERN = _FILE_DATE_PATTERN + r"[^/]*(?:/part-[^/]+)?\z"


def file_date(file_name: Expression) -> Column:
    """Extract the date from a name like ``ais-2026-01-02-0000.csv``; null if missing or invalid."""
    return regexp_extract(as_column(file_name), _FILE_DATE_PATTERN, 1).try_cast("date")


def file_name(file_path: Expression) -> Column:
    """Extract the source file name from a URI."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = percent_decode(as_column(file_path))
    partition_value, base_name = (
        regexp_extract(path, _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    return concat(percent_decode(partition_value), base_name)


class LandingZone:
    """Reader for the plain or compressed files under a directory, which is listed only once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._text = spark.read.load(
            HadoopPath(spark, folder).require(), "text", **_FILE_OPTIONS
        )

    @cached_property
    def _day_of_file(self) -> dict[str, date]:
        records = ({"path": path} for path in self._text.inputFiles())
        paths_df = create_small_df(
            self._text.sparkSession, records, struct(path=STRING)
        )
        dated_df = paths_df.select(
            "path", file_date(file_name("path")).alias("day")
        ).dropna()
        return dict(dated_df.collect())

    @property
    def files_per_day(self) -> Counter[date]:
        """File count per day, including empty files, computed without opening any file."""
        return Counter(self._day_of_file.values())

    def headers(self, days: Collection[date]) -> DataFrame:
        """Return ``file_path`` and ``header`` for ``days``, reading only the start of each file."""
        spark = self._text.sparkSession

        def read_header(uri: str) -> list[Row]:
            escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
            lines_df = _with_file_metadata(
                spark.read.load(escaped_path, "text", **_FILE_OPTIONS)
            )
            return (
                lines_df.filter("split_start = 0")
                .selectExpr("file_path", "line AS header")
                .take(1)
            )

        paths = (path for path, day in self._day_of_file.items() if day in days)
        results = run_concurrently(
            spark, *(partial(read_header, path) for path in paths)
        )
        records = (row.asDict() for file_rows in results for row in file_rows)
        return create_small_df(spark, records, struct(file_path=STRING, header=STRING))

    def lines(
        self, days: Collection[date] | None = None, undated: bool = False
    ) -> DataFrame:
        """Read the lines of all files, in the format returned by ``with_line_sort_key``.

        If ``days`` is given, files for other days are pruned by name and never opened. Files with
        no valid date in their name are then also pruned, unless ``undated`` is true.
        """
        text_df = self._text
        if days is not None:
            # Spark re-evaluates this predicate on every line, so avoid decoding the path.
            path_date = regexp_extract("_metadata.file_path", _PATH_DATE_PATTERN, 1)
            is_selected = path_date.isin([str(day) for day in days])
            text_df = text_df.filter(
                is_selected | path_date.try_cast("date").isNull()
                if undated
                else is_selected
            )
        return with_line_sort_key(_with_file_metadata(text_df))


def stream_lines(spark: SparkSession, landing_dir: str, max_files: int) -> DataFrame:
    """Stream lines from new files. Pass each micro-batch through ``with_line_sort_key``."""
    reader = spark.readStream.options(**_FILE_OPTIONS, maxFilesPerTrigger=max_files)
    # By default, Spark ignores files a week older than the newest, which could skip a backfill.
    reader = reader.option("maxFileAge", "36500d").schema("value string")
    return _with_file_metadata(reader.format("text").load(landing_dir))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def with_line_sort_key(lines_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``line`` and a ``line_no`` sort key that preserves line order.

    The key is not an actual line number. It pairs the split's file offset with the read order,
    which requires no shuffle.
    """
    sort_key = "named_struct('split_start', split_start, 'read_no', monotonically_increasing_id())"
    return lines_df.selectExpr("file_path", f"{sort_key} AS line_no", "line")


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Convert the ``line_no`` sort key from ``with_line_sort_key`` to 1-based line numbers."""
    # Materialize first, because read_no depends on how splits are packed into tasks.
    materialized_df = materialize(lines_df.select("file_path", "line_no.*", "line"))
    split_key = ["file_path", "split_start"]
    splits_df = summarize(
        materialized_df, split_key, first_read="min(read_no)", size="count(*)"
    )
    preceding_lines = (
        "sum(size) OVER (PARTITION BY file_path ORDER BY split_start) - size"
    )
    offsets_df = splits_df.selectExpr(
        *split_key, f"{preceding_lines} + 1 - first_read AS shift"
    )
    joined_df = LookupTable.of(offsets_df).attach_to(materialized_df, split_key)
    return joined_df.selectExpr("file_path", "read_no + shift AS line_no", "line")
