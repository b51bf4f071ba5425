"""Read and parse saved responses from the hourly weather and marine APIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadstead import schemas
from roadstead.frames import break_codegen_stage, with_columns, summarize
from roadstead.functions.clock import local_to_utc, parse_utc_time
from roadstead.functions.numbers import parse_number
from roadstead.settings import DEFAULTS
from roadstead.sources.files import HadoopPath


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read each JSON file under ``path`` as one row. ``response_id`` sorts by modification time."""
    directory = HadoopPath(spark, path).require()
    files = spark.read.text(directory, wholetext=True, recursiveFileLookup=True)
    return files.selectExpr(
        "struct(_metadata.file_modification_time, _metadata.file_path) AS response_id",
        "value AS body",
    )


def _explode_responses(responses: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode the parallel arrays of each valid JSON response. ``place`` is the array index."""
    # Parse as variants so that one malformed element does not invalidate the whole array.
    hourly_fields = ", ".join(f"{name}: variant" for name in names)
    schema = (
        f"answer struct<hourly: struct<{hourly_fields}>>, whole boolean, damage string"
    )
    options = "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'damage')"
    # Spark's parser stops after the first value, so add a sentinel field to detect trailing data.
    wrapped_json = """concat('{"answer":', body, ',"whole":true}')"""
    array_exprs = [
        f"coalesce(try_cast(answer.hourly.{name} AS array<variant>), array()) AS {name}"
        for name in names
    ]
    parse_expr = f"inline(array(from_json({wrapped_json}, '{schema}', {options})))"
    return (
        responses.selectExpr("response_id", parse_expr)
        .filter("whole AND damage IS NULL")
        .selectExpr("response_id", *array_exprs)
        .selectExpr(
            "response_id",
            f"posexplode(arrays_zip({', '.join(names)})) AS (place, entry)",
        )
    )


def parse_hourly_measures(
    responses: DataFrame, measures: StructType, time_zone: str
) -> DataFrame:
    """Parse the responses and return the latest entry for each UTC ``hour_key``.

    Each body contains an ``hourly`` object of parallel arrays, with local times in ``time_zone``.
    Invalid bodies and timestamps are dropped, and non-numeric values become null.
    """
    raw_entries = _explode_responses(responses, ["time", *measures.names]).selectExpr(
        "response_id",
        "place",
        "concat(try_cast(entry.time AS string), ':00') AS time",
        *(f"to_json(entry.{name}) AS {name}" for name in measures.names),
    )
    parsed_entries = with_columns(
        break_codegen_stage(raw_entries),
        wall_clock=parse_utc_time("if(contains(time, 'T'), time, NULL)"),
        hour_key=local_to_utc("wall_clock", time_zone),
        **{field.name: parse_number(field.name, field.dataType) for field in measures},
    )
    latest_expr = (
        f"max_by(struct({', '.join(measures.names)}), struct(response_id, place))"
    )
    latest = summarize(
        parsed_entries, ["hour_key"], newest=latest_expr, listed="count(hour_key)"
    )
    return latest.filter("listed > 0").select("hour_key", "newest.*")


def hourly_weather(
    weather: DataFrame, marine: DataFrame, time_zone: str = DEFAULTS.port.time_zone
) -> DataFrame:
    """Parse both sets of responses and left-join the marine measures to the weather by hour."""
    hourly_weather = parse_hourly_measures(weather, schemas.WEATHER_MEASURES, time_zone)
    hourly_marine = parse_hourly_measures(marine, schemas.MARINE_MEASURES, time_zone)
    return hourly_weather.join(hourly_marine, "hour_key", "left")
