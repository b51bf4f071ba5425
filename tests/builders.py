"""Builders for small test inputs. All ships, files and readings are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from roadstead import schemas
from roadstead.frames import create_small_df

START = datetime(2024, 3, 4, tzinfo=UTC)
HOUR = 3600
DAY = 24 * HOUR

AT_BERTH = {"latitude": 33.725, "longitude": -118.26}
IN_ANCHORAGE = {"latitude": 33.65, "longitude": -118.26}

HEADER = "MMSI,BaseDateTime,LAT,LON,SOG,VesselName,VesselType"

Record = dict[str, Any]


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START`` (a Monday at midnight)."""
    return START + timedelta(seconds=seconds)


def report(seconds: float, mmsi: int | None = 1, **overrides: Any) -> Record:
    """Build an in-scope report for a cargo ship under way, with optional field overrides."""
    return {
        **dict.fromkeys(schemas.REPORT.names),
        "mmsi": mmsi,
        "base_date_time": timestamp_at(seconds),
        **IN_ANCHORAGE,
        "sog": 8.0,
        "vessel_type": 70,
        "status": 0,
        "file_date": timestamp_at(seconds).date(),
        "batch": "2024H1",
        **overrides,
    }


def make_feed(
    spark: SparkSession, reports: Iterable[Record], first_seq: int = 1
) -> DataFrame:
    """Create a feed DataFrame, assigning sequence numbers in the given order."""
    rows = ({"seq": seq, **row} for seq, row in enumerate(reports, first_seq))
    return create_small_df(spark, rows, schemas.FEED)


def make_pings(spark: SparkSession, reports: Iterable[Record]) -> DataFrame:
    """Create a DataFrame of bronze pings. The reports must already be deduplicated."""
    return create_small_df(spark, reports, schemas.BRONZE)


def records(df: DataFrame, *order: str) -> list[Record]:
    """Collect the rows as dicts with UTC timestamps, sorted by ``order``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in order]
    )


def column(df: DataFrame, name: str, *order: str) -> list[Any]:
    """Collect one column's values, sorted by ``order`` (ship and timestamp by default)."""
    return [row[name] for row in records(df, *(order or schemas.PING_KEY))]


def make_csv_line(
    mmsi: int, second: int = 0, sog: float = 1.0, latitude: float = 33.7
) -> str:
    """Build a CSV data line matching ``HEADER``."""
    return f"{mmsi},2026-01-01T00:00:{second:02},{latitude},-118.2,{sog},TEST SHIP,70"


def file_name(day: date, part: int = 0) -> str:
    """Build the CSV file name for the given day and part number."""
    return f"ais-{day}-{part:04}.csv"


def make_lines_df(spark: SparkSession, files: Mapping[str, Iterable[str]]) -> DataFrame:
    """Create a DataFrame with one row per line from a mapping of file names to lines."""
    rows = (
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    )
    return create_small_df(spark, rows, schemas.CSV_LINES)


def write_landing_files(landing_dir: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write files with ``HEADER`` and the given data lines to a landing directory."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (landing_dir / name).write_text(
            "\n".join([HEADER, *lines]) + "\n", encoding="utf-8"
        )
    return str(landing_dir)
