"""Read and replay an archive, a directory of Parquet tables holding all raw inputs as received."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadstead import schemas
from roadstead.frames import summarize
from roadstead.operators.pings import to_pings
from roadstead.sources.weather import hourly_weather


@dataclass(frozen=True)
class Archive:
    """Reads ``<folder>/<table>.parquet`` with the table's declared schema."""

    spark: SparkSession
    folder: str

    def feed(self) -> DataFrame:
        """Read typed, unfiltered AIS reports, including duplicates. ``seq`` is the arrival order."""
        return self._read("ais_pings", schemas.FEED)

    def pings(self) -> DataFrame:
        """Return the home port's deduplicated pings from the feed."""
        return to_pings(self.feed())

    def csv_lines(self) -> DataFrame:
        """Read the raw text of the daily report files, one row per line."""
        return self._read("ais_csv_lines", schemas.CSV_LINES)

    def responses(self) -> tuple[DataFrame, DataFrame]:
        """Read the saved weather and marine API responses."""
        return (
            self._read("weather_responses", schemas.RESPONSES),
            self._read("marine_responses", schemas.RESPONSES),
        )

    def weather(self) -> DataFrame:
        """Return the home port's weather and wave data per UTC hour."""
        return hourly_weather(*self.responses())

    def port_areas(self) -> DataFrame:
        """Read the reference point and bounding box of each port that can be monitored."""
        return self._read("port_areas", schemas.PORT_AREAS)

    def model_runs(self) -> DataFrame:
        """Read the settings of past training runs."""
        return self._read("model_runs", schemas.MODEL_RUNS)

    def forecast_log(self) -> DataFrame:
        """Read the raw predictions of past training runs, with the delays observed later."""
        return self._read("forecast_log", schemas.FORECAST_LOG)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )


def restore_files(
    lines_df: DataFrame, landing_dir: str, compression: str = "none"
) -> None:
    """Restore archived lines to a landing directory as whole files, preserving line order."""
    sorted_df = lines_df.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    writer = (
        sorted_df.select("file_name", "line")
        .write.mode("append")
        .partitionBy("file_name")
    )
    writer.text(landing_dir, compression=compression, lineSep="\n")


def split_feed_into_increments(
    feed_df: DataFrame, num_increments: int
) -> Iterator[DataFrame]:
    """Split a feed into up to ``num_increments`` consecutive ``seq`` ranges of similar row count."""
    quantiles = ", ".join(
        f"{i / num_increments}D" for i in range(1, num_increments + 1)
    )
    bounds = summarize(
        feed_df, ends=f"percentile_approx(seq, array({quantiles}), 100)"
    ).first()["ends"]
    for lower, upper in pairwise([None, *sorted(set((bounds or [])[:-1])), None]):
        increment_df = feed_df if lower is None else feed_df.filter(f"seq > {lower}")
        yield increment_df if upper is None else increment_df.filter(f"seq <= {upper}")


def split_files_into_increments(
    lines_df: DataFrame, num_increments: int
) -> Iterator[DataFrame]:
    """Assign whole files to ``num_increments`` groups by file name hash, regardless of date."""
    for bucket in range(num_increments):
        yield lines_df.filter(f"pmod(xxhash64(file_name), {num_increments}) = {bucket}")
