"""Parse raw CSV lines into AIS reports, then filter and deduplicate them for the bronze layer."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType

from roadstead import schemas
from roadstead.frames import break_codegen_stage, with_columns, summarize
from roadstead.functions.clock import half_year, parse_utc_time
from roadstead.functions.numbers import parse_number
from roadstead.operators.joins import LookupTable
from roadstead.operators.pings import (
    deduplicate_by_key,
    geofence,
    has_key,
    in_box,
    in_geofence,
    is_tracked_type,
)
from roadstead.runtime import materialize
from roadstead.settings import DEFAULTS, Settings
from roadstead.sources import daily_files
from roadstead.sources.daily_files import LandingZone

# Legacy header name for each column. Newer files use the column name itself.
LEGACY_HEADERS = {
    "mmsi": "MMSI",
    "base_date_time": "BaseDateTime",
    "latitude": "LAT",
    "longitude": "LON",
    "sog": "SOG",
    "cog": "COG",
    "heading": "Heading",
    "vessel_name": "VesselName",
    "imo": "IMO",
    "call_sign": "CallSign",
    "vessel_type": "VesselType",
    "status": "Status",
    "length": "Length",
    "width": "Width",
    "draft": "Draft",
    "cargo": "Cargo",
    "transceiver": "TransceiverClass",
}

DAILY_KEY = (*schemas.PING_KEY, "file_date")

_COLUMNS_BY_TYPE = {
    dtype: [field.name for field in schemas.REPORT if field.dataType == dtype]
    for dtype in (field.dataType for field in schemas.REPORT)
}

# Possessive quantifiers keep matching linear, even for very long malformed fields.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def split_fields(line_col: str) -> Column:
    """Split the CSV text in ``line_col`` into unquoted fields; null if the quoting is malformed."""
    text = col(line_col)
    terminated = concat(text, lit(","))
    tokens = regexp_extract_all(terminated, lit(rf"\G({_CSV_FIELD_PATTERN}),"))

    def unquote(token: Column) -> Column:
        content = substring(token, lit(2), length(token) - 2)
        unescaped = replace(content, lit('""'), lit('"'))
        return when(token.startswith('"'), unescaped).otherwise(token)

    has_no_quotes = ~text.contains('"')
    has_valid_quotes = terminated.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)*+\z")
    return when(has_no_quotes, split(text, ",")).when(
        has_valid_quotes, transform(tokens, unquote)
    )


def _parse_field(text: Column, kind: DataType) -> Column:
    if kind == schemas.STRING:
        return when(text != "", text)
    return (
        parse_utc_time(text) if kind == schemas.TIMESTAMP else parse_number(text, kind)
    )


def _places(columns: Sequence[str]) -> str:
    """Build SQL for each column's 1-based position in the header's ``names`` array.

    Missing columns get a position past the last field.
    """
    positions = (
        f"least(nullif(array_position(names, '{name}'), 0), "
        f"nullif(array_position(names, '{LEGACY_HEADERS[name]}'), 0), field_count + 1)"
        for name in columns
    )
    return f"cast(array({', '.join(positions)}) AS array<int>)"


def _parse_fields_of_type(kind: DataType) -> Column:
    """Parse all ``fields`` of one data type with a shared parser to keep generated code small."""
    type_name = kind.typeName()
    parsed = transform(
        f"{type_name}_places",
        lambda pos: _parse_field(try_element_at("fields", pos), kind),
    )
    return parsed.alias(f"{type_name}_values")


@dataclass(frozen=True)
class Delivery:
    """Lines from a set of daily files, plus per-file metadata derived from each header and name."""

    lines: DataFrame
    files: LookupTable
    file_key: str

    @classmethod
    def landed(
        cls, landing_zone: LandingZone, days: Collection[date] | None = None
    ) -> Delivery:
        """Load the files for ``days`` (default: all), reading headers from the start of each."""
        days = set(landing_zone.files_per_day if days is None else days)
        return cls.of(landing_zone.lines(days), landing_zone.headers(days))

    @classmethod
    def of(cls, lines_df: DataFrame, headers_df: DataFrame | None = None) -> Delivery:
        """Build a delivery from rows with ``line``, a sortable ``line_no`` and a file name or path.

        If ``headers_df`` is omitted, finding the headers requires an extra scan of the lines.
        """
        file_key = "file_path" if "file_path" in lines_df.columns else "file_name"
        files_df = headers_df or summarize(
            lines_df, [file_key], header="min_by(line, line_no)"
        )
        if file_key == "file_path":
            files_df = with_columns(
                files_df, file_name=daily_files.file_name("file_path")
            )
        files_df = with_columns(
            files_df,
            file_date=daily_files.file_date("file_name"),
            names=split_fields("header"),
            field_count="array_size(names)",
            **{
                f"{dtype.typeName()}_places": _places(names)
                for dtype, names in _COLUMNS_BY_TYPE.items()
            },
        )
        return cls(lines_df, LookupTable.of(files_df.drop("names")), file_key)

    def days(self) -> DataFrame:
        """Return the file count (``files``) and ``batch`` for each ``file_date``."""
        dated_df = self.files.rows.filter("file_date IS NOT NULL")
        file_counts_df = summarize(dated_df, ["file_date"], files="count(*)")
        return with_columns(file_counts_df, batch=half_year("file_date"))

    def reports(self) -> DataFrame:
        """Return one typed report per well-formed data line. Unparseable values become null."""
        parsed_df = self._parsed().filter("well_formed")
        return parsed_df.selectExpr("file_name", "line_no", *schemas.REPORT.names)

    def pings(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Return bronze rows: the first in-scope report per ship, timestamp and file date."""
        valid_df = self._parsed().filter("well_formed AND file_date IS NOT NULL")
        return self._first_of_each_day(geofence(valid_df, settings))

    def pings_and_line_counts(
        self, settings: Settings = DEFAULTS
    ) -> tuple[DataFrame, DataFrame]:
        """Compute ``pings`` and the total line count per ``file_date`` in a single scan."""
        in_scope = col("well_formed") & in_geofence(settings)
        report = when(in_scope, struct(*self._line_order, *schemas.REPORT.names))
        dated_df = with_columns(
            self._parsed(data_only=False).filter("file_date IS NOT NULL"), report=report
        )
        # Partial aggregation collapses out-of-scope lines to one row per day before the shuffle.
        counts_df = materialize(
            summarize(dated_df, ["file_date", "report"], lines="count(*)")
        )
        reports_df = counts_df.filter("report IS NOT NULL").select(
            "file_date", "report.*"
        )
        line_counts_df = summarize(counts_df, ["file_date"], lines="sum(lines)")
        return self._first_of_each_day(reports_df), line_counts_df

    def rejections(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Return the data lines dropped by ``pings``, each with the first applicable ``reason``."""
        checks = {
            "bad_file_name": expr("file_date IS NOT NULL"),
            "malformed": col("well_formed"),
            "missing_key": has_key(),
            "missing_position": expr("latitude IS NOT NULL AND longitude IS NOT NULL"),
            "outside_area": in_box(settings),
            "other_vessel_type": is_tracked_type(settings.rules),
        }
        failures = [
            when(passed, None).otherwise(reason) for reason, passed in checks.items()
        ]
        checked_df = with_columns(self._parsed(), reason=coalesce(*failures))
        checked_df = materialize(
            checked_df.select(*self._line_order, *DAILY_KEY, "reason", "line")
        )

        # Use an anti join to avoid skew: ranking would send all duplicates of a key to one task.
        line_key = [self.file_key, "line_no"]
        accepted_df = deduplicate_by_key(
            checked_df.filter("reason IS NULL"), DAILY_KEY, self._line_order
        )
        rejected_df = checked_df.join(
            accepted_df.select(*line_key), line_key, "left_anti"
        )
        quarantine_df = with_columns(
            rejected_df, reason="coalesce(reason, 'duplicate')"
        )
        return quarantine_df.select(*schemas.QUARANTINE.names)

    @property
    def _line_order(self) -> list[str]:
        return list(dict.fromkeys(["file_name", self.file_key, "line_no"]))

    def _first_of_each_day(self, reports_df: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_by_key(reports_df, DAILY_KEY, self._line_order)
        bronze_df = with_columns(deduplicated_df, batch=half_year("file_date"))
        return bronze_df.selectExpr(*schemas.BRONZE.names, "file_name AS source_file")

    def _parsed(self, data_only: bool = True) -> DataFrame:
        """Add ``well_formed`` and the report columns, skipping blank and header lines by default."""
        joined_df = self.files.attach_to(self.lines, [self.file_key], "inner")
        tokenized_df = with_columns(
            joined_df.filter("line NOT IN ('', header)") if data_only else joined_df,
            fields=split_fields("line"),
            well_formed="array_size(fields) = field_count",
        )
        # This also blocks predicate pushdown, which would re-parse the line for every filter.
        parsed_df = break_codegen_stage(
            tokenized_df.select("*", *map(_parse_fields_of_type, _COLUMNS_BY_TYPE))
        )
        columns = {
            name: f"{dtype.typeName()}_values[{index}]"
            for dtype, names in _COLUMNS_BY_TYPE.items()
            for index, name in enumerate(names)
        }
        return with_columns(parsed_df, **columns)
