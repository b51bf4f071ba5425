"""Filter, normalize and deduplicate raw reports into pings, one per ship and second."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from roadstead.frames import with_columns, summarize
from roadstead.functions.clock import DAY_SECONDS, truncate_to_second
from roadstead.functions.numbers import finite_or_null
from roadstead.operators.joins import LookupTable
from roadstead.runtime import repartition_by_key
from roadstead.schemas import DOUBLE, PING_KEY, PORT_AREAS
from roadstead.settings import DEFAULTS, Rules, Settings


def has_key() -> Column:
    """Return whether a report has a non-null MMSI and timestamp."""
    return expr("mmsi IS NOT NULL AND base_date_time IS NOT NULL")


def in_box(settings: Settings) -> Column:
    """Return whether a position is within the port's bounding box (inclusive)."""
    port = settings.port
    return expr(
        f"latitude BETWEEN {port.min_latitude}D AND {port.max_latitude}D "
        f"AND longitude BETWEEN {port.min_longitude}D AND {port.max_longitude}D"
    )


def is_tracked_type(rules: Rules) -> Column:
    """Return whether the vessel type is tracked (cargo ships and tankers by default)."""
    return expr(
        f"vessel_type BETWEEN {rules.min_vessel_type} AND {rules.max_vessel_type}"
    )


def in_geofence(settings: Settings) -> Column:
    """Return whether a report has a key, is within the bounding box and has a tracked vessel type."""
    return has_key() & in_box(settings) & is_tracked_type(settings.rules)


def geofence(reports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter reports by ``in_geofence``. The predicate is pushed down to the scan."""
    return reports.filter(in_geofence(settings))


def normalize_reports(reports: DataFrame) -> DataFrame:
    """Truncate timestamps to seconds and replace NaN and infinite values with null."""
    double_columns = [
        field.name for field in reports.schema if field.dataType == DOUBLE
    ]
    return with_columns(
        reports,
        base_date_time=truncate_to_second("base_date_time"),
        **{name: finite_or_null(name) for name in double_columns},
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key according to ``order``.

    Spark applies the rank limit both before and after the shuffle, so each input partition
    shuffles at most one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return with_columns(df, copy_no=row_number).filter("copy_no = 1").drop("copy_no")


def deduplicate_wide_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate wide, materialized rows by key, shuffling only those with a duplicate key hash."""
    hashed = with_columns(df, key_hash=xxhash64(*keys))
    hash_counts = summarize(hashed, ["key_hash"], copies="count(*)")
    duplicate_hashes = LookupTable.of(hash_counts.filter("copies > 1").drop("copies"))
    if not duplicate_hashes.size_in_bytes:
        return df
    if not duplicate_hashes.fits:
        return deduplicate_by_key(df, keys, order)
    deduplicated = deduplicate_by_key(
        duplicate_hashes.attach_to(hashed, ["key_hash"], "left_semi"), keys, order
    )
    unique_rows = duplicate_hashes.attach_to(hashed, ["key_hash"], "left_anti")
    return unique_rows.unionByName(deduplicated).drop("key_hash")


def extract_port_reports(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the port's normalized reports, which may include duplicates per ship and second."""
    return normalize_reports(geofence(feed, settings))


def to_pings(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the port's pings, keeping the first report received for each ship and second."""
    return deduplicate_by_key(
        extract_port_reports(feed, settings), PING_KEY, ["seq"]
    ).drop("seq")


def to_clustered_pings(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``to_pings`` output clustered by ship and day for better file and shuffle compression.

    Clustering is skipped if any ship has more reports in a day than there are seconds, so that
    the duplicates can be dropped before the shuffle.
    """
    day_expr = f"floor(unix_seconds(base_date_time) / {DAY_SECONDS})"
    cluster_keys = ["mmsi", "ping_day"]
    reports = with_columns(extract_port_reports(feed, settings), ping_day=day_expr)
    if (
        summarize(reports, cluster_keys, reports="count(*)")
        .filter(f"reports > {DAY_SECONDS}")
        .count()
    ):
        return to_pings(feed, settings)
    deduplicated = deduplicate_by_key(
        repartition_by_key(reports, cluster_keys), [*PING_KEY, "ping_day"], ["seq"]
    )
    return deduplicated.drop("seq", "ping_day")


def to_port_pings(
    feed: DataFrame, ports: DataFrame, rules: Rules = DEFAULTS.rules
) -> DataFrame:
    """Return the pings for every port in ``ports``, with ``port_id``, ``port_lat`` and ``port_lon``.

    Reports are equi-joined to bounding boxes on one-degree grid cells, so the cost per report does
    not grow with the number of ports. A report inside several boxes yields one row per port.
    """
    coordinate_columns = [
        field.name for field in PORT_AREAS if field.dataType == DOUBLE
    ]
    port_cells = (
        ports.select("port_id", *coordinate_columns)
        .dropna()
        .filter("min_lat <= max_lat AND min_lon <= max_lon")
        .selectExpr(
            "*",
            f"explode(sequence({_grid_cell_sql('min_lat')}, {_grid_cell_sql('max_lat')})) AS cell_y",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_grid_cell_sql('min_lon')}, {_grid_cell_sql('max_lon')})) AS cell_x",
        )
    )
    reports = normalize_reports(feed.filter(has_key() & is_tracked_type(rules)))
    gridded_reports = with_columns(
        reports, cell_y=_grid_cell_sql("latitude"), cell_x=_grid_cell_sql("longitude")
    )
    matched_reports = (
        LookupTable.of(port_cells)
        .attach_to(gridded_reports, ["cell_y", "cell_x"], "inner")
        .filter(
            "latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon"
        )
        .select("port_id", "port_lat", "port_lon", *feed.columns)
    )
    return deduplicate_by_key(matched_reports, [*PING_KEY, "port_id"], ["seq"]).drop(
        "seq"
    )


def _grid_cell_sql(coordinate: str) -> str:
    """Return SQL for a coordinate's grid cell, clamping out-of-range values to the outermost cells."""
    return f"floor(least(greatest({coordinate}, -181D), 181D))"
