"""Sessionize pings into port visits and compute the delay from first ping to first moored ping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from roadstead.frames import with_columns, union_by_name, summarize
from roadstead.functions import geo
from roadstead.functions.vessel import is_moored
from roadstead.operators.joins import LookupTable
from roadstead.operators.ping_features import distance_to_port
from roadstead.operators.pings import deduplicate_wide_rows
from roadstead.operators.tracks import FULL_VISIT_WINDOW, TrackMeasure, Tracks
from roadstead.schemas import PING_KEY
from roadstead.settings import DEFAULTS, Rules, Settings

DELAY_MINUTES = "(unix_seconds(t_moored) - unix_seconds(t_enter)) / 60"
MOORING_TIME = (
    "timestamp_seconds(unix_seconds(arrival_time) + bigint(round(delay_minutes * 60)))"
)

# Range join bucket size. Joining on ship and period limits each ping to this many candidate visits.
_SEGMENTS_PER_PERIOD = 64

VISIT_ID = TrackMeasure(output={"visit_id": "visit_no"})
"""1-based visit number per ship. A ping interval longer than the visit gap starts a new visit."""


def visit_delay(settings: Settings = DEFAULTS) -> TrackMeasure:
    """Return a measure that adds ``visit_id`` and the visit's ``delay_minutes`` to every ping.

    The delay is null if the ship never moors during the visit.
    """
    moored_sql = _moored_second_sql(settings.rules)
    entry_sql = "first_second"
    return TrackMeasure(
        summary=_mooring_aggregates(settings.rules, distance_to_port(settings.port)),
        inherited={
            "waited": f"min({moored_sql}) {FULL_VISIT_WINDOW} - min({entry_sql}) {FULL_VISIT_WINDOW}"
        },
        output={**VISIT_ID.output, "delay_minutes": "waited / 60"},
    )


def _mooring_aggregates(rules: Rules, distance: Column) -> dict[str, Column]:
    """Build aggregates for a segment's first moored second, for a stationary and a moving start."""
    speed_exprs = {
        "moored_if_still": "coalesce(heard_sog, 0)",
        "moored_if_moving": "heard_sog",
    }
    return {
        name: F.min(when(is_moored(rules, speed, distance), col("second")))
        for name, speed in speed_exprs.items()
    }


def _moored_second_sql(rules: Rules) -> str:
    return (
        f"if(opening_sog < {rules.stationary_knots}, moored_if_still, moored_if_moving)"
    )


def find_visits(
    pings: DataFrame,
    settings: Settings = DEFAULTS,
    at_entry: Sequence[str] = (),
    max_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per visit with ``t_enter``, ``t_last``, ``t_moored``, ``n_pings`` and delay.

    Missing speeds are imputed internally, so bronze pings are valid input. The columns in
    ``at_entry`` are copied from the visit's first ping. ``max_columns`` maps each output column to
    the ping column to aggregate with ``max``.
    """
    distance = distance_to_port(settings.port)
    return _build_visits(
        pings, settings.rules, distance, (), at_entry, max_columns or {}
    )


def find_port_visits(port_pings: DataFrame, rules: Rules = DEFAULTS.rules) -> DataFrame:
    """Apply the ``find_visits`` logic per ``port_id`` to the output of ``to_port_pings``."""
    distance = geo.distance_km(geo.SHIP, geo.Position("port_lat", "port_lon"))
    return _build_visits(port_pings, rules, distance, ["port_id"], (), {})


def _build_visits(
    pings: DataFrame,
    rules: Rules,
    distance: Column,
    group_keys: Sequence[str],
    at_entry: Sequence[str],
    max_columns: Mapping[str, str],
) -> DataFrame:
    aggregates = {
        **_mooring_aggregates(rules, distance),
        **{name: f"min_by({name}, second)" for name in at_entry},
        **{name: f"max({source})" for name, source in max_columns.items()},
    }
    segments = Tracks(
        pings, rules, [TrackMeasure(summary=aggregates)], ["sog"], group_keys
    ).segments()
    visits = summarize(
        segments.withColumnRenamed("visit_no", "visit_id"),
        [*group_keys, "mmsi", "visit_id"],
        t_enter="timestamp_seconds(min(first_second))",
        t_last="timestamp_seconds(max(last_second))",
        t_moored=f"timestamp_seconds(min({_moored_second_sql(rules)}))",
        n_pings="sum(pings)",
        **{name: f"min_by({name}, segment)" for name in at_entry},
        **{name: f"max({name})" for name in max_columns},
    )
    return with_columns(visits, delay_minutes=DELAY_MINUTES)


def filter_labeled_visits(
    visits: DataFrame, rules: Rules = DEFAULTS.rules
) -> DataFrame:
    """Keep visits that moor within the maximum delay and rename ``t_enter`` to ``arrival_time``."""
    labeled_visits = visits.filter(f"delay_minutes <= {rules.max_delay_minutes}")
    return labeled_visits.withColumnRenamed("t_enter", "arrival_time")


def sessionize_intervals(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    id_col: str,
    rules: Rules = DEFAULTS.rules,
) -> DataFrame:
    """Assign each of a ship's ping intervals a 1-based visit number in ``id_col``.

    Intervals that overlap or are at most the visit gap apart belong to the same visit. A ship has
    at most about one interval per day, so its window partition stays small.
    """
    window_spec = f"PARTITION BY mmsi ORDER BY {start_col}, {end_col}"
    prev_max_end = f"max({end_col}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_gaps = with_columns(
        intervals, silence=f"unix_seconds({start_col}) - unix_seconds({prev_max_end})"
    )
    gap_count = f"count_if(silence > {rules.visit_gap_seconds}) OVER ({window_spec})"
    return with_columns(with_gaps, **{id_col: f"1 + {gap_count}"}).drop("silence")


def stitch_batch_visits(
    batch_gold: DataFrame, rules: Rules = DEFAULTS.rules
) -> DataFrame:
    """Map visits from independently built batches to visits over the full history.

    Each batch numbers its visits from 1 and splits those that cross a batch boundary. Returns one
    row per fragment, with its ``stitched_visit_id`` and the stitched visit's fragment count
    (``pieces``) and ``t_enter``.
    """
    fragments = summarize(
        batch_gold,
        ["batch", "mmsi", "visit_id"],
        first_time="min(base_date_time)",
        last_time="max(base_date_time)",
        n_pings="count(*)",
    )
    sessionized = sessionize_intervals(
        fragments, "first_time", "last_time", "stitched_visit_id", rules
    )
    visit_window = "OVER (PARTITION BY mmsi, stitched_visit_id)"
    return with_columns(
        sessionized,
        pieces=f"count(*) {visit_window}",
        t_enter=f"min(first_time) {visit_window}",
    )


def renumber_batch_visits(
    batch_gold: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute ``visit_id`` and delay over the full history for independently built batches.

    With a plain union, a ship's visit IDs would collide across batches, and a delay spanning a
    batch boundary would be measured from that boundary. All other columns keep their per-batch
    values. Reports duplicated across batches are taken from the earliest batch.

    Visits are computed from a narrow projection and joined back, which avoids shuffling full rows
    as long as each batch's visits can be broadcast.
    """
    pings = deduplicate_wide_rows(
        batch_gold.filter("base_date_time IS NOT NULL"), PING_KEY, ["batch"]
    )
    # Wrap the batch in an array so collect_set does not drop nulls.
    batch_measure = TrackMeasure(summary={"batches": "collect_set(array(batch))"})
    delay_measure = visit_delay(settings)
    tracks = Tracks(pings, settings.rules, [delay_measure, batch_measure])
    period_sql = f"floor(segment / {_SEGMENTS_PER_PERIOD})"
    visits = summarize(
        with_columns(
            tracks.segments(), batch="explode(flatten(batches))", period=period_sql
        ),
        ["batch", "mmsi", "period", "visit_no", "waited"],
        first_segment="min(segment)",
        last_segment="max(segment)",
    )
    keyed_pings = with_columns(pings, segment=tracks.segment, period=period_sql)
    joined = _join_by_batch(LookupTable.of(visits), keyed_pings, ["mmsi", "period"])
    joined = joined.filter(
        "visit_no IS NULL OR segment BETWEEN first_segment AND last_segment"
    )
    output_columns = dict.fromkeys([*batch_gold.columns, *delay_measure.output])
    return with_columns(joined, **delay_measure.output).select(*output_columns)


def _join_by_batch(
    lookup: LookupTable, pings: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each batch of ``pings`` to its rows in ``lookup``, which must contain every batch."""

    def join_batch(batch: str | None) -> DataFrame:
        in_batch = col("batch").eqNullSafe(batch)
        return LookupTable.of(lookup.rows.filter(in_batch).drop("batch")).attach_to(
            pings.filter(in_batch), join_keys
        )

    batches = [batch for (batch,) in lookup.rows.select("batch").distinct().collect()]
    if not batches or (lookup.fits and None not in batches):
        return lookup.attach_to(pings, ["batch", *join_keys])
    return union_by_name(map(join_batch, batches))
