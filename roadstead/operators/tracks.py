"""Window measures over each ship's track that stay parallel regardless of track length.

Partitioning a window by ship causes skew: a harbour tanker's entire history goes to one task.
Instead, tracks are split into *segments* of at most a day (86,400 pings) and processed in four steps:

1. apply window functions to the pings within each segment;
2. aggregate each segment to one summary row;
3. apply window functions to a ship's summary rows to compute the state each segment inherits;
4. join the inherited state back to the pings and combine it with the results of step 1.

The result is equivalent to a window over the whole track. Measures requested together share
these steps. When several outputs are needed, step 1 can be materialized and reused.

A measure's SQL can reference these columns:

==================  ==========  ===============================================================
``second``          ping        Epoch second
``inner_gap``       ping        Seconds since the previous ping; null on the segment's first
``heard_sog``       ping        Speed, forward-filled within the segment only; may be null
``first_second``    segment     Epoch second of the first ping; likewise ``last_second``
``pings``           segment     Number of pings
``opening_gap``     both        Seconds from the previous segment's last ping to this one's first
``opening_sog``     both        Fallback speed for pings whose ``heard_sog`` is null
``visit_no``        both        1-based visit number per ship. A segment never spans two visits
==================  ==========  ===============================================================
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from roadstead.frames import Expression, with_columns, summarize
from roadstead.functions.clock import DAY_SECONDS
from roadstead.runtime import (
    repartition_by_key,
    materialize_bucketed,
    estimate_sort_partitions,
    spread,
)
from roadstead.settings import DEFAULTS, Rules

# Window templates for measure SQL. Tracks replaces {ship} with the ship's key columns.
SEGMENT_WINDOW = "OVER (PARTITION BY {ship}, segment ORDER BY second)"
TRACK_WINDOW = "OVER (PARTITION BY {ship} ORDER BY segment)"
VISIT_WINDOW = "OVER (PARTITION BY {ship}, visit_no ORDER BY segment)"
FULL_VISIT_WINDOW = (
    "OVER (PARTITION BY {ship}, visit_no ORDER BY segment "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
_PRECEDING_SEGMENTS_WINDOW = "OVER (PARTITION BY {ship} ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_FULL_TRACK_WINDOW = (
    "OVER (PARTITION BY {ship} ORDER BY segment "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
_EPOCH_SECONDS_SQL = "unix_seconds(base_date_time)"

Columns = Mapping[str, Expression]


@dataclass(frozen=True)
class TrackMeasure:
    """The column expressions a measure adds in each step. Step 4 keeps only the ``output`` columns."""

    running: Columns = field(default_factory=dict)
    summary: Columns = field(default_factory=dict)
    inherited: Columns = field(default_factory=dict)
    combined: Columns = field(default_factory=dict)
    output: Columns = field(default_factory=dict)


@dataclass(frozen=True)
class Tracks:
    """Pings, unique per ship and whole second, and the measures to compute over them.

    Nulls in ``fill`` columns are forward-filled, then backfilled, per ship.
    If speed is filled, measures treat a ship that never reports a speed as stationary.
    ``scope`` columns, such as the batch or the port, are additional window partition keys.

    With ``precedence``, duplicates per ship and second are allowed, and the first row ordered by
    those columns is kept. With ``stored``, step 1 is materialized, so the source is read and
    shuffled once for all outputs. With ``wide``, the partition count scales with the source size
    even without materialization.
    """

    source: DataFrame
    rules: Rules = DEFAULTS.rules
    measures: Sequence[TrackMeasure] = ()
    fill: Sequence[str] = ()
    scope: Sequence[str] = ()
    precedence: Sequence[str] = ()
    stored: bool = False
    wide: bool = False

    def pings(self) -> DataFrame:
        """Return the source rows with nulls filled and the measures' output columns added."""
        joined = self.inherit(self.running)
        joined = with_columns(
            joined, **self._merge(measure.combined for measure in self.measures)
        )
        fill_exprs = {
            name: f"coalesce(heard_{name}, nearest_{name})" for name in self.fill
        }
        output_exprs = self._merge(
            [fill_exprs, *(measure.output for measure in self.measures)]
        )
        output_columns = dict.fromkeys([*self.source.columns, *output_exprs])
        return with_columns(joined, **output_exprs).selectExpr(*output_columns)

    def segments(self) -> DataFrame:
        """Return one row per ship and segment, for outputs that do not need ping-level values."""
        base_aggs = {
            "first_second": "min(second)",
            "last_second": "max(second)",
            "pings": "count(*)",
        }
        boundary_exprs = {
            "opening_gap": f"first_second - lag(last_second) {TRACK_WINDOW}"
        }
        for name in self.fill:
            base_aggs[f"earliest_{name}"] = (
                f"min_by({name}, if({name} IS NULL, NULL, second))"
            )
            base_aggs[f"latest_{name}"] = (
                f"max_by({name}, if({name} IS NULL, NULL, second))"
            )
            boundary_exprs[f"nearest_{name}"] = (
                f"coalesce(last(latest_{name}, true) {_PRECEDING_SEGMENTS_WINDOW}, "
                f"first(earliest_{name}, true) {_FULL_TRACK_WINDOW})"
            )
        visit_gap_count = (
            f"count_if(opening_gap > {self.rules.visit_gap_seconds}) {TRACK_WINDOW}"
        )
        context_exprs = {
            "visit_no": f"1 + {visit_gap_count}",
            "opening_sog": (
                "coalesce(nearest_sog, 0)" if "sog" in self.fill else "double(NULL)"
            ),
        }

        all_aggs = self._merge(
            [base_aggs, *(measure.summary for measure in self.measures)]
        )
        segments = summarize(self.running, self.segment_key, **all_aggs)
        segments = with_columns(segments, **self._merge([boundary_exprs]))
        segments = with_columns(segments, **self._merge([context_exprs]))
        return with_columns(
            segments, **self._merge(measure.inherited for measure in self.measures)
        )

    def inherit(self, rows: DataFrame) -> DataFrame:
        """Join the results of step 3 to rows derived from ``running`` that retain the segment key."""
        # Materialized or not, the rows are partitioned by the join key, so a sort-merge join needs no shuffle.
        return rows.join(self._inheritance.hint("merge"), self.segment_key, "left")

    @property
    def segment_key(self) -> list[str]:
        return [*self._ship, "segment"]

    @property
    def segment(self) -> str:
        """The SQL expression that assigns a source row to a segment."""
        segment_seconds = min(DAY_SECONDS, self.rules.visit_gap_seconds)
        return f"floor(unix_seconds(base_date_time) / {segment_seconds})"

    @cached_property
    def running(self) -> DataFrame:
        """The source rows with the step 1 columns added, before nulls are filled."""
        pings = with_columns(self.source, segment=self.segment)
        if self.stored:
            pings = spread(pings, self.segment_key)
        elif self.wide:
            pings = repartition_by_key(pings, self.segment_key)
        pings = with_columns(pings, second=_EPOCH_SECONDS_SQL)
        if self.precedence:
            dedup_window = SEGMENT_WINDOW.replace(
                "BY second", f"BY second, {', '.join(self.precedence)}"
            )
            duplicate_flag = self._merge(
                [{"is_repeat": f"second <=> lag(second) {dedup_window}"}]
            )
            pings = (
                with_columns(pings, **duplicate_flag)
                .filter("NOT is_repeat")
                .drop("is_repeat")
            )
        base_exprs = {
            "inner_gap": f"second - lag(second) {SEGMENT_WINDOW}",
            "heard_sog": self._own_speed,
        }
        forward_fill_exprs = {
            f"heard_{name}": f"last({name}, true) {SEGMENT_WINDOW}"
            for name in self.fill
        }
        pings = with_columns(pings, **self._merge([base_exprs, forward_fill_exprs]))
        pings = with_columns(
            pings, **self._merge(measure.running for measure in self.measures)
        )
        return (
            with_columns(self._store(pings.drop("second")), second=_EPOCH_SECONDS_SQL)
            if self.stored
            else pings
        )

    @cached_property
    def _inheritance(self) -> DataFrame:
        inherited_state = self.segments().selectExpr(
            *self.segment_key,
            "opening_gap",
            "opening_sog",
            "visit_no",
            *(f"nearest_{name}" for name in self.fill),
            *(name for measure in self.measures for name in measure.inherited),
        )
        if self.stored:
            return self._store(
                inherited_state.repartition(self._buckets, *self.segment_key)
            )
        return inherited_state

    @cached_property
    def _buckets(self) -> int:
        return estimate_sort_partitions(self.source)

    def _store(self, rows: DataFrame) -> DataFrame:
        return materialize_bucketed(rows, self.segment_key, self._buckets)

    @property
    def _ship(self) -> list[str]:
        return ["mmsi", *self.scope]

    @property
    def _own_speed(self) -> str:
        return "sog" if "sog" in self.source.columns else "double(NULL)"

    def _merge(self, column_groups: Iterable[Columns]) -> dict[str, Expression]:
        """Merge column mappings so Spark evaluates their windows in one pass, substituting the ship key."""
        ship_key = ", ".join(self._ship)
        return {
            name: expr.format(ship=ship_key) if isinstance(expr, str) else expr
            for columns in column_groups
            for name, expr in columns.items()
        }
