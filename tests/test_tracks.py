"""Track measures computed per segment match a sequential pass over each full track."""

from itertools import accumulate
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from roadstead.operators.imputation import impute, compute_type_medians
from roadstead.operators.kinematics import acceleration, dwell, mooring_transition
from roadstead.operators.visits import VISIT_ID, find_visits, visit_delay
from roadstead.settings import DEFAULTS
from tests.builders import (
    AT_BERTH,
    DAY,
    HOUR,
    IN_ANCHORAGE,
    column,
    make_pings,
    records,
    report,
)


def make_track(spark, **columns):
    """Build pings for a single ship, one minute apart unless ``seconds`` is given."""
    num_pings = len(next(iter(columns.values())))
    seconds = columns.pop("seconds", range(0, 60 * num_pings, 60))
    rows = zip(seconds, *columns.values(), strict=True)
    return make_pings(
        spark, [report(second, **dict(zip(columns, rest))) for second, *rest in rows]
    )


def test_nulls_are_forward_filled_then_backward_filled_across_months(spark):
    seconds = [month * 30 * DAY for month in range(5)]
    silver_df = impute(
        make_track(spark, seconds=seconds, draft=[None, 10.0, None, 12.0, None])
    )
    assert column(silver_df, "draft") == [10, 10, 10, 12, 12]
    assert column(silver_df, "draft_imputed_flag") == [1, 0, 1, 0, 1]


@pytest.mark.parametrize("exact", [True, False])
def test_imputation_falls_back_to_lower_median_of_vessel_type(spark, exact):
    others = [
        report(second, 3, draft=float(second), width=9.0) for second in (1, 2, 3, 4)
    ]
    pings_df = make_pings(spark, [report(0, 1), report(0, 2, vessel_type=80), *others])
    rules = DEFAULTS.override(rules={"exact_medians": exact}).rules
    assert column(impute(pings_df, rules), "draft")[:2] == [2, None]
    assert column(
        compute_type_medians(pings_df, exact), "median_width", "vessel_type"
    ) == [None, None]


def test_invalid_speed_is_forward_filled_before_being_nulled(spark):
    silver_df = impute(make_track(spark, sog=[5.0, 102.3, None, 30.0]), columns=["sog"])
    assert column(silver_df, "sog") == [5, None, None, 30]
    assert column(silver_df, "sog_imputed_flag") == [0, 0, 1, 0]


def test_acceleration_requires_at_least_one_minute_between_pings(spark):
    pings_df = make_track(spark, seconds=[0, 60, 119], sog=[0.0, 6.0, 12.0])
    result_df = impute(pings_df, columns=["sog"], measures=[acceleration()])
    assert column(result_df, "acceleration") == approx([None, 180, None])


def test_new_visit_starts_only_when_gap_exceeds_one_day(spark):
    pings_df = make_track(spark, seconds=[0, DAY, 2 * DAY + 1])
    assert column(impute(pings_df, columns=[], measures=[VISIT_ID]), "visit_id") == [
        1,
        1,
        2,
    ]


def test_delay_is_time_from_first_ping_to_first_moored_ping(spark):
    delayed = [report(hour * HOUR, 1) for hour in range(0, 88, 8)] + [
        report(315_357, 1, status=5)
    ]
    others = [report(0, 2), report(0, 3, sog=0.1, **AT_BERTH)]
    visits_df = find_visits(make_pings(spark, delayed + others))
    assert column(visits_df, "delay_minutes", "mmsi") == approx([5255.95, None, 0])


def compute_reference_measures(steps, rules):
    """Compute a track's measures in a single pass over its (gap, speed, status, at_berth) steps."""
    speed = next((sog for _, sog, _, _ in steps if sog is not None), 0.0)
    speeds, rows, visit_id, arrived_at, moored_at = [], [], 0, {}, {}
    second = ship_dwell = visit_dwell = 0
    for i, (gap, sog, status, at_berth) in enumerate(steps):
        second += gap
        gap = gap if i else None
        speed = speed if sog is None else sog
        speeds.append(speed if speed <= rules.max_speed_knots else None)
        is_stationary = speed < rules.stationary_knots
        if gap is None or gap > rules.visit_gap_seconds:
            visit_id, visit_dwell = visit_id + 1, 0
            arrived_at[visit_id] = second
        if gap and is_stationary:
            ship_dwell += gap
            visit_dwell += gap if gap < rules.visit_gap_seconds else 0
        if status == 5 or (is_stationary and at_berth):
            moored_at.setdefault(visit_id, second)

        recent_speeds = [
            value for value in speeds[-rules.smoothing_pings :] if value is not None
        ]
        smoothed = fmean(recent_speeds) if recent_speeds else None
        prev_smoothed = rows[-1]["sog_smooth"] if rows else None
        is_valid = (
            None not in (smoothed, prev_smoothed) and gap >= rules.min_interval_seconds
        )
        rows.append(
            {
                "sog": speeds[-1],
                "sog_smooth": smoothed,
                "gap_seconds": gap,
                "acceleration": (
                    (smoothed - prev_smoothed) * HOUR / gap if is_valid else None
                ),
                "ship_dwell_hours": ship_dwell / HOUR,
                "visit_dwell_hours": visit_dwell / HOUR,
                "turned_moored": i > 0 and status == 5 and steps[i - 1][2] in (0, 1),
                "visit_id": visit_id,
            }
        )
    delays = {
        visit_id: (ts - arrived_at[visit_id]) / 60 for visit_id, ts in moored_at.items()
    }
    return [{**row, "delay_minutes": delays.get(row["visit_id"])} for row in rows]


GAPS = [1, 59, 60, HOUR, 5 * HOUR, 11 * HOUR, DAY - 1, DAY, DAY + 1, 2 * DAY, 9 * DAY]
STEPS = st.tuples(
    st.sampled_from(GAPS),
    st.sampled_from([None, None, 0.0, 0.4, 0.5, 12.0, 30.0, 102.3]),
    st.sampled_from([0, 0, 1, 5, None]),
    st.booleans(),
)


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"visit_gap_hours": 5, "smoothing_pings": 1},
        {"visit_gap_hours": 48, "smoothing_pings": 5},
    ],
)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    fleet=st.lists(st.lists(STEPS, min_size=1, max_size=30), min_size=30, max_size=30)
)
def test_track_measures_match_reference_implementation(spark, changes, fleet):
    config = DEFAULTS.override(rules=changes)
    rules = config.rules
    reports = [
        report(
            second,
            mmsi,
            sog=sog,
            status=status,
            **(AT_BERTH if at_berth else IN_ANCHORAGE),
        )
        for mmsi, steps in enumerate(fleet)
        for second, (_, sog, status, at_berth) in zip(
            accumulate(step[0] for step in steps), steps
        )
    ]
    measures = [
        acceleration(rules),
        dwell(rules),
        mooring_transition(),
        visit_delay(config),
    ]
    result_df = impute(make_pings(spark, reversed(reports)), rules, ["sog"], measures)

    expected = [
        row for steps in fleet for row in compute_reference_measures(steps, rules)
    ]
    for row, expected_row in zip(
        records(result_df, "mmsi", "base_date_time"), expected, strict=True
    ):
        assert {name: row[name] for name in expected_row} == approx(
            expected_row, abs=1e-7
        )
