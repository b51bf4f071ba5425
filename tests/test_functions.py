"""Tests for column functions using worked examples and boundary values."""

import math
from datetime import UTC, datetime

import pytest
from pytest import approx

from roadstead.frames import with_columns, create_small_df
from roadstead.functions import clock, delay, geo, numbers, vessel
from roadstead.operators import ping_features
from roadstead.schemas import BIGINT, DOUBLE, INT, STRING, struct
from roadstead.settings import DEFAULTS
from tests.builders import DAY, HOUR, column, make_pings, records, report


@pytest.fixture
def apply(spark):
    """Evaluate a column function on the given values, supplied as column ``x``."""

    def evaluate(func, values, data_type=DOUBLE):
        rows = [{"no": i, "x": value} for i, value in enumerate(values)]
        df = create_small_df(spark, rows, struct(no=INT, x=data_type))
        return column(with_columns(df, y=func("x")), "y", "no")

    return evaluate


def test_features_for_anchored_tanker(spark):
    ping = report(
        0,
        base_date_time=datetime(2023, 6, 29, 19, 4, 49, tzinfo=UTC),
        latitude=33.73122,
        longitude=-118.16477,
        sog=0.1,
        cog=111.4,
        status=1,
        length=333.0,
        width=60.0,
    )
    features_df = ping_features.with_calendar(
        ping_features.with_geometry(make_pings(spark, [ping]))
    )
    (row,) = records(ping_features.with_approach(features_df))
    assert row["distance_to_port"] == approx(8.8949, abs=1e-4)
    assert row["heading_error"] == approx(13.36, abs=0.01)
    assert (row["vessel_area"], row["hour"], row["day_of_week"]) == (19_980, 19, 5)
    assert (row["hour_sin"], row["hour_cos"]) == approx((-0.965926, 0.258819), abs=1e-6)
    assert row["is_in_waiting_area"] is True

    true_bearing_settings = DEFAULTS.override(rules={"true_bearing": True})
    (row,) = records(ping_features.with_approach(features_df, true_bearing_settings))
    assert row["heading_error"] == approx(150.56, abs=0.01)


def test_distance_and_bearing_along_the_equator(apply):
    origin = geo.Position(0.0, 0.0)
    longitudes = [0.0, 90.0, -90.0, None]
    quarter_circle_km = math.pi / 2 * geo.EARTH_RADIUS_KM
    distances = apply(
        lambda x: geo.distance_km(origin, geo.Position(0.0, x)), longitudes
    )
    assert distances == approx([0, quarter_circle_km, quarter_circle_km, None])
    assert apply(
        lambda x: geo.bearing(origin, geo.Position(0.0, x)), longitudes
    ) == approx([0, 90, 270, None])


def test_waiting_flag_is_null_only_when_it_depends_on_a_null_input(spark):
    cases = [(0.1, None), (5.0, None), (None, 1), (None, 0), (0.5, 1), (0.49, 1)]
    rows = [
        report(second, sog=sog, status=status)
        for second, (sog, status) in enumerate(cases)
    ]
    flags = column(
        ping_features.with_approach(make_pings(spark, rows)), "is_in_waiting_area"
    )
    assert flags == [None, False, None, False, False, True]


def test_shift_flags_at_shift_boundaries(spark):
    hours = [5, 6, 7, 16, 17, 18]
    saturday_noon = 5 * DAY + 12 * HOUR
    pings = make_pings(
        spark, [*(report(hour * HOUR) for hour in hours), report(saturday_noon)]
    )
    calendar_df = ping_features.with_calendar(pings)
    assert column(calendar_df, "is_night_shift") == [1, 0, 0, 0, 0, 1, 0]
    assert column(calendar_df, "is_gate_hours") == [0, 0, 1, 1, 0, 0, 0]
    assert column(calendar_df, "is_weekend") == [0, 0, 0, 0, 0, 0, 1]
    local_time_df = ping_features.with_calendar(pings, "America/Los_Angeles")
    assert column(local_time_df, "hour") == [21, 22, 23, 8, 9, 10, 4]


@pytest.mark.parametrize(
    ("zone", "wall_clock", "expected"),
    [
        (
            "America/Los_Angeles",
            "2023-11-05 00:00:00",
            datetime(2023, 11, 5, 7, tzinfo=UTC),
        ),
        (
            "America/Los_Angeles",
            "2023-11-05 01:00:00",
            datetime(2023, 11, 5, 9, tzinfo=UTC),
        ),
        (
            "America/Los_Angeles",
            "2024-03-10 01:00:00",
            datetime(2024, 3, 10, 9, tzinfo=UTC),
        ),
        ("America/Los_Angeles", "2024-03-10 02:00:00", None),
        (
            "America/Los_Angeles",
            "2024-03-10 03:00:00",
            datetime(2024, 3, 10, 10, tzinfo=UTC),
        ),
        (
            "Australia/Lord_Howe",
            "2024-04-07 01:30:00",
            datetime(2024, 4, 6, 15, tzinfo=UTC),
        ),
    ],
)
def test_local_to_utc_around_dst_transitions(apply, zone, wall_clock, expected):
    def convert(text):
        return clock.local_to_utc(clock.parse_utc_time(text), zone)

    assert apply(convert, [wall_clock], STRING) == [expected]


def test_parses_only_valid_timestamps_in_supported_format(apply):
    invalid_timestamps = [
        "2026-02-30 00:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01 23:59:60",
        "2026-01-01",
        "2026-01-01T00:00:00+01:00",
        "0000-01-01 00:00:00",
    ]
    parsed = apply(
        clock.parse_utc_time, ["2024-09-29T03:00:00", *invalid_timestamps], STRING
    )
    assert parsed == [datetime(2024, 9, 29, 3, tzinfo=UTC)] + [None] * len(
        invalid_timestamps
    )


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            DOUBLE,
            {"-1.5": -1.5, ".5": 0.5, "1e3": 1000},
            ["", "NaN", "inf", "1d", "0x10", "1e999"],
        ),
        (
            INT,
            {"70": 70, "70.0": 70, "7e1": 70, "-0": 0},
            ["70.5", "2147483648", "1e999", "--"],
        ),
        (BIGINT, {"9007199254740993": 2**53 + 1}, ["9223372036854775808"]),
    ],
)
def test_numbers_are_parsed_strictly(apply, kind, readable, unreadable):
    parsed = apply(
        lambda x: numbers.parse_number(x, kind), [*readable, *unreadable], STRING
    )
    assert parsed == [*readable.values()] + [None] * len(unreadable)


def test_bounds_are_applied_and_nulls_preserved(apply):
    clipped = apply(lambda x: numbers.clip(x, -10, 10), [-838.0, None, 3.0, 661.0])
    assert clipped == [-10, None, 3, 10]
    assert apply(lambda x: numbers.null_above(x, 43_200), [43_200.0, 43_201.0]) == [
        43_200,
        None,
    ]
    assert apply(delay.to_minutes, [math.log(61), -1.0, None]) == approx([60, 0, None])


def test_size_class_boundaries(apply):
    lengths = [None, 0.0, 199.9, 200.0, 294.13, 294.14, 366.0, 366.1]
    assert apply(vessel.length_class, lengths) == [
        *["Unknown"] * 2,
        "Feeder",
        *["Panamax"] * 2,
        *["Neo-Panamax"] * 2,
        "ULCV",
    ]
    assert apply(vessel.size_category, [999.0, 1000.0, 5000.0, 15_000.0, None]) == [
        0,
        1,
        2,
        3,
        3,
    ]


def test_delay_classes_are_left_closed_and_buckets_are_right_closed(apply):
    minutes = [0.0, 60.0, 1440.0, 1441.0, None]
    assert apply(delay.delay_class, minutes) == [0, 1, 3, 3, None]
    assert apply(delay.delay_bucket, minutes) == [
        "0: Immediate",
        "1: < 1 hour",
        "3: 6-24 hours",
        "4: > 24 hours",
        None,
    ]
