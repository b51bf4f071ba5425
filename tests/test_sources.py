"""Tests for reading daily files and saved weather responses. Malformed inputs are synthetic."""

import csv
import gzip
import io
import json
import os
from datetime import UTC, date, datetime

import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from roadstead import schemas
from roadstead.frames import create_small_df
from roadstead.sources import daily_files
from roadstead.sources.archive import Archive, split_feed_into_increments, restore_files
from roadstead.sources.daily_files import LandingZone
from roadstead.sources.delivery import Delivery
from roadstead.sources.weather import parse_hourly_measures, read_responses
from tests.builders import (
    HEADER,
    column,
    make_csv_line,
    file_name,
    write_landing_files,
    make_lines_df,
    records,
)
from tests.comparing import assert_same_rows

DAY = date(2026, 1, 1)


def test_each_file_is_parsed_with_its_own_header(spark):
    files = {
        "a": ["MMSI,LAT,LON,Surprise", "1,33.5,-118.5,x"],
        "b": ['longitude,"latitude",mmsi,transceiver', "-118.0,33.9,2,A"],
    }
    rows = records(Delivery.of(make_lines_df(spark, files)).reports(), "mmsi")
    assert [
        (row["latitude"], row["longitude"], row["transceiver"]) for row in rows
    ] == [
        (33.5, -118.5, None),
        (33.9, -118.0, "A"),
    ]


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(' ,"\\aØ船🚢', max_size=8), min_size=100, max_size=100))
def test_vessel_names_round_trip_through_csv_quoting(spark, names):
    names = [*names, '"x", ' * 20_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("mmsi", "vessel_name", "imo"), *((1, n, n) for n in names)]
    )
    reports_df = Delivery.of(
        make_lines_df(spark, {"a": buffer.getvalue().splitlines()})
    ).reports()
    actual = [
        (row["vessel_name"], row["imo"]) for row in records(reports_df, "line_no")
    ]
    assert actual == [(name or None, name or None) for name in names]


def test_each_data_line_is_accepted_or_rejected_by_first_failed_check(spark):
    expected = {
        make_csv_line(1): None,
        make_csv_line(1, sog=2.0): "duplicate",
        make_csv_line(2) + ",extra": "malformed",
        '2,2026-01-01T00:00:00,33.7,-118.2,1,"OPEN,70': "malformed",
        "2,yesterday,,-118.2,1,X,70": "missing_key",
        "2,2026-01-01T00:00:00,,-118.2,1,X,30": "missing_position",
        "2,2026-01-01T00:00:00,33.9001,-118.2,1,X,30": "outside_area",
        "2,2026-01-01T00:00:00,33.9,-118.2,1,X,": "other_vessel_type",
        make_csv_line(2): None,
    }
    files = {
        file_name(DAY): [HEADER, *expected, "", HEADER],
        "readme.csv": [HEADER, "stray"],
    }
    delivery = Delivery.of(make_lines_df(spark, files))
    rejections = {row["line"]: row["reason"] for row in records(delivery.rejections())}
    expected_rejections = {line: reason for line, reason in expected.items() if reason}
    assert rejections == {**expected_rejections, "stray": "bad_file_name"}
    assert column(delivery.pings(), "sog") == [1.0, 1.0]


def test_reads_compressed_files_and_crlf_line_endings(spark, tmp_path):
    def make_csv_bytes(mmsi):
        return f"{HEADER}\r\n{make_csv_line(mmsi)}\r\n".encode()

    (tmp_path / "ais-2026-01-01.csv").write_bytes(make_csv_bytes(1))
    (tmp_path / "ais-2026-01-02.csv.gz").write_bytes(gzip.compress(make_csv_bytes(2)))
    (tmp_path / "ais-2026-01-03.csv.zst").write_bytes(
        zstandard.compress(make_csv_bytes(3))
    )
    pings = records(
        Delivery.of(LandingZone(spark, str(tmp_path)).lines()).pings(), "mmsi"
    )
    assert [(row["mmsi"], row["file_date"].day) for row in pings] == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_files_outside_requested_dates_are_not_opened(spark, tmp_path):
    write_landing_files(tmp_path, {file_name(DAY): [make_csv_line(1)]})
    (tmp_path / "ais-2026-01-02.csv.gz").write_bytes(b"not gzip")
    assert LandingZone(spark, str(tmp_path)).lines([DAY]).count() == 2


def test_header_and_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, configure
):
    data = [make_csv_line(1, sog=float(i)) for i in range(300)]
    configure("spark.sql.files.maxPartitionBytes", 1000)
    lines_df = LandingZone(
        spark, write_landing_files(tmp_path, {file_name(DAY): data})
    ).lines()
    numbered = records(daily_files.with_line_numbers(lines_df), "line_no")
    assert [(row["line_no"], row["line"]) for row in numbered] == [
        *enumerate([HEADER, *data], 1)
    ]
    assert column(Delivery.of(lines_df).pings(), "sog") == [0.0]


def test_restored_files_match_archived_lines(spark, tmp_path):
    archived_df = make_lines_df(
        spark, {"ais 100%+é=1.csv": ["b", "", "a"], "_hidden.gz": ["x"]}
    )
    restore_files(archived_df, str(tmp_path), compression="gzip")
    restored_df = daily_files.with_line_numbers(
        LandingZone(spark, str(tmp_path)).lines()
    )
    file_name_col = daily_files.file_name("file_path").alias("file_name")
    assert_same_rows(restored_df.select(file_name_col, "line_no", "line"), archived_df)


def test_feed_increments_are_consecutive_and_complete(spark, archive):
    feed_df = Archive(spark, archive).feed().select("seq")
    increments = [
        column(df, "seq", "seq") for df in split_feed_into_increments(feed_df, 4)
    ]
    assert len(increments) == 4
    assert sum(increments, []) == column(feed_df, "seq", "seq")


def parse_wave_heights(spark, *bodies):
    rows = [{"response_id": i, "body": body} for i, body in enumerate(bodies)]
    responses_df = create_small_df(spark, rows, schemas.RESPONSES)
    hourly_df = parse_hourly_measures(responses_df, schemas.MARINE_MEASURES, "UTC")
    return {row["hour_key"].hour: row["wave_height"] for row in records(hourly_df)}


def make_response_body(hours, heights):
    times = [f"2024-01-01T{hour:02}:00" for hour in hours]
    return json.dumps({"hourly": {"time": times, "wave_height": heights}})


def test_latest_entry_per_hour_is_kept_even_if_null(spark):
    older = make_response_body([0, 1, 2], [1, 1, 1])
    newer = make_response_body([1, 1, 2], [2, 3, None])
    assert parse_wave_heights(spark, older, newer) == {0: 1, 1: 3, 2: None}


def test_non_numeric_entries_become_null_without_affecting_others(spark):
    actual = parse_wave_heights(
        spark, make_response_body(range(6), ["1", True, [1], float("nan"), 0.1])
    )
    assert actual == {0: None, 1: None, 2: None, 3: None, 4: 0.1, 5: None}


def test_invalid_responses_produce_no_rows(spark):
    valid = make_response_body([5], [1.0])
    invalid = [
        None,
        "",
        "<html>",
        '{"error": true}',
        valid[:-1],
        valid + " x",
        f"[{valid}]",
    ]
    assert parse_wave_heights(spark, *invalid) == {}


def test_latest_response_is_chosen_by_modification_time(spark, tmp_path):
    for name, mtime in (("a.json", 2000), ("b.json", 1000)):
        (tmp_path / name).write_text(
            json.dumps(json.loads(make_response_body([0], [mtime])), indent=2)
        )
        os.utime(tmp_path / name, (mtime, mtime))
    responses_df = read_responses(spark, str(tmp_path))
    (row,) = records(
        parse_hourly_measures(
            responses_df, schemas.MARINE_MEASURES, "America/Los_Angeles"
        )
    )
    assert (row["hour_key"], row["wave_height"]) == (
        datetime(2024, 1, 1, 8, tzinfo=UTC),
        2000,
    )
