"""Synthetic test data covering boundary values and deliberately malformed rows."""

from __future__ import annotations

import json
import math
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    AT_BERTH,
    DAY,
    HEADER,
    HOUR,
    START,
    Record,
    make_csv_line,
    report,
)


def _build_reports() -> list[Record]:
    rows = [
        # Two reports in the same second, and a duplicate key whose first row is out of scope.
        report(10.75, 1, sog=3.0),
        report(10.25, 1, sog=4.0),
        report(200, 1, latitude=50.0),
        report(200, 1, status=5),
        # Bounding box corners, the exact port coordinates, and non-finite values.
        report(0, 2, latitude=33.5, longitude=-118.5, sog=math.inf, draft=math.nan),
        report(
            60, 2, latitude=33.9, longitude=-118.0, cog=-math.inf, width=0.0, length=0.0
        ),
        report(120, 2, latitude=33.72, longitude=-118.26, cog=409.5, sog=0.0),
        report(180, 2, latitude=math.nan),
        report(240, None),
        report(240, 2, base_date_time=None),
        # Gaps of exactly one day and one day plus a second, for a ship whose speed is always null.
        *(
            report(second, 3, sog=None, **AT_BERTH)
            for second in (5, DAY + 5, 2 * DAY + 6)
        ),
        # A late report in the next batch that merges two visits.
        report(0, 4),
        report(40 * HOUR, 4, status=5),
        report(20 * HOUR, 4, batch="2024H2", file_date=date(2024, 7, 2)),
        # Enough arrivals in one second to exceed the cap on the arrival count features.
        *(
            report(3 * DAY, 100 + ship, status=5, draft=5.0 + ship % 7)
            for ship in range(210)
        ),
    ]
    sequenced_rows = [{**row, "seq": 10**15 + index} for index, row in enumerate(rows)]
    return sequenced_rows + sequenced_rows[:3]


def _build_csv_lines() -> list[Record]:
    files = {
        "ais-2026-01-16-0000.csv": [
            HEADER,
            make_csv_line(1),
            make_csv_line(1, sog=2.0),
            '2,2026-01-01 00:00:00,33.7,-118.2,NaN," A ""B"", C ",70.0',
            '3,2026-01-01 00:00:00,33.7,-118.2,1,"UNCLOSED,70',
            "4,2026-02-30 00:00:00,33.7,-118.2,1,X,70",
            "5,2026-01-01 00:00:00,33.7,-118.2,1e400,X,70.5",
            "6.5,2026-01-01 00:00:00,33.7,-118.2,1,X,70",
            "7,2026-01-01 00:00:00,,-118.2,1,X,99999999999",
            "",
            HEADER,
        ],
        "ais-2026-01-16-0001 (copy) 100%+é.csv": [
            HEADER,
            make_csv_line(1, sog=3.0),
            make_csv_line(8),
        ],
        "ais-2026-02-30-0000.csv": [HEADER, make_csv_line(9)],
        "_notes.txt": ["nothing", "to see"],
    }
    return [
        {"file_name": name, "line_no": 3 * index, "line": line}
        for name, lines in files.items()
        for index, line in enumerate(lines, start=1)
    ]


def _build_responses(measure: str) -> list[Record]:
    times = ["2024-03-03T16:00", "soon", None, "2024-03-03T17:00", "2024-03-03T16:00"]
    bodies = [
        json.dumps({"hourly": {"time": times, measure: [1.5, 2, 3, "4", 5.5, 6]}}),
        json.dumps({"hourly": {"time": ["2024-03-03T18:00"], measure: "calm"}}),
        json.dumps({"hourly": None}),
        "[]",
        "",
    ]
    return [
        {"response_id": 1000 + index, "fetched_at": START, "body": body}
        for index, body in enumerate(bodies)
    ]


def _build_ports() -> list[Record]:
    bbox = {"min_lat": 30.0, "max_lat": 40.0, "min_lon": -125.0, "max_lon": -110.0}
    return [
        {
            "port_id": 101,
            "port_name": "Wide",
            "port_lat": 33.65,
            "port_lon": -118.26,
            **bbox,
        },
        {
            "port_id": 102,
            "port_name": "Lost",
            "port_lat": math.nan,
            "port_lon": -118.26,
            **bbox,
        },
    ]


def _build_runs() -> list[Record]:
    base_run = {
        "started_at": datetime(2023, 9, 23, 14, 5, tzinfo=UTC),
        "strategy": "enhanced",
    }
    return [
        {**base_run, "run_id": 101, "cap_hours": 0},
        {**base_run, "run_id": 102, "cap_hours": 1, "experiment": "without a baseline"},
    ]


def _build_forecasts() -> list[Record]:
    cases = [(101, 5.0, 1.0), (999, 5.0, 1.0), (102, -1.0, 1.0), (102, 5.0, math.inf)]
    cases += [(102, 500.0, 0.0), (102, 600.0, -2.0)]
    return [
        {
            "forecast_id": 10**15 + index,
            "run_id": run_id,
            "mmsi": 1,
            "arrival_time": START,
            "observed_minutes": observed,
            "point_log": point_log,
            "p10_log": 5.0,
            "p50_log": 4.0,
            "p90_log": 3.0,
        }
        for index, (run_id, observed, point_log) in enumerate(cases)
    ]


def write_edge_case_archive(source: Path, target: Path) -> None:
    """Copy an archive, appending edge-case rows to each table."""
    edge_case_rows = {
        "ais_pings": _build_reports(),
        "ais_csv_lines": _build_csv_lines(),
        "weather_responses": _build_responses("wind_speed_10m"),
        "marine_responses": _build_responses("wave_height"),
        "port_areas": _build_ports(),
        "model_runs": _build_runs(),
        "forecast_log": _build_forecasts(),
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(source / f"{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, target / f"{name}.parquet")
