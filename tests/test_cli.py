"""End-to-end CLI tests, from landing files to saved forecasts."""

import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadstead import cli
from tests.builders import (
    column,
    make_csv_line,
    file_name,
    write_landing_files,
    records,
)

SETTINGS = """
[features]
min_labeled_pings = 100
[trees]
max_trees = 2
min_child_samples = 20
max_depth = 2
"""


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Run a CLI command against a warehouse using the test Spark session and return its exit code."""
    settings_path = tmp_path_factory.mktemp("settings") / "small.toml"
    settings_path.write_text(SETTINGS)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "start_session", lambda name: spark)
        yield lambda warehouse, *args: cli.main(
            ["--warehouse", warehouse.root, "--settings", str(settings_path), *args]
        )


def test_commands_ingest_daily_files_quarantine_bad_lines_and_build_visits(
    warehouse, run, tmp_path
):
    day = date(2026, 1, 1)
    landing_dir = write_landing_files(
        tmp_path / "landing", {file_name(day): [make_csv_line(1), "", "cut,short"]}
    )
    for command in ("ingest", "backfill", "reload", "upsert", "quarantine"):
        assert run(warehouse, command, landing_dir, str(day)) == 0
    assert run(warehouse, "stream", "csv_ingest", landing_dir) == 0
    assert run(warehouse, "visits") == 0
    assert column(warehouse.visits.read(), "n_pings", "mmsi") == [1]
    (rejected,) = records(warehouse.quarantine.read())
    assert (rejected["file_name"], rejected["line_no"]) == (file_name(day), 4)


def test_quarantines_lines_when_file_name_has_no_valid_date(warehouse, run, tmp_path):
    files = {"oops.csv": [make_csv_line(1)], "ais-2026-02-30.csv": [make_csv_line(2)]}
    assert (
        run(
            warehouse,
            "quarantine",
            write_landing_files(tmp_path / "landing", files),
            "2026-01-01",
        )
        == 0
    )
    assert (
        column(warehouse.quarantine.read(), "reason", "file_name")
        == ["bad_file_name"] * 2
    )


def test_missing_dataset_logs_error_and_exits_nonzero(warehouse, run, caplog):
    with caplog.at_level(logging.ERROR):
        assert run(warehouse, "gold") == 1
    assert str(Path(warehouse.bronze.path)) in caplog.text
    assert run(warehouse, "ingest", f"{warehouse.root}/no-landing", "2026-01-01") == 1


@pytest.mark.parametrize("words", [["2026-01-01"], ["--days-per-step", "0"]])
def test_backfill_rejects_invalid_arguments(warehouse, run, words):
    with pytest.raises(SystemExit, match="2"):
        run(warehouse, "backfill", "landing", "2026-01-02", *words)
