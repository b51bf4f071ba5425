"""Streaming jobs produce the same tables regardless of batch boundaries, replays or failures."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from roadstead import DEFAULTS, ValidationError, schemas
from roadstead.frames import create_small_df
from roadstead.plans.training import get_run_store
from roadstead.sources.tables import Table
from roadstead.streaming.csv_ingest import CsvIngest
from roadstead.streaming.live_tables import (
    HourlyPortState,
    ShipState,
    VisitDelays,
    WeatherEnrichment,
)
from tests.builders import (
    DAY,
    HOUR,
    START,
    timestamp_at,
    column,
    make_csv_line,
    make_feed,
    file_name,
    write_landing_files,
    records,
    report,
)
from tests.comparing import list_parquet_files
from tests.event_log import measuring_work

END_OF_MONTH = 28 * DAY


def process_batches_twice(job, *batches):
    """Process each micro-batch twice, simulating Spark's replay after a failure before commit."""
    for batch_id, reports in enumerate(batches):
        batch_df = make_feed(job.warehouse.spark, reports, first_seq=1000 * batch_id)
        job.process(batch_df, batch_id)
        job.process(batch_df, batch_id)
    return job.read()


@pytest.fixture
def with_weather(spark, warehouse):
    rows = [{"hour_key": START, "wind_speed_10m": 12.0}]
    warehouse.weather.overwrite(create_small_df(spark, rows, schemas.HOURLY_WEATHER))
    return warehouse


def test_late_ping_merges_two_visits_across_months(warehouse):
    initial = [
        report(END_OF_MONTH - 20 * HOUR),
        report(END_OF_MONTH + 20 * HOUR, status=5),
    ]
    (visit,) = records(
        process_batches_twice(
            VisitDelays(warehouse, ""), initial, [report(END_OF_MONTH)]
        )
    )
    assert (visit["n_pings"], visit["delay_minutes"]) == (3, 40 * 60)


def test_hourly_state_includes_late_pings_and_ignores_duplicates(warehouse):
    initial = [report(0, sog=4.0, status=1), report(400 * DAY)]
    late = [
        report(0.5, sog=20.0),
        report(60, sog=102.3, status=5),
        report(60, 2, sog=6.0),
    ]
    row = records(
        process_batches_twice(HourlyPortState(warehouse, ""), initial, [], late),
        "hour_key",
    )[0]
    assert list(row.values()) == [START, 3, 2, 1, 1, 5.0]


def test_late_ping_does_not_scan_other_days(spark, warehouse):
    job = HourlyPortState(warehouse, "")
    job.process(
        make_feed(
            spark, [report(0), *(report(DAY + second) for second in range(5000))]
        ),
        0,
    )
    with measuring_work(spark) as metrics:
        job.process(make_feed(spark, [report(60)], first_seq=9000), 1)
    assert max(metrics.rows_read) < 100
    assert column(job.read(), "pings", "hour_key") == [2, 3600, 1400]


def test_backlog_uses_bounded_batches_and_layout_change_is_rejected(
    spark, warehouse, tmp_path
):
    source = str(tmp_path / "feed")
    for second in range(2):
        make_feed(spark, [report(second)]).write.mode("append").parquet(source)
    job = HourlyPortState(
        warehouse, source, DEFAULTS.override(storage={"max_trigger_bytes": 1})
    )
    job.catch_up()
    assert sorted(column(job.ledger.read(), "increment")) == [0, 1]
    with pytest.raises(ValidationError, match="laid out"):
        HourlyPortState(
            warehouse, source, DEFAULTS.override(storage={"ledger_days": 7})
        ).start()


def test_micro_batches_share_fixed_number_of_ledger_partitions(warehouse):
    job = VisitDelays(warehouse, "", DEFAULTS.override(storage={"ledger_slots": 2}))
    batches_with_duplicates = [
        [report(0), report(60 * minute)] for minute in range(1, 5)
    ]
    assert column(
        process_batches_twice(job, *batches_with_duplicates), "n_pings", "mmsi"
    ) == [5]
    assert column(job.ledger.read(), "increment") == [0, 0, 1, 2, 3]
    assert len(list(Path(job.ledger.path).glob("period=*/slot=*"))) == 2


def test_crash_during_slot_merge_preserves_earlier_pings(with_weather, monkeypatch):
    job = WeatherEnrichment(
        with_weather, "", DEFAULTS.override(storage={"ledger_slots": 1})
    )
    job.process(make_feed(with_weather.spark, [report(0), report(1)]), 0)

    def delete_slot_and_fail(*_, **__):
        (slot_dir,) = Path(job.ledger.path).glob("period=*/slot=*")
        for file in list_parquet_files(slot_dir):
            file.unlink()
        raise OSError("lost the connection")

    second_batch_df = make_feed(
        with_weather.spark, [report(1), report(2)], first_seq=1000
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_swap_in", delete_slot_and_fail)
        job.process(second_batch_df, 1)
    job.process(second_batch_df, 1)
    assert column(job.ledger.read(), "increment") == [0, 0, 1]


def test_late_ping_updates_only_fields_without_newer_values(warehouse):
    initial = [report(0, draft=7.0, width=30.0), report(100, status=None, sog=102.3)]
    late = [report(50, sog=3.0, draft=8.0, status=5)]
    (ship,) = records(process_batches_twice(ShipState(warehouse, ""), initial, late))
    actual = [
        ship[name] for name in ("base_date_time", "status", "sog", "draft", "width")
    ]
    assert actual == [timestamp_at(100), None, None, 8, 30]


def test_duplicates_are_dropped_regardless_of_lateness(with_weather):
    initial = [report(0), report(900 * DAY)]
    enriched_df = process_batches_twice(
        WeatherEnrichment(with_weather, ""), initial, [report(0), report(1)]
    )
    assert column(enriched_df, "wind_speed_10m") == [12, 12, None]


def test_stream_failure_before_commit_does_not_double_count(spark, warehouse, tmp_path):
    class FailingVisitDelays(VisitDelays):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise OSError("lost the cluster")

    source = str(tmp_path / "feed")
    make_feed(spark, [report(0), report(60)]).write.parquet(source)
    with pytest.raises(StreamingQueryException):
        FailingVisitDelays(warehouse, source).catch_up()

    make_feed(spark, [report(120)], first_seq=3).write.mode("append").parquet(source)
    job = VisitDelays(warehouse, source)
    job.catch_up()
    assert column(job.read(), "n_pings", "mmsi") == [3]


def test_deduplication_prefers_earlier_file_name_regardless_of_arrival_time(
    warehouse, tmp_path
):
    day = date(2026, 1, 1)
    landing = tmp_path / "landing"
    later_files = {
        file_name(day, 1): [make_csv_line(1, sog=2.0), make_csv_line(2, sog=2.0)]
    }
    job = CsvIngest(
        warehouse, write_landing_files(landing, later_files), files_per_trigger=1
    )
    job.catch_up()

    write_landing_files(
        landing, {file_name(day, 0): [make_csv_line(1, sog=1.0)], file_name(day, 2): []}
    )
    os.utime(landing / file_name(day, 0), (10**9, 10**9))
    write_landing_files(landing / "again", later_files)
    job.catch_up()
    assert column(job.read(), "sog") == [1, 2]
