"""On empty input, audits still return their fixed set of rows and jobs write empty tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadstead.queries import features, ingestion, live, pings, quality, visits
from tests.builders import records


@pytest.fixture(scope="module")
def empty(archive, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(archive).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), archive_dir / table_path.name
        )
    return str(archive_dir)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (ingestion.ingest_daily_csv, 0),
        (pings.gold_pings, 0),
        (visits.hourly_waiting_queue, 0),
        (live.stream_visit_delays, 0),
        (quality.imputation_audit, 5),
        (quality.key_feature_statistics, 6),
        (quality.sanity_checks, 18),
        (features.feature_correlations, 54 * 53 // 2),
    ],
)
def test_row_count(spark, empty, query, rows):
    assert len(query(spark, empty).collect()) == rows


def test_counts_are_zero_and_rates_are_null(spark, empty):
    (row,) = records(visits.mooring_rate(spark, empty))
    assert list(row.values()) == [0, 0, 0, None, None]
