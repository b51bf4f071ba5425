"""Tests for the output, reporting and input validation of jobs from bronze to the feature table."""

import logging
from datetime import date

import pyarrow.parquet as pq
import pytest

from roadstead import DEFAULTS, schemas
from roadstead.operators.layers import to_clean, to_gold, to_merged
from roadstead.operators.visits import find_visits
from roadstead.queries import ingestion, pings
from roadstead.runtime import materialize
from roadstead.sources.archive import Archive
from tests.builders import column, records, report
from tests.comparing import assert_same_rows, run_reference_query

NO_MIN_PINGS_SETTINGS = DEFAULTS.override(features={"min_labeled_pings": 0})


@pytest.fixture(scope="module")
def merged(spark, archive):
    source = Archive(spark, archive)
    return materialize(
        to_merged(to_gold(materialize(source.pings())), source.weather())
    )


def compute_reference_gold(reports, staging_dir):
    """Run the reference gold SQL on the given pings instead of an existing archive."""
    pq.write_table(
        reports.append_column("seq", reports["mmsi"]), staging_dir / "ais_pings.parquet"
    )
    return run_reference_query("gold_pings", str(staging_dir))


def test_gold_refresh_matches_full_rebuild_from_upserted_bronze(
    spark, archive, tmp_path
):
    upserted_bronze = run_reference_query(
        "bronze_upsert_redelivery", archive
    ).drop_columns("change")
    refreshed_gold = ingestion.delivery_to_gold_refresh(spark, archive)
    assert_same_rows(refreshed_gold, compute_reference_gold(upserted_bronze, tmp_path))


def test_audit_counts_mismatches_against_full_history_recalculation(
    spark, archive, tmp_path
):
    batches = run_reference_query("gold_by_batch", archive)
    # Replace null speeds with an out-of-range value so they end up null instead of being re-imputed.
    reports = batches.select([*schemas.REPORT.names, "batch"])
    reports = reports.set_column(4, "sog", reports["sog"].fill_null(999.0))
    reports = reports.append_column(
        "file_date", reports["base_date_time"].cast("date32")
    )
    stored, recalculated = (
        table.to_pandas().sort_values(list(schemas.PING_KEY), ignore_index=True)
        for table in (batches, compute_reference_gold(reports, tmp_path))
    )

    audit = records(pings.gold_recalculation_audit(spark, archive))
    assert len(audit) == 26 * stored.batch.nunique()
    assert not all(row["passed"] for row in audit)
    for row in audit:
        column_name, in_batch = row["column_name"], stored.batch == row["batch"]
        is_mismatch = in_batch & False
        if column_name != "hour_key" and column_name not in schemas.GEOMETRY.names:
            old, new = (
                table[column_name].astype(float) for table in (stored, recalculated)
            )
            is_mismatch = in_batch & (
                ((old - new).abs() > 1e-6) | (old.isna() != new.isna())
            )
        expected = in_batch.sum(), is_mismatch.sum(), stored.mmsi[is_mismatch].nunique()
        assert (row["pings"], row["mismatches"], row["ships"]) == expected, row
