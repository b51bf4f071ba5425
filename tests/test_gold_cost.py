"""Building the gold layer shuffles the pings only once, regardless of fleet size."""

from pathlib import Path

import pyarrow.parquet as pq

from roadstead.operators.joins import BROADCAST_LIMIT_CONF_KEY
from roadstead.operators.layers import build_gold_tracks, to_gold
from roadstead.queries import inputs
from roadstead.runtime import materialize
from tests.builders import column, make_feed, make_pings, report
from tests.event_log import measuring_work

REPORTS = [report(60 * minute, mmsi) for minute in range(20) for mmsi in range(1, 201)]


def test_pings_are_not_reshuffled_when_segments_exceed_broadcast_limit(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_LIMIT_CONF_KEY, 1000)
    pings = materialize(make_pings(spark, REPORTS))
    tables_before = spark.catalog.listTables()
    with measuring_work(spark) as metrics:
        assert len(to_gold(pings).collect()) == len(REPORTS)
    assert [n_rows for n_rows in metrics.rows_shuffled if n_rows > 2000] == [
        len(REPORTS)
    ]
    assert spark.catalog.listTables() == tables_before


def test_stored_tables_are_compressed_with_zstandard(spark, warehouse):
    pings = make_pings(spark, REPORTS).coalesce(1)
    table = warehouse.table("pings", pings.schema)
    table.overwrite(pings)
    (file,) = Path(table.path).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_feed_deduplication_and_track_building_share_one_shuffle(spark, tmp_path):
    raw_reports = [{**REPORTS[0], "sog": 17.0}, *REPORTS]
    make_feed(spark, raw_reports).write.parquet(str(tmp_path / "ais_pings.parquet"))
    with measuring_work(spark) as metrics:
        gold = inputs.gold(spark, str(tmp_path)).collect()
    assert len(gold) == len(REPORTS)
    assert [ping["sog"] for ping in gold].count(17.0) == 1
    assert [n_rows for n_rows in metrics.rows_shuffled if n_rows > 2000] == [
        len(raw_reports)
    ]


def test_imputed_values_are_flagged_without_intermediate_flag_columns(spark):
    pings = make_pings(
        spark, [report(0, draft=9.0), report(60), report(120, draft=7.0)]
    )
    assert not [
        name
        for name in build_gold_tracks(pings).running.columns
        if name.endswith("_flag")
    ]
    gold = to_gold(pings)
    assert column(gold, "draft") == [9.0, 9.0, 7.0]
    assert column(gold, "draft_imputed_flag") == [0, 1, 0]
