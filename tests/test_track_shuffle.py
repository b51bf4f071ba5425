"""Columns derived from the ping timestamp are computed after the shuffle that builds tracks."""

from roadstead.operators import tracks
from roadstead.runtime import spread


def test_derived_time_columns_are_not_shuffled(spark, monkeypatch):
    shuffled_columns = []

    def spread_spy(df, key):
        shuffled_columns.append(df.columns)
        return spread(df, key)

    monkeypatch.setattr(tracks, "spread", spread_spy)
    pings_df = spark.range(3).selectExpr(
        "1L AS mmsi", "timestamp_seconds(id * 60) AS base_date_time"
    )
    running_df = tracks.Tracks(pings_df, stored=True).running.select(
        "second", "inner_gap"
    )
    assert sorted(running_df.collect()) == [(0, None), (60, 60), (120, 60)]
    assert shuffled_columns == [["mmsi", "base_date_time", "segment"]]


def test_epoch_seconds_column_is_not_stored(spark):
    pings_df = spark.range(3).selectExpr(
        "1L AS mmsi", "timestamp_seconds(id * 60) AS base_date_time"
    )
    running_df = tracks.Tracks(pings_df, stored=True).running
    assert "second" not in spark.read.parquet(*running_df.inputFiles()).columns
    assert sorted(running_df.select("second").collect()) == [(0,), (60,), (120,)]
