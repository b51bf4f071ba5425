"""Tests for publishing runs to the model registry."""

from roadstead.frames import with_columns
from roadstead.models.evaluation import clean_forecast_log
from roadstead.models.registry import publish_runs, read_registry
from roadstead.sources.archive import Archive
from tests.builders import records


def test_republishing_run_replaces_only_that_run(spark, archive, tmp_path):
    source = Archive(spark, archive)
    path = str(tmp_path)
    runs_df = source.model_runs()
    forecasts_df = clean_forecast_log(source.forecast_log(), runs_df)
    publish_runs(runs_df, forecasts_df, path)
    first, *others = records(read_registry(spark, path), "run_id")

    renamed_df = with_columns(
        runs_df.filter(f"run_id = {first['run_id']}"), strategy="'renamed'"
    )
    publish_runs(renamed_df, forecasts_df, path)
    expected = [{**first, "strategy": "renamed"}, *others]
    assert records(read_registry(spark, path), "run_id") == expected
