"""Run registry: one JSON record of settings and scores per run, partitioned by run ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstead.frames import with_columns
from roadstead.functions.clock import utc_date
from roadstead.models.evaluation import interval_scores, point_scores
from roadstead.schemas import BIGINT, DOUBLE, INT, RUN_PARAMS, STRING, project, struct

_PUBLISHED_SCHEMA = struct(
    struct(run_id=BIGINT, run_tag=STRING, strategy=STRING, cap_hours=INT),
    RUN_PARAMS,
    forecasts=BIGINT,
    mae=DOUBLE,
    r2=DOUBLE,
    coverage=DOUBLE,
)
_RECORD_SCHEMA = struct(_PUBLISHED_SCHEMA, started_micros=BIGINT)


def publish_runs(runs: DataFrame, forecasts: DataFrame, path: str) -> None:
    """Write one record per run in ``runs``, overwriting only those runs' partitions."""
    point_metrics = point_scores(forecasts).select("run_id", "forecasts", "mae", "r2")
    interval_metrics = interval_scores(forecasts).select("run_id", "coverage")
    scored_runs = runs.join(point_metrics, "run_id", "left").join(
        interval_metrics, "run_id", "left"
    )
    records = with_columns(
        scored_runs.select("*", "params.*"),
        forecasts="coalesce(forecasts, 0)",
        started_micros="unix_micros(started_at)",
        day=utc_date("started_at"),
        minute="pmod(unix_seconds(started_at), 86400) DIV 60",
        run_tag="printf('run_%s_%02d%02d', replace(string(day), '-'), minute DIV 60, minute % 60)",
    )
    writer = (
        project(records, _RECORD_SCHEMA).write.partitionBy("run_id").mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "dynamic").json(
        path, ignoreNullFields=False
    )


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read all run records. ``is_latest`` flags the most recently started run with forecasts."""
    records = spark.read.schema(_RECORD_SCHEMA).json(path, mode="FAILFAST")
    scored_runs = records.filter("forecasts > 0").orderBy(
        "started_micros", "run_id", ascending=False
    )
    latest_run = scored_runs.limit(1).selectExpr("run_id", "true AS newest")
    flagged_runs = records.join(latest_run, "run_id", "left")
    return flagged_runs.selectExpr(
        *_PUBLISHED_SCHEMA.names, "newest IS NOT NULL AS is_latest"
    )
