"""Query plans keep the properties needed to scale to large, skewed data."""

import re

import pytest
from pyspark.sql.functions import count, spark_partition_id

from roadstead.frames import with_columns
from roadstead.operators.joins import BROADCAST_LIMIT_CONF_KEY, LookupTable
from roadstead.operators.layers import to_gold
from roadstead.operators.visits import find_visits
from roadstead.runtime import CHECKPOINT_DIR_CONF_KEY, materialize, create_scratch_dir
from roadstead.sources.archive import Archive
from tests.builders import make_pings, report


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("as_if_large")
def test_single_ship_pings_are_balanced_across_partitions(spark):
    skewed_df = with_columns(
        make_pings(spark, [report(0)]).selectExpr(
            "*", "explode(sequence(1, 20000)) AS step"
        ),
        base_date_time="timestamp_seconds(step * 1800)",
    )
    gold_df = to_gold(materialize(skewed_df))
    partition_sizes = (
        gold_df.groupBy(spark_partition_id()).agg(count("acceleration")).collect()
    )
    assert len(partition_sizes) == 8
    assert max(size for _, size in partition_sizes) < 0.2 * 20_000


def test_gold_plan_has_no_python_udfs_nested_loop_joins_or_global_windows(
    spark, archive, plan_of
):
    plan = plan_of(to_gold(Archive(spark, archive).pings()))
    assert not re.search("Python|Cartesian|NestedLoop|Exchange SinglePartition", plan)
    assert "currentrow$(), unboundedfollowing$()" not in plan


def test_geofence_filter_is_pushed_down_and_columns_are_pruned(spark, archive, plan_of):
    plan = plan_of(find_visits(Archive(spark, archive).pings()), "formatted")
    (read_schema,) = re.findall("ReadSchema: .*", plan)
    assert "GreaterThanOrEqual(latitude,33.5)" in plan
    assert "vessel_name" not in read_schema and "draft" not in read_schema


def test_partial_deduplication_runs_before_shuffle(spark, archive, plan_of):
    before_shuffle = plan_of(Archive(spark, archive).pings()).partition("Exchange")[2]
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup = LookupTable.of(
        spark.range(10).selectExpr("id", "repeat('x', 984) AS text")
    )
    assert lookup.size_in_bytes == 10_000
    for limit, broadcast in ((10_000, True), (9_999, False)):
        configure(BROADCAST_LIMIT_CONF_KEY, limit)
        assert (
            "Broadcast" in plan_of(lookup.attach_to(spark.range(5), ["id"]))
        ) == broadcast


def test_scratch_dirs_are_unique_and_under_shared_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark, "example")
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(root)
    assert scratch_dir != create_scratch_dir(spark, "example")
