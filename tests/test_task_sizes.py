"""The task count for sorting full ping rows scales with input size without changing results."""

import pytest

from roadstead.operators import layers
from roadstead.operators.pings import to_clustered_pings
from roadstead.runtime import TASK_INPUT_BYTES_CONF_KEY
from roadstead.schemas import PING_KEY
from tests.builders import HOUR, make_feed, records, report
from tests.event_log import measuring_work

NUM_TASKS = 20
REPORTS = [
    report(hour * HOUR, mmsi, sog=(0.0, None, 3.0)[hour % 3])
    for hour in range(0, 70, 5)
    for mmsi in range(1, 61)
]


@pytest.fixture
def feed(spark, tmp_path):
    feed_dir = str(tmp_path / "a 100% feed")
    make_feed(spark, REPORTS).coalesce(2).write.parquet(feed_dir)
    return spark.read.parquet(feed_dir)


@pytest.fixture
def task_input(feed, tmp_path):
    """The input size per task, in bytes, that splits the feed into ``NUM_TASKS`` tasks."""
    return (
        1
        + sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) // NUM_TASKS
    )


@pytest.mark.parametrize("step", [to_clustered_pings, layers.restart_dwell])
def test_bronze_and_cleaning_scale_tasks_with_input(step, feed, task_input, configure):
    expected = records(step(feed), *PING_KEY)
    configure(TASK_INPUT_BYTES_CONF_KEY, task_input)
    assert step(feed).rdd.getNumPartitions() == NUM_TASKS
    assert records(step(feed), *PING_KEY) == expected


def test_gold_scales_tasks_with_input_and_shuffles_pings_once(
    spark, feed, task_input, configure
):
    expected = records(layers.to_gold(feed), *PING_KEY)
    configure(TASK_INPUT_BYTES_CONF_KEY, task_input)
    gold_df = layers.to_gold(feed)
    with measuring_work(spark) as metrics:
        assert records(gold_df, *PING_KEY) == expected
    assert not any(metrics.rows_shuffled)
    assert gold_df.rdd.getNumPartitions() == NUM_TASKS
