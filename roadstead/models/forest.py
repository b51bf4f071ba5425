"""An MLlib random forest, used as a baseline for the boosted trees."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nanvl, transform

from roadstead.frames import with_columns
from roadstead.models.examples import TrainingData
from roadstead.runtime import materialize
from roadstead.settings import Trees

NUM_TREES = 60
MIN_LEAF_EXAMPLES = 10

_EXAMPLES_PER_TASK = 100_000
# MLlib does not support missing values, so use a sentinel below every real value.
_MISSING_SENTINEL = -1e30


def fit_predict_forest(
    data: TrainingData, visits: DataFrame, settings: Trees
) -> DataFrame:
    """Fit a random forest on the training split and return ``visits`` with ``predicted_log``."""
    # MLlib samples by row position, so partitioning and row order must depend only on the data.
    train_df = data.rows.filter("NOT held_out")
    train_df = train_df.repartition(1 + data.count // _EXAMPLES_PER_TASK, "draw")
    examples = with_columns(
        train_df.sortWithinPartitions("draw"),
        features=_to_feature_vector(col("features")),
    )
    forest = RandomForestRegressor(
        numTrees=NUM_TREES,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=MIN_LEAF_EXAMPLES,
        seed=settings.seed,
        predictionCol="predicted_log",
    ).fit(materialize(examples))
    encoded = with_columns(
        visits, features=_to_feature_vector(data.encoding.apply(visits))
    )
    return forest.transform(encoded).drop("features")


def _to_feature_vector(features: Column) -> Column:
    return array_to_vector(
        transform(features, lambda value: nanvl(value, lit(_MISSING_SENTINEL)))
    )
