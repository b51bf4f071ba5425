"""Model input queries: features per labeled visit, dataset splits and feature selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstead import schemas
from roadstead.models import selection, splits
from roadstead.operators import history
from roadstead.operators.visit_features import (
    aggregate_visit_features,
    with_interactions,
)
from roadstead.plans.datasets import build_visit_features
from roadstead.plans.training import select_features
from roadstead.queries import inputs
from roadstead.queries.inputs import QUERY_SETTINGS
from roadstead.runtime import materialize
from roadstead.schemas import VISIT_KEY
from roadstead.settings import PROSPECTIVE
from roadstead.sources.warehouse import Warehouse

_ARRIVAL_COLUMNS = (*VISIT_KEY, "arrival_time")


def visit_arrival_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return ship, port and weather features as of each labeled visit's first ping."""
    schema = schemas.struct(
        schemas.LABELED_VISIT, schemas.BASE_FEATURES, schemas.ARRIVAL_FEATURES
    )
    return schemas.project(
        aggregate_visit_features(inputs.clean(spark, folder)), schema
    )


def visit_summary_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate movement, congestion and weather features over all pings of each labeled visit."""
    features = aggregate_visit_features(inputs.clean(spark, folder))
    return features.select(*VISIT_KEY, *schemas.SUMMARY_FEATURES.names)


def visit_interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seven size, congestion, approach and weather interactions per labeled visit."""
    features = with_interactions(aggregate_visit_features(inputs.clean(spark, folder)))
    return features.select(*VISIT_KEY, *schemas.INTERACTION_FEATURES.names)


def port_delay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delay level, delay volatility and density trend over each visit's prior arrivals."""
    features = aggregate_visit_features(inputs.clean(spark, folder))
    visits = features.select(*_ARRIVAL_COLUMNS, "delay_minutes", "avg_density")
    port_history = history.with_port_history(visits, "avg_density")
    return port_history.drop("delay_minutes", "avg_density", "arrival_no")


def recent_arrival_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count arrivals in the 24 and 48 hours before each visit."""
    visits = inputs.load_labeled_visits(spark, folder).select(*_ARRIVAL_COLUMNS)
    return history.with_arrival_counts(visits).drop("arrival_no")


def ship_and_type_delay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vessel type's recent mean delay and the ship's previous delay for each visit."""
    visits = inputs.load_labeled_visits(spark, folder, at_entry=["vessel_type"])
    return history.with_ship_and_type_history(visits).select(
        *_ARRIVAL_COLUMNS, "vessel_type", "vessel_type_avg_delay", "prev_ship_delay"
    )


def known_delay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute point-in-time delay history, using only visits already moored at each arrival."""
    visits = inputs.load_labeled_visits(spark, folder).select(
        *_ARRIVAL_COLUMNS, "t_moored", "delay_minutes"
    )
    mean_columns = [
        f"known_delay_{window}" for window in history.ROLLING_DELAY_WINDOW_SIZES
    ]
    return history.with_known_delays(visits).select(
        *_ARRIVAL_COLUMNS, "known_visits", *mean_columns
    )


def visit_features_retrospective(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the training table: 54 features from the full visit and prior visits."""
    return build_visit_features(inputs.with_clean(spark, folder), QUERY_SETTINGS)


def visit_features_prospective(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the forecasting table: 39 features from the first ping and prior visits."""
    settings = QUERY_SETTINGS.override(features={"mode": PROSPECTIVE})
    return build_visit_features(inputs.with_clean(spark, folder), settings)


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split labeled visits by arrival time and add the capped, log-transformed target."""
    split_visits = splits.with_split(inputs.load_labeled_visits(spark, folder))
    split_visits = materialize(
        split_visits.select(*_ARRIVAL_COLUMNS, *splits.SPLIT_COLUMNS)
    )
    splits.split_sizes(split_visits)
    return split_visits


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute absolute pairwise feature correlations over the train and validation visits."""
    train_val_visits = splits.with_split(inputs.visit_features(spark, folder)).filter(
        "in_final_fit"
    )
    pairs = selection.compute_feature_correlations(
        train_val_visits, selection.feature_columns(train_val_visits)
    )
    return pairs.filter("feature_a != feature_b")


def prune_correlated_features(spark: SparkSession, folder: str) -> DataFrame:
    """Drop one feature from each highly correlated pair and return every keep/drop decision."""
    return select_features(
        Warehouse.temporary(spark), inputs.visit_features(spark, folder)
    )
