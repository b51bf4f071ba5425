"""Per-visit feature columns are excluded from the shuffles that compute history features."""

import pytest

from roadstead import DEFAULTS, schemas
from roadstead.frames import with_columns
from roadstead.operators.visit_features import to_visit_features
from roadstead.settings import PROSPECTIVE, RETROSPECTIVE
from tests.event_log import measuring_work


@pytest.mark.parametrize("mode", [RETROSPECTIVE, PROSPECTIVE])
def test_full_visit_rows_are_shuffled_only_for_aggregation_and_history_join(
    spark, mode
):
    # Use synthetic noise so that shuffle compression cannot shrink the data.
    noise_exprs = {
        field.name: f"CAST(abs(hash(id, {i}) / 7) AS {field.dataType.simpleString()})"
        for i, field in enumerate(schemas.CLEAN)
    }
    clean_df = with_columns(spark.range(0, 3000, 1, 2), **noise_exprs)
    with measuring_work(spark) as metrics:
        visits_df = to_visit_features(
            clean_df, DEFAULTS.override(features={"mode": mode}).features
        )
        assert len(visits_df.toArrow()) == 3000
    assert (
        sum(size > max(metrics.bytes_shuffled) / 2 for size in metrics.bytes_shuffled)
        <= 2
    )
