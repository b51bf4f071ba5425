"""Out-of-time splits and the training target."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame

from roadstead.errors import ValidationError
from roadstead.frames import with_columns, summarize
from roadstead.functions.delay import delay_class, to_log_scale
from roadstead.functions.numbers import clip
from roadstead.settings import DEFAULTS, Training

log = logging.getLogger(__name__)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
IS_VALIDATION = f"split = '{VALIDATION}'"

SPLIT_COLUMNS = ("split", "in_final_fit", "actual_minutes", "target_log", "delay_class")


def with_split(visits: DataFrame, settings: Training = DEFAULTS.training) -> DataFrame:
    """Assign each labeled visit to a split by arrival time, and add its capped wait and target."""
    return with_columns(
        visits,
        split=f"""CASE
            WHEN arrival_time < timestamp '{settings.validation_from} 00:00:00Z' THEN '{TRAIN}'
            WHEN arrival_time < timestamp '{settings.test_from} 00:00:00Z' THEN '{VALIDATION}'
            ELSE '{TEST}' END""",
        in_final_fit=f"arrival_time < timestamp '{settings.test_from} 00:00:00Z'",
        **_build_target_columns(settings.cap_hours),
    )


def _build_target_columns(cap_hours: int) -> dict[str, Column]:
    capped_delay = clip("delay_minutes", highest=cap_hours * 60.0)
    return {
        "actual_minutes": capped_delay,
        "target_log": to_log_scale(capped_delay),
        "delay_class": delay_class(capped_delay),
    }


def split_sizes(visits: DataFrame) -> dict[str, int]:
    """Count and log the visits in each split. Raise ``ValidationError`` if any split is empty."""
    count_exprs = {
        name: f"count_if(split = '{name}')" for name in (TRAIN, VALIDATION, TEST)
    }
    sizes = summarize(visits, **count_exprs).first().asDict()
    log.info("visits per split: %s", sizes)
    empty_splits = [name for name, size in sizes.items() if size == 0]
    if empty_splits:
        raise ValidationError(
            f"no visits in split {', '.join(empty_splits)}; check the split dates"
        )
    return sizes
