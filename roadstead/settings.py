"""Library settings and thresholds, with defaults for Los Angeles and Long Beach."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace
from datetime import date
from typing import Any

RETROSPECTIVE = "retrospective"
PROSPECTIVE = "prospective"


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


class _Section:
    """Base class that validates each setting against the type of its default value."""

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            field_type = type(field.default)
            if field_type is float:
                is_valid = type(value) in (int, float) and math.isfinite(value)
            else:
                is_valid = type(value) is field_type
            _require(
                is_valid,
                f"{field.name} must be of type {field_type.__name__}, not {value!r}",
            )
        self._validate()

    def _validate(self) -> None:
        raise NotImplementedError


@dataclass(frozen=True)
class Port(_Section):
    """The port's reference point for distances and bounding box for traffic, in degrees."""

    latitude: float = 33.72
    longitude: float = -118.26
    min_latitude: float = 33.5
    max_latitude: float = 33.9
    min_longitude: float = -118.5
    max_longitude: float = -118.0
    time_zone: str = "America/Los_Angeles"

    def _validate(self) -> None:
        _require(
            self.min_latitude <= self.max_latitude
            and self.min_longitude <= self.max_longitude,
            "the port's box is empty",
        )


@dataclass(frozen=True)
class Rules(_Section):
    """Rules for deriving movement, mooring and visits from AIS reports."""

    min_vessel_type: int = 70
    max_vessel_type: int = 89
    max_speed_knots: float = 30.0
    stationary_knots: float = 0.5
    berth_km: float = 2.0
    anchorage_min_km: float = 3.0
    anchorage_max_km: float = 20.0
    smoothing_pings: int = 3
    min_interval_seconds: int = 60
    visit_gap_hours: int = 24
    max_acceleration: float = 10.0
    max_delay_minutes: float = 43_200.0
    calendar_zone: str = "UTC"
    true_bearing: bool = False
    exact_medians: bool = True

    @property
    def visit_gap_seconds(self) -> int:
        return self.visit_gap_hours * 3600

    def _validate(self) -> None:
        for name in ("smoothing_pings", "min_interval_seconds", "visit_gap_hours"):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")


@dataclass(frozen=True)
class Features(_Section):
    """Settings for the visit feature table.

    Retrospective features use the whole visit, so they explain a delay after the fact.
    Prospective features use only the first ping, so they are suitable for forecasting.
    """

    mode: str = RETROSPECTIVE
    min_labeled_pings: int = 100_000
    max_recent_arrivals: int = 199

    def _validate(self) -> None:
        _require(
            self.mode in (RETROSPECTIVE, PROSPECTIVE), f"unknown mode {self.mode!r}"
        )


@dataclass(frozen=True)
class Training(_Section):
    """Settings for the train/validation/test split (at UTC midnight), target and features.

    Codes such as ``vessel_type`` are treated as numeric unless listed in ``categorical``.
    ``trials`` is the number of tuning trials, and ``backtest_from`` is the backtest start date.
    """

    validation_from: date = date(2024, 7, 1)
    test_from: date = date(2025, 1, 1)
    cap_hours: int = 72
    max_correlation: float = 0.95
    refit_on_validation: bool = True
    categorical: tuple[str, ...] = ()
    trials: int = 100
    backtest_from: date = date(2024, 7, 1)

    def _validate(self) -> None:
        _require(
            self.validation_from < self.test_from,
            "validation must begin before the test",
        )
        for name in ("cap_hours", "trials"):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")


@dataclass(frozen=True)
class Trees(_Section):
    """Hyperparameters for the gradient-boosted tree models.

    Training stops ``patience`` trees after the best validation error, or at ``max_trees``. A tree
    may start while earlier trees are still growing, provided their learning rates sum to at most
    ``max_lag``. At 0, trees are built sequentially, which takes several times as many passes.
    ``recheck_missing`` re-evaluates the split direction for missing values once all earlier trees
    are complete.
    """

    max_depth: int = 9
    learning_rate: float = 0.0236
    num_leaves: int = 84
    min_child_samples: int = 157
    subsample: float = 0.949
    colsample_bytree: float = 0.732
    reg_alpha: float = 0.183
    reg_lambda: float = 0.0809
    max_bins: int = 32
    max_trees: int = 2000
    patience: int = 100
    max_lag: float = 0.25
    recheck_missing: bool = False
    seed: int = 42

    def _validate(self) -> None:
        for name in ("learning_rate", "subsample", "colsample_bytree"):
            _require(
                0 < getattr(self, name) <= 1, f"{name} must be above 0 and at most 1"
            )
        for name in ("num_leaves", "min_child_samples", "max_trees", "patience"):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")
        for name in ("reg_alpha", "reg_lambda", "max_lag", "seed"):
            _require(getattr(self, name) >= 0, f"{name} must not be negative")
        _require(1 <= self.max_depth <= 30, "max_depth must be from 1 to 30")
        _require(2 <= self.max_bins <= 255, "max_bins must be from 2 to 255")


@dataclass(frozen=True)
class Storage(_Section):
    """Partitioning for tables updated in place, and the micro-batch size limit for streams.

    An update rewrites each affected ship's bucket, so a large fleet needs more ``ship_buckets``. A
    stream stores accepted pings in up to ``ledger_slots`` partitions per ``ledger_days`` period.
    With more slots, a micro-batch lists more directories but rewrites fewer pings.
    """

    ship_buckets: int = 16
    ledger_days: int = 1
    ledger_slots: int = 64
    max_trigger_bytes: int = 8 * 1024**3

    def _validate(self) -> None:
        for field in fields(self):
            _require(getattr(self, field.name) >= 1, f"{field.name} must be at least 1")


@dataclass(frozen=True)
class Settings:
    """Top-level configuration shared by all operators and jobs."""

    port: Port = Port()
    rules: Rules = Rules()
    features: Features = Features()
    training: Training = Training()
    trees: Trees = Trees()
    storage: Storage = Storage()

    def override(self, **sections: Mapping[str, Any]) -> Settings:
        """Return a copy with overrides applied, e.g. ``override(rules={"berth_km": 1.5})``."""
        current = asdict(self)
        for section, values in sections.items():
            _require(section in current, f"unknown settings section {section!r}")
            unknown_keys = sorted(set(values) - set(current[section]))
            _require(
                not unknown_keys,
                f"unknown {section} settings: {', '.join(unknown_keys)}",
            )
        updated = {
            name: replace(getattr(self, name), **overrides)
            for name, overrides in sections.items()
        }
        return replace(self, **updated)

    def to_document(self) -> dict[str, dict[str, Any]]:
        """Return the settings as a JSON-serializable dict."""
        return json.loads(json.dumps(asdict(self), default=date.isoformat))

    @classmethod
    def from_document(cls, document: Mapping[str, Mapping[str, Any]]) -> Settings:
        """Build settings from parsed JSON or TOML, using defaults for omitted values."""
        training = dict(document.get("training", {}))
        for name in ("validation_from", "test_from", "backtest_from"):
            if isinstance(training.get(name), str):
                training[name] = date.fromisoformat(training[name])
        if isinstance(training.get("categorical"), list):
            training["categorical"] = tuple(training["categorical"])
        return cls().override(**{**document, "training": training})


DEFAULTS = Settings()
