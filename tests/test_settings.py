"""Settings are validated on construction so that misconfigured jobs fail fast."""

import tomllib
from datetime import date

import pytest

from roadstead import DEFAULTS, Settings


def test_config_file_overrides_only_specified_keys():
    text = "[port]\nlatitude = 1\n[training]\ntest_from = 2025-06-01\ncategorical = ['status']"
    settings = Settings.from_document(tomllib.loads(text))
    assert (settings.port.latitude, settings.training.test_from) == (
        1,
        date(2025, 6, 1),
    )
    assert settings.rules == DEFAULTS.rules
    assert Settings.from_document(settings.to_document()) == settings


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"harbour": {}}, "unknown settings section"),
        ({"rules": {"berth_miles": 1.0}}, "unknown rules settings: berth_miles"),
        ({"rules": {"berth_km": "2 OR true"}}, "berth_km must be of type float"),
        ({"rules": {"visit_gap_hours": 0}}, "at least 1"),
        ({"port": {"min_latitude": 40.0}}, "box is empty"),
        ({"features": {"mode": "psychic"}}, "unknown mode"),
        ({"training": {"test_from": date(2020, 1, 1)}}, "before the test"),
        ({"trees": {"subsample": 1.5}}, "at most 1"),
    ],
)
def test_invalid_settings_are_rejected(changes, message):
    with pytest.raises(ValueError, match=message):
        DEFAULTS.override(**changes)
