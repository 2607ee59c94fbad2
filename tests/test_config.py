from pathlib import Path

import pytest

from farefence.config import DEFAULTS, PricingConfig
from farefence.sources import tables


def test_example_file_matches_defaults():
    example_path = Path(__file__).parent.parent / "thresholds.example.toml"
    assert PricingConfig.from_file(example_path) == DEFAULTS


def test_null_settings_fall_back_to_defaults():
    settings = {
        "iqr_multiplier": None,
        "review_tiers": {"tier1_min": 300, "tier2_min": None},
    }
    assert PricingConfig.from_mapping(settings) == PricingConfig(review_tier1_min=300)


def test_reads_yaml(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "thresholds.yaml"
    path.write_text("weekend_days: [5, 6]\nreview_tiers:\n  tier2_min: 10\n")
    assert PricingConfig.from_file(path) == PricingConfig(
        weekend_days=(5, 6), review_tier2_min=10
    )


@pytest.mark.parametrize("settings", [{"iqr_multipler": 2}, {"fence_anchor": "mean"}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        PricingConfig.from_mapping(settings)


def test_loads_stored_config_or_defaults(spark, odd_dir):
    assert tables.load_pricing_config(spark, odd_dir, "nobody").weekend_days == ()
    assert tables.load_pricing_config(spark, odd_dir, "absent") == DEFAULTS
