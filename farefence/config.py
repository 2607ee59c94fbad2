"""Configurable thresholds for peer matching, price flagging and urgency scoring."""

import json
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields
from pathlib import Path
from typing import Any, Self

FENCE_ANCHORS = ("median", "quartiles")


@dataclass(frozen=True)
class PricingConfig:
    """Pricing pipeline thresholds. Numeric values are not range-checked."""

    our_operator: str = "Ownline"

    # Features. Weekdays count from Monday = 0.
    weekend_days: tuple[int, ...] = (4, 5, 6)
    review_tier1_min: int = 500
    review_tier2_min: int = 51
    operator_size_large_pct: float = 0.8
    operator_size_small_pct: float = 0.2

    # Peer matching. With require_candidates, a run fails if there are no candidates to compare.
    price_column: str = "weighted_average_price"
    departure_window_mins: int = 90
    departure_window_relaxed_mins: int = 150
    min_peer_group: int = 3
    high_confidence_peers: int = 5
    rating_band_width: float = 0.5
    require_candidates: bool = False

    # Flagging.
    iqr_multiplier: float = 1.5
    fence_anchor: str = "median"
    quality_score_threshold: float = 0.3

    # Urgency. Available seats and lead time are passed to this stage only if carry_context is set.
    occupancy_low: float = 0.5
    occupancy_high: float = 0.75
    occupancy_consider_raise: float = 0.85
    early_booking_days: int = 30
    carry_context: bool = True

    def __post_init__(self) -> None:
        if self.fence_anchor not in FENCE_ANCHORS:
            raise ValueError(
                f"fence_anchor must be one of {FENCE_ANCHORS}: {self.fence_anchor!r}"
            )
        days = tuple(day for day in self.weekend_days if day is not None)
        object.__setattr__(self, "weekend_days", days)

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> Self:
        """Build a config from a mapping, using defaults for missing or null settings.

        The review tiers may be nested, as in ``{"review_tiers": {"tier1_min": 300}}``.
        """
        flattened = dict(settings)
        tiers = flattened.pop("review_tiers", None) or {}
        flattened.update({f"review_{name}": value for name, value in tiers.items()})
        unknown_keys = sorted(flattened.keys() - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}")
        return cls(
            **{name: value for name, value in flattened.items() if value is not None}
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a config from a TOML, JSON or YAML file. YAML requires PyYAML."""
        file = Path(path)
        loaders = {
            ".toml": tomllib.loads,
            ".json": json.loads,
            ".yaml": _parse_yaml,
            ".yml": _parse_yaml,
        }
        if file.suffix not in loaders:
            raise ValueError(
                f"A config file must end in one of {', '.join(loaders)}: {file}"
            )
        return cls.from_mapping(loaders[file.suffix](file.read_text(encoding="utf-8")))


def _parse_yaml(text: str) -> Mapping[str, Any]:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "YAML configs need PyYAML; TOML and JSON work without it"
        ) from error
    return yaml.safe_load(text) or {}


DEFAULTS = PricingConfig()
