"""Parameters of the feature build.

Defaults are the values the feature definitions assume. They live in code so that a missing or
unreadable settings file can never silently change results; pass another instance to override.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureParams:
    # Trailing windows, in days, ending at the cutoff (both ends included).
    short_windows: tuple[int, int, int] = (30, 7, 3)
    slope_window: int = 90
    season_window: int = 365
    burst_window: int = 90
    price_window: int = 7
    # Placeholder conversion rate used for break-even click cost.
    cvr: float = 0.05
    # Safety factor applied to the break-even click cost.
    safety_k: float = 0.8
    # mos_cpc_ratio at or above this sets p70_within_mos.
    mos_flag_threshold: float = 1.0
    # Look-backs, in days, for the click-cost deltas.
    cpc_lookbacks: tuple[int, int] = (7, 14)
    # Fewest monthly buckets for a seasonality score.
    season_min_months: int = 3
    # Reported conversion uplift of a listing video.
    video_uplift: float = 0.05


@dataclass(frozen=True)
class ReadinessParams:
    """Listing readiness thresholds; ``None`` makes the corresponding check NULL."""
    min_images: int | None = 7
    require_video: bool | None = True
    keyword_coverage_min: float | None = 0.9


@dataclass(frozen=True)
class GateParams:
    """Screening thresholds applied to a snapshot."""
    mos_cpc_ratio: float = 1.15
    unit_margin_min: float = 8.0


DEFAULT_FEATURES = FeatureParams()
DEFAULT_READINESS = ReadinessParams()
DEFAULT_GATES = GateParams()
