"""Per-unit economics as Column expressions.

Every input may be NULL; a formula is NULL whenever an input it needs is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_margin(asp: Column, unit_cost: Column, fba_fee: Column, referral_pct: Column,
                returns_cost: Column, promo_drag: Column) -> Column:
    """Selling price less every per-unit cost before advertising.

    ``unit_cost`` is normally ``coalesce(landed, cogs)``: the landed cost when known.
    """
    return asp - (unit_cost + fba_fee + referral_pct * asp + returns_cost + promo_drag)


def breakeven_cpc(margin: Column, cvr: Column) -> Column:
    """The click cost at which a click's expected margin is zero; NULL unless ``cvr > 0``.
    May be negative."""
    return F.when(cvr > 0, margin * cvr)


def mos_cpc_ratio(breakeven: Column, p70_cpc: Column, k: float = 0.8) -> Column:
    """Margin of safety: affordable click cost (``k`` times break-even) over the 70th-percentile
    click cost; NULL unless that cost is positive."""
    return F.when(p70_cpc > 0, (F.lit(k) * breakeven) / p70_cpc)


def within_mos(ratio: Column, threshold: float = 1.0) -> Column:
    """The ratio reaches the threshold; false (never NULL) when the ratio is missing."""
    return F.coalesce(ratio >= threshold, F.lit(False))
