"""Threshold labels used by reports, dashboards and the watchlist."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Report labels of the builder risk tier 1-4.
RISK_LABELS = {1: "Low Risk", 2: "Moderate", 3: "High Risk", 4: "Very High Risk"}
# Dashboard labels of the same tiers.
TIER_LABELS = {1: "Low", 2: "Medium", 3: "High", 4: "Critical"}


def label_of(c, labels: dict) -> Column:
    out = None
    for k, v in labels.items():
        cond = _col(c) == F.lit(k)
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return out


def market_health(inventory) -> Column:
    """Months of inventory: ≤ 6 Undersupplied, ≤ 12 Healthy, ≤ 18 Watch, else (null too) Oversupplied."""
    inv = _col(inventory)
    return (
        F.when(inv <= 6, "Undersupplied")
        .when(inv <= 12, "Healthy")
        .when(inv <= 18, "Watch")
        .otherwise("Oversupplied")
    )


def heatmap_band(inventory) -> Column:
    """Heatmap colour: below 6 green, to 12 yellow, to 18 orange, above red; null stays null."""
    inv = _col(inventory)
    return (
        F.when(inv.isNull(), F.lit(None).cast("string"))
        .when(inv < 6, "green")
        .when(inv <= 12, "yellow")
        .when(inv <= 18, "orange")
        .otherwise("red")
    )


def price_classification(price, median) -> Column:
    """Launch price p against benchmark median m, first rule that holds."""
    # Compared in exact decimals so that 1200 against 1.2 × 1000 is not overpriced.
    p = _col(price).cast("decimal(24,4)")
    m = _col(median).cast("decimal(24,4)")
    return (
        F.when(p.isNull(), "benchmark_only")
        .when(p > m * F.lit(Decimal("1.2")), "overpriced")
        .when(p > m * F.lit(Decimal("1.1")), "premium")
        .when(p >= m * F.lit(Decimal("0.9")), "fair_value")
        .otherwise("below_market")
    )


def risk_band(probability) -> Column:
    """Right-closed bands: (0, .4] Low, (.4, .65] Medium, (.65, .8] High, (.8, 1] Critical."""
    p = _col(probability)
    return (
        F.when(p <= 0, F.lit(None).cast("string"))
        .when(p <= 0.4, "Low")
        .when(p <= 0.65, "Medium")
        .when(p <= 0.8, "High")
        .when(p <= 1, "Critical")
    )
