"""Exact interpolated percentiles of money columns.

Prices are decimals with two places. They are aggregated as whole paise, so
``percentile`` interpolates integers at position p × (n − 1); the result has
at most one decimal place in paise, which rounding to one place restores
exactly before converting back to rupees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def paise(c) -> Column:
    return (_col(c) * 100).cast("long")


def percentile_paise(c, p):
    """Interpolated percentile(s) of a rupee column, in paise (double, exact to 0.1)."""
    return F.percentile(paise(c), F.lit(p) if not isinstance(p, (list, tuple)) else F.array(*[F.lit(x) for x in p]))


def paise_to_rupees(c, scale: int | None = None) -> Column:
    """Exact paise (double) to rupees as a double, optionally rounded half away from zero."""
    exact = F.round(_col(c).cast("decimal(38,6)"), 1) / F.lit(100)
    if scale is not None:
        exact = F.round(exact, scale)
    return exact.cast("double")
