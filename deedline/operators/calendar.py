"""Quarter spines and gap filling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarters_between(lo: Column, hi: Column) -> Column:
    """Array of quarter starts from ``lo`` to ``hi`` stepping three months.

    ``hi`` below ``lo`` gives just ``lo`` (``sequence`` would fail otherwise).
    """
    return F.sequence(lo, F.greatest(lo, hi), F.expr("INTERVAL 3 MONTHS"))
