"""Latest row per key, as an aggregate with map-side combine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[Column], value_cols: Sequence[str]) -> DataFrame:
    """Per ``keys``, the ``value_cols`` of the row with the smallest ``rank`` struct.

    ``rank`` components must be non-null so that struct comparison is total.
    """
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*value_cols), F.struct(*rank)).alias("_p"))
    return picked.select(*keys, *[F.col("_p." + c).alias(c) for c in value_cols])


def nulls_first_desc(c: str) -> list[Column]:
    """Rank components for a date column: null first, then the latest date."""
    col = F.col(c)
    return [F.when(col.isNull(), 0).otherwise(1), F.coalesce(-F.unix_date(col), F.lit(0))]


def asc_nulls_last(c: str) -> list[Column]:
    """Rank components for a string ascending with nulls last."""
    col = F.col(c)
    return [F.when(col.isNull(), 1).otherwise(0), F.coalesce(col, F.lit(""))]
