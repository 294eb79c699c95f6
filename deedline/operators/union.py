"""Stacking batches that share most, but not all, columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_batches(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
