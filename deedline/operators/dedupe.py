"""Keep the first row per key in a given order.

Written as ``row_number() = 1`` over the key: Spark plans a partial
WindowGroupLimit before the shuffle, so repeated copies of a key are cut
down to one row per input partition before they move, and the rest is a
sort-based, code-generated window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (names or Columns).

    ``order`` columns should be non-null; rows tied on them must be exact
    copies, as they are for landed lines identified by file and line.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() if isinstance(c, str) else c for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
