"""Global ranks, quantile buckets and running totals without a single-task window.

An order over a whole table is cut into buckets that follow it: the ranked
value together with the first letters of a name that settles ties. The rows of
each bucket are counted, the counts are summed up in a table with one row for
each bucket, and rows are numbered inside their own bucket only. Equal values
therefore spread over as many tasks as their names have beginnings. Every step
depends on the rows' values alone, so a task that runs again gives the same
numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Letters of a name that tell buckets apart.
PREFIX = 3


def _offsets(rows: DataFrame, bucket: Column, within: Sequence[str]) -> DataFrame:
    """One row for each bucket ``_of`` of each ``_in_`` group: rows ``_before`` it, and ``_total`` of the group."""
    groups = [f"_in_{c}" for c in within]
    before = Window.partitionBy(*groups).orderBy(F.col("_of").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*[F.col(c).alias(g) for c, g in zip(within, groups)], bucket.alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(
        *groups, "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_total"),
    )


def _numbered(df: DataFrame, counted: DataFrame, bucket: Column, order: Sequence[Column] | None, name: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``name``, the row number along ``order`` in each group of ``within``, and ``_total``, the group's row count.

    ``bucket`` must never decrease along ``order``, nulls last. Without
    ``order``, all rows of a bucket get its first number. ``counted`` holds the
    same rows as ``df``, and may have fewer columns.
    """
    counts = _offsets(counted, bucket, within)
    met = F.col("_bucket").eqNullSafe(F.col("_of"))
    for c in within:
        met = met & F.col(c).eqNullSafe(F.col(f"_in_{c}"))
    joined = df.withColumn("_bucket", bucket).join(counts, met)
    place = F.lit(1) if order is None else F.row_number().over(Window.partitionBy(*within, "_bucket").orderBy(*order))
    return joined.withColumn(name, F.col("_before") + place).drop("_bucket", "_of", "_before", *[f"_in_{c}" for c in within])


def _value_and_name(value: Column, name: str) -> Column:
    """A bucket for rows ordered by ``value``, then ``name``, nulls last."""
    return F.struct(value.isNull(), value, F.col(name).isNull(), F.substring(name, 1, PREFIX))


def ntile_of(pos: Column, total: Column, buckets: int) -> Column:
    """SQL NTILE from a 1-based position: sizes differ by at most one, lower buckets larger."""
    q = F.floor(total / buckets)
    rem = total - q * buckets
    big = rem * (q + 1)
    return (
        F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1)
        .otherwise(rem + F.floor((pos - big - 1) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def ntiles(df: DataFrame, specs: Sequence[tuple[str, str, bool]], buckets: int, key: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Several SQL NTILE columns over the whole frame, or over each group of ``within``.

    ``specs`` holds (name, value column, whether ascending); nulls come last
    and ties follow ``key``, which is unique and begins with a text column.
    """
    out = df
    for name, value, ascending in specs:
        v = F.col(value) if ascending else -F.col(value)
        order = [v.asc_nulls_last(), *[F.col(k).asc_nulls_last() for k in key]]
        out = _numbered(out, df, _value_and_name(v, key[0]), order, name, within)
        out = out.withColumn(name, ntile_of(F.col(name), F.col("_total"), buckets)).drop("_total")
    return out


def rank_by(df: DataFrame, value: str, name: str) -> DataFrame:
    """SQL RANK by one column, ascending with nulls last: rows equal in ``value`` share the first position."""
    return _numbered(df, df, F.col(value), None, name).drop("_total")


def row_number(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """SQL ROW_NUMBER over the whole frame along ``key``, text columns that are unique together."""
    order = [F.col(k).asc_nulls_last() for k in key]
    return _numbered(df, df, F.substring(key[0], 1, PREFIX), order, name).drop("_total")


def bucketed_running(
    df: DataFrame,
    groups: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    sums: dict[str, Column],
    descending_buckets: bool = False,
) -> DataFrame:
    """Inclusive running totals of ``sums`` per ``groups`` along (``bucket``, ``order``).

    ``bucket`` must be a small integer that never decreases along ``order``
    (or never increases, with ``descending_buckets``). The per-bucket table
    has at most groups × buckets rows, which bounds what is broadcast.
    """
    groups = list(groups)
    tagged = df.withColumn("_bucket", bucket).withColumns({f"_v_{k}": v for k, v in sums.items()})
    per_bucket = tagged.groupBy(*groups, "_bucket").agg(*[F.sum(f"_v_{k}").alias(f"_b_{k}") for k in sums])
    border = F.col("_bucket").desc() if descending_buckets else F.col("_bucket").asc()
    before = Window.partitionBy(*groups).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *groups, "_bucket", *[F.coalesce(F.sum(f"_b_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in sums]
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = tagged.join(F.broadcast(offsets), [*groups, "_bucket"])
    out = joined.withColumns({k: F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(within) for k in sums})
    return out.drop("_bucket", *[f"_v_{k}" for k in sums], *[f"_o_{k}" for k in sums])
