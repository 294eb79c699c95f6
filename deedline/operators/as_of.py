"""The last known state before a date, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tasks over which rows without a key are spread.
KEYLESS = 1024


def last_before(
    rows: DataFrame, states: DataFrame, key: str, at: str, since: str, values: Sequence[str], period: str = "year"
) -> DataFrame:
    """Add to each row the ``values`` of the state of its ``key`` with the latest ``since`` before its ``at``.

    Rows and states are stacked and sorted by date, and each row takes the last
    state above it. A state of the same day is too late. Every key is cut into
    periods, which take over the last state of those before, so that a key with
    very many rows spreads over many tasks. Rows keep their number; those
    without a key, a date or an earlier state get nulls. ``states`` has at most
    one row for each key and date.
    """
    held = F.struct(*values)
    first = rows.select(
        F.struct(*rows.columns).alias("_row"), F.col(key).alias("_key"), F.col(at).alias("_date"), F.lit(0).alias("_kind"),
        F.when(F.col(key).isNull() | F.col(at).isNull(), F.pmod(F.xxhash64(*rows.columns), F.lit(KEYLESS))).otherwise(-1).alias("_slot"),
    )
    known = states.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_date"), F.lit(1).alias("_kind"), F.lit(-1).cast("long").alias("_slot"), held.alias("_state")
    )
    stacked = first.unionByName(known, allowMissingColumns=True).withColumn("_period", F.trunc("_date", period))
    so_far = Window.partitionBy("_key", "_slot", "_period").orderBy("_date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    own = stacked.withColumn("_own", F.last("_state", ignorenulls=True).over(so_far)).where("_kind = 0")

    latest = stacked.where("_slot = -1").groupBy("_key", "_period").agg(F.max_by("_state", F.when(F.col("_kind") == 1, F.col("_date"))).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("_key", "_period", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return own.join(carried, ["_key", "_period"], "left").select(
        "_row.*", *[F.coalesce(f"_own.{v}", F.when(F.col("_own").isNull(), F.col(f"_carried.{v}"))).alias(v) for v in values]
    )
