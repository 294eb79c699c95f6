"""Recent sales corrected for deeds that land late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions.dates import as_of_day, open_quarter
from deedline.plans.cleaning import clean_transactions
from deedline.plans.staging import stg_transactions


def _number(date: Column | str) -> Column:
    """Quarters since year 0."""
    return F.year(date) * 4 + F.quarter(date)


def _growth_still_to_come(counts: DataFrame) -> DataFrame:
    """Per ``_age``, the factor by which the known sales of a quarter of that age will still grow.

    The growth from each age to the next is taken over all quarters that have
    reached the next one. The table has one row for each age in quarters.
    """
    by_age = counts.groupBy("_lag", "_age").agg(F.sum("_n").alias("_n")).where("_age > 0")
    steps = by_age.select("_lag", "_n", F.explode(F.sequence(F.lit(0), F.col("_age") - 1)).alias("_age"))
    known = lambda age: F.sum(F.when(F.col("_lag") <= age, F.col("_n")).otherwise(0))
    growth = steps.groupBy("_age").agg(known(F.col("_age")).alias("_before"), known(F.col("_age") + 1).alias("_after"))
    step = F.when(F.col("_before") > 0, F.col("_after") / F.col("_before")).otherwise(1.0)
    return growth.withColumn("_step", step).select(
        "_age", F.product("_step").over(Window.partitionBy().orderBy(F.desc("_age"))).alias("_factor")
    )


def sales_nowcast(deeds: DataFrame, as_of=None) -> DataFrame:
    """Sales per locality and finished quarter up to ``as_of`` (default: today), as known by then and as expected in the end.

    A deed is known from the arrival of the line that is loaded for it. Lines
    that land after the last finished quarter change no row.
    """
    sales = stg_transactions(clean_transactions(deeds, keep=["landed_at"]), keep=["landed_at"])
    last = _number(F.add_months(open_quarter(as_of_day(as_of)), -3))
    sold = _number("registration_quarter")
    counts = sales.where(F.col("registration_quarter").isNotNull()).groupBy(
        "locality", F.col("registration_quarter").alias("quarter"), (last - sold).alias("_age"),
        F.greatest(_number("landed_at") - sold, F.lit(0)).alias("_lag"),
    ).agg(F.count(F.lit(1)).alias("_n")).where("_lag <= _age")

    known = counts.groupBy("locality", "quarter", "_age").agg(F.sum("_n").alias("units_known"))
    expected = known.join(_growth_still_to_come(counts), "_age", "left").withColumn(
        "units_expected", F.col("units_known") * F.coalesce("_factor", F.lit(1.0))
    )
    along = Window.partitionBy("locality").orderBy("quarter")
    previous = F.when(F.lag("quarter").over(along) == F.add_months("quarter", -3), F.lag("units_expected").over(along))
    return expected.select(
        "locality", "quarter", F.col("_age").cast("int").alias("age"), "units_known", "units_expected",
        (100 * (F.col("units_expected") / previous - 1)).alias("growth_pct"),
    )
