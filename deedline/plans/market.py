"""Quarterly supply against demand per locality.

Supply and demand are aggregated per locality and quarter first; the full
outer join and the rolling windows then run on these small quarterly rows,
never on raw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions.bands import market_health as health_band
from deedline.functions.dates import quarter_start
from deedline.functions.numbers import ratio
from deedline.operators.calendar import quarters_between
from deedline.operators.latest import asc_nulls_last, nulls_first_desc, pick_per_key
from deedline.operators.percentiles import paise_to_rupees, percentile_paise

# District given to localities seen only in sales (the registry's home district).
DEFAULT_DISTRICT = "Hyderabad"

MEASURES = ("units_approved", "projects_launched", "units_sold", "median_price_per_sqft", "total_transaction_value_inr")


def supply_by_quarter(staged_projects: DataFrame) -> DataFrame:
    """Units approved and projects launched per locality, district and quarter."""
    return staged_projects.groupBy(
        "locality", "district", quarter_start("registration_date").alias("supply_quarter")
    ).agg(
        F.sum("approved_units").cast("bigint").alias("units_approved"),
        F.count(F.lit(1)).alias("projects_launched"),
    )


def _demand(sales: DataFrame, quarter_col: str, out_quarter: str, id_col: str = "transaction_id") -> DataFrame:
    return sales.groupBy("locality", F.col(quarter_col).alias(out_quarter)).agg(
        F.count(id_col).alias("units_sold"),
        paise_to_rupees(percentile_paise("price_per_sqft", 0.5), 0).alias("median_price_per_sqft"),
        F.sum("total_price_inr").alias("total_transaction_value_inr"),
    )


def demand_by_quarter(staged_sales: DataFrame) -> DataFrame:
    """Sales per locality and quarter: count of ids, median unit price (0 places), value."""
    return _demand(staged_sales, "registration_quarter", "demand_quarter")


def _join_supply_demand(supply: DataFrame, demand: DataFrame, default_district: str) -> DataFrame:
    s = supply.withColumnRenamed("supply_quarter", "_q").alias("s")
    d = demand.withColumnRenamed("demand_quarter", "_q").alias("d")
    j = s.join(d, (F.col("s.locality") == F.col("d.locality")) & (F.col("s._q") == F.col("d._q")), "full")
    return j.select(
        F.coalesce("s.locality", "d.locality").alias("locality"),
        F.coalesce(F.col("s.district"), F.lit(default_district)).alias("district"),
        F.coalesce("s._q", "d._q").alias("report_quarter"),
        F.coalesce("s.units_approved", F.lit(0)).cast("bigint").alias("units_approved"),
        F.coalesce("s.projects_launched", F.lit(0)).cast("bigint").alias("projects_launched"),
        F.coalesce("d.units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("d.median_price_per_sqft", F.lit(0.0)).alias("median_price_per_sqft"),
        F.coalesce("d.total_transaction_value_inr", F.lit(0).cast("decimal(26,2)")).alias("total_transaction_value_inr"),
    )


def _windowed(df: DataFrame, window) -> DataFrame:
    four = window.rowsBetween(-3, 0)
    df = df.withColumns({
        "rolling_4q_supply": F.sum("units_approved").over(four).cast("bigint"),
        "rolling_4q_demand": F.sum("units_sold").over(four).cast("bigint"),
        "prev_q_units_sold": F.lag("units_sold", 1).over(window).cast("bigint"),
    })
    inventory = ratio("rolling_4q_supply", "rolling_4q_demand", 1, times=4)
    return df.withColumns({
        "absorption_rate_pct": ratio("rolling_4q_demand", "rolling_4q_supply", 1, times=100),
        "months_of_inventory": inventory,
        "qoq_demand_growth_pct": ratio(F.col("units_sold") - F.col("prev_q_units_sold"), "prev_q_units_sold", 1, 100),
    }).withColumn("oversupply_flag", F.coalesce(F.col("months_of_inventory") > 18, F.lit(False)))


OUTPUT = (
    "locality", "district", "report_quarter", "units_approved", "projects_launched", "units_sold",
    "median_price_per_sqft", "total_transaction_value_inr", "rolling_4q_supply", "rolling_4q_demand",
    "prev_q_units_sold", "absorption_rate_pct", "months_of_inventory", "qoq_demand_growth_pct", "oversupply_flag",
)


def supply_demand(staged_projects: DataFrame, staged_sales: DataFrame, default_district: str = DEFAULT_DISTRICT) -> DataFrame:
    """Rolling four-row supply and demand, absorption, inventory, growth and oversupply.

    Frames count rows, so they span gaps between observed quarters; a
    locality in two districts repeats its sales in both rows.
    """
    return supply_against_demand(supply_by_quarter(staged_projects), demand_by_quarter(staged_sales), default_district)


def supply_against_demand(supply: DataFrame, demand: DataFrame, default_district: str = DEFAULT_DISTRICT) -> DataFrame:
    """``supply_demand`` from its quarterly sums; each row depends on its own locality alone."""
    joined = _join_supply_demand(supply, demand, default_district)
    w = Window.partitionBy("locality").orderBy(
        F.col("report_quarter").asc_nulls_last(), F.col("district").asc_nulls_last()
    )
    return _windowed(joined, w).select(*OUTPUT)


def supply_demand_gap_filled(
    staged_projects: DataFrame, staged_sales: DataFrame, default_district: str = DEFAULT_DISTRICT
) -> DataFrame:
    """As supply_demand, with every calendar quarter of each locality and district present.

    A quarter without supply in a district still shows the locality's sales,
    since each district of a locality repeats them. Supply without a district
    counts towards the default one.
    """
    joined = _join_supply_demand(
        supply_by_quarter(staged_projects), demand_by_quarter(staged_sales), default_district
    ).filter(F.col("report_quarter").isNotNull() & F.col("locality").isNotNull())
    sold = ("units_sold", "median_price_per_sqft", "total_transaction_value_inr")
    observed = joined.groupBy("locality", "district", "report_quarter").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("units_approved", "projects_launched")],
        *[F.max(c).alias(c) for c in sold],
    )
    w = Window.partitionBy("locality", "district").orderBy("report_quarter")
    # each observed quarter stands for itself and for the empty ones up to the next
    until = F.coalesce(F.add_months(F.lead("report_quarter").over(w), -3), F.col("report_quarter"))
    spread = observed.withColumn("_until", until).select(
        "locality", "district", "units_approved", "projects_launched", *sold,
        F.posexplode(quarters_between(F.col("report_quarter"), F.col("_until"))).alias("_added", "report_quarter"),
    )
    same_sales = Window.partitionBy("locality", "report_quarter")
    filled = spread.select(
        "locality", "district", "report_quarter",
        *[F.when(F.col("_added") == 0, F.col(c)).otherwise(0).cast("bigint").alias(c) for c in ("units_approved", "projects_launched")],
        *[F.coalesce(F.max(F.when(F.col("_added") == 0, F.col(c))).over(same_sales), F.lit(0).cast(t)).alias(c)
          for c, t in zip(sold, ("bigint", "double", "decimal(26,2)"))],
    )
    return _windowed(filled, w).select(*OUTPUT)


def market_health(
    raw_projects: DataFrame, raw_sales: DataFrame, default_district: str = DEFAULT_DISTRICT,
    min_psf=500, max_psf=100000,
) -> DataFrame:
    """Supply and demand report from the raw tables: trimmed localities, value in crores, health band."""
    projects = raw_projects.filter(F.col("registration_date").isNotNull()).select(
        F.trim("locality").alias("locality"), "district",
        F.col("approved_units"), "registration_date",
    )
    supply = projects.groupBy(
        "locality", "district", quarter_start("registration_date").alias("supply_quarter")
    ).agg(
        F.coalesce(F.sum("approved_units"), F.lit(0)).cast("bigint").alias("units_approved"),
        F.count(F.lit(1)).alias("projects_launched"),
    )
    sales = raw_sales.filter(
        F.col("registration_date").isNotNull() & F.col("price_per_sqft").between(min_psf, max_psf)
    ).select(
        F.trim("locality").alias("locality"), quarter_start("registration_date").alias("_q"),
        "transaction_id", "price_per_sqft", "total_price_inr",
    )
    demand = _demand(sales, "_q", "demand_quarter")
    joined = _join_supply_demand(supply, demand, default_district)
    w = Window.partitionBy("locality").orderBy(
        F.col("report_quarter").asc_nulls_last(), F.col("district").asc_nulls_last()
    )
    out = _windowed(joined, w)
    return out.select(
        "locality", "district", "report_quarter", "units_approved", "units_sold",
        F.col("median_price_per_sqft").alias("median_price_psf"),
        ratio("total_transaction_value_inr", F.lit(10_000_000), 2, operand="decimal(26,2)").alias("total_txn_value_cr"),
        "rolling_4q_supply", "rolling_4q_demand", "absorption_rate_pct", "months_of_inventory",
        "qoq_demand_growth_pct", "oversupply_flag",
        health_band("months_of_inventory").alias("market_health"),
    )


def locality_price_stats(staged_sales: DataFrame) -> DataFrame:
    """Median (exact, unrounded), count, mean, minimum and maximum unit price per locality and quarter."""
    return staged_sales.groupBy("locality", "registration_quarter").agg(
        paise_to_rupees(percentile_paise("price_per_sqft", 0.5)).alias("median_price_per_sqft"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg(F.col("price_per_sqft").cast("double")).alias("avg_price_per_sqft"),
        F.min("price_per_sqft").alias("min_price_per_sqft"),
        F.max("price_per_sqft").alias("max_price_per_sqft"),
    )


def latest_locality_snapshot(supply_demand_rows: DataFrame) -> DataFrame:
    """Per locality, its latest row (a null quarter counts as latest, then district ascending)."""
    rank = [*nulls_first_desc("report_quarter"), *asc_nulls_last("district")]
    return pick_per_key(
        supply_demand_rows, ["locality"], rank,
        ["report_quarter", "district", "months_of_inventory", "absorption_rate_pct", "oversupply_flag"],
    ).select("locality", "report_quarter", "district", "months_of_inventory", "absorption_rate_pct", "oversupply_flag")
