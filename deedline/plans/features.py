"""Delay label and the eleven model features per project."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions.dates import quarter_start
from deedline.functions.numbers import mean_rounded, ratio
from deedline.functions.text import builder_key
from deedline.operators.as_of import last_before
from deedline.operators.latest import asc_nulls_last, pick_per_key
from deedline.plans.builders import builder_delay_tier, builder_history, complaint_density, scorecard_history
from deedline.plans.market import latest_locality_snapshot
from deedline.plans.staging import outcome_columns

MODELLED_STATUSES = ("ongoing", "completed", "new_launch")

FEATURES = (
    "feat_approved_units", "feat_planned_duration_days", "feat_builder_avg_delay_days",
    "feat_builder_delay_rate_pct", "feat_builder_experience", "feat_complaints_per_100_units",
    "feat_builder_risk_tier", "feat_locality_inventory_months", "feat_locality_absorption_rate",
    "feat_oversupply_flag", "feat_approval_lag_days",
)

# Feature values used when a project's builder or locality has no record.
DEFAULTS = {
    "feat_builder_avg_delay_days": 0.0,
    "feat_builder_delay_rate_pct": 50.0,
    "feat_builder_experience": 0,
    "feat_complaints_per_100_units": 0.0,
    "feat_builder_risk_tier": 2,
    "feat_locality_inventory_months": 12.0,
    "feat_locality_absorption_rate": 50.0,
    "feat_oversupply_flag": 0,
}


def scorecard_per_key(scorecard: DataFrame, key: Sequence[str] = ("builder_key",), columns: Sequence[str] = ("complaints_per_100_units", "risk_tier")) -> DataFrame:
    """One scorecard row per key: most projects, then district, then name (ascending, nulls last)."""
    rank = [-F.col("total_projects"), *asc_nulls_last("district"), *asc_nulls_last("builder_name")]
    return pick_per_key(
        scorecard.filter(F.col("builder_key").isNotNull()), key, rank, columns,
    )


def delay_features(staged_projects: DataFrame, scorecard: DataFrame, supply_demand_rows: DataFrame) -> DataFrame:
    """Features from builder history, the scorecard and the locality's latest market state.

    A project's own outcome is part of its builder's history, so the history
    features leak the label; metrics computed on them are optimistic.
    """
    projects = outcome_columns(staged_projects.filter(F.col("project_status").isin(*MODELLED_STATUSES)))
    history = builder_history(staged_projects, key_col="builder_key").filter(F.col("builder_key").isNotNull())
    card = scorecard_per_key(scorecard)
    snap = latest_locality_snapshot(supply_demand_rows).filter(F.col("locality").isNotNull()).select(
        "locality", "months_of_inventory", "absorption_rate_pct", "oversupply_flag"
    )
    j = projects.join(history, "builder_key", "left").join(card, "builder_key", "left").join(snap, "locality", "left")
    return _features(j)


def _features(joined: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Label and features of projects joined with what is known about their builder and locality; ``extra`` columns stay."""
    d = DEFAULTS
    return joined.select(
        "project_id", "project_name", F.col("builder_name_raw").alias("builder_name"), "locality", "district",
        *extra, "expected_completion_date", "is_delayed",
        F.col("approved_units").cast("int").alias("feat_approved_units"),
        F.datediff("expected_completion_date", "registration_date").alias("feat_planned_duration_days"),
        F.coalesce("builder_avg_delay_days", F.lit(d["feat_builder_avg_delay_days"])).alias("feat_builder_avg_delay_days"),
        F.coalesce("builder_delay_rate_pct", F.lit(d["feat_builder_delay_rate_pct"])).alias("feat_builder_delay_rate_pct"),
        F.coalesce("historical_project_count", F.lit(0)).cast("bigint").alias("feat_builder_experience"),
        F.coalesce("complaints_per_100_units", F.lit(d["feat_complaints_per_100_units"])).alias("feat_complaints_per_100_units"),
        F.coalesce("risk_tier", F.lit(d["feat_builder_risk_tier"])).cast("int").alias("feat_builder_risk_tier"),
        F.coalesce("months_of_inventory", F.lit(d["feat_locality_inventory_months"])).alias("feat_locality_inventory_months"),
        F.coalesce("absorption_rate_pct", F.lit(d["feat_locality_absorption_rate"])).alias("feat_locality_absorption_rate"),
        F.coalesce(F.col("oversupply_flag").cast("int"), F.lit(0)).alias("feat_oversupply_flag"),
        F.lit(0).alias("feat_approval_lag_days"),
    )


def delay_features_no_leak(staged_projects: DataFrame, staged_complaints: DataFrame, supply_demand_rows: DataFrame) -> DataFrame:
    """The label and features that could be known on the day before a project was registered.

    Builder history counts the builder's other deliveries up to that day. The
    complaint rate and risk tier are those of the last quarter end before it,
    and the market state is that of an earlier quarter. What happened later
    changes no row.
    """
    key_known = F.col("builder_key").isNotNull()
    delivered = outcome_columns(staged_projects.where((F.col("project_status") == "completed") & key_known & F.col("actual_completion_date").isNotNull()))
    daily = delivered.groupBy("builder_key", F.col("actual_completion_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_done"), F.coalesce(F.sum("delay_days"), F.lit(0)).alias("_days"),
        F.count("delay_days").alias("_timed"), F.count_if(F.col("is_delayed") == 1).alias("_late"),
    )
    sums = ["_done", "_days", "_timed", "_late"]
    so_far = Window.partitionBy("builder_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    history = daily.select("builder_key", "_day", *[F.sum(c).over(so_far).alias(c) for c in sums])

    projects = outcome_columns(staged_projects.where(F.col("project_status").isin(*MODELLED_STATUSES)))
    known = last_before(projects, history, "builder_key", "registration_date", "_day", sums)
    # a project can be recorded as delivered before it was registered; its own outcome doesn't count
    own = F.coalesce((F.col("project_status") == "completed") & key_known & (F.col("actual_completion_date") < F.col("registration_date")), F.lit(False))
    own_share = {"_done": F.lit(1), "_days": F.coalesce("delay_days", F.lit(0)), "_timed": F.col("delay_days").isNotNull().cast("int"), "_late": F.coalesce((F.col("is_delayed") == 1).cast("int"), F.lit(0))}
    known = known.withColumns({c: F.col(c) - F.when(own, x).otherwise(0) for c, x in own_share.items()}).withColumns({
        "historical_project_count": F.col("_done"),
        "builder_avg_delay_days": mean_rounded("_days", "_timed", 0),
        "builder_delay_rate_pct": ratio("_late", "_done", 1, times=100),
        "_quarter": quarter_start("registration_date"),
    })

    last = staged_projects.agg(F.add_months(F.max("registration_date"), -3).alias("_last"))
    cards = scorecard_per_key(scorecard_history(staged_projects, staged_complaints, last), ("builder_key", "quarter_end"))
    cards = cards.withColumn("_quarter", F.date_add("quarter_end", 1)).drop("quarter_end")
    states = pick_per_key(
        supply_demand_rows.where("locality is not null and report_quarter is not null"), ["locality", "report_quarter"],
        asc_nulls_last("district"), ["months_of_inventory", "absorption_rate_pct", "oversupply_flag"],
    )
    joined = last_before(
        known.join(cards, ["builder_key", "_quarter"], "left"), states, "locality", "_quarter", "report_quarter",
        ["months_of_inventory", "absorption_rate_pct", "oversupply_flag"],
    )
    return _features(joined, ["registration_date"])


def delay_features_standalone(raw_projects: DataFrame, raw_complaints: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """The same label and features straight from the three raw tables, without the marts."""
    projects = outcome_columns(raw_projects.filter(
        F.col("project_status").isin(*MODELLED_STATUSES)
        & F.col("registration_date").isNotNull()
        & F.col("expected_completion_date").isNotNull()
    )).withColumn("builder_key", builder_key("builder_name"))
    history = builder_history(raw_projects).filter(F.col("builder_key").isNotNull())
    density = complaint_density(raw_complaints, raw_projects).filter(F.col("builder_key").isNotNull()).select(
        "builder_key", "complaints_per_100_units"
    )
    tier = builder_delay_tier(raw_projects).filter(F.col("builder_key").isNotNull()).select("builder_key", "risk_tier")
    activity = raw_sales.groupBy(F.trim("locality").alias("_loc")).agg(
        F.count("transaction_id").alias("_ids"), F.count(F.lit(1)).alias("_sales")
    ).filter(F.col("_loc").isNotNull())
    j = (
        projects.join(history, "builder_key", "left")
        .join(density, "builder_key", "left")
        .join(tier, "builder_key", "left")
        .join(activity, F.trim(projects["locality"]) == activity["_loc"], "left")
    )
    first_reg = projects.agg(F.min("registration_date").alias("_first_reg"))
    j = j.crossJoin(F.broadcast(first_reg))
    inventory = F.when((F.col("_sales") > 0) & (F.col("_ids") == 0), F.lit(18.0)).otherwise(F.lit(12.0))
    d = DEFAULTS
    return j.select(
        "project_id", "project_name", F.trim("builder_name").alias("builder_name"), "locality", "district",
        "registration_date", "expected_completion_date", "actual_completion_date", "project_status", "is_delayed",
        F.col("approved_units").cast("int").alias("feat_approved_units"),
        F.datediff("expected_completion_date", "registration_date").alias("feat_planned_duration_days"),
        F.coalesce("builder_avg_delay_days", F.lit(0.0)).alias("feat_builder_avg_delay_days"),
        F.coalesce("builder_delay_rate_pct", F.lit(d["feat_builder_delay_rate_pct"])).alias("feat_builder_delay_rate_pct"),
        F.coalesce("historical_project_count", F.lit(0)).cast("bigint").alias("feat_builder_experience"),
        F.coalesce("complaints_per_100_units", F.lit(0.0)).alias("feat_complaints_per_100_units"),
        F.coalesce("risk_tier", F.lit(d["feat_builder_risk_tier"])).cast("int").alias("feat_builder_risk_tier"),
        inventory.alias("feat_locality_inventory_months"),
        F.lit(d["feat_locality_absorption_rate"]).alias("feat_locality_absorption_rate"),
        F.lit(0).alias("feat_oversupply_flag"),
        F.datediff("registration_date", "_first_reg").alias("feat_approval_lag_days"),
    )


def encode_risk_tier(features: DataFrame) -> DataFrame:
    """One-hot indicators tier_1 … tier_4 of the builder risk tier (all 0 outside 1-4)."""
    t = F.col("feat_builder_risk_tier")
    return features.select(
        "project_id", *[F.coalesce((t == k).cast("int"), F.lit(0)).alias(f"tier_{k}") for k in range(1, 5)]
    )
