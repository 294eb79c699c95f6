"""Staging views over the raw tables: filters, casts and join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.functions.dates import day_diff, quarter_start
from deedline.functions.text import builder_key
from deedline.operators.ranking import row_number


def stg_projects(raw_projects: DataFrame) -> DataFrame:
    """Dated projects with a builder join key and zero-filled units."""
    return raw_projects.filter(
        F.col("project_id").isNotNull() & F.col("registration_date").isNotNull()
    ).select(
        "project_id", "project_name",
        F.col("builder_name").alias("builder_name_raw"),
        builder_key("builder_name").alias("builder_key"),
        "district", "locality", "project_type",
        F.coalesce(F.col("approved_units"), F.lit(0)).cast("int").alias("approved_units"),
        "registration_date", "expected_completion_date", "actual_completion_date", "project_status",
    )


def stg_complaints(raw_complaints: DataFrame) -> DataFrame:
    """Complaints with the builder join key; status keeps its landed spelling."""
    return raw_complaints.filter(F.col("complaint_id").isNotNull()).select(
        "complaint_id", "builder_name",
        builder_key("builder_name").alias("builder_key"),
        "project_name", "complaint_category", "complaint_date", "resolution_status",
        F.col("days_to_resolution").cast("int").alias("days_to_resolution"),
    )


def stg_transactions(raw_transactions: DataFrame, min_psf=500, max_psf=100000, keep=()) -> DataFrame:
    """Sales with a quarter column and a plausible unit price; undated rows stay. ``keep`` names columns to pass on."""
    tid = F.col("transaction_id")
    if "registration_doc_no" in raw_transactions.columns:
        tid = F.coalesce(tid, F.col("registration_doc_no"))
    return raw_transactions.filter(
        F.col("price_per_sqft").isNotNull() & F.col("price_per_sqft").between(min_psf, max_psf)
    ).select(
        tid.alias("transaction_id"), "locality", "district", "registration_date",
        quarter_start("registration_date").alias("registration_quarter"),
        "area_sqft", "total_price_inr", "price_per_sqft", "property_type", *keep,
    )


def stg_builders(staged_projects: DataFrame) -> DataFrame:
    """Distinct (key, name, district) with a surrogate number in key, name, district order."""
    distinct = staged_projects.select(
        "builder_key", F.col("builder_name_raw").alias("builder_name"), "district"
    ).distinct()
    return row_number(distinct, ["builder_key", "builder_name", "district"], "builder_id").select(
        F.col("builder_id").cast("bigint"), "builder_key", "builder_name", "district"
    )


def outcome_columns(df: DataFrame) -> DataFrame:
    """Add delay_days, delivered_on_time and the 0/1 is_delayed label."""
    act, exp = F.col("actual_completion_date"), F.col("expected_completion_date")
    return df.withColumns({
        "delay_days": day_diff(act, exp),
        "delivered_on_time": F.coalesce(act <= exp, F.lit(False)),
        "is_delayed": F.when(act > exp, 1).when(act <= exp, 0).cast("int"),
    })


def project_outcomes(staged_projects: DataFrame) -> DataFrame:
    return outcome_columns(staged_projects).select(
        "project_id", "builder_key", "delay_days", "delivered_on_time", "is_delayed"
    )


# Project cohorts by normalised status.
COHORTS = {
    "completed": ("completed",),
    "active": ("ongoing", "new_launch"),
    "modellable": ("ongoing", "completed", "new_launch"),
}


def project_cohort(projects: DataFrame, cohort: str) -> DataFrame:
    """Projects of one cohort: completed, active (ongoing or new launch) or modellable (both)."""
    return projects.filter(F.col("project_status").isin(*COHORTS[cohort]))
