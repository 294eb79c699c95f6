"""Reports for readers outside the warehouse: exports in published order, and the buyer's view of each active project."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.functions.bands import risk_band
from deedline.functions.text import builder_key
from deedline.operators.latest import asc_nulls_last, nulls_first_desc, pick_per_key
from deedline.operators.presentation import in_written_order, numbered_as_written, sort_keys
from deedline.plans import builders, features, market, pricing
from deedline.sources import sinks

#: Columns of each report that fill the exported project_id, builder_name, locality, district and quarter.
BY_PROJECT = {"project_id": "project_id"}
BY_BUILDER = {"builder_name": "builder_name", "district": "district"}
BY_MARKET = {"locality": "locality", "district": "district", "quarter": "report_quarter"}
IDENTITY = {
    "builder_scorecard": BY_BUILDER, "builder_leaderboard": BY_BUILDER, "supply_demand": BY_MARKET, "market_health": BY_MARKET,
    "price_fairness": BY_PROJECT, "price_benchmark": BY_PROJECT, "delay_features": BY_PROJECT, "delay_features_standalone": BY_PROJECT,
}
IDENTITY_TYPES = {"project_id": "string", "builder_name": "string", "locality": "string", "district": "string", "quarter": "date"}


def standalone_reports(raw: dict[str, DataFrame], as_of=None) -> dict[str, DataFrame]:
    """The reports that are built from the raw tables alone."""
    projects, complaints, sales = raw["projects"], raw["complaints"], raw["transactions"]
    return {
        "builder_leaderboard": builders.builder_leaderboard(projects, complaints),
        "market_health": market.market_health(projects, sales),
        "price_benchmark": pricing.price_benchmark(projects, sales, as_of),
        "delay_features_standalone": features.delay_features_standalone(projects, complaints, sales),
    }


def export_reports(reports: dict[str, DataFrame], staged_projects: DataFrame, root: str) -> DataFrame:
    """Write each report to ``<root>/reports/<name>`` in its published order, and list their rows in that order.

    The files of a report, read in order of their names, hold its rows in
    order; their column ``place`` grows along it.
    """
    listed = []
    for name, report in reports.items():
        columns = report.columns
        if name == "delay_features":  # sorted by a date that isn't part of the report
            report = report.join(staged_projects.select("project_id", "registration_date"), "project_id")
        ordered = in_written_order(report.orderBy(*sort_keys(name)).select(*columns))
        written = numbered_as_written(report.sparkSession.read.parquet(sinks.write_table(ordered, f"{root}/reports/{name}").path))
        own = IDENTITY[name]
        listed.append(written.select(
            F.lit(name).alias("report"), "row_no",
            *[(F.col(own[c]) if c in own else F.lit(None)).cast(t).alias(c) for c, t in IDENTITY_TYPES.items()],
        ))
    return reduce(DataFrame.unionByName, listed)


def buyer_report(benchmark: DataFrame, scorecard: DataFrame, health: DataFrame, scores: DataFrame) -> DataFrame:
    """Each row of ``benchmark`` with its builder's record, its local market and its probability of delay.

    ``scores`` has ``project_id`` and ``delay_probability``. A builder or
    market without a record leaves nulls.
    """
    record = ["risk_tier", "on_time_pct", "avg_delay_months", "complaints_per_100_units"]
    card = features.scorecard_per_key(scorecard, columns=record)
    local = pick_per_key(
        health.where(F.col("locality").isNotNull()), ["locality"],
        [*nulls_first_desc("report_quarter"), *asc_nulls_last("district")], ["months_of_inventory", "market_health"],
    )
    joined = (
        benchmark.withColumn("builder_key", builder_key("builder_name"))
        .join(card, "builder_key", "left").join(local, "locality", "left").join(scores, "project_id", "left")
    )
    return joined.select(
        "project_id", "project_name", "builder_name", "locality", "district", "launch_quarter", "approved_units",
        "project_status", "expected_completion_date", F.col("risk_tier").alias("builder_risk_tier"), *record[1:],
        "months_of_inventory", "market_health", "launch_price_psf", "market_median_psf", "market_avg_psf", "market_p10_psf",
        "market_p90_psf", "comparable_txn_count", "price_premium_pct", "price_classification", "delay_probability",
        risk_band("delay_probability").alias("delay_risk_band"),
    )


def export_all(spark: SparkSession, raw: dict[str, DataFrame], marts: dict[str, sinks.Written], staged_projects: DataFrame, root: str, as_of=None) -> DataFrame:
    """Export the written marts and the standalone reports."""
    reports = {name: spark.read.parquet(written.path) for name, written in marts.items()} | standalone_reports(raw, as_of)
    return export_reports(reports, staged_projects, root)
