"""Presentation order of the published reports.

Sorting is applied only when a report is shown or exported; the marts
themselves are unordered tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Report → sort keys as (column, direction); nulls come last, and the report's key columns settle ties.
REPORT_ORDER = {
    "builder_scorecard": [("avg_delay_days", "desc"), ("builder_key", "asc"), ("builder_name", "asc"), ("district", "asc")],
    "builder_leaderboard": [("overall_rank", "asc"), ("builder_name", "asc"), ("district", "asc")],
    "supply_demand": [("locality", "asc"), ("report_quarter", "asc"), ("district", "asc")],
    "market_health": [("locality", "asc"), ("report_quarter", "asc"), ("district", "asc")],
    "price_fairness": [("premium_over_market_pct", "desc"), ("project_id", "asc")],
    "price_benchmark": [("launch_quarter", "desc"), ("locality", "asc"), ("project_id", "asc")],
    "delay_features": [("registration_date", "desc"), ("project_id", "asc")],
    "delay_features_standalone": [("registration_date", "desc"), ("project_id", "asc")],
    "builder_table": [("risk_tier", "desc"), ("builder_name", "asc"), ("district", "asc")],
}


def sort_keys(report: str) -> list[Column]:
    """The published order of a report."""
    return [F.col(c).desc_nulls_last() if way == "desc" else F.col(c).asc_nulls_last() for c, way in REPORT_ORDER[report]]


def ordered(df: DataFrame, report: str) -> DataFrame:
    """``df`` sorted in the published order of ``report`` (a global sort, range-partitioned by Spark)."""
    return df.orderBy(*sort_keys(report))


#: Bits of ``place`` that count rows within a task; the task's number stands above them.
ROW_BITS = 33


def in_written_order(sorted_rows: DataFrame) -> DataFrame:
    """Add ``place``, which grows along the sorted rows but has gaps between tasks. Write the result before numbering it."""
    return sorted_rows.withColumn("place", F.monotonically_increasing_id())


def numbered_as_written(written: DataFrame) -> DataFrame:
    """Replace ``place`` by ``row_no``, from 1 without gaps: rows are only counted for each task that wrote them."""
    task = F.shiftright("place", ROW_BITS)
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = written.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.col("place").bitwiseAND((1 << ROW_BITS) - 1)
    return written.join(F.broadcast(before), task == F.col("_task")).withColumn(
        "row_no", F.col("_before") + within + 1
    ).drop("place", "_task", "_before")


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """First ``k`` rows in ``order``; Spark plans a bounded per-partition top-k, then one merge."""
    return df.orderBy(*order).limit(k)
