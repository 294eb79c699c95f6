"""Declared data checks over raw tables, staging views and marts.

The rows of a table are counted per key once, which answers its uniqueness and
not-null checks together. A failing check is reported, never raised.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The declared checks: (table, column, check). Accepted values apply to the risk tier.
DECLARED_CHECKS = (
    ("raw_projects", "project_id", "not_null"), ("raw_projects", "project_id", "unique"),
    ("raw_projects", "builder_name", "not_null"), ("raw_projects", "registration_date", "not_null"),
    ("raw_complaints", "complaint_id", "not_null"), ("raw_complaints", "complaint_id", "unique"),
    ("raw_transactions", "transaction_id", "not_null"),
    ("stg_projects", "project_id", "not_null"), ("stg_projects", "project_id", "unique"),
    ("stg_projects", "builder_name_raw", "not_null"), ("stg_projects", "registration_date", "not_null"),
    ("stg_builders", "builder_id", "not_null"), ("stg_builders", "builder_id", "unique"),
    ("stg_builders", "builder_key", "not_null"), ("stg_builders", "builder_key", "unique"),
    ("stg_complaints", "complaint_id", "not_null"), ("stg_complaints", "complaint_id", "unique"),
    ("stg_transactions", "transaction_id", "not_null"), ("stg_transactions", "transaction_id", "unique"),
    ("stg_transactions", "price_per_sqft", "not_null"),
    ("builder_scorecard", "builder_key", "not_null"), ("builder_scorecard", "builder_key", "unique"),
    ("builder_scorecard", "risk_tier", "accepted_values"),
    ("supply_demand", "locality", "not_null"), ("supply_demand", "report_quarter", "not_null"),
    ("price_fairness", "project_id", "not_null"), ("price_fairness", "project_id", "unique"),
    ("price_fairness", "market_median_per_sqft", "not_null"),
    ("delay_features", "project_id", "not_null"), ("delay_features", "project_id", "unique"),
)

ACCEPTED_RISK_TIERS = (1, 2, 3, 4)


def _result(table: str, column: str, check: str, failures: Column, duplicate_rows: Column | None = None) -> Column:
    """One row of the report; sums over an empty table are null and count as 0."""
    duplicates = F.lit(None) if duplicate_rows is None else F.coalesce(duplicate_rows, F.lit(0))
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
        F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"), duplicates.cast("bigint").alias("duplicate_rows"),
    )


def _rows(counts: DataFrame, results: list[Column]) -> DataFrame:
    return counts.agg(F.array(*results).alias("_all")).select(F.inline("_all"))


def key_failures(table: str, df: DataFrame, key: str, not_null: Sequence[str]) -> DataFrame:
    """Duplicates of ``key`` and nulls of ``not_null``, both from the rows counted per key value.

    A uniqueness check counts the values seen more than once, and the rows that carry them.
    """
    groups = df.groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in not_null]
    )
    repeated = F.col("_key").isNotNull() & (F.col("_n") > 1)
    unique = _result(table, key, "unique", F.count_if(repeated), F.sum(F.when(repeated, F.col("_n"))))
    return _rows(groups, [unique, *[_result(table, c, "not_null", F.sum(f"_null_{c}")) for c in not_null]])


def accepted_value_failures(df: DataFrame, column: str = "risk_tier", accepted=ACCEPTED_RISK_TIERS) -> DataFrame:
    """Per distinct non-null value outside ``accepted``, its row count."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*accepted)).groupBy(column).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records")
    )


def run_checks(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """Evaluate every check; columns table_name, column_name, check_name, failures, duplicate_rows, passed.

    The not-null checks of a table share the pass of its first uniqueness check.
    """
    by_table: dict[str, dict[str, list[str]]] = {}
    for table, column, check in checks:
        by_table.setdefault(table, {}).setdefault(check, []).append(column)
    parts = []
    for table, columns in by_table.items():
        df, not_null = tables[table], columns.get("not_null", [])
        for key in columns.get("unique", []):
            parts.append(key_failures(table, df, key, not_null))
            not_null = []
        if not_null:
            parts.append(_rows(df, [_result(table, c, "not_null", F.count_if(F.col(c).isNull())) for c in not_null]))
        for column in columns.get("accepted_values", []):
            bad = accepted_value_failures(df, column)
            parts.append(_rows(bad, [_result(table, column, "accepted_values", F.count(F.lit(1)))]))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    return run_checks(tables).select("table_name", "column_name", "check_name", "failures", "passed")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    checks = [c for c in DECLARED_CHECKS if c[2] == "not_null"]
    return run_checks(tables, checks).select("table_name", "column_name", "failures")


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    checks = [c for c in DECLARED_CHECKS if c[2] == "unique"]
    return run_checks(tables, checks).select("table_name", "column_name", "failures", "duplicate_rows")
