"""Dashboard cards and the datasets behind each visual.

Every card is a single global aggregate (partial aggregation on each
partition, one tiny final merge); every visual dataset is a grouped
aggregate or a projection of a mart.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions.bands import TIER_LABELS, heatmap_band, label_of
from deedline.functions.text import builder_key
from deedline.operators.presentation import ordered, top_k


def _share(part, whole):
    """100 × part ÷ whole as an unrounded double; 0 when whole is 0."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(F.lit(100.0) * part / whole)


def _total(c) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _mean(c) -> Column:
    return F.avg(c).cast("double")


def _distinct(c, where=None) -> Column:
    """Distinct values, null being one of them, of the rows that ``where`` holds for."""
    value = F.coalesce(F.col(c), F.lit("\u0000null"))
    return F.count_distinct(value if where is None else F.when(where, value))


def _rows() -> Column:
    return F.count(F.lit(1))


def _overview_cards() -> tuple[dict[str, Column], dict[str, Column], dict[str, Column]]:
    """Cards of the price, builder and market tables on the overview page."""
    return (
        {"total_projects": _rows()},
        {"total_builders": _distinct("builder_key"), "avg_delay_days": _mean("avg_delay_days")},
        {"total_transactions": _total("units_sold")},
    )


def _builder_cards() -> dict[str, Column]:
    return {
        "avg_delay_months": _mean("avg_delay_months"),
        "avg_on_time_pct": _mean("on_time_pct"),
        "avg_complaint_rate": _mean("complaints_per_100_units"),
        "critical_builders": F.count_if(F.col("risk_tier") == 4),
        "high_risk_builders": F.count_if(F.col("risk_tier").isin(3, 4)),
    }


def _market_cards() -> dict[str, Column]:
    supply, demand = _total("units_approved"), _total("units_sold")
    return {
        "total_inventory_months": _mean("months_of_inventory"),
        "avg_absorption_rate": _mean("absorption_rate_pct"),
        "oversupplied_localities": _distinct("locality", where=F.col("oversupply_flag")),
        "total_supply": supply,
        "total_demand": demand,
        "supply_demand_ratio": F.when(demand == 0, F.lit(0.0)).otherwise(supply.cast("double") / demand),
    }


def _pricing_cards() -> dict[str, Column]:
    overpriced = F.count_if("overpriced_flag")
    return {
        "overpriced_count": overpriced,
        "overpriced_pct": _share(overpriced, _rows()),
        "avg_premium_pct": _mean("premium_over_market_pct"),
        "avg_launch_price": _mean("launch_price_per_sqft"),
        "avg_market_price": _mean("market_median_per_sqft"),
    }


def _delay_cards() -> dict[str, Column]:
    delayed = F.count_if(F.col("is_delayed") == 1)
    return {
        "delayed_projects": delayed,
        "delay_rate": _share(delayed, _rows()),
        "avg_builder_experience": _mean("feat_builder_experience"),
        "avg_planned_duration": _mean("feat_planned_duration_days"),
    }


def _cards(mart: DataFrame, cards: dict[str, Column]) -> DataFrame:
    return mart.agg(*[card.alias(name) for name, card in cards.items()])


def kpi_overview(fairness: DataFrame, scorecard: DataFrame, supply_demand_rows: DataFrame) -> DataFrame:
    projects, builders, sales = map(_cards, (fairness, scorecard, supply_demand_rows), _overview_cards())
    return projects.crossJoin(builders).crossJoin(sales).select(
        "total_projects", "total_builders", "total_transactions", "avg_delay_days"
    )


def kpi_builders(scorecard: DataFrame) -> DataFrame:
    return _cards(scorecard, _builder_cards())


def kpi_market(supply_demand_rows: DataFrame) -> DataFrame:
    return _cards(supply_demand_rows, _market_cards())


def kpi_pricing(fairness: DataFrame) -> DataFrame:
    return _cards(fairness, _pricing_cards())


def kpi_delay(features: DataFrame) -> DataFrame:
    return _cards(features, _delay_cards())


SLICERS = ("district", "locality", "builder_key")


def _sliced(mart: DataFrame, cards: dict[str, Column], filters: Mapping[str, Iterable]) -> DataFrame:
    """The cards of one table for all its rows and for each value of each slicer that it has."""
    for column, allowed in filters.items():
        if column in mart.columns:
            mart = mart.filter(F.col(column).isin(*allowed))
    choices = [F.struct(F.lit("all").alias("slicer"), F.lit(None).cast("string").alias("slicer_value"))]
    choices += [F.struct(F.lit(s).alias("slicer"), F.col(s).alias("slicer_value")) for s in SLICERS if s in mart.columns]
    measures = F.array(*[F.struct(F.lit(n).alias("measure"), c.cast("double").alias("value")) for n, c in cards.items()])
    by_value = mart.select("*", F.inline(F.array(*choices))).groupBy("slicer", "slicer_value").agg(measures.alias("_m"))
    # a table without rows still shows its cards under "all"
    blank = mart.limit(0).agg(measures.alias("_m")).select(choices[0].alias("_choice"), "_m").select("_choice.*", "_m")
    shown = by_value.withColumn("_real", F.lit(1)).unionByName(blank.withColumn("_real", F.lit(0)))
    return shown.groupBy("slicer", "slicer_value").agg(F.max_by("_m", "_real").alias("_m")).select(
        "slicer", "slicer_value", F.inline("_m")
    )


def kpi_by_slicer(scorecard: DataFrame, supply_demand_rows: DataFrame, fairness: DataFrame, features: DataFrame,
                  filters: Mapping[str, Iterable] | None = None) -> DataFrame:
    """Every dashboard card, for all rows and per district, locality and builder.

    ``filters`` maps columns to allowed values and applies to each table that has the column.
    """
    projects, builders, sales = _overview_cards()
    parts = [
        (scorecard, builders | _builder_cards()),
        (supply_demand_rows, sales | _market_cards()),
        (fairness, projects | _pricing_cards()),
        (features.withColumn("builder_key", builder_key("builder_name")), _delay_cards()),
    ]
    return reduce(DataFrame.unionByName, [_sliced(mart, cards, filters or {}) for mart, cards in parts])


def projects_by_locality(fairness: DataFrame) -> DataFrame:
    return fairness.groupBy("locality").agg(F.count(F.lit(1)).cast("bigint").alias("project_count"))


def status_distribution(fairness: DataFrame) -> DataFrame:
    counts = fairness.groupBy("project_status").agg(F.count(F.lit(1)).alias("project_count"))
    total = fairness.agg(F.count(F.lit(1)).alias("_all"))
    return counts.crossJoin(F.broadcast(total)).select(
        "project_status", F.col("project_count").cast("bigint"),
        (F.lit(100.0) * F.col("project_count") / F.col("_all")).alias("share_pct"),
    )


def registration_trend(fairness: DataFrame, grain: str = "quarter") -> DataFrame:
    """Projects per period with an ordinary least-squares trend over the periods present."""
    if grain not in ("quarter", "month"):
        raise ValueError("grain must be 'quarter' or 'month'")
    months = 3 if grain == "quarter" else 1
    counts = fairness.filter(F.col("registration_date").isNotNull()).groupBy(
        F.trunc("registration_date", grain).alias("period_start")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("project_count"))
    first = counts.agg(F.min("period_start").alias("_p0"))
    x = F.floor(F.months_between("period_start", "_p0") / months)
    pts = counts.crossJoin(F.broadcast(first)).withColumn("_x", x.cast("double"))
    fit = pts.agg(
        F.regr_slope(F.col("project_count").cast("double"), "_x").alias("_b"),
        F.regr_intercept(F.col("project_count").cast("double"), "_x").alias("_a"),
        F.avg(F.col("project_count").cast("double")).alias("_mean"),
    )
    return pts.crossJoin(F.broadcast(fit)).select(
        "period_start", "project_count",
        F.when(F.col("_b").isNull(), F.col("_mean")).otherwise(F.col("_a") + F.col("_b") * F.col("_x")).alias("trend_count"),
    )


def cross_filter_builders(scorecard: DataFrame, features: DataFrame, tiers: Iterable[int] = (4,)) -> DataFrame:
    """Feature rows whose builder (by normalised name) is selected on the scorecard by tier."""
    keys = scorecard.filter(F.col("risk_tier").isin(*list(tiers)) & F.col("builder_key").isNotNull()).select(
        "builder_key"
    ).distinct()
    derived = features.withColumn("_key", F.lower(F.trim("builder_name")))
    return derived.join(keys, derived["_key"] == keys["builder_key"], "left_semi").drop("_key")


def risk_tier_by_district(scorecard: DataFrame) -> DataFrame:
    return scorecard.groupBy("district", "risk_tier").agg(F.count(F.lit(1)).cast("bigint").alias("builder_count")).select(
        "district", "risk_tier", label_of("risk_tier", TIER_LABELS).alias("tier_label"), "builder_count"
    )


def _top(df: DataFrame, order, k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with rank_no 1..k (Spark plans a bounded top-k)."""
    top = top_k(df, order, k)
    w = Window.orderBy(*order)
    return top.withColumn("rank_no", F.row_number().over(w).cast("int"))


def top_delayed_builders(scorecard: DataFrame, k: int = 10) -> DataFrame:
    rows = scorecard.filter(F.col("avg_delay_months").isNotNull())
    order = [F.col("avg_delay_months").desc(), *[F.col(c).asc_nulls_last() for c in ("builder_key", "builder_name", "district")]]
    return _top(rows, order, k).select("rank_no", "builder_key", "builder_name", "district", "avg_delay_months")


def builder_table(scorecard: DataFrame) -> DataFrame:
    return ordered(scorecard.select(
        "builder_name", "district", "total_projects", "total_units", "avg_delay_months", "on_time_pct",
        "complaints_per_100_units", "risk_tier",
    ), "builder_table")


def supply_vs_demand(supply_demand_rows: DataFrame, localities: Iterable[str] | None = None) -> DataFrame:
    rows = supply_demand_rows
    if localities is not None:
        rows = rows.filter(F.col("locality").isin(*list(localities)))
    return rows.groupBy("report_quarter").agg(
        F.sum("units_approved").cast("bigint").alias("units_approved"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
    )


def absorption_trend(supply_demand_rows: DataFrame) -> DataFrame:
    return supply_demand_rows.groupBy("locality", "report_quarter").agg(
        F.avg("absorption_rate_pct").cast("double").alias("avg_absorption_rate_pct")
    )


def inventory_heatmap(supply_demand_rows: DataFrame) -> DataFrame:
    cells = supply_demand_rows.groupBy("locality", "report_quarter").agg(
        F.avg("months_of_inventory").cast("double").alias("avg_months_of_inventory")
    )
    return cells.withColumn("band", heatmap_band("avg_months_of_inventory"))


def price_scatter(fairness: DataFrame) -> DataFrame:
    return fairness.select(
        "project_id", "project_name", "builder_name", "locality", "market_median_per_sqft",
        "launch_price_per_sqft", "overpriced_flag", "approved_units", "premium_over_market_pct",
    )


def top_overpriced(fairness: DataFrame, k: int = 15) -> DataFrame:
    rows = fairness.filter(F.col("overpriced_flag"))
    order = [F.col("premium_over_market_pct").desc_nulls_last(), F.col("project_id").asc()]
    return _top(rows, order, k).select("rank_no", "project_id", "project_name", "premium_over_market_pct")


def high_risk_projects(features: DataFrame) -> DataFrame:
    return features.filter(F.col("feat_builder_risk_tier").isin(3, 4)).select(
        "project_id", "project_name", "builder_name", "locality", "feat_builder_risk_tier", "is_delayed",
        "feat_approved_units", "feat_builder_avg_delay_days", "feat_builder_delay_rate_pct",
        "feat_complaints_per_100_units", "feat_locality_inventory_months", "feat_locality_absorption_rate",
        "feat_oversupply_flag",
    )


def mart_row_counts(scorecard: DataFrame, supply_demand_rows: DataFrame, fairness: DataFrame, features: DataFrame) -> DataFrame:
    parts = [
        ("mart_builder_scorecard", scorecard), ("mart_supply_demand", supply_demand_rows),
        ("mart_price_fairness", fairness), ("mart_delay_features", features),
    ]
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


