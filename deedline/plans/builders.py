"""Builder reliability: complaint summaries, delivery statistics, scorecard,
leaderboard report, history, delay tiers and complaint density."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions.bands import RISK_LABELS, label_of
from deedline.functions.dates import quarter_start
from deedline.functions.numbers import mean_rounded, ratio
from deedline.functions.text import builder_key
from deedline.operators.calendar import quarters_between
from deedline.operators.ranking import ntiles, rank_by
from deedline.plans.staging import outcome_columns

GROUP = ("builder_key", "builder_name", "district")


def complaint_summary(staged_complaints: DataFrame) -> DataFrame:
    """Per builder key: complaints, those pending (exact spelling), mean days (0 places)."""
    return staged_complaints.groupBy("builder_key").agg(
        F.count(F.lit(1)).alias("total_complaints"),
        F.count_if(F.col("resolution_status") == "pending").alias("pending_complaints"),
        mean_rounded(F.sum("days_to_resolution"), F.count("days_to_resolution"), 0).alias("avg_resolution_days"),
    )


def _delivery_groups(projects: DataFrame, min_projects: int) -> DataFrame:
    """Aggregate outcomes per (key, name, district); keep groups with enough projects."""
    return (
        outcome_columns(projects)
        .groupBy(*GROUP)
        .agg(
            F.count(F.lit(1)).alias("total_projects"),
            F.sum("approved_units").cast("bigint").alias("total_units"),
            F.sum("delay_days").alias("_delay_sum"),
            F.count("delay_days").alias("_delay_n"),
            F.max("delay_days").alias("max_delay_days"),
            F.count("actual_completion_date").alias("delivered_projects"),
            F.count_if("delivered_on_time").alias("on_time_count"),
        )
        .filter(F.col("total_projects") >= min_projects)
    )


def _with_complaints(groups: DataFrame, summary: DataFrame) -> DataFrame:
    """Every row of a key gets all of that key's complaints; null keys match nothing."""
    s = summary.filter(F.col("builder_key").isNotNull())
    return groups.join(s, "builder_key", "left").withColumns({
        "total_complaints": F.coalesce(F.col("total_complaints"), F.lit(0)).cast("bigint"),
        "pending_complaints": F.coalesce(F.col("pending_complaints"), F.lit(0)).cast("bigint"),
    })


def _quartiles(df: DataFrame, delay_col: str, on_time_col: str, rate_col: str, within: Sequence[str] = ()) -> DataFrame:
    df = ntiles(df, [
        ("delay_quartile", delay_col, True),
        ("reliability_quartile", on_time_col, False),
        ("complaint_quartile", rate_col, True),
    ], 4, GROUP, within)
    return df.withColumn(
        "risk_tier", F.floor((F.col("delay_quartile") + F.col("complaint_quartile") + 1) / 2).cast("int")
    )


def builder_stats(staged_projects: DataFrame, staged_complaints: DataFrame, min_projects: int = 3) -> DataFrame:
    """Full delivery statistics per builder and district with enough projects."""
    groups = _delivery_groups(
        staged_projects.withColumnRenamed("builder_name_raw", "builder_name"), min_projects
    )
    out = _with_complaints(groups, complaint_summary(staged_complaints))
    return out.select(
        *GROUP,
        F.col("total_projects").cast("bigint"), "total_units",
        mean_rounded("_delay_sum", "_delay_n", 1).alias("avg_delay_days"),
        F.col("max_delay_days").cast("int"),
        F.col("delivered_projects").cast("bigint"),
        F.col("on_time_count").cast("bigint"),
        ratio("on_time_count", "total_projects", 1, times=100).alias("on_time_pct_all"),
        ratio("on_time_count", "delivered_projects", 1, times=100).alias("on_time_pct_delivered"),
        "total_complaints", "pending_complaints",
        F.col("avg_resolution_days").cast("double"),
    )


def builder_scorecard(staged_projects: DataFrame, staged_complaints: DataFrame, min_projects: int = 3) -> DataFrame:
    """Delivery record, complaint rate, quartiles and a 1-4 risk tier per builder and district."""
    return with_risk_tiers(builder_rates(staged_projects, staged_complaints, min_projects))


def builder_rates(staged_projects: DataFrame, staged_complaints: DataFrame, min_projects: int = 3) -> DataFrame:
    """The scorecard without what compares builders: each row depends on its own builder alone."""
    groups = _delivery_groups(
        staged_projects.withColumnRenamed("builder_name_raw", "builder_name"), min_projects
    )
    return _rates(_with_complaints(groups, complaint_summary(staged_complaints)))


def _rates(groups: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rates from the sums of each group."""
    return groups.select(
        *within, *GROUP,
        F.col("total_projects").cast("bigint"), F.col("total_units").cast("bigint"),
        mean_rounded("_delay_sum", "_delay_n", 1).alias("avg_delay_days"),
        mean_rounded("_delay_sum", "_delay_n", 1, divide_by=30).alias("avg_delay_months"),
        F.col("on_time_count").cast("bigint"),
        ratio("on_time_count", "total_projects", 1, times=100).alias("on_time_pct"),
        "total_complaints",
        ratio("total_complaints", "total_units", 2, times=100).alias("complaints_per_100_units"),
    )


def with_risk_tiers(rates: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add quartiles and risk tier, which compare the rows of one ``within``."""
    df = _quartiles(rates, "avg_delay_days", "on_time_pct", "complaints_per_100_units", within)
    return df.select(
        *within, *GROUP, "total_projects", "total_units", "avg_delay_days", "avg_delay_months",
        "on_time_count", "on_time_pct", "total_complaints", "complaints_per_100_units",
        "delay_quartile", "reliability_quartile", "complaint_quartile", "risk_tier",
    )


def _at_quarter_ends(changes: DataFrame, key: Sequence[str], sums: Sequence[str], last: DataFrame) -> DataFrame:
    """Sum up dated changes to one row for each key and quarter, from its first change to the quarter of the last date.

    ``changes`` has ``_quarter``, the first day of a quarter; ``last`` has one
    row with a date, ``_last``. Quarters without a change repeat the one before.
    """
    per_quarter = changes.groupBy(*key, "_quarter").agg(*[F.sum(c).alias(c) for c in sums])
    along = Window.partitionBy(*key).orderBy("_quarter")
    so_far = per_quarter.select(
        *key, "_quarter", F.add_months(F.lead("_quarter").over(along), -3).alias("_until"),
        *[F.sum(c).over(along.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in sums],
    )
    end = quarter_start("_last")
    return so_far.crossJoin(F.broadcast(last)).where(F.col("_quarter") <= end).select(
        *key, *sums, F.explode(quarters_between(F.col("_quarter"), F.least(F.col("_until"), end))).alias("_quarter")
    )


def scorecard_history(staged_projects: DataFrame, staged_complaints: DataFrame, last: DataFrame, min_projects: int = 3) -> DataFrame:
    """The scorecard at the end of every quarter up to that of ``last``, one row with a date ``_last``.

    A registration, a delivery and a complaint each change the sums from their
    own quarter on, so every quarter holds what was known by its last day.
    """
    dated = outcome_columns(staged_projects.withColumnRenamed("builder_name_raw", "builder_name"))
    number = lambda c: F.coalesce(c.cast("long"), F.lit(0))
    change = lambda date, **sums: F.struct(
        quarter_start(date).alias("_quarter"),
        *[number(sums.get(c, F.lit(0))).alias(c) for c in ("total_projects", "total_units", "_delay_sum", "_delay_n", "on_time_count")],
    )
    registered = change("registration_date", total_projects=F.lit(1), total_units=F.col("approved_units"))
    delivered = F.when(F.col("actual_completion_date").isNotNull(), change(
        F.greatest("registration_date", "actual_completion_date"), _delay_sum=F.col("delay_days"),
        _delay_n=F.col("delay_days").isNotNull(), on_time_count=F.col("delivered_on_time"),
    ))
    changes = dated.select(*GROUP, F.explode(F.array(registered, delivered)).alias("_change")).where("_change is not null").select(*GROUP, "_change.*")
    groups = _at_quarter_ends(changes, GROUP, ("total_projects", "total_units", "_delay_sum", "_delay_n", "on_time_count"), last)
    filed = staged_complaints.where("builder_key is not null and complaint_date is not null").select(
        "builder_key", quarter_start("complaint_date").alias("_quarter"), F.lit(1).cast("long").alias("total_complaints")
    )
    complaints = _at_quarter_ends(filed, ["builder_key"], ["total_complaints"], last)
    known = groups.where(F.col("total_projects") >= min_projects).join(complaints, ["builder_key", "_quarter"], "left")
    return with_risk_tiers(_rates(known.withColumns({
        "total_complaints": F.coalesce("total_complaints", F.lit(0)).cast("bigint"),
        "quarter_end": F.last_day(F.add_months("_quarter", 2)),
    }), ["quarter_end"]), ["quarter_end"])


def builder_scorecard_by_quarter(staged_projects: DataFrame, staged_complaints: DataFrame, as_of=None, min_projects: int = 3) -> DataFrame:
    """The scorecard as it stood at each quarter end up to ``as_of`` (default: today)."""
    day = F.current_date() if as_of is None else F.to_date(F.lit(str(as_of)[:10]))
    ended = F.date_sub(quarter_start(F.date_add(day, 1)), 1)  # last day of the last quarter that is over
    last = staged_projects.sparkSession.range(1).select(ended.alias("_last"))
    return scorecard_history(staged_projects, staged_complaints, last, min_projects)


def _as_text(value, scale: int):
    """A rounded decimal as text with exactly ``scale`` digits; null becomes 'N/A'."""
    return F.coalesce(F.round(value, scale).cast("string"), F.lit("N/A"))


def builder_leaderboard(raw_projects: DataFrame, raw_complaints: DataFrame, min_projects: int = 3) -> DataFrame:
    """Ranked, labelled builder report straight from the raw tables.

    The on-time rate divides by delivered projects, and the two delay columns
    and the rate are display text.
    """
    projects = raw_projects.select(
        builder_key("builder_name").alias("builder_key"),
        F.trim("builder_name").alias("builder_name"),
        "district",
        F.coalesce("approved_units", F.lit(0)).alias("approved_units"),
        "expected_completion_date", "actual_completion_date",
    )
    groups = _delivery_groups(projects, min_projects)
    complaints = raw_complaints.filter(F.col("complaint_id").isNotNull()).select(
        builder_key("builder_name").alias("builder_key"), "resolution_status", "days_to_resolution"
    )
    df = _with_complaints(groups, complaint_summary(complaints))
    delay_n = F.col("_delay_n")
    exact_delay = F.when(delay_n > 0, F.col("_delay_sum").cast("decimal(22,0)") / delay_n.cast("decimal(22,0)"))
    exact_months = F.when(
        delay_n > 0, F.col("_delay_sum").cast("decimal(22,0)") / (delay_n * 30).cast("decimal(22,0)")
    )
    exact_on_time = F.when(
        F.col("delivered_projects") > 0,
        (F.col("on_time_count") * 100).cast("decimal(22,0)") / F.col("delivered_projects").cast("decimal(22,0)"),
    )
    df = df.select(
        *GROUP, F.col("total_projects").cast("bigint"), "total_units",
        F.col("delivered_projects").cast("bigint").alias("completed_projects"),
        F.round(exact_delay, 0).cast("double").alias("_delay_num"),
        _as_text(exact_delay, 0).alias("avg_delay_days"),
        _as_text(exact_months, 1).alias("avg_delay_months"),
        F.col("on_time_count").cast("bigint"),
        F.round(exact_on_time, 1).cast("double").alias("_on_time_num"),
        _as_text(exact_on_time, 1).alias("on_time_pct"),
        "total_complaints",
        ratio("total_complaints", "total_units", 2, times=100).alias("complaints_per_100_units"),
    )
    df = _quartiles(rank_by(df, "_delay_num", "overall_rank"), "_delay_num", "_on_time_num", "complaints_per_100_units")
    return df.select(
        F.col("overall_rank").cast("bigint"), "builder_name", "district", "total_projects", "total_units",
        "completed_projects", "avg_delay_days", "avg_delay_months", "on_time_count", "on_time_pct",
        "total_complaints", "complaints_per_100_units", "delay_quartile", "reliability_quartile",
        "complaint_quartile", "risk_tier", label_of("risk_tier", RISK_LABELS).alias("risk_label"),
    )


def builder_history(projects: DataFrame, key_col=None) -> DataFrame:
    """Per builder key, its completed projects: count, mean delay (0 places), % late (1 place)."""
    key = builder_key("builder_name") if key_col is None else F.col(key_col)
    done = outcome_columns(projects.filter(F.col("project_status") == "completed")).select(
        key.alias("builder_key"), "delay_days", "actual_completion_date", "is_delayed"
    )
    return done.groupBy("builder_key").agg(
        F.count(F.lit(1)).alias("historical_project_count"),
        mean_rounded(F.sum("delay_days"), F.count("delay_days"), 0).alias("builder_avg_delay_days"),
        ratio(F.count_if(F.col("is_delayed") == 1), F.count("actual_completion_date"), 1, times=100)
        .alias("builder_delay_rate_pct"),
    )


def builder_delay_tier(raw_projects: DataFrame) -> DataFrame:
    """Quartile of every builder key's unrounded mean delay, no minimum size."""
    per_key = outcome_columns(raw_projects).groupBy(builder_key("builder_name").alias("builder_key")).agg(
        F.avg("delay_days").alias("mean_delay_days")
    )
    return ntiles(per_key, [("risk_tier", "mean_delay_days", True)], 4, ["builder_key"]).select(
        "builder_key", F.col("mean_delay_days").cast("double"), "risk_tier"
    )


def complaint_density(raw_complaints: DataFrame, raw_projects: DataFrame, fanout_rate: bool = False) -> DataFrame:
    """Complaints per 100 approved units per complaint key, matched on the normalised name.

    Both sides are aggregated to one row per key before the join. With
    ``fanout_rate`` the rate repeats both sides as a many-to-many join would:
    complaints × projects over units × complaints.
    """
    c = raw_complaints.groupBy(builder_key("builder_name").alias("builder_key")).agg(
        F.count("complaint_id").alias("total_complaints"), F.count(F.lit(1)).alias("_rows")
    )
    p = raw_projects.groupBy(builder_key("builder_name").alias("builder_key")).agg(
        F.sum("approved_units").cast("bigint").alias("total_units"), F.count(F.lit(1)).alias("_projects")
    ).filter(F.col("builder_key").isNotNull())
    j = c.join(p, "builder_key", "left")
    if fanout_rate:
        rate = ratio(F.col("total_complaints") * F.col("_projects"), F.col("total_units") * F.col("_rows"), 2, 100)
    else:
        rate = ratio("total_complaints", "total_units", 2, times=100)
    return j.select(
        "builder_key", F.col("total_complaints").cast("bigint"), "total_units", rate.alias("complaints_per_100_units")
    )
