"""When unfinished projects will be delivered, judged by how late builders of their risk tier deliver.

Most late projects aren't finished yet, so the mean delay of delivered ones is
too good. The curves here are Kaplan-Meier estimates: an unfinished project
counts as undelivered up to its delay so far, and plays no part beyond it. A
curve has at most one point for each day of delay, however many projects there
are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions.dates import as_of_day, open_quarter, quarter_start
from deedline.operators.calendar import quarters_between
from deedline.plans.features import DEFAULTS, scorecard_per_key
from deedline.plans.staging import COHORTS

#: Shares of projects still undelivered at the likely and at the late date.
LIKELY, LATE = 0.5, 0.25
#: Shares that differ by less count as equal.
ROUNDING = 1e-9


def followed_projects(staged_projects: DataFrame, scorecard: DataFrame, as_of=None) -> DataFrame:
    """Delivered and unfinished projects as of a day (default: today), with their risk tier and delay so far.

    ``is_open`` marks the unfinished ones: delivered later, or not yet and
    still active.
    """
    day, actual = as_of_day(as_of), F.col("actual_completion_date")
    is_open = F.coalesce(actual > day, F.col("project_status").isin(*COHORTS["active"]), F.lit(False))
    known = staged_projects.where((F.col("registration_date") <= day) & F.col("expected_completion_date").isNotNull())
    return known.join(scorecard_per_key(scorecard), "builder_key", "left").withColumns({
        "builder_risk_tier": F.coalesce("risk_tier", F.lit(DEFAULTS["feat_builder_risk_tier"])).cast("int"),
        "is_open": is_open,
        "delay_days": F.datediff(F.least(actual, day), "expected_completion_date"),
    }).where(F.col("is_open") | (actual <= day))


def delivery_curves(followed: DataFrame) -> DataFrame:
    """Per risk tier and delay in days, the share of projects that are delivered later than that."""
    counts = followed.groupBy("builder_risk_tier", "delay_days").agg(
        F.count_if(~F.col("is_open")).alias("delivered"), F.count_if("is_open").alias("unfinished")
    )
    tier = Window.partitionBy("builder_risk_tier")
    at_risk = F.sum(F.col("delivered") + F.col("unfinished")).over(tier.orderBy(F.desc("delay_days")))
    return counts.withColumn("at_risk", at_risk).withColumn(
        "share_undelivered", F.product(1 - F.col("delivered") / F.col("at_risk")).over(tier.orderBy("delay_days"))
    )


def _outlook(curves: DataFrame) -> DataFrame:
    """Per tier and delay so far, the chance of delivery on time and the likely and late delays."""
    tier = Window.partitionBy("builder_risk_tier")
    share = F.col("share_undelivered")
    on_time_left = F.coalesce(F.min(F.when(F.col("delay_days") <= 0, share)).over(tier), F.lit(1.0))
    points = curves.withColumn("on_time_probability", F.when(
        F.col("delay_days") >= 0, 0.0
    ).when(F.sum("delivered").over(tier) > 0, 1 - on_time_left / share)).where("unfinished > 0")

    # sorted by share, the deliveries below a project's threshold come right before it
    each = F.explode(F.array(F.lit(LIKELY), F.lit(LATE))).alias("_of")
    asked = points.select("builder_risk_tier", "delay_days", "share_undelivered", each).withColumn("_share", share * (F.col("_of") + ROUNDING))
    deliveries = curves.where("delivered > 0").select("builder_risk_tier", each, share.alias("_share"), F.col("delay_days").alias("_reached"))
    below = Window.partitionBy("builder_risk_tier", "_of").orderBy("_share", F.col("delay_days").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    reached = asked.unionByName(deliveries, allowMissingColumns=True).withColumn("_reached", F.last("_reached", ignorenulls=True).over(below))
    at = lambda s: F.max(F.when(F.col("_of") == s, F.col("_reached")))
    delays = reached.where(F.col("delay_days").isNotNull()).groupBy("builder_risk_tier", "delay_days").agg(at(LIKELY).alias("_likely"), at(LATE).alias("_late"))
    return points.select("builder_risk_tier", "delay_days", "on_time_probability").join(delays, ["builder_risk_tier", "delay_days"])


def delivery_forecast(followed: DataFrame, curves: DataFrame) -> DataFrame:
    """Per unfinished project, the chance that it is on time, and its likely and late delivery dates."""
    expected = F.col("expected_completion_date")
    return followed.where("is_open").join(_outlook(curves), ["builder_risk_tier", "delay_days"]).select(
        "project_id", "project_name", F.col("builder_name_raw").alias("builder_name"), "locality", "expected_completion_date",
        "builder_risk_tier", F.col("delay_days").alias("overdue_days"), "on_time_probability",
        F.date_add(expected, F.col("_likely")).alias("likely_date"), F.date_add(expected, F.col("_late")).alias("late_date"),
    )


def _chances(followed: DataFrame, as_of) -> DataFrame:
    """Per tier and expected date of unfinished projects, the chance of delivery in each coming quarter, where there is one."""
    curves, tier = delivery_curves(followed), Window.partitionBy("builder_risk_tier")
    until = F.coalesce(F.lead("delay_days").over(tier.orderBy("delay_days")) - 1, F.col("delay_days"))
    daily = curves.withColumn("_until", until).select(
        "builder_risk_tier", F.col("share_undelivered").alias("_left"), F.explode(F.sequence("delay_days", "_until")).alias("_delay")
    )
    ends = curves.groupBy("builder_risk_tier").agg(
        F.max("delay_days").alias("_longest"), F.max(F.when(F.col("delivered") > 0, F.col("delay_days"))).alias("_last_delivery")
    )
    expected, first = F.col("expected_completion_date"), open_quarter(as_of_day(as_of))
    waiting = followed.where("is_open").select("builder_risk_tier", "expected_completion_date", "delay_days").distinct()
    quarters = waiting.join(ends, "builder_risk_tier").where(F.col("_last_delivery") > F.col("delay_days")).withColumn(
        "quarter", F.explode(quarters_between(first, quarter_start(F.date_add(expected, F.col("_last_delivery")))))
    )
    # the delay so far, and that at the end of each quarter
    at_end = F.least(F.datediff(F.last_day(F.add_months("quarter", 2)), expected), F.col("_longest"))
    left = quarters.withColumn("_delay", at_end).join(daily, ["builder_risk_tier", "_delay"])
    now = daily.withColumnsRenamed({"_delay": "delay_days", "_left": "_now"})
    along = Window.partitionBy("builder_risk_tier", "expected_completion_date").orderBy("quarter")
    return left.join(now, ["builder_risk_tier", "delay_days"]).select(
        "builder_risk_tier", "expected_completion_date", "quarter",
        ((F.coalesce(F.lag("_left").over(along), F.col("_now")) - F.col("_left")) / F.col("_now")).alias("_chance"),
    ).where("_chance > 0")


def upcoming_supply(followed: DataFrame, staged_sales: DataFrame, as_of=None) -> DataFrame:
    """Homes that come onto each local market per coming quarter, as promised and as expected, beside last year's sales.

    Every locality with unfinished projects has a row for each quarter up to
    the last in which any project is promised or may be delivered.
    """
    day = as_of_day(as_of)
    waiting = followed.where("is_open").groupBy("locality", "builder_risk_tier", "expected_completion_date").agg(F.sum("approved_units").alias("_units"))
    chances = _chances(followed, as_of)
    promised = waiting.where(F.col("expected_completion_date") > day).select(
        "locality", quarter_start("expected_completion_date").alias("quarter"), F.col("_units").alias("promised_units")
    )
    likely = waiting.join(chances, ["builder_risk_tier", "expected_completion_date"]).select(
        "locality", "quarter", (F.col("_units") * F.col("_chance")).alias("expected_units")
    )
    last = promised.select("quarter").union(chances.select("quarter")).agg(F.max("quarter").alias("_last")).where("_last is not null")
    every = waiting.select("locality").distinct().crossJoin(F.broadcast(last)).select(  # one row with a date
        "locality", F.explode(quarters_between(open_quarter(day), F.col("_last"))).alias("quarter")
    )
    stacked = every.unionByName(promised, allowMissingColumns=True).unionByName(likely, allowMissingColumns=True)
    units = stacked.groupBy("locality", "quarter").agg(
        F.coalesce(F.sum("promised_units"), F.lit(0)).cast("bigint").alias("promised_units"),
        F.coalesce(F.sum("expected_units"), F.lit(0.0)).alias("expected_units"),
    )
    sold = staged_sales.where(
        F.col("locality").isNotNull() & (F.col("registration_date") > F.add_months(day, -12)) & (F.col("registration_date") <= day)
    ).groupBy("locality").agg(F.count(F.lit(1)).alias("sold_last_year"))
    return units.join(sold, "locality", "left").select(
        "locality", "quarter", "promised_units", "expected_units", F.coalesce("sold_last_year", F.lit(0)).cast("bigint").alias("sold_last_year")
    )
