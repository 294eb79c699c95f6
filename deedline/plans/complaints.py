"""How far the handling of complaints is behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.functions.dates import as_of_day, open_quarter, quarter_start
from deedline.functions.text import strip
from deedline.operators.calendar import quarters_between


def complaint_backlog(staged_complaints: DataFrame, as_of=None) -> DataFrame:
    """Complaints filed, closed and still open at each quarter end up to ``as_of`` (default: today), per category.

    A complaint closes its days to resolution after it was filed. It stays open
    without them, or while its status is pending. Complaints are counted per
    category, day of filing and quarter of closing first, so what is spread
    over the quarters grows with the calendar and not with the complaints.
    """
    day = as_of_day(as_of)
    filed_on, days = F.col("complaint_date"), F.greatest("days_to_resolution", F.lit(0))
    pending = F.coalesce(F.lower(strip("resolution_status")) == "pending", F.lit(False))
    closed = F.when(~pending & F.col("days_to_resolution").isNotNull() & (days <= F.datediff(day, filed_on)), F.date_add(filed_on, days))
    counted = staged_complaints.where(filed_on <= day).groupBy(
        F.lower(strip("complaint_category")).alias("category"), "complaint_date", quarter_start(closed).alias("_closed")
    ).agg(F.count(F.lit(1)).alias("_n"))

    last = F.add_months(open_quarter(day), -3)
    over = F.col("_quarter") <= last
    span = counted.agg(quarter_start(F.min("complaint_date")).alias("_quarter")).where(over)
    quarters = span.select(F.explode(quarters_between(F.col("_quarter"), last)).alias("_quarter"))
    every = counted.select("category").distinct().crossJoin(F.broadcast(quarters))  # one row for each quarter

    filed = quarter_start(filed_on)
    # one row for each quarter from filing to closing; the last one isn't open at its end
    until = F.least(F.coalesce("_closed", last), last)
    lived = counted.where(filed <= last).select(
        "category", "complaint_date", "_closed", "_n", F.explode(quarters_between(filed, until)).alias("_quarter")
    )
    end = F.last_day(F.add_months("_quarter", 2))
    still_open = F.col("_closed").isNull() | (F.col("_closed") > F.col("_quarter"))
    total = lambda condition: F.sum(F.when(condition, F.col("_n")).otherwise(0))
    sums = lived.groupBy("category", "_quarter").agg(
        total(filed == F.col("_quarter")).alias("filed"), total(F.col("_closed") == F.col("_quarter")).alias("closed"),
        total(still_open).alias("open_at_end"),
        F.percentile(F.when(still_open, F.datediff(end, filed_on)), F.lit(0.5), F.col("_n")).alias("median_open_days"),
    ).withColumnsRenamed({"category": "_category", "_quarter": "_of"})
    return every.join(sums, F.col("category").eqNullSafe(F.col("_category")) & (F.col("_quarter") == F.col("_of")), "left").select(
        "category", end.alias("quarter_end"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("filed", "closed", "open_at_end")], "median_open_days",
    )
