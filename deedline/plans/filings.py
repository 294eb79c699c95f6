"""What the loads leave out: later corrections of projects, and rejected lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions.text import strip
from deedline.operators.dedupe import first_per_key
from deedline.plans.cleaning import PROJECT_COLUMNS, PROJECT_TYPES, has_id, tidy_projects, valid_deed, with_deed_amounts
from deedline.sources.landing import SOURCE_ORDER


def project_revisions(filings: DataFrame) -> DataFrame:
    """Every state that a project's filings described, with the time it held.

    A filing starts a revision when a cleaned value differs from the filing
    before it, so exact copies and other spellings of the same values don't.
    The first revision of each project is the row that the load keeps.
    """
    keyed = filings.withColumn("project_id", strip("project_id")).filter(has_id("project_id", "nan"))
    cleaned = tidy_projects(keyed, *SOURCE_ORDER)
    along = Window.partitionBy("project_id").orderBy(*SOURCE_ORDER)
    columns = PROJECT_COLUMNS[1:]
    previous = cleaned.withColumn("_before", F.lag(F.struct(*columns)).over(along))
    changes = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in columns
    ]))
    first = F.col("_before").isNull()
    changed = previous.withColumn(
        "changed_columns", F.when(first, F.array().cast("array<string>")).otherwise(changes)
    ).filter(first | (F.size("changed_columns") > 0))
    landed = F.col("landed_at").cast("timestamp_ntz")
    return changed.select(
        "project_id", F.row_number().over(along).alias("revision_no"),
        landed.alias("valid_from"), F.lead(landed).over(along).alias("valid_to"), "changed_columns",
        *[F.col(c).cast(PROJECT_TYPES[c]) for c in columns],
    )


def _rejected(lines: DataFrame, feed: str, id_column: str, fault: Column, *no_ids: str) -> DataFrame:
    """Lines of one feed that its load leaves out; ``fault`` names what else is wrong with a line, or is null."""
    lines = first_per_key(lines, ["source_file", "line_no"], ["landed_at"]).withColumns({
        "feed": F.lit(feed), "_fault": fault, "_id": strip(id_column)
    })
    known = has_id("_id", *no_ids)
    place = F.struct(F.col("source_file").alias("file"), F.col("line_no").alias("line"))
    same_id = Window.partitionBy("_id").orderBy(F.col("_fault").isNotNull(), *SOURCE_ORDER)
    so_far = same_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_id = lines.filter(known).withColumns({
        "_position": F.row_number().over(same_id),
        "_kept": F.first(F.when(F.col("_fault").isNull(), place)).over(so_far),
    }).filter(F.col("_fault").isNotNull() | (F.col("_position") > 1)).drop("_position")
    without = lines.filter(~known).withColumn("_id", F.lit(None).cast("string"))
    reason = F.coalesce("_fault", F.when(F.col("_id").isNull(), "missing_id").otherwise("repeated_id"))
    return with_id.unionByName(without, allowMissingColumns=True).select(
        "*", reason.alias("reason"), F.col("_id").alias("record_id"),
        F.col("_kept.file").alias("kept_file"), F.col("_kept.line").alias("kept_line"),
    ).drop("_fault", "_id", "_kept")


def _with_amount_fault(deeds: DataFrame) -> DataFrame:
    """The deeds as landed, with ``_wrong``: what keeps their amounts out of the load, or null."""
    amounts = with_deed_amounts(deeds.select("*", F.struct("area_sqft", "total_price_inr", "price_per_sqft").alias("_landed")))
    positive = F.coalesce((F.col("area_sqft") > 0) & (F.col("total_price_inr") > 0), F.lit(False))
    wrong = F.when(~positive, "bad_amount").when(~F.coalesce(valid_deed(), F.lit(False)), "price_outlier")
    return amounts.withColumn("_wrong", wrong).withColumns({
        c: F.col(f"_landed.{c}") for c in ("area_sqft", "total_price_inr", "price_per_sqft")
    }).drop("_landed")


def rejected_lines(projects: DataFrame, complaints: DataFrame, deeds: DataFrame) -> DataFrame:
    """Every landed line that the loads leave out, as landed, with the reason and the line loaded in its place.

    Copies of a line count once. The columns of all three feeds stand side by
    side, null where a feed lacks them.
    """
    nothing = F.lit(None).cast("string")
    parts = [
        _rejected(projects, "projects", "project_id", nothing, "nan"),
        _rejected(complaints, "complaints", "complaint_id", nothing),
        _rejected(_with_amount_fault(deeds), "transactions", "transaction_id", F.col("_wrong")).drop("_wrong"),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
