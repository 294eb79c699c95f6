"""Turn landed lines into the three raw tables.

Each cleaner types and tidies every line, then keeps one row per id: the
first in source order (arrival time, file, line). Keep-first is an
aggregate, so exact re-sent copies and later corrections collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedline.functions.dates import parse_date
from deedline.functions.numbers import coerce_units, parse_amount, parse_days
from deedline.functions.text import normalize_status, strip, title_case
from deedline.operators.dedupe import first_per_key
from deedline.sources.landing import SOURCE_ORDER

PROJECT_COLUMNS = (
    "project_id", "project_name", "builder_name", "district", "locality", "project_type",
    "approved_units", "registration_date", "expected_completion_date", "actual_completion_date",
    "project_status", "launch_price_psf",
)
COMPLAINT_COLUMNS = (
    "complaint_id", "builder_name", "project_name", "complaint_category", "complaint_date",
    "resolution_status", "days_to_resolution",
)
TRANSACTION_COLUMNS = (
    "transaction_id", "registration_doc_no", "locality", "district", "registration_date",
    "area_sqft", "total_price_inr", "price_per_sqft", "property_type",
)

PROJECT_TYPES = {
    "project_id": "string", "project_name": "string", "builder_name": "string",
    "district": "string", "locality": "string", "project_type": "string",
    "approved_units": "int", "registration_date": "date", "expected_completion_date": "date",
    "actual_completion_date": "date", "project_status": "string", "launch_price_psf": "decimal(12,2)",
}
COMPLAINT_TYPES = {
    "complaint_id": "string", "builder_name": "string", "project_name": "string",
    "complaint_category": "string", "complaint_date": "date", "resolution_status": "string",
    "days_to_resolution": "int",
}
TRANSACTION_TYPES = {
    "transaction_id": "string", "registration_doc_no": "string", "locality": "string",
    "district": "string", "registration_date": "date", "area_sqft": "decimal(12,2)",
    "total_price_inr": "decimal(16,2)", "price_per_sqft": "decimal(10,2)", "property_type": "string",
}


def _ensure(df: DataFrame, columns) -> DataFrame:
    """Add absent landing columns as null strings, so a cleaner skips nothing by error."""
    missing = [c for c in columns if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else df


def _order_columns(df: DataFrame, order) -> DataFrame:
    return df.withColumns({f"_o{i}": F.col(c) for i, c in enumerate(order)})


def conform(df: DataFrame, types: dict) -> DataFrame:
    """Select the declared columns with their declared types; absent ones are typed nulls."""
    return df.select(*[
        (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()
    ])


def _order_names(order) -> list[str]:
    return [f"_o{i}" for i in range(len(order))]


def has_id(column: str, *no_ids: str) -> Column:
    """Whether a stripped id holds something other than ``no_ids``."""
    return F.col(column).isNotNull() & ~F.col(column).isin("", *no_ids)


def tidy_projects(filings: DataFrame, *keep: str, units: Column | None = None) -> DataFrame:
    """Parse and tidy the columns of project filings with stripped ids; ``keep`` names columns to pass on."""
    return filings.select(
        "project_id",
        title_case("project_name").alias("project_name"),
        title_case("builder_name").alias("builder_name"),
        title_case("district").alias("district"),
        title_case("locality").alias("locality"),
        "project_type",
        (coerce_units("approved_units") if units is None else units).alias("approved_units"),
        parse_date("registration_date").alias("registration_date"),
        parse_date("expected_completion_date").alias("expected_completion_date"),
        parse_date("actual_completion_date").alias("actual_completion_date"),
        normalize_status("project_status").alias("project_status"),
        parse_amount("launch_price_psf", "decimal(12,2)").alias("launch_price_psf"),
        *keep,
    )


def clean_projects(filings: DataFrame, order=SOURCE_ORDER, present=None) -> DataFrame:
    """Raw projects: typed dates and units, tidy names, normalised status, one row per id.

    Lines are deduplicated on the stripped id first; the text and date
    cleaning then runs after that shuffle, spread over its partitions and
    only on the kept rows. ``present`` lists the landed columns that exist
    (all by default); a cleaning step whose column is absent is skipped and
    the column stays null. A boolean column ``_units_present`` may say so
    row by row (for stacked files).
    """
    present = set(filings.columns if present is None else present)
    df = _order_columns(_ensure(filings, PROJECT_COLUMNS), order)
    if "_units_present" not in df.columns:
        df = df.withColumn("_units_present", F.lit(True))
    keyed = df.withColumn("project_id", strip("project_id")).filter(has_id("project_id", "nan")).select(
        "project_id", *[c for c in PROJECT_COLUMNS if c != "project_id"], "_units_present", *_order_names(order)
    )
    first = first_per_key(keyed, ["project_id"], _order_names(order))
    units = coerce_units("approved_units") if "approved_units" in present else F.lit(None).cast("int")
    cleaned = tidy_projects(first, units=F.when(F.col("_units_present"), units))
    return conform(cleaned, PROJECT_TYPES)


def clean_complaints(filings: DataFrame, order=SOURCE_ORDER) -> DataFrame:
    """Raw complaints: parsed dates and days, tidy builder names, one row per id.

    Status, project name and category are kept exactly as landed. As for
    projects, parsing runs after the keep-first shuffle.
    """
    df = _order_columns(_ensure(filings, COMPLAINT_COLUMNS), order)
    keyed = df.withColumn("complaint_id", strip("complaint_id")).filter(has_id("complaint_id")).select(
        *COMPLAINT_COLUMNS, *_order_names(order)
    )
    first = first_per_key(keyed, ["complaint_id"], _order_names(order))
    cleaned = first.select(
        "complaint_id",
        title_case("builder_name").alias("builder_name"),
        F.col("project_name"),
        F.col("complaint_category"),
        parse_date("complaint_date").alias("complaint_date"),
        F.col("resolution_status"),
        parse_days("days_to_resolution").alias("days_to_resolution"),
    )
    return conform(cleaned, COMPLAINT_TYPES)


def with_deed_amounts(df: DataFrame) -> DataFrame:
    """Parse area and price and derive the unit price (2 places, half up)."""
    area = parse_amount("area_sqft", "decimal(12,2)")
    price = parse_amount("total_price_inr", "decimal(16,2)")
    return (
        df.withColumns({"area_sqft": area, "total_price_inr": price})
        .withColumn(
            "price_per_sqft",
            F.round(F.when(F.col("area_sqft") != 0, F.col("total_price_inr") / F.col("area_sqft")), 2)
            .try_cast("decimal(10,2)"),
        )
    )


def valid_deed(min_psf: float = 500, max_psf: float = 100000):
    """Positive area and price and a plausible unit price."""
    return (
        (F.col("area_sqft") > 0)
        & (F.col("total_price_inr") > 0)
        & F.col("price_per_sqft").between(min_psf, max_psf)
    )


def clean_transactions(deeds: DataFrame, order=SOURCE_ORDER, min_psf=500, max_psf=100000, keep=()) -> DataFrame:
    """Raw transactions: the first *valid* deed per id in source order.

    Validity (positive area and price, plausible unit price) leads the
    keep-first order, so a later valid copy wins over an earlier invalid one
    and invalid rows are dropped afterwards. Amounts are parsed once, before
    the shuffle; names and dates after it. ``keep`` names landed columns to
    pass on.
    """
    df = _order_columns(_ensure(deeds, TRANSACTION_COLUMNS), order)
    typed = with_deed_amounts(df).select(
        strip("transaction_id").alias("transaction_id"),
        "registration_doc_no", "locality", "district", "registration_date",
        "area_sqft", "total_price_inr", "price_per_sqft", "property_type",
        F.coalesce(valid_deed(min_psf, max_psf), F.lit(False)).alias("_valid"),
        *_order_names(order), *keep,
    ).filter(has_id("transaction_id"))
    rank = [F.col("_valid").desc()] + [F.col(c).asc() for c in _order_names(order)]
    first = first_per_key(typed, ["transaction_id"], rank).filter(F.col("_valid"))
    cleaned = first.select(
        "transaction_id", "registration_doc_no",
        title_case("locality").alias("locality"),
        "district",
        parse_date("registration_date").alias("registration_date"),
        "area_sqft", "total_price_inr", "price_per_sqft", "property_type", *keep,
    )
    return conform(cleaned, TRANSACTION_TYPES | {c: deeds.schema[c].dataType for c in keep})
