"""Loads and refreshes: landed feeds to raw tables, raw tables to marts, and
the nightly run that ends in the data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.catalog import Registry
from deedline.plans import cleaning, features, quality, reports
from deedline.shipping import ship_by_value
from deedline.sources import csv_drop, landing, listings, sinks
from deedline.sources.headers import ALIASES, resolve_aliases

RAW_TABLES = {"projects": "raw_projects", "complaints": "raw_complaints", "transactions": "raw_transactions"}
MARTS = ("builder_scorecard", "supply_demand", "price_fairness", "delay_features")
STAGING_VIEWS = ("stg_projects", "stg_complaints", "stg_transactions", "stg_builders")

CLEANERS = {
    "projects": (cleaning.clean_projects, cleaning.PROJECT_COLUMNS),
    "complaints": (cleaning.clean_complaints, cleaning.COMPLAINT_COLUMNS),
    "transactions": (cleaning.clean_transactions, cleaning.TRANSACTION_COLUMNS),
}


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def load_feeds(spark: SparkSession, folder: str, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load the landing tables; return the report and the raw tables as this run leaves them.

    A feed that yields no rows leaves its previous table as it was; where there
    is none, its raw table is empty.
    """
    stamp = sinks.load_stamp()
    sources = {
        "projects": landing.PROJECT_FILINGS, "complaints": landing.COMPLAINT_FILINGS,
        "transactions": landing.DEED_REGISTRATIONS,
    }
    rows, raw = [], {}
    for feed, table in sources.items():
        landed = landing.read_table(spark, folder, table)
        path = f"{root}/{RAW_TABLES[feed]}"
        written = sinks.replace_table(CLEANERS[feed][0](landed), path, stamp)
        version = written.path if written.rows else sinks.latest_version(spark, path) or written.path
        raw[feed] = spark.read.parquet(version).drop("_loaded_at")
        rows.append((feed, landed.count(), written.rows))
    return _report(spark, rows, "feed string, rows_landed bigint, rows_loaded bigint"), raw


def ingest_feeds(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Full refresh of the three raw tables from the landing tables, with one load stamp for the run."""
    return load_feeds(spark, folder, sinks.warehouse_root(spark, warehouse))[0]


def write_marts(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> dict[str, sinks.Written]:
    """Publish staging views and write the four marts; features are built from the written marts that they need."""
    reg = Registry(spark, None, raw)
    for view in STAGING_VIEWS:
        getattr(reg, view).createOrReplaceTempView(view)
    marts = {m: sinks.write_table(getattr(reg, m), f"{root}/{m}") for m in ("builder_scorecard", "supply_demand", "price_fairness")}
    card, market = (spark.read.parquet(marts[m].path) for m in ("builder_scorecard", "supply_demand"))
    marts["delay_features"] = sinks.write_table(features.delay_features(reg.stg_projects, card, market), f"{root}/delay_features")
    return marts


def build_marts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the feeds, then publish staging views and write the four marts; return each mart's row count."""
    root = sinks.warehouse_root(spark, warehouse)
    marts = write_marts(spark, load_feeds(spark, folder, root)[1], root)
    return _report(spark, [(m, marts[m].rows) for m in MARTS], "mart_name string, row_count bigint")


def export_reports(spark: SparkSession, folder: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Load the feeds, write the marts, and export them and the standalone reports in their published order."""
    root = sinks.warehouse_root(spark, warehouse)
    raw = load_feeds(spark, folder, root)[1]
    marts = write_marts(spark, raw, root)
    return reports.export_all(spark, raw, marts, Registry(spark, None, raw).stg_projects, root, as_of)


def nightly_refresh(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the feeds, rebuild staging and marts, run every declared check on them and write the results."""
    root = sinks.warehouse_root(spark, warehouse)
    raw = load_feeds(spark, folder, root)[1]
    marts = write_marts(spark, raw, root)
    reg = Registry(spark, None, raw)
    tables = {RAW_TABLES[feed]: df for feed, df in raw.items()}
    tables |= {view: getattr(reg, view) for view in STAGING_VIEWS}
    tables |= {mart: spark.read.parquet(written.path) for mart, written in marts.items()}
    return spark.read.parquet(sinks.write_table(quality.quality_report(tables), f"{root}/quality_report").path)


def _parsed_once(rows: DataFrame, path: str) -> DataFrame:
    """Write parsed rows and read them back, so that counts, header names and each feed don't parse the sources again."""
    return rows.sparkSession.read.parquet(sinks.write_table(rows, path).path)


def _with_header_names(rows: DataFrame, feed: str) -> DataFrame:
    """Add ``_named``: for canonical columns that a crawl's pages call otherwise, the name that they use.

    Only names that mean a column are gathered for each crawl. On pages
    without a header row the first record gives the names, so all names
    together grow with the pages.
    """
    ship_by_value()
    known = F.array(*[F.lit(n) for column, aliases in ALIASES[feed].items() for n in (column, *aliases)])

    @F.udf("map<string,string>")
    def named(names):
        return {new: old for old, new in zip(names, resolve_aliases(names, feed)) if old != new}

    found = rows.select("crawl_id", F.explode(F.array_intersect(F.map_keys("fields"), known)).alias("name"))
    per_crawl = found.groupBy("crawl_id").agg(F.sort_array(F.collect_set("name")).alias("names"))
    return rows.join(per_crawl.select("crawl_id", named("names").alias("_named")), "crawl_id", "left")


def _stack_scraped(rows: DataFrame, feed: str, order: list[str]) -> DataFrame:
    """One text column for each canonical column of the feed, and all other named values as JSON in ``other_fields``."""
    columns = CLEANERS[feed][1]
    name = {c: F.coalesce(F.col("_named")[c], F.lit(c)) for c in columns}
    named = _with_header_names(rows, feed).withColumn("_names", F.array(*name.values()))
    return named.select(
        *order, *[F.col("fields")[F.col("_names")[i]].alias(c) for i, c in enumerate(columns)],
        F.to_json(F.map_filter("fields", lambda k, _: ~F.array_contains("_names", k)), {"ignoreNullFields": "false"}).alias("other_fields"),
        *([F.map_contains_key("fields", F.col("_names")[columns.index("approved_units")]).alias("_units_present")] if feed == "projects" else []),
    )


def scrape_and_load(spark: SparkSession, folder: str, warehouse: str | None = None,
                    max_pages: int | None = None) -> DataFrame:
    """Assemble stored listings, save them as CSV, clean them and replace raw projects and complaints."""
    root = sinks.warehouse_root(spark, warehouse)
    stamp = sinks.load_stamp()
    pages = landing.read_table(spark, folder, landing.LISTING_PAGES)
    rows = _parsed_once(listings.listing_feed_rows(pages, max_pages), f"{root}/scraped_rows")
    order = ["crawl_id", "page_no", "row_no"]
    out = []
    for feed in ("projects", "complaints"):
        stacked = _parsed_once(_stack_scraped(rows.filter(F.col("feed") == feed), feed, order), f"{root}/scraped_{feed}")
        stats = stacked.agg(
            F.count_distinct("crawl_id", "page_no").alias("pages"), F.count(F.lit(1)).alias("rows"),
            *([F.bool_or("_units_present").alias("units")] if feed == "projects" else []),
        ).collect()[0]
        sinks.save_csv(stacked.drop("_units_present"), f"{root}/scraped_{feed}_csv")
        if feed == "projects":  # a column that some page has is there for all rows
            stacked = stacked.withColumn("_units_present", F.lit(bool(stats["units"])))
        cleaned = CLEANERS[feed][0](stacked, order=order)
        n = sinks.replace_table(cleaned, f"{root}/{RAW_TABLES[feed]}", stamp).rows
        out.append((feed, stats["pages"] or 0, stats["rows"] or 0, n))
    return _report(spark, out, "feed string, pages_used bigint, rows_scraped bigint, rows_loaded bigint")


def csv_drop_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Read each drop folder's candidate files, clean them and replace the three raw tables."""
    root = sinks.warehouse_root(spark, warehouse)
    stamp = sinks.load_stamp()
    files = landing.read_table(spark, folder, landing.FEED_FILES)
    records = _parsed_once(csv_drop.landed_records(files), f"{root}/dropped_records")
    picked = {r["feed"]: r["n"] for r in csv_drop.pick_files(files).groupBy("feed").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = ["landed_at", "drop_id", "record_no"]
    out = []
    for feed in ("projects", "complaints", "transactions"):
        feed_rows = records.filter(F.col("feed") == feed)
        stats = feed_rows.agg(F.count(F.lit(1)).alias("rows")).collect()[0]
        stacked = feed_rows.select(
            *order, *[F.col("fields")[c].alias(c) for c in CLEANERS[feed][1]],
            F.map_contains_key("fields", "approved_units").alias("_units_present"),
        )
        cleaned = CLEANERS[feed][0](stacked, order=order)
        n = sinks.replace_table(cleaned, f"{root}/{RAW_TABLES[feed]}", stamp).rows
        out.append((feed, picked.get(feed, 0), stats["rows"] or 0, n))
    return _report(spark, out, "feed string, files_used bigint, rows_landed bigint, rows_loaded bigint")
