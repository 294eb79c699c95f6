"""Loads from stored pages and dropped files: reports, tables and repeated runs."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from deedline.plans import loads
from deedline.sources import csv_drop, landing, listings, sinks


@pytest.fixture
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _table(spark, root, name):
    return sinks.read_table(spark, f"{root}/{name}")


def test_stored_pages_replace_projects_and_complaints(spark, folder, tmp_path):
    root = str(tmp_path)
    report = {r.feed: r for r in loads.scrape_and_load(spark, folder, root).collect()}
    rows = listings.listing_feed_rows(landing.read_table(spark, folder, landing.LISTING_PAGES)).groupBy("feed").agg(
        F.count("*").alias("rows"), F.count_distinct("crawl_id", "page_no").alias("pages")).collect()
    assert {f: (r.pages_used, r.rows_scraped) for f, r in report.items()} == {r.feed: (r.pages, r.rows) for r in rows}
    loaded = [f for f, r in report.items() if r.rows_loaded]
    assert loaded
    for feed in loaded:
        key = {"projects": "project_id", "complaints": "complaint_id"}[feed]
        table = _table(spark, root, f"raw_{feed}")
        assert table.count() == report[feed].rows_loaded == table.select(key).distinct().count()
        assert table.select("_loaded_at").distinct().count() == 1
        assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{root}/scraped_{feed}_csv").count() == report[feed].rows_scraped


def test_dropped_files_replace_all_raw_tables(spark, folder, tmp_path):
    root = str(tmp_path)
    report = {r.feed: r for r in loads.csv_drop_load(spark, folder, root).collect()}
    landed = csv_drop.landed_records(landing.read_table(spark, folder, landing.FEED_FILES)).groupBy("feed").count().collect()
    assert {r.feed: r["count"] for r in landed} == {f: r.rows_landed for f, r in report.items() if r.rows_landed}
    loaded = [f for f, r in report.items() if r.rows_loaded]
    assert loaded
    for feed in loaded:
        assert _table(spark, root, f"raw_{feed}").count() == report[feed].rows_loaded


def test_pages_without_a_header_row_add_no_columns(spark, tmp_path):
    """Made-up pages: the first has a header row, on the others the first record gives the names."""
    def page(first, *records):
        return "<table>" + "".join("<tr>" + "".join(f"<td>{v}</td>" for v in r) + "</tr>" for r in (first, *records)) + "</table>"

    pages = [page(("Reg No", "Promoter", "Units", "Fax"), ("PR/0", "Asha", "10", "55"))]
    pages += [page((f"PR/{i}a", f"Name {i}", "7", "-"), (f"PR/{i}b", "Asha", "8", "56")) for i in range(1, 6)]
    rows = [(1, "projects", i, dt.datetime(2024, 1, 1), 200, html) for i, html in enumerate(pages, 1)]
    schema = "crawl_id bigint, feed string, page_no int, fetched_at timestamp, http_status int, html string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in/listing_pages.parquet")

    report = {r.feed: r for r in loads.scrape_and_load(spark, f"{tmp_path}/in", str(tmp_path)).collect()}
    assert tuple(report["projects"]) == ("projects", 6, 6, 1)
    loaded = _table(spark, tmp_path, "raw_projects").collect()
    assert [(r.project_id, r.builder_name, r.approved_units) for r in loaded] == [("PR/0", "Asha", 10)]
    saved = spark.read.option("header", True).option("escape", '"').csv(f"{tmp_path}/scraped_projects_csv")
    assert saved.columns == ["crawl_id", "page_no", "row_no", *loads.CLEANERS["projects"][1], "other_fields"]
    others = {int(r.page_no): json.loads(r.other_fields) for r in saved.collect()}
    assert others[1] == {"fax": "55"}
    assert others[3] == {"pr_2a": "PR/2b", "name_2": "Asha", "7": "8", "": "56"}
