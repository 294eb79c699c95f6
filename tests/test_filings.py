"""Lines that the loads leave out, on made-up filings and on the landed test tables."""

import os

import pytest
from pyspark.sql import functions as F

from deedline import jobs
from deedline.plans import builder_names, filings
from tests.helpers import COMPLAINT_FIELDS, DEED_FIELDS, PROJECT_FIELDS, deed, landed, project


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_revisions_follow_changed_values(spark):
    rows = [project("P1", "acme", units="100"), project("P1", " ACME", units="1,00") | {"project_id": " P1 "}, project("P1", "acme", units="90"),
            project("P1", "acme", units="100", status="Completed"), project("nan", "acme"), project("P2", None, units=None)]
    got = filings.project_revisions(landed(spark, PROJECT_FIELDS, rows)).orderBy("project_id", "revision_no").collect()
    assert [(r.project_id, r.revision_no, r.approved_units, r.changed_columns) for r in got] == [
        ("P1", 1, 100, []),
        ("P1", 2, 90, ["approved_units"]), ("P1", 3, 100, ["approved_units", "project_status"]), ("P2", 1, 0, [])]
    assert got[0].valid_to == got[1].valid_from and got[2].valid_to is None


def test_first_revisions_are_the_loaded_projects(spark, folder):
    loaded = jobs.clean_projects(spark, folder)
    first = jobs.project_revisions(spark, folder).filter("revision_no = 1").select(loaded.columns)
    assert first.exceptAll(loaded).count() == loaded.exceptAll(first).count() == 0


def test_reasons_of_rejected_lines(spark):
    projects = landed(spark, PROJECT_FIELDS, [project("P1", "a"), project("P1 ", "b"), project(" ", "c"), project("nan", "d")])
    complaints = landed(spark, COMPLAINT_FIELDS, [{"complaint_id": "C1"}, {"complaint_id": None}])
    deeds = landed(spark, DEED_FIELDS, [
        deed("T1", "a", "01/02/2020", "0", "5000000"), deed("T1", "a", "01/02/2020", "1000", "5000000"),
        deed("T1", "a", "01/02/2020", "1000", "9000000"), deed("T2", "a", "01/02/2020", "1", "5000000"),
        deed(None, "a", "01/02/2020", None, "5000000")])
    got = filings.rejected_lines(projects.unionAll(projects), complaints, deeds)
    assert sorted((r.feed, r.line_no, r.reason, r.record_id, r.kept_line) for r in got.collect()) == [
        ("complaints", 3, "missing_id", None, None),
        ("projects", 3, "repeated_id", "P1", 2), ("projects", 4, "missing_id", None, None), ("projects", 5, "missing_id", None, None),
        ("transactions", 2, "bad_amount", "T1", 3), ("transactions", 4, "repeated_id", "T1", 3),
        ("transactions", 5, "price_outlier", "T2", None), ("transactions", 6, "bad_amount", None, None)]
    assert got.filter("line_no = 2").first().area_sqft == "0"


def test_loaded_and_rejected_lines_add_up(spark, folder):
    rejected = {r.feed: r["count"] for r in jobs.rejected_lines(spark, folder).groupBy("feed").count().collect()}
    tables = {"projects": ("project_filings", jobs.clean_projects), "complaints": ("complaint_filings", jobs.clean_complaints),
              "transactions": ("deed_registrations", jobs.clean_transactions)}
    for feed, (table, load) in tables.items():
        lines = spark.read.parquet(f"{folder}/{table}.parquet").select("source_file", "line_no").distinct().count()
        assert lines == load(spark, folder).count() + rejected.get(feed, 0)


def test_builder_spellings(spark):
    keys = ["m/s rama developer ltd", "rama developers", "rama developers", "developers rama", "m s", "pvt ltd", "s & co", None]
    staged = spark.createDataFrame([(k,) for k in keys], "builder_key string")
    complaints = spark.createDataFrame([("rama  developer",), (None,)], "builder_key string")
    got = {r.builder_key: (r.canonical_key, r.projects, r.complaints) for r in builder_names.resolve_builders(staged, complaints).collect()}
    assert got == {
        "m/s rama developer ltd": ("rama developers", 1, 0), "rama developers": ("rama developers", 2, 0),
        "rama  developer": ("rama developers", 0, 1), "developers rama": ("developers rama", 1, 0),
        "m s": ("m s", 1, 0), "pvt ltd": ("pvt ltd", 1, 0), "s & co": ("s & co", 1, 0)}


def test_cards_under_slicers(spark, folder):
    got = jobs.kpi_by_slicer(spark, folder).cache()
    overall = {r.measure: r.value for r in got.filter("slicer = 'all'").collect()}
    cards = {}
    for job in (jobs.kpi_overview, jobs.kpi_builders, jobs.kpi_market, jobs.kpi_pricing, jobs.kpi_delay):
        cards |= job(spark, folder).first().asDict()
    assert len(overall) == 24 and overall == pytest.approx(cards)
    sums = got.filter(F.col("measure").isin("total_projects", "total_supply", "delayed_projects")).groupBy("slicer", "measure").agg(F.sum("value").alias("s"))
    assert all(r.s == overall[r.measure] for r in sums.collect())
    nothing = jobs.kpi_by_slicer(spark, folder, {"district": ["nowhere"]}).collect()
    assert len(nothing) == 24 and {r.slicer for r in nothing} == {"all"}
    got.unpersist()
