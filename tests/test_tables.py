"""Invariants of the jobs on the landed test tables (TEST_DATA_DIR/sf0.001 and odd)."""

import os

import pytest
from pyspark.sql import functions as F

from deedline import jobs
from deedline.plans import quality


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def _unique(df, *cols):
    return df.groupBy(*cols).count().filter("count > 1").count() == 0


def test_one_row_per_key(spark, folder):
    assert _unique(jobs.clean_projects(spark, folder), "project_id")
    assert _unique(jobs.clean_transactions(spark, folder), "transaction_id")
    assert _unique(jobs.price_fairness(spark, folder), "project_id")
    assert _unique(jobs.delay_features(spark, folder), "project_id")
    assert _unique(jobs.stg_builders(spark, folder), "builder_id")


def test_results_do_not_depend_on_partitioning(spark, folder):
    a = sorted(map(repr, jobs.builder_scorecard(spark, folder).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(repr, jobs.builder_scorecard(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_scorecard_tiers_and_checks(spark, folder):
    card = jobs.builder_scorecard(spark, folder)
    assert card.filter(~F.col("risk_tier").between(1, 4)).count() == 0
    assert card.filter(F.col("total_projects") < 3).count() == 0
    report = jobs.quality_report(spark, folder).collect()
    assert len(report) == 30
    nn = jobs.check_not_null(spark, folder).collect()
    assert len(nn) == 19


def test_dashboard_shares_add_up(spark, folder):
    total = jobs.status_distribution(spark, folder).agg(F.sum("share_pct")).collect()[0][0]
    assert total is None or abs(total - 100.0) < 1e-9
    top = jobs.top_delayed_builders(spark, folder).collect()
    assert [r.rank_no for r in top] == list(range(1, len(top) + 1))


def test_listing_and_csv_sources(spark, folder):
    counts = jobs.listing_page_count(spark, folder).collect()
    assert all(r.expected_pages >= 1 for r in counts)
    rows = jobs.listing_feed_rows(spark, folder)
    assert _unique(rows, "crawl_id", "feed", "page_no", "row_no")
    assert _unique(jobs.landed_feed_rows(spark, folder), "drop_id", "feed", "record_no")


def test_checks_count_injected_faults(spark):
    rows = [("a", 1, None), ("a", 1, 2), ("b", 5, None), (None, 9, 1), (None, 9, 1)]
    table = spark.createDataFrame(rows, "id string, tier int, other int")
    checks = [("t", "id", "not_null"), ("t", "id", "unique"), ("t", "other", "not_null"), ("t", "tier", "accepted_values")]
    for df, want in ((table, [2, 1, 2, 2]), (table.limit(0), [0, 0, 0, 0])):
        got = {(r.column_name, r.check_name): r for r in quality.run_checks({"t": df}, checks).collect()}
        assert [got[c[1:]].failures for c in checks] == want
        assert got["id", "unique"].duplicate_rows == (2 if want[0] else 0)
