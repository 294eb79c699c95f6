"""Exported reports keep their order; the buyer's report takes what other reports say."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deedline.plans import reports


@pytest.fixture
def several_files(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_files_of_a_report_hold_its_rows_in_order(spark, tmp_path, several_files):
    draw = random.Random(1)
    price = [(f"P{i:04d}", draw.choice([None, 1.5, 1.5, draw.random() * 50]), "b") for i in range(3000)]
    market = [(draw.choice(["alpha", "Beta", "Zeta", None]), f"D{i}", dt.date(2020, draw.choice([1, 4]), 1)) for i in range(500)]
    delays = [(f"P{i:04d}", i) for i in range(300)]
    dates = [(f"P{i:04d}", dt.date(2020, 1, 1) + dt.timedelta(days=i * 7 % 50)) for i in range(400)]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema).repartition(7)
    found = reports.export_reports({
        "price_fairness": frame(price, "project_id string, premium_over_market_pct double, more string"),
        "supply_demand": frame(market, "locality string, district string, report_quarter date"),
        "delay_features": frame(delays, "project_id string, n int"),
    }, frame(dates, "project_id string, registration_date date"), str(tmp_path)).collect()
    listed = lambda name: sorted((r for r in found if r.report == name), key=lambda r: r.row_no)
    for name in ("price_fairness", "supply_demand", "delay_features"):
        assert [r.row_no for r in listed(name)] == list(range(1, len(listed(name)) + 1))

    last = lambda x: (x is None, x or 0)
    want = [p[0] for p in sorted(price, key=lambda p: (p[1] is None, -(p[1] or 0), p[0]))]
    assert [r.project_id for r in listed("price_fairness")] == want
    files = sorted(glob.glob(f"{tmp_path}/reports/price_fairness/*/*.parquet"))
    assert len(files) > 1
    written = [pq.read_table(f) for f in files]
    assert [i for t in written for i in t["project_id"].to_pylist()] == want
    assert written[0].column_names[:3] == ["project_id", "premium_over_market_pct", "more"]
    # upper case before lower case, nulls last
    assert [(r.locality, r.district, r.quarter) for r in listed("supply_demand")] == sorted(market, key=lambda m: (m[0] is None, m[0] or "", m[2], last(m[1])))
    day = dict(dates)
    assert [r.project_id for r in listed("delay_features")] == sorted((p for p, _ in delays), key=lambda p: (-day[p].toordinal(), p))


def test_buyer_report_leaves_nulls_where_nothing_is_known(spark):
    text = "project_name string, district string, launch_quarter date, approved_units int, project_status string, expected_completion_date date"
    prices = "launch_price_psf decimal(12,2), market_median_psf double, market_avg_psf double, market_p10_psf double, market_p90_psf double, comparable_txn_count bigint, price_premium_pct double, price_classification string"
    rows = [("P1", " Alpha", "North"), ("P2", "Unknown", None), ("P3", None, "South")]
    benchmark = spark.createDataFrame([(*r, *[None] * 14) for r in rows], f"project_id string, builder_name string, locality string, {text}, {prices}")
    card = "builder_key string, builder_name string, district string, total_projects bigint, risk_tier int, on_time_pct double, avg_delay_months double, complaints_per_100_units double"
    scorecard = spark.createDataFrame([("alpha", "Alpha", "D1", 3, 1, 10.0, 1.0, 0.1), ("alpha", "Alpha", "D2", 9, 4, 90.0, 2.0, 0.2), (None, None, "D1", 50, 3, 1.0, 1.0, 1.0)], card)
    quarter = lambda m: dt.date(2020, m, 1)
    health = spark.createDataFrame([("North", "B", quarter(4), 3.0, "x"), ("North", "A", quarter(4), 20.0, "y"), ("North", "A", quarter(1), 9.0, "z"), (None, "A", quarter(7), 1.0, "n")],
                                   "locality string, district string, report_quarter date, months_of_inventory double, market_health string")
    scores = spark.createDataFrame([("P1", 0.9), ("P2", 0.4), ("P3", 0.41)], "project_id string, delay_probability double")
    got = {r.project_id: r for r in reports.buyer_report(benchmark, scorecard, health, scores).collect()}
    assert (got["P1"].builder_risk_tier, got["P1"].on_time_pct, got["P1"].months_of_inventory, got["P1"].market_health) == (4, 90.0, 20.0, "y")
    for p in ("P2", "P3"):
        assert (got[p].builder_risk_tier, got[p].complaints_per_100_units, got[p].market_health) == (None, None, None)
    assert [got[p].delay_risk_band for p in ("P1", "P2", "P3")] == ["Critical", "Low", "Medium"]
