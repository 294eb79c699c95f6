import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from deedline.plans import market, pricing
from deedline.plans.staging import stg_transactions

PROJ = ("project_id string, project_name string, builder_name_raw string, builder_key string, district string, "
        "locality string, project_type string, approved_units int, registration_date date, "
        "expected_completion_date date, actual_completion_date date, project_status string")
SALE = ("transaction_id string, registration_doc_no string, locality string, district string, registration_date date, "
        "area_sqft decimal(12,2), total_price_inr decimal(16,2), price_per_sqft decimal(10,2), property_type string")


def projects(spark, rows):
    return spark.createDataFrame([
        (f"P{i}", "n", "b", "b", district, loc, "r", units, d, None, None, "ongoing")
        for i, (loc, district, d, units) in enumerate(rows)
    ], PROJ)


def sales(spark, rows):
    return spark.createDataFrame([
        (f"T{i}", None, loc, "d", d, Decimal("100.00"), Decimal(psf) * 100, Decimal(psf), "Flat")
        for i, (loc, d, psf) in enumerate(rows)
    ], SALE)


def test_inventory_and_health_bands(spark):
    q = [dt.date(2020, m, 1) for m in (1, 4, 7, 10)]
    # rolling supply 45 with demand 10 → 18.0 months, not oversupplied, 'Watch'
    p = projects(spark, [("A", "D", q[0], 45)])
    s = sales(spark, [("A", q[3], "1000")] * 10)
    rows = {r.report_quarter: r for r in market.supply_demand(p, stg_transactions(s)).collect()}
    last = rows[q[3]]
    assert (last.rolling_4q_supply, last.rolling_4q_demand, last.months_of_inventory, last.oversupply_flag) == (45, 10, 18.0, False)
    assert rows[q[0]].months_of_inventory is None and rows[q[0]].oversupply_flag is False


def test_frames_span_gaps_and_two_districts(spark):
    q1, q2 = dt.date(2019, 1, 1), dt.date(2021, 1, 1)
    p = projects(spark, [("A", "D1", q1, 10), ("A", "D1", q2, 5), ("B", "D1", q1, 1), ("B", "D2", q1, 2)])
    s = sales(spark, [("A", q1, "1000"), ("B", q1, "1000")])
    out = market.supply_demand(p, stg_transactions(s)).collect()
    a2 = [r for r in out if r.locality == "A" and r.report_quarter == q2][0]
    assert a2.rolling_4q_supply == 15 and a2.prev_q_units_sold == 1
    b = [r for r in out if r.locality == "B"]
    assert sorted(r.district for r in b) == ["D1", "D2"] and all(r.units_sold == 1 for r in b)
    filled = market.supply_demand_gap_filled(p, stg_transactions(s)).filter(F.col("locality") == "A").collect()
    assert len(filled) == 9  # 2019Q1 … 2021Q1
    last = [r for r in filled if r.report_quarter == q2][0]
    assert last.rolling_4q_supply == 5 and last.prev_q_units_sold == 0


def test_filled_quarters_keep_the_locality_s_sales(spark):
    q = [dt.date(2020, m, 1) for m in (1, 4, 7)]
    # sales in the second quarter, when only D2 registered a project; two projects without a district count towards the default one
    p = projects(spark, [("A", "D1", q[0], 10), ("A", "D1", q[2], 20), ("A", "D2", q[1], 7),
                         ("A", None, q[0], 1), ("A", "Hyderabad", q[0], 2)])
    s = sales(spark, [("A", q[1], "1000")] * 5)
    rows = {(r.district, r.report_quarter): r for r in market.supply_demand_gap_filled(p, stg_transactions(s)).collect()}
    assert set(rows) == {("D1", q[0]), ("D1", q[1]), ("D1", q[2]), ("D2", q[1]), ("Hyderabad", q[0])}
    added = rows["D1", q[1]]
    assert (added.units_approved, added.projects_launched) == (0, 0)
    assert (added.units_sold, added.median_price_per_sqft, added.total_transaction_value_inr) == (5, 1000.0, 500_000)
    assert (rows["D1", q[2]].prev_q_units_sold, rows["D1", q[2]].rolling_4q_demand) == (5, 5)
    assert (rows["Hyderabad", q[0]].units_approved, rows["Hyderabad", q[0]].projects_launched) == (3, 2)


def test_price_fairness_rolling_mean_of_medians(spark):
    q1, q2 = dt.date(2020, 1, 1), dt.date(2020, 4, 1)
    p = projects(spark, [("A", "D", dt.date(2020, 2, 1), 10), ("A", "D", dt.date(2020, 5, 1), 10)])
    s = sales(spark, [("A", q1, "1000"), ("A", q2, "1400"), ("A", q2, "1600")])
    got = sorted((r.launch_quarter, r.premium_over_market_pct, r.overpriced_flag, r.market_txn_count)
                 for r in pricing.price_fairness(p, stg_transactions(s)).collect())
    assert got == [(q1, 0.0, False, 1), (q2, 20.0, False, 3)]


def test_trailing_benchmark_needs_ten_sales(spark):
    q = dt.date(2020, 1, 1)
    nine = sales(spark, [("A", q, str(1000 + i)) for i in range(9)] + [("B", q, str(1000 + i)) for i in range(10)])
    out = {(r.locality, r.benchmark_quarter): r for r in pricing.trailing_price_benchmark(nine, as_of="2020-12-31").collect()}
    assert ("A", q) not in out and ("B", q) in out
    b = out[("B", q)]
    assert b.comparable_txn_count == 10 and b.market_median_psf == 1005.0  # 1004.5 rounds up
    # each sale counts in its own quarter and the three after it, up to the as-of quarter
    assert sorted(k[1] for k in out if k[0] == "B") == [q, dt.date(2020, 4, 1), dt.date(2020, 7, 1), dt.date(2020, 10, 1)]


def test_quarter_spine(spark):
    s = sales(spark, [("A", dt.date(2020, 2, 3), "1000")])
    assert [r[0] for r in pricing.quarter_spine(s, "2020-08-01").collect()] == [
        dt.date(2020, 1, 1), dt.date(2020, 4, 1), dt.date(2020, 7, 1)]
    assert [r[0] for r in pricing.quarter_spine(s, "2019-01-01").collect()] == [dt.date(2020, 1, 1)]


def test_approximate_benchmark_stays_within_rank_bounds(spark):
    import random

    rnd = random.Random(5)
    q = dt.date(2020, 1, 1)
    rows = [("A", q, f"{rnd.randint(500, 5000)}.{rnd.randint(0, 99):02d}") for _ in range(400)]
    s = sales(spark, rows)
    approx = pricing.approx_price_benchmark(s, as_of="2020-03-31").collect()[0]
    exact = pricing.trailing_price_benchmark(s, as_of="2020-03-31").collect()[0]
    prices = sorted(float(p) for _, _, p in rows)
    n = len(prices)
    for p, v in ((0.1, approx.market_p10_psf), (0.5, approx.market_median_psf), (0.9, approx.market_p90_psf)):
        lo = prices[max(0, math.floor((p - 0.01) * (n - 1)))]
        hi = prices[min(n - 1, math.ceil((p + 0.01) * (n - 1)))]
        assert lo <= v <= hi
    assert (approx.comparable_txn_count, approx.market_avg_psf) == (exact.comparable_txn_count, exact.market_avg_psf)


def test_benchmark_keeps_the_first_quarter_when_the_date_is_earlier(spark):
    rows = [(f"T{q}{i}", "a", dt.date(2020, 1 + 3 * q, 5), 1000.0 + i) for q in range(2) for i in range(11)]
    rows += [("odd", "a", dt.date(2019, 11, 5), 1.0), ("undated", "a", None, 1000.0)]
    sales = spark.createDataFrame(rows, "transaction_id string, locality string, registration_date date, price_per_sqft double")
    sales = sales.withColumn("price_per_sqft", F.col("price_per_sqft").cast("decimal(10,2)"))
    dated = sales.filter("transaction_id != 'odd'")
    for job in (pricing.trailing_price_benchmark, pricing.approx_price_benchmark):
        # the implausible price still starts the spine, in a quarter without a benchmark
        assert job(sales, as_of="2018-01-01").count() == 0
        only = job(dated, as_of="2018-01-01").collect()
        assert [(r.benchmark_quarter, r.comparable_txn_count) for r in only] == [(dt.date(2020, 1, 1), 11)]
        both = sorted((r.benchmark_quarter, r.comparable_txn_count) for r in job(sales, as_of="2020-05-01").collect())
        assert both == [(dt.date(2020, 1, 1), 11), (dt.date(2020, 4, 1), 22)]
