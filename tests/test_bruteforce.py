"""Jobs against straightforward pandas restatements on the landed test tables."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from deedline import jobs
from deedline.plans import pricing


def r(x, n):
    return float(Decimal(x).quantize(Decimal(1).scaleb(-n), rounding=ROUND_HALF_UP))


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_scorecard_matches_pandas(spark, folder):
    p = jobs.stg_projects(spark, folder).toPandas()
    c = jobs.stg_complaints(spark, folder).toPandas()
    got = jobs.builder_scorecard(spark, folder).toPandas()
    per_key = c[c.builder_key.notna()].groupby("builder_key").size().to_dict()
    expected = {}
    for (k, n, d), g in p.groupby(["builder_key", "builder_name_raw", "district"], dropna=False):
        if len(g) < 3:
            continue
        delays = [(a - e).days for a, e in zip(g.actual_completion_date, g.expected_completion_date)
                  if a is not None and e is not None and not pd.isna(a) and not pd.isna(e)]
        on_time = sum(1 for a, e in zip(g.actual_completion_date, g.expected_completion_date)
                      if a is not None and e is not None and not pd.isna(a) and not pd.isna(e) and a <= e)
        units = int(g.approved_units.sum())
        comp = per_key.get(k, 0) if isinstance(k, str) else 0
        norm = tuple(x if isinstance(x, str) else None for x in (k, n, d))
        expected[norm] = (
            len(g), units,
            r(Decimal(sum(delays)) / len(delays), 1) if delays else None,
            r(Decimal(100 * on_time) / len(g), 1),
            comp, r(Decimal(100 * comp) / units, 2) if units else None,
        )
    actual = {
        (row.builder_key, row.builder_name, row.district): (
            row.total_projects, row.total_units,
            None if pd.isna(row.avg_delay_days) else row.avg_delay_days, row.on_time_pct,
            row.total_complaints, None if pd.isna(row.complaints_per_100_units) else row.complaints_per_100_units,
        )
        for row in got.itertuples()
    }
    assert actual == expected


def test_trailing_benchmark_matches_numpy(spark, folder):
    raw = jobs.clean_transactions(spark, folder)
    sales = raw.toPandas()
    got = pricing.trailing_price_benchmark(raw, as_of="2026-12-31").toPandas()
    sales = sales[sales.registration_date.notna()].copy()
    sales["q"] = [dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1) for d in sales.registration_date]
    last = dt.date(2026, 10, 1)
    rows = {}
    for loc, g in sales.groupby("locality", dropna=False):
        for k in range(4):
            shifted = [dt.date(q.year + (q.month - 1 + 3 * k) // 12, (q.month - 1 + 3 * k) % 12 + 1, 1) for q in g.q]
            for bq, price, tid in zip(shifted, g.price_per_sqft, g.transaction_id):
                if bq <= last:
                    rows.setdefault((loc if isinstance(loc, str) else None, bq), []).append((float(price), tid))
    expected = {}
    for key, vals in rows.items():
        n_ids = sum(1 for _, t in vals if t is not None)
        if n_ids < 10:
            continue
        prices = np.array(sorted(v for v, _ in vals))
        expected[key] = (r(Decimal(str(np.percentile(prices, 50))), 0), n_ids)
    actual = {(row.locality, row.benchmark_quarter): (row.market_median_psf, row.comparable_txn_count)
              for row in got.itertuples()}
    assert actual == expected
