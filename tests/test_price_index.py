"""The price index against a plain least-squares fit."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from deedline.plans.price_index import price_index, sale_sums

SALES = "locality string, registration_quarter date, property_type string, area_sqft double, price_per_sqft double"
QUARTERS = [dt.date(y, m, 1) for y in (2020, 2021) for m in (1, 4, 7, 10)]


def _index(spark, rows):
    return {(r.locality, r.quarter): r for r in price_index(sale_sums(spark.createDataFrame(rows, SALES))).collect()}


def test_index_equals_a_plain_fit(spark):
    draw = random.Random(3)
    rows = [(draw.choice("NNNS"), draw.choice(QUARTERS[:7]), draw.choice(["Flat", " flat", "Villa", "Plot", None]), draw.uniform(400, 4000), draw.uniform(2000, 9000))
            for _ in range(400)]
    cells = sorted({r[:2] for r in rows})
    kinds = ["flat", "villa", "plot", None]
    kind = lambda r: r[2] and r[2].strip().lower()
    design = np.array([[r[:2] == c for c in cells] + [kind(r) == k for k in kinds] + [math.log(r[3])] for r in rows], float)
    beta = np.linalg.lstsq(design, np.log([r[4] for r in rows]), rcond=None)[0]
    elsewhere = (design[:, len(cells):] @ beta[len(cells):]).mean()
    want = {c: math.exp(beta[i] + elsewhere) for i, c in enumerate(cells)}
    got = _index(spark, rows + [(None, QUARTERS[0], "Flat", 900.0, 5000.0), ("N", None, "Flat", 900.0, 5000.0), ("N", QUARTERS[0], "Flat", 0.0, 5000.0)])
    assert got.keys() == want.keys()
    for (place, quarter), price in want.items():
        row, before = got[place, quarter], want.get((place, quarter.replace(year=quarter.year - 1)))
        assert row.standard_price_psf == pytest.approx(price, rel=1e-9)
        assert row.sales == sum(r[:2] == (place, quarter) for r in rows)
        assert row.yoy_growth_pct == (None if before is None else pytest.approx(100 * (price / before - 1), abs=1e-6))


def test_other_homes_sold_change_no_growth(spark):
    draw = random.Random(4)
    worth = {"Flat": 1.0, "Villa": 1.6, "Plot": 0.5}

    def growth(later_types):
        rows = []
        for i, quarter in enumerate(QUARTERS):
            for _ in range(30):
                kind, area = draw.choice(later_types if i > 3 else list(worth)), draw.uniform(500, 3000)
                rows.append(("N", quarter, kind, area, 4000 * 1.02 ** i * worth[kind] * area ** -0.1))
        return [r.yoy_growth_pct for k, r in sorted(_index(spark, rows).items())][4:]

    for later_types in (["Villa"], ["Plot", "Flat"]):
        assert growth(later_types) == pytest.approx([100 * (1.02 ** 4 - 1)] * 4)


def test_no_sales(spark):
    assert _index(spark, []) == {}
