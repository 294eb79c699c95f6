"""Each job against its DuckDB reference statement, order-insensitively, on the landed test tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from deedline import jobs
from deedline.plans.reference_sql import REFERENCE_SQL


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


_TYPES = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "DATE": "date",
          "BOOLEAN": "boolean"}


def _spark_type(t) -> str:
    name = str(t)
    if name.startswith("DECIMAL"):
        return name.lower().replace(" ", "")
    return _TYPES.get(name, name)


def _rows(rows):
    def key(r):
        return tuple(repr(round(x, 6)) if isinstance(x, float) else repr(x) for x in r)
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=key)


def _same(a, b):
    """Rows equal, floats within 1e-9 relative."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True


# The reference statements of these jobs end at this date.
AS_OF = dict.fromkeys(("builder_scorecard_by_quarter", "quarter_spine", "trailing_price_benchmark", "price_benchmark",
                       "delivery_forecast", "upcoming_supply", "complaint_backlog"), {"as_of": "2026-12-31"}) | {"sales_nowcast": {"as_of": "2025-12-31"}}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    con = duckdb.connect()
    for t in ("project_filings", "complaint_filings", "deed_registrations"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, name):
    folder, con = duck
    got = getattr(jobs, name)(spark, folder, **AS_OF.get(name, {}))
    ref = con.sql(REFERENCE_SQL[name])
    assert got.columns == ref.columns
    assert [f.dataType.simpleString() for f in got.schema.fields] == [_spark_type(t) for t in ref.types]
    a, b = _rows(got.collect()), _rows(ref.fetchall())
    assert len(a) == len(b)
    assert _same(a, b), next(((x, y) for x, y in zip(a, b) if not _same([x], [y])), None)
