"""Refreshed marts against full builds."""

import random

from pyspark.sql import functions as F

from deedline.catalog import Registry
from deedline.plans import mart_refresh
from deedline.sources import sinks
from tests.helpers import COMPLAINT_FIELDS, DEED_FIELDS, PROJECT_FIELDS, deed, landed, project


def _registry_lines(spark):
    """Filings made up for the test, a line a day, with repeated ids and missing names."""
    draw = random.Random(11)
    date = lambda: f"{draw.randint(1, 28)}/{draw.randint(1, 12)}/{draw.choice([2019, 2020])}"
    place = lambda: draw.choice(["North", "South", "East", None])
    builder = lambda: draw.choice(["Alpha", "Beta", "Gamma", "Delta", None])
    projects = [project(f"P{draw.randrange(60)}", builder(), place(), draw.choice(["Hyd", None]), str(draw.randint(0, 90)), date(), date(),
                        date() if i % 2 else None, "Completed" if i % 2 else "Ongoing") for i in range(80)]
    complaints = [{"complaint_id": f"K{draw.randrange(30)}", "builder_name": builder(), "complaint_date": date()} for _ in range(40)]
    deeds = [deed(f"T{draw.randrange(70)}", place(), date(), draw.choice(["0", "1000", "800"]), str(draw.randint(3, 9) * 10 ** 6)) for _ in range(80)]
    return {
        "project_filings": landed(spark, PROJECT_FIELDS, projects),
        "complaint_filings": landed(spark, COMPLAINT_FIELDS, complaints),
        "deed_registrations": landed(spark, DEED_FIELDS, deeds),
    }


def _land(tables, folder, before):
    for name, lines in tables.items():
        lines.where(F.col("landed_at") < F.lit(before).cast("timestamp")).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_each_refresh_equals_a_full_build(spark, tmp_path):
    lines, root = _registry_lines(spark), str(tmp_path / "warehouse")
    before = {}
    for i, until in enumerate(["2020-02-05", "2020-02-05", "2021-01-01"]):
        folder = _land(lines, tmp_path / f"landing{i}", until)
        changes = mart_refresh.refresh_changed_marts(spark, folder, warehouse=root).collect()
        full = Registry(spark, folder)
        for mart in mart_refresh.MART_KEYS:
            want = getattr(full, mart)
            assert _rows(sinks.read_table(spark, f"{root}/{mart}")) == _rows(want), (mart, until)
            listed = [c for c in changes if c.mart_name == mart]
            now = {}
            for row in want.collect():
                now.setdefault(tuple(row[c] for c in mart_refresh.MART_KEYS[mart].values()), []).append(row)
            was = before.get(mart, {})
            differing = {k for k in now.keys() | was.keys() if sorted(map(repr, now.get(k, []))) != sorted(map(repr, was.get(k, [])))}
            assert {tuple(c[k] for k in mart_refresh.MART_KEYS[mart]) for c in listed} == differing
            assert len(listed) == len(differing)
            for c in listed:
                key = tuple(c[k] for k in mart_refresh.MART_KEYS[mart])
                assert c.change == ("added" if key not in was else "removed" if key not in now else "changed")
                if c.change == "changed":
                    values = lambda rows, column: sorted(repr(r[column]) for r in rows)
                    assert c.changed_columns == [x for x in want.columns if values(was[key], x) != values(now[key], x)]
            before[mart] = now
        if i == 1:
            assert not changes  # nothing landed


def test_since_starts_from_the_marts_of_that_time(spark, tmp_path):
    folder, root = _land(_registry_lines(spark), tmp_path / "landing", "2021-01-01"), str(tmp_path / "warehouse")
    changes = mart_refresh.refresh_changed_marts(spark, folder, "2020-02-20", root)
    assert {c.change for c in changes.collect()} == {"added", "changed"}
    assert _rows(sinks.read_table(spark, f"{root}/delay_features")) == _rows(Registry(spark, folder).delay_features)
