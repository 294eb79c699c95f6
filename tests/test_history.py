"""Scorecards, features and states as they stood earlier."""

import datetime as dt
import random

from pyspark.sql import functions as F

from deedline.operators import ranking
from deedline.operators.as_of import last_before
from deedline.plans import builders, cleaning, features, market, staging
from tests.helpers import COMPLAINT_FIELDS, DEED_FIELDS, PROJECT_FIELDS, deed, landed, project

STATES = "who string, since date, level int"


def test_last_state_before_a_date(spark):
    draw = random.Random(5)
    day = lambda: dt.date(2015, 1, 1) + dt.timedelta(days=draw.randrange(2500))
    # one key has most of the rows; some rows lack a key or a date, and some repeat
    rows = [(draw.choice(["busy"] * 8 + ["rare", "none", None]), draw.choice([day(), day(), None]), draw.randrange(40)) for _ in range(3000)]
    states = {(draw.choice(["busy", "rare"]), day()): draw.choice([1, 2, 3, None]) for _ in range(60)}
    want = []
    for who, at, n in rows:
        before = [(since, level) for (key, since), level in states.items() if at and key == who and since < at]
        want.append((who, at, n, max(before, key=lambda x: x[0])[1] if before else None))
    known = spark.createDataFrame([(*k, level) for k, level in states.items()], STATES)
    got = last_before(spark.createDataFrame(rows, "who string, at date, n int"), known, "who", "at", "since", ["level"])
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert last_before(spark.createDataFrame([("a", dt.date(2020, 1, 1))], "who string, at date"), known.limit(0), "who", "at", "since", ["level"]).collect()[0][2] is None


def test_equal_values_spread_over_buckets(spark):
    # nine in ten rows hold the same value
    df = spark.range(20_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("name"), F.when(F.col("id") % 10 > 0, 0.0).otherwise(F.col("id") / 7).alias("v")
    )
    sizes = [r["n"] for r in df.groupBy(ranking._value_and_name(F.col("v"), "name")).agg(F.count("*").alias("n")).collect()]
    assert max(sizes) < 40


def _staged(spark, projects, complaints):
    p = cleaning.clean_projects(landed(spark, PROJECT_FIELDS, projects))
    c = cleaning.clean_complaints(landed(spark, COMPLAINT_FIELDS, complaints))
    return staging.stg_projects(p), staging.stg_complaints(c)


def _filings():
    draw = random.Random(7)
    date = lambda: f"{draw.randint(1, 28)}/{draw.randint(1, 12)}/{draw.choice([2019, 2020, 2021])}"
    projects = []
    for i in range(90):
        done = draw.random() < 0.6
        projects.append(project(
            f"P{i}", draw.choice(["Alpha", "Beta", "Gamma"]), draw.choice(["North", "South"]), units=str(draw.randint(0, 50)),
            reg=date(), exp=date(), act=date() if done else None, status="Completed" if done else "Ongoing",
        ))
    complaints = [{"complaint_id": f"K{i}", "builder_name": draw.choice(["Alpha", "Beta"]), "complaint_date": date()} for i in range(40)]
    return projects, complaints


def test_each_quarter_equals_the_scorecard_of_what_was_known(spark):
    projects, complaints = _staged(spark, *_filings())
    history = builders.builder_scorecard_by_quarter(projects, complaints, "2021-11-15").persist()
    assert history.agg(F.max("quarter_end")).first()[0] == dt.date(2021, 9, 30)
    for end in (dt.date(2019, 9, 30), dt.date(2021, 3, 31)):
        known = projects.where(F.col("registration_date") <= F.lit(end)).withColumn(
            "actual_completion_date", F.when(F.col("actual_completion_date") <= F.lit(end), F.col("actual_completion_date"))
        )
        then = builders.builder_scorecard(known, complaints.where(F.col("complaint_date") <= F.lit(end)))
        rows = history.where(F.col("quarter_end") == F.lit(end)).drop("quarter_end")
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, then.collect()))
    history.unpersist()


def test_later_events_change_no_features(spark):
    filed, complained = _filings()
    deeds = [deed(f"T{i}", "North", f"10/{1 + i % 12}/{2019 + i % 3}", "1000", "5000000") for i in range(60)]
    until = dt.date(2020, 8, 15)

    def early_features(projects, complaints, sold):
        p, c = _staged(spark, projects, complaints)
        sales = staging.stg_transactions(cleaning.clean_transactions(landed(spark, DEED_FIELDS, sold)))
        rows = features.delay_features_no_leak(p, c, market.supply_demand(p, sales)).where(F.col("registration_date") <= F.lit(until))
        return sorted(map(repr, rows.drop("is_delayed").collect()))

    date = lambda s: dt.date(*map(int, reversed(s.split("/"))))
    filed = [p for p in filed if not p["actual_completion_date"] or date(p["actual_completion_date"]) >= date(p["registration_date"])]
    on_time = lambda p: p | {"actual_completion_date": p["actual_completion_date"] and (p["actual_completion_date"] if date(p["actual_completion_date"]) < until else "1/1/2024")}
    known = [on_time(p) for p in filed if date(p["registration_date"]) <= until]
    whole = early_features(filed, complained, deeds)
    assert len(whole) > 30
    assert whole == early_features(known, [c for c in complained if date(c["complaint_date"]) < until], [d for d in deeds if date(d["registration_date"]) < until])


def test_a_project_s_own_outcome_is_no_history(spark):
    # delivered before it was registered, as filings sometimes say
    rows = [project("P1", "Alpha", reg="01/06/2020", exp="01/01/2020", act="01/03/2020", status="Completed"),
            project("P2", "Alpha", reg="02/06/2020", exp="01/01/2022")]
    p, c = _staged(spark, rows, [{"complaint_id": "K", "builder_name": "Alpha", "complaint_date": "01/01/2024"}])
    none = spark.createDataFrame([], "locality string, district string, report_quarter date, months_of_inventory double, absorption_rate_pct double, oversupply_flag boolean")
    got = {r.project_id: r for r in features.delay_features_no_leak(p, c, none).collect()}
    assert (got["P1"].feat_builder_experience, got["P1"].feat_builder_delay_rate_pct) == (0, 50.0)
    assert (got["P2"].feat_builder_experience, got["P2"].feat_builder_delay_rate_pct, got["P2"].feat_builder_avg_delay_days) == (1, 100.0, 60.0)
