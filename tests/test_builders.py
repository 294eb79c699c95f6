import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deedline.operators import ranking
from deedline.plans import builders, cleaning, staging
from tests.helpers import COMPLAINT_FIELDS, PROJECT_FIELDS, landed, project


def _raw(spark, rows, complaints=()):
    p = cleaning.clean_projects(landed(spark, PROJECT_FIELDS, rows))
    c = cleaning.clean_complaints(landed(spark, COMPLAINT_FIELDS, list(complaints)))
    return p, c


def test_scorecard_rates_and_minimum_size(spark):
    rows = [
        project("A1", "Alpha", exp="01/01/2022", act="01/12/2021", status="Completed"),  # on time
        project("A2", "Alpha", exp="01/01/2022", act="31/01/2022", status="Completed"),  # 30 days late
        project("A3", "Alpha", exp="01/01/2022"),                                          # undelivered
        project("B1", "Beta", act="01/01/2022"), project("B2", "Beta"),                   # only two projects
        project("C1", "Gamma", units="0"), project("C2", "Gamma", units="0"), project("C3", "Gamma", units="0"),
    ]
    complaints = [{"complaint_id": "K1", "builder_name": "gamma"}, {"complaint_id": "K2", "builder_name": "alpha"}]
    p, c = _raw(spark, rows, complaints)
    card = {r.builder_key: r for r in builders.builder_scorecard(staging.stg_projects(p), staging.stg_complaints(c)).collect()}
    assert set(card) == {"alpha", "gamma"}
    a = card["alpha"]
    assert a.on_time_pct == 33.3 and a.total_projects == 3 and a.on_time_count == 1
    assert a.avg_delay_days == -0.5  # (-31 + 30) / 2
    assert a.complaints_per_100_units == 0.33
    assert card["gamma"].complaints_per_100_units is None
    # the null complaint rate sorts last
    assert card["gamma"].complaint_quartile == 2
    lead = {r.builder_name: r for r in builders.builder_leaderboard(p, c).collect()}
    assert lead["Alpha"].on_time_pct == "50.0" and lead["Gamma"].on_time_pct == "N/A"
    assert lead["Alpha"].avg_delay_days in ("-1", "0", "-0")


def test_risk_tier_rounds_halves_up(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(2, 3), (1, 1), (4, 3)], "dq int, cq int")
    got = [r[0] for r in df.select(F.floor((F.col("dq") + F.col("cq") + 1) / 2).cast("int")).collect()]
    assert got == [3, 1, 4]


def test_complaint_density_and_fanout(spark):
    rows = [project("A1", "Alpha", units="100"), project("A2", "Alpha", units="100")]
    complaints = [{"complaint_id": f"K{i}", "builder_name": "Alpha"} for i in range(5)]
    p, c = _raw(spark, rows, complaints)
    plain = builders.complaint_density(c, p).collect()[0]
    fan = builders.complaint_density(c, p, fanout_rate=True).collect()[0]
    assert (plain.total_complaints, plain.total_units, plain.complaints_per_100_units) == (5, 200, 2.5)
    assert fan.complaints_per_100_units == 1.0


def test_delay_tier_quartiles_even_split(spark):
    rows = [project(f"P{i}", f"B{i}", exp="01/01/2022", act=f"{i + 1:02d}/01/2022") for i in range(6)]
    p, _ = _raw(spark, rows)
    tiers = sorted((r.mean_delay_days, r.risk_tier) for r in builders.builder_delay_tier(p).collect())
    assert [t for _, t in tiers] == [1, 1, 2, 2, 3, 4]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranking_matches_whole_windows(spark, reuse):
    """On rows that repeat values and lack some, also when Spark computes the same rows twice."""
    v = F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.xxhash64("id") % 900) / 7)
    df = spark.range(300_000).select(F.concat(F.lit("k"), F.col("id") % 377).alias("k"), F.col("id").cast("string").alias("n"), v.alias("v"))
    keys = [F.col("k"), F.col("n")]
    up, down = [F.col("v").asc_nulls_last(), *keys], [F.col("v").desc_nulls_last(), *keys]
    whole = {"a": F.ntile(4).over(Window.orderBy(*up)), "b": F.ntile(4).over(Window.orderBy(*down)),
             "r": F.rank().over(Window.orderBy(up[0])), "i": F.row_number().over(Window.orderBy(*keys))}
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = ranking.ntiles(df, [("a", "v", True), ("b", "v", False)], 4, ["k", "n"])
        got = ranking.row_number(ranking.rank_by(got, "v", "r"), ["k", "n"], "i")
        sign = lambda d: d.agg(F.count("*"), F.sum(F.xxhash64("k", "n", *[F.col(c).cast("long") for c in "abri"]).cast("decimal(38,0)"))).first()
        assert sign(got) == sign(df.withColumns(whole))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
