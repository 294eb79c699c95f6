import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from deedline.functions import bands, dates, numbers, text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_title_case_and_strip(spark):
    df = one_col(spark, ["o'neil-rao NCC", None, "  ncc urban ", "sri SAI  homes"])
    got = [r[0] for r in df.select(text.title_case("v")).collect()]
    assert got == ["O'Neil-Rao Ncc", None, "Ncc Urban", "Sri Sai  Homes"]


def test_day_first_dates(spark):
    df = one_col(spark, ["03/04/2020", "03-04-2020", "2020-04-03", "3/4/2020", "31/02/2020", "00/00/0000", "2020", "TBD", "", None])
    got = [r[0] for r in df.select(dates.parse_date("v")).collect()]
    d = dt.date(2020, 4, 3)
    assert got == [d, d, d, d, None, None, None, None, None, None]


def test_indian_amounts(spark):
    df = one_col(spark, ["12,34,567", "₹ 45.5 L", "1.2 Cr", "54.6l", "₹ 54,60,000.00", "n/a", "", None])
    got = [r[0] for r in df.select(numbers.parse_amount("v")).collect()]
    assert got == [Decimal("1234567.00"), Decimal("4550000.00"), None, Decimal("5460000.00"),
                   Decimal("5460000.00"), None, None, None]


def test_unit_counts_and_days(spark):
    df = one_col(spark, ["1,200", "12.7", "n/a", None, "-", "240"])
    assert [r[0] for r in df.select(numbers.coerce_units("v")).collect()] == [1200, 12, 0, 0, 0, 240]
    df = one_col(spark, ["245", "659.0", "1,020", "n/a", "-", "pending", "0", None, " 12.5 "])
    assert [r[0] for r in df.select(numbers.parse_days("v")).collect()] == [245, 659, None, None, None, None, 0, None, 13]


def test_status_rules(spark):
    df = one_col(spark, ["Under Construction", "Registration Revoked", "Incomplete", "Stalled", "Completed ", "NEW", "Inactive", None])
    got = [r[0] for r in df.select(text.normalize_status("v")).collect()]
    assert got == ["ongoing", "lapsed", "completed", "stalled", "completed", "new_launch", "ongoing", None]


def test_exact_ratio(spark):
    df = spark.createDataFrame([(23, 80), (5, 0), (1, 3), (-1, 8)], "a int, b int")
    got = [r[0] for r in df.select(numbers.ratio("a", "b", 1, times=100)).collect()]
    # 28.75 rounds half away from zero to 28.8 (binary doubles give 28.7)
    assert got == [28.8, None, 33.3, -12.5]


def test_bands(spark):
    df = spark.createDataFrame([(0.0,), (0.4,), (0.65,), (0.8,), (0.81,)], "p double")
    assert [r[0] for r in df.select(bands.risk_band("p")).collect()] == [None, "Low", "Medium", "High", "Critical"]
    df = spark.createDataFrame([(6.0,), (12.0,), (18.0,), (18.1,), (None,)], "i double")
    assert [r[0] for r in df.select(bands.market_health("i")).collect()] == [
        "Undersupplied", "Healthy", "Watch", "Oversupplied", "Oversupplied"]
    df = spark.createDataFrame([(p, 1000.0) for p in ("1201", "1200", "1100", "900", "899")] + [(None, 1000.0), ("5", None)],
                               "p string, m double").select(F.col("p").cast("decimal(12,2)").alias("p"), "m")
    assert [r[0] for r in df.select(bands.price_classification("p", "m")).collect()] == [
        "overpriced", "premium", "fair_value", "fair_value", "below_market", "benchmark_only", "below_market"]


def test_numbers_that_are_not_plain(spark):
    """Exponents, numbers of 40 digits and values padded with a no-break space."""
    df = spark.createDataFrame([("1e5",), ("1.5e2L",), ("9" * 40,), ("245\u00a0",)], "v string")
    got = df.select(numbers.parse_amount("v"), numbers.coerce_units("v"), numbers.parse_days("v")).collect()
    assert [tuple(r) for r in got] == [(None, 0, None), (None, 0, None), (None, 0, None), (245, 245, 245)]
