"""Launch-price benchmarks: rolling market price per project, the quarter
spine and the pooled trailing four-quarter benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions.bands import price_classification
from deedline.functions.dates import quarter_start
from deedline.functions.numbers import ratio
from deedline.operators.calendar import quarters_between
from deedline.operators.percentiles import paise, paise_to_rupees, percentile_paise


def price_fairness(staged_projects: DataFrame, staged_sales: DataFrame) -> DataFrame:
    """Launch-quarter median of each project's locality against its rolling market price.

    The market price is the mean of up to four quarterly medians (the launch
    quarter and three preceding rows). Medians are carried as whole half-paise
    so the rolling mean and the premium are exact.
    """
    return fairness_against(staged_projects, quarter_medians(staged_sales))


def quarter_medians(staged_sales: DataFrame) -> DataFrame:
    """Per locality and quarter, the median unit price in half-paise (``_med2``) and the number of sales (``_n``)."""
    return staged_sales.groupBy("locality", "registration_quarter").agg(
        (F.round(percentile_paise("price_per_sqft", 0.5) * 2, 0)).cast("long").alias("_med2"),
        F.count(F.lit(1)).alias("_n"),
    )


def fairness_against(staged_projects: DataFrame, medians: DataFrame) -> DataFrame:
    """``price_fairness`` from quarterly medians; each row depends on its own locality alone."""
    w = Window.partitionBy("locality").orderBy(F.col("registration_quarter").asc_nulls_last()).rowsBetween(-3, 0)
    market = medians.withColumns({
        "_mkt_sum": F.sum("_med2").over(w),
        "_mkt_rows": F.count(F.lit(1)).over(w),
        "market_txn_count": F.sum("_n").over(w).cast("bigint"),
    })
    projects = staged_projects.withColumn("launch_quarter", quarter_start("registration_date"))
    j = projects.join(
        market,
        (projects["locality"] == market["locality"]) & (projects["launch_quarter"] == market["registration_quarter"]),
    )
    # premium = 100 × (median − market) ÷ market with market = sum ÷ rows, all in half-paise
    premium = ratio(F.col("_med2") * F.col("_mkt_rows") - F.col("_mkt_sum"), F.col("_mkt_sum"), 1, times=100)
    return j.select(
        "project_id", "project_name", F.col("builder_name_raw").alias("builder_name"), "builder_key",
        projects["locality"], "district", "registration_date", "launch_quarter", "approved_units", "project_status",
        ratio("_med2", F.lit(200), 0).alias("launch_price_per_sqft"),
        ratio("_mkt_sum", F.col("_mkt_rows") * 200, 0).alias("market_median_per_sqft"),
        "market_txn_count",
        premium.alias("premium_over_market_pct"),
    ).withColumn("overpriced_flag", F.coalesce(F.col("premium_over_market_pct") > 20, F.lit(False)))


def as_of_quarter(as_of=None) -> Column:
    """Quarter of a date or ISO date string; of today without one."""
    return quarter_start(F.current_date() if as_of is None else F.to_date(F.lit(str(as_of)[:10])))


def quarter_spine(raw_sales: DataFrame, as_of=None) -> DataFrame:
    """Every quarter from the first recorded sale to the as-of quarter (at least one row)."""
    first = raw_sales.agg(quarter_start(F.min("registration_date")).alias("_lo")).filter(F.col("_lo").isNotNull())
    return first.select(F.explode(quarters_between(F.col("_lo"), as_of_quarter(as_of))).alias("quarter_start"))


def _in_trailing_quarters(sales: DataFrame, as_of) -> DataFrame:
    """Repeat rows for each ``benchmark_quarter`` whose trailing year holds their ``_sold`` quarter.

    The quarter of the sale itself stays even beyond the as-of quarter, since
    the spine always holds the first quarter; ``_on_spine`` drops the others.
    """
    quarters = F.array(*[F.add_months("_sold", 3 * k) for k in range(4)])
    kept = F.filter(quarters, lambda q: (q <= as_of_quarter(as_of)) | (q == F.col("_sold")))
    return sales.withColumn("benchmark_quarter", F.explode(kept))


def _on_spine(benchmarks: DataFrame, as_of) -> DataFrame:
    """Benchmarks up to the as-of quarter, or of the first quarter when that is later.

    The window spans only the finished table of one row per locality and quarter.
    """
    first = F.min("benchmark_quarter").over(Window.partitionBy())
    return benchmarks.withColumn("_end", F.greatest(as_of_quarter(as_of), first)).filter(
        F.col("benchmark_quarter") <= F.col("_end")
    )


def _plausible_paise(min_psf, max_psf) -> Column:
    return F.when(F.col("price_per_sqft").between(min_psf, max_psf), paise("price_per_sqft"))


def trailing_price_benchmark(raw_sales: DataFrame, as_of=None, min_sales: int = 10, min_psf=500, max_psf=100000) -> DataFrame:
    """Pooled four-quarter median, mean, p10 and p90 per quarter and (untrimmed) locality.

    Sales are counted per locality, quarter and price first, which spreads a
    busy locality over many tasks; only those counts enter the four benchmarks.
    """
    counted = raw_sales.filter(F.col("registration_date").isNotNull()).groupBy(
        "locality", quarter_start("registration_date").alias("_sold"), _plausible_paise(min_psf, max_psf).alias("_paise")
    ).agg(F.count(F.lit(1)).alias("_n"), F.count("transaction_id").alias("_ids"))
    priced = F.col("_paise").isNotNull()
    agg = _in_trailing_quarters(counted, as_of).groupBy("benchmark_quarter", "locality").agg(
        F.coalesce(F.sum(F.when(priced, F.col("_ids"))), F.lit(0)).alias("comparable_txn_count"),
        F.percentile("_paise", [0.1, 0.5, 0.9], F.col("_n")).alias("_p"),
        ratio(F.sum(F.col("_paise") * F.col("_n")), F.sum(F.when(priced, F.col("_n"))) * 100, 0).alias("market_avg_psf"),
    )
    return _on_spine(agg, as_of).filter(F.col("comparable_txn_count") >= min_sales).select(
        "benchmark_quarter", "locality",
        paise_to_rupees(F.col("_p")[1], 0).alias("market_median_psf"),
        "market_avg_psf",
        paise_to_rupees(F.col("_p")[0], 0).alias("market_p10_psf"),
        paise_to_rupees(F.col("_p")[2], 0).alias("market_p90_psf"),
        "comparable_txn_count",
    )


def approx_price_benchmark(raw_sales: DataFrame, as_of=None, min_sales: int = 10, accuracy: int = 10000,
                           min_psf=500, max_psf=100000) -> DataFrame:
    """The trailing benchmark with sketch percentiles: bounded memory per group.

    ``percentile_approx`` keeps a fixed-size summary per group whatever the
    number of sales, with rank error at most n ÷ ``accuracy``.
    """
    sales = raw_sales.filter(F.col("registration_date").isNotNull()).select(
        "locality", "transaction_id", quarter_start("registration_date").alias("_sold"),
        _plausible_paise(min_psf, max_psf).alias("_paise"),
    )
    agg = _in_trailing_quarters(sales, as_of).groupBy("benchmark_quarter", "locality").agg(
        F.count(F.when(F.col("_paise").isNotNull(), F.col("transaction_id"))).alias("comparable_txn_count"),
        F.percentile_approx(F.col("_paise") / 100, [0.1, 0.5, 0.9], accuracy).alias("_p"),
        ratio(F.sum("_paise"), F.count("_paise") * 100, 0).alias("market_avg_psf"),
    )
    return _on_spine(agg, as_of).filter(F.col("comparable_txn_count") >= min_sales).select(
        "benchmark_quarter", "locality",
        F.col("_p")[1].alias("market_median_psf"), "market_avg_psf",
        F.col("_p")[0].alias("market_p10_psf"), F.col("_p")[2].alias("market_p90_psf"),
        "comparable_txn_count",
    )


def price_benchmark(raw_projects: DataFrame, raw_sales: DataFrame, as_of=None, min_sales: int = 10) -> DataFrame:
    """Active projects against the pooled benchmark of their exact launch quarter."""
    bench = trailing_price_benchmark(raw_sales, as_of, min_sales)
    projects = raw_projects.filter(
        F.col("registration_date").isNotNull() & F.col("project_status").isin("ongoing", "new_launch")
    ).select(
        "project_id", "project_name", F.trim("builder_name").alias("builder_name"),
        F.trim("locality").alias("locality"), "district",
        quarter_start("registration_date").alias("launch_quarter"),
        "approved_units", "project_status", "expected_completion_date",
        (F.col("launch_price_psf") if "launch_price_psf" in raw_projects.columns else F.lit(None))
        .cast("decimal(12,2)").alias("launch_price_psf"),
    )
    j = projects.join(
        bench,
        (projects["locality"] == bench["locality"]) & (projects["launch_quarter"] == bench["benchmark_quarter"]),
        "left",
    )
    p, m = F.col("launch_price_psf"), F.col("market_median_psf")
    premium = ratio(p.cast("decimal(24,4)") - m.cast("decimal(24,4)"), m, 1, times=100, operand="decimal(24,4)")
    return j.select(
        "project_id", "project_name", "builder_name", projects["locality"], "district", "launch_quarter",
        "approved_units", "project_status", "expected_completion_date",
        "market_median_psf", "market_avg_psf", "market_p10_psf", "market_p90_psf", "comparable_txn_count",
        "launch_price_psf", premium.alias("price_premium_pct"),
        price_classification(p, m).alias("price_classification"),
    )
