"""Price level of a like-for-like home per locality and quarter.

Logarithms of unit prices are fitted by least squares on one effect for each
locality and quarter, one for each property type, and a slope on the logarithm
of the area. Sums per locality, quarter and type are all that the fit needs.
The local effects are eliminated there, which leaves as many unknowns as there
are property types, and one for the slope.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions.text import strip

CELL = ("locality", "quarter")


def sale_sums(staged_sales: DataFrame) -> DataFrame:
    """Number of sales and sums of logarithms per locality, quarter and property type.

    Types are stripped and lower-cased; sales without one form a type of their own.
    """
    sales = staged_sales.where("locality is not null and registration_quarter is not null and area_sqft > 0").select(
        "locality", F.col("registration_quarter").alias("quarter"),
        F.coalesce(F.concat(F.lit("="), F.lower(strip("property_type"))), F.lit("")).alias("kind"),
        F.ln(F.col("area_sqft").cast("double")).alias("x"), F.ln(F.col("price_per_sqft").cast("double")).alias("y"),
    )
    return sales.groupBy(*CELL, "kind").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"),
        F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("y")).alias("xy"),
    )


def _fit(sums: DataFrame) -> tuple[dict[str, float], float, float]:
    """Effect of each property type, slope on the area, and their mean contribution over all sales."""
    cell = Window.partitionBy(*CELL)
    rows = sums.withColumns({f"cell_{c}": F.sum(c).over(cell) for c in ("n", "x", "y")})
    less_mean = lambda total, left, right: F.sum(F.col(total) - F.col(left) * F.col(f"cell_{right}") / F.col("cell_n"))
    per_kind = rows.groupBy("kind").agg(
        F.sum("n").alias("n"), F.sum("x").alias("x"), less_mean("x", "n", "x").alias("kind_x"), less_mean("y", "n", "y").alias("kind_y"),
        less_mean("xx", "x", "x").alias("xx"), less_mean("xy", "x", "y").alias("xy"),
    ).orderBy("kind").collect()  # one row for each property type
    beside = sums.withColumns({"cell_n": F.sum("n").over(cell), "others": F.collect_list(F.struct("kind", "n")).over(cell)})
    together = beside.withColumn("other", F.explode("others")).groupBy(
        "kind", F.col("other.kind").alias("other_kind")
    ).agg(F.sum(F.col("n") * F.col("other.n") / F.col("cell_n")).alias("shared")).collect()

    place = {r.kind: i for i, r in enumerate(per_kind)}
    slope = len(place)
    left, right = np.zeros((slope + 1, slope + 1)), np.zeros(slope + 1)
    for r in per_kind:
        i = place[r.kind]
        left[i, i] += r.n
        left[i, slope] = left[slope, i] = r.kind_x
        left[slope, slope] += r.xx
        right[i] = r.kind_y
        right[slope] += r.xy
    for r in together:
        left[place[r.kind], place[r.other_kind]] -= r.shared
    # types that never sell side by side leave a choice, of which this takes the smallest effects
    found = np.linalg.lstsq(left, right, rcond=1e-10)[0]
    effects = {kind: float(found[i]) for kind, i in place.items()}
    sales = sum(r.n for r in per_kind)
    mean = sum(effects[r.kind] * r.n + found[slope] * r.x for r in per_kind) / max(sales, 1)
    return effects, float(found[slope]), float(mean)


def price_index(sums: DataFrame) -> DataFrame:
    """Unit price that the homes of all sales would have in each locality and quarter, and its growth over a year."""
    effects, slope, mean = _fit(sums)
    types = sums.sparkSession.createDataFrame(list(effects.items()), "kind string, effect double")
    cells = sums.join(F.broadcast(types), "kind").groupBy(*CELL).agg(  # one row for each property type
        F.sum("n").alias("sales"),
        (F.sum(F.col("y") - F.col("n") * F.col("effect") - slope * F.col("x")) / F.sum("n")).alias("_level"),
    ).withColumn("standard_price_psf", F.exp(F.col("_level") + mean))
    year_before = Window.partitionBy("locality").orderBy(F.year("quarter") * 4 + F.quarter("quarter")).rangeBetween(-4, -4)
    return cells.select(
        *CELL, "sales", "standard_price_psf",
        (100 * (F.col("standard_price_psf") / F.first("standard_price_psf").over(year_before) - 1)).alias("yoy_growth_pct"),
    )
