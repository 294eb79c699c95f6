"""Deal rows into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges into which hashes (by their first 12 bits) and ranks are cut, so that no sort sees more than its range's rows.
RANGES = 1 << 12


def _before(counts: DataFrame, over) -> DataFrame:
    """Add ``before``, the rows of all earlier ranges, and ``total``, those of all ranges."""
    earlier = F.sum("n").over(over.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumns({"before": F.coalesce(earlier, F.lit(0)), "total": F.sum("n").over(over)}).drop("n")


def interleaved_shards(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 42) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0) to every row.

    Rows are shuffled within each source by a seeded hash of ``key`` and ranked;
    the r-th of n rows gets the fraction (r - ½) / n. All rows are then ordered
    by their fraction and cut into equal runs: shards differ by at most one row,
    and each holds every source in proportion. A null source is a source of its
    own. Rows that repeat a key are dealt like others. Columns named ``shard``
    or ``slot`` are replaced. All columns travel through two shuffles: pass
    keys rather than texts where the texts are large.
    """
    own = rows.drop("shard", "slot").columns
    drawn = rows.select(F.struct(*own).alias("row"), F.col(source).alias("source"), F.xxhash64(F.lit(seed), F.col(key)).alias("draw"), F.col(key).alias("key"))
    drawn = drawn.withColumn("range", F.shiftrightunsigned("draw", 52))
    counts = _before(drawn.groupBy("source", "range").agg(F.count("*").alias("n")), Window.partitionBy("source"))
    counts = counts.select(F.col("source").alias("of"), F.col("range").alias("in_range"), "before", "total")
    place = F.row_number().over(Window.partitionBy("source", "range").orderBy("draw", "key"))
    ranked = (
        drawn.withColumn("place", place)
        .join(counts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in_range")))
        .select("row", "draw", "key", ((F.col("before") + F.col("place") - 0.5) / F.col("total")).alias("fraction"))
        .withColumn("range", F.floor(F.col("fraction") * RANGES))
    )
    counts = _before(ranked.groupBy("range").agg(F.count("*").alias("n")), Window.partitionBy(F.lit(0)))
    place = F.row_number().over(Window.partitionBy("range").orderBy("fraction", "draw", "key"))
    position = F.col("before") + F.col("place") - 1
    return (
        ranked.withColumn("place", place)
        .join(counts, "range")
        .select("row", position.alias("position"), "total")
        .withColumn("shard", F.expr(f"int(position * {shards} div total)"))
        .withColumn("slot", F.expr(f"position - (shard * total + {shards - 1}) div {shards}"))
        .select("row.*", "shard", "slot")
    )
