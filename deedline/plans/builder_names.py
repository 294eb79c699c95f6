"""Spellings of builder names that mean the same builder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that state a company's legal form.
LEGAL_FORMS = ("pvt", "private", "ltd", "limited", "llp", "co")


def core_name(key: Column) -> Column:
    """A lower-cased name without ``m/s``, legal forms and plural endings; empty when nothing else is left."""
    words = F.filter(F.split(key, r"[^\p{L}\p{Nd}]+"), lambda w: w != "")
    titled = (F.get(words, 0) == "m") & (F.get(words, 1) == "s")
    words = F.when(titled, F.slice(words, 3, F.size(words))).otherwise(words)
    words = F.filter(words, lambda w: ~w.isin(*LEGAL_FORMS))
    return F.array_join(F.transform(words, lambda w: F.regexp_replace(w, "(?<=.)s$", "")), " ")


def resolve_builders(staged_projects: DataFrame, staged_complaints: DataFrame) -> DataFrame:
    """Each builder key with the key that stands for its builder: the spelling with the most projects.

    Names with equal core names mean the same builder; a name without a core
    stands alone. Ties go to the key that sorts first.
    """
    rows = staged_projects.select("builder_key", F.lit(1).alias("_p"), F.lit(0).alias("_c")).unionAll(
        staged_complaints.select("builder_key", F.lit(0), F.lit(1))
    )
    keys = rows.filter(F.col("builder_key").isNotNull()).groupBy("builder_key").agg(
        F.sum("_p").alias("projects"), F.sum("_c").alias("complaints")
    )
    core = core_name(F.col("builder_key"))
    # a core never starts with a space, so these stand-ins match nothing else
    named = keys.withColumn("_core", F.when(core == "", F.concat(F.lit(" "), F.col("builder_key"))).otherwise(core))
    best = named.groupBy("_core").agg(
        F.min(F.struct((-F.col("projects")).alias("_order"), F.col("builder_key").alias("canonical_key"))).alias("_best")
    )
    return named.join(best, "_core").select("builder_key", "_best.canonical_key", "projects", "complaints")
