"""Prepare a folder of documents for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and works on what its predecessor
kept; ``folder`` holds the labels and the benchmark. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.llm import quality
from deedline.llm.boilerplate import without_boilerplate
from deedline.llm.decontamination import without_contamination
from deedline.llm.lineage import settled
from deedline.llm.packing import packed_documents
from deedline.llm.queries import LEAST_QUALITY, quality_model
from deedline.llm.simhash import without_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that the quality classifier scores low."""
    model = quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.scored(docs, model, score="quality_score").where(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the lines that a source repeats on many documents; ``n_chars`` follows the text."""
    cleaned = without_boilerplate(docs)
    length = F.when(F.col("dropped_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return without_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold an item of the benchmark."""
    return without_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_site_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, folder))
    return docs
