"""Landed CSV files in a folder, and database tables.

``read_first_csv`` reads the first file of a candidate list that exists in
a folder, every field as a string (headers kept as written); with no
candidate present it returns an empty table. ``read_jdbc`` reads a database
table in parallel slices of a numeric column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_first_csv(spark: SparkSession, folder: str, candidates: Sequence[str]) -> DataFrame:
    for name in candidates:
        path = f"{folder.rstrip('/')}/{name}"
        if _exists(spark, path):
            return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
                    .option("multiLine", True).option("inferSchema", False).csv(path))
    return spark.createDataFrame([], "_empty string").drop("_empty")


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 16,
              properties: dict | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 5000) -> None:
    """Replace a database table with ``df`` using batched inserts."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()
