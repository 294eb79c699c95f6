"""Table sinks: whole-table replacement stamped with a load time, and CSV export."""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Empty file that marks a complete version of a table.
CURRENT = "_CURRENT"


def warehouse_root(spark: SparkSession, warehouse: str | None = None) -> str:
    """Where published tables live: the given folder, else the session's warehouse folder."""
    root = warehouse or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def load_stamp() -> _dt.datetime:
    """One UTC load time for a whole run (naive, UTC)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


class Written(NamedTuple):
    """One version of a table: how many rows were written, and the folder that holds them."""

    rows: int
    path: str


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_table(df: DataFrame, path: str, keep_if_empty: bool = False) -> Written:
    """Write ``df`` as the newest version of the table at ``path``.

    Every version has a folder of its own and counts once it is complete, so
    jobs that read an older one, or write at the same time, don't disturb each
    other. Old versions stay until someone removes them. With
    ``keep_if_empty``, a frame without rows doesn't replace the table.
    """
    spark = df.sparkSession
    version = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.parquet(version)
    rows = spark.read.schema(df.schema).parquet(version).count()
    if rows or not keep_if_empty:
        mark, files = _file_system(spark, f"{version}/{CURRENT}")
        files.create(mark, True).close()
    return Written(rows, version)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of a table, or None."""
    table, files = _file_system(spark, path)
    if not files.exists(table):
        return None
    for name in sorted((x.getPath().getName() for x in files.listStatus(table)), reverse=True):
        if files.exists(_file_system(spark, f"{path}/{name}/{CURRENT}")[0]):
            return f"{path}/{name}"
    return None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table that ``write_table`` or ``replace_table`` wrote."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table has been written to {path}")
    return spark.read.parquet(version)


def replace_table(df: DataFrame, path: str, loaded_at: _dt.datetime | None = None) -> Written:
    """Replace the table at ``path`` with ``df`` stamped with ``_loaded_at``; without rows the table stays as it is."""
    return write_table(df.withColumn("_loaded_at", F.lit(loaded_at or load_stamp()).cast("timestamp")), path, keep_if_empty=True)


def save_csv(df: DataFrame, path: str) -> None:
    """Save rows as CSV files with a header row."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))
