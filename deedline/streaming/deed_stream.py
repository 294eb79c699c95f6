"""Incremental load of sale deeds as their files land.

The landing folder is read as a file stream in arrival order. Each
micro-batch is cleaned like the batch load (first valid line per id in
source order) and only ids not yet in the table are appended. Every batch
writes its own ``batch_id=N`` folder in overwrite mode and ignores its own
earlier output when checking ids, so a batch replayed after a failure
replaces itself instead of writing twice; the streaming checkpoint records
which files were done.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.plans.cleaning import TRANSACTION_TYPES, clean_transactions
from deedline.sources import landing, sinks


def stream_locations(spark: SparkSession, source: str, warehouse: str | None = None,
                     checkpoint: str | None = None) -> tuple[str, str]:
    """Target table and checkpoint folders, distinct per source path."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    root = sinks.warehouse_root(spark, warehouse)
    target = f"{root}/raw_transactions_stream/{tag}"
    if checkpoint is None:
        base = spark.conf.get("spark.sql.streaming.checkpointLocation", None) or f"{root}/_stream_checkpoints"
        checkpoint = f"{base.rstrip('/')}/deed_load_{tag}"
    return target, checkpoint


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _append_new_ids(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = clean_transactions(batch)
        if sinks.table_exists(spark, target):
            done = spark.read.parquet(target).filter(F.col("batch_id") < batch_id).select("transaction_id")
            cleaned = cleaned.join(done, "transaction_id", "left_anti")
        cleaned.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        success = f"{target}/_SUCCESS"
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(success)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            fs.create(path, True).close()

    return write


def run_deed_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over ``source``: a folder of landed deed files, or one Parquet file."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, source):
        stream = reader.option("recursiveFileLookup", "true").parquet(source)
    else:
        parent, name = source.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(parent)
    writer = stream.writeStream.foreachBatch(_append_new_ids(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_deeds(spark: SparkSession, target: str) -> DataFrame:
    """The streamed table with its declared columns."""
    if not sinks.table_exists(spark, target):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in TRANSACTION_TYPES.items()))
    return spark.read.parquet(target).select(*TRANSACTION_TYPES)


def incremental_deed_load(spark: SparkSession, folder: str, warehouse: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Process every deed landed so far and return the resulting raw transactions table."""
    source = f"{folder.rstrip('/')}/{landing.DEED_REGISTRATIONS}.parquet"
    target, ckpt = stream_locations(spark, source, warehouse, checkpoint)
    q = run_deed_stream(spark, source, target, ckpt)
    q.awaitTermination()
    return loaded_deeds(spark, target)
