"""Cut a plan's lineage with a table in the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame

from deedline.session import checkpoint_dir


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` once and return the written table.

    Later stages read the files instead of computing the rows again, also
    after executors are lost, and the planner knows the table's size. The
    files lie in the session's checkpoint folder and go when the session's
    JVM ends. Only a local session without such a folder gets a temporary one.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    path = f"{root}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)
