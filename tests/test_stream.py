import datetime as dt

from pyspark.sql import functions as F

from deedline.plans.cleaning import clean_transactions
from deedline.streaming import deed_stream
from tests.helpers import DEED_FIELDS, deed


def test_stream_matches_batch_and_survives_restart(spark, tmp_path):
    rows = [deed("T1", "a", "01/02/2020", "0", "5000000"), deed("T2", "a", "01/02/2020", "1000", "5000000")]
    rows += [deed("T1", "a", "01/02/2020", "1000", "4000000"), deed("T2", "a", "01/02/2020", "1000", "9000000")]
    rows += [deed(f"T{i}", "b", "03/03/2021", "900", "4500000") for i in range(3, 9)]
    schema = "source_file string, line_no int, landed_at timestamp, " + ", ".join(f"{f} string" for f in DEED_FIELDS)
    landed = spark.createDataFrame(
        [(f"d_{i}.csv", 2, dt.datetime(2021, 1, 1) + dt.timedelta(days=i)) + tuple(r.get(f) for f in DEED_FIELDS)
         for i, r in enumerate(rows)], schema)
    src = str(tmp_path / "landing")
    for i in range(len(rows)):
        landed.filter(F.col("source_file") == f"d_{i}.csv").coalesce(1).write.parquet(f"{src}/part={i:02d}")
    target, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    q = deed_stream.run_deed_stream(spark, src, target, ckpt, max_files_per_trigger=3)
    q.awaitTermination()
    first = deed_stream.loaded_deeds(spark, target).count()
    # a restart over the same files writes nothing twice
    deed_stream.run_deed_stream(spark, src, target, ckpt, max_files_per_trigger=3).awaitTermination()
    got = deed_stream.loaded_deeds(spark, target)
    want = clean_transactions(landed)
    assert first == got.count() == want.count() == 8
    assert got.exceptAll(want).count() == 0
    t1 = got.filter("transaction_id = 'T1'").collect()[0]
    assert str(t1.total_price_inr) == "4000000.00"
