import os

import pytest

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stages_on_whole_tables(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    if not os.path.isdir(folder):
        pytest.skip(f"no {size} tables")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.settled(stage(spark, docs, folder))
        if name != "packing":
            assert docs.dtypes == columns
            assert 0.5 * before < docs.count() <= before
    assert {"doc_id", "piece", "sequence_id", "offset"} <= set(docs.columns) and docs.count() > 0
