import hashlib

from pyspark.sql import functions as F

from deedline.llm.multiset_hash import combined, digest, likeness, passage_sums
from deedline.llm.queries import edited_fingerprints


def test_order_does_not_matter_but_every_character_does(docs_of):
    texts = ["One. Two.\nThree.", "Three. Two.\nOne.", "One. Two.\n Three.", "", None, "x"]
    rows = passage_sums(docs_of(texts), ["doc_id"], ["text"]).select("doc_id", digest(F.col("text")).alias("digest")).collect()
    got = {x.doc_id: x.digest for x in rows}
    assert got[0] == got[1] and got[3] == got[4] and len(set(got.values())) == 4


def test_removing_and_adding_a_passage_updates_the_sums(docs_of):
    sums = lambda text, name: passage_sums(docs_of([(1, text)]), ["doc_id"], ["text"]).withColumnRenamed("text", name)
    row = sums("a. b. c.", "whole").join(sums(" b.", "part"), "doc_id").join(sums("a. c.", "rest"), "doc_id")
    whole, part, rest = F.col("whole"), F.col("part"), F.col("rest")
    got = row.select((combined(whole, part, -1) == rest).alias("less"), (combined(rest, part) == whole).alias("more"), likeness(whole, rest).alias("near")).first()
    assert got.less and got.more and 0.6 < got.near < 1


def test_documents_with_edited_texts(spark, tmp_path):
    texts = {3: "First sentence. Second one. Third thing! Fourth?", 7: "Ünï cödé 🙂🙂. More.", 8: None, 20: "a", 21: "A long text. " * 50, 90: "Other words here. And there.", 91: "Other words here. And there."}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {x.doc_id: x for x in edited_fingerprints(spark, str(tmp_path)).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, following = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[90].fingerprint == got[91].fingerprint and got[90].near_next == 1
    assert got[3].near_edited > got[3].near_next
