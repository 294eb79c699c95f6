import random
import zlib

import numpy as np

from deedline.llm import quality, toxicity
from deedline.llm.queries import labelled_sample, quality_scores, toxicity_scores


def auc(pairs):
    good, bad = ([s for s, y in pairs if y == v] for v in (1, 0))
    return np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])


def make_tables(spark, folder, label, mark):
    """Made-up documents; ``mark`` changes the words of those with label 1."""
    r = random.Random(14)
    texts, labels = [(9998, None), (9999, "")], []
    for i in range(900):
        own = ["".join(r.choices("etaoinshr", k=r.randint(2, 7))) for _ in range(r.randint(30, 200))]
        y = int(r.random() < 0.4)
        texts.append((i, " ".join(mark(r, own) if y else own)))
        labels.append((i, y))
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*labels, (5000, None)], f"doc_id long, {label} int").write.parquet(f"{folder}/labels.parquet")
    return dict(labels)


def check(rows, labels, least):
    assert len(rows) == 902 and all(0 <= x.score <= 1 and x.predicted == int(x.score >= least) for x in rows)
    assert all(x.held_out == (zlib.crc32(str(x.doc_id).encode()) % 5 == 0) for x in rows)
    assert auc([(x.score, labels[x.doc_id]) for x in rows if x.held_out and x.doc_id in labels]) > 0.95


def test_toxicity_on_held_out_documents(spark, tmp_path):
    def mark(r, own):
        own[r.randrange(len(own))] = r.choice(["Vileword", "nastyterm", "badname"])  # made up for the test
        return own

    labels = make_tables(spark, str(tmp_path), "toxic", mark)
    check(toxicity_scores(spark, str(tmp_path)).collect(), labels, 0.5)


def test_quality_on_held_out_documents(spark, tmp_path):
    labels = make_tables(spark, str(tmp_path), "quality", lambda r, own: [w if i % 9 else f"{w.title()}." for i, w in enumerate(own)])
    check(quality_scores(spark, str(tmp_path)).collect(), labels, 0.3)


def test_sample_holds_no_held_out_rows(spark, docs_of):
    docs = docs_of([str(i) for i in range(300)])
    sample = labelled_sample(docs, spark.range(300).selectExpr("id as doc_id", "1 as toxic"), "toxic", 100).collect()
    assert len(sample) == 100 and all(zlib.crc32(x.text.encode()) % 5 for x in sample)


def test_attention_gradients_match_differences():
    r = np.random.default_rng(15)
    text, label = np.array([0, 0, 0, 1, 3, 3]), np.array([1.0, 0.0, 1.0, 0.0])
    x = r.normal(size=(6, quality.INPUTS))
    model = quality.fit(x, text, label, steps=3)

    def loss(m):
        p = quality._forward(m, x, text, 4)[0]
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    for name, slope in quality.gradients(model, x, text, label).items():
        way = r.normal(size=slope.shape)
        ahead, back = (loss(model._replace(**{name: getattr(model, name) + s * 1e-5 * way})) for s in (1, -1))
        assert abs((ahead - back) / 2e-5 - (slope * way).sum()) < 1e-6


def test_models_without_rows_still_score(docs_of, spark):
    none = spark.createDataFrame([], "text string, label int")
    docs = docs_of(["a b", None])
    assert {x.score for x in toxicity.scored(docs, toxicity.learn(none)).collect()} == {0.5}
    assert all(0 <= x.score <= 1 for x in quality.scored(docs, quality.learn(none)).collect())
    assert quality.scored(docs.limit(0), quality.learn(none)).count() == 0
