import random

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from deedline.plans import attributions, model
from deedline.plans.features import FEATURES


def feature_rows(spark, n=300, seed=1):
    """Made-up feature rows: the delay label follows the builder delay rate, plus noise and unlabelled rows."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rate = rnd.uniform(0, 100)
        label = None if i % 10 == 0 else int(rate + rnd.gauss(0, 20) > 50)
        feats = [rnd.randint(10, 500), rnd.randint(300, 1500), rnd.gauss(0, 50), rate, rnd.randint(0, 9),
                 rnd.uniform(0, 3), rnd.randint(1, 4), rnd.uniform(4, 30), rnd.uniform(10, 90), rnd.randint(0, 1), 0]
        if i % 7 == 0:
            feats[2] = None
        rows.append((f"P{i:04d}", label, *feats))
    schema = "project_id string, is_delayed int, " + ", ".join(
        f"{c} {'double' if c in ('feat_builder_avg_delay_days', 'feat_builder_delay_rate_pct', 'feat_complaints_per_100_units', 'feat_locality_inventory_months', 'feat_locality_absorption_rate') else 'bigint'}"
        for c in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_split_is_exact_and_deterministic(spark):
    f = feature_rows(spark)
    a = model.stratified_split(f, 42)
    counts = {(r.is_delayed, r.split): r["count"] for r in a.groupBy("is_delayed", "split").count().collect()}
    for cls in (0, 1):
        n = counts.get((cls, "train"), 0) + counts.get((cls, "test"), 0)
        assert counts.get((cls, "test"), 0) == int(0.2 * n + 0.5)
    b = model.stratified_split(f.repartition(7), 42)
    assert sorted(a.collect()) == sorted(b.collect())
    c = model.stratified_split(f, 7)
    assert sorted(a.collect()) != sorted(c.collect())


def test_median_uses_training_rows_and_interpolates(spark):
    f = feature_rows(spark)
    split = model.stratified_split(f, 42)
    med = {r.feature: r for r in model.median_impute(f, split).collect()}
    train_ids = [r.project_id for r in split.filter("split = 'train'").collect()]
    vals = sorted(r[0] for r in f.filter(F.col("project_id").isin(train_ids)).select("feat_builder_avg_delay_days").collect() if r[0] is not None)
    assert abs(med["feat_builder_avg_delay_days"].train_median - float(np.median(vals))) < 1e-9
    assert med["feat_builder_avg_delay_days"].null_count == f.filter(F.col("feat_builder_avg_delay_days").isNull()).count()


def test_auc_curve_and_report_match_brute_force(spark):
    rnd = random.Random(3)
    preds = [("m", f"P{i}", int(rnd.random() < 0.4), round(rnd.random(), 1)) for i in range(200)]
    df = spark.createDataFrame(preds, "model string, project_id string, is_delayed int, probability double").withColumn(
        "prediction", (F.col("probability") >= 0.5).cast("int"))
    pos = [p for _, _, y, p in preds if y == 1]
    neg = [p for _, _, y, p in preds if y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    auc = model.roc_auc(df).collect()[0]
    assert abs(auc.roc_auc - brute) < 1e-12 and auc.positives == len(pos)
    pts = sorted((r.point_no, r.fpr, r.tpr) for r in model.roc_curve(df).collect())
    assert pts[0][1:] == (0.0, 0.0) and pts[-1][1:] == (1.0, 1.0)
    area = sum((x1 - x0) * (y0 + y1) / 2 for (_, x0, y0), (_, x1, y1) in zip(pts, pts[1:]))
    assert abs(area - brute) < 1e-12
    rep = {r.label: r for r in model.classification_report(df).collect()}
    tp = sum(1 for _, _, y, p in preds if y == 1 and p >= 0.5)
    fp = sum(1 for _, _, y, p in preds if y == 0 and p >= 0.5)
    assert abs(rep["Delayed"].precision - tp / (tp + fp)) < 1e-12
    assert rep["accuracy"].support == 200


def test_tree_attributions_add_up_to_margin(spark, tmp_path):
    f = feature_rows(spark).filter(F.col("is_delayed").isNotNull()).fillna(0.0)
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="v").transform(f).withColumn("label", F.col("is_delayed").cast("double"))
    gbt = GBTClassifier(featuresCol="v", labelCol="label", maxIter=8, maxDepth=4, seed=1).fit(data)
    path = str(tmp_path / "gbt")
    gbt.write().overwrite().save(path)
    nodes = attributions.read_tree_nodes(spark, path)
    shap = attributions.shap_attributions(f, nodes, list(gbt.treeWeights))
    total = shap.groupBy("project_id").agg((F.sum("attribution") + F.first("base_value")).alias("s"))
    margin = gbt.transform(data).select("project_id", (2 * vector_to_array("rawPrediction")[1]).alias("m"))
    worst = total.join(margin, "project_id").agg(F.max(F.abs(F.col("s") - F.col("m")))).collect()[0][0]
    assert worst < 1e-9
    assert shap.count() == f.count() * len(FEATURES)


def test_display_names():
    assert model.display_name("feat_builder_avg_delay_days") == "Builder Avg Delay Days"


def test_importance_is_the_mean_gain_of_a_split():
    leaf = {"leftChild": -1, "featureIndex": -1, "gain": -1.0, "cover": 5.0}
    split = [{"leftChild": 1, "featureIndex": f, "gain": g, "cover": c} for f, g, c in ((0, 0.5, 10), (0, 0.1, 10), (2, 0.2, 5))]
    assert np.allclose(model.split_gain_importance([leaf, *split], 3), [0.75, 0.0, 0.25])
