"""Delay model: split, impute, scale, weight, fit, evaluate and score.

Every step is a Spark aggregate or MLlib estimator over the feature rows;
only fitted parameters (medians, means, coefficients, trees) come back to
Spark's driver. The history features include each project's own outcome, so the
hold-out metrics are optimistic; ``LABEL_LEAK_NOTE`` says so wherever
metrics are written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions.bands import risk_band
from deedline.operators.ranking import bucketed_running
from deedline.plans.features import FEATURES
from deedline.session import checkpoint_dir

LABEL = "is_delayed"
TEST_SHARE = 0.2
#: Smaller leaves follow single projects, which tells little about later ones.
LEAST_ROWS_PER_LEAF = 10
ROWS_PER_TASK = 50_000
#: Beyond one task for each core, tasks of a pass are made larger rather than more.
MOST_ROWS_PER_TASK = 1_000_000
LABEL_LEAK_NOTE = (
    "Builder history features include each project's own delivery outcome, "
    "so hold-out metrics overstate accuracy on genuinely new projects."
)


# ---------- split ----------

def _split_hash(seed: int):
    return F.xxhash64(F.lit(seed), F.col("project_id"))


def stratified_split(features: DataFrame, seed: int = 42, test_share: float = TEST_SHARE) -> DataFrame:
    """Seeded split keeping each class's share: exactly round-half-up(share × n_c) test rows per class.

    Rows are ordered within their class by a seeded hash of the project id
    (ties by id), so the split depends only on seed and id. Positions come
    from ``bucketed_running`` on the hash's top 16 bits, so no task holds a
    whole class.
    """
    labelled = features.filter(F.col(LABEL).isNotNull()).select("project_id", LABEL)
    h = _split_hash(seed)
    pos = bucketed_running(
        labelled.withColumn("_h", h), [LABEL], F.shiftright("_h", 48).cast("int"),
        [F.col("_h"), F.col("project_id")], {"_pos": F.lit(1)},
    )
    sizes = labelled.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_n"))
    quota = sizes.select(
        LABEL, F.round(F.col("_n").cast("decimal(20,0)") * F.lit(test_share).cast("decimal(10,4)"), 0).cast("long").alias("_k")
    )
    return pos.join(F.broadcast(quota), LABEL).select(
        "project_id", F.col(LABEL).cast("int").alias(LABEL),
        F.when(F.col("_pos") <= F.col("_k"), "test").otherwise("train").alias("split"),
    )


# ---------- preprocessing ----------

def median_impute(features: DataFrame, split: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: median over training rows (interpolated) and nulls over all rows."""
    return _medians(features, _training_rows(features, split), columns)


def _training_rows(features: DataFrame, split: DataFrame) -> DataFrame:
    return features.join(split.filter(F.col("split") == "train").select("project_id"), "project_id", "left_semi")


def _medians(features: DataFrame, train: DataFrame, columns: Sequence[str]) -> DataFrame:
    med = train.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(c) for c in columns])
    nulls = features.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _long(med, "train_median", "double").join(_long(nulls, "null_count", "bigint"), "feature")


def _long(wide: DataFrame, name: str, dtype: str) -> DataFrame:
    """One-row frame with a column per feature → one row per feature."""
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast(dtype).alias(name)) for c in wide.columns
    ])).alias("r")).select("r.*")


def apply_impute(features: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    return features.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.lit(median).cast("double")) for c, median in medians.items()
    })


def standardize(imputed: DataFrame, split: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: training mean and population deviation (0 replaced by 1)."""
    return _scales(_training_rows(imputed, split), columns)


def _scales(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    agg = train.agg(*[x for c in columns for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))])
    return agg.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("feature"), F.col(f"m_{c}").cast("double").alias("mean"),
            F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).cast("double").alias("std"),
        ) for c in columns
    ])).alias("r")).select("r.*")


def class_weights(split: DataFrame) -> DataFrame:
    """Per class: training rows, the logistic weight n ÷ (2 n_c) and the boosted weight n0 ÷ n1 for class 1."""
    train = split.filter(F.col("split") == "train")
    per = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_rows"))
    tot = train.agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(LABEL) == 0).alias("_n0"), F.count_if(F.col(LABEL) == 1).alias("_n1")
    )
    j = per.crossJoin(F.broadcast(tot))
    return j.select(
        F.col(LABEL).cast("int").alias(LABEL), F.col("n_rows").cast("bigint"),
        (F.col("_n") / (F.lit(2.0) * F.col("n_rows"))).alias("logistic_weight"),
        F.when(F.col(LABEL) == 0, F.lit(1.0)).otherwise(F.col("_n0") / F.col("_n1")).alias("boosted_weight"),
    )


# ---------- fitting ----------

@dataclass
class FittedModels:
    features: DataFrame      # all feature rows, imputed, with split and weights
    medians: dict
    scaling: dict
    weights: dict
    logistic: object
    boosted: object
    train_rows: int
    test_rows: int


def cut_off(rows: DataFrame) -> DataFrame:
    """The same rows without the plan that made them, when the session names a checkpoint folder."""
    return rows.checkpoint() if checkpoint_dir(rows.sparkSession) else rows


def keep_rows(rows: DataFrame) -> DataFrame:
    """Keep rows for many passes, cut off from the plan that made them when the session names a checkpoint folder.

    Every task on cached rows otherwise carries that whole plan and reports
    its metrics to Spark's driver, in each of the thousands of passes of a fit.
    """
    return cut_off(rows).persist(StorageLevel.MEMORY_AND_DISK)


def tasks_per_pass(rows: int, cores: int) -> int:
    """Tasks for one pass over ``rows`` training rows: few for small tables, then one for each core until they get too large."""
    return min(rows // ROWS_PER_TASK + 1, max(cores, rows // MOST_ROWS_PER_TASK + 1))


def with_split(features: DataFrame, seed: int = 42) -> DataFrame:
    """Feature rows with a ``split`` column, null where the label is; one that they already have stays.

    The split is joined once for all that is learned from it. A join for each
    parameter would send the training rows' project ids to Spark's driver
    every time.
    """
    if "split" in features.columns:
        return features
    return cut_off(features.join(stratified_split(features, seed).select("project_id", "split"), "project_id", "left"))


def prepare(features: DataFrame, seed: int = 42, columns: Sequence[str] = FEATURES):
    """Split, impute, scale and weight; returns the prepared rows and fitted parameters.

    All parameters come from training rows alone. A ``split`` column of the
    rows replaces the seeded split; ``columns`` are the features to learn from.
    """
    rows = with_split(features, seed)
    in_training = F.col("split") == "train"
    medians = {r["feature"]: r["train_median"] for r in _medians(rows, rows.filter(in_training), columns).collect()}
    imputed = apply_impute(rows, medians)
    scaling = {r["feature"]: (r["mean"], r["std"]) for r in _scales(imputed.filter(in_training), columns).collect()}
    weights = {r[LABEL]: (r["logistic_weight"], r["boosted_weight"]) for r in class_weights(rows).collect()}
    lw = F.create_map(*[x for k, (lwt, _b) in weights.items() for x in (F.lit(k), F.lit(lwt))])
    bw = F.create_map(*[x for k, (_l, bwt) in weights.items() for x in (F.lit(k), F.lit(bwt))])
    scaled_cols = {
        f"z_{c}": (F.col(c) - F.lit(scaling[c][0] or 0.0)) / F.lit(scaling[c][1] or 1.0) for c in columns
    }
    prepared = (
        imputed.withColumns(scaled_cols)
        .withColumn("logistic_weight", lw[F.col(LABEL)])
        .withColumn("boosted_weight", bw[F.col(LABEL)])
        .withColumn("label", F.col(LABEL).cast("double"))
    )
    prepared = VectorAssembler(inputCols=list(columns), outputCol="raw_features", handleInvalid="keep").transform(prepared)
    prepared = VectorAssembler(inputCols=list(scaled_cols), outputCol="scaled_features", handleInvalid="keep").transform(prepared)
    return prepared, medians, scaling, weights


def fit_models(features: DataFrame, seed: int = 42, trees: int = 200, columns: Sequence[str] = FEATURES) -> FittedModels:
    """Fit both models; boosting checkpoints every 10 rounds when the session names a checkpoint folder."""
    prepared, medians, scaling, weights = prepare(features, seed, columns)
    prepared = keep_rows(prepared)
    train = prepared.filter(F.col("split") == "train")
    n_train = train.count()
    train = train.coalesce(tasks_per_pass(n_train, features.sparkSession.sparkContext.defaultParallelism))
    n_test = prepared.filter(F.col("split") == "test").count()
    logistic = LogisticRegression(
        featuresCol="scaled_features", labelCol="label", weightCol="logistic_weight",
        maxIter=1000, regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, tol=1e-10,
    ).fit(train)
    boosted = GBTClassifier(
        featuresCol="raw_features", labelCol="label", weightCol="boosted_weight",
        maxIter=trees, maxDepth=4, stepSize=0.05, subsamplingRate=0.8,
        featureSubsetStrategy="0.8", seed=seed, lossType="logistic", maxBins=256,
        minInstancesPerNode=LEAST_ROWS_PER_LEAF, checkpointInterval=10,
    ).fit(train)
    return FittedModels(prepared, medians, scaling, weights, logistic, boosted, n_train, n_test)


def _scores(model, rows: DataFrame, name: str) -> DataFrame:
    out = model.transform(rows)
    p = vector_to_array("probability")[1]
    return out.select(
        F.lit(name).alias("model"), "project_id", F.col(LABEL).cast("int").alias(LABEL),
        p.alias("probability"), F.when(p >= 0.5, 1).otherwise(0).alias("prediction"),
    )


def test_predictions(fm: FittedModels, which: str) -> DataFrame:
    test = fm.features.filter(F.col("split") == "test")
    model = fm.logistic if which == "logistic" else fm.boosted
    return _scores(model, test, which)


def all_test_predictions(fm: FittedModels) -> DataFrame:
    return test_predictions(fm, "logistic").unionByName(test_predictions(fm, "boosted"))


# ---------- evaluation ----------

def classification_report(preds: DataFrame) -> DataFrame:
    """Per model: per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    c = preds.groupBy("model").agg(
        F.count_if((F.col(LABEL) == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if((F.col(LABEL) == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col(LABEL) == 1) & (F.col("prediction") == 0)).alias("fn"),
        F.count_if((F.col(LABEL) == 0) & (F.col("prediction") == 0)).alias("tn"),
    )
    div, f1 = _safe_div, _f1
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0, n = tp + fn, tn + fp, tp + fp + fn + tn
    rows = [
        ("On Time", p0, r0, f1(p0, r0), s0),
        ("Delayed", p1, r1, f1(p1, r1), s1),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), div(tp + tn, n), n),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, n),
        ("weighted avg", div(p0 * s0 + p1 * s1, n), div(r0 * s0 + r1 * s1, n),
         div(f1(p0, r0) * s0 + f1(p1, r1) * s1, n), n),
    ]
    return c.select("model", F.explode(F.array(*[
        F.struct(F.lit(lbl).alias("label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                 f.cast("double").alias("f1"), s.cast("bigint").alias("support"))
        for lbl, p, r, f, s in rows
    ])).alias("r")).select("model", "r.*")


def _safe_div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def _f1(p, r):
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


_ROC_BUCKETS = 4096


def _thresholds(preds: DataFrame) -> DataFrame:
    return preds.groupBy("model", "probability").agg(
        F.count_if(F.col(LABEL) == 1).alias("_pos"), F.count_if(F.col(LABEL) == 0).alias("_neg")
    )


def _bucket(p):
    return F.least(F.greatest(F.floor(p * _ROC_BUCKETS), F.lit(0)), F.lit(_ROC_BUCKETS - 1)).cast("int")


def roc_auc(preds: DataFrame) -> DataFrame:
    """Share of (delayed, on-time) pairs ranked correctly, ties counting one half."""
    t = _thresholds(preds)
    run = bucketed_running(t, ["model"], _bucket(F.col("probability")), [F.col("probability").asc()],
                           {"_neg_le": F.col("_neg")})
    part = run.groupBy("model").agg(
        F.sum(F.col("_pos") * (F.col("_neg_le") - F.col("_neg")) + F.col("_pos") * F.col("_neg") / 2.0).alias("_good"),
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
    )
    return part.select(
        "model", F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_good") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
    )


def roc_curve(preds: DataFrame) -> DataFrame:
    """Per model: (fpr, tpr) at every distinct threshold in descending order, from (0, 0)."""
    t = _thresholds(preds)
    run = bucketed_running(
        t, ["model"], _bucket(F.col("probability")), [F.col("probability").desc()],
        {"_tp": F.col("_pos"), "_fp": F.col("_neg"), "_k": F.lit(1)}, descending_buckets=True,
    )
    totals = t.groupBy("model").agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    rate = _safe_div
    pts = run.join(F.broadcast(totals), "model").select(
        "model", F.col("_k").cast("int").alias("point_no"), F.col("probability").alias("threshold"),
        rate(F.col("_fp"), F.col("_N")).alias("fpr"), rate(F.col("_tp"), F.col("_P")).alias("tpr"),
    )
    origin = totals.select(
        "model", F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(pts)


def test_metrics(preds: DataFrame) -> DataFrame:
    """Per model: ROC AUC, precision and recall of the delayed class, and accuracy."""
    report = classification_report(preds)
    delayed = report.filter(F.col("label") == "Delayed").select(
        "model", F.col("precision").alias("precision_delayed"), F.col("recall").alias("recall_delayed")
    )
    accuracy = report.filter(F.col("label") == "accuracy").select("model", F.col("f1").alias("accuracy"))
    return roc_auc(preds).select("model", "roc_auc").join(delayed, "model").join(accuracy, "model")


def display_name(feature: str) -> str:
    """'feat_builder_avg_delay_days' → 'Builder Avg Delay Days'."""
    base = feature[5:] if feature.startswith("feat_") else feature
    return " ".join(w[:1].upper() + w[1:] for w in base.split("_"))


def split_gain_importance(nodes: list[dict], n_features: int) -> list[float]:
    """Each feature's mean gain per split, as a share of the sum of these means.

    A split's gain is the loss reduction over the training rows that reach it
    (impurity gain × cover), on the scale of its own tree.
    """
    total, splits = [0.0] * n_features, [0] * n_features
    for n in nodes:
        if n["leftChild"] >= 0:
            total[int(n["featureIndex"])] += float(n["gain"]) * float(n["cover"])
            splits[int(n["featureIndex"])] += 1
    means = [t / k if k else 0.0 for t, k in zip(total, splits)]
    s = sum(means)
    return [m / s if s > 0 else 0.0 for m in means]


def feature_importance(fm: FittedModels, nodes: list[dict]) -> DataFrame:
    """Boosted-model importances from the saved node table, sorted, with display names."""
    spark = fm.features.sparkSession
    imp = split_gain_importance(nodes, len(FEATURES))
    rows = [(f, display_name(f), float(imp[i])) for i, f in enumerate(FEATURES)]
    df = spark.createDataFrame(rows, "feature string, display_name string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank_no", F.row_number().over(w).cast("int"))


def delay_scores(fm: FittedModels) -> DataFrame:
    """All feature rows with ``delay_probability``, by the boosted model."""
    return fm.boosted.transform(fm.features).withColumn("delay_probability", vector_to_array("probability")[1])


def risk_watchlist(fm: FittedModels, k: int = 20) -> DataFrame:
    scored = delay_scores(fm).filter(F.col(LABEL).isNull()).select(
        "project_id", "project_name", "builder_name", "locality", "expected_completion_date", "delay_probability"
    )
    order = [F.col("delay_probability").desc(), F.col("project_id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "project_id", "project_name", "builder_name", "locality", "expected_completion_date",
        "delay_probability", risk_band("delay_probability").alias("risk_band"),
    )


def label_summary(features: DataFrame) -> DataFrame:
    """Per builder risk tier and overall: labelled, delayed and active rows and the delay rate."""
    aggs = [
        F.count(LABEL).cast("bigint").alias("labelled_rows"),
        F.count_if(F.col(LABEL) == 1).cast("bigint").alias("delayed_rows"),
        F.count_if(F.col(LABEL).isNull()).cast("bigint").alias("active_rows"),
    ]
    per = features.groupBy(F.col("feat_builder_risk_tier").cast("int").alias("feat_builder_risk_tier")).agg(*aggs)
    overall = features.agg(*aggs).select(F.lit(None).cast("int").alias("feat_builder_risk_tier"), "*")
    out = per.filter(F.col("feat_builder_risk_tier").isNotNull()).unionByName(overall)
    return out.withColumn(
        "delay_rate_pct",
        F.when(F.col("labelled_rows") > 0, F.lit(100.0) * F.col("delayed_rows") / F.col("labelled_rows")),
    )


def delay_box_stats(features: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier count of builder mean delay per outcome."""
    x = F.col("feat_builder_avg_delay_days").cast("double")
    rows = features.filter(F.col(LABEL).isNotNull() & x.isNotNull()).select(F.col(LABEL).cast("int").alias(LABEL), x.alias("x"))
    q = rows.groupBy(LABEL).agg(F.percentile("x", [0.25, 0.5, 0.75]).alias("_q"), F.count(F.lit(1)).alias("n"))
    q = q.select(LABEL, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    j = rows.join(F.broadcast(q), LABEL)
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    w = j.groupBy(LABEL, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("whisker_high"),
    )
    j2 = rows.join(F.broadcast(w.select(LABEL, "whisker_low", "whisker_high")), LABEL)
    out = j2.groupBy(LABEL).agg(
        F.count_if((F.col("x") < F.col("whisker_low")) | (F.col("x") > F.col("whisker_high"))).alias("outlier_count")
    )
    return w.join(out, LABEL).select(
        LABEL, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outlier_count").cast("bigint"),
    )
