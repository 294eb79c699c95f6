"""The delay-model job: fit once per session and folder, then publish
predictions, metrics, importances, attributions and the watchlist."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.catalog import Registry
from deedline.plans import attributions, model
from deedline.plans.features import FEATURES, encode_risk_tier
from deedline.sources import sinks

METRICS = ("roc_auc", "precision_delayed", "recall_delayed", "accuracy")

_FITTED: dict[tuple, model.FittedModels] = {}


def _input_tag(spark: SparkSession, folder: str, seed: int, trees: int) -> str:
    """Identifies the landed inputs (paths, sizes, modification times) and the fit settings."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [folder, str(seed), str(trees)]
    for name in ("project_filings", "complaint_filings", "deed_registrations"):
        p = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = p.getFileSystem(conf)
        summary = fs.getContentSummary(p)
        parts += [name, str(summary.getLength()), str(fs.getFileStatus(p).getModificationTime())]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _rows_tag(feats: DataFrame) -> str:
    """Identifies the feature rows by their values, so a fit is never reused after data or cleaning changed."""
    digest = F.xxhash64(*feats.columns).cast("decimal(20,0)")
    return "-".join(str(x) for x in feats.agg(F.count(F.lit(1)), F.sum(digest)).collect()[0])


def _written(rows: DataFrame, path: str) -> DataFrame:
    """Write rows and read them back: fitting passes over them hundreds of times, and each task carries their lineage."""
    return rows.sparkSession.read.parquet(sinks.write_table(rows, path).path)


def with_stored_filings(spark: SparkSession, folder: str, warehouse: str | None = None) -> Registry:
    """Tables of ``folder`` over stored clean projects and complaints, which features without look-ahead read dozens of times."""
    tables, root = Registry(spark, folder), sinks.warehouse_root(spark, warehouse)
    return Registry(spark, folder, {
        "projects": _written(tables.raw_projects, f"{root}/models/clean_projects"),
        "complaints": _written(tables.raw_complaints, f"{root}/models/clean_complaints"),
    })


def fitted(spark: SparkSession, folder: str, seed: int = 42, trees: int = 200,
           warehouse: str | None = None, refit: bool = False) -> model.FittedModels:
    """Fit both models on the delay features of ``folder``, or reuse a fit of the same rows.

    Fits are kept for the session as long as the landed inputs stay the same,
    and saved under the warehouse folder by the values of the feature rows, so
    a later session loads them. ``refit`` always fits anew.
    """
    key = (id(spark.sparkContext._jsc), _input_tag(spark, folder, seed, trees))
    if key in _FITTED and not refit:
        return _FITTED[key]
    root = sinks.warehouse_root(spark, warehouse)
    feats = _written(Registry(spark, folder).delay_features, f"{root}/models/feature_rows")
    saved = f"{root}/models/fits/{_rows_tag(feats)}-{seed}-{trees}"
    if not refit and sinks.table_exists(spark, f"{saved}/train_rows"):
        prepared, medians, scaling, weights = model.prepare(feats, seed)
        prepared = model.keep_rows(prepared)
        counts = spark.read.parquet(f"{saved}/train_rows").collect()[0]
        fm = model.FittedModels(
            prepared, medians, scaling, weights,
            LogisticRegressionModel.load(f"{saved}/logistic"), GBTClassificationModel.load(f"{saved}/boosted"),
            counts["train_rows"], counts["test_rows"],
        )
    else:
        fm = model.fit_models(feats, seed, trees)
        fm.logistic.write().overwrite().save(f"{saved}/logistic")
        fm.boosted.write().overwrite().save(f"{saved}/boosted")
        spark.createDataFrame([(fm.train_rows, fm.test_rows)], "train_rows bigint, test_rows bigint").write.mode(
            "overwrite").parquet(f"{saved}/train_rows")
    replaced = _FITTED.pop(key, None)
    if replaced is not None:
        replaced.features.unpersist()
    _FITTED[key] = fm
    return fm


def model_path(spark: SparkSession, name: str, warehouse: str | None = None) -> str:
    return f"{sinks.warehouse_root(spark, warehouse)}/models/{name}"


def boosted_nodes(spark: SparkSession, fm: model.FittedModels, warehouse: str | None = None) -> list[dict]:
    path = model_path(spark, "boosted", warehouse)
    fm.boosted.write().overwrite().save(path)
    return attributions.read_tree_nodes(spark, path)


def importances(spark: SparkSession, folder: str) -> DataFrame:
    fm = fitted(spark, folder)
    return model.feature_importance(fm, boosted_nodes(spark, fm))


def shap_for_tests(spark: SparkSession, folder: str) -> DataFrame:
    fm = fitted(spark, folder)
    nodes = boosted_nodes(spark, fm)
    test = fm.features.filter(F.col("split") == "test")
    return attributions.shap_attributions(test, nodes, list(fm.boosted.treeWeights))


def publish_watchlist(spark: SparkSession, fm: model.FittedModels, warehouse: str | None = None) -> DataFrame:
    """Write the watchlist table and return its rows."""
    root = sinks.warehouse_root(spark, warehouse)
    return spark.read.parquet(sinks.write_table(model.risk_watchlist(fm), f"{root}/risk_watchlist").path)


def train_delay_models(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Fit both models anew, save them, and write importances, watchlist and hold-out metrics."""
    root = sinks.warehouse_root(spark, warehouse)
    fm = fitted(spark, folder, warehouse=root, refit=True)
    fm.logistic.write().overwrite().save(model_path(spark, "logistic", root))
    fm.boosted.write().overwrite().save(model_path(spark, "boosted", root))
    nodes = attributions.read_tree_nodes(spark, model_path(spark, "boosted", root))
    sinks.write_table(model.feature_importance(fm, nodes), f"{root}/feature_importance")
    test = fm.features.filter(F.col("split") == "test")
    shap = attributions.shap_attributions(test, nodes, list(fm.boosted.treeWeights))
    written = sinks.write_table(shap, f"{root}/shap_attributions")
    sinks.write_table(attributions.mean_abs_attribution(spark.read.parquet(written.path)), f"{root}/shap_summary")
    publish_watchlist(spark, fm, root)
    preds = model.all_test_predictions(fm)
    metrics = model.test_metrics(preds).select(
        "model", F.lit(fm.train_rows).cast("bigint").alias("train_rows"),
        F.lit(fm.test_rows).cast("bigint").alias("test_rows"),
        "roc_auc", "precision_delayed", "recall_delayed", "accuracy",
    )
    written = sinks.write_table(metrics.withColumn("note", F.lit(model.LABEL_LEAK_NOTE)), f"{root}/model_metrics")
    return spark.read.parquet(written.path).drop("note")


def backtest(
    features: DataFrame, deliveries: DataFrame, cutoff: str = "2023-01-01", trees: int = 200, warehouse: str | None = None
) -> DataFrame:
    """Learn from projects delivered before ``cutoff``, then predict those that were under construction on it.

    ``features`` holds only what was known when each project was registered;
    ``deliveries`` has ``project_id`` and ``actual_completion_date``. Both
    models are fitted with the builder's risk tier as a number and as four
    indicators, at the same time: a single fit leaves cores idle between its
    many short passes. Nothing is fitted where the training rows lack a class.
    """
    spark, day = features.sparkSession, F.to_date(F.lit(str(cutoff)[:10]))
    past = features.where(F.col(model.LABEL).isNotNull() & (F.col("registration_date") < day))
    rows = past.join(deliveries.select("project_id", F.when(F.col("actual_completion_date") < day, "train").otherwise("test").alias("split")), "project_id")
    tier = "feat_builder_risk_tier"
    tiers = [f"tier_{k}" for k in range(1, 5)]
    rows = _written(rows.join(encode_risk_tier(rows), "project_id"), f"{sinks.warehouse_root(spark, warehouse)}/models/backtest_rows")
    sizes = {(r["split"], r[model.LABEL]): r["count"] for r in rows.groupBy("split", model.LABEL).count().collect()}
    n_train, n_test = (sizes.get((s, 0), 0) + sizes.get((s, 1), 0) for s in ("train", "test"))
    delayed = sizes.get(("test", 1), 0) / n_test if n_test else None
    encodings = {"plain": FEATURES, "one_hot": [*[c for c in FEATURES if c != tier], *tiers]}

    def tested(columns) -> dict:
        fm = model.fit_models(rows, trees=trees, columns=columns)
        predictions = model.all_test_predictions(fm).persist()  # the metrics read them several times
        metrics = {r["model"]: r for r in model.test_metrics(predictions).collect()}
        predictions.unpersist()
        fm.features.unpersist()
        return metrics

    metrics = [{}] * len(encodings)
    if sizes.get(("train", 0)) and sizes.get(("train", 1)):
        with ThreadPoolExecutor(len(encodings)) as fits:
            running = [fits.submit(inheritable_thread_target(spark)(tested), columns) for columns in encodings.values()]
            metrics = [fit.result() for fit in running]
    found = []
    for encoding, by_model in zip(encodings, metrics):
        for name in ("logistic", "boosted"):
            own = by_model.get(name)
            found.append((name, encoding, n_train, n_test, delayed, *[own and own[c] for c in METRICS]))
    return spark.createDataFrame(found, "model string, tier_encoding string, train_rows bigint, test_rows bigint, delayed_share double, "
                                 + ", ".join(f"{c} double" for c in METRICS))
