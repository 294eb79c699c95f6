"""The fitted models: optimum of the logistic loss, scaling, weights, and the back-test."""

import datetime as dt
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedline.plans import model, training
from deedline.plans.features import FEATURES


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up feature rows whose label follows two of the features."""
    draw = np.random.default_rng(3)
    x = draw.normal(size=(400, len(FEATURES))).round(3)
    x[:, 6] = draw.integers(1, 5, 400)
    x[:, 10] = 0  # a feature that never changes
    late = (x[:, 3] + 0.5 * x[:, 0] + 0.6 * draw.normal(size=400) > 0.4).astype(int)
    data = [(f"P{i}", int(late[i]), dt.date(2019 + i % 5, 1, 1), dt.date(2021 + i % 4, 6, 1), *[None if i % 37 == 5 and j == 1 else float(v) for j, v in enumerate(x[i])]) for i in range(400)]
    schema = "project_id string, is_delayed int, registration_date date, actual_completion_date date, " + ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(data, schema).persist()


def test_logistic_model_is_the_optimum(spark, rows):
    fm = model.fit_models(rows, trees=3)
    train = fm.features.where("split = 'train'").toPandas()
    raw = train[list(FEATURES)].to_numpy(float)
    mean, std = raw.mean(axis=0), raw.std(axis=0)
    std[std == 0] = 1
    for i, c in enumerate(FEATURES):
        assert fm.scaling[c] == pytest.approx((mean[i], std[i]))
    y = train["is_delayed"].to_numpy(float)
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    assert train["logistic_weight"].to_numpy() == pytest.approx(weight)
    assert fm.weights[1][1] == pytest.approx((1 - y).sum() / y.sum()) and fm.weights[0][1] == 1

    # Newton's method on the weighted losses plus half the squared norm of the coefficients
    x, w = np.column_stack([(raw - mean) / std, np.ones(len(y))]), np.zeros(len(FEATURES) + 1)
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + penalty + 1e-12 * np.eye(len(w)), x.T @ (weight * (p - y)) + penalty @ w)
    got = {r.project_id: r.probability for r in model._scores(fm.logistic, fm.features.where("split = 'train'"), "logistic").collect()}
    assert [got[i] for i in train["project_id"]] == pytest.approx(1 / (1 + np.exp(-x @ w)), abs=1e-3)
    fm.features.unpersist()


def test_backtest_learns_from_the_past(spark, rows, tmp_path):
    got = {(r.model, r.tier_encoding): r for r in training.backtest(rows, rows, "2023-01-01", trees=15, warehouse=str(tmp_path)).collect()}
    assert set(got) == {(m, e) for m in ("logistic", "boosted") for e in ("plain", "one_hot")}
    known = rows.where("registration_date < '2023-01-01'")
    later = known.where("actual_completion_date >= '2023-01-01'")
    for r in got.values():
        assert (r.train_rows, r.test_rows) == (known.count() - later.count(), later.count())
        assert r.delayed_share == pytest.approx(later.agg(F.avg("is_delayed")).first()[0])
        assert r.roc_auc > 0.75 and 0 < r.accuracy <= 1


def test_backtest_without_both_classes_fits_nothing(rows, tmp_path):
    one_class = rows.where("is_delayed = 1 or actual_completion_date >= '2023-01-01'")
    for r in training.backtest(one_class, one_class, "2023-01-01", warehouse=str(tmp_path)).collect():
        assert r.train_rows > 0 and r.test_rows > 0 and r.delayed_share is not None
        assert (r.roc_auc, r.precision_delayed, r.recall_delayed, r.accuracy) == (None,) * 4


def test_passes_over_training_rows_report_little(spark, rows):
    """Kept rows hold the same values without the plan that made them, and tasks don't multiply with the rows."""
    wide = rows.groupBy("project_id").agg(*[F.max(c).alias(c) for c in FEATURES]).join(rows.select("project_id", "is_delayed"), "project_id")
    kept = model.keep_rows(wide)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, wide.collect()))
    kept.unpersist()
    assert [model.tasks_per_pass(n, 12) for n in (0, 400, 120_000, 6_000_000, 40_000_000)] == [1, 1, 3, 12, 41]


def test_the_split_is_joined_once_for_all_parameters(spark, rows):
    """Prepared rows and everything learned from them come from one joined table, with the same values as the single steps."""
    prepared, medians, scaling, weights = model.prepare(rows)
    assert "Join" not in prepared._jdf.queryExecution().executedPlan().toString()
    split = model.stratified_split(rows)
    assert {r.project_id: r.split for r in prepared.collect()} == {r.project_id: r.split for r in split.collect()}
    assert medians == {r.feature: r.train_median for r in model.median_impute(rows, split).collect()}
    for r in model.standardize(model.apply_impute(rows, medians), split).collect():
        assert scaling[r.feature] == pytest.approx((r["mean"], r["std"]))
    assert weights == {r.is_delayed: (r.logistic_weight, r.boosted_weight) for r in model.class_weights(split).collect()}


def test_backtest_fits_both_encodings_at_once(rows, tmp_path, monkeypatch):
    fit, both = model.fit_models, threading.Barrier(2)

    def meeting(*args, **settings):
        both.wait(timeout=60)  # breaks if one fit has to end before the other begins
        return fit(*args, **settings)

    monkeypatch.setattr(model, "fit_models", meeting)
    got = training.backtest(rows, rows, "2023-01-01", trees=2, warehouse=str(tmp_path)).collect()
    assert len(got) == 4 and all(r.roc_auc is not None for r in got)
