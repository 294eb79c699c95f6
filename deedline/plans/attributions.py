"""Per-row additive attributions of the boosted trees (path-dependent TreeSHAP).

The fitted trees are read from the saved model's node table (one row per
node, bounded by trees × nodes) and broadcast; rows are scored in Arrow
batches on the executors. Each leaf's root path is processed for the whole
batch at once with NumPy, following the leaf-path form of the algorithm of
Lundberg, Erion and Lee (2018): merge repeated features on the path, extend
the permutation weights along it, then unwind each feature to get its
share of the leaf value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.plans.features import FEATURES
from deedline.shipping import ship_by_value


def read_tree_nodes(spark: SparkSession, model_path: str) -> list[dict]:
    """Nodes of a saved tree ensemble: tree, id, value, cover, children, split feature and threshold."""
    data = spark.read.parquet(f"{model_path}/data")
    rows = data.select(
        "treeID", "nodeData.id", "nodeData.prediction", F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.gain", "nodeData.split.featureIndex",
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    ).collect()
    return [r.asDict() for r in rows]


def leaf_paths(nodes: list[dict]) -> dict[int, list[tuple[float, list[tuple[int, float, bool, float]]]]]:
    """Per tree, each leaf's value and root path of (feature, threshold, goes_left, cover share)."""
    by_tree: dict[int, dict[int, dict]] = {}
    for n in nodes:
        by_tree.setdefault(n["treeID"], {})[n["id"]] = n
    out = {}
    for tid, tree in by_tree.items():
        root = min(tree)
        paths = []
        stack = [(root, [])]
        while stack:
            nid, path = stack.pop()
            n = tree[nid]
            if n["leftChild"] < 0:
                paths.append((float(n["prediction"]), path))
                continue
            for child, left in ((n["leftChild"], True), (n["rightChild"], False)):
                share = float(tree[child]["cover"]) / float(n["cover"]) if n["cover"] else 0.0
                stack.append((child, path + [(int(n["featureIndex"]), float(n["threshold"]), left, share)]))
        out[tid] = paths
    return out


def expected_value(paths) -> float:
    """Cover-weighted mean of a tree's leaves."""
    total = 0.0
    for value, path in paths:
        w = 1.0
        for _f, _t, _l, z in path:
            w *= z
        total += value * w
    return total


def shap_batch(x: np.ndarray, trees: list[tuple[float, list]], n_features: int) -> np.ndarray:
    """Attributions (rows × features) of ``Σ scale × tree(x)`` for a batch ``x``."""
    rows = x.shape[0]
    phi = np.zeros((rows, n_features))
    ones = np.ones(rows)
    for scale, paths in trees:
        for value, path in paths:
            merged: dict[int, list] = {}
            order: list[int] = []
            for f, thr, left, z in path:
                xf = x[:, f]
                o = (xf <= thr) if left else ~(xf <= thr)
                o = o.astype(float)
                if f in merged:
                    merged[f][0] *= z
                    merged[f][1] = merged[f][1] * o
                else:
                    merged[f] = [z, o]
                    order.append(f)
            d = len(order)
            zs = [1.0] + [merged[f][0] for f in order]
            os_ = [ones] + [merged[f][1] for f in order]
            w = [ones.copy()] + [np.zeros(rows) for _ in range(d)]
            for depth in range(1, d + 1):
                zf, of = zs[depth], os_[depth]
                for i in range(depth - 1, -1, -1):
                    w[i + 1] = w[i + 1] + of * w[i] * (i + 1) / (depth + 1)
                    w[i] = zf * w[i] * (depth - i) / (depth + 1)
            for k in range(1, d + 1):
                zk, ok = zs[k], os_[k]
                hot = ok != 0
                safe_o = np.where(hot, ok, 1.0)
                total = np.zeros(rows)
                nxt = w[d].copy()
                for j in range(d - 1, -1, -1):
                    t = nxt * (d + 1) / ((j + 1) * safe_o)
                    cold = (w[j] / zk) / ((d - j) / (d + 1)) if zk != 0 else np.zeros(rows)
                    total = total + np.where(hot, t, cold)
                    nxt = np.where(hot, w[j] - t * zk * (d - j) / (d + 1), nxt)
                phi[:, order[k - 1]] += scale * value * total * (ok - zk)
    return phi


def margin_batch(x: np.ndarray, trees: list[tuple[float, list]]) -> np.ndarray:
    """The ensemble margin ``Σ scale × tree(x)`` (for checking additivity)."""
    out = np.zeros(x.shape[0])
    for scale, paths in trees:
        for value, path in paths:
            hit = np.ones(x.shape[0], dtype=bool)
            for f, thr, left, _z in path:
                hit &= (x[:, f] <= thr) if left else ~(x[:, f] <= thr)
            out += scale * value * hit
    return out


ATTRIBUTION_SCHEMA = "project_id string, feature string, attribution double, base_value double"


def shap_attributions(rows: DataFrame, nodes: list[dict], tree_weights: list[float], margin_scale: float = 2.0) -> DataFrame:
    """Long table of (project_id, feature, attribution, base_value) for ``rows``.

    ``margin_scale`` × Σ weight × tree is the log-odds margin (2 for Spark's
    gradient-boosted classifier), so base_value plus a project's attributions
    equals its log-odds.
    """
    spark = rows.sparkSession
    ship_by_value()
    paths = leaf_paths(nodes)
    trees = [(margin_scale * tree_weights[t], paths[t]) for t in sorted(paths)]
    base = float(sum(s * expected_value(p) for s, p in trees))
    shared = spark.sparkContext.broadcast((trees, base))
    names = list(FEATURES)

    def score(batches):
        tr, b = shared.value
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float)
            phi = shap_batch(x, tr, len(names))
            n = len(pdf)
            yield pd.DataFrame({
                "project_id": np.repeat(pdf["project_id"].to_numpy(), len(names)),
                "feature": np.tile(np.array(names, dtype=object), n),
                "attribution": phi.reshape(-1),
                "base_value": np.full(n * len(names), b),
            })

    return rows.select("project_id", *[F.col(c).cast("double") for c in FEATURES]).mapInPandas(score, ATTRIBUTION_SCHEMA)


def mean_abs_attribution(attributions: DataFrame) -> DataFrame:
    """Summary per feature: mean absolute attribution."""
    return attributions.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
