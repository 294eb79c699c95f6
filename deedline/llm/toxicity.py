"""Toxicity scores by sparse logistic regression over hashed word n-grams.

A text's features are its words, pairs of neighbouring words and pairs with
one word between them, each hashed to one of 2²² coordinates and counted once.
The weights are learned by FTRL-proximal updates, one document at a time: each
coordinate has its own learning rate, and those without enough evidence stay
exactly zero, so the model that travels to the executors is small.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.llm.words import Words, distinct, mixed, slices, words
from deedline.shipping import ship_by_value

FEATURE_BITS = 22
#: Multipliers that tell single words, neighbours and pairs over a gap apart.
_LAG_SALTS = (1, 3, 5)


class SparseModel(NamedTuple):
    """Nonzero coordinates, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def word_features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text index and coordinate of every n-gram and skip-gram."""
    texts, features = [], []
    for lag, salt in enumerate(_LAG_SALTS):
        n = max(0, len(found.hash) - lag)
        inside = found.text[:n] == found.text[lag : lag + n]
        gram = mixed(found.hash[:n] * np.uint64(salt) + (found.hash[lag : lag + n] if lag else np.uint64(0)))
        texts.append(found.text[:n][inside])
        features.append((gram[inside] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return np.concatenate(texts), np.concatenate(features)


def fit(documents: list[tuple[np.ndarray, int]], alpha: float = 3.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.0, passes: int = 4, seed: int = 42) -> SparseModel:
    """Learn from (distinct features, label) pairs by FTRL-proximal, in a seeded order on each pass."""
    z, n = np.zeros(1 + (1 << FEATURE_BITS)), np.zeros(1 + (1 << FEATURE_BITS))
    bias = 1 << FEATURE_BITS

    def weights(i):
        limit = np.where(i == bias, 0.0, l1)
        return np.where(np.abs(z[i]) <= limit, 0.0, (np.sign(z[i]) * limit - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for k in order.permutation(len(documents)):
            features, label = documents[k]
            i = np.append(features, bias)
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[i] += error - (np.sqrt(n[i] + error**2) - np.sqrt(n[i])) / alpha * w
            n[i] += error**2
    every = weights(np.arange(bias + 1))
    kept = np.flatnonzero(every[:bias])
    return SparseModel(kept, every[kept], float(every[bias]))


def learn(labelled: DataFrame, **options) -> SparseModel:
    """Fit a model to ``labelled`` rows of ``text`` and ``label`` (0 or 1).

    The rows' features are gathered on the Spark driver: pass a sample of
    bounded size. Without any row the model scores everything ½.
    """
    ship_by_value()

    def features(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                text, feature = word_features(words(part["text"]))
                keys = distinct(text << FEATURE_BITS | feature)
                bounds = np.searchsorted(keys >> FEATURE_BITS, np.arange(len(part) + 1)).astype(np.int32)
                values = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(bounds, values), part["label"], part["draw"]], ["features", "label", "draw"])

    rows = labelled.select("text", F.col("label").cast("int"), F.xxhash64("text").alias("draw"))
    table = rows.mapInArrow(features, "features array<int>, label int, draw long").toArrow().sort_by("draw")
    return fit([(x.values.to_numpy(), y) for x, y in zip(table["features"], table["label"].to_pylist(), strict=True)], **options)


def scored(docs: DataFrame, model: SparseModel, text: str = "text", score: str = "score") -> DataFrame:
    """Return ``doc_id`` and the probability, 0 to 1, that each text is toxic; null and empty texts get the base rate."""
    ship_by_value()

    def of(batches):
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model.features] = model.weights
        for batch in batches:
            for part in slices(batch, "text"):
                at, feature = word_features(words(part["text"]))
                counts = weights[feature] != 0
                keys = distinct(at[counts] << FEATURE_BITS | feature[counts])
                total = np.bincount(keys >> FEATURE_BITS, weights[keys & ((1 << FEATURE_BITS) - 1)], len(part)) + model.intercept
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], ["doc_id", score])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(of, f"doc_id {kind}, {score} double")
