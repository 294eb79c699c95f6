"""Document quality by attention over passages, learned from document labels alone.

Every text is cut into passages. A passage is encoded from the shapes of its
words and from how much it repeats; gated attention weighs the passages, and
the weighted mean of their encodings is scored. No passage has a label of its
own: training tells the network which of them speak for a document's quality.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.llm.words import Words, mixed, slices, words
from deedline.shipping import ship_by_value

PASSAGE_WORDS = 64
#: Kinds of bytes that a word and what follows it may hold; a word's shape is the set of kinds.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?!'\"()-", "\n\r", "!?*#$%&@^~|=+_<>{}[]\\/")
SHAPES = 1 << (len(KINDS) + 1)
#: Besides the shapes: words equal to the one before, word triples seen before in the text, word length, passage length.
INPUTS = SHAPES + 4


class AttentionModel(NamedTuple):
    """Weights of the encoder, the two attention gates, the attention itself, and the final score."""

    mean: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    encode_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray
    intercept: np.ndarray


def _seen_before(found: Words) -> np.ndarray:
    """1 for each word that begins a triple of words which the same text had before."""
    n = max(0, len(found.hash) - 2)
    seen = np.zeros(len(found.hash))
    triple = mixed(found.hash[:n] * np.uint64(3) + found.hash[1 : n + 1] * np.uint64(5) + found.hash[2 : n + 2])
    place_bits = np.uint64(n.bit_length())
    keys = np.sort(mixed(triple ^ mixed(found.text[:n].astype(np.uint64))) >> place_bits << place_bits | np.arange(n, dtype=np.uint64))
    again = np.flatnonzero(keys[1:] >> place_bits == keys[:-1] >> place_bits) + 1
    seen[(keys[again] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)] = 1
    return seen


def passage_inputs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text index and input vector of every passage; a text without words has none."""
    found = words(column)
    kinds = np.zeros(256, np.uint8)
    kinds[128:] = 1 << len(KINDS)
    for bit, members in enumerate(KINDS):
        kinds[list(members.encode())] |= 1 << bit
    if not len(found.start):
        return found.text, np.zeros((0, INPUTS))
    starts = np.union1d(found.start, found.bounds[:-1][found.bounds[:-1] < len(found.data)])
    shape = np.bitwise_or.reduceat(kinds[found.data], starts)[np.searchsorted(starts, found.start)].astype(np.int64)

    per_text = np.bincount(found.text, minlength=len(column))
    place = np.arange(len(found.text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    passages = -(-per_text // PASSAGE_WORDS)
    of = np.repeat(np.cumsum(passages) - passages, per_text) + place // PASSAGE_WORDS
    total = int(passages.sum())
    size = np.bincount(of, minlength=total)
    same = np.concatenate([[0.0], (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])])
    extra = [np.bincount(of, x, total) / size for x in (same, _seen_before(found), np.minimum(found.end - found.start, 40) / 10)]
    shapes = np.bincount(of * SHAPES + shape, minlength=total * SHAPES).reshape(total, SHAPES) / size[:, None]
    return np.repeat(np.arange(len(column)), passages), np.column_stack([shapes, *extra, np.log(size)])


def _forward(m: AttentionModel, x: np.ndarray, text: np.ndarray, texts: int) -> tuple:
    """Score ``texts`` bags of passages; ``text`` is sorted. Also returns what the gradients need."""
    h = np.tanh((x - m.mean) / m.scale @ m.encode + m.encode_bias)
    signal, gate = np.tanh(h @ m.signal), 1 / (1 + np.exp(-(h @ m.gate)))
    weight = np.exp((signal * gate) @ m.attend)  # gates are bounded, so this can't overflow for sane weights
    weight /= np.bincount(text, weight, texts)[text]
    pooled = np.column_stack([np.bincount(text, weight * column, texts) for column in h.T])
    return 1 / (1 + np.exp(-(pooled @ m.score + m.intercept))), h, signal, gate, weight, pooled


def gradients(m: AttentionModel, x: np.ndarray, text: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss by weight array."""
    p, h, signal, gate, weight, pooled = _forward(m, x, text, len(label))
    error = (p - label) / len(label)
    to_pooled = np.outer(error, m.score)[text]
    pull = (to_pooled * h).sum(axis=1)
    to_attention = weight * (pull - np.bincount(text, weight * pull, len(label))[text])
    to_both = np.outer(to_attention, m.attend)
    to_signal, to_gate = to_both * gate * (1 - signal**2), to_both * signal * gate * (1 - gate)
    to_h = (weight[:, None] * to_pooled + to_signal @ m.signal.T + to_gate @ m.gate.T) * (1 - h**2)
    return {
        "encode": ((x - m.mean) / m.scale).T @ to_h,
        "encode_bias": to_h.sum(axis=0),
        "signal": h.T @ to_signal,
        "gate": h.T @ to_gate,
        "attend": (signal * gate).T @ to_attention,
        "score": pooled.T @ error,
        "intercept": error.sum(keepdims=True),
    }


def fit(x: np.ndarray, text: np.ndarray, label: np.ndarray, hidden: int = 16, gates: int = 8, steps: int = 300, rate: float = 0.02, decay: float = 1e-4, seed: int = 42) -> AttentionModel:
    """Learn the network from passages ``x`` of the texts ``text`` (sorted indexes into ``label``), by Adam on all rows."""
    r = np.random.default_rng(seed)
    draw = lambda *shape: r.normal(0, shape[0] ** -0.5, shape)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 0.01) if len(x) else (np.zeros(INPUTS), np.ones(INPUTS))
    m = AttentionModel(mean, scale, draw(INPUTS, hidden), np.zeros(hidden), draw(hidden, gates), draw(hidden, gates), draw(gates), draw(hidden), np.zeros(1))
    first, second = ({k: np.zeros_like(v) for k, v in m._asdict().items()} for _ in range(2))
    for t in range(1, steps + 1 if len(label) else 1):
        moved = {}
        for k, g in gradients(m, x, text, label).items():
            g = g + decay * getattr(m, k)
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g**2
            moved[k] = getattr(m, k) - rate * first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.999**t)) + 1e-8)
        m = m._replace(**moved)
    return m


def learn(labelled: DataFrame, **options) -> AttentionModel:
    """Fit a model to ``labelled`` rows of ``text`` and ``label`` (0 or 1).

    The passages' inputs are gathered on the Spark driver: pass a sample of bounded size.
    """
    ship_by_value()

    def inputs(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                text, x = passage_inputs(part["text"])
                bounds = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32) * INPUTS
                lists = pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.float32).ravel()))
                yield pa.RecordBatch.from_arrays([lists, part["label"], part["draw"]], ["inputs", "label", "draw"])

    rows = labelled.select("text", F.col("label").cast("int"), F.xxhash64("text").alias("draw"))
    table = rows.mapInArrow(inputs, "inputs array<float>, label int, draw long").toArrow().sort_by("draw").combine_chunks()
    bags = [x.values.to_numpy().reshape(-1, INPUTS) for x in table["inputs"]]
    x = np.concatenate([np.zeros((0, INPUTS)), *bags])
    return fit(x, np.repeat(np.arange(len(bags)), [len(b) for b in bags]).astype(np.int64), table["label"].to_numpy().astype(float), **options)


def score_texts(model: AttentionModel, column: pa.Array) -> np.ndarray:
    """Probability of good quality for every text; without words, that of an encoding of zeros."""
    text, x = passage_inputs(column)
    return _forward(model, x, text, len(column))[0]


def scored(docs: DataFrame, model: AttentionModel, text: str = "text", score: str = "score") -> DataFrame:
    """Return all columns of ``docs`` and the probability, 0 to 1, that each text is of good quality.

    A column that is already named like the score is replaced. Null and empty texts all get one score.
    """
    ship_by_value()
    own = [c for c in docs.columns if c != score]

    def of(batches):
        for batch in batches:
            for part in slices(batch, text):
                yield part.append_column(score, pa.array(score_texts(model, part[text])))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(own).schema)
    return docs.select(own).mapInArrow(of, f"{fields}, `{score}` double")
