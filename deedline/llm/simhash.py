"""Near-duplicate documents by SimHash, linked through the anchors of a covering code.

A document's fingerprint has 64 bits. The anchors are the words of a code on
64 bits: a Hamming code on 63 of them, the last bit free. Every value lies
within ``COVERING_RADIUS`` = 1 bit of an anchor. Between two fingerprints that
differ in at most k bits lies a value within ⌈k/2⌉ of both, so an anchor within
1 + ⌈k/2⌉ of both exists: replicating each fingerprint to all anchors in that
reach brings every linked pair together. An anchor can only meet the few
thousand values around it, however many documents there are or copy each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.llm.components import components
from deedline.llm.lineage import settled
from deedline.shipping import ship_by_value

COVERING_RADIUS = 1
_SEED = 42
_SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of a text: each bit's majority over their XXH64 hashes, repeats included.

    Words are separated by ASCII white space; A-Z count as a-z. A text of
    fewer words is one shingle, one without words has fingerprint 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    many = max(1, len(found) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, many, _SHINGLES_AT_ONCE):
        part = found[at : min(at + _SHINGLES_AT_ONCE, many) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words)), strict=False) if len(found) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x), _SEED) for x in shingles], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > many).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``simhash``, the fingerprint as a signed long. A null text has none of the words."""
    ship_by_value()

    def of(batches):
        for batch in batches:
            values = [fingerprint(x or b"", shingle_words) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "simhash"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary"))
    return rows.mapInArrow(of, f"id {kind}, simhash long").withColumnRenamed("id", id_column)


def syndrome(values: np.ndarray) -> np.ndarray:
    """Which of 64 cosets of the code each value lies in: the exclusive or of the positions 1 to 63 of its bits."""
    out = np.zeros(len(values), np.int64)
    for bit in range(6):
        mask = np.uint64(sum(1 << i for i in range(1, 64) if i >> bit & 1))
        out |= (np.bitwise_count(values & mask) & 1).astype(np.int64) << bit
    return out


def reaching_patterns(max_bits: int) -> list[np.ndarray]:
    """By syndrome, the bit patterns that lead from a value to each anchor within reach."""
    reach = COVERING_RADIUS + (max_bits + 1) // 2
    patterns = np.array([sum(1 << i for i in c) for n in range(reach + 1) for c in combinations(range(64), n)], np.uint64)
    coset = syndrome(patterns)
    return [patterns[coset == s] for s in range(64)]


def _joined_groups(anchor: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the values of each anchor; link every value to the smallest it is connected to there.

    Rows are sorted by anchor. The links keep all connections but are fewer than the rows.
    """
    lefts, rights, lag = [], [], 1
    at = np.flatnonzero(anchor[1:] == anchor[:-1])
    while len(at):
        near = at[np.bitwise_count(value[at] ^ value[at + lag]) <= max_bits]
        lefts.append(near)
        rights.append(near + lag)
        lag += 1
        at = at[at + lag < len(anchor)]
        at = at[anchor[at] == anchor[at + lag]]
    if not lefts:
        return value[:0], value[:0]
    left, right, root = np.concatenate(lefts), np.concatenate(rights), np.arange(len(value))
    while True:
        before = root.copy()
        np.minimum.at(root, right, root[left])
        np.minimum.at(root, left, root[right])
        root = root[root]
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(len(value)))
    return value[moved], value[root[moved]]


def near_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct ``simhash`` values differing in at most ``max_bits`` bits."""
    ship_by_value()

    def replicate(batches):
        patterns = reaching_patterns(max_bits)
        for batch in batches:
            value = batch.column(0).to_numpy().view(np.uint64)
            coset = syndrome(value)
            for s in np.unique(coset):
                own = value[coset == s]
                anchors = (own[:, None] ^ patterns[s][None, :]).ravel()
                columns = [pa.array(x.view(np.int64)) for x in (anchors, np.repeat(own, len(patterns[s])))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "simhash"])

    def compare(batches):
        anchor = value = np.zeros(0, np.uint64)
        for batch in batches:
            anchor = np.concatenate([anchor, batch.column(0).to_numpy().view(np.uint64)])
            value = np.concatenate([value, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.flatnonzero(anchor != anchor[-1])[-1]) + 1 if (anchor != anchor[-1]).any() else 0
            yield links(anchor[:whole], value[:whole])
            anchor, value = anchor[whole:], value[whole:]
        yield links(anchor, value)

    def links(anchor, value):
        pair = _joined_groups(anchor, value, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pair], ["a", "b"])

    met = values.select("simhash").mapInArrow(replicate, "anchor long, simhash long")
    return met.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: the id, ``simhash`` (signed long) and
    ``component_id``, the smallest id in its group, itself included. Null,
    empty and blank texts share fingerprint 0 and so one group. Rows that
    repeat an id are treated alike; a null id gets its group's smallest id.
    """
    prints = settled(fingerprints(docs, shingle_words, id_column, text_column))
    first = settled(prints.groupBy("simhash").agg(F.min(id_column).alias("first_id")))
    roots = components(near_links(first, max_bits))
    placed = first.join(roots, first.simhash == roots.node, "left").select("simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(least, "root").select("simhash", "component_id")
    return prints.join(groups, "simhash").select(id_column, "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all its columns.

    Documents without an id can't be told apart and stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits, id_column, text_column)
    extra = settled(groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct())
    return docs.join(extra, id_column, "left_anti")
