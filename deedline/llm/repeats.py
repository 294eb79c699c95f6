"""Find long strings that a collection repeats, with run-length compressed suffix indexes.

Every string of ``LENGTH`` bytes has an anchor: of the short strings in it, the
one with the smallest hash. Equal strings have equal anchors, so a text falls
into phrases, runs of such strings around one anchor, and only phrases with the
same anchor can share a string. Equal phrases are told apart from their first
copy by hashes alone. Where an anchor has different phrases, these are indexed:
their Burrows-Wheeler transform is cut into runs, and only the text position at
the end of each run is kept, with its neighbour in suffix order and the length
that both have in common. From these samples the longest match of every
position follows by counting on, in text order.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedline.llm.lineage import settled
from deedline.llm.words import BLOCK, mixed, powers, slices, text_bytes
from deedline.shipping import ship_by_value

LENGTH = 100
ANCHOR = 24
#: An anchor with more phrases than this is crowded: its strings are dealt out one by one, by their own hashes.
MOST_PHRASES = 4000
#: Bytes of phrases that are indexed together; with one more anchor they stay below 2²¹.
INDEXED_BYTES = 1 << 20
_SORT_BITS = 21
_BASE = 0x9E3779B97F4A7C15
_ROW = "anchor long, phrase long, doc long, place long"


class Phrases(NamedTuple):
    """Runs of strings: byte position of the first in the data, its distance to the anchor, how many more follow, and hashes."""

    start: np.ndarray
    left: np.ndarray
    more: np.ndarray
    anchor: np.ndarray
    phrase: np.ndarray


def packed(twin, start, left, more):
    """A phrase's place as one number that sorts by text version and anchor."""
    return (twin << 45) + (start + left << 14) + (left << 7) + more


def unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and number of further strings of a place."""
    return (place >> 14 & 0x7FFFFFFF) - (place >> 7 & 127), place & 127


def _joined(first: np.ndarray, width: int, second: np.ndarray) -> np.ndarray:
    """Hashes of strings made of one of ``width`` bytes and what ``second`` hashed right after it."""
    n = len(second) - width
    return first[:n] * np.uint64(_BASE + 2 * width) + second[width:]


def phrases(data: np.ndarray, bounds: np.ndarray) -> Phrases:
    """Cut all texts into phrases; every string of ``LENGTH`` bytes belongs to exactly one."""
    code = mixed(np.arange(1, 257, dtype=np.uint64))
    up, down = powers(BLOCK + LENGTH, _BASE), powers(BLOCK + LENGTH, pow(_BASE, -1, 1 << 64))
    window, low = LENGTH - ANCHOR + 1, np.uint64((1 << 24) - 1)
    out = []
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        own = code[data[at : at + BLOCK + LENGTH - 1]]
        strings = len(own) - LENGTH + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * up[: len(own)])])
        eight = own
        for width in (1, 2, 4):
            eight = _joined(eight, width, eight)
        short = mixed(_joined(_joined(eight, 8, eight), 16, eight))
        keys = np.full(-(-len(short) // window) * window, ~np.uint64(0))
        keys[: len(short)] = short & ~low | np.arange(len(short), dtype=np.uint64)
        keys = keys.reshape(-1, window)
        ahead = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()[:strings]
        behind = np.minimum.accumulate(keys, axis=1).ravel()[window - 1 :][:strings]
        anchor = (np.minimum(ahead, behind) & low).astype(np.int64)

        crossing = np.zeros(strings + 1, np.int64)
        inner = bounds[(bounds > at) & (bounds < at + len(own))] - at
        np.add.at(crossing, np.maximum(inner - LENGTH + 1, 0), 1)
        np.add.at(crossing, np.minimum(inner, strings), -1)
        whole = np.cumsum(crossing[:-1]) == 0
        change = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]), [True]])
        first, last = np.flatnonzero(change[:-1] & whole), np.flatnonzero(change[1:] & whole)
        phrase = mixed((sums[last + LENGTH] - sums[first]) * down[first]) | np.uint64(1)
        out.append(Phrases(first + at, anchor[first] - first, last - first, short[anchor[first]], phrase))
    if not out:
        return Phrases(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
    return Phrases(*map(np.concatenate, zip(*out, strict=True)))


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns], ["anchor", "phrase", "doc", "place"])


def _own_copies_apart(anchor: np.ndarray, phrase: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Leave one phrase of each kind; the later ones get phrase 0 and an anchor that spreads them.

    So a phrase that millions of documents share has few rows under its anchor.
    """
    order = np.lexsort([place, doc, phrase, anchor])
    anchor, phrase, doc, place = (x[order] for x in (anchor, phrase, doc, place))
    same = np.concatenate([[False] * min(1, len(doc)), (anchor[1:] == anchor[:-1]) & (phrase[1:] == phrase[:-1])])
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(doc))))
    later = (doc != doc[first]) | (place != place[first])
    return _rows(np.where(later, mixed(doc.view(np.uint64)), anchor), np.where(later, np.uint64(0), phrase), doc, place)


def _phrase_rows(docs: DataFrame) -> DataFrame:
    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = text_bytes(part["text"])
                found = phrases(data, bounds)
                text = np.searchsorted(bounds, found.start, "right") - 1
                doc, twin = (part[c].to_numpy()[text] for c in ("doc", "twin"))
                yield _own_copies_apart(found.anchor, found.phrase, doc, packed(twin, found.start - bounds[text], found.left, found.more))

    return docs.where("doc is not null").mapInArrow(cut, _ROW)


def _told_apart(rows: DataFrame) -> DataFrame:
    """Rows that repeat an earlier one get a null ``anchor``; of the others, those stay whose anchor has different phrases."""

    def tell(batches):
        held, given = np.zeros((4, 0), np.int64), False  # the first row of the last phrase, and whether it has gone out
        for batch in batches:
            new = np.column_stack([held, np.array([c.to_numpy() for c in batch.columns])])
            anchor, phrase, doc, place = new
            same = np.concatenate([[False], (anchor[1:] == anchor[:-1]) & (phrase[1:] == phrase[:-1])])[: len(doc)]
            first = np.maximum.accumulate(np.where(same, 0, np.arange(len(doc))))
            yield out(new[:, (phrase == 0) | (doc != doc[first]) | (place != place[first])], True)
            heads = np.flatnonzero(~same & (phrase != 0))
            if len(heads):
                alike = anchor[heads[1:]] == anchor[heads[:-1]]
                many = np.append(False, alike) | np.append(alike, False)
                yield out(new[:, heads[given:][many[given:]]], False)
                held, given = new[:, heads[-1:]], bool(many[-1] or given and len(heads) == 1)

    def out(rows, repeated):
        anchor = pa.array(rows[0], mask=np.full(rows.shape[1], repeated))
        return pa.RecordBatch.from_arrays([anchor, pa.array(rows[2]), pa.array(rows[3])], ["anchor", "doc", "place"])

    dealt = rows.repartition("anchor").sortWithinPartitions("anchor", "phrase", "doc", "place")
    return dealt.mapInArrow(tell, "anchor long, doc long, place long")


class RunIndex(NamedTuple):
    """For one end of each run, in text order: its position, the position before it in suffix order, and their common length."""

    position: np.ndarray
    before: np.ndarray
    common: np.ndarray


def run_index(data: np.ndarray, bounds: np.ndarray) -> RunIndex:
    """Index texts of fewer than 2²¹ bytes in all; no match crosses from one to the next.

    Suffixes are ordered up to the end of their text, equal ones by position.
    """
    n = len(data)
    place = np.arange(n, dtype=np.uint64)
    rest = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
    seven = np.zeros(n + 256, np.uint64)
    padded = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for i in range(7):
        seven[:n] |= np.where(rest > i, padded[i : i + n], np.uint64(0)) << np.uint64(56 - 8 * i)
    seven[:n] |= np.minimum(rest, 7).astype(np.uint64)
    order = np.argsort(seven[:n], kind="stable")
    rank, width = np.zeros(n, np.uint64), 7
    rank[order] = np.cumsum(np.concatenate([[1], seven[order[1:]] != seven[order[:-1]]]).astype(np.uint64))
    bits = np.uint64(_SORT_BITS)
    while width < rest.max() and int(rank.max()) < n:
        following = np.where(rest > width, np.concatenate([rank[width:], np.zeros(min(width, n), np.uint64)])[:n], np.uint64(0))
        keys = np.sort((rank << bits | following) << bits | place)
        order = (keys & np.uint64((1 << _SORT_BITS) - 1)).astype(np.int64)
        keys >>= bits
        rank[order] = np.cumsum(np.concatenate([[1], keys[1:] != keys[:-1]]).astype(np.uint64))
        width *= 2

    preceding = np.concatenate([[-1], data[:-1]])
    preceding[bounds[:-1]] = -1
    preceding = preceding[order]
    ends = np.flatnonzero((preceding[1:] != preceding[:-1]) | (preceding[1:] < 0)) + 1
    position, before = np.append(order[ends], order[:1]), np.append(order[ends - 1], order[:1])
    common = np.zeros(len(position), np.int64)
    common[-1] = -1  # nothing comes before the first suffix
    active = np.arange(len(position) - 1)
    while len(active):
        a, b = seven[position[active] + common[active]], seven[before[active] + common[active]]
        differ = a >> np.uint64(8) ^ b >> np.uint64(8)
        alike = sum((differ < np.uint64(1 << bit)).astype(np.int64) for bit in range(0, 56, 8))
        common[active] += alike
        active = active[alike == 7]
        most = np.minimum(rest[position[active]], rest[before[active]])
        active = active[common[active] < most]
    common[:-1] = np.minimum(common[:-1], np.minimum(rest[position[:-1]], rest[before[:-1]]))
    in_text = np.argsort(position)
    return RunIndex(position[in_text], before[in_text], common[in_text])


def long_matches(index: RunIndex, n: int, length: int = LENGTH) -> np.ndarray:
    """Positions whose string of ``length`` bytes also begins earlier in the ``n`` indexed bytes.

    Within a run, the next position matches one byte less, one byte further on.
    """
    sample = np.repeat(np.arange(len(index.position)), np.diff(np.append(index.position, n)))
    step = np.arange(n) - index.position[sample]
    matched = np.flatnonzero(index.common[sample] - step >= length)
    root = np.arange(n)
    root[matched] = (index.before[sample] + step)[matched]
    while True:  # all positions with one string end at the first of them in suffix order
        further = root[root[matched]]
        if (further == root[matched]).all():
            break
        root[matched] = further
    first = np.arange(n)
    np.minimum.at(first, root[matched], matched)
    among = np.union1d(matched, root[matched])
    return among[first[root[among]] != among]


def _indexed_matches(segments: DataFrame) -> DataFrame:
    """Places of strings that also begin in an earlier phrase of the same anchor."""

    def search(table: pa.Table) -> pa.RecordBatch:
        data, bounds = text_bytes(table["segment"].combine_chunks())
        found = long_matches(run_index(data, bounds), len(data))
        run = np.flatnonzero(np.concatenate([[True] * min(1, len(found)), np.diff(found) != 1]))
        more = np.diff(np.append(run, len(found))) - 1
        of = np.searchsorted(bounds, found[run], "right") - 1
        place = table["place"].to_numpy()[of]
        start = unpacked(place)[0] + found[run] - bounds[of]
        return pa.RecordBatch.from_arrays([pa.array(table["doc"].to_numpy()[of]), pa.array(packed(place >> 45, start, 0, more))], ["doc", "place"])

    def by_anchor(batches):
        held = pa.table({"anchor": [], "doc": [], "place": [], "segment": []}, schema)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(schema)])
            anchor, size = held["anchor"].to_numpy(), np.cumsum((held["place"].to_numpy() & 127) + LENGTH)
            ends = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            if batch is None and len(held):
                ends = np.append(ends, len(held))
            at = 0
            while len(ends):
                fitting = int(np.searchsorted(size[ends - 1], (size[at - 1] if at else 0) + INDEXED_BYTES, "right"))
                if batch is not None and fitting == len(ends):
                    break  # the next batch may bring more that fits
                cut = int(ends[max(fitting, 1) - 1])
                yield search(held.slice(at, cut - at))
                at, ends = cut, ends[ends > cut]
            held = held.slice(at)

    schema = pa.schema([("anchor", pa.int64()), ("doc", pa.int64()), ("place", pa.int64()), ("segment", pa.binary())])
    dealt = segments.repartition("anchor").sortWithinPartitions("anchor", "doc", "place")
    return dealt.select("anchor", "doc", "place", "segment").mapInArrow(by_anchor, "doc long, place long")


def _twin(text: Column) -> Column:
    """Tells texts apart that share an id."""
    return F.shiftrightunsigned(F.xxhash64(text), 48)


def _with_places(docs: DataFrame, rows: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Join each document to lists of its ``rows``' columns."""
    own = rows.groupBy(F.col("doc").alias("of"), F.shiftright("place", 45).alias("version")).agg(*[F.collect_list(c).alias(c) for c in columns])
    return docs.join(own, (F.col("doc") == F.col("of")) & (F.col("twin") == F.col("version")), how)


def _compared(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Cut the phrases of shared anchors out of their texts, or single strings where an anchor is crowded."""
    crowded = shared.groupBy(F.col("anchor").alias("full")).agg(F.count("*").alias("n")).where(F.col("n") > MOST_PHRASES)
    wanted = shared.join(crowded, F.col("anchor") == F.col("full"), "left").select("doc", "place", "anchor", F.col("full").isNotNull().alias("single"))

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                for doc, text, place, anchor, single in zip(*(part[c] for c in ("doc", "text", "place", "anchor", "single")), strict=True):
                    raw, doc, place, anchor = text.as_py(), doc.as_py(), place.values.to_numpy(), anchor.values.to_numpy()
                    single = single.values.to_numpy(zero_copy_only=False)
                    start, more = unpacked(place)
                    segments = [raw[a:b] for a, b in zip(start.tolist(), (start + more + LENGTH).tolist(), strict=True)]
                    whole = np.flatnonzero(~single)
                    yield rows(anchor[whole], np.zeros(len(whole), np.int64), doc, place[whole], [segments[i] for i in whole])
                    for i in np.flatnonzero(single):
                        strings = np.lib.stride_tricks.sliding_window_view(code[np.frombuffer(segments[i], np.uint8)], LENGTH)
                        hashes = [(mixed(strings @ p) | np.uint64(1)).view(np.int64) for p in each]
                        yield rows(*hashes, doc, packed(place[i] >> 45, start[i] + np.arange(more[i] + 1), 0, 0), [None] * (more[i] + 1))

    def rows(anchor, phrase, doc, place, segments):
        columns = [pa.array(x) for x in (anchor, phrase, np.full(len(anchor), doc), place)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(segments, pa.binary())], ["anchor", "phrase", "doc", "place", "segment"])

    code, each = mixed(np.arange(1, 257, dtype=np.uint64)), [powers(LENGTH, b) for b in (_BASE, _BASE + 2)]
    texts = _with_places(docs, wanted, ["place", "anchor", "single"], "inner")
    return texts.select("doc", F.col("text").cast("binary"), "place", "anchor", "single").mapInArrow(cut, f"{_ROW}, segment binary")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc`` and ``place`` of all strings that also begin earlier: under a smaller ``doc``, or in the same text."""
    ship_by_value()
    told = settled(_told_apart(_phrase_rows(docs)))
    compared = settled(_compared(docs, told.where("anchor is not null")))
    single = _told_apart(compared.where("segment is null").select("anchor", "phrase", "doc", "place"))
    matched = _indexed_matches(compared.where("segment is not null"))
    repeated = lambda rows: rows.where("anchor is null").select("doc", "place")
    return repeated(told).unionByName(repeated(single)).unionByName(matched)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove from each text the bytes covered by a 100-byte string that also begins earlier in the collection.

    Earlier means in a document with a smaller id, or before in the same one;
    what is removed elsewhere makes no difference. In place of the text come
    ``removed``, the spans of removed bytes as an array of (start, stop), and
    ``kept``, the other bytes, which may begin or end within a character. A
    null text counts as empty. Rows that repeat id and text are one document
    and get equal results; rows that repeat only the id are ordered by a hash
    of the text. A row without an id stays whole, and no other loses what it
    holds. Columns named ``removed`` or ``kept`` are replaced.
    """
    own = [c for c in docs.columns if c not in (text_column, "removed", "kept")]
    keyed = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"), _twin(F.col(text_column)).alias("twin"), F.struct(*own).alias("row"))
    places = repeated_strings(keyed.select("doc", "text", "twin"))

    def remove(batches):
        for batch in batches:
            removed, kept = [], []
            for text, place in zip(batch["text"], batch["place"], strict=True):
                raw = text.as_py() or b""
                start, more = unpacked(place.values.to_numpy() if place.is_valid else np.zeros(0, np.int64))
                order = np.argsort(start)
                start, stop = start[order], np.maximum.accumulate((start + more + LENGTH)[order])
                apart = start[1:] > stop[:-1]
                start, stop = start[np.append(True, apart)[: len(start)]].tolist(), stop[np.append(apart, True)[: len(stop)]].tolist()
                removed.append([{"start": a, "stop": b} for a, b in zip(start, stop, strict=True)])
                kept.append(b"".join(raw[a:b] for a, b in zip([0, *stop], [*start, len(raw)], strict=True)))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(removed, spans), pa.array(kept, pa.binary())], ["row", "removed", "kept"])

    spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    joined = _with_places(keyed, places, ["place"], "left").select("row", F.col("text").cast("binary"), "place")
    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(remove, f"row {kind}, removed array<struct<start: int, stop: int>>, kept binary").select("row.*", "removed", "kept")
