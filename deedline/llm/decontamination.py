"""Find benchmark items in documents, also when they were edited.

Edits leave some runs of characters whole. A document that holds an item shares
such runs with it, and they lie at nearly the same distance from each other in
both. How many runs must agree follows from the item's length and the recall
wanted for items that were edited as much as is allowed. The exact edit distance
decides where enough agree. Everything happens in one pass over the documents.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.llm.lineage import settled
from deedline.llm.words import slices
from deedline.shipping import ship_by_value

#: Shorter items are found only word for word, since any text holds something like them.
LEAST_WORDS_EDITED = 8
#: One or two words turn up in any text by chance.
LEAST_WORDS = 3
#: Share of items to find among those with as many edits, at random places, as the least likeness allows.
RECALL = 0.9
#: Characters of a run; a power of two.
RUN = 8
#: Longer items need no more runs than one of this length.
MOST_COUNTED = 1000
#: Characters of items that one pass over the documents looks for, so that their index fits any executor.
ITEM_CHARS_AT_ONCE = 1 << 21
_NO_WORD = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_words(text: bytes) -> str:
    """The words of a text in lower case, separated by single blanks."""
    return _NO_WORD.sub(b" ", text.lower()).strip().decode(errors="replace")


#: Thai, Lao, Burmese, Khmer, Japanese and Chinese letters. Their words aren't set apart, so each letter counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
_UNITS = re.compile(f"[{UNSPACED}]|[^ {UNSPACED}]+")
_UNSPACED_EDGES = re.compile(f"^ (?=[{UNSPACED}])|(?<=[{UNSPACED}]) $")


def count_words(words: str) -> int:
    return len(_UNITS.findall(words))


def word_for_word(items: list[str]) -> ahocorasick.Automaton:
    """Finds items in a text between blanks; letters of unspaced scripts need none beside them."""
    found = ahocorasick.Automaton()
    for i, item in enumerate(items):
        found.add_word(_UNSPACED_EDGES.sub("", f" {item} "), i)
    found.make_automaton()
    return found


def runs(codes: np.ndarray) -> np.ndarray:
    """Hash of the run of characters that begins at each place; the last places have none."""
    out, size, base = codes.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while size < RUN:
        out = out[:-size] * np.uint64(base) + out[size:]
        size, base = 2 * size, base * base % (1 << 64)
    return out * np.uint64(0xD6E8FEB86659FD93)


def least_shared(longest: int, edits: float, recall: float = RECALL) -> np.ndarray:
    """For each length up to ``longest``, how many runs stay whole in a share ``recall`` of texts, 1 at least.

    Each character is edited with probability ``edits``. ``chance[k, n]`` is
    that of n whole runs so far and k whole characters at the end.
    """
    chance = np.zeros((RUN + 1, longest + 2))
    chance[0, 0] = 1
    out = np.ones(longest + 1, np.int64)
    for length in range(1, longest + 1):
        whole = chance * (1 - edits)
        after = np.zeros_like(chance)
        after[0] = chance.sum(0) * edits
        after[1:RUN] = whole[: RUN - 1]
        after[RUN, 1:] = (whole[RUN - 1] + whole[RUN])[:-1]
        chance = after
        out[length] = max(1, np.searchsorted(np.cumsum(chance.sum(0)), 1 - recall, "right"))
    return out


class Index(NamedTuple):
    """Runs of items in order of their hash, and where each distinct one begins among them."""

    hash: np.ndarray
    first: np.ndarray
    item: np.ndarray
    at: np.ndarray
    size: np.ndarray
    maybe: np.ndarray  # by the upper bits of a hash: whether an item may have it
    shift: np.uint64


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def index_of(items: list[str]) -> Index:
    found = [runs(codes_of(x)) if len(x) >= RUN else np.zeros(0, np.uint64) for x in items]
    counts = np.array([len(x) for x in found], np.int64)
    every = np.concatenate(found)
    order = np.argsort(every, kind="stable")
    item = np.repeat(np.arange(len(items)), counts)
    at = np.arange(len(every)) - np.repeat(np.cumsum(counts) - counts, counts)
    distinct, first = np.unique(every[order], return_index=True)
    bits = max(16, len(distinct).bit_length() + 4)
    maybe = np.zeros(1 << bits, bool)
    shift = np.uint64(64 - bits)
    maybe[distinct >> shift] = True
    return Index(distinct, np.append(first, len(every)), item[order], at[order], np.array([len(x) for x in items]), maybe, shift)


def likely_places(texts: list[str], index: Index, least: np.ndarray, edits: float):
    """Yield (text, item, start, end) where a text shares enough runs with an item for the item to lie between them.

    An item's runs begin at some place of the text less their place in the
    item. Edits move that difference by their number at most, so it stays
    within two neighbouring bands of that width.
    """
    sizes = np.array([len(x) for x in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    hashes = runs(codes_of("".join(texts))) if sizes.sum() >= RUN else np.zeros(0, np.uint64)
    place = np.flatnonzero(index.maybe[hashes >> index.shift])
    among = np.minimum(np.searchsorted(index.hash, hashes[place]), len(index.hash) - 1)
    text = np.searchsorted(starts, place, "right") - 1
    same = (index.hash[among] == hashes[place]) & (place + RUN <= (starts + sizes)[text])
    place, among, text = place[same], among[same], text[same]
    times = index.first[among + 1] - index.first[among]
    entry = np.repeat(index.first[among] - np.cumsum(times) + times, times) + np.arange(times.sum())
    item, width = index.item[entry], (edits * index.size).astype(np.int64) + 1
    apart = 4 * int(index.size.max())  # keeps the bands of one text from those of the next
    begin = np.repeat(place + (text + 1) * apart, times) - index.at[entry]
    key = item << 42 | begin // width[item]
    order = np.argsort(key, kind="stable")
    key, begin, place, text = key[order], begin[order], np.repeat(place, times)[order], np.repeat(text, times)[order]
    if not len(key):
        return
    new = np.append(True, key[1:] != key[:-1])
    band = np.flatnonzero(new)
    shared = np.add.reduceat((new | np.append(True, place[1:] != place[:-1])).astype(np.int64), band)
    low, high, key, text = np.minimum.reduceat(begin, band), np.maximum.reduceat(begin, band), key[band], text[band]
    joins = np.append(key[1:] == key[:-1] + 1, False)
    item = key >> 42
    enough = shared + np.where(joins, np.append(shared[1:], 0), 0) >= least[np.minimum(index.size[item], len(least) - 1)]
    part = enough | np.append(False, (enough & joins)[:-1])
    follows = np.append(False, (part[1:] & part[:-1] & joins[:-1]))
    at = np.flatnonzero(part)
    heads = np.flatnonzero(~follows[at])
    if not len(at):
        return
    low, high = np.minimum.reduceat(low[at], heads), np.maximum.reduceat(high[at], heads)
    text, item = text[at][heads], item[at][heads]
    offset = starts[text] + (text + 1) * apart
    start = np.maximum(0, low - offset - width[item])
    yield from zip(text.tolist(), item.tolist(), start.tolist(), (high - offset + index.size[item] + width[item]).tolist(), strict=True)


def least_distance(item: str, text: str) -> int:
    """Least edit distance between ``item`` and any part of ``text``, with one bit for each character of the item."""
    full, last = (1 << len(item)) - 1, 1 << len(item) >> 1
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance, best = full, 0, len(item), len(item)
    for c in text:
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same
        rises, falls = down | ~(level | up) & full, up & level
        distance += bool(rises & last) - bool(falls & last)
        best = min(best, distance)
        rises, falls, same = rises << 1 & full, falls << 1 & full, same | down
        up, down = falls | ~(same | rises) & full, rises & same
    return best


def _measured(docs: DataFrame, items: list[tuple[int, str]], edits: float) -> DataFrame:
    """Least distance of each of ``items`` to the documents' parts that share enough runs with it."""
    short = [x for x in items if count_words(x[1]) < LEAST_WORDS_EDITED]
    items = [x for x in items if count_words(x[1]) >= LEAST_WORDS_EDITED]
    ids, texts = [x[0] for x in items], [x[1] for x in items]
    least = least_shared(min(MOST_COUNTED, max(map(len, texts), default=1)), edits)

    def measure(batches):
        index = index_of(texts) if texts else None
        whole = word_for_word([x[1] for x in short]) if short else None
        for batch in batches:
            for part in slices(batch, "text"):
                own = [plain_words(x or b"") for x in part["text"].to_pylist()]
                docs, out = part["doc_id"].to_pylist(), []
                for text, item, start, end in likely_places(own, index, least, edits) if texts else ():
                    out.append((docs[text], ids[item], least_distance(texts[item], own[text][start:end]), len(texts[item])))
                for doc_id, text in zip(docs, own, strict=True) if short else ():
                    out += [(doc_id, short[i][0], 0, len(short[i][1])) for i in {i for _, i in whole.iter(f" {text} ")}]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else [[]] * 4)], ["doc_id", "item_id", "distance", "n"])

    return docs.mapInArrow(measure, "doc_id long, item_id long, distance long, n long")


def contaminated(docs: DataFrame, benchmark: DataFrame, least_likeness: float = 0.8) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where a document holds a benchmark item, with ``distance`` and ``likeness``.

    ``distance`` is the least edit distance between the item's words and any
    part of the document's, ignoring case and punctuation; ``likeness`` is 1
    less its share of the item's length, and ``least_likeness`` or more. Items
    with the same words count as one, under their smallest id. Items of fewer
    than 8 words are found only word for word, those of one or two words never.
    A letter counts as a word in scripts that don't set words apart. Null texts
    and documents without an id are never found.
    """
    ship_by_value()

    def plain(batches):
        for batch in batches:
            words = [plain_words(x or b"") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.string()), pa.array(map(count_words, words), pa.int64())], ["item_id", "words", "n"])

    raw = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    items = raw.mapInArrow(plain, "item_id long, words string, n long").where(F.col("item_id").isNotNull() & (F.col("n") >= LEAST_WORDS))
    items = settled(items.groupBy("words").agg(F.min("item_id").alias("item_id")))
    passes = (items.agg(F.sum(F.char_length("words"))).first()[0] or 0) // ITEM_CHARS_AT_ONCE + 1
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).where("doc_id is not null")
    measured = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, distance long, n long")
    for i in range(passes):
        some = [tuple(x) for x in items.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == i).select("item_id", "words").collect()]
        if some:
            measured = measured.unionAll(_measured(docs, some, 1 - least_likeness))
    best = measured.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"), F.first("n").alias("n"))
    return best.select("doc_id", "item_id", "distance", (1 - F.col("distance") / F.col("n")).alias("likeness")).where(F.col("likeness") >= least_likeness)


def without_contamination(docs: DataFrame, benchmark: DataFrame, least_likeness: float = 0.8) -> DataFrame:
    """Keep the documents that hold no benchmark item, with all their columns."""
    found = settled(contaminated(docs, benchmark, least_likeness).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti")
