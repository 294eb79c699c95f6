"""Encode texts with a byte-level BPE vocabulary, with offsets, and decode ids.

The vocabulary names tokens by characters: each byte stands for one printable
character. The model is built from a rank file of the vocabulary, so ids equal
those of a byte-pair encoder that merges the pair of lowest rank first.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from deedline.llm.schemas import widened
from deedline.llm.tokens import SPLIT
from deedline.shipping import ship_by_value

#: A blank between two words. Tokens never reach over its left side, so texts can be cut there.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Bytes of words that a task keeps the ids of.
MOST_KEPT = 4_000_000
#: Bytes of text that a task encodes at a time; longer texts are encoded whole.
TEXT_AT_ONCE = 1 << 20


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 ones for themselves, the others from U+0100 on."""
    shown = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def token_bytes(ranks: bytes) -> list[bytes]:
    """The bytes of each id, from the content of a rank file: base64 token and id on each line."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def tokenizer(ranks: bytes, pattern: str = SPLIT) -> Tokenizer:
    """A tokenizer that merges within each match of ``pattern``, whichever two tokens make up the one of lowest rank."""
    tokens, characters = token_bytes(ranks), byte_characters()
    name = {t: "".join(characters[b] for b in t) for t in tokens if t}
    merges = [(name[t[:i]], name[t[i:]]) for t in tokens for i in range(1, len(t)) if t[:i] in name and t[i:] in name]
    made = Tokenizer(models.BPE(vocab={name[t]: i for i, t in enumerate(tokens) if t}, merges=merges))
    to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    made.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex(pattern), "isolated"), to_bytes])
    return made


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up; ``new`` lists those still to be encoded."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class _Words:
    """Ids of the words met so far, one word after another in a flat array."""

    def __init__(self, ranks: bytes):
        self.tokenizer = tokenizer(ranks)
        self.sizes = np.array([len(t) for t in token_bytes(ranks)])
        self.clear()

    def clear(self) -> None:
        self.number, self.kept = _Numbers(), 0
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)  # the last of ``first`` is the length of ``ids``

    def learn(self) -> None:
        """Encode new words, many in one text: where one ends in a sign and the next begins with a blank, no token spans both."""
        groups, before = [], " "
        for word in self.number.new:
            if word[:1] != " " or before[-1:].isspace() or not before:
                groups.append([])
            groups[-1].append(word)
            before = word
        first, ids = [self.first], [self.ids]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False), strict=True):
            own = np.array(found.ids, np.int32)
            ends = np.cumsum([len(w.encode()) for w in group])  # in bytes, as are those of tokens
            first.append(first[-1][-1] + np.searchsorted(np.cumsum(self.sizes[own]), ends, side="right"))
            ids.append(own)
            self.kept += int(ends[-1])
        self.first, self.ids, self.number.new = np.concatenate(first), np.concatenate(ids), []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each text, and the ids of all of them."""
        if self.kept > MOST_KEPT:
            self.clear()
        words, begins = [], []
        for text in texts:
            begins.append(len(words))
            head, *others = _BETWEEN_WORDS.split(text)
            words.append(head)
            words += [" " + w for w in others]
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        self.learn()
        sizes = self.first[at + 1] - self.first[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.first[at] - ends + sizes, sizes) + np.arange(ends[-1])]
        return np.add.reduceat(sizes, begins), ids

    def offsets(self, texts: list[str], counts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token within its text, and the one after its last."""
        signs = np.frombuffer("".join(texts).encode(), np.uint8)
        character = np.cumsum((signs & 0xC0) != 0x80, dtype=np.int32) - 1  # of each byte
        ends = np.cumsum(self.sizes[ids])
        before = np.repeat(np.cumsum([0, *map(len, texts[:-1])]), counts).astype(np.int32)
        return character[ends - self.sizes[ids]] - before, character[ends - 1] + 1 - before


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, pa.int32()))


def _in_portions(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts add up to ``TEXT_AT_ONCE`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_AT_ONCE)) + 1
    for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if stop > start:
            yield batch.slice(start, stop - start)


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode the whole ``text`` of every row without special tokens.

    Returns ``key``, ``ids``, and the ``starts`` and ``ends`` of the tokens in
    characters. Tokens that split a character all carry that character's
    offsets. A null text counts as empty and has no ids; repeated rows are
    encoded like others. Other columns are left out.
    """
    ship_by_value()

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        words = _Words(ranks)
        for batch in batches:
            for portion in _in_portions(batch, 1):
                texts = [t or "" for t in portion.column(1).to_pylist()]
                counts, ids = words.encode(texts)
                found = [_lists(counts, x) for x in (ids, *words.offsets(texts, counts, ids))]
                yield pa.RecordBatch.from_arrays([portion.column(0), *found], ["key", "ids", "starts", "ends"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>, starts array<int>, ends array<int>").withColumnRenamed("key", key)


def decoded(rows: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for.

    Bytes are joined before anything reads them as characters, so characters
    that several tokens share come out whole. Null ids give no bytes. A column
    named ``decoded`` is replaced.
    """
    ship_by_value()
    rows = rows.drop("decoded")
    at = rows.columns.index(ids)

    def decode(batches):
        tokens = token_bytes(ranks)
        for batch in batches:
            lists = (own.values for own in batch.column(at))
            texts = [b"" if own is None else b"".join(map(tokens.__getitem__, own.to_numpy().tolist())) for own in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(decode, widened(rows.schema, decoded="binary"))
