import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from deedline.llm.packing import best_fit_decreasing, least_bins, packed_documents, packed_sequences
from deedline.llm.tokens import Encoder

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@needs_files
def test_ids_equal_those_of_the_tokenizer(tokenizer):
    r = random.Random(8)
    parts = [" ", "  ", "\n", "\t", "a", "Word", "don't", "1234", "é", "🙂", "...", " ", "\x1c", "\x85", "<|endoftext|>", "ﬁ", "२", "²"]
    texts = ["", " ", "   ", "a ", " a", "a  b", "a   b", "a \n b", "a\n  b", *["".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(3000)]]
    encoder = Encoder(open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb").read())
    for t in texts:
        assert np.frombuffer(encoder.encode(t), "<u4").tolist() == tokenizer.encode(t, add_special_tokens=False).ids, repr(t)


@needs_files
def test_documents_round_trip(docs_of, tokenizer):
    r = random.Random(9)
    texts = [None, "", "x", "w " * 1023, "w " * 1024, *[" ".join(r.choices("red green blue Haus été".split(), k=r.randint(1, 3000))) for _ in range(60)]]
    rows = packed_documents(docs_of(texts)).collect()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((x for x in rows if x.doc_id == i), key=lambda x: x.piece)
        assert [x.piece for x in own] == list(range(-(-len(ids) // 1024)))
        assert [x.start for x in own] == [sum(y.length for y in own[:k]) for k in range(len(own))]
        assert all(x.length == 1024 for x in own[1:]) and sum(x.length for x in own) == len(ids)
        for x in own:
            assert x.ids_crc32 == zlib.crc32(np.array(ids[x.start : x.start + x.length], "<u4").tobytes())
    check_sequences(rows, 1024)


def check_sequences(rows, capacity):
    by = {}
    for x in rows:
        by.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for own in by.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


def test_partitions_exchange_pieces_until_the_bound(spark, monkeypatch):
    monkeypatch.setattr("deedline.llm.packing.PIECES_AT_ONCE", 300)
    r = random.Random(10)
    lengths = [r.randint(1, 100) for _ in range(3000)]
    rows = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    got = packed_sequences(rows, 100).collect()
    assert sorted((x.doc_id, x.length) for x in got) == list(enumerate(lengths))
    least = least_bins(np.array(lengths), np.ones(3000, np.int64), 100)
    assert least <= check_sequences(got, 100) <= least * 1.01 + 1


def test_bound_never_exceeds_the_best_packing():
    def best(lengths, capacity):
        def place(i, rooms):
            if i == len(lengths):
                return len(rooms)
            options = [place(i + 1, [*rooms, capacity - lengths[i]])]
            options += [place(i + 1, [*rooms[:j], room - lengths[i], *rooms[j + 1 :]]) for j, room in enumerate(rooms) if room >= lengths[i]]
            return min(options)

        return place(0, [])

    r = random.Random(11)
    for _ in range(150):
        lengths = sorted((r.randint(1, 12) for _ in range(r.randint(1, 6))), reverse=True)
        found = best(lengths, 12)
        assert least_bins(np.array(lengths), np.ones(len(lengths), np.int64), 12) <= found <= len(set(best_fit_decreasing(np.array(lengths), 12)[0]))
    assert least_bins(np.array([7]), np.array([5]), 12) == 5


def test_empty_table(docs_of):
    if FOLDER:
        assert packed_documents(docs_of([])).count() == 0
