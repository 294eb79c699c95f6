"""Byte-level BPE against a plain encoder, and back."""

import random

import pytest
import tiktoken

from deedline.llm import byte_bpe
from deedline.llm.tokens import SPLIT


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def test_ids_offsets_and_round_trip(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MOST_KEPT", 2000)
    draw = random.Random(2)
    parts = ["a", "Haus", " ", "  ", "\n", "\t", "=", "'s", "'", "10", "é", "日本", "ha", "<|endoftext|>", "😀", "\x1c", " ", " ", "."]
    texts = ["".join(draw.choice(parts) * draw.choice([1, 1, 2, 5, 17]) for _ in range(draw.randint(1, 40))) for _ in range(600)]
    texts += ["", None, " ", "a ", " a", "\x00", "x" * 300_000, "ab " * 100_000, "same", "same"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(byte_bpe.token_bytes(ranks)) if t}, special_tokens={})
    got = byte_bpe.decoded(byte_bpe.encoded(rows, ranks), ranks).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.ids == plain.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text
        assert len(r.starts) == len(r.ends) == len(r.ids)
        assert all(a < b for a, b in zip(r.starts, r.ends))
        assert {c for a, b in zip(r.starts, r.ends) for c in range(a, b)} == set(range(len(text)))


def test_tokens_within_one_character(spark, ranks):
    one = byte_bpe.encoded(spark.createDataFrame([("k", "a😀")], "doc_id string, text string"), ranks).first()
    assert len(one.ids) > 2 and one.doc_id == "k"
    assert set(zip(one.starts[1:], one.ends[1:])) == {(1, 2)}


def test_empty_table_and_null_ids(spark, ranks):
    assert byte_bpe.encoded(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
    null = spark.createDataFrame([(None, 1)], "ids array<int>, decoded int")
    assert [tuple(r) for r in byte_bpe.decoded(null, ranks).collect()] == [(None, bytearray(b""))]


def test_every_byte_has_a_character_of_its_own():
    characters = byte_bpe.byte_characters()
    assert len(set(characters)) == 256 and characters[ord("A")] == "A" and characters[0] == "Ā" and characters[32] == "Ġ"
