import hashlib
import random

import numpy as np
import pytest

from deedline.llm import repeats
from deedline.llm.queries import repeats_removed
from deedline.llm.repeats import long_matches, phrases, run_index, without_repeats


def plain_removed(texts):
    """Bytes covered by a 100-byte string that was seen before, by text in order."""
    seen, out = set(), []
    for text in texts:
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                covered[i : i + 100] = True
            seen.add(text[i : i + 100])
        out.append(covered)
    return out


def made_texts(r):
    """Made-up texts with copies, edited copies, shared passages, a common line and long runs of one character."""
    words = lambda n: " ".join("".join(r.choices("abcdeé", k=r.randint(1, 7))) for _ in range(n))
    line = words(30)[:130]
    texts = ["", None, "x" * 99, "x" * 100, "x" * 350, "ab" * 200, "\0" * 150, *[words(r.randint(5, 200)) for _ in range(25)]]
    for _ in range(60):
        a, b = r.choice(texts[7:]), r.choice(texts[7:])
        i, j = r.randrange(len(a)), r.randrange(len(b))
        texts.append(r.choice([a, a[:i] + "q" + a[i:], words(9) + a[i : i + 300] + b[j:], f"{words(6)}\n{line}\n{words(6)}"]))
    return texts


@pytest.mark.parametrize("crowd", [4000, 3])
def test_removed_bytes_match_plain_search(spark, tmp_path, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "MOST_PHRASES", crowd)
    monkeypatch.setattr(repeats, "INDEXED_BYTES", 5000)
    texts = made_texts(random.Random(20 + crowd))
    ids = random.Random(1).sample(range(-500, 5000), len(texts))
    spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = {x.doc_id: x for x in repeats_removed(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    ordered = sorted(zip(ids, [(t or "").encode() for t in texts], strict=True))
    for (i, text), covered in zip(ordered, plain_removed([t for _, t in ordered]), strict=True):
        kept = bytes(np.frombuffer(text, np.uint8)[~covered])
        spans = int(np.sum(np.diff(np.append(0, covered.astype(int))) == 1))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(text), covered.sum(), spans)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_index_finds_every_earlier_string():
    r = random.Random(21)
    for _ in range(40):
        texts = ["".join(r.choices("ab\0", k=r.randint(1, 60))).encode() for _ in range(r.randint(1, 12))]
        texts += [t[r.randrange(len(t)) :] for t in texts]
        bounds = np.cumsum([0, *map(len, texts)])
        index = run_index(np.frombuffer(b"".join(texts), np.uint8), bounds)
        seen, want = set(), []
        for t, at in zip(texts, bounds, strict=False):
            for i in range(len(t) - 4):
                if t[i : i + 5] in seen:
                    want.append(at + i)
                seen.add(t[i : i + 5])
        assert long_matches(index, int(bounds[-1]), 5).tolist() == want
    same = np.frombuffer(b"abcdefgh" * 500, np.uint8)
    assert len(run_index(same, np.array([0, 4000])).position) < 20


def test_phrases_hold_each_string_once():
    r = random.Random(22)
    texts = ["".join(r.choices("abc ", k=n)).encode() for n in (0, 99, 100, 101, 700, 3000)]
    bounds = np.cumsum([0, *map(len, texts)])
    found = phrases(np.frombuffer(b"".join(texts), np.uint8), bounds)
    starts = np.concatenate([np.arange(a, a + m + 1) for a, m in zip(found.start, found.more, strict=True)])
    assert starts.tolist() == [a + i for a, t in zip(bounds, texts, strict=False) for i in range(len(t) - 99)]


def test_odd_rows_and_empty_table(spark):
    text = "made-up words for this test " * 9
    rows = [(1, text, "a"), (1, text, "b"), (1, text + "!" * 100, "c"), (None, text, "d"), (2, text, "e"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").withColumnRenamed("kept", "place")
    got = {x.place: x for x in without_repeats(docs).collect()}
    assert len(got) == 6 and got["a"].removed == got["b"].removed and got["d"].removed == [] and got["d"].kept == text.encode()
    assert got["e"].kept == b"" and got[None].kept == b""
    assert without_repeats(docs).columns == ["doc_id", "place", "removed", "kept"]
    assert without_repeats(docs.limit(0)).count() == 0
