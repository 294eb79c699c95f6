import random

import numpy as np
import pytest

from deedline.llm.decontamination import contaminated, least_distance, plain_words, without_contamination

LETTERS = "abcdefghijklmnoprstuvwzé"


def sentence(r, n):
    return " ".join("".join(r.choices(LETTERS, k=r.randint(2, 8))) for _ in range(n))


def edited(r, text, edits):
    for _ in range(edits):
        i = r.randrange(len(text))
        text = r.choice([text[:i] + text[i + 1 :], text[:i] + "q" + text[i:], text[:i] + "q" + text[i + 1 :]])
    return text


def plain_least_distance(item, text):
    row = np.zeros(len(text) + 1, int)
    for c in item:
        last, row = row, np.zeros(len(text) + 1, int)
        row[0] = last[0] + 1
        for j, d in enumerate(text):
            row[j + 1] = min(last[j] + (c != d), last[j + 1] + 1, row[j] + 1)
    return row.min()


def test_distance_matches_plain_table():
    r = random.Random(12)
    for _ in range(200):
        item, text = ("".join(r.choices("abc", k=r.randint(1, n))) for n in (9, 25))
        assert least_distance(item, text) == plain_least_distance(item, text)
    assert least_distance("abc", "") == 3


def test_items_are_found_whole_and_edited(spark, docs_of):
    r = random.Random(13)
    items = [(i, sentence(r, r.randint(14, 60))) for i in range(60)]
    texts, want = [sentence(r, 300) for _ in range(60)], set()
    for i, text in items:
        texts.append(f"{sentence(r, 40)}. {text.upper() if i % 7 == 0 and 'é' not in text else text}! {sentence(r, 40)}")
        texts.append(f"{sentence(r, 5)}\n{edited(r, text, len(text) // 12)}")
        want |= {(len(texts) - 2, i), (len(texts) - 1, i)}
    table = spark.createDataFrame([*items, (900, items[3][1] + "."), (901, None), (902, "too short"), (None, "x " * 20)], "item_id long, text string")
    got = {(x.doc_id, x.item_id): x for x in contaminated(docs_of([*texts, None, ""]), table).collect()}
    assert set(got) <= want
    exact = {(d, i) for d, i in want if d % 2 == 0}
    assert exact <= set(got) and all(got[k].distance == 0 for k in exact)
    assert len(got) >= 0.95 * len(want)
    for (d, i), x in got.items():
        assert x.distance == least_distance(plain_words(items[i][1].encode()), plain_words(texts[d].encode()))
    kept = without_contamination(docs_of([*texts, None, ""]), table)
    assert {x.doc_id for x in kept.collect()} == set(range(len(texts) + 2)) - {d for d, _ in got}


def test_recall_up_to_the_least_likeness(spark, docs_of):
    r = random.Random(14)
    items = [(i, sentence(r, r.randint(14, 60))) for i in range(100)]
    shares = [0.12, 0.16, 0.2]
    texts = [f"{sentence(r, 30)} {edited(r, text, int(len(text) * share))} {sentence(r, 30)}" for share in shares for _, text in items]
    got = {(x.doc_id, x.item_id) for x in contaminated(docs_of(texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for k, share in enumerate(shares):
        assert sum((100 * k + i, i) in got for i in range(100)) >= 90, share


@pytest.mark.parametrize("which", [0, 1])
def test_empty_tables(spark, docs_of, which):
    docs, items = docs_of(["some words " * 9]), spark.createDataFrame([(1, "some words " * 9)], "item_id long, text string")
    assert contaminated(docs.limit(which), items.limit(1 - which)).count() == 0


def test_short_items_are_found_word_for_word(spark, docs_of):
    items = ["Who wrote Hamlet?", "什么是光合作用", "植物如何利用阳光制造养分", "yes", "The End", "What is 2 + 2?"]
    texts = ["... he asked WHO wrote, Hamlet", "who wrote hamlets", "who once wrote hamlet", "请问什么是光合作用呢?", "请问什么是光和作用呢?", "老师问植物如何利用阳光制造养料吗", "yes. The end", "what is 2 2", "what is 22", None]
    found = contaminated(docs_of(texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(x.doc_id, x.item_id, x.distance) for x in found.collect()} == {(0, 0, 0), (3, 1, 0), (5, 2, 1), (7, 5, 0)}
