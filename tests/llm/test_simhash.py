import random

import numpy as np
import xxhash

from deedline.llm.components import components
from deedline.llm.simhash import COVERING_RADIUS, fingerprint, near_duplicates, near_links, reaching_patterns, syndrome, without_near_duplicates


def plain_fingerprint(text):
    found = text.encode().lower().split()
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    ids = sorted(prints)
    out = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and out[j] < out[i]:
                    out[i], changed = out[j], True
    return out


def test_fingerprint_matches_plain_count():
    r = random.Random(1)
    texts = ["", " \t\n", "One", "one TWO", "a b c", "É é x y z"] + [" ".join(r.choices("abcdefgh", k=r.randint(3, 60))) for _ in range(40)]
    for t in texts:
        assert fingerprint(t.encode(), 3) == plain_fingerprint(t)
    long = " ".join(r.choices("abcdefgh", k=70_000))
    assert fingerprint(long.encode(), 3) == plain_fingerprint(long)


def test_every_value_has_an_anchor_in_the_covering_radius():
    r = np.random.default_rng(2)
    values = r.integers(0, 2**63, 500, np.uint64) * np.uint64(2) + r.integers(0, 2, 500, np.uint64)
    patterns = reaching_patterns(2)
    for v, s in zip(values, syndrome(values), strict=True):
        assert (syndrome(v ^ patterns[s]) == 0).all()
        assert np.bitwise_count(patterns[s]).min() <= COVERING_RADIUS


def test_links_connect_all_close_values(spark):
    r = random.Random(3)
    values = {r.getrandbits(64) for _ in range(200)}
    for v in list(values)[:60]:
        for _ in range(r.randint(1, 6)):
            values.add(v ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 3))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    roots = components(near_links(spark.createDataFrame([(v,) for v in signed], "simhash long"), 2)).collect()
    found = {v: v for v in signed} | {x.node: x.root for x in roots}
    want = plain_components({v: v % (1 << 64) for v in signed})
    groups = lambda m: {frozenset(k for k in m if m[k] == root) for root in m.values()}
    assert groups(found) == groups(want)


def test_groups_of_documents(docs_of):
    r = random.Random(4)
    words = ["w%d" % i for i in range(500)]
    base = [" ".join(r.choices(words, k=400)) for _ in range(12)]
    near = [b.replace(b.split()[7], "changed", 1) for b in base[:6]]
    texts = [*base, *near, base[3], base[3].upper(), "", None, "  ", "single"]
    rows = {x.doc_id: x for x in near_duplicates(docs_of(texts)).collect()}
    want = plain_components({i: plain_fingerprint(t or "") for i, t in enumerate(texts)})
    assert {i: x.component_id for i, x in rows.items()} == want
    assert want[18] == 3 and want[19] == 3 and want[21] == 20
    kept = without_near_duplicates(docs_of(texts))
    assert {x.doc_id for x in kept.collect()} == set(want.values())
    assert kept.columns == docs_of(texts).columns


def test_chain_and_hub_components(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    hub = [(1000, 1001 + i) for i in range(300)]
    rows = components(spark.createDataFrame(chain + hub + [(5, 5)], "a long, b long")).collect()
    assert {x.node: x.root for x in rows} == {i: 0 for i in range(1, 61)} | {1001 + i: 1000 for i in range(300)}


def test_empty_table(docs_of):
    empty = docs_of([])
    assert near_duplicates(empty).count() == 0 and without_near_duplicates(empty).count() == 0
