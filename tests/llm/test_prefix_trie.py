"""The trie of first turns against one that is built in plain Python."""

import hashlib
import random
from collections import defaultdict

from deedline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def by_hand(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members, children = defaultdict(list), defaultdict(set)
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
            if d:
                children[tuple(said[: d - 1])].add(tuple(said[:d]))
    out = {}

    def visit(node):
        below = [visit(x) for x in children[node]]
        leaves = sum(x[0] for x in below) or 1
        saved = sum(x[1] for x in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest(),
        )
        return leaves, saved

    if members:
        visit(())
    return out


def found(rows):
    rows = rows.collect()
    return {(r.conv_id, r.depth): tuple(r)[2:8] for r in rows}, rows


def test_equals_a_trie_built_by_hand(spark):
    # made-up chats: few different turns, so that many conversations share their beginnings; one is long, many are copies
    draw = random.Random(4)
    told = {c: [(draw.choice(["user", "assistant"]), draw.choice(["a", "é", "", "bb"])) for _ in range(draw.choice([1, 2, 3, 5, 9]))] for c in range(0, 900, 3)}
    told |= {c: [("user", "hi"), ("assistant", "hello")] for c in range(1, 9000, 30)}
    told[5000] = [("user", "on and on")] * 70
    rows = [(c, t, *said, "x") for c, turns in told.items() for t, said in enumerate(turns)]
    draw.shuffle(rows)
    silent = [7, 10_001]
    got, nodes = found(prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in silent], "conv_id long")))
    assert got == by_hand(told | {c: [] for c in silent})
    assert len(nodes) == len(got)
    # the tour: every place once, and subtrees nested within their parents
    assert sorted(p for n in nodes for p in (n.enter, n.exit)) == list(range(1, 2 * len(nodes) + 1))
    at = {(n.conv_id, n.depth): n for n in nodes}
    for n in nodes:
        if n.depth:
            above = at[n.parent_conv_id, n.depth - 1]
            assert above.enter < n.enter < n.exit < above.exit


def test_odd_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    got, _ = found(prefix_trie(none, spark.createDataFrame([(4,), (4,), (None,)], "conv_id long")))
    assert got == by_hand({4: []})
    # nulls as empty, a null turn first, repeated rows as turns of their own
    rows = [(1, 5, "user", "b", None), (1, None, None, None, None), (2, 0, "", "", None), (2, 1, "user", "b", None), (2, 1, "user", "b", None), (None, 1, "user", "x", None)]
    got, _ = found(prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    assert got == by_hand({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]})
