"""The prefix tree of conversations against one that is built opening by opening."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from flowscope.llm.prefix_tree import conversation_tree

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain_tree(conversations):
    members, children, leaves, saved = {}, {}, {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
    found = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = sha256(ends.encode()).hexdigest()
        found.append((min(ids), len(node), parent, len(ids), len(children.get(node, [])), leaves[node], saved[node], digest))
    return found


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("stretch_turns", [3, 40, 1_000_000])
def test_tree_matches_a_plain_one(spark, stretch_turns):
    # Made-up turns. Many conversations are equal, open alike, or go on where another ends.
    rng = random.Random(stretch_turns)
    pool = [("user", "hi"), ("assistant", "yes"), ("user", "你好 \U0001f600"), (None, "x"), ("user", None)]
    conversations = {i: [rng.choice(pool[: rng.choice([1, 2, 5])]) for _ in range(rng.choice([1, 2, 3, 9]))] for i in range(150)}
    conversations |= {i: pool[:3] for i in range(150, 220)} | {300: pool[:2] * 60, 301: pool[:2] * 61}
    rows = [(c, t, *turn, "extra") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in [*conversations, -5, 400]], "conv_id long")
    got = conversation_tree(spark.createDataFrame(rows, TURNS).repartition(3), ids, stretch_turns).collect()
    read = {c: [(role or "", text or "") for role, text in turns] for c, turns in conversations.items()}
    assert in_order(got) == in_order(plain_tree(read | {-5: [], 400: []}))


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 0, "user", "b", ""), (1, None, "user", "a", ""), (2, 5, "user", "a", ""), (2, 6, "user", "b", ""), (2, 6, "user", "b", "")]
    rows.append((None, 0, "user", "lost", ""))
    got = conversation_tree(spark.createDataFrame(rows, TURNS)).collect()
    a, b = ("user", "a"), ("user", "b")
    assert in_order(got) == in_order(plain_tree({1: [a, b], 2: [a, b, b]}))
    assert conversation_tree(spark.createDataFrame([], TURNS)).count() == 0
