"""Trie nodes against counting every opening of every conversation. All turns are made up for the tests."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from adfold.llm.prefix_trie import paths, trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def by_hand(conversations):
    """Sorted node rows from {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple(turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
        ends[turns].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return sorted((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node],
                   sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, ids in members.items())


def check(spark, conversations, container_rows):
    rows = [(c, i, role, text, 9) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    got = trie(paths(spark.createDataFrame(rows, SCHEMA).repartition(3)), container_rows).collect()
    assert sorted(map(tuple, got)) == by_hand(conversations)


@pytest.mark.parametrize("container_rows", [1, 3, 1000])
def test_shared_openings(spark, container_rows):
    rng = np.random.default_rng(5)
    talks = {int(c): [("user" if i % 2 == 0 else "assistant", "ha" * int(k)) for i, k in enumerate(rng.integers(0, 2, rng.integers(1, 7)))]
             for c in rng.choice(10**6, 90, replace=False)}
    opening = [("system", "You help with recipes."), ("user", "Hallo é 🙂")] * 3
    talks |= {2_000_000 + 70_000 * i: opening for i in range(8)}  # copies far apart
    talks |= {3_000_000 + i: [*opening, ("user", f"Question {i}")] for i in range(6)}
    check(spark, talks, container_rows)


def test_very_long_conversation_and_texts(spark):
    turns = [("user", str(i)) for i in range(90)]
    check(spark, {1: turns, 2: turns[:60], 3: [("user", "long " * 200_000)], 4: [("user", "long " * 200_000), ("assistant", "")]}, 1000)
    rows = [(c, i, "user", str(i % 10), 0) for c in (7, 8) for i in range(20_000)]
    got = trie(paths(spark.createDataFrame(rows, SCHEMA)))
    assert got.count() == 20_001 and got.where("depth = 0").first()["saved_tokens"] == 20_000


def test_nulls_repeats_and_order(spark):
    rows = [(1, 2, "user", "third"), (1, None, None, "first"), (1, 0, "user", None), (2, 5, "", "first"), (2, 6, "user", ""),
            (2, 7, "user", "third"), (3, 1, "user", "twice"), (3, 1, "user", "twice"), (None, 1, "user", "nobody's")]
    got = trie(paths(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA))).collect()
    same = [("", "first"), ("user", ""), ("user", "third")]
    assert sorted(map(tuple, got)) == by_hand({1: same, 2: same, 3: [("user", "twice")] * 2})


def test_role_and_text_are_told_apart(spark):
    check(spark, {1: [("ab", "c")], 2: [("a", "bc")], 3: [("", "abc")], 4: [("", "2:abc")]}, 1)


def test_empty_table(spark):
    assert trie(paths(spark.createDataFrame([], SCHEMA))).count() == 0
