"""Near-duplicate groups against comparing every pair of documents."""

import re

import numpy as np
import pytest

from adfold.llm.near_duplicates import drop_near_duplicates, link_sets, near_duplicates, superminhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def every_pair(rows):
    """{doc_id: (set size, smallest reachable doc_id)} by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


def edited_texts(seed=3):
    """Texts made up for the test: groups of copies with more and more words changed, beside unrelated ones."""
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(900)] + ["É", "ß", "THE", "the"]
    rows, doc_id = [], 0
    for group in range(12):
        base = list(rng.choice(vocabulary, int(rng.integers(6, 200))))
        for copy in range(int(rng.integers(1, 25))):
            text = list(base)
            for _ in range(int(rng.integers(0, 1 + len(base) // 15))):
                text[int(rng.integers(len(text)))] = str(rng.choice(vocabulary))
            rows.append((doc_id * 7 % 1009, " ".join(text)))
            doc_id += 1
    return rows


ODD = [(2001, None), (2002, ""), (2003, " \t\n"), (2004, "One two"), (2005, "one\ttwo "), (2006, "two one"),
       (2007, "a b c d e"), (2008, "a b c d"), (2009, "x y"), (2010, "x y")]


def test_groups_equal_comparing_every_pair(spark):
    rows = edited_texts() + ODD
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == every_pair(rows)


def test_large_clusters_are_verified_in_parts(spark, monkeypatch):
    monkeypatch.setattr("adfold.llm.near_duplicates.TASK_SHINGLES", 200)
    rows = edited_texts(seed=5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == every_pair(rows)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame([(5, "a b c d e f", "x"), (3, "A b c d e f", "y"), (9, "other", None), (7, None, "z")],
                                 "doc_id long, text string, kept string")
    assert sorted(drop_near_duplicates(docs).collect()) == [(3, "A b c d e f", "y"), (7, None, "z"), (9, "other", None)]


def test_rows_without_an_id_join_groups(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "other"), (None, None), (8, "a b c d e f"), (9, "A b c d e f")],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {(None, 8, False), (None, None, True), (8, 8, True), (9, 8, False)}
    assert [r.doc_id for r in drop_near_duplicates(docs).sort("doc_id").collect()] == [None, None, 8]


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (2, "quite another text"),
                                  (None, "no id"), (None, "No id"), (None, "a b c d e f")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text.lower()) for r in drop_near_duplicates(docs.repartition(3)).collect())
    assert got == [(0, "no id"), (1, "a b c d e f"), (2, "quite another text")]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("size", [1, 7, 60, 900])
def test_signature_slots_agree_as_often_as_sets_overlap(size):
    rng, agree = np.random.default_rng(size), []
    for _ in range(60):
        items = rng.integers(0, 2**63, 4 * size, dtype=np.uint64)
        a, b = items[:3 * size], items[size:]  # half of the union is shared
        agree.append(np.mean(superminhash(a, 140) == superminhash(b, 140)))
    assert abs(np.mean(agree) - 0.5) < 0.04


def test_chains_of_links_are_followed():
    sets = [np.arange(k * 10, k * 10 + 100, dtype=np.uint64) for k in range(30)]
    ids = np.arange(30)[::-1] + 4
    assert set(link_sets(ids, sets)) == {4}
    assert list(link_sets(ids[::3], sets[::3])) == list(ids[::3])
