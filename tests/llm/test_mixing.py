"""Mixing plans against the definition computed in plain Python."""

import re
from collections import Counter

import pytest

from adfold.llm.mixing import cyclic_weights, mix, take


def targets(sizes, weights, epochs=3):
    """Give out words by weight, again and again, until no source is above its limit."""
    full = {}
    while True:
        rest, weight = sum(sizes.values()) - sum(full.values()), sum(w for s, w in weights.items() if s not in full)
        over = {s: epochs * sizes[s] for s in sizes if s not in full and rest * weights[s] / weight >= epochs * sizes[s]}
        if not over:
            return full | {s: rest * weights[s] / weight for s in sizes if s not in full}
        full |= over


ROWS = [(i, ["b", "a", "ä", "Z", None, "tiny"][min(5, i % 7)] if i % 50 else "tiny", "x " * (i * i % 83)) for i in range(700)]
ROWS += [(1000, "none", None), (1001, "tiny2", "one word\x0btwo"), (1002, "none", " \t")]


@pytest.fixture(scope="module")
def mixed(spark):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, source string, text string, size int")
    return docs, mix(docs, cyclic_weights(docs))


def test_sources_meet_their_targets(mixed):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in ROWS}
    source = {i: s for i, s, _ in ROWS}
    sizes, order = Counter(), sorted({s for s in source.values() if s is not None}) + [None]
    for i, s in source.items():
        sizes[s] += size[i]
    expected = targets(sizes, {s: k % 3 + 1 for k, s in enumerate(order)})
    taken = Counter()
    rows = mixed[1].collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[s]) and 0 <= r.taken <= 3 * r.size
        assert r.target == pytest.approx(expected[s]) and r.taken == r.copies * r.size + r.part
        taken[s] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in sizes)


def test_reruns_agree(mixed):
    docs, plan = mixed
    again = mix(docs.repartition(7), cyclic_weights(docs))
    assert sorted(again.collect()) == sorted(plan.collect())


def test_taken_documents_are_whole_and_meet_the_targets(mixed):
    docs, plan = mixed
    text, source = {i: t for i, _, t in ROWS}, {i: s for i, s, _ in ROWS}
    target, largest, got = {}, Counter(), Counter()
    for r in plan.collect():
        target[source[r.doc_id]] = r.target
        largest[source[r.doc_id]] = max(largest[source[r.doc_id]], r.size)
    for r in take(docs, cyclic_weights(docs)).collect():
        assert r.text == text[r.doc_id]
        got[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    assert all(-0.5 <= got[s] - target[s] < largest[s] + 0.5 for s in target)


def test_rows_without_an_id_are_planned_one_by_one(spark):
    docs = spark.createDataFrame([(None, s, f"{s} {i}") for s in "ab" for i in range(60)], "doc_id long, source string, text string")
    taken = Counter(r.source for r in take(docs, cyclic_weights(docs)).collect())
    assert taken == {"a": 40, "b": 80}


def test_rows_that_share_an_id_are_taken_alike(spark):
    docs = spark.createDataFrame([(1, "a", "one two")] * 3 + [(None, "a", "one two")] * 2 + [(2, "a", "one two")],
                                 "doc_id long, source string, text string")
    rows = take(docs, cyclic_weights(docs))
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(map(tuple, docs.collect()), key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix(docs, cyclic_weights(docs)).count() == 0
