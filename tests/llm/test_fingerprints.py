"""Fingerprints: the neighbour of every document, and likeness after edits."""

import hashlib

import numpy as np
import pytest

from adfold.llm.fingerprints import chunk_ends, compare_fingerprints, containment, fingerprint


def prose(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("etaoinshrdlué"), int(k))) for k in rng.integers(1, 10, n))


@pytest.mark.parametrize("n", [1, 2, 300])
def test_every_document_meets_its_next(spark, n):
    rows = [(i * i - 50, prose(i % 23, i), "x") for i in range(n)]
    if n > 2:
        rows += [(10**15, None, None), (10**15 + 1, "", None), (10**15 + 2, "same", None), (-99, "same", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, range string").repartition(5)
    got = {r.doc_id: r for r in compare_fingerprints(docs).collect()}
    order = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for (doc_id, text, _), (_, after, _) in zip(order, order[1:] + order[:1]):
        text, after, r = text or "", after or "", got[doc_id]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.fingerprint, r.edited_fingerprint) == (fingerprint(text), fingerprint(edited))
        assert r.near_next == containment(fingerprint(text), fingerprint(after))


def test_likeness_follows_the_shared_share():
    after_insertion = []
    for seed in range(20):
        a, b = prose(400, seed), prose(400, 100 + seed)
        half = a[:len(a) // 2] + b[len(a) // 2:]
        assert containment(fingerprint(a), fingerprint(a)) == 1 and containment(fingerprint(a), fingerprint(b)) < 0.02
        assert 0.35 < containment(fingerprint(a), fingerprint(half)) < 0.6
        after_insertion.append(containment(fingerprint(a), fingerprint("A new start. " + a)))
    assert np.mean(after_insertion) > 0.9


def test_chunks_cover_the_text():
    data = prose(3000, 1).encode() + b"a" * 5000
    ends = list(chunk_ends(data))
    sizes = np.diff([0, *ends])
    assert ends[-1] == len(data) and sizes[:-1].min() >= 16 and sizes.max() <= 255


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(4, "b"), (4, "a"), (4, "a"), (1, "c")], "doc_id long, text string")
    assert compare_fingerprints(docs).count() == 4
    assert compare_fingerprints(docs.limit(0)).count() == 0


def test_rows_without_an_id_come_last(spark):
    docs = spark.createDataFrame([(None, "last"), (4, "b"), (1, "c")], "doc_id long, text string")
    got = {r.doc_id: (r.n_chars, r.edited_sha256) for r in compare_fingerprints(docs).collect()}
    assert got == {4: (1, hashlib.sha256(b"b").hexdigest()), 1: (1, hashlib.sha256(b"c").hexdigest()),
                   None: (4, hashlib.sha256(b"lab").hexdigest())}
    assert compare_fingerprints(docs.where("doc_id is null")).count() == 1
