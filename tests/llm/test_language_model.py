"""Stupid-backoff scores against dictionaries of counts."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from adfold.llm.language_model import score_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_definition(rows, least_count=2):
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))) for i, t in rows]
    counts = Counter(tuple(w[i:i + n]) for _, w in texts for n in (1, 2, 3) for i in range(len(w) - n + 1))
    total = sum(len(w) for _, w in texts)

    def score(words):
        if len(words) == 1:
            return math.log(counts[words] / total)
        if counts[words] >= least_count:
            return math.log(counts[words] / counts[words[:-1]])
        return math.log(0.4) + score(words[1:])

    return {i: (len(w), sum(score(tuple(w[max(0, k - 2):k + 1])) for k in range(len(w)))) for i, w in texts}


@pytest.mark.parametrize("size, least_count", [(4_000_000, 2), (500, 2), (500, 1)])
def test_scores_equal_the_definition(spark, monkeypatch, size, least_count):
    monkeypatch.setattr("adfold.llm.language_model.CHUNK_CHARS", size)
    monkeypatch.setattr("adfold.llm.language_model.BUCKET_CHARS", size)
    rng = np.random.default_rng(6)
    words = ["The", "the", "of", "a", *(f"w{i}" for i in range(40)), "É"]
    weights = 1 / np.arange(1, len(words) + 1)
    rows = [(i, " ".join(rng.choice(words, int(n), p=weights / weights.sum())), "x") for i, n in enumerate(rng.integers(0, 60, 90))]
    rows += [(200, None, None), (201, " \n", None), (202, "once", None), (203, "the of", None)]
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string, chunk string"), least_count).collect()
    expected = by_definition([r[:2] for r in rows], least_count)
    assert len(got) == len(rows)
    for r in got:
        n, total = expected[r.doc_id]
        assert r.n_words == n and r.log_score == pytest.approx(total, abs=1e-4)
        assert r.mean_log_score == (pytest.approx(total / n, abs=1e-4) if n else None)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    assert [r.log_score for r in score_documents(docs).collect()] == [pytest.approx(math.log(0.5))] * 2
    assert score_documents(docs.limit(0)).count() == 0
