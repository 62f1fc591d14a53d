"""Text statistics against plain Python, and both quality models on labelled documents they did not learn from."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adfold.llm import quality_classifier, quality_rules
from adfold.llm.statistics import text_statistics

TEXTS = ["", None, " \n\t", "one", "a b c d e a b c d e", "x\nx\n\n\nx\r\nx", "Éé ß # * 日本 <>\n", "a\x0bb\x0cc", "w " * 40,
         "last line\nother\nlast line", "q r", "line one is here\n" * 3 + "a b c d e f", "A" * 5000]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, covered, seen, repeated = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= set(range(i, i + 5))
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_statistics_equal_plain_python():
    rng = np.random.default_rng(2)
    texts = TEXTS + ["".join(rng.choice(list("ab  \n|é"), int(n))) for n in rng.integers(0, 120, 400)]
    got = text_statistics(pa.array(texts))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [list(row) for row in zip(*(got[n] for n in names))] == [expected(t) for t in texts]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    return [spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels")]


def test_classifier_on_held_out_labels(tables):
    docs, labels = tables
    scored = quality_classifier.score_quality(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.98
    assert scored.score.between(0, 1).all()


def test_forest_keeps_good_documents(tables):
    docs, labels = tables
    unseen = F.expr(quality_classifier.HELD_OUT)
    verdicts = quality_rules.apply_rules(docs, labels.where(~unseen)).join(labels, "doc_id").where(unseen).toPandas()
    decided = verdicts[~verdicts.base_failed]
    assert decided.kept[decided.quality == 1].mean() > 0.98 and decided.kept[decided.quality == 0].mean() < 0.1


def test_odd_rows_and_missing_labels(spark):
    rows = [(i, t, 5.0) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(docs, labels).collect()
    assert len(scored) == len(rows) and all(r.predicted == 1 for r in scored)
    assert sorted(quality_classifier.keep_good(docs, labels).collect(), key=lambda r: r.doc_id) == docs.collect()
    ruled = {r.doc_id: r for r in quality_rules.apply_rules(docs, labels).collect()}
    assert ruled[0].base_failed and ruled[8].base_failed and not ruled[1].kept
    none = docs.limit(0)
    assert quality_classifier.score_quality(none, labels).count() == quality_rules.apply_rules(none, labels).count() == 0
