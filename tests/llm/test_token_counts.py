"""Piece counts against cutting every word by trying the longest piece first."""

import base64
import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adfold.llm.textblocks import blocks
from adfold.llm.token_counts import VOCABULARY, PieceCounter, count_block, count_tokens


def longest_first(word, pieces):
    count = 0
    while word:
        n = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 1)
        word, count = word[n:], count + 1
    return count


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abc ", min_size=1, max_size=6)), st.lists(st.text("abcd \n", max_size=40), max_size=6))
def test_any_vocabulary(pieces, texts):
    pieces = {p.encode() for p in pieces}
    counter = PieceCounter(pieces)
    got = [n for b in blocks(pa.array(texts, pa.string())) for n in count_block(counter, b)[1]]
    assert got == [sum(longest_first(b" " + w, pieces) for w in t.encode().split()) for t in texts]


def test_published_vocabulary(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines}
    words = ["the", "greedy", "Longest-match", "größte", "日本語", "🙂", "x" * 70, "1234567", "internationalisation"]
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(rng.choice(words, int(n))), i) for i, n in enumerate(rng.integers(0, 90, 40))]
    rows += [(90, None, 0), (91, "", 0), (92, " \n", 0), (93, "same", 0), (93, "same", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, count_tokens(docs).collect()))
    assert got == sorted((i, len((t or "").split()), sum(longest_first(b" " + w, pieces) for w in (t or "").encode().split()))
                         for i, t, _ in rows)
    assert count_tokens(docs.limit(0)).count() == 0
