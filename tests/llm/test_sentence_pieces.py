"""Ids joined from a table of chunks equal those of whole texts encoded at once."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from adfold.llm import sentence_pieces
from adfold.llm.sentence_pieces import MODEL, ChunkTable, decode, digest_ids, encode


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" ▁ab\n\t<s>\x00é日🙂"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_any_text(path, library, text):
    assert list(np.frombuffer(sentence_pieces.load(path).encode(text), np.int32)) == library.encode(text)


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" * 1_000_000, "12 " * 400_000, "\n" * 300_000], ids=["spaces", "word", "words", "breaks"])
def test_very_long_texts(path, library, text):
    assert list(np.frombuffer(sentence_pieces.load(path).encode(text), np.int32)) == library.encode(text)


def test_full_table_starts_afresh(path, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "TABLE_CHUNKS", 3)
    table = ChunkTable(path)
    text = "one two three four five one two " * 3
    assert list(np.frombuffer(table.encode(text), np.int32)) == library.encode(text)
    assert len(table) <= 3


def test_digests_of_unusual_rows(spark, library):
    rows = [(1, "Plain words, and more  words.\n"), (2, None), (3, ""), (4, " "), (5, "same"), (5, "same"), (None, "no id"), (6, "x▁y")]
    docs = spark.createDataFrame([(*r, [7]) for r in rows], "doc_id long, text string, ids array<int>")

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = []
    for doc_id, text in rows:
        ids = library.encode(text or "")
        want.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    assert sorted(map(tuple, digest_ids(docs).collect()), key=str) == sorted(want, key=str)
    assert digest_ids(docs.limit(0)).count() == 0


def test_columns_round_trip(spark):
    docs = spark.createDataFrame([("tab\tand  blanks ",), ("日本語 🙂",), (None,)], "text string")
    got = docs.select("text", encode("text").alias("ids")).select(F.coalesce("text", F.lit("")), decode("ids")).collect()
    assert len(got) == 3 and all(a == b for a, b in got)
    assert docs.select(decode(F.lit(None).cast("array<int>")).alias("t")).distinct().collect() == [("",)]
