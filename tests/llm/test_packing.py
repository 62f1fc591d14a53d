"""Packed pieces put together again give every document's token ids."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from adfold.llm.packing import encode, pack, place


def test_round_trip_equals_the_tokenizer(spark):
    words = ["ordinary", "words", "Größe", "ciñó", "日本語", "\n\n  ", "42", "it's", "<|endoftext|>", "🙂", "\x00"]
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words, int(n)))) for i, n in enumerate(rng.integers(0, 300, 60))]
    rows += [(100, None), (101, ""), (102, " long text" * 4000), (103, "same"), (103, "same")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, piece string")
    got = pack(docs, 256).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = got[got.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        assert list(pieces.piece) == list(range(len(pieces)))
        assert pieces.length.sum() == len(ids) and (pieces.length.iloc[1:] == 256).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    assert (got.doc_id == 103).sum() == 2
    check_places(got.sequence_id, got.offset, got.length, 256)
    assert got.sequence_id.nunique() <= got.length.sum() / 256 * 1.05 + 1


@pytest.mark.parametrize("text", [" " * 1_000_000, "\n \t" * 300_000, "end" + " " * 700_000 + "<|endoftext|>x"], ids=["spaces", "mixed", "between"])
def test_very_long_white_space(text):
    folder = os.environ["TOKENIZER_DIR"]
    ids = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert encode(text, folder).tolist() == ids


def check_places(sequence, offset, length, capacity):
    """Every sequence is filled from 0 without gaps or overlaps."""
    end = {}
    for s, o, n in sorted(zip(sequence, offset, length)):
        assert o == end.get(s, 0)
        end[s] = o + n
        assert end[s] <= capacity


@pytest.mark.parametrize("seed", range(3))
def test_few_sequences_are_left_partly_filled(seed):
    lengths = np.minimum(np.random.default_rng(seed).lognormal(5.5, 1.2, 6000).astype(int) + 1, 2048)
    sequence, offset = place(lengths, 2048)
    check_places(sequence, offset, lengths, 2048)
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 2048 + 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
