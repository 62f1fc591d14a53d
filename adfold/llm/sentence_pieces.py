"""Encode texts as SentencePiece ids, and decode ids to texts.

Pieces of the vocabularies served here never run on from a word into the white
space after it. A text therefore falls into chunks, each of white-space markers
and the word behind them, whose ids don't depend on their neighbours. Every task
keeps a table of the distinct chunks it has met: a chunk is segmented once, and a
text is the ids of its chunks joined in order. Nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.llm.tables import read

MODEL = "piece_bpe_32k.model"
MARKER = "▁"  # what a space becomes in a piece
CHUNK = re.compile(f"[ {MARKER}]([ {MARKER}]*[^ {MARKER}]*)")
TABLE_CHUNKS = 400_000  # the table starts afresh beyond this size, which bounds its memory
KEPT_CHARACTERS = 64  # longer chunks hardly repeat and aren't kept


class ChunkTable(dict):
    """The ids of each chunk as 32-bit numbers; a chunk is named without its first marker."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError(f"{path}: pieces run across words, so words can't be segmented one by one")

    def __missing__(self, chunk: str) -> bytes:
        # the model puts a marker before whatever it encodes, except before nothing
        ids = array("i", self.model.encode(chunk) if chunk else [self.model.piece_to_id(MARKER)]).tobytes()
        if len(chunk) <= KEPT_CHARACTERS:
            if len(self) >= TABLE_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """All ids of a text."""
        return b"".join(map(self.__getitem__, CHUNK.findall(f" {text}"))) if text else b""


@lru_cache(maxsize=1)
def load(path: str | None) -> ChunkTable:
    return ChunkTable(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def encode(text: Column | str, model: str | None = None) -> Column:
    """The ids of a text as an array, without begin or end ids; none for a null or empty text.

    ``model`` is the path of the model file, by default the one in the folder that
    TOKENIZER_DIR names. It has to leave texts as they are (no normalisation) and
    keep white space.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        table = load(model)
        parts = [table.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, parts)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))

    return ids.asNondeterministic()(text)  # or Spark would encode anew for every use of the column


def decode(ids: Column | str, model: str | None = None) -> Column:
    """The text that an array of ids stands for; empty for a null or empty array."""
    @F.arrow_udf("string")
    def text(arrays: pa.Array) -> pa.Array:
        decoder = load(model).model
        return pa.array([decoder.decode(a.as_py() or []) for a in arrays], pa.string())

    return text(ids)


def digest_ids(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for each row of ``docs`` (doc_id, text).

    The digests are of the ids in decimal, joined by commas, and of the text they
    decode to. Repeated rows give equal rows, an empty table an empty one, and other
    columns are ignored.
    """
    encoded = docs.select("doc_id", encode("text").alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def digest_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents and decode them again."""
    return digest_ids(read(spark, root, "documents"))
