"""Pack tokenised documents into training sequences of a fixed length.

A document is its token ids followed by the separator id 0. Only documents longer
than a sequence are cut: all pieces but the first fill a sequence exactly.

Pieces are placed by sum of squares: with N(g) open sequences that have g tokens
free, a piece goes where the sum of N(g)**2 over all gaps becomes smallest, which
keeps gaps of every size in stock instead of piling up gaps nothing fits. Pieces
are dealt at random into tasks of bounded size, each packed on its own, so a task
leaves only a few sequences partly filled whatever the size of the corpus.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.llm.tables import read
from adfold.sources.snapshots import materialize

SEQUENCE_TOKENS = 2048
TASK_PIECES = 20_000
SEPARATOR = 0
# The split pattern and the special token that belong to the byte_bpe_50k vocabulary
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def encoder(folder: str):
    """The byte_bpe_50k vocabulary in its fastest encoder; its ids equal those of byte_bpe_50k.json."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def patient_encoder(folder: str):
    """The same vocabulary in an encoder that is slower but takes white space of any length."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def encode(text: str, folder: str) -> np.ndarray:
    """The token ids of a text."""
    try:
        return encoder(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern runs out of stack on very long runs of white space
        return np.array(patient_encoder(folder).encode(text, add_special_tokens=False).ids)


def _pieces(folder: str | None, length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = folder or os.environ["TOKENIZER_DIR"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or "", vocabulary), SEPARATOR).astype("<u4")
                edges = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"piece": "int32"}))

    return cut


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by sum of squares, longest pieces first."""
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by free tokens; full ones don't count
    stock, opened = defaultdict(list), 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        size = lengths[i]
        # taking a gap g changes the sum of squares by 2 * (N(g - size) - N(g) + 1); an exact fit leaves no gap
        after = counts[:capacity + 1 - size].copy()
        after[0] = -1
        change = after - counts[size:] + 1
        change[counts[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = after[-1] + 1 if size < capacity else 0
        left = int(np.argmin(change))
        gap = left + size
        if gap == capacity:
            sequence[i], opened = opened, opened + 1
        else:
            sequence[i] = stock[gap].pop()
            counts[gap] -= 1
        offset[i] = capacity - gap
        if left:
            stock[left].append(sequence[i])
            counts[left] += 1
    return sequence, offset


def _pack(capacity: int):
    def pack(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, task["offset"] = place(task["length"].to_numpy(), capacity)
        task["sequence_id"] = task["task"].astype("int64") * 2**32 + sequence  # no two tasks share a number
        return task.drop(columns="task")

    return pack


def pack(docs: DataFrame, length: int = SEQUENCE_TOKENS, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document of ``docs`` (doc_id, text) lies.

    Returns doc_id, piece (from 0), start (tokens of its document before it),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id
    and offset. ``tokenizers`` is the folder with the vocabulary (by default the
    one that TOKENIZER_DIR names). A null text counts as empty and still takes one
    separator. Repeated rows are packed as often as they occur. Other columns of
    ``docs`` are ignored.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = materialize(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizers, length), columns), "pieces")
    tasks = max(1, -(-pieces.count() // TASK_PIECES))
    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(tasks)).cast("int"))
    return dealt.groupBy("task").applyInPandas(_pack(length), f"{columns}, sequence_id long, offset long")


def pack_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack(read(spark, root, "documents"))
