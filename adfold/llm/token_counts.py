"""How many word pieces each text has, counted without building them.

A word is cut from the left, always into the longest piece of the vocabulary. The
vocabulary is a trie of bytes. Each node knows its failure link: the node reached
after the longest pieces at its start are popped off, and how many those are. So
a word is read once, byte by byte, and its count is a sum over links. All distinct
words of a block of texts walk the trie together, one array step for each byte.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adfold.llm.tables import read
from adfold.llm.textblocks import TextBlock, blocks, owners

VOCABULARY = "byte_bpe_50k.tiktoken"


class PieceCounter:
    """Longest-match counts for a vocabulary of byte strings; a byte that starts no piece counts as one piece."""

    def __init__(self, pieces: Iterable[bytes]):
        pieces = {*pieces, *(bytes([b]) for b in range(256))}
        children: list[dict[int, int]] = [{}]
        ends, parents, labels = [False], [0], [0]
        for piece in sorted(pieces, key=len):
            node = 0
            for b in piece:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    ends.append(False)
                    parents.append(node)
                    labels.append(b)
                node = children[node][b]
            ends[node] = True
        # breadth first: the link of a node continues the link of its parent by the node's byte
        link, popped = np.zeros(len(children), np.int32), np.zeros(len(children), np.int32)
        level = list(children[0].values())
        while level:
            for node in level:
                if ends[node]:
                    popped[node] = 1
                    continue
                at, count = parents[node], 0
                while True:
                    count += popped[at]
                    at = link[at]
                    if labels[node] in children[at]:
                        break
                link[node], popped[node] = children[at][labels[node]], count
            level = [c for node in level for c in children[node].values()]
        self.link, self.popped = link, popped
        edges = sorted((node * 256 + b, c) for node, below in enumerate(children) for b, c in below.items())
        self.keys, self.targets = np.array(edges, np.int64).T.copy()

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each run of bytes, where a run that ``starts`` inside the data is a word after a space."""
        node = np.full(len(starts), self._next(np.zeros(1, np.int64), np.full(1, 32))[0], np.int64)
        total, position, moving = np.zeros(len(starts), np.int64), starts.copy(), np.arange(len(starts))
        while len(moving := moving[position[moving] < ends[moving]]):
            target = self._next(node[moving], data[position[moving]])
            fits = target >= 0
            node[moving[fits]] = target[fits]
            position[moving[fits]] += 1
            stuck = moving[~fits]
            total[stuck] += self.popped[node[stuck]]
            node[stuck] = self.link[node[stuck]]
        while (node > 0).any():
            total += self.popped[node]
            node = self.link[node]
        return total

    def _next(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        key = node * 256 + byte
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.targets[at], -1)


@lru_cache(maxsize=1)
def load(path: str) -> PieceCounter:
    """The counter of a file that lists a piece in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return PieceCounter(base64.b64decode(line.split()[0]) for line in lines if line.strip())


def count_block(counter: PieceCounter, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Words and pieces of each text of a block; equal words are counted once."""
    starts, ends, first = block.words()
    _, sample, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
    pieces = counter.count(block.data, starts[sample], ends[sample])[which]
    return np.diff(first), np.bincount(owners(first), pieces, block.n).astype(np.int64)


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) for each row of ``docs`` (doc_id, text).

    A word is cut together with one space before it, as byte-level vocabularies
    expect. ``vocabulary`` is the path of the piece list, by default the one in the
    folder that TOKENIZER_DIR names. Null and empty texts have no tokens. Repeated
    rows are counted alike; an empty table gives an empty result; other columns are
    ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in batches:
            counts = [count_block(counter, b) for b in blocks(batch.column("text"))]
            words, tokens = (np.concatenate(x) for x in zip(*counts)) if counts else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(tokens)],
                                             names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def count_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of all documents."""
    return count_tokens(read(spark, root, "documents"))
