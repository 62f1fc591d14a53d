"""Stupid-backoff language-model scores of documents, against the counts of all documents.

A word counts for log(c(h w) / c(h)), where h is the longest history of up to two
words after which the corpus has it often enough (twice by default). Each shorter history costs a
factor of 0.4; with none left the word's share of the corpus counts.

Scores are computed as a join. Documents are grouped into chunks of a bounded size.
A chunk asks for its distinct n-grams, which are partitioned by hash into buckets
of a bounded size; a bucket adds up all counts of its n-grams and sends each chunk
the totals in the order it asked. A frequent n-gram is thus one row for each chunk,
however often it occurs. Chunks and buckets grow in number with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.llm.tables import read
from adfold.llm.textblocks import blocks, ngrams, owners
from adfold.sources.snapshots import materialize

ORDER = 3
LEAST_COUNT = 2  # rarer pairs and triples count as unseen, else every document would predict itself
BACKOFF = 0.4
CHUNK_CHARS = 6_000_000
BUCKET_CHARS = 4_000_000
_U = np.uint64


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """A number for each pair, triple and so on, single words first; for each length n the positions of their last
    words; and the number of words of each text."""
    words, sizes = [], []
    for block in blocks(texts.combine_chunks()):
        starts, ends, first = block.words()
        words.append(block.hashes(starts, ends, lower=True))
        sizes.append(np.diff(first))
    words, sizes = np.concatenate(words), np.concatenate(sizes)
    owner = owners(np.append(0, np.cumsum(sizes)))
    grams, starts = zip(*(ngrams(words, owner, n) for n in range(1, ORDER + 1)))
    return np.concatenate(grams), [at + n for n, at in enumerate(starts)], sizes


def _packed(numbers: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of whole numbers: all first bytes, then all second ones and so on.

    Most numbers are small or ascend, so that some of these rows hardly change and compress well in the shuffle.
    """
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: pa.Scalar, width: int = 8) -> np.ndarray:
    rows = np.frombuffer(data.as_buffer(), np.uint8).reshape(width, -1)
    numbers = np.zeros((rows.shape[1], 8), np.uint8)
    numbers[:, :width] = rows.T
    return numbers.view("<u8").ravel()


def _request(buckets: int):
    # With the bucket's number, 40 bits tell n-grams apart
    drop = _U(24 - min(24, buckets.bit_length() - 1))

    def request(chunk: pa.Table) -> pa.Table:
        distinct, counts = np.unique(_grams(chunk["text"])[0], return_counts=True)
        used, begin = np.unique((distinct >> _U(32)) * _U(buckets) >> _U(32), return_index=True)
        begin = np.append(begin, len(distinct))
        rows = [(_packed(distinct[a:b] >> drop, 5), _packed(counts[a:b])) for a, b in zip(begin, begin[1:])]
        codes, counts = zip(*rows) if rows else ((), ())
        return pa.table({"bucket": pa.array(used.astype(np.int64)), "chunk": pa.array([chunk["chunk"][0].as_py()] * len(used), pa.int32()),
                         "grams": pa.array(codes, pa.binary()), "counts": pa.array(counts, pa.binary())})

    return request


def _add_up(bucket: pa.Table) -> pa.Table:
    """Replace the counts in each request by what all other requests have in addition, most often nothing."""
    grams = [_unpacked(x, 5) for x in bucket["grams"]]
    counts = np.concatenate([_unpacked(x) for x in bucket["counts"]]).astype(np.int64)
    _, which = np.unique(np.concatenate(grams), return_inverse=True)
    others = (np.bincount(which, counts)[which] - counts).astype(np.int64)
    ends = np.cumsum([len(g) for g in grams])
    parts = [others[e - len(g):e] for g, e in zip(grams, ends)]
    return pa.table({"chunk": bucket["chunk"], "bucket": bucket["bucket"], "n": pa.array([len(g) for g in grams]),
                     "shared": pa.array([np.packbits(x > 0).tobytes() for x in parts], pa.binary()),
                     "others": pa.array([_packed(x[x > 0]) for x in parts], pa.binary())})


def _score(docs: pa.Table, answers: pa.Table, least_count: int) -> pa.Table:
    grams, last_word, sizes = _grams(docs["text"])
    _, which, totals = np.unique(grams, return_inverse=True, return_counts=True)
    totals, at = totals.astype(float), 0
    for shared, others, n in zip(*(answers.sort_by("bucket")[c] for c in ("shared", "others", "n"))):
        shared = np.unpackbits(np.frombuffer(shared.as_buffer(), np.uint8), count=n.as_py()).view(bool)
        totals[at:at + len(shared)][shared] += _unpacked(others)
        at += len(shared)
    totals = np.split(totals[which], np.cumsum([len(x) for x in last_word])[:-1])  # by the length of n-grams
    shorter = totals[0]
    score, backed_off = np.log(shorter), np.ones(len(shorter), bool)
    for total, at in zip(totals[1:], last_word[1:]):
        longer = np.zeros(len(score))
        longer[at] = total
        longer[longer < least_count] = 0
        seen = np.flatnonzero(longer)
        missing = at[longer[at] == 0]
        score[missing] += np.log(BACKOFF)
        score[seen] = np.log(longer[seen] / shorter[seen - 1])
        backed_off[seen] = False
        shorter = longer
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(sizes.astype(np.int64)),
                     "log_sum": pa.array(np.bincount(owner, score, len(sizes))),
                     "n_single": pa.array(np.bincount(owner[backed_off], minlength=len(sizes)).astype(np.int64))})


def score_documents(docs: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for each row of ``docs`` (doc_id, text).

    ``log_score`` sums the natural logarithms over the document's words (ASCII
    capitals lowered); the mean is per word and null without words. Null texts
    count as empty. Pairs and triples that the corpus has less than ``least_count``
    times count as unseen; 1 takes all counts as they are. Repeated rows are counted and scored each; an empty table gives
    an empty result; other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunked = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + chars // CHUNK_CHARS)).cast("int"))
    requests = chunked.groupBy("chunk").applyInArrow(
        _request(1 + chars // BUCKET_CHARS), "bucket long, chunk int, grams binary, counts binary")
    answers = requests.groupBy("bucket").applyInArrow(_add_up, "chunk int, bucket long, n long, shared binary, others binary")
    sums = materialize(chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda texts, totals: _score(texts, totals, least_count), "doc_id long, n_words long, log_sum double, n_single long"), "scores")
    words = sums.agg(F.sum("n_words")).first()[0] or 1
    total = F.col("log_sum") - F.col("n_single") * F.log(F.lit(float(max(1, words))))
    return sums.select("doc_id", "n_words", total.alias("log_score"), F.try_divide(total, "n_words").alias("mean_log_score"))


def score_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents."""
    return score_documents(read(spark, root, "documents"))
