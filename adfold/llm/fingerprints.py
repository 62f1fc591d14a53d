"""Document fingerprints that survive edits: digests of content-defined chunks.

A gear hash rolls over the text and cuts it where the hash is small. Cuts depend
on the last 32 bytes only, so an insertion changes the chunks around it and no
others. Cutting is normalised: rarer before a chunk has its normal size, more
frequent after it. The fingerprint lists the distinct chunks by digest and length;
how much of one text another contains is the shared length over its own.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.llm.tables import read

SMALLEST, NORMAL, LARGEST = 16, 64, 255
RARE, FREQUENT = 1 << 25, 1 << 27  # a cut at one of 128 and of 32 places
GEAR = np.random.default_rng(0).integers(0, 1 << 32, 256, dtype=np.uint32)
_ITEM = 10  # hexadecimal digits of a chunk: eight of its digest, two of its length


def chunk_ends(data: bytes) -> Iterator[int]:
    """Where each chunk of the text ends."""
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for k in (1, 2, 4, 8, 16):  # each step doubles the number of bytes that a hash covers
        rolling[k:] = rolling[k:] + (rolling[:-k] << np.uint32(k))
    frequent = np.flatnonzero(rolling < FREQUENT) + 1
    rare, frequent = frequent[rolling[frequent - 1] < RARE].tolist(), frequent.tolist()
    start, size = 0, len(data)
    while start < size:
        end = min(size, start + LARGEST)
        for cuts, low, high in ((rare, start + SMALLEST, start + NORMAL), (frequent, start + NORMAL, end)):
            at = bisect_left(cuts, low)
            if at < len(cuts) and cuts[at] < high:
                end = cuts[at]
                break
        yield end
        start = end


def fingerprint(text: str) -> str:
    """The sorted distinct chunks of a text, ten hexadecimal digits each; equal texts have equal fingerprints."""
    data, start, chunks = text.encode(), 0, set()
    for end in chunk_ends(data):
        chunks.add(f"{zlib.crc32(data[start:end]):08x}{end - start:02x}")
        start = end
    return "".join(sorted(chunks))


def containment(one: str, other: str) -> float:
    """The share of the first fingerprint's text, by length, that the second has too; 1 for equal ones."""
    if one == other:
        return 1.0
    chunks, others = ({x[i:i + _ITEM] for i in range(0, len(x), _ITEM)} for x in (one, other))
    length = sum(int(c[8:], 16) for c in chunks)
    return sum(int(c[8:], 16) for c in chunks & others) / length if length else 0.0


def beside_next(docs: DataFrame) -> DataFrame:
    """Sort ``docs`` (doc_id, text) so that the next document by descending doc_id follows each one.

    Rows come in partitions by ranges of doc_id, columns range and borrowed added.
    The first document of a range is also lent to the range whose last document
    it follows; the first of all follows the last of all. Only the ranges' limits,
    one for each shuffle partition, reach the driver.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.select("doc_id").stat.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    edges = [-float("inf"), *(cuts or [0.0]), float("inf")]
    ranged = Bucketizer(splits=edges, inputCol="key", outputCol="range").transform(
        docs.withColumn("key", F.coalesce(F.col("doc_id").cast("double"), F.lit(-float("inf"))))).drop("key")
    heads = sorted(ranged.groupBy("range").agg(F.max("doc_id")).collect())
    follows = [(r, head, heads[(i + 1) % len(heads)][0]) for i, (r, head) in enumerate(heads)]
    lent = docs.sparkSession.createDataFrame(follows, "range double, head long, lent_to double")
    place = F.struct(F.col("range"), F.lit(False).alias("borrowed"))
    also = F.struct(F.col("lent_to").alias("range"), F.lit(True).alias("borrowed"))
    places = F.when(F.col("doc_id").eqNullSafe(F.col("head")), F.array(place, also)).otherwise(F.array(place))
    return ranged.join(F.broadcast(lent), "range").select("doc_id", "text", F.inline(places)).repartition(
        parts, "range").sortWithinPartitions("range", "borrowed", F.desc("doc_id"), "text")


def _compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in rows:
        out = []
        for doc_id, text, range_, borrowed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "borrowed"))):
            text = text or ""
            mark = fingerprint(text)
            if last and last[0] == range_:
                _, own_id, own, own_mark = last
                half = len(own) // 2
                edited = own[:len(own) - half] + text[:half]
                edited_mark = fingerprint(edited)
                out.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), own_mark, edited_mark,
                            containment(own_mark, edited_mark), containment(own_mark, mark)))
            last = None if borrowed else (range_, doc_id, text, mark)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=[
                "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each row of ``docs`` (doc_id, text), an edited version of it and its next document.

    The edited text has its last half replaced by the start of the next document
    by descending doc_id (the last one's next is the first). Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, and the share of the
    text that the edited version and the next document have too. Null texts count
    as empty; rows with the same doc_id follow each other by text, rows without one come
    last; an empty table gives an empty result; other columns are ignored.
    """
    return beside_next(docs.select("doc_id", "text")).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")


def compare_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents and their edited versions."""
    return compare_fingerprints(read(spark, root, "documents"))
