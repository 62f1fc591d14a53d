"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union by smallest id.

A document is its set of distinct five-word shingles (ASCII capitals lowered); one
with fewer words is its whole word sequence, one without words matches nothing.
Two documents are linked when their sets' Jaccard similarity is at least 0.75.

1. Each set gets a SuperMinHash signature: an element draws a random order of the
   signature's slots and offers step number plus a random fraction to them in
   turn, so slots are filled evenly; drawing stops once no slot can improve.
2. Equal sets are one class from here on, named by the smallest doc_id.
3. Classes that share a band of the signature are tied into candidate clusters.
   Only ties to the band's smallest class are made, never all pairs.
4. Inside a cluster the full sets are compared exactly. A cluster too large for
   one task is cut into parts and every pair of parts is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.llm.components import connected_components
from adfold.llm.tables import numbered, read
from adfold.llm.textblocks import TextBlock, blocks, mix, ngrams, owners
from adfold.sources.snapshots import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# A pair at the similarity of 0.75 shares one of 28 bands of 5 slots with probability 0.9995
BANDS, ROWS = 28, 5
TASK_SHINGLES = 4_000_000  # shingles that one verification task holds
_U = np.uint64


def shingle_sets(block: TextBlock) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit numbers."""
    starts, ends, first = block.words()
    words, owner, counts = block.hashes(starts, ends, lower=True), owners(first), np.diff(first)
    grams, at = ngrams(words, owner, SHINGLE_WORDS)
    cut = np.searchsorted(at, first)
    for i in range(block.n):
        if 0 < counts[i] < SHINGLE_WORDS:
            own = words[first[i]:first[i + 1]]
            yield ngrams(own, np.zeros(len(own), int), len(own))[0]
        else:
            yield np.unique(grams[cut[i]:cut[i + 1]])


def superminhash(items: np.ndarray, slots: int) -> np.ndarray:
    """The signature of a non-empty set of 64-bit numbers."""
    best, every = np.full(slots, np.inf), np.arange(len(items))
    for step in range(slots):
        draw = mix(items + _U((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = step + (draw % _U(slots - step)).astype(np.int64)
        if step == 0:
            slot = first = pick
        else:
            if step == 1:  # most sets fill every slot in the first step and never need their orders
                order = np.tile(np.arange(slots, dtype=np.int16), (len(items), 1))
                order[every, first], order[:, 0] = 0, first
            slot = order[every, pick]
            order[every, pick] = order[:, step]
            order[:, step] = slot
        np.minimum.at(best, slot, step + (draw >> _U(11)) * 2.0**-53)
        if best.max() < step + 1:
            break
    return best


def band_keys(signature: np.ndarray) -> np.ndarray:
    rows = signature.view(_U).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=_U)
    for k in range(ROWS):
        key = mix(key * _U(0x100000001B3) + rows[:, k])
    return key.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ones, twos, keys = [], [], [], []
        for block in blocks(batch.column("text")):
            for items in shingle_sets(block):
                sizes.append(len(items))
                ones.append(int(items.sum(dtype=_U).view(np.int64)))
                twos.append(int(mix(items).sum(dtype=_U).view(np.int64)))
                keys.append(band_keys(superminhash(items, BANDS * ROWS)) if len(items) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ones, pa.int64()),
             pa.array(twos, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "digest_1", "digest_2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [items.tobytes() for block in blocks(batch.column("text")) for items in shingle_sets(block)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("cluster"), batch.column("parts"), pa.array(sets, pa.binary())],
            names=["doc_id", "cluster", "parts", "shingles"])


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """For each set the smallest id that links of sufficient similarity lead to.

    Searches breadth first. Each found set is compared once with all that are
    still unreached, which shrink quickly, so the full set of pairs is never made.
    """
    root = np.array(ids)
    order = np.argsort(ids, kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    flat, of = np.concatenate([sets[i] for i in order]), np.repeat(np.arange(len(order)), sizes)
    vocabulary, flat = np.unique(flat, return_inverse=True)
    ends = np.cumsum(sizes)
    left, mark = np.ones(len(order), bool), np.zeros(len(vocabulary), bool)
    own = [flat[e - n:e] for e, n in zip(ends, sizes)]
    for seed in range(len(order)):
        if not left[seed]:
            continue
        left[seed], queue = False, [seed]
        while queue:
            at = queue.pop()
            if 2 * left[of].sum() < len(of):  # forget the sets already reached
                keep = left[of]
                flat, of = flat[keep], of[keep]
            mark[own[at]] = True
            common = np.bincount(of[mark[flat]], minlength=len(order))
            mark[own[at]] = False
            near = np.flatnonzero(left & (100 * common >= percent * (sizes + sizes[at] - common)))
            left[near] = False
            root[order[near]] = ids[order[seed]]
            queue.extend(near)
    return root


def _link(group: pd.DataFrame) -> pd.DataFrame:
    ids = group["doc_id"].to_numpy()
    root = link_sets(ids, [np.frombuffer(x, _U) for x in group["shingles"]])
    return pd.DataFrame({"a": ids, "b": root})[ids != root]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Null texts count as empty. Rows that repeat a doc_id are one document if
    their texts agree. A row without a doc_id names no group: it is kept unless its
    words equal those of a row with one. An empty table gives an empty result.
    Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = materialize(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, digest_1 long, digest_2 long, bands array<long>"), "sketches")
    same = ["n_shingles", "digest_1", "digest_2"]
    classes = materialize(sketches.where("n_shingles > 0").groupBy(same).agg(
        F.min("doc_id").alias("class"), F.first("bands").alias("bands")), "classes")

    banded = classes.select("class", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("class").alias("b"), F.count("*").alias("n")).where("n > 1")
    ties = banded.join(shared, "band").select(F.col("class").alias("a"), "b")
    clusters = connected_components(ties).select(F.col("node").alias("class"), F.col("component").alias("cluster"))

    members = clusters.join(classes.select("class", "n_shingles"), "class")
    parts = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / F.lit(TASK_SHINGLES)).cast("int").alias("parts"))
    members = members.join(parts, "cluster").select(F.col("class").alias("doc_id"), "cluster", "parts")
    sets = docs.join(members, "doc_id").mapInArrow(
        _sets, "doc_id long, cluster long, parts int, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    tasks = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    links = tasks.groupBy("cluster", F.least("own", "other"), F.greatest("own", "other")).applyInPandas(
        _link, "a long, b long")
    groups = connected_components(links)

    named = classes.join(groups, F.col("class") == F.col("node"), "left").select(
        *same, F.coalesce("component", "class").alias("component"))
    found = sketches.select("doc_id", *same).join(named, same, "left")
    component = F.coalesce("component", "doc_id")
    kept = F.coalesce(component.isNull() | (component == F.col("doc_id")), F.lit(False))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Group the near-duplicates of all documents."""
    return near_duplicates(read(spark, root, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates in ``docs``, with all its columns.

    Every row is compared by its own text, whether or not others share its doc_id or
    it has none. The row with the smallest doc_id stays, one without only if no row
    of its group has one. Rows without words belong to no group and all stay.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text")).select(
        F.col("doc_id").alias("number"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "draw", "number")
    kept = rows.select("number", "row.doc_id", F.xxhash64("row.text").alias("draw")).join(groups, "number").groupBy(
        "component_id").agg(F.min(order).alias("first")).select("first.number")
    return rows.join(kept, "number", "left_semi").select("row.*")
