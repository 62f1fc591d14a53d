"""A Merkle manifest of a dataset: one root digest, and for every document the proof that it belongs.

The documents of a language are the leaves of a tree, in order of doc_id, and the
roots of all languages are the leaves of one more. Two neighbouring nodes are
hashed together; a last node without a neighbour is hashed alone.

Leaves are appended one by one. A finished subtree stays open until its sibling is
finished; then the witnesses of all leaves on both sides grow by the other side's
digest. Each task appends aligned blocks of leaves, whose roots are the next
table of leaves, so no task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from adfold.sources.snapshots import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 10  # a block has 2**10 leaves
PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's fields, each with its length in bytes so that no two documents share an input.

    ``changed`` gives other values for fields, e.g. to digest what a row should have been.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v), F.lit(":"), v)) for v in values)), 256)


class GrowingTree:
    """Appends digests and keeps, for each, the siblings that its way up has met so far."""

    def __init__(self, leaves: int, height: int):
        self.left = np.full((leaves, height), None, object)
        self.right = self.left.copy()
        self.height, self.leaves = height, 0
        self.open: list[tuple[int, int, str]] = []  # finished subtrees: first leaf, level, digest

    def append(self, digest: str) -> None:
        self.open.append((self.leaves, 0, digest))
        self.leaves += 1
        self._join()

    def _join(self) -> None:
        while len(self.open) > 1 and self.open[-1][1] == self.open[-2][1]:
            (start, level, left), (middle, _, right) = self.open[-2:]
            self.right[start:middle, level] = right
            self.left[middle:self.leaves, level] = left
            self.open[-2:] = [(start, level + 1, sha256((left + right).encode()).hexdigest())]

    def close(self) -> str:
        """The root, once the last subtrees have risen alone to where they meet a sibling or the top."""
        while self.open[-1][1] < self.height:
            start, level, digest = self.open[-1]
            self.open[-1] = start, level + 1, sha256(digest.encode()).hexdigest()
            self._join()
        return self.open[0][2]


def _grow(levels: int):
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the block's top digest and each node's proof within its block; rows come in order of tree and position."""
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            starts = np.flatnonzero(batch.column("position").to_numpy() % 2**levels == 0)
            for a, b in zip([0, *starts], [*starts, len(batch)]):
                if a in starts and waiting:
                    yield _block(waiting, levels)
                    waiting = []
                if b > a:
                    waiting.append(batch.slice(a, b - a))
        if waiting:
            yield _block(waiting, levels)

    return grow


def _block(parts: list[pa.RecordBatch], levels: int) -> pa.RecordBatch:
    rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    tree = GrowingTree(len(rows), min(levels, (rows.column("size")[0].as_py() - 1).bit_length()))
    for digest in rows.column("digest").to_pylist():
        tree.append(digest)
    top = tree.close()
    siblings = pa.StructArray.from_arrays([pa.array(side.ravel(), pa.string()) for side in (tree.left, tree.right)], ["left", "right"])
    proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * tree.height, pa.int32()), siblings)
    return pa.RecordBatch.from_arrays([*rows.columns, pa.array([top] * len(rows), pa.string()), proofs], names=[*rows.schema.names, "top", "proof"])


def _positions(nodes: DataFrame) -> DataFrame:
    """Add each node's position in its tree, ordered by ``key`` and digest, and the tree's size."""
    order = ["tree", "key", "digest"]
    placed = materialize(nodes.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("at", F.monotonically_increasing_id()), "manifest_order")
    # a tree spans some consecutive partitions: count its nodes in each of them, and add up those before
    part = F.shiftright("at", 33)
    runs = placed.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = materialize(runs.select(F.col("tree").alias("run_tree"), "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                                   F.sum("n").over(tree).alias("size")), "manifest_runs")
    return placed.join(runs, F.col("tree").eqNullSafe(F.col("run_tree")) & (part == F.col("part"))).select(
        *nodes.columns, (F.col("at") + F.col("shift")).alias("position"), "size")


def _prove(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``top``, the root of each node's tree, and ``proof``, the siblings on the way to it."""
    leaves, block = 2**levels, F.shiftright("position", levels)
    schema = StructType([*nodes.schema, StructField("top", StringType()), StructField("proof", DataType.fromDDL(PROOF))])
    grown = materialize(nodes.repartition("tree", block).sortWithinPartitions("tree", "position").mapInArrow(_grow(levels), schema), "manifest_blocks")
    tops = grown.where((F.col("size") > leaves) & (F.col("position") % leaves == 0)).select(
        "tree", F.col("top").alias("digest"), block.alias("position"), F.shiftright(F.col("size") + (leaves - 1), levels).alias("size"))
    if tops.isEmpty():
        return grown
    above = _prove(tops, levels).select(F.col("tree").alias("above_tree"), F.col("position").alias("block"), F.col("top").alias("above_top"),
                                        F.col("proof").alias("above_proof"))
    return _extended(grown.join(above, F.col("tree").eqNullSafe(F.col("above_tree")) & (block == F.col("block")), "left"), nodes.columns)


def _extended(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*columns, F.coalesce("above_top", "top").alias("top"),
                       F.concat("proof", F.coalesce("above_proof", F.array().cast(PROOF))).alias("proof"))


def prove(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add subroot (of the language), root and proof to rows that have doc_id, lang and leaf.

    ``proof`` lists the siblings from the leaf up to the root, one entry a level with
    the digest to the left or to the right, or neither where a node is hashed alone.
    Other columns stay, but for earlier ones of these three names. Rows without a
    language form a tree of their own; rows that share a doc_id are ordered by leaf.
    An empty table gives an empty one.
    """
    kept = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    # written first, so that finding the order doesn't read and hash all texts again
    nodes = materialize(leaves.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), F.col("leaf").alias("digest"),
                                      F.struct(*kept).alias("row")), "manifest_leaves")
    proved = _prove(_positions(nodes), block_levels)
    subroots = proved.where("position = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest"))
    above = materialize(_prove(_positions(subroots), block_levels).select(
        F.col("key").alias("lang"), F.col("digest").alias("subroot"), F.col("top").alias("above_top"), F.col("proof").alias("above_proof")), "manifest_languages")
    whole = _extended(proved.join(above, F.col("tree").eqNullSafe(F.col("lang"))), ["row", "subroot"])
    return whole.select("row.*", "subroot", F.col("top").alias("root"), "proof")


def manifest(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, leaf, subroot, root, proof) of each document (doc_id, source, lang, n_chars, text)."""
    return prove(docs.select("doc_id", "lang", leaf_digest().alias("leaf")))


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf digest leads to along a proof; any other document leads elsewhere."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda digest, sibling: F.sha2(
        F.concat(F.coalesce(sibling["left"], F.lit("")), digest, F.coalesce(sibling["right"], F.lit(""))), 256))


def proof_digest(proof: Column | str) -> Column:
    """One digest for all siblings of a proof, from the leaf up."""
    siblings = F.transform(proof, lambda s: F.concat(F.coalesce(s["left"], F.lit("")), F.coalesce(s["right"], F.lit(""))))
    return F.sha2(F.array_join(siblings, ""), 256)
