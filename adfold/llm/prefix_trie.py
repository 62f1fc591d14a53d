"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for the conversations that start with the same turns. Conversations
are kept as paths, a short digest for each turn, and lie as suffixes in containers
under the trie's heads. A container that holds too many bursts where its paths part:
the turns they share become heads, and each next turn a container of its own.
What remains is sorted, and every task sweeps its containers into nodes, holding one
container at a time. Heads then add up what lies below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfold.sources.snapshots import materialize

TURN_BYTES = 20  # a turn in a path: 16 bytes of digest, 4 of its text's length
CONTAINER_ROWS = 1_000
NO_ENDS = sha256().hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, head binary, ended boolean")
COLUMNS = [field.split()[0] for field in NODE.split(", ")][:8]


def paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path) of each conversation (conv_id, turn, role, text), in order of turn.

    A null turn comes first, a null role or text counts as empty. Rows that share a
    turn all stay, ordered by digest. Rows without a conv_id are left out. The path of
    one conversation, 20 bytes a turn, has to fit a task's memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role), F.lit(":"), role, text))
    turn = F.struct("turn", F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0")).alias("digest"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: t["digest"])
    return conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(turns, "")).alias("path"))


def first_turns(path: Column | str, n: Column | int) -> Column:
    """The path of the first n turns (all if there are fewer)."""
    return F.substring(path, F.lit(1), F.lit(n).cast("int") * TURN_BYTES)


def n_turns(path: str) -> Column:
    return (F.octet_length(path) / TURN_BYTES).cast("int")


def _shared_turns(a: str, b: str) -> Column:
    """How many turns two paths have in common; neither is empty."""
    def turn(path: str, i: Column) -> Column:
        return F.substring(path, (i - 1) * TURN_BYTES + 1, F.lit(TURN_BYTES))

    n = F.least(n_turns(a), n_turns(b))
    parted = F.array_position(F.transform(F.sequence(F.lit(1), n), lambda i: turn(a, i) == turn(b, i)), False).cast("int")
    return F.when(parted > 0, parted - 1).otherwise(n)


def _contain(ends: DataFrame, container_rows: int) -> DataFrame:
    """Add ``top``, the turns above each path's container, and ``ended``: whether the path stops at a head."""
    level, settled = ends.select("*", F.lit(0).alias("top"), F.lit(False).alias("ended")), []
    while True:
        container = first_turns("path", F.col("top"))
        full = level.where(n_turns("path") > F.col("top")).groupBy(container.alias("container")).agg(
            F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high")).where(
                (F.col("n") > container_rows) & (F.col("low") < F.col("high")))  # copies of one path can't be parted
        full = materialize(full.select("container", _shared_turns("low", "high").alias("parting")), "trie_full")
        if full.isEmpty():
            return reduce(DataFrame.union, settled, level)
        placed = level.join(full, container == F.col("container"), "left")
        below = F.coalesce(n_turns("path") > F.col("parting"), F.lit(False))
        burst = F.col("parting").isNotNull()
        settled.append(placed.where(~below).select(*ends.columns, F.when(burst, n_turns("path")).otherwise(F.col("top")).alias("top"), burst.alias("ended")))
        level = materialize(placed.where(below).select(*ends.columns, (F.col("parting") + 1).alias("top"), F.lit(False).alias("ended")), "trie_level")


class _Node:
    """An open node: what its finished children add up to, and the conversations that end here."""

    __slots__ = ("children", "depth", "digest", "first", "leaves", "length", "n", "saved")

    def __init__(self, depth: int, length: int):
        self.depth, self.length, self.first = depth, length, None
        self.n = self.leaves = self.saved = 0
        self.digest, self.children = None, []

    def end(self, conv_ids: list[int]) -> None:
        if self.digest is None:
            self.digest = sha256()
        else:
            self.digest.update(b",")
        self.digest.update(",".join(map(str, conv_ids)).encode())
        self._count(conv_ids[0], len(conv_ids))

    def _count(self, first: int, n: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.n += n

    def adopt(self, child: tuple) -> None:
        self.children.append(child)
        self._count(child[0], child[3])
        self.leaves += child[5]
        self.saved += child[6]

    def finish(self) -> tuple:
        """The node's row, without a parent yet."""
        saved = self.saved + (self.n - 1) * self.length
        return (self.first, self.depth, None, self.n, len(self.children), self.leaves or 1, saved,
                self.digest.hexdigest() if self.digest else NO_ENDS, None, None)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted paths into nodes; a container's topmost node names the head it hangs from."""
    names = [field.split()[0] for field in NODE.split(", ")]
    types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.bool_()]
    rows: list[tuple] = []

    def close(nodes: list[_Node], depth: int) -> None:
        while nodes and nodes[-1].depth > depth:
            node = nodes.pop()
            row = node.finish()
            rows.extend((*child[:2], node.first, *child[3:]) for child in node.children)
            if nodes:
                nodes[-1].adopt(row)
            else:
                head = container if ended else container[:-TURN_BYTES] if container else None
                rows.append((*row[:8], head, ended))

    nodes: list[_Node] = []
    path, container, ended = b"", None, False
    for batch in batches:
        for here, conv_ids, top, stops in zip(*(batch.column(c).to_pylist() for c in ("path", "ends", "top", "ended"))):
            depth, shared = len(here) // TURN_BYTES, top
            if here[:top * TURN_BYTES] != container:
                close(nodes, -1)
                container, ended = here[:top * TURN_BYTES], stops
                nodes.append(_Node(top, int.from_bytes(container[-4:])))
            else:
                most = min(depth, len(path) // TURN_BYTES)
                while shared < most and here[shared * TURN_BYTES:(shared + 1) * TURN_BYTES] == path[shared * TURN_BYTES:(shared + 1) * TURN_BYTES]:
                    shared += 1
                close(nodes, shared)
            nodes.extend(_Node(d, int.from_bytes(here[d * TURN_BYTES - 4:d * TURN_BYTES])) for d in range(shared + 1, depth + 1))
            nodes[-1].end(conv_ids)
            path = here
        if len(rows) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
            rows.clear()
    close(nodes, -1)
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _heads(nodes: DataFrame) -> DataFrame:
    """The heads as nodes, added up from the containers that hang from them; ``path`` is the head's own."""
    below = ~F.col("ended")
    hung = nodes.groupBy("head").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count(F.when(below, 1)).alias("n_children"),
        F.sum(F.when(below, F.col("n_leaves")).otherwise(0)).alias("n_leaves"), F.sum(F.when(below, F.col("saved_tokens")).otherwise(0)).alias("saved_tokens"),
        F.max(F.when(~below, F.col("ends_sha256"))).alias("ends_sha256"))
    at, here = F.col("depth"), F.col("depth") == n_turns("head")
    next_turn = F.substring("head", at * TURN_BYTES + 1, F.lit(TURN_BYTES))
    heads = materialize(hung.select("*", F.explode(F.sequence(F.lit(0), n_turns("head"))).alias("depth")).groupBy(
        first_turns("head", at).alias("path"), "depth").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
            (F.sum(F.when(here, F.col("n_children")).otherwise(0)) + F.count_distinct(F.when(~here, next_turn))).alias("n_children"),
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_below"),
            F.coalesce(F.max(F.when(here, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256")), "trie_heads")
    length = F.when(at > 0, F.conv(F.hex(F.substring("path", -4, 4)), 16, 10).cast("long")).otherwise(0)
    saved = heads.select("path", ((F.col("n_convs") - 1) * length).alias("own"), F.explode(F.sequence(F.lit(0), at)).alias("up")).groupBy(
        first_turns("path", F.col("up")).alias("path")).agg(F.sum("own").alias("saved_by_heads"))
    parents = heads.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    own_parent = (F.col("parent_path") == first_turns("path", at - 1)) & (at > 0)
    return heads.join(saved, "path").join(parents, own_parent, "left").select(
        "path", *(F.col(c) if c != "saved_tokens" else (F.col("saved_below") + F.col("saved_by_heads")).alias(c) for c in COLUMNS))


def trie(conversations: DataFrame, container_rows: int = CONTAINER_ROWS) -> DataFrame:
    """The nodes of the prefix trie of ``conversations`` (conv_id, path), as ``paths`` gives them.

    Returns, for each distinct opening of a conversation: conv_id, the smallest that
    has it; depth, its number of turns (0 for the root, which all share);
    parent_conv_id, the same of the opening one turn shorter; n_convs, conversations
    that have it; n_children; n_leaves, openings below it (or itself) that nothing
    continues; saved_tokens, characters that needn't be processed again if each text
    of its subtree is processed once; ends_sha256, a digest of the ids, in order, of the
    conversations that end here. An empty table has no nodes.
    """
    # equal conversations are one row for each range of ids, so no task gathers all copies of a common one
    ends = conversations.groupBy("path", F.shiftright("conv_id", 16).alias("ids")).agg(F.sort_array(F.collect_list("conv_id")).alias("ends"))
    placed = _contain(materialize(ends, "trie_paths"), container_rows)
    swept = placed.repartition(first_turns("path", F.col("top"))).sortWithinPartitions("path", "ids").select("path", "ends", "top", "ended")
    nodes = materialize(swept.mapInArrow(_sweep, NODE), "trie_nodes")
    hanging = nodes.where("head IS NOT NULL")
    if hanging.isEmpty():
        return nodes.select(COLUMNS)
    heads = materialize(_heads(hanging), "trie_heads")
    tops = hanging.where(~F.col("ended")).drop("parent_conv_id").join(
        heads.select(F.col("path").alias("head"), F.col("conv_id").alias("parent_conv_id")), "head")
    return nodes.where("head IS NULL").select(COLUMNS).union(tops.select(COLUMNS)).union(heads.select(COLUMNS))
