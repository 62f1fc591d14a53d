"""Manifests against hashing every level of every tree in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adfold.llm.manifest import GrowingTree, fold, leaf_digest, proof_digest, prove

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, key int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """(root, siblings of each node from the bottom up), level by level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            siblings[i] += [n for n in nodes[k // 2 * 2:k // 2 * 2 + 2][1 - k % 2:][:1]] if k % 2 == 0 else [nodes[k - 1]]
            at[i] = k // 2
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], siblings


def by_hand(rows):
    """Sorted (doc_id, leaf, subroot, root, digest of the siblings)."""
    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))

    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    climbed = [climb([node[2] for node in sorted(trees[lang])]) for lang in langs]
    root, above = climb([subroot for subroot, _ in climbed])
    return sorted(((node[3], node[2], subroot, root, digest(*siblings, *up))
                   for lang, (subroot, below), up in zip(langs, climbed, above)
                   for node, siblings in zip(sorted(trees[lang]), below)), key=str)


def proved(spark, rows, levels=10):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    return prove(docs.select("*", leaf_digest().alias("leaf")), levels)


def check(spark, rows, levels=10):
    got = proved(spark, rows, levels).select("doc_id", "leaf", "subroot", "root", proof_digest("proof"), fold("leaf", "proof").alias("folded"))
    found = sorted(map(tuple, got.collect()), key=str)
    assert [r[:5] for r in found] == by_hand(rows)
    assert all(r[5] == r[3] for r in found)


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_unusual_rows(spark, levels):
    rows = [(i * 3, "web", ("de", "fr")[i % 5 == 0], i, f"text {i}") for i in range(37)]
    rows += [(200, None, None, None, None), (None, "", None, 0, ""), (201, "x", "日本", 1, "é"), (202, "a", "one", 3, "x" * 300_000)]
    check(spark, rows + rows[:3] + rows[-4:-2], levels)


def test_one_document_is_its_own_root(spark):
    check(spark, [(1, "web", "de", 1, "a")])
    assert proved(spark, [(1, "web", "de", 1, "a")]).first()["proof"] == []


def test_empty_table(spark):
    assert proved(spark, []).count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 3, 6, 7, 13, 64])
def test_witnesses_grow_with_each_append(leaves):
    nodes = [digest(str(i)) for i in range(leaves)]
    tree = GrowingTree(leaves, (leaves - 1).bit_length())
    for node in nodes:
        tree.append(node)
    root, siblings = climb(nodes)
    assert tree.close() == root
    assert [[a or b for a, b in zip(*row) if a or b] for row in zip(tree.left, tree.right)] == siblings


def test_changed_documents_lead_elsewhere(spark):
    docs = spark.createDataFrame([(i, "web", "de", 5, "words") for i in range(9)], "doc_id long, source string, lang string, n_chars long, text string")
    rows = prove(docs.select("*", leaf_digest().alias("leaf")))
    for change in ({"n_chars": F.lit(6)}, {"text": F.lit("word")}, {"source": F.lit(None)}, {"source": F.lit("web3:")}):
        assert rows.where(fold(leaf_digest(**change), "proof") == F.col("root")).isEmpty()
