"""Fixed quality rules, and an isolation forest over the statistics behind them.

Two rules reject a document outright: too few words, or too many words in
passages that it repeats. For the rest an isolation forest decides. Each tree
halves the space of text statistics at random places until every sampled good
document is alone; an unusual document ends up alone after few cuts, so a short
mean path marks it. Trees cut the whole range that labelled documents span, not
just that of their sample, which leaves short branches where no good text lies.
The path length below which documents go is the one that errs least on all
labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.llm.quality_classifier import with_labels
from adfold.llm.statistics import FEATURES, features, from_column, text_statistics, to_column
from adfold.llm.tables import read
from adfold.sources.snapshots import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
TREES, TREE_ROWS, MAX_DEPTH = 100, 1024, 20
FOREST_ROWS = 20_000  # good labelled documents, chosen by a hash of their id, from which every tree draws its rows
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _unsplit(n: int) -> float:
    """The expected further path of n rows that a leaf still holds."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma if n > 2 else 0.5) - (2 * (n - 1) / n if n > 2 else 0)


def grow(rows: np.ndarray, low: np.ndarray, high: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """One tree: for each node its feature (-1: leaf), cut, left and right node, and path length of a leaf."""
    nodes, todo = [[]], [(0, rows, low, high, 0)]
    while todo:
        at, rows, low, high, depth = todo.pop()
        wide = np.flatnonzero(high > low)
        if depth == MAX_DEPTH or len(rows) < 2 or not len(wide):
            nodes[at] = [-1, 0, at, at, depth + _unsplit(len(rows))]
            continue
        feature = rng.choice(wide)
        cut = rng.uniform(low[feature], high[feature])
        below, left_high, right_low = rows[:, feature] < cut, high.copy(), low.copy()
        left_high[feature] = right_low[feature] = cut
        nodes[at] = [feature, cut, len(nodes), len(nodes) + 1, 0]
        todo += [(len(nodes), rows[below], low, left_high, depth + 1), (len(nodes) + 1, rows[~below], right_low, high, depth + 1)]
        nodes += [[], []]
    return np.array(nodes, float)


def path_lengths(rows: np.ndarray, forest: list[np.ndarray]) -> np.ndarray:
    """The mean path of each row through the trees."""
    total = np.zeros(len(rows))
    for tree in forest:
        feature, cut, left, right = tree[:, 0].astype(int), tree[:, 1], tree[:, 2].astype(int), tree[:, 3].astype(int)
        at, moving = np.zeros(len(rows), int), np.arange(len(rows))
        while len(moving := moving[feature[at[moving]] >= 0]):
            node = at[moving]
            at[moving] = np.where(rows[moving, feature[node]] < cut[node], left[node], right[node])
        total += tree[at, 4]
    return total / max(1, len(forest))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = text_statistics(batch.column("text"))
        columns = [pa.array(counts.get(name, np.zeros(0)), pa.int64()) for name in _COUNTS]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, to_column(features(counts))],
                                         names=["doc_id", *_COUNTS, "features"])


def _with_paths(rows: DataFrame, forest: list[np.ndarray]) -> DataFrame:
    names = [c for c in rows.columns if c != "features"]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = pa.array(path_lengths(from_column(batch.column("features")), forest))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), paths], names=[*names, "path"])

    return rows.mapInArrow(follow, rows.drop("features").withColumn("path", F.lit(0.0)).schema)


def fit_forest(labelled: DataFrame, seed: int = 0) -> tuple[list[np.ndarray], float]:
    """The trees, and the path length from which documents are kept, for (doc_id, features, quality) rows.

    Without a good labelled document there are no trees and every path is kept.
    """
    good, rank = labelled.where("quality = 1"), F.xxhash64("doc_id")
    # the rows sought lie below this hash, so partitions needn't offer as many each
    below = -2**63 + int(min(1, 1.2 * FOREST_ROWS / max(1, good.count())) * (2**64 - 2**11))
    good = good.where(rank <= below).sort(rank, "doc_id").limit(FOREST_ROWS).select("features").toPandas()
    if good.empty:
        return [], 0.0
    edges = labelled.agg(*(f(F.col("features")[i]) for f in (F.min, F.max) for i in range(len(FEATURES)))).first()
    low, high = np.array(edges, float).reshape(2, -1)
    rows, rng = np.stack(good["features"]), np.random.default_rng(seed)
    forest = [grow(rows[rng.choice(len(rows), min(TREE_ROWS, len(rows)), replace=False)], low, high, rng) for _ in range(TREES)]
    steps = _with_paths(labelled.select("quality", "features"), forest).groupBy(
        F.floor(F.col("path") * 50).alias("step")).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).sort("step").toPandas()
    # keeping from step i on loses the good ones below it and keeps the bad ones from it on
    good, bad = steps["good"].to_numpy(), steps["bad"].to_numpy()
    errors = np.append(0, np.cumsum(good)) + bad.sum() - np.append(0, np.cumsum(bad))
    best = int(np.argmin(errors))
    return forest, (float(steps["step"].iloc[best]) if best < len(steps) else float("inf")) / 50


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (by the two fixed rules), kept and path. Null and empty texts have
    no words and fail. Repeated rows get the same verdict; an empty table gives an
    empty result; other columns are ignored.
    """
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    rows = materialize(docs.select("doc_id", "text").mapInArrow(
        _measure, f"doc_id long, {counts}, features array<double>"), "rule_statistics")
    forest, shortest = fit_forest(with_labels(rows.select("doc_id", "features"), labels))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return _with_paths(rows, forest).select(
        "doc_id", *_COUNTS, failed.alias("base_failed"), (~failed & (F.col("path") >= shortest)).alias("kept"), "path")


def apply_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the quality rules to all documents."""
    return apply_rules(read(spark, root, "documents"), read(spark, root, "labels"))
