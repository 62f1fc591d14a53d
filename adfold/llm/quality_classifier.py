"""A quality score for each document: regularised quadratic discriminant analysis.

Every text becomes a row of transformed statistics (``statistics.features``).
Each class of labelled documents, good and bad, is a normal distribution whose
covariance is shrunk towards a multiple of the identity. The difference of the
two log densities, computed with Cholesky factors kept in the model, is mapped to
a score between 0 and 1 by a logistic curve fitted to the same labelled rows.
Only sums over the labelled documents reach the driver, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.llm.statistics import FEATURES, features, from_column, text_statistics, to_column
from adfold.llm.tables import read
from adfold.sources.snapshots import materialize

SHRINKAGE = 0.05
KEEP_SCORE = 0.3
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"  # a fifth of the documents, by their id


@dataclass(frozen=True)
class QualityModel:
    """Scores rows of features. Without examples of both classes it finds every text good."""

    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    means: tuple[np.ndarray, ...] = ()
    factors: tuple[np.ndarray, ...] = ()  # inverse Cholesky factors, bad class first
    slope: float = 1.0
    offset: float = 0.0

    def contrast(self, rows: np.ndarray) -> np.ndarray:
        """Log density as a good text less that as a bad one, on a scale that tames far outliers."""
        z = (rows - self.centre) / self.scale
        bad, good = (
            np.log(np.diag(factor)).sum() - 0.5 * (((z - mean) @ factor.T) ** 2).sum(axis=1)
            for mean, factor in zip(self.means, self.factors))
        return np.arcsinh(good - bad)

    def score(self, rows: np.ndarray) -> np.ndarray:
        if self.centre is None:
            return np.ones(len(rows))
        return 1 / (1 + np.exp(-np.clip(self.slope * self.contrast(rows) + self.offset, -500, 500)))


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    size = len(FEATURES) + 1
    total = np.zeros((2, size, size))
    for batch in batches:
        for quality, group in batch.groupby("quality"):
            rows = np.column_stack([np.ones(len(group)), np.stack(group["features"])])
            total[quality] += rows.T @ rows
    quality, i, j = np.indices(total.shape).reshape(3, -1)
    yield pd.DataFrame({"quality": quality, "i": i, "j": j, "value": total.ravel()})


def _discriminant(moments: np.ndarray) -> QualityModel:
    """From the sums of products of (1, features) over each class."""
    both = moments.sum(axis=0)
    centre = both[0, 1:] / both[0, 0]
    scale = np.sqrt(np.maximum(np.diag(both)[1:] / both[0, 0] - centre**2, 1e-9))
    means, factors = [], []
    for m in moments:
        mean = m[0, 1:] / m[0, 0]
        covariance = (m[1:, 1:] / m[0, 0] - np.outer(mean, mean)) / np.outer(scale, scale)
        level = max(np.trace(covariance) / len(mean), 1e-6)
        covariance = (1 - SHRINKAGE) * covariance + SHRINKAGE * level * np.eye(len(mean))
        means.append((mean - centre) / scale)
        factors.append(np.linalg.inv(np.linalg.cholesky(covariance)))
    return QualityModel(centre, scale, tuple(means), tuple(factors))


def _logistic(x: np.ndarray, good: np.ndarray, bad: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through counts of good and bad rows at x."""
    target = np.where([True, False], (good.sum() + 1) / (good.sum() + 2), 1 / (bad.sum() + 2))  # never quite 1 or 0
    x, y, weight = np.tile(x, 2), np.repeat(target, len(x)), np.concatenate([good, bad])
    rows, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ beta))
        curvature = rows.T @ (rows * (weight * p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, rows.T @ (weight * (y - p)) - 1e-3 * beta)
        beta = beta + np.clip(step, -1, 1)
    return float(beta[0]), float(beta[1])


def fit(labelled: DataFrame) -> QualityModel:
    """The model of (features, quality) rows; quality is 1 for good and 0 for bad."""
    sums = labelled.select("features", F.col("quality").cast("int").alias("quality")).mapInPandas(
        _moments, "quality int, i int, j int, value double").groupBy("quality", "i", "j").agg(F.sum("value").alias("value"))
    moments = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
    for r in sums.collect():
        moments[r.quality, r.i, r.j] = r.value
    if moments[:, 0, 0].min() < 2:
        return QualityModel()
    model = _discriminant(moments)

    def contrast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level = np.round(model.contrast(from_column(batch.column("features"))) * 10).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(level), batch.column("quality")], names=["level", "quality"])

    counts = labelled.select("features", F.col("quality").cast("int").alias("quality")).mapInArrow(
        contrast, "level int, quality int").groupBy("level").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).sort("level").toPandas()
    slope, offset = _logistic(counts["level"].to_numpy() / 10, counts["good"].to_numpy(), counts["bad"].to_numpy())
    return QualityModel(model.centre, model.scale, model.means, model.factors, slope, offset)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = features(text_statistics(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), to_column(rows)], names=["doc_id", "features"])


def described(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of each row of ``docs``, written to the shared checkpoint folder."""
    return materialize(docs.select("doc_id", "text").mapInArrow(_describe, "doc_id long, features array<double>"), "features")


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that have a label of quality, by doc_id."""
    return rows.join(labels.select("doc_id", "quality").where("quality in (0, 1)"), "doc_id")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs`` (doc_id, text).

    Learns from the labels of all documents but a fifth, the held-out ones. The
    text alone decides a score; null and empty texts have one too. ``predicted``
    is 1 from a score of 0.3. Repeated rows are scored alike; an empty table gives
    an empty result; other columns are ignored.
    """
    rows = described(docs)
    model = fit(with_labels(rows, labels).where(f"not ({HELD_OUT})"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(from_column(batch.column("features"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns."""
    model = fit(with_labels(described(docs), labels).where(f"not ({HELD_OUT})"))

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(features(text_statistics(batch.column("text"))))
            yield batch.filter(pa.array(scores >= KEEP_SCORE))

    return docs.mapInArrow(accept, docs.schema)


def score_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of all documents."""
    return score_quality(read(spark, root, "documents"), read(spark, root, "labels"))
