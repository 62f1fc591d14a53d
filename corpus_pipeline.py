"""From raw documents to packed training sequences.

Each stage works on all rows its predecessor kept and is written as Parquet before
the next one reads them. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfold.llm.mixing import cyclic_weights, take
from adfold.llm.near_duplicates import drop_near_duplicates
from adfold.llm.packing import pack
from adfold.llm.quality_classifier import keep_good
from adfold.llm.secrets import mask_secrets
from adfold.llm.tables import read
from adfold.sources.snapshots import materialize


def accept_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labels table, rejects."""
    return keep_good(docs, read(spark, root, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask passwords and keys in the texts."""
    return mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents until every source has its share."""
    return take(docs, cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokenised documents in training sequences."""
    return pack(docs)


STAGES = [
    ("quality", accept_quality),
    ("near_duplicates", deduplicate),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"pipeline_{name}")
    return docs
