"""Reading the text tables these operators work on, and telling their rows apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.sources.snapshots import materialize


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row`` beside a ``number`` of its own, written so that all readers see the same numbers."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
