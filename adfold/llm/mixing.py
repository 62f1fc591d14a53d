"""Mix sources to target weights: how often each document is repeated.

The mix is as large as the corpus. A source's target is its share by weight, but
at most ``max_epochs`` times its size; what a full source can't take is shared
again by weight among the others until every target is feasible (water-filling).

A target is met by whole repetitions of all documents of the source and one
fractional repetition: documents in seeded random order until the rest is
reached, the last one cut. The random order is kept in slots, so that the running
total over a source never has to be built in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfold.llm.tables import numbered, read
from adfold.sources.snapshots import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SLOTS = 4096


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, weight): the sources in code-point order, null last, weigh 1, 2, ... ``cycle`` and again from 1."""
    sources = docs.select("source").distinct().sort(F.asc_nulls_last("source"))
    numbered = sources.rdd.zipWithIndex().map(lambda row: (row[0][0], row[1] % cycle + 1))
    return docs.sparkSession.createDataFrame(numbered, "source string, weight long")


def water_fill(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight); only totals leave the executors."""
    cap = F.col("source_size") * max_epochs
    words, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = (words or 0) / (weight or 1), None
    while True:
        over = cap <= F.lit(level) * F.col("weight")
        n, filled, rest = sources.agg(F.count_if(over), F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("weight")))).first()
        if n == full or not rest:
            break
        full, level = n, (words - (filled or 0)) / rest
    return sources.withColumn("target", F.least(cap.cast("double"), F.lit(level) * F.col("weight")))


def mix(docs: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = 0,
        drawn_by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """How much of each document of ``docs`` (doc_id, source, text) the mix takes.

    Returns doc_id, size (words), source_size, target (of its source), taken
    (words, repeats counted), copies (whole repetitions) and part (words of one
    more, cut repetition; 0 if none). ``weights`` has a row for each source, null
    included. A null text has no words. Repeated rows count as documents of their
    own. The same input and seed give the same mix, whose random order comes from the
    columns ``drawn_by``. An empty table gives an empty one.
    """
    sized = materialize(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(*drawn_by, F.lit(seed)).alias("draw")).withColumn("slot", F.pmod("draw", F.lit(SLOTS)).cast("int")), "sized")
    slots = materialize(sized.groupBy("source", "slot").agg(F.sum("size").alias("words")), "slots")
    sources = slots.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = materialize(
        sources.join(weights.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name"),
        "weighted")
    target, size = F.col("target"), F.col("source_size")
    epochs = F.when(size > 0, F.floor(target / size)).otherwise(0)
    targets = water_fill(weighted, max_epochs).withColumn("copies", epochs).withColumn(
        "rest", F.round(target).cast("long") - F.col("copies") * size)

    before = F.sum("words").over(Window.partitionBy("source").orderBy("slot")) - F.col("words")
    starts = slots.withColumn("slot_start", before).join(
        targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("source").alias("name"), F.col("slot").alias("number"), "slot_start", "source_size", "target", "copies", "rest")
    ahead = F.sum("size").over(Window.partitionBy("source", "slot").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1))
    placed = sized.withColumn("ahead", F.coalesce(ahead, F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("slot") == F.col("number")))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("slot_start") - F.col("ahead")))
    whole = (F.col("part") == F.col("size")) & (F.col("size") > 0)
    return placed.withColumn("part", part).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"),
        (F.col("copies") + whole.cast("long")).alias("copies"), F.when(whole, 0).otherwise(F.col("part")).alias("part"))


def take(docs: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as its source's target asks, with all its columns.

    Documents are only taken whole, so a source may exceed its target by less than
    one document. Rows that share a doc_id, or have none, are planned one by one.
    """
    rows = numbered(docs)
    plan = mix(rows.select(F.col("number").alias("doc_id"), "row.source", "row.text", F.col("row.doc_id").alias("own_id")),
               weights, max_epochs, seed, drawn_by=("own_id", "text"))
    times = (F.col("copies") + (F.col("part") > 0).cast("long")).alias("times")
    plan = plan.select(F.col("doc_id").alias("number"), times).where("times > 0")
    return rows.join(plan, "number").select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents, their sources weighing 1, 2, 3 in turn."""
    docs = read(spark, root, "documents")
    return mix(docs, cyclic_weights(docs))
