"""Config snapshot kept current while committed config files arrive as a stream.

Config files (rows of ``path, body, committed_at``) are read as a file stream.
Each micro-batch is validated and parsed (invalid files go to a quarantine
folder), its newest record of each key is applied to the newest snapshot, and the
result is written as the snapshot of that batch id. The snapshot remembers when each
item's record was committed, so a file that arrives late doesn't put an older
document back. A replayed batch rewrites the same snapshot from the same
predecessor, so a restart applies no file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adfold.plans.config_sync import KEY, current_items
from adfold.sources import config_files as cf
from adfold.sources.snapshots import complete_snapshots

SNAPSHOT_COLUMNS = ("table_name", "item_key", "doc")
# what orders the records of a key: later commits win, then later places in a file, then later paths
VERSION = "struct<committed_at:timestamp_ntz,position:int,path:string>"


def _snapshot_dir(out_dir: str, batch_id: int) -> str:
    # zero-padded so that names sort in batch order
    return f"{out_dir}/snapshots/batch_{batch_id:012d}"


def current_snapshot(spark: SparkSession, out_dir: str, initial: DataFrame, before: int | None = None
                     ) -> DataFrame:
    """The newest committed snapshot (older than batch ``before`` if given), else ``initial``.

    Beside the items it has their canonical text and the version of their record, which
    is NULL for initial items.
    """
    snaps = complete_snapshots(spark, f"{out_dir}/snapshots")
    if before is not None:
        snaps = [s for s in snaps if s.rstrip("/").rsplit("/", 1)[-1] < f"batch_{before:012d}"]
    if not snaps:
        return current_items(initial).dropDuplicates(KEY).withColumn("version", F.lit(None).cast(VERSION))
    return spark.read.parquet(snaps[-1])


def apply_newer(state: DataFrame, records: DataFrame) -> DataFrame:
    """The state after ``records``: each key takes its newest record if that is newer than the one it has.

    A document equal in value keeps its text. Records without a key are rejected.
    """
    version = F.struct("committed_at", "position", "path").cast(VERSION)
    newest = records.where("table_name IS NOT NULL AND item_key IS NOT NULL").groupBy(*KEY).agg(
        F.max_by("record", version).alias("record"), F.max(version).alias("new_version"))
    newer = F.col("new_version").isNotNull() & (F.col("version").isNull() | (F.col("new_version") > F.col("version")))
    differs = newer & ~F.col("record").eqNullSafe(F.col("canon"))
    return state.join(newest, KEY, "full_outer").select(
        *KEY, *(F.when(differs, F.col("record")).otherwise(F.col(c)).alias(c) for c in ("doc", "canon")),
        F.when(newer, F.col("new_version")).otherwise(F.col("version")).alias("version"))


def start(files: DataFrame, initial: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Start applying the file stream ``files`` to the snapshot that begins as ``initial``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        cf.invalid_files(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        current = current_snapshot(spark, out_dir, initial, before=batch_id)
        apply_newer(current, cf.read_records(batch)).write.mode("overwrite").parquet(_snapshot_dir(out_dir, batch_id))
        batch.unpersist()

    return (files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
            .trigger(availableNow=True).start())


def run(spark: SparkSession, files_folder: str, initial: DataFrame, work_dir: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every file available in ``files_folder`` and return the newest snapshot."""
    from adfold.sources.tables import stream_table
    out, ck = f"{work_dir}/config_stream", f"{work_dir}/config_stream_checkpoint"
    start(stream_table(spark, files_folder, "config_files", max_files_per_trigger), initial, out, ck
          ).awaitTermination()
    return current_snapshot(spark, out, initial).select(*SNAPSHOT_COLUMNS)
