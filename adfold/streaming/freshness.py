"""Source freshness tracked while the feeds arrive as streams.

A streaming aggregation keeps, per feed table, the newest load time among the
tenant's rows (four groups of state). Each micro-batch writes the complete,
tiny result as a snapshot folder named by its batch id (overwritten on replay);
the state store's checkpoint keeps the maxima across restarts. Reading the
newest snapshot and pairing it with the configured source list gives every
source a status, including sources that have delivered nothing (``error``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.functions.dates import wall_clock
from pyspark.sql.streaming import StreamingQuery

from adfold.config import DEFAULT_TENANT, Tenant
from adfold.sources.tables import FEED_TABLES, stream_table

WARN_AFTER = dt.timedelta(days=1)


def start(streams: dict[str, DataFrame], out_dir: str, checkpoint: str,
          tenant: Tenant = DEFAULT_TENANT) -> StreamingQuery:
    parts = [s.where(F.col("client") == tenant.client).select(F.lit(t).alias("source"), "insert_date")
             for t, s in streams.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    maxima = rows.groupBy("source").agg(F.max("insert_date").alias("max_loaded_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return (maxima.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def status(spark: SparkSession, out_dir: str, sources: tuple[str, ...], as_of: dt.datetime,
           warn_after: dt.timedelta = WARN_AFTER) -> DataFrame:
    """Every configured source with its newest load time and ``pass``/``warn``/``error``."""
    try:
        snaps = spark.read.parquet(out_dir)
        latest = snaps.join(snaps.agg(F.max("batch_id").alias("batch_id")), "batch_id")
    except AnalysisException:
        # nothing delivered yet: no snapshot folder exists
        latest = spark.createDataFrame([], "source string, max_loaded_at timestamp_ntz")
    names = spark.createDataFrame([(s,) for s in sources], "source string")
    m = F.col("max_loaded_at")
    limit = wall_clock(as_of - warn_after)
    return (names.join(latest.select("source", "max_loaded_at"), "source", "left")
            .select("source", "max_loaded_at",
                    F.when(m.isNull(), "error").when(m < limit, "warn").otherwise("pass").alias("status")))


def run(spark: SparkSession, folders: dict[str, str], work_dir: str, tenant: Tenant = DEFAULT_TENANT,
        max_files_per_trigger: int | None = None) -> DataFrame:
    streams = {t: stream_table(spark, folders[t], t, max_files_per_trigger) for t in FEED_TABLES if t in folders}
    out, ck = f"{work_dir}/freshness", f"{work_dir}/freshness_checkpoint"
    start(streams, out, ck, tenant).awaitTermination()
    return status(spark, out, FEED_TABLES, dt.datetime.combine(tenant.as_of, dt.time()))
