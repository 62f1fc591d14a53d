"""The canonical daily fact, maintained while the raw feeds arrive as streams.

The four feeds are read as file streams. Each row is conformed and labelled
exactly as in the batch report (:mod:`adfold.plans.platforms`), and each
micro-batch adds up its rows on the 19 fact dimensions. There is no watermark:
restated rows may arrive hundreds of days after their report day and still count.

What a micro-batch adds to each group it touches is written to a change log, one
folder per batch id (``batch_id=<n>``, overwritten whole on replay, so a restart
never counts a row twice). Sums and latest load dates can be merged in any order, so
no group is kept in a state store and a batch costs as much as its own rows. The
fact is the merged log, which :func:`read_fact` returns. :func:`compact` writes it as
a base that names the last batch in it; from then on only later batches are read, and
earlier ones may go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adfold.config import DEFAULT_TENANT, Tenant
from adfold.operators.aggregate import aggregate_to_grain
from adfold.plans.feeds import FEEDS, conformed
from adfold.plans.report import FACT_DIMS, FACT_METRICS, all_platforms_registry, canonical_fact, to_fact_shape
from adfold.sources.snapshots import complete_snapshots
from adfold.sources.tables import FEED_TABLES, stream_table


def labelled_stream(streams: dict[str, DataFrame], tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Fact-shaped labelled rows of every platform whose raw table is among ``streams``."""
    parts = []
    for p in all_platforms_registry().values():
        feeds = {f: conformed(streams[FEEDS[f].table], f, tenant) for f in p.feeds if FEEDS[f].table in streams}
        if feeds:
            parts.append(to_fact_shape(p.label(feeds, tenant)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _write_changes(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = aggregate_to_grain(batch, FACT_DIMS, FACT_METRICS)
        changes.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def start(streams: dict[str, DataFrame], out_dir: str, checkpoint: str,
          tenant: Tenant = DEFAULT_TENANT, available_now: bool = True) -> StreamingQuery:
    """Start maintaining the fact from ``streams`` (raw table name -> streaming DataFrame)."""
    writer = (labelled_stream(streams, tenant).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_write_changes(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _number(folder: str) -> int:
    """The batch that a folder ``batch_id=<n>`` holds."""
    return int(folder.rstrip("/").rpartition("=")[2])


def _batches(spark: SparkSession, folder: str) -> list[str]:
    return sorted(complete_snapshots(spark, folder), key=_number)


def _changes(spark: SparkSession, out_dir: str, base_dir: str | None) -> DataFrame:
    """The newest base and what every later batch added to each group, with their ``batch_id``."""
    base = _batches(spark, base_dir)[-1:] if base_dir else []
    log = [b for b in _batches(spark, out_dir) if not base or _number(b) > _number(base[0])]
    parts = [spark.read.option("basePath", root).parquet(*paths) for root, paths in ((base_dir, base), (out_dir, log)) if paths]
    if not parts:
        raise FileNotFoundError(f"no batch of the fact under {out_dir}")
    return reduce(DataFrame.unionByName, parts)


def read_fact(spark: SparkSession, out_dir: str, base_dir: str | None = None) -> DataFrame:
    """The change log and the base under it, merged to one row per group, in the fact's columns."""
    return canonical_fact(_changes(spark, out_dir, base_dir))


def compact(spark: SparkSession, out_dir: str, base_dir: str) -> int:
    """Write the current fact as the newest base; return its last batch. The log up to that batch is no longer needed."""
    changes = _changes(spark, out_dir, base_dir)
    last = changes.agg(F.max("batch_id")).first()[0]
    folder = f"{base_dir}/batch_id={last}"
    if folder.rpartition("/")[2] not in {b.rstrip("/").rpartition("/")[2] for b in _batches(spark, base_dir)}:
        canonical_fact(changes.where(F.col("batch_id") <= last)).write.mode("errorifexists").parquet(folder)
    return last


def feed_streams(spark: SparkSession, folders: dict[str, str], max_files_per_trigger: int | None = None
                 ) -> dict[str, DataFrame]:
    """File streams of the raw feed tables; ``folders`` maps a table name to its folder."""
    return {t: stream_table(spark, folders[t], t, max_files_per_trigger) for t in FEED_TABLES if t in folders}


def run(spark: SparkSession, folders: dict[str, str], work_dir: str, tenant: Tenant = DEFAULT_TENANT,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available in ``folders`` and return the resulting fact."""
    out, base, ck = f"{work_dir}/fact_changes", f"{work_dir}/fact_base", f"{work_dir}/checkpoint"
    q = start(feed_streams(spark, folders, max_files_per_trigger), out, ck, tenant)
    q.awaitTermination()
    return read_fact(spark, out, base)
