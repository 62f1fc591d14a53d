"""Whole-table publishing with all-or-nothing visibility.

A published table is a folder of immutable snapshots::

    <root>/<table>/<run id>/part-*.parquet
                           /_SUCCESS

Each run writes a fresh snapshot folder; Spark's file committer writes the
``_SUCCESS`` marker only after every task has committed. Readers take the newest
snapshot that carries the marker, so a run stopped half way leaves nothing that
is ever read, and a finished run replaces the previous output whole. Snapshots
are never written over the folder they were computed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfold.session import checkpoint_root, new_run_id


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def tables_root(spark: SparkSession, root: str | None = None) -> str:
    """Where published tables live: ``root`` if given, else ``<checkpoint folder>/tables``."""
    return (root or f"{checkpoint_root(spark)}/tables").rstrip("/")


def complete_snapshots(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed snapshot folders of a table, oldest first."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory():
            sub = st.getPath()
            if fs.exists(sub.suffix("/_SUCCESS")):
                out.append(sub.toString())
    return sorted(out)


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    snaps = complete_snapshots(spark, table_dir)
    return snaps[-1] if snaps else None


def write_snapshot(df: DataFrame, table_dir: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot folder of ``table_dir`` and return its path."""
    path = f"{table_dir.rstrip('/')}/{new_run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def publish(df: DataFrame, name: str, root: str | None = None,
            partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as table ``name`` and return the published rows read back."""
    spark = df.sparkSession
    path = write_snapshot(df, f"{tables_root(spark, root)}/{name}", partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def read_published(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The newest committed snapshot of table ``name``, or None if there is none."""
    snap = latest_snapshot(spark, f"{tables_root(spark, root)}/{name}")
    return spark.read.parquet(snap) if snap else None


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like ``DataFrame.checkpoint`` (a lost executor re-reads the
    files instead of recomputing the inputs) but stores columns, so later readers
    prune to the columns they use and get file statistics for planning.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/materialized/{name}/{new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
