"""Session settings and the shared working folder.

Jobs that materialise intermediate results (``DataFrame.checkpoint``) or publish
tables write under the folder the cluster names in ``spark.checkpoint.dir``. The
folder is read from the session; it is never invented here, because a
machine-local folder would not survive the loss of an executor on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; a cluster's own defaults override
# nothing here except where a value is missing.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "adfold",
                  extra: dict | None = None) -> SparkSession:
    """A local session for development and tests (never used by the jobs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    Taken from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). Raises when neither is set, so a job never
    falls back to a folder only one machine can see.
    """
    d = spark.sparkContext.getCheckpointDir()
    if d:
        # getCheckpointDir appends a per-application folder; publish beside it
        return d.rstrip("/").rsplit("/", 1)[0]
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return d.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: set it to a folder every executor can reach")



def new_run_id() -> str:
    """Sortable, unique name for one run's output folder."""
    import datetime as dt
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
