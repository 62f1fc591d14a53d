"""The config sync as a chain of daily runs, each continuing from the snapshot the last one published.

A snapshot holds every item of the config tables beside what last changed it, and
marks the items its own run changed. So one write publishes a run's state and its
changes together: a run that stops half way leaves neither, and the next call
repeats it from the same predecessor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.plans.config_sync import KEY, current_items
from adfold.session import new_run_id
from adfold.sources import config_files as cf
from adfold.sources.snapshots import complete_snapshots, latest_snapshot, materialize, publish, tables_root, write_snapshot
from adfold.sources.tables import read_table

STATE = ("as_of date, table_name string, item_key string, doc string, canon string, change string, commit_id bigint, position int, "
         "changed boolean")


def newest_by_day(commits: DataFrame) -> DataFrame:
    """The record that counts for each key and calendar day: latest commit time, then commit id, then position.

    Records without a key, or outside the folder of a config table, are rejected.
    """
    records = cf.read_records(commits, ("commit_id", "committed_at")).where("table_name IS NOT NULL AND item_key IS NOT NULL")
    newest = F.max_by(F.struct("record", "commit_id", "position"), F.struct("committed_at", "commit_id", "position"))
    return records.groupBy(F.to_date("committed_at").alias("run_date"), *KEY).agg(newest.alias("newest"))


def run_once(state: DataFrame, newest: DataFrame, day: dt.date) -> DataFrame:
    """The state after applying one day's records: a key's document is added or replaced whole if its value differs."""
    found = newest.where(F.col("run_date") == F.lit(day)).select(*KEY, "newest")
    both = state.withColumn("known", F.lit(True)).join(found, KEY, "full_outer")
    changed = F.col("newest").isNotNull() & ~F.col("canon").eqNullSafe(F.col("newest.record"))

    def new(value, old: str):
        return F.when(changed, value).otherwise(F.col(old)).alias(old)

    return both.select(
        F.lit(day).alias("as_of"), *KEY, new(F.col("newest.record"), "doc"), new(F.col("newest.record"), "canon"),
        new(F.when(F.col("known"), "update").otherwise("insert"), "change"), new(F.col("newest.commit_id"), "commit_id"),
        new(F.col("newest.position"), "position"), changed.alias("changed"))


def continue_runs(commits: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """Run the sync for every day of ``commits`` after the last run in ``folder``; return its newest state.

    The first run ever starts from ``items`` (table_name, item_key, doc). Config
    tables are small enough to be written whole each day; commits are parsed once
    for all runs.
    """
    spark = commits.sparkSession
    newest = materialize(newest_by_day(commits), "config_newest")
    last = latest_snapshot(spark, folder)
    if last:
        state = spark.read.schema(STATE).parquet(last)
    else:
        nothing = [F.lit(None).alias(c) for c in ("as_of", "change", "commit_id", "position", "changed")]
        state = current_items(items).dropDuplicates(KEY).select("*", *nothing).to(spark.createDataFrame([], STATE).schema)
    done = state.agg(F.max("as_of")).first()[0]
    days = commits.select(F.to_date("committed_at").alias("day")).distinct().sort("day").collect()  # one row a day
    for (day,) in days:
        if done is None or day > done:
            state = spark.read.schema(STATE).parquet(write_snapshot(run_once(state, newest, day), folder))
    return state


def changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change that the runs in ``folder`` applied."""
    runs = complete_snapshots(spark, folder)
    rows = spark.read.schema(STATE).parquet(*runs) if runs else spark.createDataFrame([], STATE)
    return rows.where("changed").select(F.col("as_of").alias("run_date"), *KEY, "change", "commit_id", "position", "doc")


def config_change_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Replay all committed config files day by day in a new chain of runs and list every change applied.

    Invalid files are published to ``config_commit_quarantine`` with the reason.
    """
    commits = read_table(spark, root, "config_commits")
    publish(cf.invalid_files(commits), "config_commit_quarantine", out_root)
    folder = f"{tables_root(spark, out_root)}/config_history/{new_run_id()}"
    continue_runs(commits, read_table(spark, root, "config_items"), folder)
    return changes(spark, folder)
