"""The report's daily totals refreshed load by load, with what each load revised.

Runs form a chain, one for each month in which lines were loaded. A run adds the
lines that came to count in its month to the totals that the last one published,
and publishes the new totals beside the old ones in one write. So a run that stops
half way leaves nothing, and no line is counted twice when it is repeated.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.config import DEFAULT_TENANT, Tenant
from adfold.operators.aggregate import MONEY, WHOLE, sum_as
from adfold.plans.feeds import LANDED
from adfold.plans.partners import GOOGLE_ADS, search_rows
from adfold.plans.platforms import present_feeds
from adfold.plans.report import all_platforms_registry, fill_unknown, stacked_rows, to_fact_shape
from adfold.session import new_run_id
from adfold.sources.snapshots import complete_snapshots, latest_snapshot, materialize, tables_root, write_snapshot
from adfold.sources.tables import FEED_TABLES, table_path, tables_in

TOTALS = {"spend": MONEY, "sessions": WHOLE}
STATE = ("run_month date, date date, engine string, spend_before decimal(28,7), spend_after decimal(28,7), "
         "sessions_before bigint, sessions_after bigint")


def first_load(spark: SparkSession, root: str) -> dt.date | None:
    """The month of the earliest load in any raw feed; rows without a load date count from then."""
    present = tables_in(spark, root)
    loads = [spark.read.parquet(table_path(root, t)).agg(F.min("insert_date").cast("date").alias("day"))
             for t in (*FEED_TABLES, *LANDED) if t in present]
    return reduce(DataFrame.unionByName, loads).agg(F.trunc(F.min("day"), "month")).first()[0]


def counted_lines(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """(date, engine, spend, sessions, insert_date) of the lines in the report, from the day they count.

    An ad group counts only once a row of its campaign has been loaded too, which may
    be later than its own load.
    """
    others = stacked_rows(spark, root, tenant, tuple(p for p in all_platforms_registry() if p != GOOGLE_ADS.name), landed=True)
    feeds = present_feeds(spark, root, GOOGLE_ADS, tenant, landed=True)
    parts = [others]
    if "google_ad_groups" in feeds and "google_campaigns" in feeds:
        search = search_rows(feeds["google_ad_groups"], feeds["google_campaigns"])
        parts.append(to_fact_shape(search.withColumn("insert_date", F.col("counted_since")).withColumn("engine", F.lit("Google"))))
    shopping = {name: feed for name, feed in feeds.items() if name != "google_ad_groups"}
    if shopping:
        # without ad groups, the model's rows are those of shopping
        parts.append(to_fact_shape(GOOGLE_ADS.label(shopping, tenant)))
    return fill_unknown(reduce(DataFrame.unionByName, parts).select("date", "engine", *TOTALS, "insert_date"))


def run_once(state: DataFrame, added: DataFrame, month: dt.date) -> DataFrame:
    """The totals after adding one month's amounts, beside those before. A total without any value is NULL."""
    both = state.select("date", "engine", *(F.col(f"{c}_after").alias(f"{c}_before") for c in TOTALS), *(F.lit(None).cast(t).alias(c) for c, t in TOTALS.items())).unionByName(
        added.select("date", "engine", *(F.lit(None).cast(t).alias(f"{c}_before") for c, t in TOTALS.items()), *TOTALS))
    sums = both.groupBy("date", "engine").agg(*(
        column for c, t in TOTALS.items() for column in (
            sum_as(F.col(f"{c}_before"), t).alias(f"{c}_before"),
            sum_as(F.coalesce(f"{c}_before", c), t).alias(f"{c}_after"))))
    return sums.select(F.lit(month).alias("run_month"), "date", "engine", *(f"{c}_{when}" for c in TOTALS for when in ("before", "after")))


def continue_runs(lines: DataFrame, first_month: dt.date | None, folder: str) -> None:
    """Run every month of ``lines`` after the last run in ``folder``.

    Lines are added up by month, day and engine once for all runs; the state has one
    row for each day and engine.
    """
    spark = lines.sparkSession
    last = latest_snapshot(spark, folder)
    state = spark.read.schema(STATE).parquet(last) if last else spark.createDataFrame([], STATE)
    done = state.agg(F.max("run_month")).first()[0]
    month = F.greatest(F.trunc("insert_date", "month"), F.lit(first_month).cast("date"))
    added = lines.groupBy(month.alias("run_month"), "date", "engine").agg(*(sum_as(F.col(c), t).alias(c) for c, t in TOTALS.items()))
    added = materialize(added.where(F.col("run_month") > F.lit(done)) if done else added, "loads_by_month")
    for (run,) in added.select("run_month").where("run_month IS NOT NULL").distinct().sort("run_month").collect():  # one row a month
        new = run_once(state, added.where(F.col("run_month") == F.lit(run)), run)
        state = spark.read.schema(STATE).parquet(write_snapshot(new, folder))


def revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every total that the runs in ``folder`` changed."""
    runs = complete_snapshots(spark, folder)
    rows = spark.read.schema(STATE).parquet(*runs) if runs else spark.createDataFrame([], STATE)
    return rows.where("NOT (spend_before <=> spend_after AND sessions_before <=> sessions_after)")


def report_revisions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Replay all loads month by month in a new chain of runs and list how each revised the report's daily totals."""
    folder = f"{tables_root(spark, out_root)}/report_revisions/{new_run_id()}"
    continue_runs(counted_lines(spark, root), first_load(spark, root), folder)
    return revisions(spark, folder)
