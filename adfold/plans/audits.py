"""Audit jobs over the warehouse tables.

The audit pair is the same data loaded at two points in time: production is
every row, the development version is the rows loaded before a cut-off (the
state before later restatements arrived). Comparing them shows which segments
the late loads changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.functions.dates import wall_clock
from adfold.operators import audit
from adfold.plans.feeds import read_feed
from adfold.plans.report import build_report
from adfold.sources.tables import FEED_TABLES, read_table

CUTOFF = dt.datetime(2024, 7, 1)
SESSION_DIMS = ("device", "source", "medium", "usertype")
SESSION_METRICS = ("sessions", "conversions_ga", "revenue_ga")
REPORT_DIMS = ("engine", "channel", "tactic_pacing", "device")
REPORT_METRICS = ("spend", "impressions", "sessions")


def _loaded_before(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return df.where(F.col("insert_date") < wall_clock(cutoff))


def session_pair(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF):
    prod = read_feed(spark, root, "ga_sessions")
    dev = prod.where(F.col("insert_date") < F.lit(cutoff.date()))
    return dev, prod


def dimension_profile_job(spark: SparkSession, root: str) -> DataFrame:
    prod = read_feed(spark, root, "ga_sessions")
    return audit.dimension_profile(prod, SESSION_DIMS, SESSION_METRICS)


def audit_long_job(spark: SparkSession, root: str) -> DataFrame:
    dev, prod = session_pair(spark, root)
    return audit.audit_long(dev, prod, SESSION_DIMS, SESSION_METRICS)


def audit_wide_job(spark: SparkSession, root: str) -> DataFrame:
    dev, prod = session_pair(spark, root)
    return audit.audit_wide(dev, prod, SESSION_DIMS, SESSION_METRICS)


def audit_auto_job(spark: SparkSession, root: str) -> DataFrame:
    prod = read_table(spark, root, "web_sessions")
    dev = _loaded_before(prod, CUTOFF)
    return audit.audit_auto(dev, prod, exclude=("row_id",))


def audit_report_job(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """The cross-channel report built from rows loaded before ``cutoff`` against the
    report built from all rows (gates recomputed for each version)."""
    raw = {t: read_table(spark, root, t) for t in FEED_TABLES}
    prod = build_report(spark, root, sources=raw)
    dev = build_report(spark, root, sources={t: _loaded_before(df, cutoff) for t, df in raw.items()})
    return audit.audit_long(dev, prod, REPORT_DIMS, REPORT_METRICS)
