"""Which raw lines of a tenant reach the report and why the others don't."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.config import DEFAULT_TENANT, Tenant
from adfold.functions.rules import site_engine
from adfold.operators.aggregate import MONEY, WHOLE, sum_as
from adfold.operators.conform import in_feed
from adfold.plans.feeds import FEEDS, LANDED, read_landed_feed
from adfold.plans.partners import AUDIO_ENGINE, is_performance_max, search_campaigns
from adfold.plans.platforms import attributed
from adfold.plans.redelivery import line_amount
from adfold.sources.tables import FEED_TABLES, table_path

AD_GROUPS = "google_ad_groups"


def counted(feed: str, tenant: Tenant) -> Column:
    """Whether a raw row passes the filters of ``feed`` and of the platform model that reads it.

    Ad groups also need a search campaign, which :func:`outcomes` looks up.
    """
    models = {"ga_sessions": attributed(tenant), "ga_ecommerce": attributed(tenant), "google_campaigns": is_performance_max(),
              "sizmek_daily": site_engine(F.col("site_name")) != AUDIO_ENGINE}
    passes = in_feed(FEEDS[feed], tenant)
    return F.coalesce(passes & models[feed] if feed in models else passes, F.lit(False))


def judged_lines(rows: DataFrame, table: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """(source, outcome, campaign_id, amount) of the tenant's rows in a raw table, however its name is written.

    ``campaign_id`` is set for reported ad groups only, whose campaign has yet to be looked up.
    """
    landed = LANDED.get(table)
    if landed:
        # a feed's day has a name of its own, but is always landed as report_date
        rows = rows.withColumns({FEEDS[f].date_col: F.col("report_date") for f in landed if FEEDS[f].date_col not in rows.columns})
        reported = reduce(or_, ((F.col("feed") == name) & counted(f, tenant) for f, name in landed.items()))
        campaign = F.when(F.col("feed") == landed[AD_GROUPS], F.col("campaign_id")) if AD_GROUPS in landed else F.lit(None)
    else:
        reported = reduce(or_, (counted(f, tenant) for f, spec in FEEDS.items() if spec.table == table))
        campaign = F.lit(None)
    day = F.col("report_date")
    reason = F.when(reported, "reported").when(~F.col("client").eqNullSafe(tenant.client), "client").when(
        day.isNull(), "no date").when(day >= F.lit(tenant.as_of), "open day").otherwise("other")
    return rows.where(F.lower(F.trim("client")) == tenant.client).select(
        F.col("feed").alias("source") if landed else F.lit(table).alias("source"), reason.alias("outcome"),
        F.when(reported, campaign).cast("string").alias("campaign_id"), line_amount(rows).alias("amount"))


def outcomes(lines: DataFrame, searched: DataFrame, ad_groups: str = LANDED["platform_feeds"][AD_GROUPS]) -> DataFrame:
    """Lines and cost per source and outcome; ad groups without a campaign in ``searched`` count as 'other'.

    Lines are added up per campaign before the lookup, so a large campaign is one row there.
    """
    totals = lines.groupBy("source", "outcome", "campaign_id").agg(F.count("*").alias("lines"), sum_as(F.col("amount"), MONEY).alias("cost"))
    known = searched.select("campaign_id", F.lit(True).alias("known")).distinct()
    missing = (F.col("source") == ad_groups) & (F.col("outcome") == "reported") & F.col("known").isNull()
    return totals.join(known, "campaign_id", "left").groupBy("source", F.when(missing, "other").otherwise(F.col("outcome")).alias("outcome")).agg(
        sum_as(F.col("lines"), WHOLE).alias("lines"), sum_as(F.col("cost"), MONEY).alias("cost"))


def left_out_lines(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Every raw line of the tenant, counted by source and by whether the report of all feeds has it.

    The first reason that fits is given: another spelling of the client, no date, a
    day that isn't closed, or else a filter of the feed or its platform model.
    """
    tables = [judged_lines(spark.read.parquet(table_path(root, t)), t, tenant) for t in (*FEED_TABLES, *LANDED)]
    return outcomes(reduce(DataFrame.unionByName, tables), search_campaigns(read_landed_feed(spark, root, "google_campaigns", tenant)))
