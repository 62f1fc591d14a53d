"""Rule tables: every distinct raw value of the feeds with the label a rule gives it.

These jobs let an analyst review how the labelling rules treat the values that
actually occur, e.g. before changing a keyword list. Each takes the distinct
values first (a map-side de-duplication, then one shuffle of the distinct keys)
and applies the rule once per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.config import DEFAULT_TENANT
from adfold.functions import rules as R
from adfold.plans.platforms import PLATFORMS, label_analytics_all, present_feeds
from adfold.plans.feeds import read_feed
from adfold.sources.tables import read_table


def _distinct(spark: SparkSession, root: str, table: str, *cols: str, non_null: bool = False) -> DataFrame:
    df = read_table(spark, root, table).select(*cols)
    if non_null:
        df = df.where(F.col(cols[0]).isNotNull())
    return df.distinct()


def product_from_campaign(spark: SparkSession, root: str) -> DataFrame:
    market = _distinct(spark, root, "market_campaigns", "campaign_name", non_null=True)
    bing = _distinct(spark, root, "search_ads", "campaign", non_null=True)
    return (market.select(F.lit("marketplace").alias("variant"), F.col("campaign_name").alias("campaign"),
                          R.product_from_campaign(F.col("campaign_name"), "marketplace").alias("product"))
            .unionByName(bing.select(F.lit("bing").alias("variant"), "campaign",
                                     R.product_from_campaign(F.col("campaign"), "bing").alias("product"))))


def product_category(spark: SparkSession, root: str) -> DataFrame:
    market = _distinct(spark, root, "market_campaigns", "campaign_name", non_null=True)
    ads = _distinct(spark, root, "social_ads", "ad", non_null=True)
    parts = [market.select(F.lit(v).alias("variant"), F.col("campaign_name").alias("text"),
                           R.product_category(F.col("campaign_name"), v).alias("product_category"))
             for v in ("amazon", "instacart")]
    parts.append(ads.select(F.lit("facebook").alias("variant"), F.col("ad").alias("text"),
                            R.product_category(F.col("ad"), "facebook").alias("product_category")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def normalize_device(spark: SparkSession, root: str) -> DataFrame:
    sources = [("bing", "search_ads", "device"), ("facebook", "social_ads", "device_platform"),
               ("analytics", "web_sessions", "device")]
    out = None
    for variant, table, col in sources:
        part = _distinct(spark, root, table, col).select(
            F.lit(variant).alias("variant"), F.col(col).alias("raw_device"),
            R.normalize_device(F.col(col), variant).alias("device"))
        out = part if out is None else out.unionByName(part)
    return out


def brand_flag(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tactics the platform models produce (unattributed web traffic included)."""
    tactics = []
    for name in ("amazon", "bing", "facebook"):
        p = PLATFORMS[name]
        tactics.append(p.label(present_feeds(spark, root, p), DEFAULT_TENANT).select("tactic"))
    tactics.append(label_analytics_all(read_feed(spark, root, "ga_sessions")).select("tactic"))
    t = tactics[0]
    for x in tactics[1:]:
        t = t.unionByName(x)
    return t.distinct().select("tactic", R.brand_flag(F.col("tactic")).alias("campaign_branded"))


def marketplace_tactic(spark: SparkSession, root: str) -> DataFrame:
    d = _distinct(spark, root, "market_campaigns", "campaign_name", "targetingtype")
    return d.select("campaign_name", "targetingtype",
                    R.marketplace_tactic(F.col("campaign_name"), F.col("targetingtype")).alias("tactic"))


def marketplace_engine(spark: SparkSession, root: str) -> DataFrame:
    d = _distinct(spark, root, "market_campaigns", "channel_type", "campaigntype")
    return d.select("channel_type", "campaigntype",
                    R.marketplace_engine(F.col("channel_type"), F.col("campaigntype")).alias("engine"))


def bing_tactic(spark: SparkSession, root: str) -> DataFrame:
    d = _distinct(spark, root, "search_ads", "campaign")
    return d.select("campaign", R.bing_tactic(F.col("campaign")).alias("tactic"))


def social_tactic(spark: SparkSession, root: str) -> DataFrame:
    d = _distinct(spark, root, "social_ads", "campaign")
    return d.select("campaign", R.social_tactic(F.col("campaign")).alias("tactic"))


def _utm(spark: SparkSession, root: str) -> DataFrame:
    d = _distinct(spark, root, "web_sessions", "source", "medium", "campaign")
    s, m, c = F.col("source"), F.col("medium"), F.col("campaign")
    d = d.select("*", R.utm_engine_raw(s, m, c).alias("engine_raw"))
    return d.select("*", R.utm_tactic_raw(F.col("engine_raw"), s, c).alias("tactic_raw"))


def utm_engine(spark: SparkSession, root: str) -> DataFrame:
    return _utm(spark, root).select("source", "medium", "campaign",
                                    R.canonical_label(F.col("engine_raw")).alias("engine"))


def utm_tactic(spark: SparkSession, root: str) -> DataFrame:
    return _utm(spark, root).select("source", "medium", "campaign",
                                    R.canonical_label(F.col("tactic_raw")).alias("tactic"))


def utm_channel(spark: SparkSession, root: str) -> DataFrame:
    d = _utm(spark, root)
    return d.select("source", "medium", "campaign", R.canonical_label(F.col("tactic_raw")).alias("tactic"),
                    R.utm_channel(F.col("tactic_raw"), F.col("source"), F.col("medium"),
                                  F.col("campaign")).alias("channel"))


def site_engine(spark: SparkSession, root: str) -> DataFrame:
    """Engine of each distinct referring site (the UTM source of web sessions)."""
    d = _distinct(spark, root, "web_sessions", "source")
    return d.select(F.col("source").alias("site_name"), R.site_engine(F.col("source")).alias("engine"))


def google_channel_tactic(spark: SparkSession, root: str) -> DataFrame:
    """Channel and tactic each paid-search campaign name gets in the search feed and in
    the shopping feed (campaign names taken from the search-ads table)."""
    d = _distinct(spark, root, "search_ads", "campaign")
    conns = F.explode(F.array(F.lit(R.SEARCH_CONNECTION), F.lit(R.SHOPPING_CONNECTION))).alias("connection")
    d = d.select(conns, "campaign")
    d = d.select("connection", "campaign",
                 R.google_channel(F.col("connection"), F.col("campaign")).alias("channel"))
    return d.select("connection", "campaign", "channel",
                    R.google_tactic(F.col("connection"), F.col("channel"), F.col("campaign")).alias("tactic"))
