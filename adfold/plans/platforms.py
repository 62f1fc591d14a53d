"""Platform models: label each conformed feed and aggregate it to its daily grain.

Every platform is described once, as

* ``label`` — a narrow, row-level projection of the conformed feed that derives
  the labels (product, category, device, tactic, engine, channel, brand flag)
  and names the metrics as the canonical fact does, and
* a grain (the dimension columns) and the metric types.

:func:`stage` aggregates one platform to its grain. Because every label is a
function of the grain's own columns and sums and maxima are associative, the
cross-channel fact can stack the *labelled rows* of all platforms and aggregate
once (see :mod:`adfold.plans.report`) instead of aggregating each platform and
then aggregating the stack again; the result is the same, with one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.config import DEFAULT_TENANT, Tenant
from adfold.functions import rules as R
from adfold.operators.aggregate import MONEY, WHOLE, aggregate_to_grain
from adfold.plans.feeds import FEEDS, LANDED, read_feed, read_landed_feed
from adfold.sources.tables import tables_in

_S = "string"


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def _opt(df: DataFrame, name: str, dtype: str = _S) -> Column:
    """Column ``name`` of ``df``, or NULL when this input does not carry it."""
    return F.col(name) if name in df.columns else _null(dtype)


@dataclass(frozen=True)
class Platform:
    """A platform model: its feeds, its row-level labelling and its grain.

    ``label`` receives the conformed feeds that are present (feed name ->
    DataFrame; at least one) and returns the labelled rows.
    """

    name: str
    feeds: tuple[str, ...]
    label: Callable[[dict[str, DataFrame], Tenant], DataFrame]
    grain: tuple[str, ...]
    metrics: dict[str, str]
    columns: tuple[str, ...]


def single(feed: str, fn: Callable[[DataFrame, Tenant], DataFrame]):
    """Label function of a one-feed platform."""
    return lambda feeds, tenant: fn(feeds[feed], tenant)


def stacked(fn: Callable[[DataFrame, Tenant], DataFrame]):
    """Label function that stacks the present feeds by column name (missing columns NULL)."""
    def label(feeds: dict[str, DataFrame], tenant: Tenant) -> DataFrame:
        parts = list(feeds.values())
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return fn(out, tenant)
    return label


# ---------------------------------------------------------------- amazon
_MARKET_METRICS = {
    "pageviews": WHOLE, "conversions_platform": WHOLE, "conversions_ga": WHOLE,
    "revenue_platform": MONEY, "revenue_ga": MONEY, "conversions_ntb": WHOLE, "revenue_ntb": MONEY,
    "impressions": WHOLE, "clicks": WHOLE, "spend": MONEY,
}
# marketplace engines whose conversions also count as new-to-brand conversions
NTB_ENGINES = ("AmazonDSP", "AmazonSD", "AmazonSB")


def _market_metrics() -> list[Column]:
    return [F.col("attributeddetailpageviewsclicks14d").alias("pageviews"),
            F.col("attributedconversions14d").alias("conversions_platform"),
            F.col("attributedconversions14d").alias("conversions_ga"),
            F.col("attributedsales14d").alias("revenue_platform"),
            F.col("attributedsales14d").alias("revenue_ga"),
            F.col("attributedordersnewtobrand14d").alias("conversions_ntb"),
            F.col("attributedsalesnewtobrand14d").alias("revenue_ntb"),
            "impressions", "clicks", F.col("cost").alias("spend")]


def label_amazon(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    campaign = F.col("campaign_name")
    tactic = R.marketplace_tactic(campaign, F.col("targetingtype"), tenant)
    engine = R.marketplace_engine(F.col("channel_type"), F.col("campaigntype"))
    df = feed.select(
        F.col("report_date").alias("date"), campaign.alias("campaign"), "targetingtype",
        R.product_from_campaign(campaign, "marketplace", tenant).alias("product"),
        R.product_category(campaign, "amazon").alias("product_category"),
        tactic.alias("tactic"), engine.alias("engine"),
        F.lit("Marketplaces").alias("channel"), F.lit("Amazon").alias("connection"),
        "_dw_connection", "insert_date", *_market_metrics())
    ntb = F.col("engine").isin(*NTB_ENGINES)
    return df.select("*", R.brand_flag(F.col("tactic")).alias("campaign_branded"),
                     F.when(ntb, F.col("conversions_platform")).alias("conv_ntb"),
                     F.when(ntb, F.col("revenue_platform")).alias("rev_ntb"))


AMAZON = Platform(
    "amazon", ("amazon_campaigns",), single("amazon_campaigns", label_amazon),
    grain=("date", "campaign", "targetingtype", "product", "product_category", "campaign_branded",
           "tactic", "engine", "channel", "connection", "_dw_connection"),
    metrics={**_MARKET_METRICS, "conv_ntb": WHOLE, "rev_ntb": MONEY},
    columns=("date", "campaign", "product", "product_category", "campaign_branded", "tactic", "engine",
             "channel", "connection", "_dw_connection", "insert_date", "pageviews",
             "conversions_platform", "conversions_ga", "revenue_platform", "revenue_ga",
             "conversions_ntb", "revenue_ntb", "impressions", "clicks", "spend", "conv_ntb", "rev_ntb"),
)


# ------------------------------------------------------------- instacart
def label_instacart(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    campaign = F.col("campaign_name")
    return feed.select(
        F.col("report_date").alias("date"), campaign.alias("campaign"),
        R.product_from_campaign(campaign, "marketplace", tenant).alias("product"),
        R.product_category(campaign, "instacart").alias("product_category"),
        F.lit("Instacart").alias("tactic"), F.lit("Instacart").alias("engine"),
        F.lit("Marketplaces").alias("channel"), F.lit("Instacart").alias("connection"),
        "_dw_connection", "insert_date", *_market_metrics())


INSTACART = Platform(
    "instacart", ("instacart_campaigns",), single("instacart_campaigns", label_instacart),
    grain=("date", "campaign", "product", "product_category", "tactic", "engine", "channel",
           "connection", "_dw_connection"),
    metrics=_MARKET_METRICS,
    columns=("date", "campaign", "product", "product_category", "tactic", "engine", "channel",
             "connection", "_dw_connection", "insert_date", "pageviews", "conversions_platform",
             "conversions_ga", "revenue_platform", "revenue_ga", "conversions_ntb", "revenue_ntb",
             "impressions", "clicks", "spend"),
)


# ------------------------------------------------------------------ bing
def label_bing(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    df = feed.select(
        F.col("report_date").alias("date"), F.lit("Search").alias("channel"),
        F.lit("Bing").alias("engine"), F.lit("v_bing_ads").alias("connection"), "campaign",
        "_dw_connection", "ad_group", F.col("ad_id").alias("ad_creative"),
        R.normalize_device(F.col("device"), "bing").alias("device"),
        R.product_from_campaign(F.col("campaign"), "bing", tenant).alias("product"),
        R.bing_tactic(F.col("campaign")).alias("tactic"),
        "insert_date", "impressions", "clicks", F.col("cost").alias("spend"),
        F.col("conversions").alias("conversions_platform"),
        F.col("revenue").alias("revenue_platform"))
    return df.select("*", R.brand_flag(F.col("tactic")).alias("campaign_branded"),
                     R.product_category(F.col("product"), "bing").alias("product_category"))


BING = Platform(
    "bing", ("bing_ads",), single("bing_ads", label_bing),
    grain=("date", "channel", "engine", "connection", "campaign", "_dw_connection", "campaign_branded",
           "ad_group", "ad_creative", "device", "product", "tactic", "product_category"),
    metrics={"impressions": WHOLE, "clicks": WHOLE, "spend": MONEY, "conversions_platform": WHOLE,
             "revenue_platform": MONEY},
    columns=("date", "channel", "engine", "connection", "campaign", "_dw_connection", "campaign_branded",
             "ad_group", "ad_creative", "device", "product", "tactic", "product_category", "insert_date",
             "impressions", "clicks", "spend", "conversions_platform", "revenue_platform"),
)


# -------------------------------------------------------------- facebook
def label_facebook(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Social ads, stacked with the purchase-conversion and region feeds when present.

    Without those feeds ``state`` and the conversion metrics are NULL.
    """
    tactic = R.social_tactic(F.col("campaign"))
    return feed.select(
        F.col("report_date").alias("date"), "campaign", F.col("ad_set").alias("ad_group"), "ad",
        F.col("ad").alias("ad_creative"), _opt(feed, "region").alias("state"), "_dw_connection",
        R.normalize_device(_opt(feed, "device_platform"), "facebook").alias("device"),
        F.lit("v_facebook_ads").alias("connection"), F.lit("Facebook").alias("engine"),
        R.product_category(F.col("ad"), "facebook").alias("product_category"),
        F.lit("Social").alias("channel"), tactic.alias("tactic"),
        R.brand_flag(tactic).alias("campaign_branded"),
        "insert_date", _opt(feed, "impressions", "int").alias("impressions"),
        _opt(feed, "clicks", "int").alias("clicks"), _opt(feed, "cost", MONEY).alias("spend"),
        _opt(feed, "conversion_value", MONEY).alias("revenue_platform"),
        _opt(feed, "conversions", MONEY).alias("conversions_platform"))


FACEBOOK = Platform(
    "facebook", ("facebook_ads", "facebook_conversions", "facebook_regions"), stacked(label_facebook),
    grain=("date", "campaign", "ad_group", "ad", "ad_creative", "state", "_dw_connection", "device",
           "connection", "engine", "product_category", "channel", "tactic", "campaign_branded"),
    metrics={"impressions": WHOLE, "clicks": WHOLE, "spend": MONEY, "revenue_platform": MONEY,
             "conversions_platform": MONEY},
    columns=("date", "campaign", "ad_group", "ad", "ad_creative", "state", "_dw_connection", "device",
             "connection", "engine", "product_category", "channel", "tactic", "campaign_branded",
             "insert_date", "impressions", "clicks", "spend", "revenue_platform", "conversions_platform"),
)


# ------------------------------------------------------------- analytics
def label_analytics_all(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Web sessions (and e-commerce product rows, when that feed is present)
    attributed to engine, tactic and channel, unattributed rows included.

    All labels are built in one projection, so generated code evaluates each
    shared piece (the lower-cased UTM fields, the engine) once per row.
    """
    src, med, camp = F.col("source"), F.col("medium"), F.col("campaign")
    engine_raw = R.utm_engine_raw(src, med, camp, tenant)
    tactic_raw = R.utm_tactic_raw(engine_raw, src, camp)
    new = _opt(feed, "usertype") == "New Visitor"
    product = _opt(feed, "productname")
    return feed.select(
        "date", "connection",
        R.canonical_label(engine_raw).alias("engine"),
        R.canonical_label(tactic_raw).alias("tactic"),
        R.brand_flag(tactic_raw).alias("campaign_branded"),
        R.utm_channel(tactic_raw, src, med, camp).alias("channel"),
        R.normalize_device(F.col("device"), "analytics").alias("device"),
        "campaign",
        R.product_category(product, "analytics").alias("product_category"),
        product.alias("product"),
        _opt(feed, "adgroup").alias("ad_group"), camp.alias("utm_campaign"), med.alias("utm_medium"),
        src.alias("utm_source"), _opt(feed, "adcontent").alias("utm_content"), "_dw_connection",
        "insert_date",
        F.when(new, _opt(feed, "conversions_ga", "int")).alias("conversions_ntb"),
        F.when(new, _opt(feed, "revenue_ga", MONEY)).alias("revenue_ntb"),
        F.when(new, _opt(feed, "sessions", "int")).alias("new_user_sessions"),
        *[_opt(feed, c, "int").alias(c) for c in ("sessions", "bounces", "pageviews", "conversions_ga")],
        _opt(feed, "revenue_ga", MONEY).alias("revenue_ga"),
        _opt(feed, "uniquepurchases", WHOLE).alias("unique_purchases"),
        _opt(feed, "itemrevenue", MONEY).alias("product_revenue"),
        _opt(feed, "itemquantity", MONEY).alias("item_quantity"))


def attributed(tenant: Tenant = DEFAULT_TENANT) -> Column:
    """Whether web traffic has a known engine."""
    # the TikTok renaming never makes or removes 'Unknown', so the raw engine decides
    return R.utm_engine_raw(F.col("source"), F.col("medium"), F.col("campaign"), tenant) != "Unknown"


def label_analytics(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Attributed web sessions only: traffic whose engine is ``Unknown`` (or NULL) is dropped."""
    return label_analytics_all(feed.where(attributed(tenant)), tenant)


ANALYTICS = Platform(
    "analytics", ("ga_sessions", "ga_ecommerce"), stacked(label_analytics),
    grain=("date", "connection", "engine", "tactic", "campaign_branded", "channel", "device", "campaign",
           "product_category", "product", "ad_group", "utm_campaign", "utm_medium", "utm_source",
           "utm_content", "_dw_connection"),
    metrics={"conversions_ntb": WHOLE, "revenue_ntb": MONEY, "new_user_sessions": WHOLE,
             "sessions": WHOLE, "bounces": WHOLE, "pageviews": WHOLE, "conversions_ga": WHOLE,
             "revenue_ga": MONEY, "unique_purchases": WHOLE, "product_revenue": MONEY,
             "item_quantity": MONEY},
    columns=("date", "connection", "engine", "tactic", "campaign_branded", "channel", "device", "campaign",
             "product_category", "product", "ad_group", "utm_campaign", "utm_medium", "utm_source",
             "utm_content", "_dw_connection", "insert_date", "conversions_ntb", "revenue_ntb",
             "new_user_sessions", "sessions", "bounces", "pageviews", "conversions_ga", "revenue_ga",
             "unique_purchases", "product_revenue", "item_quantity"),
)

# Platforms of the feeds in the warehouse tables, in stacking order.
PLATFORMS = {p.name: p for p in (AMAZON, INSTACART, BING, FACEBOOK, ANALYTICS)}


def stage(labelled: DataFrame, platform: Platform) -> DataFrame:
    """Aggregate a platform's labelled rows to its grain, in its column order."""
    return aggregate_to_grain(labelled, platform.grain, platform.metrics).select(*platform.columns)


def present_feeds(spark: SparkSession, root: str, platform: Platform, tenant: Tenant = DEFAULT_TENANT,
                  landed: bool = False) -> dict[str, DataFrame]:
    """The platform's conformed feeds whose raw tables exist under ``root``.

    With ``landed`` also those that share a table with other feeds.
    """
    present = tables_in(spark, root)
    found = {f: read_feed(spark, root, f, tenant) for f in platform.feeds if FEEDS[f].table in present}
    shared = {f: t for t, names in LANDED.items() for f in names if landed and t in present and f not in found}
    return {f: found[f] if f in found else read_landed_feed(spark, root, f, tenant)
            for f in platform.feeds if f in found or f in shared}


def labelled(platform: Platform, feeds: dict[str, DataFrame], tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    return platform.label(feeds, tenant)


def labelled_rows(spark: SparkSession, root: str, name: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    p = PLATFORMS[name]
    return p.label(present_feeds(spark, root, p, tenant), tenant)


def stage_job(spark: SparkSession, root: str, name: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    return stage(labelled_rows(spark, root, name, tenant), PLATFORMS[name])


def social_ads_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Daily social-ad delivery and spend, stacked with purchases and the regions reached."""
    return stage(FACEBOOK.label(present_feeds(spark, root, FACEBOOK, landed=True), DEFAULT_TENANT), FACEBOOK)


def web_purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Daily web sessions and products bought, attributed to engine, tactic and channel."""
    return stage(ANALYTICS.label(present_feeds(spark, root, ANALYTICS, landed=True), DEFAULT_TENANT), ANALYTICS)


def stage_amazon(spark: SparkSession, root: str) -> DataFrame:
    return stage_job(spark, root, "amazon")


def stage_instacart(spark: SparkSession, root: str) -> DataFrame:
    return stage_job(spark, root, "instacart")


def stage_bing(spark: SparkSession, root: str) -> DataFrame:
    return stage_job(spark, root, "bing")


def stage_facebook(spark: SparkSession, root: str) -> DataFrame:
    return stage_job(spark, root, "facebook")


def stage_analytics(spark: SparkSession, root: str) -> DataFrame:
    return stage_job(spark, root, "analytics")
