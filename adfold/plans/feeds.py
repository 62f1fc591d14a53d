"""Specs of the conformed feeds.

Two feeds share the marketplace campaign report (sponsored/DSP channels, and
grocery delivery); search ads, social ads and web-analytics sessions each have
their own table. The remaining specs cover the other connectors a tenant may
deliver (SMS, sponsored content, email, paid-search detail reports, retailer
reports, ad server, audio, organic social, short video, native and demand-side
platforms); each spec also defines the raw schema its table is read with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfold.config import DEFAULT_TENANT, Tenant
from adfold.operators.conform import Col, FeedSpec, conform_feed
from adfold.sources.tables import RAW_SCHEMAS, table_path

_MARKET_METRICS = (
    Col("insert_date", kind="load"),
    Col("impressions", kind="int"), Col("clicks", kind="int"), Col("cost", kind="money"),
    Col("attributeddetailpageviewsclicks14d", kind="int"),
    Col("attributedconversions14d", kind="int"), Col("attributedsales14d", kind="money"),
    Col("attributedordersnewtobrand14d", kind="int"),
    Col("attributedsalesnewtobrand14d", kind="money"),
)

AMAZON_CAMPAIGNS = FeedSpec(
    name="amazon_campaigns", table="market_campaigns", closed=False,
    columns=(Col("report_date", kind="date"), Col("campaign_name"), Col("campaigntype"),
             Col("targetingtype"), Col("channel_type"),
             Col("_dw_connection", "v_amazon_campaigns", "const")) + _MARKET_METRICS,
    filters=lambda t: ((F.col("brand_name") == t.brand)
                       & F.col("channel_id").isin(*t.amazon_channel_ids)
                       & (F.col("report_date") >= F.lit(t.amazon_since))),
)

INSTACART_CAMPAIGNS = FeedSpec(
    name="instacart_campaigns", table="market_campaigns",
    columns=(Col("report_date", kind="date"), Col("campaign_name"),
             Col("_dw_connection", "v_instacart_campaigns", "const")) + _MARKET_METRICS,
    filters=lambda t: ((F.col("brand_name") == t.brand) & (F.col("channel_type") == "instacart")
                       & (F.col("channel_id") == t.instacart_channel_id)),
)

BING_ADS = FeedSpec(
    name="bing_ads", table="search_ads",
    columns=(Col("report_date", kind="date"), Col("campaign"), Col("ad_group"), Col("device"),
             Col("ad_id"), Col("_dw_connection", "v_bing_ads", "const"),
             Col("insert_date", kind="load"), Col("impressions", kind="int"),
             Col("clicks", kind="int"), Col("cost", kind="money"), Col("conversions", kind="int"),
             Col("revenue", kind="money")),
)

FACEBOOK_ADS = FeedSpec(
    name="facebook_ads", table="social_ads",
    columns=(Col("report_date", kind="date"), Col("campaign"), Col("ad_set"), Col("ad"),
             Col("device_platform"), Col("_dw_connection", "v_facebook_ads", "const"),
             Col("insert_date", kind="load"), Col("impressions", kind="int"),
             Col("clicks", "link_clicks", "int"), Col("cost", kind="money")),
)

GA_SESSIONS = FeedSpec(
    name="ga_sessions", table="web_sessions",
    columns=(Col("date", "report_date", "date"), Col("campaign"), Col("adgroup"), Col("source"),
             Col("medium"), Col("adcontent"), Col("usertype"), Col("device"),
             Col("connection", "Google Analytics Ad", "const"),
             Col("_dw_connection", "v_ga_session", "const"), Col("insert_date", kind="load"),
             Col("sessions", kind="int"), Col("bounces", kind="int"), Col("pageviews", kind="int"),
             Col("conversions_ga", "transactions", "int"),
             Col("revenue_ga", "transactionrevenue", "money")),
)


# ----------------------------------------------- feeds outside the warehouse tables
def _spec(name, table, cols, closed=True, date_col="report_date", filters=None, filter_cols=()):
    return FeedSpec(name=name, table=table, columns=tuple(cols), closed=closed, date_col=date_col,
                    filters=filters, filter_cols=filter_cols)


def _c(alias, src=None, kind="text"):
    return Col(alias, src, kind)


_LOAD = _c("insert_date", kind="load")
_DAY = _c("report_date", kind="date")

ATTENTIVE_SMS = _spec("attentive_sms", "attentive__sms", [
    _c("day", kind="date"), _c("message_name"), _c("_dw_connection", "v_attentive_sms", "const"), _LOAD,
    _c("delivered", kind="int"), _c("clicks", kind="int"), _c("conversions", kind="int"),
    _c("revenue", kind="money")], closed=False, date_col="day")
DOTDASH_BRAND = _spec("dotdash_brand", "custom__brand_pageviews", [
    _DAY, _c("campaign", "custom_content"), _c("_dw_connection", "v_dotdash_brand", "const"), _LOAD,
    _c("pageviews", "pageviews_custom_brand_review", "int"),
    _c("spend_custom_brand_review", kind="money"), _c("spend_personalized_prepared_quiz", kind="money"),
    _c("spend_road_trip_essentials", kind="money")], closed=False)
DOTDASH_CAMPAIGN = _spec("dotdash_campaign", "first_aid__campaign", [
    _DAY, _c("campaign", "order"), _c("ad", "creative"), _c("_dw_connection", "v_dotdash_campaign", "const"),
    _LOAD, _c("impressions", "ad_server_impressions", "int"), _c("clicks", "ad_server_clicks", "int"),
    _c("revenue_platform", "ad_server_revenue", "money")], closed=False)
# the conversion report holds every pixel event; only purchases count
FACEBOOK_PURCHASE_EVENT = "offsite_conversion.fb_pixel_purchase"
FACEBOOK_CONVERSIONS = _spec("facebook_conversions", "facebook__ad_standard_conversion", [
    _DAY, _c("campaign"), _c("ad_set"), _c("ad"), _c("_dw_connection", "v_facebook_ad_standard_conversion", "const"),
    _LOAD, _c("conversions", kind="money"), _c("conversion_value", kind="money")],
    filters=lambda t: F.col("conversion_name") == FACEBOOK_PURCHASE_EVENT, filter_cols=("conversion_name",))
FACEBOOK_REGIONS = _spec("facebook_regions", "facebook__ad_region", [
    _DAY, _c("campaign"), _c("ad_set"), _c("ad"), _c("region"),
    _c("_dw_connection", "v_facebook_ad_region", "const"), _LOAD])
GA_ECOMMERCE = _spec("ga_ecommerce", "ga__ecommerce", [
    _c("date", "report_date", "date"), _c("campaign"), _c("productname"), _c("device", "devicecategory"),
    _c("medium"), _c("source"), _c("connection", "Google Analytics Product", "const"),
    _c("_dw_connection", "v_ga_ecommerce_enhanced", "const"), _LOAD, _c("uniquepurchases", kind="int"),
    _c("itemrevenue", kind="money"), _c("itemquantity", kind="money")])
GOOGLE_AD_GROUPS = _spec("google_ad_groups", "google_ads__ad_group", [
    _DAY, _c("campaign"), _c("campaign_id"), _c("ad_group"), _c("device"),
    _c("_dw_connection", "v_google_ad_groups", "const"), _LOAD, _c("impressions", kind="int"),
    _c("clicks", kind="int"), _c("search_impression_share", kind="money"), _c("cost", kind="money"),
    _c("conversions", kind="money"), _c("conversion_value", kind="money")])
GOOGLE_CAMPAIGNS = _spec("google_campaigns", "google_ads__campaign", [
    _DAY, _c("device"), _c("campaign"), _c("campaign_id"), _c("campaign_type"),
    _c("_dw_connection", "v_google_campaigns", "const"), _LOAD, _c("impressions", kind="int"),
    _c("clicks", kind="int"), _c("cost", kind="money"), _c("conversion_value", kind="money"),
    _c("conversions", kind="money")],
    filters=lambda t: (F.lower(F.col("campaign")).contains("pmax")
                       | (F.lower(F.col("campaign_type")) != "shopping")))
GOOGLE_PRODUCTS = _spec("google_products", "google_ads__product", [
    _DAY, _c("campaign", "campaign_name"), _c("ad_group", "ad_group_name"), _c("device"), _c("product_title"),
    _c("_dw_connection", "v_google_products", "const"), _LOAD, _c("impressions", kind="int"),
    _c("clicks", kind="int"), _c("cost", kind="money")])
GOOGLE_PRODUCT_CONVERSIONS = _spec("google_product_conversions", "google_ads__product_conversion", [
    _DAY, _c("campaign"), _c("ad_group"), _c("device"), _c("product_title"),
    _c("_dw_connection", "v_google_product_conversions", "const"), _LOAD,
    _c("conversions", kind="money"), _c("conversion_value", kind="money")])
KLAVIYO_EMAIL = _spec("klaviyo_email", "klaviyo__email", [
    _c("date", "campaign_date", "date"), _c("campaign_name"), _c("_dw_connection", "v_klaviyo_email", "const"),
    _c("deliveries", kind="int"), _c("clicks", kind="int"), _c("conversions", kind="int"),
    _c("bounces", kind="int")], closed=False, date_col="campaign_date")
TARGET_CAMPAIGNS = _spec("target_campaigns", "target__campaign", [
    _DAY, _c("campaign"), _c("_dw_connection", "v_target_campaigns", "const"), _LOAD,
    _c("impressions", kind="int"), _c("clicks", kind="int"), _c("units", kind="int"), _c("spend", kind="money"),
    _c("sales", kind="money")])
SIZMEK_DAILY = _spec("sizmek_daily", "sizmek__reporting_daily", [
    _DAY, _c("ad", "ad_name"), _c("ad_creative", "placement_name"), _c("site_name"), _c("campaign_name"),
    _c("_dw_connection", "v_sizmek_daily", "const"), _LOAD, _c("impressions_net", kind="money"),
    _c("clicks_net", kind="money")])
SPOTIFY_DAILY = _spec("spotify_daily", "spotify__dai_span", [
    _DAY, _c("campaign"), _c("ad_group", "line_item"), _c("ad_creative", "creative"),
    _c("_dw_connection", "v_spotify_daily", "const"), _LOAD, _c("impressions", "ad_server_impressions", "int"),
    _c("clicks", "ad_server_clicks", "int"), _c("spend", kind="money")])
SPROUT_DAILY = _spec("sprout_daily", "sprout__daily", [
    _DAY, _c("profile"), _c("_dw_connection", "v_sprout_daily", "const"), _LOAD,
    _c("impressions", kind="int"), _c("post_link_clicks", kind="int"), _c("other_post_clicks", kind="int"),
    _c("video_views", kind="int"), _c("engagements", kind="int"), _c("comments", kind="int")])
_TIKTOK_KEYS = [_DAY, _c("campaign_name"), _c("ad_group_name"), _c("ad_name"), _c("ad_creative", "ad_text")]
TIKTOK_ADS = _spec("tiktok_ads", "tiktok__ad", _TIKTOK_KEYS + [
    _c("_dw_connection", "v_tiktok_ads", "const"), _LOAD, _c("video_views", kind="int"),
    _c("impression", kind="int"), _c("click", kind="int"), _c("cost", kind="money")])
TIKTOK_CONVERSIONS = _spec("tiktok_conversions", "tiktok__ad_conversion", _TIKTOK_KEYS + [
    _c("conversion_name"), _c("_dw_connection", "v_tiktok_conversions", "const"), _LOAD,
    _c("conversions", kind="int"), _c("conversion_value", kind="money")])
TIKTOK_REGIONS = _spec("tiktok_regions", "tiktok__ad_region", _TIKTOK_KEYS + [
    _c("region"), _c("_dw_connection", "v_tiktok_regions", "const"), _LOAD])
TRIPLELIFT_REPORTING = _spec("triplelift_reporting", "triplelift__reporting", [
    _DAY, _c("publisher"), _c("_dw_connection", "v_triplelift_reporting", "const"), _LOAD,
    _c("views", kind="int")], closed=False)
TRADE_DESK_REPORTS = _spec("trade_desk_reports", "ttd__reports", [
    _DAY, _c("campaign"), _c("ad_group"), _c("creative"), _c("_dw_connection", "v_trade_desk_reports", "const"),
    _LOAD, _c("partner_cost_adv_currency", kind="money"), _c("advertiser_cost_adv_currency", kind="money")],
    closed=False)
WALMART_PRODUCTS = _spec("walmart_products", "bigquery__product", [
    _DAY, _c("campaign_name"), _c("adgroup_name"), _c("product_title"),
    _c("_dw_connection", "v_walmart_products", "const"), _LOAD, _c("impressions", kind="int"),
    _c("clicks", kind="int"), _c("attributedunitsordered14d", kind="int"), _c("cost", kind="money"),
    _c("attributedsales14d", kind="money")],
    filters=lambda t: (F.col("brand_name") == t.brand) & (F.col("channel_type") == "walmart_seller"),
    filter_cols=("brand_name", "channel_type"))

FEEDS = {s.name: s for s in (
    AMAZON_CAMPAIGNS, INSTACART_CAMPAIGNS, BING_ADS, FACEBOOK_ADS, GA_SESSIONS, ATTENTIVE_SMS, DOTDASH_BRAND,
    DOTDASH_CAMPAIGN, FACEBOOK_CONVERSIONS, FACEBOOK_REGIONS, GA_ECOMMERCE, GOOGLE_AD_GROUPS, GOOGLE_CAMPAIGNS,
    GOOGLE_PRODUCTS, GOOGLE_PRODUCT_CONVERSIONS, KLAVIYO_EMAIL, TARGET_CAMPAIGNS, SIZMEK_DAILY, SPOTIFY_DAILY,
    SPROUT_DAILY, TIKTOK_ADS, TIKTOK_CONVERSIONS, TIKTOK_REGIONS, TRIPLELIFT_REPORTING, TRADE_DESK_REPORTS,
    WALMART_PRODUCTS)}


def conformed(raw: DataFrame, name: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Conform ``raw`` (rows of the feed's table) with spec ``name``."""
    return conform_feed(raw, FEEDS[name], tenant)


def raw_schema(name: str):
    """Declared schema of feed ``name``'s raw table."""
    spec = FEEDS[name]
    return RAW_SCHEMAS.get(spec.table) or spec.raw_schema()


def read_feed(spark: SparkSession, root: str, name: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    spec = FEEDS[name]
    raw = spark.read.schema(raw_schema(name)).parquet(table_path(root, spec.table))
    return conform_feed(raw, spec, tenant)


# Feeds that connectors land together in one table, by the value of its column ``feed``
LANDED = {
    "platform_feeds": {
        "facebook_conversions": "social_conversions", "facebook_regions": "social_regions", "ga_ecommerce": "web_purchases",
        "google_ad_groups": "paid_ad_groups", "google_campaigns": "paid_campaigns", "google_products": "paid_products",
        "google_product_conversions": "paid_product_conversions"},
    "partner_feeds": {
        "walmart_products": "retail_products", "tiktok_ads": "video_ads", "tiktok_conversions": "video_conversions",
        "tiktok_regions": "video_regions", "attentive_sms": "sms_messages", "dotdash_brand": "content_pageviews",
        "dotdash_campaign": "content_campaigns", "klaviyo_email": "email_campaigns", "target_campaigns": "retailer_campaigns",
        "sizmek_daily": "adserver_daily", "spotify_daily": "audio_ads", "sprout_daily": "organic_profiles",
        "triplelift_reporting": "native_publishers", "trade_desk_reports": "programmatic_costs"},
}


def read_landed_feed(spark: SparkSession, root: str, name: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame | None:
    """Feed ``name`` from the table it is landed in with others, where its day is always ``report_date``.

    None if it is never landed that way.
    """
    for table, names in LANDED.items():
        if name in names:
            day = FEEDS[name].date_col
            fields = [T.StructField("report_date" if f.name == day else f.name, f.dataType) for f in raw_schema(name)]
            schema = T.StructType([T.StructField("feed", T.StringType()), *fields])
            rows = spark.read.schema(schema).parquet(table_path(root, table)).where(F.col("feed") == names[name])
            return conform_feed(rows.withColumnRenamed("report_date", day), FEEDS[name], tenant)
    return None


def feed_amazon_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "amazon_campaigns")


def feed_instacart_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "instacart_campaigns")


def feed_bing_ads(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "bing_ads")


def feed_facebook_ads(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "facebook_ads")


def feed_ga_sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "ga_sessions")
