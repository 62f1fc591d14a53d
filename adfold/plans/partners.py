"""Platform models of the other connectors a tenant may deliver.

SMS, sponsored content, email, retailer reports, ad server, audio, organic
social, short video, native, demand-side platform and the paid-search detail
reports. Each is a :class:`~adfold.plans.platforms.Platform`: row-level labels
plus a grain, so it stacks into the canonical fact like the warehouse feeds do.
A platform takes part in the report whenever one of its feeds is present.

Constants that must match the established reports: the per-impression rate
card of the ad server, the flat rate per native view, and the conversion names
of the short-video platform.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.config import DEFAULT_TENANT, Tenant
from adfold.functions import rules as R
from adfold.functions.text import first_match, name_token
from adfold.operators.aggregate import MONEY, WHOLE, aggregate_to_grain, sum_as
from adfold.operators.joins import bounded
from adfold.plans.platforms import Platform, _null, _opt, present_feeds, single, stacked, stage

# ad-server spend per impression for the health publisher's placements
RATE_HIGH_IMPACT = Decimal("0.015")
RATE_BANNER = Decimal("0.011")
# the ad server's rows of this engine are left to the audio feed
AUDIO_ENGINE = "Spotify"
# native-ad spend per view
RATE_PER_VIEW = Decimal("0.45")
# short-video conversion names carrying purchases and purchase value
TIKTOK_PURCHASES = "total complete payment"
TIKTOK_PURCHASE_VALUE = "total complete payment value"


def _lits(**values: str) -> list[Column]:
    return [F.lit(v).alias(k) for k, v in values.items()]


# ---------------------------------------------------------------- SMS
def label_attentive(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    return feed.select(
        F.col("day").alias("date"), *_lits(connection="Attentive SMS"), "_dw_connection",
        *_lits(channel="SMS", engine="Attentive", device="Mobile", campaign_branded="Brand"),
        F.col("message_name").alias("campaign"), "insert_date", F.col("delivered").alias("impressions"),
        "clicks", F.col("conversions").alias("conversions_platform"),
        F.col("conversions").alias("conversions_ga"), F.col("revenue").alias("revenue_platform"),
        F.col("revenue").alias("revenue_ga"))


ATTENTIVE = Platform(
    "attentive", ("attentive_sms",), single("attentive_sms", label_attentive),
    grain=("date", "connection", "_dw_connection", "channel", "engine", "device", "campaign_branded", "campaign"),
    metrics={"impressions": WHOLE, "clicks": WHOLE, "conversions_platform": WHOLE, "conversions_ga": WHOLE,
             "revenue_platform": MONEY, "revenue_ga": MONEY},
    columns=("date", "connection", "_dw_connection", "channel", "engine", "device", "campaign_branded", "campaign",
             "insert_date", "impressions", "clicks", "conversions_platform", "conversions_ga",
             "revenue_platform", "revenue_ga"),
)


# ---------------------------------------------------------- sponsored content
_FEES = ("spend_custom_brand_review", "spend_personalized_prepared_quiz", "spend_road_trip_essentials")


def label_dotdash(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Content fees and ad-server delivery; spend is the three fees plus ad-server
    revenue, each missing part counted as zero."""
    zero = F.lit(Decimal("0")).cast(MONEY)
    fees = [F.coalesce(_opt(feed, c, MONEY), zero) for c in _FEES]
    revenue = F.coalesce(_opt(feed, "revenue_platform", MONEY), zero)
    return feed.select(
        F.col("report_date").alias("date"),
        *_lits(campaign_branded="Brand", tactic="DotDash", channel="Programmatic", engine="Dotdash",
               connection="DotDash"),
        "_dw_connection", _opt(feed, "ad").alias("ad"), "campaign", "insert_date",
        _opt(feed, "impressions", "int").alias("impressions"), _opt(feed, "clicks", "int").alias("clicks"),
        revenue.alias("revenue_platform"), _opt(feed, "pageviews", "int").alias("pageviews"),
        *[f.alias(c) for f, c in zip(fees, _FEES)],
        (fees[0] + fees[1] + fees[2] + revenue).alias("spend"))


DOTDASH = Platform(
    "dotdash", ("dotdash_brand", "dotdash_campaign"), stacked(label_dotdash),
    grain=("date", "campaign_branded", "tactic", "channel", "engine", "connection", "_dw_connection", "ad",
           "campaign"),
    metrics={"impressions": WHOLE, "clicks": WHOLE, "revenue_platform": MONEY, "pageviews": WHOLE,
             **{c: MONEY for c in _FEES}, "spend": MONEY},
    columns=("date", "campaign_branded", "tactic", "channel", "engine", "connection", "_dw_connection", "ad",
             "campaign", "insert_date", "impressions", "clicks", "revenue_platform", "pageviews", *_FEES,
             "spend"),
)


# ---------------------------------------------------------------- email
def label_klaviyo(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Email campaigns; this feed carries no load time. Email bounces share the
    ``bounces`` column with web bounces, as the established report does."""
    return feed.select(
        "date", F.col("campaign_name").alias("campaign"), "_dw_connection",
        *_lits(engine="Klaviyo", channel="Email", campaign_branded="Brand", connection="Klaviyo"),
        _null("date").alias("insert_date"), F.col("deliveries").alias("impressions"), "clicks",
        F.col("conversions").alias("conversions_platform"), "bounces")


KLAVIYO = Platform(
    "klaviyo", ("klaviyo_email",), single("klaviyo_email", label_klaviyo),
    grain=("date", "campaign", "_dw_connection", "engine", "channel", "campaign_branded", "connection"),
    metrics={"impressions": WHOLE, "clicks": WHOLE, "conversions_platform": WHOLE, "bounces": WHOLE},
    columns=("date", "campaign", "_dw_connection", "engine", "channel", "campaign_branded", "connection",
             "insert_date", "impressions", "clicks", "conversions_platform", "bounces"),
)


# ------------------------------------------------------------- retailer
def label_target(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    return feed.select(
        F.col("report_date").alias("date"), *_lits(connection="Target"), "_dw_connection",
        *_lits(channel="Marketplaces", engine="Target"), "campaign", "insert_date", "impressions", "clicks",
        "spend", "units", F.col("units").alias("conversions_platform"), F.col("units").alias("conversions_ga"),
        F.col("sales").alias("revenue_platform"), "sales", F.col("sales").alias("revenue_ga"))


TARGET = Platform(
    "target", ("target_campaigns",), single("target_campaigns", label_target),
    grain=("date", "connection", "_dw_connection", "channel", "engine", "campaign"),
    metrics={"impressions": WHOLE, "clicks": WHOLE, "spend": MONEY, "units": WHOLE,
             "conversions_platform": WHOLE, "conversions_ga": WHOLE, "revenue_platform": MONEY, "sales": MONEY,
             "revenue_ga": MONEY},
    columns=("date", "connection", "_dw_connection", "channel", "engine", "campaign", "insert_date",
             "impressions", "clicks", "spend", "units", "conversions_platform", "conversions_ga",
             "revenue_platform", "sales", "revenue_ga"),
)


def label_walmart(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Retail product ads; the category is the campaign name's second ``_`` token."""
    return feed.select(
        F.col("report_date").alias("date"), F.col("campaign_name").alias("campaign"),
        name_token(F.col("campaign_name"), 2).alias("product_category"),
        *_lits(channel="Marketplaces", engine="Walmart", connection="Walmart"),
        F.col("adgroup_name").alias("ad_group"), F.col("product_title").alias("product"), "_dw_connection",
        "insert_date", "impressions", "clicks", F.col("cost").alias("spend"),
        F.col("attributedunitsordered14d").alias("conversions_platform"),
        F.col("attributedunitsordered14d").alias("conversions_ga"),
        F.col("attributedsales14d").alias("revenue_platform"), F.col("attributedsales14d").alias("revenue_ga"))


WALMART = Platform(
    "walmart", ("walmart_products",), single("walmart_products", label_walmart),
    grain=("date", "campaign", "product_category", "channel", "engine", "connection", "ad_group", "product",
           "_dw_connection"),
    metrics={"impressions": WHOLE, "clicks": WHOLE, "spend": MONEY, "conversions_platform": WHOLE,
             "conversions_ga": WHOLE, "revenue_platform": MONEY, "revenue_ga": MONEY},
    columns=("date", "campaign", "product_category", "channel", "engine", "connection", "ad_group", "product",
             "_dw_connection", "insert_date", "impressions", "clicks", "spend", "conversions_platform",
             "conversions_ga", "revenue_platform", "revenue_ga"),
)


# ------------------------------------------------------------- ad server
def sizmek_spend(engine: Column, creative: Column, impressions: Column) -> Column:
    """Rate-card spend for the health publisher's campaign placements; else NULL."""
    c = F.lower(creative)
    health = engine == "Healthline"
    rate = first_match([
        (health & c.contains("addedvalue"), F.lit(None).cast("decimal(4,3)")),
        (health & c.contains("highimpact"), F.lit(RATE_HIGH_IMPACT)),
        (health & c.contains("banner"), F.lit(RATE_BANNER)),
    ])
    return F.when(c.contains("otccampaign"), impressions * rate)


def label_sizmek(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Ad-server delivery; audio-publisher rows are left to the audio feed, and rows
    without a site are dropped (their engine is unknown)."""
    engine = R.site_engine(F.col("site_name"))
    rows = feed.select(
        F.col("report_date").alias("date"),
        *_lits(connection="Sizmek", channel="Programmatic", tactic="Brand Awareness", campaign_branded="Brand"),
        "_dw_connection", F.col("campaign_name").alias("campaign"), engine.alias("engine"), "ad", "ad_creative",
        "insert_date", F.col("impressions_net").alias("impressions"), F.col("clicks_net").alias("clicks"))
    rows = rows.where(F.col("engine") != AUDIO_ENGINE)
    return rows.withColumn("spend", sizmek_spend(F.col("engine"), F.col("ad_creative"), F.col("impressions")))


SIZMEK = Platform(
    "sizmek", ("sizmek_daily",), single("sizmek_daily", label_sizmek),
    grain=("date", "connection", "channel", "tactic", "campaign_branded", "_dw_connection", "campaign", "engine",
           "ad", "ad_creative"),
    metrics={"impressions": MONEY, "clicks": MONEY, "spend": MONEY},
    columns=("date", "connection", "channel", "tactic", "campaign_branded", "campaign", "engine",
             "_dw_connection", "ad", "ad_creative", "insert_date", "impressions", "clicks", "spend"),
)


# ----------------------------------------------------------------- audio
def label_spotify(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    return feed.select(
        F.col("report_date").alias("date"), *_lits(connection="Spotify"), "_dw_connection",
        *_lits(channel="Programmatic", tactic="Brand Awareness", campaign_branded="Brand"), "ad_group",
        "ad_creative", "campaign", *_lits(engine="Spotify"), "insert_date", "impressions", "spend", "clicks")


SPOTIFY = Platform(
    "spotify", ("spotify_daily",), single("spotify_daily", label_spotify),
    grain=("date", "connection", "_dw_connection", "channel", "tactic", "campaign_branded", "ad_group",
           "ad_creative", "campaign", "engine"),
    metrics={"impressions": WHOLE, "spend": MONEY, "clicks": WHOLE},
    columns=("date", "connection", "_dw_connection", "channel", "tactic", "campaign_branded", "ad_group",
             "ad_creative", "campaign", "engine", "insert_date", "impressions", "spend", "clicks"),
)


# --------------------------------------------------------- organic social
def label_sprout(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Organic social profile metrics; clicks are link plus other clicks, and a
    missing part leaves that row's clicks empty."""
    return feed.select(
        F.col("report_date").alias("date"), *_lits(connection="Sprout"), "_dw_connection",
        *_lits(channel="Social", engine="Sprout"), "insert_date",
        (F.col("post_link_clicks") + F.col("other_post_clicks")).alias("clicks"), "impressions", "video_views",
        F.col("engagements").alias("engagement"), F.col("post_link_clicks").alias("link_clicks"), "comments")


SPROUT = Platform(
    "sprout", ("sprout_daily",), single("sprout_daily", label_sprout),
    grain=("date", "connection", "_dw_connection", "channel", "engine"),
    metrics={"clicks": WHOLE, "impressions": WHOLE, "video_views": WHOLE, "engagement": WHOLE,
             "link_clicks": WHOLE, "comments": WHOLE},
    columns=("date", "connection", "_dw_connection", "channel", "engine", "insert_date", "clicks", "impressions",
             "video_views", "engagement", "link_clicks", "comments"),
)


# ------------------------------------------------------------ short video
def label_tiktok(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Ads, conversions and regions stacked. The brand flag is the campaign's fourth
    ``_`` token (NULL unless ``brand`` or ``nonbrand``); the tactic is its sixth."""
    lc = F.lower(F.col("campaign_name"))
    token4 = name_token(lc, 4)
    name = _opt(feed, "conversion_name")
    return feed.select(
        F.col("report_date").alias("date"), *_lits(device="Mobile"),
        F.when(token4 == "brand", "Brand").when(token4 == "nonbrand", "Nonbrand").alias("campaign_branded"),
        *_lits(engine="TikTok"), name_token(lc, 6).alias("tactic"), *_lits(channel="Social"),
        _opt(feed, "region").alias("state"), "_dw_connection", *_lits(connection="TikTok"),
        F.col("campaign_name").alias("campaign"), F.col("ad_name").alias("ad"),
        F.col("ad_group_name").alias("ad_group"), "ad_creative", "insert_date",
        _opt(feed, "cost", MONEY).alias("spend"), _opt(feed, "impression", "int").alias("impressions"),
        _opt(feed, "click", "int").alias("clicks"), _opt(feed, "video_views", "int").alias("video_views"),
        F.when(name == TIKTOK_PURCHASES, _opt(feed, "conversions", "int")).alias("conversions_platform"),
        F.when(name == TIKTOK_PURCHASE_VALUE, _opt(feed, "conversion_value", MONEY)).alias("revenue_platform"))


TIKTOK = Platform(
    "tiktok", ("tiktok_ads", "tiktok_conversions", "tiktok_regions"), stacked(label_tiktok),
    grain=("date", "device", "campaign_branded", "engine", "tactic", "channel", "state", "_dw_connection",
           "connection", "campaign", "ad", "ad_group", "ad_creative"),
    metrics={"spend": MONEY, "impressions": WHOLE, "clicks": WHOLE, "video_views": WHOLE,
             "conversions_platform": WHOLE, "revenue_platform": MONEY},
    columns=("date", "device", "campaign_branded", "engine", "tactic", "channel", "state", "_dw_connection",
             "connection", "campaign", "ad", "ad_group", "ad_creative", "insert_date", "spend", "impressions",
             "clicks", "video_views", "conversions_platform", "revenue_platform"),
)


# ----------------------------------------------------------------- native
def label_triplelift(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Native-ad views per publisher, spend at a flat rate per view."""
    return feed.select(
        F.col("report_date").alias("date"),
        *_lits(engine="Triplelift", channel="Programmatic", tactic="Brand Awareness", campaign_branded="Brand",
               connection="Triplelift"),
        "_dw_connection", F.col("publisher").alias("ad_group"), "insert_date",
        (F.col("views") * F.lit(RATE_PER_VIEW)).alias("spend"))


TRIPLELIFT = Platform(
    "triplelift", ("triplelift_reporting",), single("triplelift_reporting", label_triplelift),
    grain=("date", "engine", "channel", "tactic", "campaign_branded", "connection", "_dw_connection", "ad_group"),
    metrics={"spend": MONEY},
    columns=("date", "engine", "channel", "tactic", "campaign_branded", "connection", "_dw_connection",
             "ad_group", "insert_date", "spend"),
)


# ---------------------------------------------------- demand-side platform
def label_trade_desk(feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Partner cost is spend and advertiser cost is reported as platform revenue; the
    tactic is the campaign's sixth ``_`` token with its case kept."""
    return feed.select(
        F.col("report_date").alias("date"), *_lits(connection="TTD"), "_dw_connection",
        *_lits(channel="Programmatic", engine="TTD", campaign_branded="Brand"),
        F.col("creative").alias("ad_creative"), "ad_group", "campaign",
        name_token(F.col("campaign"), 6).alias("tactic"), "insert_date",
        F.col("partner_cost_adv_currency").alias("spend"),
        F.col("advertiser_cost_adv_currency").alias("revenue_platform"))


TRADE_DESK = Platform(
    "trade_desk", ("trade_desk_reports",), single("trade_desk_reports", label_trade_desk),
    grain=("date", "connection", "_dw_connection", "channel", "engine", "campaign_branded", "ad_creative",
           "ad_group", "campaign", "tactic"),
    metrics={"spend": MONEY, "revenue_platform": MONEY},
    columns=("date", "connection", "_dw_connection", "channel", "engine", "campaign_branded", "ad_creative",
             "ad_group", "campaign", "tactic", "insert_date", "spend", "revenue_platform"),
)


# ------------------------------------------------------------ paid search
_SEARCH_METRICS = {"impressions": WHOLE, "spend": MONEY, "clicks": WHOLE, "conversions_platform": MONEY,
                   "revenue_platform": MONEY, "eligible_impressions": MONEY,
                   "impressions_for_calc_use_only": MONEY}


def eligible_impressions(impressions: Column, share: Column) -> tuple[Column, Column]:
    """(impressions ÷ share, impressions that have a share) for one row.

    Summed separately, they let impression share be recomputed at any grain. A
    share of zero is treated as missing, so neither sum divides by zero.
    """
    s = F.nullif(share, F.lit(0))
    with_share = F.when(s.isNull(), F.lit(0)).otherwise(impressions)
    return with_share / s, with_share


def search_campaigns(campaigns: DataFrame) -> DataFrame:
    """Distinct (id, type) pairs of non-shopping campaigns and when the first row of each was
    loaded; one without a load date counts as known from the start."""
    return campaigns.where(F.lower(F.col("campaign_type")) != "shopping").groupBy("campaign_id", "campaign_type").agg(
        F.min(F.coalesce("insert_date", F.lit("0001-01-01").cast("date"))).alias("known_since"))


def search_rows(ad_groups: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Ad-group rows of non-shopping campaigns. Campaigns are matched on id against
    the distinct (id, type) pairs, so an id listed with two non-shopping types
    counts twice, as in the established report. ``counted_since`` is the first load date
    with both the row and its campaign."""
    eligible, with_share = eligible_impressions(F.col("impressions"), F.col("search_impression_share"))
    # one row per campaign id and type: broadcast after a size check so a campaign
    # holding a large share of the ad-group rows is not gathered on one join key
    return ad_groups.join(bounded(search_campaigns(campaigns)), "campaign_id", "inner").select(
        F.col("report_date").alias("date"), "campaign", "campaign_id", "ad_group", "_dw_connection", "device",
        F.lit(R.SEARCH_CONNECTION).alias("connection"), "insert_date", "impressions",
        F.col("cost").alias("spend"), "clicks", F.col("conversions").alias("conversions_platform"),
        F.col("conversion_value").alias("revenue_platform"), eligible.alias("eligible_impressions"),
        with_share.alias("impressions_for_calc_use_only"), F.greatest("insert_date", "known_since").alias("counted_since"))


def is_performance_max() -> Column:
    """Whether a campaign row counts as shopping by itself."""
    return F.lower(F.col("campaign")).contains("pmax")


def shopping_rows(products: DataFrame | None, campaigns: DataFrame | None,
                  conversions: DataFrame | None) -> DataFrame | None:
    """Product and product-conversion rows, plus performance-max campaign rows."""
    parts = []
    if products is not None:
        parts.append(products)
    if conversions is not None:
        parts.append(conversions)
    if campaigns is not None:
        parts.append(campaigns.where(is_performance_max()))
    if not parts:
        return None
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p, allowMissingColumns=True)
    return u.select(
        F.col("report_date").alias("date"), "campaign", _opt(u, "ad_group").alias("ad_group"), "_dw_connection",
        "device", _opt(u, "product_title").alias("product"), F.lit(R.SHOPPING_CONNECTION).alias("connection"),
        "insert_date", _opt(u, "impressions", "int").alias("impressions"),
        _opt(u, "clicks", "int").alias("clicks"), _opt(u, "cost", MONEY).alias("spend"),
        _opt(u, "conversion_value", MONEY).alias("revenue_platform"),
        _opt(u, "conversions", MONEY).alias("conversions_platform"))


def label_google(feeds: dict[str, DataFrame], tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    parts = []
    if "google_ad_groups" in feeds and "google_campaigns" in feeds:
        parts.append(search_rows(feeds["google_ad_groups"], feeds["google_campaigns"]))
    shop = shopping_rows(feeds.get("google_products"), feeds.get("google_campaigns"),
                         feeds.get("google_product_conversions"))
    if shop is not None:
        parts.append(shop)
    if not parts:  # ad groups alone: without campaigns none is known to be a search one
        ad_groups = feeds["google_ad_groups"].limit(0)
        parts.append(search_rows(ad_groups, ad_groups.withColumn("campaign_type", F.lit(None).cast("string"))))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p, allowMissingColumns=True)
    channel = R.google_channel(F.col("connection"), F.col("campaign"))
    rows = u.select(
        "date", "campaign", _opt(u, "campaign_id").alias("campaign_id"), "ad_group", F.lit("Google").alias("engine"),
        channel.alias("channel"), R.normalize_device(F.col("device"), "google").alias("device"), _opt(u, "product").alias("product"),
        R.product_category(_opt(u, "product"), "google").alias("product_category"), "connection", "_dw_connection",
        "insert_date", *[_opt(u, m, "bigint" if t == WHOLE else MONEY).alias(m) for m, t in _SEARCH_METRICS.items()])
    tactic = R.google_tactic(F.col("connection"), F.col("channel"), F.col("campaign"))
    return rows.withColumn("tactic", tactic).withColumn("campaign_branded", R.brand_flag(F.col("tactic")))


GOOGLE_ADS = Platform(
    "google_ads", ("google_ad_groups", "google_campaigns", "google_products", "google_product_conversions"),
    label_google,
    grain=("date", "campaign", "campaign_id", "ad_group", "channel", "device", "product", "product_category",
           "tactic", "campaign_branded", "connection", "_dw_connection", "engine"),
    metrics=_SEARCH_METRICS,
    columns=("date", "campaign", "campaign_id", "ad_group", "channel", "device", "product", "product_category",
             "tactic", "campaign_branded", "connection", "_dw_connection", "engine", "insert_date",
             *_SEARCH_METRICS),
)

PARTNER_PLATFORMS = {p.name: p for p in (
    GOOGLE_ADS, WALMART, SPROUT, TARGET, ATTENTIVE, DOTDASH, KLAVIYO, TRIPLELIFT, TRADE_DESK, SIZMEK, SPOTIFY,
    TIKTOK)}

# Models stacked by the programmatic rollup, and its 11 dimensions and 8 metrics.
PROGRAMMATIC = ("trade_desk", "klaviyo", "dotdash", "triplelift")
PROGRAMMATIC_DIMS = ("date", "tactic", "connection", "_dw_connection", "channel", "engine", "ad", "campaign",
                     "ad_creative", "campaign_branded", "ad_group")
PROGRAMMATIC_METRICS = {"pageviews": WHOLE, "impressions": WHOLE, "clicks": WHOLE, "clicks_ga": WHOLE,
                        "spend": MONEY, "conversions_platform": WHOLE, "bounces": WHOLE,
                        "revenue_platform": MONEY}


# ------------------------------------------------------------------- jobs
def partner_stage(spark: SparkSession, root: str, name: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Platform model ``name`` over the feeds present under ``root``."""
    p = PARTNER_PLATFORMS[name]
    feeds = present_feeds(spark, root, p, tenant, landed=True)
    if not feeds:
        raise FileNotFoundError(f"no feed of platform {name} under {root}")
    return stage(p.label(feeds, tenant), p)


def google_search_stage(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Non-shopping ad groups per day, campaign, ad group and raw device, with the
    impression-share inputs."""
    feeds = present_feeds(spark, root, GOOGLE_ADS, tenant, landed=True)
    rows = search_rows(feeds["google_ad_groups"], feeds["google_campaigns"])
    grain = ("date", "campaign", "campaign_id", "ad_group", "_dw_connection", "device", "connection")
    return aggregate_to_grain(rows, grain, _SEARCH_METRICS)


def google_shopping_stage(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Product, product-conversion and performance-max campaign rows per day."""
    feeds = present_feeds(spark, root, GOOGLE_ADS, tenant, landed=True)
    rows = shopping_rows(feeds.get("google_products"), feeds.get("google_campaigns"),
                         feeds.get("google_product_conversions"))
    grain = ("date", "campaign", "ad_group", "_dw_connection", "device", "product", "connection")
    metrics = {"impressions": WHOLE, "clicks": WHOLE, "spend": MONEY, "revenue_platform": MONEY,
               "conversions_platform": MONEY}
    return aggregate_to_grain(rows, grain, metrics)


def programmatic_rollup(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Sponsored content, email, native and demand-side rows to 11 dimensions and 8
    metrics; clicks are also published as ``clicks_ga`` here."""
    parts = []
    for name in PROGRAMMATIC:
        p = PARTNER_PLATFORMS[name]
        feeds = present_feeds(spark, root, p, tenant, landed=True)
        if feeds:
            rows = p.label(feeds, tenant)
            have = set(rows.columns)
            cols = [(F.col(d) if d in have else F.lit(None)).cast("date" if d == "date" else "string").alias(d)
                    for d in PROGRAMMATIC_DIMS]
            cols.append(F.col("insert_date").cast("date").alias("insert_date"))
            for m, t in PROGRAMMATIC_METRICS.items():
                src = "clicks" if m == "clicks_ga" else m
                cols.append((F.col(src) if src in have else F.lit(None)).cast("bigint" if t == WHOLE else MONEY)
                            .alias(m))
            parts.append(rows.select(*cols))
    if not parts:
        raise FileNotFoundError(f"no programmatic feed under {root}")
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return aggregate_to_grain(u, PROGRAMMATIC_DIMS, PROGRAMMATIC_METRICS)


def eligible_impressions_by_campaign(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT
                                     ) -> DataFrame:
    """Impression-share inputs per day and campaign, with the share they imply.

    ``impression_share`` = impressions with a share ÷ eligible impressions, the
    share recomputed at this coarser grain from the two additive sums.
    """
    s = google_search_stage(spark, root, tenant).groupBy("date", "campaign", "campaign_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("eligible_impressions").cast(MONEY).alias("eligible_impressions"),
        F.sum("impressions_for_calc_use_only").cast(MONEY).alias("impressions_for_calc_use_only"))
    share = F.col("impressions_for_calc_use_only") / F.nullif(F.col("eligible_impressions"), F.lit(0))
    return s.withColumn("impression_share", share.cast("double"))


def search_share_by_month(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Impression share of each paid-search campaign per month.

    Shares don't average: ``impression_share`` is the impressions of rows that report a
    share, divided by all they could have won. It is NULL where no row reports one.
    """
    feeds = present_feeds(spark, root, GOOGLE_ADS, tenant, landed=True)
    shown = feeds["google_ad_groups"].withColumn("impressions", F.coalesce("impressions", F.lit(0)))
    totals = search_rows(shown, feeds["google_campaigns"]).groupBy(F.trunc("date", "month").alias("month"), "campaign_id").agg(
        sum_as(F.col("impressions"), WHOLE).alias("impressions"),
        sum_as(F.col("impressions_for_calc_use_only"), WHOLE).alias("measured_impressions"),
        F.sum(F.col("eligible_impressions").cast("double")).alias("eligible_impressions"))
    return totals.withColumn("impression_share", F.col("measured_impressions") / F.nullif(F.col("eligible_impressions"), F.lit(0.0)))


def stage_walmart(spark: SparkSession, root: str) -> DataFrame:
    return partner_stage(spark, root, "walmart")


def stage_google_ads(spark: SparkSession, root: str) -> DataFrame:
    return partner_stage(spark, root, "google_ads")


def stage_tiktok(spark: SparkSession, root: str) -> DataFrame:
    return partner_stage(spark, root, "tiktok")


def stage_attentive(spark: SparkSession, root: str) -> DataFrame:
    return partner_stage(spark, root, "attentive")


def stage_dotdash(spark: SparkSession, root: str) -> DataFrame:
    return partner_stage(spark, root, "dotdash")


def stage_klaviyo(spark: SparkSession, root: str) -> DataFrame:
    return partner_stage(spark, root, "klaviyo")


def stage_target(spark: SparkSession, root: str) -> DataFrame:
    return partner_stage(spark, root, "target")


def stage_sizmek(spark: SparkSession, root: str) -> DataFrame:
    return partner_stage(spark, root, "sizmek")


def stage_spotify(spark: SparkSession, root: str) -> DataFrame:
    return partner_stage(spark, root, "spotify")


def stage_sprout(spark: SparkSession, root: str) -> DataFrame:
    return partner_stage(spark, root, "sprout")


def stage_triplelift(spark: SparkSession, root: str) -> DataFrame:
    return partner_stage(spark, root, "triplelift")


def stage_trade_desk(spark: SparkSession, root: str) -> DataFrame:
    return partner_stage(spark, root, "trade_desk")
