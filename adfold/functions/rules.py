"""Marketing labelling rules.

Each function returns a :class:`~pyspark.sql.Column` built from an ordered rule
list (first match wins), so every rule runs inside Spark's generated code. Rules
differ per platform on purpose; the variants are kept apart rather than merged.
Keyword tests are substrings of the per-character lower-cased text unless a rule
says it is case-sensitive; NULL text matches no test. Label spellings follow the
established reports, including their inconsistencies (``Holidy``, singular and
plural categories, a lower-case ``email`` channel), because downstream
dashboards group by those exact strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adfold.config import DEFAULT_TENANT, Tenant
from adfold.functions.text import (capitalize_first, contains_any, first_match, keyword_rules,
                                   recode)


# ------------------------------------------------------------- product line
def product_from_campaign(campaign: Column, variant: str = "marketplace",
                          tenant: Tenant = DEFAULT_TENANT) -> Column:
    """Promoted product line from a campaign name.

    ``variant`` is ``marketplace`` (marketplace and grocery-delivery feeds) or
    ``bing``, which needs the whole phrase "bravery bandages tins" for the tins line.
    """
    c = F.lower(campaign)
    tins = "bravery bandages tins" if variant == "bing" else "tins"
    # keyword(s) -> product line, in priority order
    rules = [
        ("monster", "Bravery Bandages Monster"),
        ("pets", "Bravery Bandages Peculiar Pets"),
        ("eva chen", tenant.collab_product()),
        (tins, "Bravery Bandages Tins"),
        ("bravery", "Bravery Bandages"),
        (("hydrocolloid", "face saver"), "Hydrocolloid Face Savers"),
        ("refill", "Refills"),
        ("ointment", "Ointments"),
        ("kit", "Kits"),
        ("bandage", "Other Bandages"),
        ("bundle", "Bundles"),
    ]
    return keyword_rules(c, rules, "Unknown")


# keyword -> category, in priority order, per platform
CATEGORY_RULES = {
    "amazon": [("hydrocolloid", "Hydrocolloids"), ("refill", "Refills"), ("kit", "Kits"),
               ("bandages", "Bandages"), ("bundle", "Bundles")],
    "bing": [("hydrocolloid", "Hydrocolloid"), ("refills", "Refills"), ("kit", "Kits"),
             ("bandages", "Bandages"), ("bundles", "Bundles")],
    "instacart": [("bandages", "Bandages"), ("kit", "Kits"), ("bundle", "Bundles"),
                  ("hydrocolloid", "Hydrocolloids"), ("refill", "Refills")],
    "analytics": [("bandages", "Bandages"), ("kit", "Kits"), ("bundle", "Bundles"),
                  ("hydrocolloid", "Hydrocolloids"), ("refill", "Refills")],
    "facebook": [("kit", "Kits"), ("bundle", "Bundles"), ("hydrocolloid", "Hydrocolloids"),
                 ("refill", "Refills")],
    "google": [("bandage", "Bandages"), ("kit", "Kits"), ("bundle", "Bundles"),
               ("hydrocolloid", "Hydrocolloid"), ("refill", "Refill")],
}


def product_category(text: Column, variant: str) -> Column:
    """Product category from a campaign, ad or product name, by platform ``variant``.

    Facebook accepts "bandages" only at the end of the ad name. Google has no
    fallback label (NULL); the others default to ``Unknown``.
    """
    t = F.lower(text)
    rules = [(contains_any(t, [w]), label) for w, label in CATEGORY_RULES[variant]]
    if variant == "facebook":
        rules.insert(0, (t.endswith("bandages"), "Bandages"))
    default = None if variant == "google" else "Unknown"
    return first_match(rules, default)


# ------------------------------------------------------------------- device
# exact raw device code(s) -> device, per platform
DEVICE_CODES = {
    "bing": [(("Mobile Phone", "Smartphone"), "Mobile"), ("Tablet", "Tablet"), ("Computer", "Desktop")],
    "facebook": [("desktop", "Desktop"), (("mobile_app", "mobile_web"), "Mobile"), ("unknown", "Unknown")],
    "analytics": [("desktop", "Desktop"), ("mobile", "Mobile"), ("tablet", "Tablet")],
    "google": [("MOBILE", "Mobile"), ("TABLET", "Tablet"), (("Computer", "DESKTOP"), "Desktop")],
}


def normalize_device(device: Column, variant: str) -> Column:
    """Exact, case-sensitive device code map; Facebook passes unlisted values through."""
    default = device if variant == "facebook" else F.lit("Unknown")
    return recode(device, DEVICE_CODES[variant], default)


# --------------------------------------------------------------- brand flag
def brand_flag(tactic: Column) -> Column:
    """``Nonbrand`` / ``Brand`` / ``Unknown`` from a tactic label (NULL is Unknown)."""
    t = F.lower(tactic)
    return first_match([(t.contains("nonbrand"), "Nonbrand"), (t.contains("brand"), "Brand")],
                       "Unknown")


# -------------------------------------------------------------- marketplace
# funnel-stage codes in marketplace campaign names; a code counts only when
# followed by " |"
AWARENESS_CODES = ("mtnb |", "sbvnb |", "sbnb |", "mtmw |", "sbvmw |", "sbmw |")


def marketplace_stage(campaign: Column, tenant: Tenant = DEFAULT_TENANT) -> Column:
    c = F.lower(campaign)
    return first_match([
        (campaign.isin(*tenant.brand_campaigns()) | c.contains("br |"), "Brand"),
        (c.contains("pt |") | c.contains("consideration"), "Consideration"),
        (contains_any(c, AWARENESS_CODES), "Awareness"),
        (c.contains("nb |"), "Nonbrand"),
    ], "Unknown")


def marketplace_tactic(campaign: Column, targeting: Column, tenant: Tenant = DEFAULT_TENANT) -> Column:
    """``Amazon`` + targeting type + funnel stage, no separators; NULL targeting gives NULL."""
    return F.concat(F.lit("Amazon"), targeting, marketplace_stage(campaign, tenant))


def marketplace_engine(channel_type: Column, campaign_type: Column) -> Column:
    """``AmazonDSP`` for the DSP channel, else ``Amazon`` + campaign type."""
    return F.when(channel_type == "dsp", F.lit("AmazonDSP")).otherwise(
        F.concat(F.lit("Amazon"), campaign_type))


# ----------------------------------------------------------------- search
def bing_tactic(campaign: Column, engine: str = "Bing", channel: str = "Search") -> Column:
    """Search-engine tactic. In these patterns ``_`` is a LIKE wildcard (any one character)."""
    c = F.lower(campaign)
    return first_match([
        (c.like("%smart shopping%"), f"{engine} Shopping Smart"),
        (c.like("%holiday shopping%"), f"{engine} Holidy Shopping"),
        (c.like("%_nonbrand%"), f"{engine} {channel} Nonbrand"),
        (c.like("%brand terms%") | c.like("%_brand%"), f"{engine} {channel} Brand"),
        (c.like("%display%") | c.like("%youtube%"), f"{engine} Youtube"),
    ], f"{engine} {channel} Nonbrand")


SEARCH_CONNECTION = "Google Ads Search"
SHOPPING_CONNECTION = "Google Ads Shopping"


def google_channel(connection: Column, campaign: Column) -> Column:
    """``Programmatic``/``Search`` for the search feed, ``Shopping`` for the shopping feed."""
    c = F.lower(campaign)
    return (F.when(connection == SEARCH_CONNECTION,
                   F.when(c.contains("display"), F.lit("Programmatic")).otherwise(F.lit("Search")))
            .when(connection == SHOPPING_CONNECTION, F.lit("Shopping")))


def google_tactic(connection: Column, channel: Column, campaign: Column, engine: str = "Google"
                  ) -> Column:
    """Paid-search tactic; here ``_`` in ``_brand`` / ``_nonbrand`` is a literal underscore."""
    c = F.lower(campaign)
    brand = c.contains("brand terms") | c.contains("_brand")
    video = c.contains("display") | c.contains("youtube")

    def by_channel(suffix: str) -> Column:
        return F.concat(F.lit(f"{engine} "), channel, F.lit(suffix))

    shopping = first_match([
        (c.contains("smart shopping"), F.lit(f"{engine} Shopping Smart")),
        (c.contains("holiday shopping"), F.lit(f"{engine}Holiday Shopping")),
        (brand, by_channel(" Brand")),
        (video, F.lit(f"{engine} YouTube")),
        (c.contains("pmax") & c.contains("_nonbrand"), F.lit(f"{engine} PMax Nonbrand")),
    ], by_channel(" Nonbrand"))
    search = first_match([
        (c.contains("smart shopping"), F.lit(f"{engine} Shopping Smart")),
        (c.contains("holiday shopping"), F.lit(f"{engine} Holiday Shopping")),
        (brand, by_channel(" Brand")),
        (video, F.lit(f"{engine} YouTube")),
    ], by_channel(" Nonbrand"))
    return F.when(connection == SHOPPING_CONNECTION, shopping).when(connection == SEARCH_CONNECTION, search)


# ----------------------------------------------------------------- social
def social_tactic(campaign: Column, engine: str = "Facebook") -> Column:
    c = F.lower(campaign)
    return first_match([
        (c.contains("retargeting"), f"{engine} Retargeting"),
        (c.contains("prospecting"), f"{engine} Prospecting"),
        (c.contains("retention"), f"{engine} Retention"),
    ], f"{engine} Unknown")


# --------------------------------------------------------------- analytics
# UTM sources that identify a programmatic partner on their own
PROGRAMMATIC_SOURCES = ("dotdash", "healthline", "innovid", "ttd", "wunderkind", "triplelift", "spotify")
# exact lower-cased UTM source -> engine
SOURCE_ENGINES = [("dotdash", "Dotdash"), ("ttd", "TTD"), ("healthline", "Healthline"),
                  ("triplelift", "Triplelift"), ("spotify", "Spotify"), ("innovid", "Innovid"),
                  ("wunderkind", "TTD")]
SOCIAL_WORDS = ("facebook", "pinterest", "snapchat", "fb", "tiktok")
# case-sensitive markers of prospecting audiences in social campaign names
PROSPECTING_MARKERS = ("Prospecting", "DABA", "lal", "LAL")


def canonical_label(label: Column) -> Column:
    """``Copy_link`` and ``Tiktok`` are both reported as ``TikTok``."""
    return F.when(label.isin("Copy_link", "Tiktok"), F.lit("TikTok")).otherwise(label)


def utm_engine_raw(source: Column, medium: Column, campaign: Column,
                   tenant: Tenant = DEFAULT_TENANT) -> Column:
    """Ad engine from UTM fields, before :func:`canonical_label`.

    The Google/CPC pair compares the medium case-sensitively; the house-campaign
    test is a case-sensitive LIKE whose ``_`` matches any character.
    """
    s, m = F.lower(source), F.lower(medium)
    house = campaign.like(tenant.house_pattern)
    rules = [
        ((s == "google") & (medium == "cpc"), "Google"),
        ((s == "youtube") & house, "Google"),
        ((s == "bing") & (m == "cpc"), "Bing"),
        ((s == "snapchat") & (m == "cpc"), "Snapchat"),
        ((s == "facebook") & (m == "paidsocial"), "Facebook"),
        ((s == "pinterest") & (m == "paidsocial"), "Pinterest"),
    ]
    rules += [(s == src, eng) for src, eng in SOURCE_ENGINES]
    rules.append((house, capitalize_first(source)))
    return first_match(rules, "Unknown")


def utm_engine(source: Column, medium: Column, campaign: Column, tenant: Tenant = DEFAULT_TENANT
               ) -> Column:
    return canonical_label(utm_engine_raw(source, medium, campaign, tenant))


def utm_tactic_raw(engine: Column, source: Column, campaign: Column) -> Column:
    """Tactic from the (raw) engine and UTM fields, before :func:`canonical_label`.

    In the search rules ``_`` is a literal underscore. The Facebook prospecting
    markers are matched case-sensitively.
    """
    c, s = F.lower(campaign), F.lower(source)
    search = F.concat(engine, F.lit(" "), first_match([
        (c.contains("smart shopping"), "Shopping Smart"),
        (c.contains("_shop_brand"), "Shopping Brand"),
        (c.contains("_shop_"), "Shopping Nonbrand"),
        (c.contains("youtube"), "YouTube Brand"),
        (s.contains("youtube") & (c != "(not set)"), "YouTube Brand"),
        ((campaign == "Brand Terms") | c.contains("_brand"), "Search Brand"),
    ], "Search Nonbrand"))
    social = F.concat(engine, F.lit(" "), first_match([
        (contains_any(campaign, PROSPECTING_MARKERS), "Prospecting"),
        (c.contains("retention"), "Retention"),
        (contains_any(c, ("retargeting", "dpa")), "Retargeting"),
    ], "Other"))
    return first_match([
        (engine.isin("Google", "Bing"), search),
        (engine == "Facebook", social),
        (contains_any(s, PROGRAMMATIC_SOURCES), F.lit("Brand Awareness")),
    ], engine)


def utm_tactic(engine_raw: Column, source: Column, campaign: Column) -> Column:
    return canonical_label(utm_tactic_raw(engine_raw, source, campaign))


def utm_channel(tactic: Column, source: Column, medium: Column, campaign: Column) -> Column:
    """Marketing channel of attributed web sessions (note the lower-case ``email``)."""
    t, s, m, c = F.lower(tactic), F.lower(source), F.lower(medium), F.lower(campaign)
    return first_match([
        (t.contains("search"), "Search"),
        (t.contains("shopping"), "Shopping"),
        (contains_any(s, SOCIAL_WORDS) | contains_any(m, SOCIAL_WORDS), "Social"),
        (s.contains("email") | m.contains("email"), "email"),
        ((c.contains("youtube") | s.contains("youtube")) & (c != "(not set)"), "Programmatic"),
        (contains_any(s, PROGRAMMATIC_SOURCES), "Programmatic"),
    ], "Unknown")


# --------------------------------------------------------------- ad server
# site-name keyword -> engine, in priority order
SITE_ENGINES = [("spotify", "Spotify"), ("google", "Google"), ("dotdash", "Dotdash"),
                ("the trade desk", "TTD"), ("amazon", "Amazon"), ("healthline", "Healthline"),
                ("triplelift", "Triplelift"), ("wunderkind", "TTD")]


def site_engine(site_name: Column) -> Column:
    """Engine of an ad-server site; unlisted site names are kept as they are."""
    s = F.lower(site_name)
    return first_match([(s.contains(k), v) for k, v in SITE_ENGINES], site_name)


# ----------------------------------------------------------------- pacing
# engines whose budget is paced under their own name
SELF_PACED_ENGINES = ("Facebook", "Instacart", "Target", "Attentive", "Walmart", "Klaviyo")


def pacing_group(tactic: Column, connection: Column, engine: Column, channel: Column) -> Column:
    """Budget pacing group (case-sensitive, first match wins; NULL tactic matches no prefix)."""
    return first_match([
        (tactic.startswith("Google Search"), "Search Google"),
        (tactic.startswith("Bing Search"), "Search Bing"),
        (tactic.startswith("Google Shopping"), "Shopping Google"),
        (connection == "Sprout", "Sprout"),
        (engine.isin(*SELF_PACED_ENGINES), engine),
        (engine == "AmazonDSP", "Amazon DSP"),
        (engine.contains("Amazon"), "Amazon Search"),
        ((engine == "Google") & (channel == "Programmatic"), "YouTube"),
    ], engine)
