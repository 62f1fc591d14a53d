"""Hand-computed cases for the labelling rules."""

import pytest
from pyspark.sql import functions as F

from adfold.functions import rules as R
from adfold.functions.text import capitalize_first, name_token


def label(spark, fn, *values):
    """Apply ``fn`` (of Columns) to one row of string values and return the label."""
    cols = [f"c{i}" for i in range(len(values))]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"{c} string" for c in cols))
    return df.select(fn(*[F.col(c) for c in cols]).alias("out")).first().out


@pytest.mark.parametrize("text,variant,expected", [
    ("monster kit", "marketplace", "Bravery Bandages Monster"),
    ("Peculiar PETS", "marketplace", "Bravery Bandages Peculiar Pets"),
    ("tins promo", "marketplace", "Bravery Bandages Tins"),
    ("tins promo", "bing", "Unknown"),
    ("bravery bandages tins", "bing", "Bravery Bandages Tins"),
    ("bravery", "bing", "Bravery Bandages"),
    ("Face Saver", "marketplace", "Hydrocolloid Face Savers"),
    ("refill", "marketplace", "Refills"),
    ("ointment", "marketplace", "Ointments"),
    ("first aid kit", "marketplace", "Kits"),
    ("bandage", "marketplace", "Other Bandages"),
    ("bundle", "marketplace", "Bundles"),
    ("nothing", "marketplace", "Unknown"),
    (None, "marketplace", "Unknown"),
])
def test_product_from_campaign(spark, text, variant, expected):
    assert label(spark, lambda c: R.product_from_campaign(c, variant), text) == expected


@pytest.mark.parametrize("text,variant,expected", [
    ("bandages kit", "amazon", "Kits"),
    ("bandages kit", "instacart", "Bandages"),
    ("bandages promo", "facebook", "Unknown"),
    ("promo BANDAGES", "facebook", "Bandages"),
    ("Hydrocolloid Face Savers", "bing", "Hydrocolloid"),
    ("Other Bandages", "bing", "Bandages"),
    ("Refills", "bing", "Refills"),
    ("x", "google", None),
    ("x", "amazon", "Unknown"),
])
def test_product_category(spark, text, variant, expected):
    assert label(spark, lambda c: R.product_category(c, variant), text) == expected


@pytest.mark.parametrize("raw,variant,expected", [
    ("tv", "bing", "Unknown"), ("tv", "facebook", "tv"), (None, "facebook", None),
    ("Smartphone", "bing", "Mobile"), ("Mobile Phone", "bing", "Mobile"), ("Computer", "bing", "Desktop"),
    ("tablet", "bing", "Unknown"), ("mobile_web", "facebook", "Mobile"), ("unknown", "facebook", "Unknown"),
    (" desktop", "analytics", "Unknown"), ("tablet", "analytics", "Tablet"), (None, "analytics", "Unknown"),
])
def test_normalize_device(spark, raw, variant, expected):
    assert label(spark, lambda c: R.normalize_device(c, variant), raw) == expected


@pytest.mark.parametrize("campaign,targeting,expected", [
    ("x br | y", None, None),
    ("x br | y", "auto", "AmazonautoBrand"),
    ("fernleaf_Display_US_Amazon_Awareness_OTT_AmazonFireTV_FirstAid", "m", "AmazonmBrand"),
    ("PT | x", "m", "AmazonmConsideration"),
    ("sbvnb | x", "m", "AmazonmAwareness"),
    ("nb | x", "m", "AmazonmNonbrand"),
    ("nb|x", "m", "AmazonmUnknown"),
])
def test_marketplace_tactic(spark, campaign, targeting, expected):
    assert label(spark, R.marketplace_tactic, campaign, targeting) == expected


def test_marketplace_engine(spark):
    assert label(spark, R.marketplace_engine, "dsp", "SP") == "AmazonDSP"
    assert label(spark, R.marketplace_engine, "DSP", "SP") == "AmazonSP"
    assert label(spark, R.marketplace_engine, "sponsored_ads", None) is None


@pytest.mark.parametrize("campaign,expected", [
    ("x_nonbrand", "Bing Search Nonbrand"), ("nonbrand", "Bing Search Brand"),
    ("Smart Shopping", "Bing Shopping Smart"), ("holiday shopping", "Bing Holidy Shopping"),
    ("brand terms", "Bing Search Brand"), ("display", "Bing Youtube"), ("other", "Bing Search Nonbrand"),
    (None, "Bing Search Nonbrand"),
])
def test_bing_tactic(spark, campaign, expected):
    assert label(spark, R.bing_tactic, campaign) == expected


@pytest.mark.parametrize("tactic,expected", [
    ("Bing Search Nonbrand", "Nonbrand"), ("AmazonautoBrand", "Brand"), ("Facebook Other", "Unknown"),
    (None, "Unknown"),
])
def test_brand_flag(spark, tactic, expected):
    assert label(spark, R.brand_flag, tactic) == expected


@pytest.mark.parametrize("conn,campaign,channel,tactic", [
    ("Google Ads Shopping", "pmax_brand", "Shopping", "Google Shopping Brand"),
    ("Google Ads Shopping", "pmax_nonbrand", "Shopping", "Google PMax Nonbrand"),
    ("Google Ads Shopping", "holiday shopping", "Shopping", "GoogleHoliday Shopping"),
    ("Google Ads Search", "display x", "Programmatic", "Google YouTube"),
    ("Google Ads Search", "generic", "Search", "Google Search Nonbrand"),
    ("Google Ads Search", "nonbrand", "Search", "Google Search Nonbrand"),
])
def test_google_channel_tactic(spark, conn, campaign, channel, tactic):
    assert label(spark, R.google_channel, conn, campaign) == channel
    assert label(spark, lambda a, b: R.google_tactic(a, R.google_channel(a, b), b), conn, campaign) == tactic


@pytest.mark.parametrize("source,medium,campaign,engine", [
    ("Google", "CPC", "generic", "Unknown"),
    ("Google", "cpc", "generic", "Google"),
    ("YouTube", "x", "hx_nova_1", "Google"),
    ("bing", "CPC", None, "Bing"),
    ("wunderkind", None, None, "TTD"),
    ("TIKTOK", "x", "hx-nova_a", "TikTok"),
    ("copy_link", "x", "hxXnova", "TikTok"),
    ("newsite", "x", "HX_NOVA_a", "Unknown"),
    (None, "x", "hx_nova", None),
])
def test_utm_engine(spark, source, medium, campaign, engine):
    assert label(spark, R.utm_engine, source, medium, campaign) == engine


@pytest.mark.parametrize("engine,source,campaign,tactic", [
    ("Google", "google", "x_shop_brand", "Google Shopping Brand"),
    ("Google", "google", "xshopbrand", "Google Search Nonbrand"),
    ("Bing", "youtube", "(not set)", "Bing Search Nonbrand"),
    ("Bing", "youtube", "abc", "Bing YouTube Brand"),
    ("Google", "google", "Brand Terms", "Google Search Brand"),
    ("Facebook", "facebook", "my LAL set", "Facebook Prospecting"),
    ("Facebook", "facebook", "prospecting", "Facebook Other"),
    ("Facebook", "facebook", "DPA", "Facebook Retargeting"),
    ("Healthline", "Healthline", "x", "Brand Awareness"),
    ("Tiktok", "tiktok", "x", "TikTok"),
    ("Unknown", "other", "x", "Unknown"),
])
def test_utm_tactic(spark, engine, source, campaign, tactic):
    assert label(spark, R.utm_tactic, engine, source, campaign) == tactic


@pytest.mark.parametrize("tactic,source,medium,campaign,channel", [
    ("Google Search Brand", "google", "cpc", "x", "Search"),
    ("Google Shopping Brand", "google", "cpc", "x", "Shopping"),
    ("Unknown", "m.fb.com", "x", "x", "Social"),
    ("Unknown", "x", "Email", "x", "email"),
    ("Unknown", "youtube", "x", "(not set)", "Unknown"),
    ("Unknown", "youtube", "x", "abc", "Programmatic"),
    ("Unknown", "ttd", "x", "x", "Programmatic"),
    (None, None, None, None, "Unknown"),
])
def test_utm_channel(spark, tactic, source, medium, campaign, channel):
    assert label(spark, R.utm_channel, tactic, source, medium, campaign) == channel


@pytest.mark.parametrize("site,engine", [
    ("Spotify Audio", "Spotify"), ("The Trade Desk", "TTD"), ("wunderkind", "TTD"), ("other", "other"),
    (None, None),
])
def test_site_engine(spark, site, engine):
    assert label(spark, R.site_engine, site) == engine


@pytest.mark.parametrize("tactic,conn,engine,channel,group", [
    ("Google Search Brand", None, "Google", "Search", "Search Google"),
    ("Bing Search Nonbrand", None, "Bing", "Search", "Search Bing"),
    ("Google Shopping Smart", None, "Google", "Shopping", "Shopping Google"),
    ("x", "Sprout", "Sprout", "Social", "Sprout"),
    ("x", "c", "Instacart", "m", "Instacart"),
    ("x", "c", "AmazonDSP", "m", "Amazon DSP"),
    ("x", "c", "AmazonSP", "m", "Amazon Search"),
    ("x", "c", "Google", "Programmatic", "YouTube"),
    (None, "c", "Dotdash", "m", "Dotdash"),
    (None, None, None, None, None),
])
def test_pacing_group(spark, tactic, conn, engine, channel, group):
    assert label(spark, R.pacing_group, tactic, conn, engine, channel) == group


def test_text_helpers(spark):
    assert label(spark, capitalize_first, "gOOGLE") == "Google"
    assert label(spark, capitalize_first, "") == ""
    assert label(spark, lambda c: name_token(c, 6), "a_b") == ""
    assert label(spark, lambda c: name_token(c, 2), "a_b") == "b"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_rejects_values_that_do_not_fit(spark, ansi):
    from pyspark.errors import PySparkException
    from adfold.config import DEFAULT_TENANT
    from adfold.plans.feeds import FEEDS
    from adfold.operators.conform import conform_feed
    import datetime as dt
    schema = FEEDS["bing_ads"].raw_schema()
    # made-up rows: one normal, one with clicks beyond the int range
    good = {"client": "fernleaf", "report_date": dt.date(2024, 1, 1), "clicks": 5, "cost": 1.23456789}
    bad = dict(good, clicks=2**40)
    rows = [tuple(r.get(n) for n in schema.fieldNames()) for r in (good,)]
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        out = conform_feed(spark.createDataFrame(rows, schema), FEEDS["bing_ads"], DEFAULT_TENANT).first()
        assert out.clicks == 5 and str(out.cost) == "1.2345679"
        rows = [tuple(r.get(n) for n in schema.fieldNames()) for r in (good, bad)]
        with pytest.raises(PySparkException):
            conform_feed(spark.createDataFrame(rows, schema), FEEDS["bing_ads"], DEFAULT_TENANT).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
