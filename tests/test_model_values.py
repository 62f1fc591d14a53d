"""Every column of the feeds, platform models and report gates, for rows small enough to work out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from adfold.plans import platforms, report
from adfold.plans.feeds import conformed, raw_schema

DAY, LOADED, NEXT = dt.date(2024, 3, 1), dt.datetime(2024, 3, 2, 8), dt.date(2024, 3, 2)
MARKET = dict(brand_name="fernleaf", campaign_name="Pets br | x", campaigntype="SB", targetingtype="Manual", impressions=100, clicks=7, cost=1.25,
              attributeddetailpageviewsclicks14d=5, attributedconversions14d=4, attributedsales14d=40.5, attributedordersnewtobrand14d=2,
              attributedsalesnewtobrand14d=20.0)
MARKET_FEED = dict(report_date=DAY, campaign_name="Pets br | x", insert_date=NEXT, impressions=100, clicks=7, cost=Decimal("1.25"),
                   attributeddetailpageviewsclicks14d=5, attributedconversions14d=4, attributedsales14d=Decimal("40.5"),
                   attributedordersnewtobrand14d=2, attributedsalesnewtobrand14d=Decimal("20"))

# feed: (raw row, conformed row, columns that make a row fall outside the feed, whether only closed days count)
FEEDS = {
    "amazon_campaigns": (
        dict(MARKET, channel_id="3729", channel_type="sponsored_ads"),
        dict(MARKET_FEED, campaigntype="SB", targetingtype="Manual", channel_type="sponsored_ads", _dw_connection="v_amazon_campaigns"),
        [dict(channel_id="3764"), dict(brand_name="Fernleaf"), dict(report_date=dt.date(2021, 10, 31))], False),
    "instacart_campaigns": (
        dict(MARKET, channel_id="3764", channel_type="instacart"), dict(MARKET_FEED, _dw_connection="v_instacart_campaigns"),
        [dict(channel_id="3729"), dict(channel_type="Instacart")], True),
    "bing_ads": (
        dict(campaign="c", ad_group="g", ad_id="9", device="Tablet", impressions=10, clicks=2, conversions=1, cost=0.5, revenue=3.25),
        dict(report_date=DAY, campaign="c", ad_group="g", device="Tablet", ad_id="9", _dw_connection="v_bing_ads", insert_date=NEXT, impressions=10,
             clicks=2, cost=Decimal("0.5"), conversions=1, revenue=Decimal("3.25")), [], True),
    "facebook_ads": (
        dict(campaign="c", ad_set="s", ad="a", device_platform="desktop", impressions=10, link_clicks=3, cost=0.1234567),
        dict(report_date=DAY, campaign="c", ad_set="s", ad="a", device_platform="desktop", _dw_connection="v_facebook_ads", insert_date=NEXT,
             impressions=10, clicks=3, cost=Decimal("0.1234567")), [], True),
    "facebook_conversions": (
        dict(campaign="c", ad_set="s", ad="a", conversion_name="offsite_conversion.fb_pixel_purchase", conversions=2.0, conversion_value=30.5),
        dict(report_date=DAY, campaign="c", ad_set="s", ad="a", _dw_connection="v_facebook_ad_standard_conversion", insert_date=NEXT,
             conversions=Decimal(2), conversion_value=Decimal("30.5")), [dict(conversion_name="page_view")], True),
    "facebook_regions": (
        dict(campaign="c", ad_set="s", ad="a", region="Texas"),
        dict(report_date=DAY, campaign="c", ad_set="s", ad="a", region="Texas", _dw_connection="v_facebook_ad_region", insert_date=NEXT), [], True),
    "ga_ecommerce": (
        dict(campaign="c", productname="Kit", devicecategory="mobile", medium="cpc", source="bing", uniquepurchases=2, itemrevenue=9.5, itemquantity=3.0),
        dict(date=DAY, campaign="c", productname="Kit", device="mobile", medium="cpc", source="bing", connection="Google Analytics Product",
             _dw_connection="v_ga_ecommerce_enhanced", insert_date=NEXT, uniquepurchases=2, itemrevenue=Decimal("9.5"), itemquantity=Decimal(3)), [], True),
    "ga_sessions": (
        dict(campaign="c", adgroup="g", source="bing", medium="cpc", adcontent="a", usertype="New Visitor", device="desktop", sessions=5, bounces=1,
             pageviews=9, transactions=2, transactionrevenue=70.25),
        dict(date=DAY, campaign="c", adgroup="g", source="bing", medium="cpc", adcontent="a", usertype="New Visitor", device="desktop",
             connection="Google Analytics Ad", _dw_connection="v_ga_session", insert_date=NEXT, sessions=5, bounces=1, pageviews=9, conversions_ga=2,
             revenue_ga=Decimal("70.25")), [], True),
    "google_product_conversions": (
        dict(campaign="c", ad_group="g", device="MOBILE", product_title="Kit", conversions=1.5, conversion_value=8.0),
        dict(report_date=DAY, campaign="c", ad_group="g", device="MOBILE", product_title="Kit", _dw_connection="v_google_product_conversions",
             insert_date=NEXT, conversions=Decimal("1.5"), conversion_value=Decimal(8)), [], True),
    "klaviyo_email": (
        dict(campaign_date=DAY, campaign_name="c", deliveries=50, clicks=4, conversions=1, bounces=2),
        dict(date=DAY, campaign_name="c", _dw_connection="v_klaviyo_email", deliveries=50, clicks=4, conversions=1, bounces=2), [], False),
    "tiktok_regions": (
        dict(campaign_name="c", ad_group_name="g", ad_name="a", ad_text="t", region="Utah"),
        dict(report_date=DAY, campaign_name="c", ad_group_name="g", ad_name="a", ad_creative="t", region="Utah", _dw_connection="v_tiktok_regions",
             insert_date=NEXT), [], True),
    "trade_desk_reports": (
        dict(campaign="c", ad_group="g", creative="x", partner_cost_adv_currency=1.5, advertiser_cost_adv_currency=2.5),
        dict(report_date=DAY, campaign="c", ad_group="g", creative="x", _dw_connection="v_trade_desk_reports", insert_date=NEXT,
             partner_cost_adv_currency=Decimal("1.5"), advertiser_cost_adv_currency=Decimal("2.5")), [], False),
    "walmart_products": (
        dict(brand_name="fernleaf", channel_type="walmart_seller", campaign_name="c", adgroup_name="g", product_title="Kit", impressions=8, clicks=1,
             attributedunitsordered14d=2, cost=0.5, attributedsales14d=12.0),
        dict(report_date=DAY, campaign_name="c", adgroup_name="g", product_title="Kit", _dw_connection="v_walmart_products", insert_date=NEXT,
             impressions=8, clicks=1, attributedunitsordered14d=2, cost=Decimal("0.5"), attributedsales14d=Decimal(12)),
        [dict(brand_name="other"), dict(channel_type="dsp")], True),
}


def raw(spark, feed, rows):
    """Rows of a feed's raw table; the tenant, day and load time are filled in."""
    schema = raw_schema(feed)
    known = {"client": "fernleaf", "report_date": DAY, "insert_date": LOADED}
    return spark.createDataFrame([tuple((known | r).get(c) for c in schema.fieldNames()) for r in rows], schema)


@pytest.mark.parametrize("feed", FEEDS)
def test_feed(spark, feed):
    row, want, outside, closed = FEEDS[feed]
    day = "campaign_date" if feed == "klaviyo_email" else "report_date"
    future = dict(row, **{day: dt.date(2025, 1, 1)})
    rows = [row, row, dict(row, client="other"), dict(row, client="Fernleaf"), *(row | o for o in outside), future]
    got = [r.asDict() for r in conformed(raw(spark, feed, rows), feed).collect()]
    date = next(c for c in want if want[c] == DAY)
    assert sorted(got, key=lambda r: r[date]) == [want, want] + [want | {date: dt.date(2025, 1, 1)}] * (not closed)


def model(spark, name, **feeds):
    """A platform's model over conformed feeds, as dictionaries without nulls."""
    platform = report.all_platforms_registry()[name]
    rows = {f: conformed(raw(spark, f, r), f) for f, r in feeds.items()}
    return [{k: v for k, v in r.asDict().items() if v is not None} for r in platforms.stage(platform.label(rows, report.DEFAULT_TENANT), platform).collect()]


MARKET_TOTALS = dict(pageviews=10, conversions_platform=8, conversions_ga=8, revenue_platform=81, revenue_ga=81, conversions_ntb=4, revenue_ntb=40,
                     impressions=200, clicks=14, spend=Decimal("2.5"))


def test_amazon_model(spark):
    row = FEEDS["amazon_campaigns"][0]
    brand, product = model(spark, "amazon", amazon_campaigns=[row, row]), model(
        spark, "amazon", amazon_campaigns=[dict(row, campaign_name="kit nb | y", campaigntype="SP", targetingtype="Auto")])
    labels = dict(date=DAY, channel="Marketplaces", connection="Amazon", _dw_connection="v_amazon_campaigns", insert_date=NEXT)
    assert brand == [labels | MARKET_TOTALS | dict(
        campaign="Pets br | x", product="Bravery Bandages Peculiar Pets", product_category="Unknown", campaign_branded="Brand", tactic="AmazonManualBrand",
        engine="AmazonSB", conv_ntb=8, rev_ntb=81)]
    assert {k: product[0].get(k) for k in ("product", "product_category", "campaign_branded", "tactic", "engine", "conv_ntb", "rev_ntb")} == dict(
        product="Kits", product_category="Kits", campaign_branded="Nonbrand", tactic="AmazonAutoNonbrand", engine="AmazonSP", conv_ntb=None, rev_ntb=None)


def test_instacart_model(spark):
    row = FEEDS["instacart_campaigns"][0]
    assert model(spark, "instacart", instacart_campaigns=[row, row]) == [MARKET_TOTALS | dict(
        date=DAY, campaign="Pets br | x", product="Bravery Bandages Peculiar Pets", product_category="Unknown", tactic="Instacart", engine="Instacart",
        channel="Marketplaces", connection="Instacart", _dw_connection="v_instacart_campaigns", insert_date=NEXT)]


def test_bing_model(spark):
    row = dict(FEEDS["bing_ads"][0], campaign="Refills_Nonbrand", device="Smartphone")
    assert model(spark, "bing", bing_ads=[row, row]) == [dict(
        date=DAY, channel="Search", engine="Bing", connection="v_bing_ads", campaign="Refills_Nonbrand", _dw_connection="v_bing_ads",
        campaign_branded="Nonbrand", ad_group="g", ad_creative="9", device="Mobile", product="Refills", tactic="Bing Search Nonbrand",
        product_category="Refills", insert_date=NEXT, impressions=20, clicks=4, spend=1, conversions_platform=2, revenue_platform=Decimal("6.5"))]


def test_facebook_model(spark):
    ads, conversions, regions = (dict(FEEDS[f][0], campaign="US Prospecting", ad="new kit") for f in ("facebook_ads", "facebook_conversions", "facebook_regions"))
    labels = dict(date=DAY, campaign="US Prospecting", ad_group="s", ad="new kit", ad_creative="new kit", connection="v_facebook_ads", engine="Facebook",
                  product_category="Kits", channel="Social", tactic="Facebook Prospecting", campaign_branded="Unknown", insert_date=NEXT)
    got = {r["_dw_connection"]: r for r in model(spark, "facebook", facebook_ads=[ads, ads], facebook_conversions=[conversions], facebook_regions=[regions])}
    assert got["v_facebook_ads"] == labels | dict(_dw_connection="v_facebook_ads", device="Desktop", impressions=20, clicks=6, spend=Decimal("0.2469134"))
    assert got["v_facebook_ad_standard_conversion"] == labels | dict(
        _dw_connection="v_facebook_ad_standard_conversion", conversions_platform=2, revenue_platform=Decimal("30.5"))
    assert got["v_facebook_ad_region"] == labels | dict(_dw_connection="v_facebook_ad_region", state="Texas")


def test_analytics_model(spark):
    new = dict(FEEDS["ga_sessions"][0], campaign="x_brand")
    rows = [new, dict(new, usertype="Returning Visitor"), dict(new, source="news", medium="referral")]
    assert model(spark, "analytics", ga_sessions=rows) == [dict(
        date=DAY, connection="Google Analytics Ad", engine="Bing", tactic="Bing Search Brand", campaign_branded="Brand", channel="Search", device="Desktop",
        campaign="x_brand", product_category="Unknown", ad_group="g", utm_campaign="x_brand", utm_medium="cpc", utm_source="bing", utm_content="a",
        _dw_connection="v_ga_session", insert_date=NEXT, conversions_ntb=2, revenue_ntb=Decimal("70.25"), new_user_sessions=5, sessions=10, bounces=2,
        pageviews=18, conversions_ga=4, revenue_ga=Decimal("140.5"))]


def test_email_retail_and_programmatic_models(spark):
    email = FEEDS["klaviyo_email"][0]
    assert model(spark, "klaviyo", klaviyo_email=[email, email]) == [dict(
        date=DAY, campaign="c", _dw_connection="v_klaviyo_email", engine="Klaviyo", channel="Email", campaign_branded="Brand", connection="Klaviyo",
        impressions=100, clicks=8, conversions_platform=2, bounces=4)]
    retail = dict(FEEDS["walmart_products"][0], campaign_name="us_Kits_q1")
    assert model(spark, "walmart", walmart_products=[retail, retail]) == [dict(
        date=DAY, campaign="us_Kits_q1", product_category="Kits", channel="Marketplaces", engine="Walmart", connection="Walmart", ad_group="g", product="Kit",
        _dw_connection="v_walmart_products", insert_date=NEXT, impressions=16, clicks=2, spend=1, conversions_platform=4, conversions_ga=4,
        revenue_platform=24, revenue_ga=24)]
    desk = dict(FEEDS["trade_desk_reports"][0], campaign="a_b_c_d_e_Prospect_g")
    assert model(spark, "trade_desk", trade_desk_reports=[desk, desk]) == [dict(
        date=DAY, connection="TTD", _dw_connection="v_trade_desk_reports", channel="Programmatic", engine="TTD", campaign_branded="Brand", ad_creative="x",
        ad_group="g", campaign="a_b_c_d_e_Prospect_g", tactic="Prospect", insert_date=NEXT, spend=3, revenue_platform=5)]


def test_unknown_labels_pacing_and_cost_gates(spark):
    fields = ("date date, engine string, connection string, tactic string, channel string, campaign string, device string, insert_date date, spend decimal(18,7),"
              " clicks decimal(18,7), sessions bigint, conversions_platform decimal(18,7), revenue_platform decimal(18,7)")
    early = dt.date(2022, 1, 1)
    rows = [(DAY, "Bing", "ads", "Bing Search Brand", "Search", "", None, NEXT, 2, 5, None, None, None),
            (DAY, "Bing", "ads", "Bing Search Brand", "Search", None, None, DAY, 1, 1, None, 0, None),
            (early, "Bing", "web", None, None, "c", "", NEXT, None, None, 3, None, None),  # opens the engine's gate for all days
            (DAY, "Meta", "social", "t", "Social", "c", "d", NEXT, 4, 6, 0, 2, 0),
            (DAY, None, None, "", None, "c", "d", NEXT, 7, 8, None, 9, 9)]
    stacked = report.to_fact_shape(spark.createDataFrame([tuple(Decimal(v) if i in (8, 9, 11, 12) and v is not None else v for i, v in enumerate(r)) for r in rows], fields))
    got = {(r.date, r.engine): r for r in report.enrich(stacked).collect()}
    assert len(got) == 4
    names = ("tactic_pacing", "tactic", "campaign", "device", "connection", "insert_date", "spend", "spend1000", "spend_ga", "spend_conv", "spend_rev", "clicks_ga", "clicks_conv")

    def values(*key):
        return tuple(got[key][n] for n in names)

    assert values(DAY, "Bing") == ("Search Bing", "Bing Search Brand", "Unknown", "Unknown", "ads", NEXT, 3, 3000, 3, None, None, 6, None)
    assert values(early, "Bing") == ("Bing", "Unknown", "c", "", "web", NEXT, *(None,) * 7)
    assert values(DAY, "Meta") == ("Meta", "t", "c", "d", "social", NEXT, 4, 4000, None, 4, None, None, 6)
    assert values(DAY, "Unknown") == (None, "Unknown", "c", "d", None, NEXT, 7, 7000, None, 7, 7, None, 8)


def test_readers_of_the_report(spark, tmp_path):
    row = dict(FEEDS["bing_ads"][0], campaign="kit_brand")
    rows = [row, dict(row, report_date=dt.date(2024, 3, 20), clicks=5), dict(row, report_date=dt.date(2024, 7, 1)), dict(row, client="other")]
    raw(spark, "bing_ads", rows).write.parquet(f"{tmp_path}/search_ads.parquet")
    root, half, third = str(tmp_path), Decimal("0.5"), dt.date(2024, 3, 20)
    # no web sessions: costs that need them stay hidden
    period = sorted(map(tuple, report.report_for_period(spark, root).collect()))
    assert period == [(day, "Search Bing", half, None, half, half, clicks, None, clicks, 10, None, "Bing", "v_bing_ads", "kit_brand") for day, clicks in ((DAY, 2), (third, 5))]
    daily = {r.date: tuple(r)[1:] for r in report.pacing_daily_totals(spark, root).collect()}
    assert daily[third] == ("Search Bing", "Search", half, 10, 5, None, 1, Decimal("3.25"), None, half) and len(daily) == 3
    monthly = {r.month: tuple(r)[1:] for r in report.report_by_month(spark, root).collect()}
    assert monthly == {DAY: ("Bing", "Search", "Search Bing", 1, 20, 7, None, 2, Decimal("6.5"), None, 1, 1),
                       dt.date(2024, 7, 1): ("Bing", "Search", "Search Bing", half, 10, 2, None, 1, Decimal("3.25"), None, half, half)}
    totals = {(r["scope"], r["value"]): tuple(r)[2:] for r in report.coverage_totals(spark, root).collect()}
    assert totals == {("engine", "Bing"): (None, None, False), ("connection", "v_bing_ads"): (3, Decimal("9.75"), True)}
    assert report.all_feeds_report(spark, root, out_root=str(tmp_path / "out")).count() == 3


def test_social_outcomes_and_web_purchases(spark, tmp_path):
    ads, sessions = FEEDS["facebook_ads"][0], dict(FEEDS["ga_sessions"][0], campaign="x_brand")
    raw(spark, "facebook_ads", [ads]).write.parquet(f"{tmp_path}/social_ads.parquet")
    raw(spark, "ga_sessions", [sessions]).write.parquet(f"{tmp_path}/web_sessions.parquet")
    landed = [("social_conversions", "facebook_conversions", {}), ("social_regions", "facebook_regions", {}), ("web_purchases", "ga_ecommerce", {"campaign": "x_brand"})]
    rows = None
    for name, feed, more in landed:
        part = raw(spark, feed, [FEEDS[feed][0] | more]).selectExpr(f"'{name}' AS feed", "*")
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    rows.write.parquet(f"{tmp_path}/platform_feeds.parquet")
    social = {r._dw_connection: r for r in platforms.social_ads_outcomes(spark, str(tmp_path)).collect()}
    assert len(social) == 3 and social["v_facebook_ads"].spend == Decimal("0.1234567") and social["v_facebook_ad_region"].state == "Texas"
    bought = social["v_facebook_ad_standard_conversion"]
    assert (bought.conversions_platform, bought.revenue_platform, bought.spend) == (2, Decimal("30.5"), None)
    web = {r.connection: r for r in platforms.web_purchase_attribution(spark, str(tmp_path)).collect()}
    product = web["Google Analytics Product"]
    assert (product.engine, product.tactic, product.product, product.product_category, product.device) == ("Bing", "Bing Search Brand", "Kit", "Kits", "Mobile")
    assert (product.unique_purchases, product.product_revenue, product.item_quantity) == (2, Decimal("9.5"), 3)
    assert web["Google Analytics Ad"].sessions == 5 and len(web) == 2
