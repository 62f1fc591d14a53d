"""Partner platform models on small hand-built raw tables."""

import datetime as dt
from decimal import Decimal

import pytest

from adfold.plans import partners, report
from adfold.plans.feeds import FEEDS

D = dt.date(2024, 3, 1)
T = dt.datetime(2024, 3, 2, 8)


def _write(spark, root, feed, rows):
    schema = FEEDS[feed].raw_schema()
    names = schema.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    spark.createDataFrame(data, schema).write.parquet(f"{root}/{FEEDS[feed].table}.parquet")


def _base(**kw):
    row = {"client": "fernleaf", "report_date": D, "insert_date": T}
    row.update(kw)
    return row


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    r = str(tmp_path_factory.mktemp("partners"))
    _write(spark, r, "sprout_daily", [
        _base(profile="p", post_link_clicks=3, other_post_clicks=None, impressions=10),
        _base(profile="p", post_link_clicks=1, other_post_clicks=2, impressions=5),
        _base(client="other", profile="p", post_link_clicks=100, other_post_clicks=100)])
    _write(spark, r, "sizmek_daily", [
        _base(site_name="Healthline Media", placement_name="otccampaign_banner", campaign_name="c", ad_name="a",
              impressions_net=1000.0, clicks_net=3.0),
        _base(site_name="Healthline Media", placement_name="otccampaign_addedvalue", campaign_name="c",
              ad_name="a", impressions_net=500.0),
        _base(site_name="Spotify", placement_name="otccampaign_banner", campaign_name="c", ad_name="a",
              impressions_net=7.0),
        _base(site_name=None, placement_name="x", campaign_name="c", ad_name="a", impressions_net=9.0)])
    _write(spark, r, "tiktok_ads", [
        _base(campaign_name="x_y_z_Brand_q_Prospect", ad_group_name="g", ad_name="a", ad_text="t",
              impression=10, click=1, cost=2.5),
        _base(campaign_name="a_b", ad_group_name="g", ad_name="a", ad_text="t", impression=1)])
    _write(spark, r, "tiktok_conversions", [
        _base(campaign_name="x_y_z_Brand_q_Prospect", ad_group_name="g", ad_name="a", ad_text="t",
              conversion_name="total complete payment", conversions=4, conversion_value=9.0),
        _base(campaign_name="x_y_z_Brand_q_Prospect", ad_group_name="g", ad_name="a", ad_text="t",
              conversion_name="total complete payment value", conversions=1, conversion_value=40.0)])
    _write(spark, r, "triplelift_reporting", [_base(publisher="pub", views=10), _base(publisher="pub", views=3)])
    _write(spark, r, "dotdash_brand", [
        _base(custom_content="c1", pageviews_custom_brand_review=5, spend_custom_brand_review=1.0,
              spend_personalized_prepared_quiz=None, spend_road_trip_essentials=2.0)])
    _write(spark, r, "dotdash_campaign", [
        _base(order="c1", creative="ad1", ad_server_impressions=100, ad_server_clicks=2, ad_server_revenue=None),
        _base(order="c1", creative="ad1", ad_server_impressions=50, ad_server_clicks=1, ad_server_revenue=3.0)])
    _write(spark, r, "google_ad_groups", [
        _base(campaign="x_Brand", campaign_id="1", ad_group="g", device="MOBILE", impressions=100,
              search_impression_share=0.5, cost=1.0, clicks=1),
        _base(campaign="x_Brand", campaign_id="1", ad_group="g", device="MOBILE", impressions=40,
              search_impression_share=None, cost=1.0, clicks=1),
        _base(campaign="zero", campaign_id="3", ad_group="g", device="DESKTOP", impressions=10,
              search_impression_share=0.0),
        _base(campaign="shop", campaign_id="2", ad_group="g", device="TABLET", impressions=5)])
    _write(spark, r, "google_campaigns", [
        _base(campaign="x_Brand", campaign_id="1", campaign_type="SEARCH", device="MOBILE", impressions=1),
        _base(campaign="zero", campaign_id="3", campaign_type="SEARCH", device="MOBILE"),
        _base(campaign="zero", campaign_id="3", campaign_type="VIDEO", device="MOBILE"),
        _base(campaign="shop", campaign_id="2", campaign_type="SHOPPING", device="MOBILE", impressions=8),
        _base(campaign="my pmax_nonbrand", campaign_id="4", campaign_type="SHOPPING", device="MOBILE",
              impressions=6)])
    _write(spark, r, "google_products", [
        _base(campaign_name="shop", ad_group_name="g", device="Computer", product_title="Kit", impressions=3)])
    return r


def test_sprout_click_parts(spark, root):
    row = partners.partner_stage(spark, root, "sprout").first()
    assert row.clicks == 3 and row.link_clicks == 4 and row.impressions == 15


def test_sizmek_rate_card_and_dropped_rows(spark, root):
    rows = partners.partner_stage(spark, root, "sizmek").collect()
    assert {r.engine for r in rows} == {"Healthline"}
    spend = {r.ad_creative: r.spend for r in rows}
    assert spend == {"otccampaign_banner": Decimal("11.0000000"), "otccampaign_addedvalue": None}


def test_tiktok_tokens_and_conversions(spark, root):
    from pyspark.sql import functions as F
    stage = partners.partner_stage(spark, root, "tiktok")
    # each feed keeps its own source name, so ads and conversions are separate rows
    rows = {r.campaign: r for r in stage.groupBy("campaign", "tactic", "campaign_branded").agg(
        *[F.sum(m).alias(m) for m in ("conversions_platform", "revenue_platform", "impressions", "spend")]
    ).collect()}
    a = rows["x_y_z_Brand_q_Prospect"]
    assert a.tactic == "prospect" and a.campaign_branded == "Brand"
    assert a.conversions_platform == 4 and a.revenue_platform == Decimal("40.0000000")
    assert a.impressions == 10 and a.spend == Decimal("2.5000000")
    b = rows["a_b"]
    assert b.tactic == "" and b.campaign_branded is None


def test_triplelift_flat_rate(spark, root):
    assert partners.partner_stage(spark, root, "triplelift").first().spend == Decimal("5.8500000")


def test_dotdash_spend_is_fees_plus_revenue(spark, root):
    row = partners.partner_stage(spark, root, "dotdash").where("ad = 'ad1'").first()
    assert row.spend == Decimal("3.0000000") and row.impressions == 150
    brand = partners.partner_stage(spark, root, "dotdash").where("ad is null").first()
    assert brand.spend == Decimal("3.0000000") and brand.pageviews == 5


def test_google_search_impression_share(spark, root):
    rows = {r.campaign: r for r in partners.google_search_stage(spark, root).collect()}
    a = rows["x_Brand"]
    assert a.eligible_impressions == Decimal("200.0000000")
    assert a.impressions_for_calc_use_only == Decimal("100.0000000") and a.impressions == 140
    # a share of zero counts as missing; an id with two non-shopping types counts twice
    z = rows["zero"]
    assert z.eligible_impressions is None and z.impressions_for_calc_use_only == 0 and z.impressions == 20
    assert "shop" not in rows


def test_google_shopping_keeps_pmax_campaign_rows(spark, root):
    rows = partners.google_shopping_stage(spark, root).collect()
    assert sorted((r.campaign, r.impressions) for r in rows) == [("my pmax_nonbrand", 6), ("shop", 3)]


def test_google_ads_labels(spark, root):
    rows = {(r.connection, r.campaign): r for r in partners.partner_stage(spark, root, "google_ads").collect()}
    s = rows[("Google Ads Search", "x_Brand")]
    assert (s.channel, s.device, s.tactic, s.campaign_branded) == ("Search", "Mobile", "Google Search Brand", "Brand")
    p = rows[("Google Ads Shopping", "my pmax_nonbrand")]
    assert p.tactic == "Google PMax Nonbrand"
    k = rows[("Google Ads Shopping", "shop")]
    assert (k.product_category, k.device) == ("Kits", "Desktop")


def test_partner_rows_reach_the_report(spark, root):
    fact = report.canonical_fact(report.stacked_rows(spark, root))
    engines = {r.engine for r in fact.select("engine").distinct().collect()}
    assert {"Sprout", "Healthline", "TikTok", "Triplelift", "Dotdash", "Google"} <= engines
    spend = sum((r.spend or 0) for r in fact.collect())
    assert spend == Decimal("11") + Decimal("2.5") + Decimal("5.85") + Decimal("6") + Decimal("2")


def test_programmatic_rollup(spark, root):
    rows = partners.programmatic_rollup(spark, root).collect()
    assert {r.engine for r in rows} == {"Dotdash", "Triplelift"}
    assert all(r.clicks_ga == r.clicks for r in rows)


def test_feeds_without_a_date_filter_keep_rows_without_a_date(spark, tmp_path):
    rows = [_base(day=D, message_name="m", delivered=10), _base(day=None, message_name="m", delivered=7)]
    _write(spark, str(tmp_path), "attentive_sms", rows)
    _write(spark, str(tmp_path), "triplelift_reporting", [_base(report_date=None, publisher="p", views=5)])
    assert {r.date: r.impressions for r in partners.stage_attentive(spark, str(tmp_path)).collect()} == {D: 10, None: 7}
    (row,) = partners.programmatic_rollup(spark, str(tmp_path)).where("spend > 0").collect()
    assert row.date is None and row.spend == 5 * partners.RATE_PER_VIEW


def test_every_platform_feed_present_is_in_the_rollup(spark, tmp_path):
    _write(spark, str(tmp_path), "target_campaigns", [_base(campaign="c", impressions=4, clicks=1, units=2, spend=1.25, sales=3.5)])
    _write(spark, str(tmp_path), "google_ad_groups", [_base(campaign="c", campaign_id="1", impressions=3)])
    (row,) = report.platform_rollup(spark, str(tmp_path)).collect()
    assert (row.engine, row.impressions, row.clicks, row.spend) == ("Target", 4, 1, Decimal("1.2500000"))


def test_feeds_that_share_a_table(spark, tmp_path):
    schema = ("feed string, client string, report_date date, insert_date timestamp_ntz, campaign string, impressions long, clicks long,"
              " units long, spend double, sales double, line_item string, creative string, ad_server_impressions long,"
              " ad_server_clicks long")
    rows = [("retailer_campaigns", "fernleaf", D, T, "c", 4, 1, 2, 1.25, 3.5, None, None, None, None),
            ("audio_ads", "fernleaf", D, T, "s", None, None, None, 2.5, None, "l", "x", 9, 3),
            ("audio_ads", "other", D, T, "s", None, None, None, 2.5, None, "l", "x", 9, 3)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/partner_feeds.parquet")
    (target,), (spotify,) = (f(spark, str(tmp_path)).collect() for f in (partners.stage_target, partners.stage_spotify))
    assert (target.campaign, target.impressions, target.spend) == ("c", 4, Decimal("1.2500000"))
    assert (spotify.campaign, spotify.ad_group, spotify.impressions, spotify.spend) == ("s", "l", 9, Decimal("2.5000000"))


def test_the_rollup_of_all_feeds_has_every_platform_model(spark, sf):
    engines = {r.engine for r in report.all_feeds_rollup(spark, sf).select("engine").distinct().collect()}
    few = {r.engine for r in report.platform_rollup(spark, sf).select("engine").distinct().collect()}
    models = (partners.stage_google_ads, partners.stage_walmart, partners.stage_sprout, partners.stage_target, partners.stage_attentive)
    added = [{r.engine for r in f(spark, sf).select("engine").distinct().collect()} for f in models]
    assert all(added) and engines == few.union(*added) and engines > few
