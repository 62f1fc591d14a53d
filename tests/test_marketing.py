from adfold.plans import feeds, platforms, report
from tests.oracle import assert_same


def test_source_freshness_matches_sql(spark, table_set):
    assert_same(report.source_freshness(spark, table_set), report.SOURCE_FRESHNESS_SQL, table_set)


def test_report_spend_equals_feed_cost_and_rerun_is_stable(spark, sf):
    from pyspark.sql import functions as F
    rep = report.cross_channel_report(spark, sf)
    total = rep.agg(F.sum("spend")).first()[0]
    cost = sum(feeds.read_feed(spark, sf, f).agg(F.sum("cost")).first()[0] or 0
               for f in ("amazon_campaigns", "instacart_campaigns", "bing_ads", "facebook_ads"))
    assert total == cost
    again = report.cross_channel_report(spark, sf)
    key = [c for c in report.REPORT_COLUMNS]
    assert sorted(map(tuple, rep.select(*key).collect()), key=repr) == \
        sorted(map(tuple, again.select(*key).collect()), key=repr)


def test_metric_totals_are_conserved_from_platforms_to_fact(spark, sf):
    from pyspark.sql import functions as F
    fact = report.all_platforms(spark, sf)
    enriched = report.enrich_fact(spark, sf)
    for m in ("spend", "sessions", "impressions", "revenue_ga", "conv_ntb"):
        stages = 0
        for name in ("amazon", "instacart", "bing", "facebook", "analytics"):
            df = platforms.stage_job(spark, sf, name)
            if m in df.columns:
                stages += df.agg(F.sum(m)).first()[0] or 0
        assert fact.agg(F.sum(m)).first()[0] == stages == enriched.agg(F.sum(m)).first()[0]
