"""Re-delivered lines, cohorts, media mix and search share on small tables worked out by hand."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from adfold.plans import cohorts, partners, redelivery
from adfold.plans.media_mix import media_mix

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def test_redelivered_lines(spark):
    rows = [(1, "fernleaf", D1, 10.12345675, None), (1, "fernleaf", D1, 10.12345675, None), (1, "fernleaf", D1, 10.12345675, None),
            (2, "fernleaf", D1, None, 2.5), (3, "fernleaf", D1, None, None), (3, "fernleaf", D1, None, None),
            (4, "fernleaf", D2, None, None), (4, "fernleaf", D2, None, None), (5, "fernleaf", None, 1.0, 9.0), (6, "Fernleaf", D1, 99.0, None)]
    raw = spark.createDataFrame(rows, "row_id long, client string, report_date date, cost double, spend double")
    got = {(r.source, r.report_date): tuple(r)[2:] for r in redelivery.redelivery_impact(redelivery.delivered_lines(raw, "ads")).collect()}
    assert got == {("ads", D1): (6, 3, Decimal("32.8703704"), Decimal("20.2469136")), ("ads", D2): (2, 1, None, None),
                   ("ads", None): (1, 0, Decimal("1"), Decimal("0"))}


def test_one_more_copy_raises_the_surplus_by_one(spark, table_set):
    before = redelivery.redelivery_impact_job(spark, table_set)
    raw = spark.read.parquet(f"{table_set}/social_ads.parquet").where("client = 'fernleaf' AND cost IS NOT NULL")
    line = raw.sort("row_id").limit(1)
    lines = redelivery.delivered_lines(spark.read.parquet(f"{table_set}/social_ads.parquet").union(line), "social_ads")
    after = redelivery.redelivery_impact(lines)
    old, new = ({(r.source, r.report_date): r for r in df.where("source = 'social_ads'").collect()} for df in (before, after))
    (changed,) = [k for k in new if new[k] != old[k]]
    assert new[changed].surplus_lines == old[changed].surplus_lines + 1
    assert new[changed].surplus_cost - old[changed].surplus_cost == new[changed].cost - old[changed].cost
    assert before.select("source").distinct().count() > 20


def test_cohorts(spark):
    purchases = spark.createDataFrame(
        [(1, 7, dt.date(2023, 11, 5), Decimal(10)), (2, 7, dt.date(2023, 11, 30), None), (3, 7, dt.date(2024, 1, 1), Decimal(5)),
         (4, 8, dt.date(2023, 11, 9), Decimal(1)), (5, 9, dt.date(2024, 2, 1), Decimal(3)), (6, None, D1, Decimal(99)), (7, 8, None, Decimal(99))],
        "order_id long, customer_id long, order_date date, total_amount decimal(18,2)")
    refunds = spark.createDataFrame(
        [(1, 7, dt.date(2023, 12, 1), Decimal(4)), (2, 9, dt.date(2023, 12, 31), Decimal(2)), (3, 55, D1, Decimal(99)), (4, 7, dt.date(2024, 1, 2), None)],
        "refund_id long, customer_id long, refund_date date, refund_amount decimal(18,2)")
    nov, feb = dt.date(2023, 11, 1), dt.date(2024, 2, 1)
    got = sorted(map(tuple, cohorts.customer_cohorts(purchases, refunds).collect()))
    assert got == [(nov, 0, 2, 2, 1.0, 3, 11, 0, 11), (nov, 1, 2, 0, 0.0, 0, 0, 4, -4), (nov, 2, 2, 1, 0.5, 1, 5, 0, 5),
                   (feb, -2, 1, 0, 0.0, 0, 0, 2, -2), (feb, 0, 1, 1, 1.0, 1, 3, 0, 3)]


def test_cohort_laws(spark, table_set):
    rows = cohorts.customer_cohorts_job(spark, table_set).collect()
    kept = spark.read.parquet(f"{table_set}/purchases.parquet").where("customer_id IS NOT NULL AND order_date IS NOT NULL").count()
    assert sum(r.orders for r in rows) == kept and all(r.retention == 1 for r in rows if r.months_since == 0)


REPORT = "date date, engine string, spend decimal(28,7), revenue_ga decimal(28,7)"


def weekly_report():
    rng = np.random.default_rng(3)
    first = dt.date(2024, 1, 3)  # a Wednesday
    rows = [(first + dt.timedelta(days=int(d)), str(e), Decimal(int(s)), Decimal(int(r)))
            for d, e, s, r in zip(rng.integers(0, 180, 300), rng.choice(["Google", "Bing", "Meta"], 300), rng.integers(0, 90, 300), rng.integers(0, 500, 300))
            if not 40 < d < 60]  # leaves weeks without rows
    return [*rows, (first, "Google", None, None), (None, "Bing", Decimal(9), Decimal(9)), (first, "Free", Decimal(0), Decimal(50)), (first, None, Decimal(3), None)]


def by_hand(rows):
    """The same fit from a dense table of weeks, solved as least squares with rows added for the penalty."""
    rows = [r for r in rows if r[0]]
    weeks = [(r[0] - dt.timedelta(days=r[0].weekday())).toordinal() // 7 for r in rows]
    y, spend = np.zeros(max(weeks) - min(weeks) + 1), {}
    for week, (_, engine, cost, revenue) in zip(weeks, rows):
        y[week - min(weeks)] += float(revenue or 0)
        spend.setdefault(engine, np.zeros(len(y)))[week - min(weeks)] += float(cost or 0)
    spend = {e: x for e, x in spend.items() if x.std() > 0}
    x = np.array([*spend.values()]).T
    z, centred = (x - x.mean(0)) / x.std(0), y - y.mean()
    b = np.linalg.lstsq(np.vstack([z, np.eye(len(spend))]), np.append(centred, np.zeros(len(spend))), rcond=None)[0]
    r2 = 1 - ((centred - z @ b) ** 2).sum() / (centred ** 2).sum()
    return {e: (x[:, i].sum(), b[i] / x[:, i].std(), b[i] / x[:, i].std() * x[:, i].sum(), r2) for i, e in enumerate(spend)}


def test_media_mix_equals_least_squares(spark):
    rows = weekly_report()
    got = {r.engine: (float(r.spend), *r[2:]) for r in media_mix(spark.createDataFrame(rows, REPORT).repartition(3)).collect()}
    want = by_hand(rows)
    assert set(got) == set(want) == {"Google", "Bing", "Meta", None}
    for engine, values in want.items():
        assert got[engine] == pytest.approx(values, rel=1e-9)


def test_media_mix_laws(spark):
    report = spark.createDataFrame(weekly_report(), REPORT)
    once, twice = ({r.engine: r for r in media_mix(df).collect()} for df in (
        report, report.withColumn("revenue_ga", (F.col("revenue_ga") * 2).cast("decimal(28,7)"))))
    assert all(twice[e].coefficient == pytest.approx(2 * once[e].coefficient) for e in once)
    flat = media_mix(report.withColumn("revenue_ga", F.lit(None).cast("decimal(28,7)"))).collect()
    assert {(r.coefficient, r.r_squared) for r in flat} == {(0.0, None)}
    assert media_mix(report.limit(0)).count() == 0
    assert media_mix(report.where("engine = 'Free'")).count() == 0


def test_search_share_is_weighted_by_what_could_be_won(spark, tmp_path):
    schema = ("row_id long, feed string, client string, report_date date, insert_date timestamp_ntz, campaign string, campaign_id string, ad_group string,"
              " device string, impressions long, clicks long, search_impression_share double, cost double, conversions double, conversion_value double,"
              " campaign_type string")
    t = dt.datetime(2024, 4, 1)

    def group(campaign, day, impressions, share, client="fernleaf"):
        return (1, "paid_ad_groups", client, day, t, "c", campaign, "g", "MOBILE", impressions, 0, share, 0.0, 0.0, 0.0, None)

    def kind(campaign, name):
        return (2, "paid_campaigns", "fernleaf", D1, t, "c", campaign, None, "MOBILE", 0, 0, None, 0.0, 0.0, 0.0, name)

    rows = [group("1", D1, 100, 0.5), group("1", D2, 10, 0.1), group("1", D2, 7, None), group("1", D2, 5, 0.0), group("1", D1, None, 0.5),
            group("1", dt.date(2024, 4, 1), 3, None), group("1", dt.date(2025, 1, 1), 9, 0.5), group("1", None, 9, 0.5), group("1", D1, 9, 0.5, "other"),
            group("2", D1, 9, 0.5), group("3", D1, 4, 0.5), group("4", D1, None, 0.5),
            kind("1", "Search"), kind("1", "Search"), kind("2", "SHOPPING"), kind("3", "Search"), kind("3", "search"), kind("4", "video"), kind("5", None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/platform_feeds.parquet")
    got = sorted(map(lambda r: (r.month, r.campaign_id, *r[2:]), partners.search_share_by_month(spark, str(tmp_path)).collect()))
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    assert got == [(march, "1", 122, 110, 300.0, 110 / 300), (march, "3", 8, 8, 16.0, 0.5), (march, "4", 0, 0, 0.0, None), (april, "1", 3, 0, None, None)]
