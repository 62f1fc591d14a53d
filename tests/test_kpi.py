import datetime as dt
from decimal import Decimal

import pytest

from adfold.operators import kpi

D = dt.date(2024, 1, 1)
KEYS = "date date, source string, platform_source string, account_id string, account_name string, " \
       "platform string, platform_id string, channel string, channel_id string, surface string, " \
       "surface_id string, campaign_id string, campaign_name string, ad_group_id string, ad_group_name string, " \
       "ad_id string, ad_name string, funnel_stage string"


def _row(camp, ag, ad, seg):
    return (D, "s", "ps", "a", "A", "p", "pid", "c", "cid", "sf", "sfid", camp, camp, ag, ag, ad, ad, seg)


@pytest.fixture(scope="module")
def inputs(spark):
    delivery = spark.createDataFrame(
        [_row("c1", "g1", "x1", "Brand") + (10, 1, Decimal("1.5")),
         _row("c1", "g2", "x2", "Brand") + (5, None, Decimal("2.0")),
         _row("c2", "g1", "x1", None) + (1, 1, None)],
        KEYS + ", impressions long, clicks long, spend decimal(14,7)")
    platform = spark.createDataFrame(
        [_row("c1", "g1", "x1", "Brand") + (2, Decimal("20"))],
        KEYS + ", platform__purchase__volume long, platform__purchase__revenue decimal(14,7)")
    analytics = spark.createDataFrame(
        [_row("c1", "g2", "x2", "Brand") + (3, Decimal("30")), _row("c3", None, None, None) + (None, None)],
        KEYS + ", sot__ga__purchase__volume long, sot__ga__purchase__revenue decimal(14,7)")
    return delivery, platform, analytics


@pytest.mark.parametrize("level", ["campaign", "ad_group", "ad"])
def test_rollup_matches_brute_force(spark, inputs, level):
    out = kpi.kpi_rollup(*inputs, level, [" Funnel Stage "], ["Purchase"], [("ga", "Purchase")])
    keys = list(kpi.SHARED_KEYS + kpi.LEVEL_KEYS[level]) + ["funnel_stage"]
    metrics = ["impressions", "clicks", "spend", "platform__purchase__volume", "platform__purchase__revenue",
               "sot__ga__purchase__volume", "sot__ga__purchase__revenue"]
    assert out.columns == keys + metrics
    exp = {}
    for df in inputs:
        for r in df.collect():
            k = tuple(r[c] for c in keys)
            exp.setdefault(k, [None] * len(metrics))
            for i, m in enumerate(metrics):
                v = r[m] if m in df.columns else None
                if v is not None:
                    exp[k][i] = v if exp[k][i] is None else exp[k][i] + v
    got = {tuple(r[c] for c in keys): [r[m] for m in metrics] for r in out.collect()}
    assert got == exp


def test_unknown_level_is_rejected(spark, inputs):
    with pytest.raises(ValueError):
        kpi.kpi_rollup(*inputs, "keyword")


def test_slug():
    assert kpi.slug(" Funnel Stage ") == "funnel_stage"
