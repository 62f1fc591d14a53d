from decimal import Decimal

from adfold.operators import audit
from adfold.plans import audits


def test_audit_against_itself_shows_no_difference(spark, sf):
    _, prod = audits.session_pair(spark, sf)
    out = audit.audit_long(prod, prod, audits.SESSION_DIMS, audits.SESSION_METRICS)
    assert out.where("has_difference").count() == 0
    assert out.where("dev_segment_value is null or prod_segment_value is null").count() == 0


def test_hand_cases(spark):
    schema = "seg string, m decimal(14,7)"
    dev = spark.createDataFrame([("a", Decimal("90")), ("only_dev", Decimal("5")), (None, Decimal("1"))], schema)
    prod = spark.createDataFrame([("a", Decimal("100")), ("only_prod", Decimal("5")), ("NULL", Decimal("1"))],
                                 schema)
    got = {(r.dev_segment_value, r.prod_segment_value): r for r in
           audit.audit_long(dev, prod, ["seg"], ["m"]).collect()}
    a = got[("a", "a")]
    assert a.has_difference and a.prod_vs_dev_diff == Decimal("10.00") and a.prod_vs_dev_pct_diff == 0.1
    p = got[(None, "only_prod")]
    assert p.has_difference and p.prod_vs_dev_diff is None and p.prod_vs_dev_pct_diff is None
    d = got[("only_dev", None)]
    assert d.has_difference and d.prod_vs_dev_diff is None and d.prod_vs_dev_pct_diff == 0.0
    # a real NULL is reported as the text NULL and pairs with a stored 'NULL'
    n = got[("NULL", "NULL")]
    assert not n.has_difference


def test_infer_roles_sorted_and_excluding_dates(spark, sf):
    from adfold.sources.tables import read_table
    dims, metrics = audit.infer_roles(read_table(spark, sf, "web_sessions"), exclude=("row_id",))
    assert dims == ["adcontent", "adgroup", "campaign", "client", "device", "medium", "source", "usertype"]
    assert metrics == ["bounces", "pageviews", "sessions", "transactionrevenue", "transactions"]


def test_report_audited_against_itself_shows_no_difference(spark, sf):
    from adfold.plans import report
    rep = report.build_report(spark, sf)
    out = audit.audit_long(rep, rep, audits.REPORT_DIMS, audits.REPORT_METRICS)
    assert out.count() > 0 and out.where("has_difference").count() == 0
