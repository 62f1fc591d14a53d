"""Physical-plan checks: pushdown, scan counts, shuffles, and no Python or cartesian steps."""

import contextlib
import io
import re

from adfold.operators import audit
from adfold.plans import audits, feeds, report


def plan(df) -> str:
    """The formatted physical plan (each node appears in the tree and again in the details)."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _no_python_or_cartesian(text):
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_feed_scan_is_pushed_down_and_pruned(spark, sf):
    text = plan(feeds.feed_bing_ads(spark, sf))
    assert "EqualTo(client,fernleaf)" in text and "LessThan(report_date,2025-01-01)" in text
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "row_id" not in read


def test_fact_is_one_shuffle_over_the_labelled_rows(spark, sf):
    text = plan(report.regrouped_fact(report.stacked_rows(spark, sf)))
    _no_python_or_cartesian(text)
    assert len(re.findall(r"Exchange \(\d+\)", text)) == 1
    assert "Window" not in text


def test_report_gates_are_broadcast_lookups(spark, sf):
    text = plan(report.build_report(spark, sf))
    _no_python_or_cartesian(text)
    assert "Window" not in text
    assert len(re.findall(r"BroadcastHashJoin LeftOuter", text)) == 2


def test_report_stores_only_the_gate_totals_on_the_way(spark, sf, monkeypatch):
    stored = []
    monkeypatch.setattr(report, "materialize", lambda df, name: stored.append(df.columns) or df)
    report.build_report(spark, sf)
    assert stored == [["scope", "value", "total", "revenue_total", "gate_open"]]


def test_audit_scans_each_side_once(spark, sf):
    dev, prod = audits.session_pair(spark, sf)
    text = plan(audit.audit_long(dev, prod, audits.SESSION_DIMS, audits.SESSION_METRICS))
    _no_python_or_cartesian(text)
    assert len(re.findall(r"Scan parquet\s*\(\d+\)", text)) == 2
