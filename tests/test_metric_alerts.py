"""Metric alerts against the statistics module, and the laws they keep."""

import datetime as dt
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from adfold.plans.metric_alerts import METRICS, metric_alerts

REPORT = "engine string, date date, spend decimal(28,7), clicks decimal(28,7), sessions bigint, revenue_ga decimal(28,7)"
FIRST, TODAY = dt.date(2024, 10, 20), dt.date(2025, 1, 1)


def report(spark):
    rows = []
    for i in range(80):
        day = FIRST + dt.timedelta(days=i)
        spend = Decimal(1000 + 37 * i % 11) / 7 if i != 50 else Decimal(9000)  # a runaway budget on one day
        if not 60 < i < 64:  # a feed that stops for three days
            rows += [("Search", day, round(spend, 7), Decimal(i % 5), None, Decimal(3)), ("Search", day, Decimal(1), None, 5, None)]
    rows += [("Late", dt.date(2024, 12, 30), Decimal(2), None, None, None), ("Future", TODAY, Decimal(2), None, None, None), ("Search", None, Decimal(7), None, 1, None)]
    return rows, spark.createDataFrame(rows, REPORT)


def test_alerts_equal_medians_by_day(spark):
    rows, df = report(spark)
    got = {(r.engine, r.metric, r.date): tuple(r)[3:] for r in metric_alerts(df).collect()}
    want = {}
    for engine in ("Search", "Late"):
        first = min(r[1] for r in rows if r[0] == engine and r[1])
        days = [first + dt.timedelta(days=i) for i in range((TODAY - first).days)]
        for place, metric in enumerate(METRICS, 2):
            series = [sum((Decimal(r[place] or 0) for r in rows if r[:2] == (engine, day)), Decimal(0)) for day in days]
            for i, day in enumerate(days):
                past = series[i - 28:i] if i >= 28 else None
                expected = statistics.median(past) if past else None
                spread = statistics.median(abs(v - expected) for v in past) if past else None
                want[engine, metric, day] = (series[i], expected, spread, bool(past) and abs(series[i] - expected) > 5 * spread)
    assert got == want
    assert got["Search", "spend", FIRST + dt.timedelta(days=50)][3] and got["Search", "sessions", FIRST + dt.timedelta(days=61)][3]
    assert not got["Search", "sessions", FIRST + dt.timedelta(days=59)][3]


def test_scale_and_later_days_change_no_alert(spark):
    _, df = report(spark)

    def alerts(rows):
        return {(r.engine, r.metric, r.date): r.alert for r in metric_alerts(rows).collect()}

    plain = alerts(df)
    assert plain == alerts(df.select("engine", "date", *((F.col(m) * 3).cast(df.schema[m].dataType).alias(m) for m in METRICS)))
    cut = dt.date(2024, 12, 15)
    early = alerts(df.where(F.col("date") < F.lit(cut)))
    assert all(alert == early[key] for key, alert in plain.items() if key[2] < cut)
    assert metric_alerts(df.limit(0)).count() == 0
