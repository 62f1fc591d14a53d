"""Days on which an engine's spend, clicks, visits or revenue break from their usual level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfold.config import DEFAULT_TENANT
from adfold.operators.aggregate import MONEY
from adfold.plans.report import report_lines

METRICS = ("spend", "clicks", "sessions", "revenue_ga")
DAYS = 28       # days before that say what is usual; an even number
TOLERANCE = 5   # spreads that a value may lie from the expected one


def middle(values: str) -> str:
    """Median of an array with ``DAYS`` values as SQL: the exact mean of the middle two."""
    return f"(get(array_sort({values}), {DAYS // 2 - 1}) + get(array_sort({values}), {DAYS // 2})) * 0.5"


def metric_alerts(report: DataFrame, today: dt.date = DEFAULT_TENANT.as_of) -> DataFrame:
    """Each engine's metrics per day beside their median over the 28 days before, with an alert if they lie far off.

    Days run without gaps from the engine's first to the day before ``today``, so a
    feed that stops shows as zeros. How far is far follows from the median distance
    of those 28 days. There is no alert before an engine has 28 days of history.
    """
    daily = report.where(F.col("date") < F.lit(today)).groupBy("engine", "date").agg(
        *(F.coalesce(F.sum(m), F.lit(0)).cast(MONEY).alias(m) for m in METRICS))
    # from here on there is one row for each engine and day, whatever the size of the report
    following = F.lead("date", 1, today).over(Window.partitionBy("engine").orderBy("date"))
    gaps = daily.withColumn("gap", F.sequence("date", F.date_sub(following, 1))).select("*", F.posexplode("gap").alias("since", "day"))
    values = gaps.select("engine", F.col("day").alias("date"), F.explode(F.create_map(*(x for m in METRICS for x in (
        F.lit(m), F.when(F.col("since") == 0, F.col(m)).otherwise(F.lit(0)).cast(MONEY))))).alias("metric", "value"))

    before = Window.partitionBy("engine", "metric").orderBy("date").rowsBetween(-DAYS, -1)
    usual = values.withColumn("past", F.collect_list("value").over(before))
    usual = usual.withColumn("past", F.when(F.size("past") == DAYS, F.col("past")))
    usual = usual.withColumn("expected", F.expr(middle("past")))
    usual = usual.withColumn("spread", F.expr(middle("transform(past, v -> abs(v - expected))")))
    alert = F.coalesce(F.abs(F.col("value") - F.col("expected")) > F.col("spread") * TOLERANCE, F.lit(False))
    return usual.select("engine", "metric", "date", "value", F.col("expected").cast("decimal(38,8)").alias("expected"),
                        F.col("spread").cast("decimal(38,9)").alias("spread"), alert.alias("alert"))


def metric_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Alerts over the whole report of all feeds."""
    return metric_alerts(report_lines(spark, root))
