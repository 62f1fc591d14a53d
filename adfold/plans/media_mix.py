"""How weekly revenue responds to what is spent on each engine: a ridge regression on the report.

Spark adds up the weekly series and the products of every two of them. What is left
for the solver is a matrix with a row and column for each engine, whatever the size
of the report.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.operators.aggregate import MONEY, sum_as
from adfold.plans.report import build_report
from adfold.sources.snapshots import materialize

RESULT = "engine string, spend decimal(28,7), coefficient double, modelled_revenue double, r_squared double"


def media_mix(report: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Revenue per unit of spend for each engine whose weekly spend varies.

    Weeks start on Monday; those without rows count as zeros, and so do NULL amounts.
    Spend is standardised and revenue centred before the fit, which minimises the
    squared error plus ``penalty`` times the squared weights. ``r_squared`` is the
    share of the variance of revenue that the fit explains (NULL if there is none).
    """
    spark = report.sparkSession
    weekly = materialize(report.where("date IS NOT NULL").groupBy(F.trunc("date", "week").alias("week"), "engine").agg(
        sum_as(F.col("spend"), MONEY).alias("spend"), sum_as(F.col("revenue_ga"), MONEY).alias("revenue")), "weekly_spend")
    revenue = weekly.groupBy("week").agg(sum_as(F.col("revenue"), MONEY).alias("value"))
    series = weekly.select("week", F.struct(F.lit(False).alias("revenue"), "engine").alias("name"), F.col("spend").alias("value")).unionByName(
        revenue.select("week", F.struct(F.lit(True).alias("revenue"), F.lit(None).cast("string").alias("engine")).alias("name"), "value"))
    series = series.where("value != 0")
    first, last = weekly.agg(F.min("week"), F.max("week")).first()
    weeks = (last - first).days // 7 + 1 if first else 0

    totals = {tuple(r["name"]): r for r in series.groupBy("name").agg(
        F.sum("value").alias("total"), F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("weeks")).collect()}
    varying = {name for name, r in totals.items() if r["weeks"] < weeks or r["low"] != r["high"]}
    engines = sorted((name for name in varying if not name[0]), key=str)
    if not engines:
        return spark.createDataFrame([], RESULT)

    value = F.col("value").cast("double")
    a, b = (series.select("week", F.col("name").alias(name), value.alias(f"{name}_value")) for name in "ab")
    pairs = a.join(b, "week").groupBy("a", "b").agg(F.sum(F.col("a_value") * F.col("b_value")).alias("product")).collect()
    products = {(tuple(r["a"]), tuple(r["b"])): r["product"] for r in pairs}

    def covariance(a: tuple, b: tuple) -> float:
        if not {a, b} <= varying:
            return 0.0
        return products.get((a, b), 0.0) - float(totals[a]["total"]) * float(totals[b]["total"]) / weeks

    target = (True, None)
    spread = np.sqrt([covariance(e, e) / weeks for e in engines])
    within = np.array([[covariance(x, y) for y in engines] for x in engines]) / np.outer(spread, spread)
    across = np.array([covariance(e, target) for e in engines]) / spread
    weights = np.linalg.solve(within + penalty * np.eye(len(engines)), across)
    variance = covariance(target, target)
    explained = float((2 * weights @ across - weights @ within @ weights) / variance) if variance else None
    rows = []
    for engine, coefficient in zip(engines, map(float, weights / spread)):
        spend: Decimal = totals[engine]["total"]
        rows.append((engine[1], spend, coefficient, coefficient * float(spend), explained))
    return spark.createDataFrame(rows, RESULT)


def media_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """The response over the whole cross-channel report."""
    return media_mix(build_report(spark, root))
