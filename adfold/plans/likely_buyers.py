"""How likely each customer is to buy again soon: a logistic regression on what they did before.

The model learns from a day far enough back that the outcome is known, then scores
customers as of today. Spark adds up the gradient and curvature over all customers
in one pass for each step; the solver sees a matrix of four rows at most.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.config import DEFAULT_TENANT
from adfold.sources.snapshots import materialize
from adfold.sources.tables import read_table

MEASURES = ("days_since", "orders", "net")
TOTAL = "decimal(28,2)"
PENALTY = 0.005  # times the sum of squared weights, beside the mean log loss
STEPS = 100
ENOUGH = 1e-24  # squared length of a gradient that counts as zero


def customer_measures(purchases: DataFrame, refunds: DataFrame, then: dt.date, today: dt.date) -> DataFrame:
    """Per customer, the measures as of both days (``then_*`` and plain) and whether they bought in between.

    Only earlier rows count for a day. Rows without a customer or date are left out.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    events = purchases.select("customer_id", F.col("order_date").alias("day"), F.lit(True).alias("bought"), F.coalesce("total_amount", zero).alias("amount")).unionByName(
        refunds.select("customer_id", F.col("refund_date").alias("day"), F.lit(False).alias("bought"), (-F.coalesce("refund_amount", zero)).alias("amount")))
    columns = []
    for prefix, day in (("then_", then), ("", today)):
        before = F.col("day") < F.lit(day)
        columns += [F.datediff(F.lit(day), F.max(F.when(before & F.col("bought"), F.col("day")))).alias(f"{prefix}days_since"),
                    F.count(F.when(before & F.col("bought"), 1)).alias(f"{prefix}orders"),
                    F.sum(F.when(before, F.col("amount"))).cast(TOTAL).alias(f"{prefix}net")]
    between = F.col("bought") & (F.col("day") >= F.lit(then)) & (F.col("day") < F.lit(today))
    return events.where("customer_id IS NOT NULL AND day IS NOT NULL").groupBy("customer_id").agg(
        *columns, F.coalesce(F.max(between), F.lit(False)).alias("outcome"))


def linear(weights: np.ndarray, inputs: list[Column]) -> Column:
    """Intercept plus weighted inputs."""
    total = F.lit(float(weights[0]))
    for weight, column in zip(weights[1:], inputs):
        total = total + F.lit(float(weight)) * column
    return total


def fit(rows: DataFrame, inputs: list[Column]) -> np.ndarray:
    """Intercept and weights with the least penalised log loss, by Newton steps halved until the loss falls."""
    terms = [F.lit(1.0), *inputs]
    size = len(terms)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    ridge = np.diag([0.0] + [2 * PENALTY] * (size - 1))

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        score = linear(weights, inputs)
        chance = 1 / (1 + F.exp(-score))
        margin = F.when(F.col("outcome"), score).otherwise(-score)
        loss = F.log1p(F.exp(-F.abs(margin))) + F.greatest(-margin, F.lit(0.0))
        got = rows.agg(F.avg(loss), *(F.avg((chance - F.col("outcome").cast("double")) * t) for t in terms),
                       *(F.avg(chance * (1 - chance) * terms[i] * terms[j]) for i, j in upper)).first()
        curve = np.zeros((size, size))
        for (i, j), value in zip(upper, got[1 + size:]):
            curve[i, j] = curve[j, i] = value
        return got[0] + weights @ ridge @ weights / 2, np.array(got[1:1 + size]) + ridge @ weights, curve + ridge

    weights = np.zeros(size)
    loss, slope, curve = measure(weights)
    step = np.linalg.solve(curve, slope)
    for _ in range(STEPS):
        if slope @ slope < ENOUGH or np.allclose(weights - step, weights, rtol=1e-14, atol=1e-14):
            break
        new = measure(weights - step)
        if new[0] <= loss + 1e-15:
            weights, (loss, slope, curve) = weights - step, new
            step = np.linalg.solve(curve, slope)
        else:
            step = step / 2
    return weights


def likely_buyers(purchases: DataFrame, refunds: DataFrame, today: dt.date = DEFAULT_TENANT.as_of, days: int = 90) -> DataFrame:
    """One row per customer who bought before ``today``: their measures and the chance of a purchase within ``days``.

    Fitted on everyone who had bought ``days`` earlier. Measures are standardised by
    their mean and spread then; one that doesn't vary is left out. If all of them or
    none bought since, the chance is 1 or 0; with nobody to learn from it is NULL.
    """
    table = materialize(customer_measures(purchases, refunds, today - dt.timedelta(days=days), today), "customer_measures")
    known = table.where("then_orders > 0")
    value = {m: F.col(f"then_{m}").cast("double") for m in MEASURES}
    summary = known.agg(F.count("*").alias("customers"), F.count(F.when(F.col("outcome"), 1)).alias("buyers"), *(
        f(value[m]).alias(f"{m}_{name}") for m in MEASURES for name, f in (("mean", F.avg), ("spread", F.stddev_pop), ("low", F.min), ("high", F.max)))).first()
    if not summary["customers"]:
        chance = F.lit(None).cast("double")
    elif summary["buyers"] in (0, summary["customers"]):
        chance = F.lit(1.0 if summary["buyers"] else 0.0)
    else:
        varying = [m for m in MEASURES if summary[f"{m}_low"] != summary[f"{m}_high"]]

        def standardised(prefix: str) -> list[Column]:
            return [(F.col(f"{prefix}{m}").cast("double") - summary[f"{m}_mean"]) / summary[f"{m}_spread"] for m in varying]

        chance = 1 / (1 + F.exp(-linear(fit(known, standardised("then_")), standardised(""))))
    return table.where("orders > 0").select("customer_id", *MEASURES, chance.alias("probability"))


def likely_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    """The chances of all customers over all purchases and refunds."""
    return likely_buyers(read_table(spark, root, "purchases"), read_table(spark, root, "refunds"))
