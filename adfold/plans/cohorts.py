"""Repeat purchases by the month in which customers first bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfold.operators.aggregate import WHOLE, sum_as
from adfold.sources.tables import read_table

TOTAL = "decimal(28,2)"


def customer_cohorts(purchases: DataFrame, refunds: DataFrame) -> DataFrame:
    """Buyers, retention, orders, sales and refunds per cohort and month since its first.

    A cohort is everyone whose earliest purchase fell in one month. Refunds can be
    dated before it (``months_since`` is negative then); those of customers who never
    bought are left out, like rows without a customer or date.
    """
    bought = purchases.select("customer_id", F.trunc("order_date", "month").alias("month"), F.lit(1).alias("orders"),
                              F.col("total_amount").alias("sales"), F.lit(0).cast("decimal(18,2)").alias("refunds"))
    returned = refunds.select("customer_id", F.trunc("refund_date", "month").alias("month"), F.lit(0).alias("orders"),
                              F.lit(0).cast("decimal(18,2)").alias("sales"), F.col("refund_amount").alias("refunds"))
    # a customer has at most one row a month from here on, however much they buy
    monthly = bought.unionByName(returned).where("customer_id IS NOT NULL AND month IS NOT NULL").groupBy("customer_id", "month").agg(
        F.sum("orders").alias("orders"), *(F.sum(F.coalesce(c, F.lit(0).cast("decimal(18,2)"))).alias(c) for c in ("sales", "refunds")))
    first = F.min(F.when(F.col("orders") > 0, F.col("month"))).over(Window.partitionBy("customer_id"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    table = monthly.withColumn("cohort_month", first).where("cohort_month IS NOT NULL").groupBy("cohort_month", months.alias("months_since")).agg(
        F.count(F.when(F.col("orders") > 0, 1)).alias("buyers"), sum_as(F.col("orders"), WHOLE).alias("orders"),
        sum_as(F.col("sales"), TOTAL).alias("sales"), sum_as(F.col("refunds"), TOTAL).alias("refunds"))
    # everyone in a cohort bought in its first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return table.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("retention"), "orders",
        "sales", "refunds", (F.col("sales") - F.col("refunds")).cast(TOTAL).alias("net"))


def customer_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    """Cohorts over all purchases and refunds."""
    return customer_cohorts(read_table(spark, root, "purchases"), read_table(spark, root, "refunds"))
