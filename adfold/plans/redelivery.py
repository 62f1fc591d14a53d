"""How far report lines that a connector delivered more than once inflate lines and cost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.config import DEFAULT_TENANT, Tenant
from adfold.operators.aggregate import MONEY, WHOLE, sum_as
from adfold.sources.tables import FEED_TABLES, table_path

LANDING_TABLES = ("platform_feeds", "partner_feeds")  # hold many feeds each, named in a column


def line_amount(rows: DataFrame) -> Column:
    """The cost of a raw line, or else its spend; NULL if the feed has neither."""
    return F.coalesce(*(F.col(c).cast(MONEY) for c in ("cost", "spend") if c in rows.columns), F.lit(None).cast(MONEY))


def delivered_lines(rows: DataFrame, table: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """(source, report_date, row_id, amount) of the tenant's lines; the amount is the cost or else the spend, if the feed has either."""
    return rows.where(F.col("client") == tenant.client).select(
        F.col("feed").alias("source") if "feed" in rows.columns else F.lit(table).alias("source"), "report_date", "row_id",
        line_amount(rows).alias("amount"))


def redelivery_impact(lines: DataFrame) -> DataFrame:
    """Per source and report day: lines delivered, those beyond the first copy of each, and what both cost.

    Copies of a line are combined first, spread over all tasks by ``row_id``, so a
    day with most of the lines is small before it is gathered. Days without a date
    form a row of their own; a cost without any amount is NULL.
    """
    day = ["source", "report_date"]
    once = lines.groupBy(*day, "row_id").agg(F.count("*").alias("copies"), sum_as(F.col("amount"), MONEY).alias("cost"), F.max("amount").alias("amount"))
    return once.groupBy(*day).agg(
        sum_as(F.col("copies"), WHOLE).alias("lines"), sum_as(F.col("copies") - 1, WHOLE).alias("surplus_lines"),
        sum_as(F.col("cost"), MONEY).alias("cost"), sum_as(F.col("cost") - F.col("amount"), MONEY).alias("surplus_cost"))


def redelivery_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """The impact over all raw feeds and dates."""
    tables = [delivered_lines(spark.read.parquet(table_path(root, t)), t) for t in FEED_TABLES + LANDING_TABLES]
    return redelivery_impact(reduce(DataFrame.unionByName, tables))
