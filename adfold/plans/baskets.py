"""Brands that customers put into the same order, for bundles and cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.operators.aggregate import WHOLE, sum_as
from adfold.sources.snapshots import materialize
from adfold.sources.tables import read_table


def brands_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of brands with a common order: how many, the share of each brand's orders, and the lift.

    Orders with the same brands are counted together before pairs are built, so a
    common basket is paired once however many orders have it. A lift above 1 means
    that the two brands attract each other. Lines without an order or brand are left out.
    """
    orders = lines.where("order_id IS NOT NULL AND brand_name IS NOT NULL").groupBy("order_id").agg(
        F.array_sort(F.collect_set("brand_name")).alias("brands"))
    baskets = materialize(orders.groupBy("brands").agg(F.count("*").alias("orders")), "baskets")
    total = baskets.agg(F.sum("orders")).first()[0]

    first = baskets.select("orders", "brands", F.posexplode("brands").alias("position", "brand_a"))
    pairs = first.select("orders", "brand_a", F.explode(F.expr("slice(brands, position + 2, size(brands))")).alias("brand_b"))
    both = pairs.groupBy("brand_a", "brand_b").agg(sum_as(F.col("orders"), WHOLE).alias("orders_both"))
    single = first.groupBy(F.col("brand_a").alias("brand")).agg(sum_as(F.col("orders"), WHOLE).alias("orders"))
    for side in "ab":
        both = both.join(single.select(F.col("brand").alias(f"brand_{side}"), F.col("orders").alias(f"orders_{side}")), f"brand_{side}")
    a, b, common = (F.col(c).cast("double") for c in ("orders_a", "orders_b", "orders_both"))
    return both.select("brand_a", "brand_b", "orders_both", "orders_a", "orders_b", (common / a).alias("share_of_a"),
                       (common / b).alias("share_of_b"), (common * F.lit(total).cast("double") / (a * b)).alias("lift"))


def brands_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    """The pairs over all order lines."""
    return brands_bought_together(read_table(spark, root, "order_lines"))
