"""Products that are bought together, for bundles and shelf placement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products found in one order, and how much more often than chance (``lift``).

    Returns and gifts without quantity are no purchases, and neither are lines without an order or product number. A
    product that an order lists twice counts once.
    """
    bought = lines.where((F.col("qty") > 0) & (F.col("order_no") != "") & (F.col("product_no") != "")).select(
        "order_no", "product_no").distinct()
    first, second = bought.toDF("order_no", "product_a"), bought.toDF("order_no", "product_b")
    pairs = first.join(second, "order_no").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"))
    orders = bought.groupBy("product_no").agg(F.count("*").alias("orders"))
    total = bought.select("order_no").distinct().agg(F.count("*").alias("total"))
    counted = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(
        orders.toDF("product_b", "orders_b"), "product_b").crossJoin(F.broadcast(total))  # one row
    lift = F.col("orders_together").cast("double") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
