"""Approximate distinct counts from mergeable HyperLogLog sketches.

Per-month sketches are small binary values that can be unioned later: a
distinct count over any set of months (or platforms) is the estimate of the
union of their sketches, without going back to the order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.aggregates import with_stat_month

# log2 of the number of HLL buckets: 2^14 buckets, about 0.8 % standard error.
LG_K = 14


def monthly_sketches(f: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """One row per month and ``keys`` with one sketch per counted column."""
    return with_stat_month(f).groupBy("stat_month", *keys).agg(
        *[F.hll_sketch_agg(src, LG_K).alias(f"{name}_sketch") for name, src in columns.items()])


def approx_monthly_distinct(f: DataFrame) -> DataFrame:
    """Estimated distinct customers, orders and products per month and platform."""
    cols = {"customers": "customer_no", "orders": "order_no", "products": "product_no"}
    sk = monthly_sketches(f, ["platform"], cols)
    return sk.select("stat_month", "platform",
                     *[F.hll_sketch_estimate(f"{n}_sketch").cast("double").alias(n) for n in cols])


def approx_customer_reach(f: DataFrame) -> DataFrame:
    """Estimated distinct customers per dept and platform, and per dept over all platforms ('*').

    Both levels are unions of the per-month dept × platform sketches.
    """
    sk = monthly_sketches(f, ["dept", "platform"], {"customers": "customer_no"})
    by_platform = sk.groupBy("dept", "platform").agg(F.hll_union_agg("customers_sketch").alias("s"))
    by_dept = sk.groupBy("dept").agg(F.hll_union_agg("customers_sketch").alias("s")).select(
        "dept", F.lit("*").alias("platform"), "s")
    both = by_platform.unionByName(by_dept)
    return both.select("dept", "platform", F.hll_sketch_estimate("s").cast("double").alias("customers"))
