"""Choice between the detail path (order lines) and the aggregate path (monthly tables).

The two paths are not equivalent, so the choice is explicit: ``path`` is
'detail', 'aggregate' or 'auto'.  'auto' uses an aggregate only when its
eligibility rule holds: the company month table for exactly one whole month
seen by an unrestricted user without filters; the product month table for
whole calendar months without an order-number filter.  On the product table
a renamed product is one row (largest name) and product search does not look
at SKU ids; on the detail path it is one row per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators import kpis
from shoplens.operators.aggregates import agg_filter, can_use_global_monthly, can_use_product_monthly
from shoplens.operators.filters import Filters, business_filter


def _pick(path: str, eligible: bool) -> bool:
    if path not in ("auto", "detail", "aggregate"):
        raise ValueError(f"unknown path: {path}")
    return path == "aggregate" or (path == "auto" and eligible)


def summary(f: DataFrame, dashboard_monthly: DataFrame, flt: Filters, unrestricted: bool,
            path: str = "auto") -> DataFrame:
    """Headline KPIs; the aggregate path compares with the previous calendar month."""
    if _pick(path, can_use_global_monthly(flt, unrestricted)):
        return kpis.dashboard_summary_from_aggregate(dashboard_monthly, flt.range)
    return kpis.dashboard_summary(business_filter(f, flt), flt.range)


def top_products(f: DataFrame, product_monthly: DataFrame, flt: Filters, path: str = "auto", n: int = 8) -> DataFrame:
    if _pick(path, can_use_product_monthly(flt)):
        return kpis.top_products_from_aggregate(agg_filter(product_monthly, flt), flt.range, n)
    return kpis.top_products(business_filter(f, flt), flt.range, n)


def risk_list(f: DataFrame, product_monthly: DataFrame, flt: Filters, path: str = "auto") -> DataFrame:
    if _pick(path, can_use_product_monthly(flt)):
        return kpis.risk_list_from_aggregate(agg_filter(product_monthly, flt), business_filter(f, flt), flt.range)
    return kpis.risk_list(business_filter(f, flt), flt.range)


def product_ranking(lines: DataFrame, product_monthly: DataFrame, flt: Filters, path: str = "auto", n: int = 100) -> DataFrame:
    """The first ``n`` products by revenue with their ``position``, and the ``source`` that answered."""
    if _pick(path, can_use_product_monthly(flt)):
        source, ranked = "aggregate", kpis.product_ranking_from_aggregate(agg_filter(product_monthly, flt), n)
    else:
        source, ranked = "lines", kpis.product_ranking(business_filter(lines, flt), flt.range, n)
    order = Window.orderBy(F.col("revenue").desc(), *kpis.PRODUCT_GROUP)  # over at most n rows
    return ranked.select(F.row_number().over(order).alias("position"), F.lit(source).alias("source"), *kpis.PRODUCT_GROUP,
                         "qty", "revenue", "cost", "profit", "profit_rate")
