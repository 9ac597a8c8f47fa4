"""The back-office screens as one staff member sees them: within their data scope and the filters they chose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import dsum, pct
from shoplens.operators import kpis
from shoplens.operators.filters import DateRange, Filters, business_filter, in_range
from shoplens.operators.security import SCOPE_TYPES, apply_scope, user_policy
from shoplens.operators.topk import top_k

#: Comparison with the previous period, filled in the summary row only.
COMPARISON = {
    "previous_revenue": "decimal(20,2)", "previous_profit": "decimal(20,2)", "previous_orders": "bigint",
    "revenue_change_pct": "double", "profit_change_pct": "double", "orders_change_pct": "double",
}


def first_restricted_user(policies: DataFrame) -> int | None:
    """The smallest user id that sees something but not everything; None if there is none."""
    everything = F.lit(True)
    for t in SCOPE_TYPES:
        everything = everything & F.col(f"all_{t}")
    return policies.where(~F.col("sees_nothing") & ~everything).agg(F.min("user_id")).first()[0]


def visible_lines(lines: DataFrame, policies: DataFrame, user_id: int | None, filters: Filters) -> DataFrame:
    """Lines of any date that the user may see and that pass the filters; none for an unknown or inactive user."""
    return business_filter(apply_scope(lines, user_policy(policies, user_id)), filters)


def dashboard_page(lines: DataFrame, rng: DateRange) -> DataFrame:
    """Summary, trend, platforms and top products of ``lines`` as one table of sections and positions."""
    summary = kpis.dashboard_summary(lines, rng)
    products = in_range(lines, rng).groupBy(*kpis.PRODUCT_GROUP).agg(
        dsum("share_receivable").alias("revenue"), dsum("profit").alias("profit"),
        F.countDistinct("order_no").alias("orders"))
    by_revenue = F.col("revenue").desc()
    product_order = [by_revenue, *[F.col(c).asc() for c in kpis.PRODUCT_GROUP]]

    def section(name: str, rows: DataFrame, label: Column, order: list[Column]) -> DataFrame:
        """The rows of a section, at most a few hundred, with their positions."""
        own = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in COMPARISON.items()]
        return rows.select(F.lit(name).alias("section"), F.row_number().over(Window.orderBy(*order)).alias("position"),
                           label.alias("label"), "revenue", "profit", "orders", *own)

    page = section("summary", summary, F.lit(""), [F.lit(1)]).union(
        section("trend", kpis.sales_trend(lines, rng), F.col("period"), [F.col("period").asc()])).union(
        section("platform", kpis.platform_mix(lines, rng), F.col("platform"), [by_revenue, F.col("platform").asc()])).union(
        section("product", top_k(products, product_order, 8), F.col("product_no"), product_order))
    total = summary.select(F.col("revenue").alias("_total"))
    return page.crossJoin(F.broadcast(total)).select(
        "section", "position", "label", "revenue", "profit", "orders",
        pct(F.col("revenue"), F.col("_total")).alias("revenue_share"), *COMPARISON)
