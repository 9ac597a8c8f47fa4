"""Monthly and daily aggregate tables of the order-line fact.

Four tables: product × month, company × month, company × day and platform ×
month.  They are built for a set of months at once (a backfill is simply every
month), always partitioned by ``stat_month`` so a refresh rewrites only the
touched months.  Distinct counts are stored per row but never added up across
rows; queries that need distinct counts over several months go back to the
fact (see ``kpis.exact_distinct_counts``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import dsum
from shoplens.functions.text import like_contains
from shoplens.functions.times import add_months, month_start, ntz
from shoplens.operators.filters import DateRange, Filters

FIRST_MONTH = dt.date(2000, 1, 1)
PRODUCT_KEYS = ["dept", "platform", "shop_name", "category", "product_classification", "product_no"]
AGGREGATE_TABLES = ("product_monthly", "dashboard_monthly", "dashboard_daily", "platform_monthly")


def with_stat_month(f: DataFrame) -> DataFrame:
    """Add ``stat_month`` (first day of the ship month) unless the fact already carries it."""
    if "stat_month" in f.columns:
        return f
    return f.withColumn("stat_month", month_start("ship_time"))


def month_slice(f: DataFrame, months: Iterable[dt.date] | None = None) -> DataFrame:
    """Lines of the given months (all months from 2000 on when ``months`` is None)."""
    out = with_stat_month(f).where(F.col("stat_month") >= F.lit(FIRST_MONTH))
    if months is not None:
        months = sorted(set(months))
        if not months:
            return out.where(F.lit(False))
        # ship-time bounds reach the Parquet reader even where stat_month is derived, not a partition
        lo, hi = months[0], add_months(months[-1], 1)
        out = out.where((F.col("ship_time") >= ntz(lo)) & (F.col("ship_time") < ntz(hi))
                        & F.col("stat_month").isin(months))
    return out


def product_monthly(lines: DataFrame) -> DataFrame:
    """Product × month rows of already month-sliced lines."""
    return lines.groupBy("stat_month", *PRODUCT_KEYS).agg(
        F.max("product_name").alias("product_name"),
        dsum("qty").alias("qty"), dsum("share_receivable").alias("revenue"), dsum("cost").alias("cost"),
        dsum("profit").alias("profit"), F.count(F.lit(1)).alias("detail_rows"),
        F.countDistinct("order_no").alias("order_count"), F.max("ship_time").alias("latest_ship_time"),
    ).withColumn("refreshed_at", F.current_timestamp()).select(
        "stat_month", *PRODUCT_KEYS[:-1], "product_no", "product_name", "qty", "revenue", "cost", "profit",
        "detail_rows", "order_count", "latest_ship_time", "refreshed_at")


def _dashboard_measures() -> list:
    return [
        dsum("share_receivable").alias("revenue"), dsum("qty").alias("qty"), dsum("profit").alias("profit"),
        F.countDistinct("order_no").alias("orders"), F.countDistinct("customer_no").alias("customers"),
        F.countDistinct("product_no").alias("products"),
        F.countDistinct(F.when(F.col("profit") < 0, F.col("order_no"))).alias("loss_orders"),
        F.count(F.lit(1)).alias("detail_rows"), F.max("ship_time").alias("latest_ship_time"),
    ]


DASHBOARD_COLUMNS = ["revenue", "qty", "profit", "orders", "customers", "products", "loss_orders", "detail_rows",
                     "latest_ship_time"]


def dashboard_monthly(lines: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """One row per month; months without lines carry zeros and a null latest ship time.

    ``months`` (a one-column ``stat_month`` DataFrame) lists the months to emit;
    by default every month from the earliest to the latest month with lines.
    """
    per_month = lines.groupBy("stat_month").agg(*_dashboard_measures())
    if months is None:
        bounds = per_month.agg(F.min("stat_month").alias("lo"), F.max("stat_month").alias("hi"))
        months = bounds.where(F.col("lo").isNotNull()).select(
            F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("stat_month"))
    out = months.join(per_month, "stat_month", "left")
    zero_dec = F.lit(0).cast("decimal(20,2)")
    zero_int = F.lit(0).cast("bigint")
    return out.select(
        "stat_month",
        *[F.coalesce(F.col(c), zero_dec).alias(c) for c in ("revenue", "qty", "profit")],
        *[F.coalesce(F.col(c), zero_int).alias(c) for c in ("orders", "customers", "products", "loss_orders",
                                                             "detail_rows")],
        "latest_ship_time", F.current_timestamp().alias("refreshed_at"),
    )


def dashboard_daily(lines: DataFrame) -> DataFrame:
    """One row per ship day with lines."""
    return lines.groupBy(F.to_date("ship_time").alias("stat_date"), "stat_month").agg(
        *_dashboard_measures()).select("stat_date", "stat_month", *DASHBOARD_COLUMNS,
                                       F.current_timestamp().alias("refreshed_at"))


def platform_monthly(lines: DataFrame) -> DataFrame:
    """One row per month and platform as written (case matters)."""
    return lines.groupBy("stat_month", "platform").agg(
        dsum("share_receivable").alias("revenue"), dsum("qty").alias("qty"), dsum("profit").alias("profit"),
        F.countDistinct("order_no").alias("orders"), F.count(F.lit(1)).alias("detail_rows"),
    ).withColumn("refreshed_at", F.current_timestamp())


def build_all(lines: DataFrame, months: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four aggregate tables over month-sliced ``lines``."""
    return {
        "product_monthly": product_monthly(lines),
        "dashboard_monthly": dashboard_monthly(lines, months),
        "dashboard_daily": dashboard_daily(lines),
        "platform_monthly": platform_monthly(lines),
    }


# ---------------------------------------------------------------- routing rules


def can_use_product_monthly(flt: Filters) -> bool:
    """The product aggregate answers a query over whole calendar months without an order-number filter."""
    return flt.range.is_whole_months() and not flt.order_no


def can_use_global_monthly(flt: Filters, unrestricted: bool) -> bool:
    """The company aggregate answers exactly one whole month for an unrestricted user without filters."""
    rng: DateRange = flt.range
    one_month = rng.is_whole_months() and rng.start.replace(day=1) == rng.end.replace(day=1)
    return one_month and unrestricted and not flt.has_business_filter()


def agg_filter(rows: DataFrame, flt: Filters) -> DataFrame:
    """Filters of the order screens applied to product-aggregate rows (product text without SKU)."""
    out = rows.where((F.col("stat_month") >= F.lit(flt.range.start.replace(day=1)))
                     & (F.col("stat_month") <= F.lit(flt.range.end)))
    for col in ("category", "product_classification", "dept", "platform", "shop_name"):
        value = getattr(flt, col)
        if value:
            out = out.where(F.col(col) == F.lit(value))
    if flt.product:
        out = out.where(like_contains("product_name", flt.product) | like_contains("product_no", flt.product))
    return out
