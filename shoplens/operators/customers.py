"""How customers come back after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import dsum, pct
from shoplens.functions.times import month_start


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers buying again, and what they spend.

    Lines without quantity (returns, gifts) or customer are no purchases.  Months in which nobody of a cohort came back
    have a row as well, up to the last month with any purchase.
    """
    bought = lines.where((F.col("qty") > 0) & (F.col("customer_no") != "")).groupBy(
        "customer_no", month_start("ship_time").alias("month")).agg(F.sum("share_receivable").alias("revenue"))
    first = bought.groupBy("customer_no").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = bought.join(first, "customer_no").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers"), dsum("revenue").alias("revenue"))
    last = bought.agg(F.max("month").alias("last"))
    cohorts = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size")).crossJoin(F.broadcast(last))  # one row
    months = cohorts.select("cohort_month", "cohort_size", F.explode(
        F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since"))
    return months.join(active, ["cohort_month", "months_since"], "left").na.fill(0).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"), F.col("revenue").cast("decimal(20,2)").alias("revenue"))
