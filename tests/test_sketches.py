"""Approximate distinct counts stay within the promised error of the exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplens.operators import sketches
from shoplens.operators.aggregates import with_stat_month
from tests.conftest import data_root


def test_monthly_and_reach_estimates(spark):
    f = spark.read.parquet(os.path.join(data_root(), "sf0.01", "order_lines.parquet"))
    est = {(r.stat_month, r.platform): r for r in sketches.approx_monthly_distinct(f).collect()}
    exact = with_stat_month(f).groupBy("stat_month", "platform").agg(
        F.countDistinct("customer_no").alias("customers"), F.countDistinct("order_no").alias("orders"),
        F.countDistinct("product_no").alias("products")).collect()
    errors = []
    for r in exact:
        e = est[(r.stat_month, r.platform)]
        for c in ("customers", "orders", "products"):
            errors.append(abs(e[c] - r[c]) / r[c])
    assert max(errors) <= 0.10
    assert sum(x <= 0.05 for x in errors) >= 0.95 * len(errors)
    reach = {(r.dept, r.platform): r.customers for r in sketches.approx_customer_reach(f).collect()}
    by_dept = f.groupBy("dept").agg(F.countDistinct("customer_no").alias("n")).collect()
    for r in by_dept:
        assert abs(reach[(r.dept, "*")] - r.n) <= 0.05 * r.n
