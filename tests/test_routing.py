"""Detail and aggregate paths agree on whole months when names are unique, and differ for a renamed product."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators import aggregates
from shoplens.operators.filters import DateRange, Filters
from shoplens.plans import routing
from shoplens.schema import FACT_SCHEMA
from tests.compare import same_rows
from tests.conftest import data_root


def test_paths_agree_when_names_are_unique(spark):
    f = spark.read.parquet(os.path.join(data_root(), "sf0.01", "order_lines.parquet"))
    renamed = f.groupBy("product_no").agg(F.countDistinct("product_name").alias("n")).where("n > 1")
    f = f.join(renamed, "product_no", "left_anti")
    flt = Filters(DateRange.months("2023-09", "2023-12"))
    pm = aggregates.product_monthly(aggregates.month_slice(f))
    detail = routing.top_products(f, pm, flt, path="detail").collect()
    agg = routing.top_products(f, pm, flt, path="aggregate").collect()
    ok, why = same_rows([tuple(r) for r in detail], [tuple(r) for r in agg])
    assert ok, why


def test_renamed_product(spark):
    # one made-up product sold under two names on two days of one month
    base = {c: "" for c in FACT_SCHEMA.fieldNames()}
    rows = []
    for i, name in enumerate(["A", "B"]):
        r = dict(base, line_id=i, batch_no="B1", product_no="P1", product_name=name, order_no=f"O{i}",
                 ship_time=dt.datetime(2026, 5, i + 1), qty=Decimal("1.00"), share_receivable=Decimal("10.00"),
                 cost=Decimal("5.00"), express_fee=Decimal("0"), logistics_fee=Decimal("0"), freight=Decimal("0"),
                 aux_material=Decimal("0"), share_cost=Decimal("0"), profit=Decimal("5.00"),
                 create_time=dt.datetime(2026, 6, 1), is_deleted=False)
        rows.append(tuple(r[c] for c in FACT_SCHEMA.fieldNames()))
    f = spark.createDataFrame(rows, FACT_SCHEMA)
    flt = Filters(DateRange.months("2026-05", "2026-05"))
    pm = aggregates.product_monthly(aggregates.month_slice(f))
    detail = routing.top_products(f, pm, flt, path="detail").collect()
    agg = routing.top_products(f, pm, flt).collect()
    assert sorted(r.product_name for r in detail) == ["A", "B"]
    assert [r.product_name for r in agg] == ["B"] and agg[0].revenue == Decimal("20.00")
