"""Quality checks: contract findings, legacy alignment, lag report on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.operators import quality
from shoplens.schema import FACT_COLUMNS


def test_contract_report(spark):
    # a made-up order-line table missing two declared columns and carrying text over its width
    cols = [n for n, _ in FACT_COLUMNS if n not in ("district", "unit")]
    row = {c: None for c in cols} | {"order_no": "O" * 130, "city": "城" * 10, "line_id": 1}
    schema = ", ".join(f"{c} {'bigint' if c == 'line_id' else 'string'}" for c in cols)
    df = spark.createDataFrame([tuple(row[c] for c in cols)], schema)
    got = sorted(tuple(r) for r in quality.contract_report({"order_lines": df}).collect())
    assert got == [("order_lines", "district", "missing", None), ("order_lines", "order_no", "too_long", 130),
                   ("order_lines", "unit", "missing", None)]


def test_align_and_lag(spark):
    # a made-up extract of an older layout: no district, amounts as doubles, profit under another formula
    rows = [(1, "B1", " 店铺 ", 10.5, 4.0, 1.0, dt.datetime(2026, 3, 5), dt.datetime(2026, 5, 2), 99.0)]
    old = spark.createDataFrame(rows, "line_id bigint, batch_no string, shop_name string, share_receivable double, "
                                      "cost double, freight double, ship_time timestamp_ntz, "
                                      "create_time timestamp_ntz, profit double")
    out = quality.align(old).collect()[0]
    assert out.shop_name == "店铺" and out.district == "" and out.is_deleted is False
    assert out.profit == Decimal("5.50") and out.qty == Decimal("0.00")
    lag = [tuple(r) for r in quality.ship_lag_report(quality.align(old)).collect()]
    assert lag == [("B1", 2, 1)]


def test_unreadable_amounts_are_named(spark):
    # made-up amounts as text, as an older extract might hold them
    old = spark.createDataFrame([(1, "12.50", "n/a"), (2, " ", None), (3, "1e99", "3")], "line_id bigint, share_receivable string, cost string")
    found = {r.line_id: (str(r.share_receivable), str(r.cost), r.unreadable) for r in quality.align(old).collect()}
    assert found == {1: ("12.50", "0.00", ["cost"]), 2: ("0.00", "0.00", []), 3: ("0.00", "3.00", ["share_receivable"])}
