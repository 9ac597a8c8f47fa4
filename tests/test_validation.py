"""Validation of landed rows: the documented cases and the dirty inputs the landing files carry."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import validation
from shoplens.schema import LANDING_FIELDS, MANDATORY_HEADERS
from shoplens.sources.landing import header_findings, landed_rows

# A clean landed row; order, customer, shop and amounts are made up for the test.
BASE = {
    "order_no": "ORDER-001", "customer_no": "C-001", "dept": "线上", "platform": "平台 A", "shop_name": "店铺 A",
    "product_no": "SKU-001", "share_receivable": "100", "cost": "50", "excel_profit": "50",
    "ship_time": "2026-07-01 10:00:00",
}
SCHEMA = "batch_no string, row_no int, " + ", ".join(f"{f} string" for f in LANDING_FIELDS)


def run(spark, changes: list[dict]) -> list:
    rows = []
    for i, ch in enumerate(changes):
        cells = {**BASE, **ch}
        rows.append(("B1", i + 2, *[cells.get(f) for f in LANDING_FIELDS]))
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted(validation.validate(df).collect(), key=lambda r: r.row_no)


def test_documented_cases(spark):
    r = run(spark, [{}, {"customer_no": ""}, {"share_receivable": ""}, {"order_no": "", "ship_time": ""},
                    {"share_receivable": "NaN", "cost": "10000000000"}])
    assert r[0].error_message == "" and r[0].profit == Decimal("50.00") and r[0].warning_message == ""
    assert "customer_no不能为空" in r[1].error_message
    assert "share_receivable不能为空" in r[2].error_message
    assert "order_no不能为空" in r[3].error_message and "ship_time不能为空" in r[3].error_message
    assert r[3].ship_time == dt.datetime(1970, 1, 1)
    assert r[3].warning_message.startswith("发货时间为空")
    assert "share_receivable必须是有限数字" in r[4].error_message
    assert "cost超出数据库可保存范围" in r[4].error_message


def test_numbers(spark):
    # each change is a made-up dirty cell
    r = run(spark, [
        {"qty": "1,000"}, {"qty": "abc"}, {"qty": "1e400"}, {"qty": "1_000"}, {"qty": "１２"},
        {"qty": "-3"}, {"qty": "1.125"}, {"qty": "-1.125"}, {"qty": "inf"}, {"qty": "-Infinity"},
        {"qty": "  7  "}, {"qty": "   "}, {"qty": "_1"}, {"qty": "100000000"}, {"qty": "99999999.99"},
    ])
    assert r[0].qty == Decimal("1000.00") and r[0].error_message == ""
    assert r[1].error_message == "qty不是有效数字" and r[1].qty == 0
    assert r[2].error_message == "qty超出数据库可保存范围" and r[2].qty == 0
    assert r[3].qty == Decimal("1000.00")
    assert r[4].qty == Decimal("12.00")
    assert r[5].qty == Decimal("-3.00") and r[5].error_message == ""
    assert r[6].qty == Decimal("1.13") and r[7].qty == Decimal("-1.13")
    assert r[8].error_message == "qty必须是有限数字" and r[9].error_message == "qty必须是有限数字"
    assert r[10].qty == Decimal("7.00")
    assert r[11].error_message == "qty不是有效数字"
    assert r[12].error_message == "qty不是有效数字"
    assert r[13].error_message == "qty超出数据库可保存范围"
    assert r[14].error_message == "" and r[14].qty == Decimal("99999999.99")


def test_times(spark):
    r = run(spark, [
        {"ship_time": "2026-7-1"}, {"ship_time": "2026/07/01"}, {"ship_time": "2026-02-30"},
        {"ship_time": "2026-07-01T10:00:00"}, {"ship_time": "昨天"}, {"ship_time": "2026/7/1 9:05:03"},
        {"ship_time": " 2026-07-01 10:00:00 "}, {"ship_time": None},
    ])
    assert r[0].ship_time == dt.datetime(2026, 7, 1) and r[0].error_message == ""
    assert r[1].ship_time == dt.datetime(2026, 7, 1) and r[1].error_message == ""
    for bad in (r[2], r[3], r[4]):
        assert bad.error_message == "ship_time不是有效日期; ship_time不能为空"
        assert bad.ship_time == dt.datetime(1970, 1, 1) and bad.warning_message.startswith("发货时间为空")
    assert r[5].ship_time == dt.datetime(2026, 7, 1, 9, 5, 3)
    assert r[6].ship_time == dt.datetime(2026, 7, 1, 10)
    assert r[7].error_message == "ship_time不能为空"


def test_text_profit_and_order_of_messages(spark):
    long_name = "长" * 300
    r = run(spark, [
        {"product_name": long_name}, {"dept": "　 线上一部\t"}, {"dept": "   "},
        {"excel_profit": "50.05"}, {"excel_profit": "50.06"}, {"excel_profit": ""},
        {"qty": "abc", "customer_no": None}, {"express_fee": "12", "logistics_fee": "5"},
    ])
    assert r[0].product_name == "长" * 255
    assert r[1].dept == "线上一部"
    assert r[2].error_message == "dept不能为空"
    assert r[3].warning_message == ""
    assert r[4].warning_message == "Excel利润与系统计算利润不一致"
    assert r[5].error_message == "excel_profit不能为空" and r[5].warning_message == "Excel利润与系统计算利润不一致"
    assert r[6].error_message == "qty不是有效数字; customer_no不能为空"
    assert r[7].profit == Decimal("50.00")


def test_profit_is_compared_and_rounded_last(spark):
    r = run(spark, [
        {"share_receivable": "100.004", "cost": "50.004", "excel_profit": "50"},
        {"share_receivable": "100.044", "cost": "49.994", "excel_profit": "50"},
        {"share_receivable": "100.045", "cost": "49.994", "excel_profit": "50"},
        {"share_receivable": "50.03", "cost": "50", "excel_profit": ""},
        {"excel_profit": "abc"},
        {"share_receivable": "100.0149", "cost": "50.01", "excel_profit": "50"},
    ])
    assert [str(x.profit) for x in r] == ["50.00", "50.05", "50.05", "0.03", "50.00", "50.00"]
    warned = "Excel利润与系统计算利润不一致"
    assert [x.warning_message for x in r] == ["", "", warned, "", warned, ""]


def test_headers_and_blank_rows(spark):
    files = spark.createDataFrame([
        ("F1", list(MANDATORY_HEADERS)),
        ("F2", [h for h in MANDATORY_HEADERS if h != "成本金额"] + ["备注"]),
        ("F3", [f" {h} " for h in reversed(MANDATORY_HEADERS)] + ["货品分类"]),
    ], "batch_no string, headers array<string>")
    missing = sorted((r.batch_no, r.missing_header) for r in header_findings(files).collect())
    assert missing == [("F2", "成本金额")]
    rows = spark.createDataFrame(
        [("F1", 2, *["x"] * len(LANDING_FIELDS)), ("F1", 3, *[None] * len(LANDING_FIELDS)),
         ("F1", 4, *[""] * len(LANDING_FIELDS)), ("F2", 2, *["x"] * len(LANDING_FIELDS))], SCHEMA)
    kept = sorted((r.batch_no, r.row_no) for r in landed_rows(files, rows).collect())
    assert kept == [("F1", 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validation_is_one_row_per_kept_landing_row(spark, folder):
    import os

    from tests.conftest import data_root

    base = os.path.join(data_root(), folder)
    files = spark.read.parquet(os.path.join(base, "landing_files.parquet"))
    rows = spark.read.parquet(os.path.join(base, "landing_rows.parquet"))
    kept = landed_rows(files, rows)
    out = validation.validate(kept)
    assert out.count() == kept.count()
    assert out.where("error_message is null or warning_message is null or profit is null").count() == 0
