"""Small helpers: date ranges, presets, aggregate routing, masking, shares, spreadsheet safety."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.numbers import change_pct, pct
from shoplens.functions.text import like_contains, mask_address, mask_name, mask_phone, spreadsheet_safe
from shoplens.operators import kpis
from shoplens.operators.aggregates import can_use_global_monthly, can_use_product_monthly
from shoplens.operators.filters import DateRange, Filters, default_range, named_ranges
from shoplens.sources.tables import order_lines


def test_range_validation():
    with pytest.raises(ValueError):
        DateRange.of("2026-07-02", "2026-07-01").validate()
    with pytest.raises(ValueError):
        DateRange.of("2020-01-01", "2026-07-01").validate()
    assert DateRange.of("2025-03-01", "2025-05-31").previous() == DateRange.of("2024-11-29", "2025-02-28")
    assert DateRange.months("2025-03", "2025-03").previous_month() == DateRange.of("2025-02-01", "2025-02-28")
    with pytest.raises(ValueError):
        DateRange.of("not-a-date", "2026-07-01")


def test_presets():
    today = dt.date(2026, 7, 9)  # a Thursday
    assert default_range(today) == DateRange.of("2026-06-01", "2026-06-30")


def test_named_ranges():
    found = {n: (str(r.start), str(r.end)) for n, r in named_ranges(dt.date(2024, 3, 3)).items()}  # a Sunday
    assert found == {
        "last7": ("2024-02-26", "2024-03-03"), "last30": ("2024-02-03", "2024-03-03"), "lastYear": ("2023-03-05", "2024-03-03"),
        "lastWeek": ("2024-02-19", "2024-02-25"), "thisMonth": ("2024-03-01", "2024-03-03"), "lastMonth": ("2024-02-01", "2024-02-29"),
        "quarter": ("2024-01-01", "2024-03-03"), "thisYear": ("2024-01-01", "2024-03-03"),
        "firstHalf": ("2024-01-01", "2024-06-30"), "secondHalf": ("2024-07-01", "2024-12-31")}


def test_named_periods_equal_single_summaries(spark, sf0001):
    lines = order_lines(spark, sf0001)
    ranges = named_ranges(dt.date(2025, 8, 20))
    chosen = {n: ranges[n] for n in ("last7", "quarter", "secondHalf")} | {"future": DateRange.of("2090-01-01", "2090-01-31")}
    rows = kpis.compare_periods(lines, chosen).collect()
    assert {r.period for r in rows} == set(chosen)
    for r in rows:
        one = kpis.dashboard_summary(lines, chosen[r.period]).first().asDict()
        assert {c: v for c, v in r.asDict().items() if c in one} == {c: one[c] for c in r.asDict() if c in one}


def test_aggregate_routing():
    whole = Filters(DateRange.of("2026-05-01", "2026-06-30"))
    assert can_use_product_monthly(whole)
    assert not can_use_product_monthly(Filters(DateRange.of("2026-05-02", "2026-06-30")))
    assert not can_use_product_monthly(Filters(DateRange.of("2026-05-01", "2026-06-30"), order_no="SO1"))
    one = Filters(DateRange.of("2026-05-01", "2026-05-31"))
    assert can_use_global_monthly(one, unrestricted=True)
    assert not can_use_global_monthly(whole, unrestricted=True)
    assert not can_use_global_monthly(Filters(one.range, dept="线上"), unrestricted=True)
    assert not can_use_global_monthly(one, unrestricted=False)


def test_masking_shares_and_safety(spark):
    # receiver values made up for the test
    df = spark.createDataFrame(
        [("王小明", "13800138000", "北京市海淀区中关村大街1号", "=SUM(A1)", 30, 100, 10),
         ("王", "12345", "短地址", "@x", 20, 0, 0), ("", "", "", "ok", 0, 50, -25)],
        "n string, p string, a string, t string, x int, total int, prev int")
    rows = df.select(mask_name("n"), mask_phone("p"), mask_address("a"), spreadsheet_safe("t"),
                     pct(F.col("x"), F.col("total")), change_pct(F.col("x"), F.col("prev"))).collect()
    assert tuple(rows[0])[:4] == ("王**", "138****8000", "北京市***街1号", "'=SUM(A1)")
    assert tuple(rows[1])[:4] == ("*", "***", "***", "'@x")
    assert tuple(rows[2])[:4] == ("", "", "", "ok")
    assert rows[0][4] == 30.0 and rows[1][4] == 0.0
    assert rows[0][5] == 200.0 and rows[1][5] is None and rows[2][5] == 100.0


def test_search_text_with_backslashes_and_wildcards(spark):
    df = spark.createDataFrame([("a\\b",), ("A\\Bc",), ("ab",), ("a%b",), ("axxb",)], "t string")
    found = {text: sorted(r.t for r in df.where(like_contains("t", text)).collect()) for text in ("a\\b", "\\", "a%b", "a_b")}
    assert found == {"a\\b": ["A\\Bc", "a\\b"], "\\": ["A\\Bc", "a\\b"], "a%b": ["A\\Bc", "a%b", "a\\b", "ab", "axxb"],
                     "a_b": ["A\\Bc", "a%b", "a\\b"]}
