"""Screens within one user's scope and filters, against sums over the lines that the user may see."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import staff_view
from shoplens.plans import jobs
from shoplens.sources.tables import order_lines


@pytest.fixture(scope="module")
def seen(spark, sf0001):
    """The first restricted user and the lines visible to them, by a test of each line against the policy."""
    policies = jobs.resolve_policies(spark, sf0001)
    user = staff_view.first_restricted_user(policies)
    policy = policies.where(F.col("user_id") == user).first()
    lines = [r for r in order_lines(spark, sf0001).where("ship_time >= '2023-10-01' and ship_time < '2026-01-01'").collect()
             if (policy.all_dept or r.dept in policy.depts) and (policy.all_platform or r.platform in policy.platforms)
             and (policy.all_shop or r.shop_name in policy.shops)]
    return user, lines


def test_dashboard_page(spark, sf0001, seen):
    user, lines = seen
    lines = [r for r in lines if any("hx0000" in (v or "").lower() for v in (r.product_name, r.product_no, r.sku_id))]
    rows = jobs.scoped_dashboard(spark, sf0001).collect()
    summary = [r for r in rows if r.section == "summary"]
    assert len(summary) == 1 and summary[0].position == 1 and summary[0].label == ""
    assert summary[0].revenue == sum(r.share_receivable for r in lines)
    assert summary[0].orders == len({r.order_no for r in lines})
    trend = {r.label: r.orders for r in rows if r.section == "trend"}
    assert trend == {m: len({r.order_no for r in lines if f"{r.ship_time:%Y-%m}" == m}) for m in {f"{r.ship_time:%Y-%m}" for r in lines}}
    for name in ("trend", "platform", "product"):
        found = [r for r in rows if r.section == name]
        assert sorted(r.position for r in found) == list(range(1, len(found) + 1))
        assert all(r.previous_revenue is None for r in found)


def test_metric_query_stays_in_scope(spark, sf0001, seen):
    user, lines = seen
    rows = jobs.scoped_metric_query(spark, sf0001, dimensions=("platform",)).collect()
    assert {r.platform: r.revenue for r in rows} == {
        p: sum(r.share_receivable for r in lines if r.platform == p) for p in {r.platform for r in lines}}
    assert sum(r.revenue_share for r in rows) == pytest.approx(100)
    hidden = order_lines(spark, sf0001).select("platform").distinct().collect()
    for platform in {r.platform for r in hidden} - {r.platform for r in lines}:
        assert jobs.scoped_metric_query(spark, sf0001, filters={"platform": platform}).collect() == []
    assert jobs.scoped_metric_query(spark, sf0001, user=-1).collect() == []


def test_long_and_reversed_ranges_are_refused(spark, sf0001):
    for start, end in (("2025-02-01", "2025-01-01"), ("2020-01-01", "2025-01-01")):
        with pytest.raises(ValueError):
            jobs.scoped_dashboard(spark, sf0001, start, end)


def test_masked_export_has_all_lines(spark, sf0001, tmp_path):
    out = str(tmp_path / "lines")
    rows = jobs.export_orders_masked(spark, sf0001, out=out)
    lines = order_lines(spark, sf0001).where("ship_time >= '2023-01-01' and ship_time < '2026-01-01'")
    assert rows.count() == lines.count() == spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(out).count()
    phones = {r[0] for r in lines.select("receiver_phone").distinct().collect() if r[0] and len(r[0]) >= 7}
    assert not phones & {r[0].lstrip("'") for r in rows.select("receiver_phone").distinct().collect()}


def test_product_rankings_from_lines_and_from_the_stored_aggregate(spark, sf0001, seen):
    _, lines = seen
    rows = jobs.scoped_product_ranking(spark, sf0001).collect()
    assert {(r.request, r.source) for r in rows} == {(1, "aggregate"), (2, "lines")}
    for request, first, last, columns in ((1, "2023-10-01", "2025-12-31", ("product_name", "product_no")),
                                          (2, "2023-10-10", "2025-12-20", ("product_name", "product_no", "sku_id"))):
        sums = {}
        for r in lines:
            if first <= f"{r.ship_time:%Y-%m-%d}" <= last and any("hx0000" in r[c].lower() for c in columns):
                key = (r.product_no, r.category, r.product_classification, "" if request == 1 else r.product_name)
                sums[key] = sums.get(key, 0) + r.share_receivable
        found = [r for r in rows if r.request == request]
        assert sorted(r.position for r in found) == list(range(1, min(100, len(sums)) + 1))
        assert all(r.revenue == sums[r.product_no, r.category, r.product_classification, "" if request == 1 else r.product_name] for r in found)
        assert [r.revenue for r in sorted(found, key=lambda r: r.position)] == sorted(sums.values(), reverse=True)[:100]
