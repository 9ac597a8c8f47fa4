"""Row-level security: policy resolution cases and per-user totals against a brute-force loop."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from shoplens.operators import security
from shoplens.operators.filters import DateRange, in_range
from tests.conftest import data_root

# Accounts, roles and scopes below are made up for the test.
USERS = [(1, "u1", "U1", True), (2, "u2", "U2", True), (3, "u3", "U3", True), (4, "u4", "U4", True),
         (5, "u5", "U5", False), (6, "u6", "U6", True), (7, "u7", "U7", True), (8, "u8", "U8", True)]
ROLES = [(1, "admin", "Admin", "dashboard,orders"), (2, "analyst", "Analyst", "dashboard, analytics"),
         (3, "r3", "Regional", "orders"), (4, "viewer", "Viewer", "dashboard"),
         (5, "r5", "Asia dept", "orders"), (6, "r6", "Building", "export"), (7, "r7", "No platform", "orders")]
LINKS = [(1, 1), (2, 2), (3, 3), (4, 4), (5, 2), (6, 5), (6, 6), (8, 7)]
SCOPES = [
    (1, 2, "dept", "*"), (2, 2, "platform", "*"), (3, 2, "shop", "*"),
    (4, 3, "dept", "ASIA"), (5, 3, "dept", "EUROPE"), (6, 3, "platform", "*"), (7, 3, "shop", "*"),
    (8, 5, "dept", "ASIA"), (9, 5, "shop", "*"), (10, 6, "platform", "BUILDING"),
    (11, 7, "dept", "ASIA"), (12, 7, "shop", "*"),
]


@pytest.fixture(scope="module")
def tables(spark):
    users = spark.createDataFrame(USERS, "user_id bigint, username string, display_name string, is_active boolean")
    roles = spark.createDataFrame(ROLES, "role_id bigint, role_code string, role_name string, permissions string")
    links = spark.createDataFrame(LINKS, "user_id bigint, role_id bigint")
    scopes = spark.createDataFrame(SCOPES, "scope_id bigint, role_id bigint, scope_type string, scope_value string")
    return users, links, roles, scopes


def test_policies(tables):
    rows = {r.username: r for r in security.resolve_policies(*tables).collect()}
    assert set(rows) == {"u1", "u2", "u3", "u4", "u6", "u7", "u8"}
    assert rows["u1"].all_dept and rows["u1"].all_shop and "admin" in rows["u1"].permissions
    assert rows["u2"].permissions == ["analytics", "dashboard"] and not rows["u2"].sees_nothing
    assert rows["u3"].depts == ["ASIA", "EUROPE"] and rows["u3"].all_platform and rows["u3"].all_shop
    assert rows["u4"].sees_nothing
    assert rows["u6"].depts == ["ASIA"] and rows["u6"].platforms == ["BUILDING"] and rows["u6"].all_shop
    assert not rows["u6"].sees_nothing
    assert rows["u7"].sees_nothing and rows["u7"].permissions == []
    assert rows["u8"].sees_nothing


def test_scope_text():
    from pyspark.sql import SparkSession
    from pyspark.sql import functions as F

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([("A，B, ,C",), ("A,*",), ("",)], "t string")
    got = [r[0] for r in df.select(security.parse_scope_text(F.col("t"))).collect()]
    assert got == [["A", "B", "C"], ["*"], []]


def test_user_list_and_matrix(tables):
    users, links, roles, scopes = tables
    names = {r.username: r.role_names for r in security.user_role_list(users, links, roles).collect()}
    assert names["u6"] == "Asia dept / Building" and names["u7"] is None
    matrix = {r.role_code: r for r in security.role_matrix(roles, scopes).collect()}
    assert matrix["r3"].depts == "ASIA,EUROPE" and matrix["viewer"].shops == ""


def _visible(policy, line) -> bool:
    for t, col in (("dept", "dept"), ("platform", "platform"), ("shop", "shop_name")):
        if policy[f"all_{t}"]:
            continue
        if line[col] not in policy[security.PLURAL[t]]:
            return False
    return True


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_per_user_totals_match_brute_force(spark, folder):
    base = os.path.join(data_root(), folder)
    def read(n):
        return spark.read.parquet(os.path.join(base, f"{n}.parquet"))

    policies = security.resolve_policies(read("staff_accounts"), read("staff_role_links"), read("access_roles"),
                                         read("role_scopes"))
    rng = DateRange(dt.date(2023, 1, 1), dt.date(2025, 12, 31))
    lines = in_range(read("order_lines"), rng)
    got = {r.user_id: r for r in security.scope_join(spark, policies, lines).collect()}
    facts = [r.asDict() for r in lines.select("dept", "platform", "shop_name", "order_no", "share_receivable",
                                              "profit").collect()]
    for p in policies.collect():
        seen = [x for x in facts if _visible(p.asDict(), x)] if not p.sees_nothing else []
        row = got[p.user_id]
        assert row.lines == len(seen)
        assert row.orders == len({x["order_no"] for x in seen})
        assert row.revenue == sum((x["share_receivable"] for x in seen), Decimal("0"))


def test_scoped_lines_narrow_and_never_widen(spark, tables):
    policies = security.resolve_policies(*tables)
    rows = [("ASIA", "BUILDING", "S1"), ("ASIA", "MACHINERY", "S2"), ("EUROPE", "BUILDING", "S3"),
            ("AFRICA", "BUILDING", "S4")]
    lines = spark.createDataFrame(rows, "dept string, platform string, shop_name string")

    def seen(uid, req=None):
        return sorted(r.shop_name for r in security.scoped(lines, policies, uid, req).collect())

    assert seen(1) == ["S1", "S2", "S3", "S4"]
    assert seen(3) == ["S1", "S2", "S3"]
    assert seen(3, {"dept": "AFRICA"}) == []
    assert seen(3, {"platform": "BUILDING"}) == ["S1", "S3"]
    assert seen(6) == ["S1"]
    assert seen(4) == [] and seen(7) == [] and seen(99) == []


def test_replace_role_scopes(spark, tables):
    _, _, _, scopes = tables
    out = security.replace_role_scopes(spark, scopes, [(3, "线上一部，线上二部, ,", "*,LeMall", ""),
                                                       (9, "X", "", "S")])
    rows = sorted((r.role_id, r.scope_type, r.scope_value) for r in out.collect())
    assert (3, "dept", "线上一部") in rows and (3, "dept", "线上二部") in rows
    assert [r for r in rows if r[0] == 3 and r[1] != "dept"] == [(3, "platform", "*")]
    assert [r for r in rows if r[0] == 9] == [(9, "dept", "X"), (9, "shop", "S")]
    untouched = sorted((r[1], r[2], r[3]) for r in SCOPES if r[1] not in (3, 9))
    assert [r for r in rows if r[0] not in (3, 9)] == untouched


def test_access_review(spark):
    # accounts and roles are made up for the test
    users = spark.createDataFrame([(1, "ann", True), (2, "bob", False), (3, "cy", True)], "user_id long, username string, is_active boolean")
    links = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (8, 11), (1, 99)], "user_id long, role_id long")
    roles = spark.createDataFrame([(10, "sales", ""), (11, "old", "")], "role_id long, role_code string, permissions string")
    scopes = spark.createDataFrame(
        [(1, 10, "dept", "A"), (2, 10, "dept", "a"), (3, 10, "platform", "*"), (4, 10, "shop", "S"), (5, 77, "shop", "none")],
        "scope_id long, role_id long, scope_type string, scope_value string")
    lines = spark.createDataFrame([("A", "P", "S")], "dept string, platform string, shop_name string")
    found = sorted(tuple(r) for r in security.access_review(users, links, roles, scopes, lines).collect())
    assert found == [("dead_scope", 10, "sales", "dept:a"), ("inactive_with_role", 2, "bob", "old"),
                     ("inactive_with_role", 2, "bob", "sales"), ("sees_nothing", 3, "cy", ""), ("unused_role", 11, "old", "")]
