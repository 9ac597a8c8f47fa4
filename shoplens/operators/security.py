"""Row-level security: user policies, per-user views of the fact, role administration.

A user's policy per scope type (dept, platform, shop) is either *all* (an admin
role or a ``'*'`` scope row) or the union of the values of the user's roles; a
type with neither shows nothing.  A line is visible when all three types admit
its ``dept``, ``platform`` and ``shop_name``.

Per-user measures never join users to fact rows directly.  Users are first
reduced to their *distinct* policies (many users share the same roles), the
visibility test runs on distinct (dept, platform, shop) cells of the fact
(a dimension-sized set), and the fact is pre-aggregated by cell before it meets
the policies.  Only policy-level results are fanned out to users at the end.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.numbers import dsum
from shoplens.functions.text import strip_ws
from shoplens.operators.topk import top_k_per_group
from shoplens.schema import SCOPE_COLUMNS, SCOPE_TYPES, SEED_ROLES

PLURAL = {"dept": "depts", "platform": "platforms", "shop": "shops"}
CELL = ["dept", "platform", "shop_name"]
POLICY_COLUMNS = ["all_dept", "depts", "all_platform", "platforms", "all_shop", "shops"]


def _sorted_set(c: Column) -> Column:
    return F.array_sort(F.collect_set(c))


def resolve_policies(users: DataFrame, links: DataFrame, roles: DataFrame, scopes: DataFrame) -> DataFrame:
    """One row per active user: permissions, all-flags and sorted value lists per scope type."""
    active = users.where(F.col("is_active")).select("user_id", "username")
    user_roles = links.join(roles.select("role_id", "role_code", "permissions"), "role_id")
    perms = user_roles.select(
        "user_id",
        F.explode(F.concat(
            F.split(F.col("permissions"), ","),
            F.when(F.col("role_code") == "admin", F.array(F.lit("admin"))).otherwise(F.array().cast("array<string>")),
        )).alias("perm"),
    ).select("user_id", strip_ws("perm").alias("perm")).where(F.col("perm") != "")
    perm_agg = perms.groupBy("user_id").agg(_sorted_set("perm").alias("permissions"))
    admin = user_roles.groupBy("user_id").agg(F.max(F.col("role_code") == "admin").alias("is_admin"))
    scoped = user_roles.select("user_id", "role_id").join(scopes.select("role_id", "scope_type", "scope_value"),
                                                            "role_id")
    aggs = []
    for t in SCOPE_TYPES:
        is_t = F.col("scope_type") == t
        aggs.append(F.max(is_t & (F.col("scope_value") == "*")).alias(f"_star_{t}"))
        aggs.append(_sorted_set(F.when(is_t & (F.col("scope_value") != "*"), F.col("scope_value"))).alias(f"_v_{t}"))
    scope_agg = scoped.groupBy("user_id").agg(*aggs)
    joined = active.join(perm_agg, "user_id", "left").join(admin, "user_id", "left").join(scope_agg, "user_id", "left")
    empty = F.array().cast("array<string>")
    cols = [F.col("user_id"), F.col("username"), F.coalesce(F.col("permissions"), empty).alias("permissions")]
    for t in SCOPE_TYPES:
        flag = F.coalesce(F.col("is_admin"), F.lit(False)) | F.coalesce(F.col(f"_star_{t}"), F.lit(False))
        cols.append(flag.alias(f"all_{t}"))
        cols.append(F.when(flag, empty).otherwise(F.coalesce(F.col(f"_v_{t}"), empty)).alias(PLURAL[t]))
    out = joined.select(*cols)
    nothing = F.lit(False)
    for t in SCOPE_TYPES:
        nothing = nothing | (~F.col(f"all_{t}") & (F.size(PLURAL[t]) == 0))
    return out.withColumn("sees_nothing", nothing)


def visible(policy_prefix: str = "") -> Column:
    """Visibility of a fact cell (dept, platform, shop_name) under a policy's columns."""
    cond = F.lit(True)
    for t in SCOPE_TYPES:
        col = F.col(SCOPE_COLUMNS[t])
        cond = cond & (F.col(f"{policy_prefix}all_{t}") | F.array_contains(F.col(f"{policy_prefix}{PLURAL[t]}"), col))
    return cond


def _policy_ids(policies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users -> policy_id, distinct policies with their id)."""
    pid = F.sha2(F.to_json(F.struct(*POLICY_COLUMNS)), 256)
    users = policies.select("user_id", "username", pid.alias("policy_id"))
    distinct = policies.where(~F.col("sees_nothing")).select(pid.alias("policy_id"), *POLICY_COLUMNS).distinct()
    return users, distinct


def _visible_cells(policies: DataFrame, cells: DataFrame) -> DataFrame:
    """(policy_id, dept, platform, shop_name) pairs for every distinct policy and fact cell it may see.

    Each policy is indexed under the values of one scope type that it restricts (shops before platforms before
    departments), and a cell looks up its own values there; the other types are checked on what is found.  Only the one
    policy that restricts nothing meets every cell.
    """
    kind, values = F.lit(""), F.array(F.lit(""))
    for t in SCOPE_TYPES:
        kind = F.when(~F.col(f"all_{t}"), F.lit(t)).otherwise(kind)
        values = F.when(~F.col(f"all_{t}"), F.col(PLURAL[t])).otherwise(values)
    index = policies.withColumns({"kind": kind, "value": F.explode(values)})
    lookups = [F.struct(F.lit(t).alias("kind"), F.col(SCOPE_COLUMNS[t]).alias("value")) for t in SCOPE_TYPES]
    own = cells.select("*", F.inline(F.array(*lookups, F.struct(F.lit("").alias("kind"), F.lit("").alias("value")))))
    return own.join(index, ["kind", "value"]).where(visible()).select("policy_id", *CELL)


def _per_policy(policies: DataFrame, lines: DataFrame, keys: list[str],
                measures: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Pre-aggregate ``lines`` by cell + ``keys``, join visible (policy, cell) pairs.

    Returns ``(users -> policy_id, rows of policy_id + keys + pre-aggregated measures)``.
    """
    users, distinct = _policy_ids(policies)
    pre = lines.groupBy(*CELL, *keys).agg(*[m.alias(n) for n, m in measures.items()])
    cells = pre.select(*CELL).distinct()
    pairs = _visible_cells(distinct, cells)
    return users, pre.join(pairs, CELL)


def _visible_orders(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct orders per policy.  Orders with lines in the same cells are counted together before they meet the policies."""
    touched = lines.select("order_no", F.struct(*CELL).alias("cell")).distinct().groupBy("order_no").agg(
        F.array_sort(F.collect_list("cell")).alias("cells"))
    together = touched.groupBy("cells").agg(F.count("order_no").alias("orders"))
    seen = together.select("cells", "orders", F.inline("cells")).join(pairs, CELL).select("policy_id", "cells", "orders").distinct()
    return seen.groupBy("policy_id").agg(F.sum("orders").alias("orders"))


def scope_join(spark: SparkSession, policies: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales totals of the lines each active user may see; zeros when none."""
    users, distinct = _policy_ids(policies)
    per_cell = lines.groupBy(*CELL).agg(
        F.sum("share_receivable").alias("revenue"), F.sum("qty").alias("qty"), F.sum("profit").alias("profit"),
        F.count(F.lit(1)).alias("lines"))
    pairs = _visible_cells(distinct, per_cell.select(*CELL))
    sums = per_cell.join(pairs, CELL).groupBy("policy_id").agg(
        dsum("revenue").alias("revenue"), dsum("qty").alias("qty"), dsum("profit").alias("profit"),
        F.sum("lines").cast("bigint").alias("lines"))
    per_policy = sums.join(_visible_orders(lines, pairs), "policy_id")
    out = users.join(per_policy, "policy_id", "left")
    zero = F.lit(0)
    return out.select(
        "user_id", "username",
        F.coalesce("revenue", zero.cast("decimal(20,2)")).alias("revenue"),
        F.coalesce("qty", zero.cast("decimal(20,2)")).alias("qty"),
        F.coalesce("profit", zero.cast("decimal(20,2)")).alias("profit"),
        F.coalesce("lines", zero.cast("bigint")).alias("lines"),
        F.coalesce("orders", zero.cast("bigint")).alias("orders"),
    )


def scoped_daily_revenue(spark: SparkSession, policies: DataFrame, lines: DataFrame) -> DataFrame:
    """Per active user and ship day with visible lines: revenue, profit and lines."""
    dated = lines.withColumn("stat_date", F.to_date("ship_time"))
    users, rows = _per_policy(policies, dated, ["stat_date"], {
        "revenue": F.sum("share_receivable"), "profit": F.sum("profit"), "lines": F.count(F.lit(1)),
    })
    per_policy = rows.groupBy("policy_id", "stat_date").agg(
        dsum("revenue").alias("revenue"), dsum("profit").alias("profit"), F.sum("lines").cast("bigint").alias("lines"))
    return users.join(per_policy, "policy_id").select("user_id", "stat_date", "revenue", "profit", "lines")


def scoped_top_products(spark: SparkSession, policies: DataFrame, lines: DataFrame, n: int = 10) -> DataFrame:
    """Per active user, the ``n`` products with most revenue among the visible lines."""
    users, rows = _per_policy(policies, lines, ["product_no"], {
        "revenue": F.sum("share_receivable"), "profit": F.sum("profit"), "product_name": F.max("product_name"),
    })
    per_policy = rows.groupBy("policy_id", "product_no").agg(
        F.max("product_name").alias("product_name"), dsum("revenue").alias("revenue"), dsum("profit").alias("profit"))
    ranked = top_k_per_group(per_policy, ["policy_id"], [F.col("revenue").desc(), F.col("product_no").asc()], n,
                             salt_from=["product_no"])
    return users.join(ranked, "policy_id").select("user_id", F.col("rank").cast("int").alias("rank"), "product_no",
                                                  "product_name", "revenue", "profit")


def apply_scope(lines: DataFrame, policy: dict) -> DataFrame:
    """Restrict lines to one resolved policy (a row of ``resolve_policies`` as a dict)."""
    out = lines
    for t in SCOPE_TYPES:
        if policy.get(f"all_{t}"):
            continue
        values = list(policy.get(PLURAL[t]) or [])
        out = out.where(F.col(SCOPE_COLUMNS[t]).isin(values)) if values else out.where(F.lit(False))
    return out


# ---------------------------------------------------------------- administration


def user_role_list(users: DataFrame, links: DataFrame, roles: DataFrame) -> DataFrame:
    """Every account with its role names ordered by role id and joined by ' / ' (null without roles)."""
    named = links.join(roles.select("role_id", "role_name"), "role_id")
    agg = named.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("role_id", "role_name"))).alias("_roles"))
    out = users.join(agg, "user_id", "left")
    names = F.array_join(F.transform(F.col("_roles"), lambda r: r["role_name"]), " / ")
    return out.select("user_id", "username", "display_name", "is_active",
                      F.when(F.size(F.coalesce(F.col("_roles"), F.array())) > 0, names).alias("role_names"))


def role_matrix(roles: DataFrame, scopes: DataFrame) -> DataFrame:
    """One row per role with its dept, platform and shop values sorted and comma-joined."""
    aggs = [
        F.array_join(_sorted_set(F.when(F.col("scope_type") == t, F.col("scope_value"))), ",").alias(PLURAL[t])
        for t in SCOPE_TYPES
    ]
    per_role = scopes.groupBy("role_id").agg(*aggs)
    out = roles.select("role_id", "role_code", "role_name").join(per_role, "role_id", "left")
    return out.select("role_id", "role_code", "role_name",
                      *[F.coalesce(F.col(PLURAL[t]), F.lit("")).alias(PLURAL[t]) for t in SCOPE_TYPES])


def parse_scope_text(c: Column) -> Column:
    """Scope text -> value list: '，' counts as ',', items trimmed, blanks dropped, '*' wins, distinct."""
    items = F.split(F.regexp_replace(F.coalesce(c, F.lit("")), "，", ","), ",")
    kept = F.filter(F.transform(items, lambda x: strip_ws(x)), lambda x: x != "")
    return F.when(F.array_contains(kept, "*"), F.array(F.lit("*"))).otherwise(F.array_distinct(kept))


def replace_role_scopes(spark: SparkSession, scopes: DataFrame, updates: Iterable[tuple]) -> DataFrame:
    """New role_scopes rows after replacing the scopes of the roles in ``updates``.

    ``updates`` holds ``(role_id, dept_text, platform_text, shop_text)`` tuples.
    """
    upd = spark.createDataFrame(list(updates), "role_id bigint, dept string, platform string, shop string")
    kept = scopes.join(F.broadcast(upd.select("role_id")), "role_id", "left_anti").select(
        "role_id", "scope_type", "scope_value")
    parsed = upd.select("role_id", F.inline(F.array(*[
        F.struct(F.lit(t).alias("scope_type"), parse_scope_text(F.col(t)).alias("values")) for t in SCOPE_TYPES
    ])))
    new = parsed.select("role_id", "scope_type", F.explode("values").alias("scope_value"))
    return kept.unionByName(new)


def role_seed_check(spark: SparkSession, roles: DataFrame, scopes: DataFrame, links: DataFrame,
                    users: DataFrame) -> DataFrame:
    """Presence, scope rows, '*' types and active accounts of the four seed roles."""
    seeds = spark.createDataFrame([(c,) for c in SEED_ROLES], "role_code string")
    found = seeds.join(roles.select("role_code", "role_id"), "role_code", "left")
    scope_stats = scopes.groupBy("role_id").agg(
        F.count(F.lit(1)).alias("scope_rows"),
        F.countDistinct(F.when(F.col("scope_value") == "*", F.col("scope_type"))).alias("star_types"))
    active = links.join(users.where(F.col("is_active")).select("user_id"), "user_id").groupBy("role_id").agg(
        F.countDistinct("user_id").alias("active_users"))
    out = found.join(scope_stats, "role_id", "left").join(active, "role_id", "left")
    return out.select(
        "role_code", F.col("role_id").isNotNull().alias("present"),
        F.coalesce("scope_rows", F.lit(0)).cast("bigint").alias("scope_rows"),
        F.coalesce("star_types", F.lit(0)).cast("bigint").alias("star_types"),
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
    )


def user_policy(policies: DataFrame, user_id: int) -> dict:
    """One user's resolved policy as a dict (one row of ``resolve_policies``); sees nothing when absent."""
    row = policies.where(F.col("user_id") == F.lit(user_id)).limit(1).collect()
    if not row:
        return {f"all_{t}": False for t in SCOPE_TYPES} | {PLURAL[t]: [] for t in SCOPE_TYPES}
    return row[0].asDict()


def scoped(lines: DataFrame, policies: DataFrame, user_id: int, requested: dict | None = None) -> DataFrame:
    """Lines one user may see, optionally narrowed by requested dept / platform / shop_name values.

    A request narrows inside the user's scope and never widens it.
    """
    out = apply_scope(lines, user_policy(policies, user_id))
    for col, value in (requested or {}).items():
        if value:
            out = out.where(F.col(col) == F.lit(value))
    return out


def access_review(users: DataFrame, links: DataFrame, roles: DataFrame, scopes: DataFrame, lines: DataFrame) -> DataFrame:
    """Accounts, roles and scope values to clean up: those that grant nothing, or grant it to nobody who works here."""

    def finding(name: str, rows: DataFrame, subject: str, label: str, detail: Column) -> DataFrame:
        return rows.select(F.lit(name).alias("finding"), F.col(subject).alias("subject_id"), F.col(label).alias("subject"),
                           detail.alias("detail"))

    held = links.select("user_id", "role_id").distinct().join(users.select("user_id", "username", "is_active"), "user_id")
    in_use = held.where("is_active").select("role_id")
    values = lines.select(*CELL).distinct().select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("scope_type"), F.col(SCOPE_COLUMNS[t]).alias("scope_value")) for t in SCOPE_TYPES])).alias("v")).select("v.*")
    dead = (scopes.where(F.col("scope_type").isin(*SCOPE_TYPES) & (F.col("scope_value") != "*")).select("role_id", "scope_type", "scope_value").distinct()
            .join(roles.select("role_id", "role_code"), "role_id").join(values.distinct(), ["scope_type", "scope_value"], "left_anti"))
    none = F.lit("")
    return (finding("inactive_with_role", held.where("NOT is_active").join(roles, "role_id"), "user_id", "username", F.col("role_code"))
            .union(finding("sees_nothing", resolve_policies(users, links, roles, scopes).where("sees_nothing"), "user_id", "username", none))
            .union(finding("unused_role", roles.join(in_use, "role_id", "left_anti"), "role_id", "role_code", none))
            .union(finding("dead_scope", dead, "role_id", "role_code", F.concat("scope_type", F.lit(":"), "scope_value"))))
