"""Named jobs over a warehouse folder.

Each function takes ``(spark, base)`` where ``base`` is a folder holding the
warehouse tables as ``<table>.parquet``, reads what it needs, and returns the
job's result as a lazy DataFrame.  Parameters default to the values the
back-office screens use; every function also accepts them as keyword
arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import (
    aggregates, baskets, batches, bridge, customers, fingerprint, kpis, quality, questions, security, semantic, sketches, staff_view,
    validation,
)
from shoplens.operators.filters import DateRange, Filters, in_range, named_ranges
from shoplens.plans import export, import_run, routing
from shoplens.plans.warehouse import Warehouse, month_counts
from shoplens.session import new_work_dir
from shoplens.sources.tables import order_lines, read_table, table_path

QUARTER = ("2025-03-01", "2025-05-31")
HALF_YEAR = ("2025-01-01", "2025-06-30")
ALL_YEARS = ("2023-01-01", "2025-12-31")
STAFF_RANGE = ("2023-10-01", "2025-12-31")
MONTH = "2025-05"
MONTHS = ("2025-03", "2025-05")


def _rng(start: str, end: str) -> DateRange:
    return DateRange.of(start, end)


# ---------------------------------------------------------------- KPIs from the fact


def dashboard_summary(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    return kpis.dashboard_summary(order_lines(spark, base), _rng(start, end))


def named_periods(spark: SparkSession, base: str, today: str = "2023-12-20") -> DataFrame:
    """Headline figures of all date ranges that screens offer by name."""
    return kpis.compare_periods(order_lines(spark, base), named_ranges(dt.date.fromisoformat(today)))


def sales_trend(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    return kpis.sales_trend(order_lines(spark, base), _rng(start, end))


def platform_mix(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    return kpis.platform_mix(order_lines(spark, base), _rng(start, end))


def top_products(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    return kpis.top_products(order_lines(spark, base), _rng(start, end))


def latest_orders(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    return kpis.latest_orders(order_lines(spark, base), _rng(start, end))


def simple_dashboard(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    return kpis.simple_dashboard(order_lines(spark, base), _rng(start, end))


def cockpit_summary(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    return kpis.cockpit_summary(order_lines(spark, base), _rng(start, end))


def cockpit_trend(spark: SparkSession, base: str, start: str = ALL_YEARS[0], end: str = ALL_YEARS[1]) -> DataFrame:
    return kpis.cockpit_trend(order_lines(spark, base), _rng(start, end))


def cockpit_ranking(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1],
                    metric: str = "revenue") -> DataFrame:
    return kpis.cockpit_ranking(order_lines(spark, base), _rng(start, end), metric)


def product_ranking(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    return kpis.product_ranking(order_lines(spark, base), _rng(start, end))


def category_ranking(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    return kpis.category_ranking(order_lines(spark, base), _rng(start, end))


def shop_ranking(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    return kpis.shop_ranking(order_lines(spark, base), _rng(start, end))


def risk_list(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    return kpis.risk_list(order_lines(spark, base), _rng(start, end))


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many customers of each month come back later, and what they spend."""
    return customers.customer_retention(order_lines(spark, base))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    return baskets.products_bought_together(order_lines(spark, base))


def profit_bridge(spark: SparkSession, base: str, start: str = STAFF_RANGE[0], end: str = "2023-12-31") -> DataFrame:
    """Volume, price, cost and range effects behind each product's change in profit."""
    return bridge.profit_bridge(order_lines(spark, base), _rng(start, end))


def mask_receivers(spark: SparkSession, base: str) -> DataFrame:
    return kpis.mask_receivers(order_lines(spark, base))


def order_search(spark: SparkSession, base: str, start: str = HALF_YEAR[0], end: str = HALF_YEAR[1],
                 product: str = "hx00012", order_no: str = "") -> DataFrame:
    return kpis.order_search(order_lines(spark, base), _rng(start, end), product, order_no)


def relative_bars(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    f, rng = order_lines(spark, base), _rng(start, end)
    return kpis.relative_bars(kpis.product_ranking(f, rng), kpis.category_ranking(f, rng))


def cumulative_share(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    ranked = kpis.cockpit_ranking(order_lines(spark, base), _rng(start, end), "revenue", dimensions=["product"])
    return kpis.cumulative_share(ranked)


def ranking_flags(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    f, rng = order_lines(spark, base), _rng(start, end)
    return kpis.ranking_flags(kpis.product_ranking(f, rng), kpis.dashboard_summary(f, rng))


# ---------------------------------------------------------------- row-level security


def _security_tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base, "staff_accounts"), read_table(spark, base, "staff_role_links"),
            read_table(spark, base, "access_roles"), read_table(spark, base, "role_scopes"))


def resolve_policies(spark: SparkSession, base: str) -> DataFrame:
    return security.resolve_policies(*_security_tables(spark, base))


def scope_join(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    policies = security.resolve_policies(*_security_tables(spark, base))
    return security.scope_join(spark, policies, in_range(order_lines(spark, base), _rng(start, end)))


def scoped_daily_revenue(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    policies = security.resolve_policies(*_security_tables(spark, base))
    return security.scoped_daily_revenue(spark, policies, in_range(order_lines(spark, base), _rng(start, end)))


def scoped_top_products(spark: SparkSession, base: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    policies = security.resolve_policies(*_security_tables(spark, base))
    return security.scoped_top_products(spark, policies, in_range(order_lines(spark, base), _rng(start, end)))


def _visible(spark: SparkSession, base: str, user: int | None, filters: Filters) -> DataFrame:
    """Order lines for one user (default: the first who sees only a part of them) and the chosen filters."""
    policies = security.resolve_policies(*_security_tables(spark, base))
    user = staff_view.first_restricted_user(policies) if user is None else user
    return staff_view.visible_lines(order_lines(spark, base), policies, user, filters)


def scoped_dashboard(spark: SparkSession, base: str, start: str = STAFF_RANGE[0], end: str = STAFF_RANGE[1],
                     user: int | None = None, product: str = "hx0000", **filters) -> DataFrame:
    """The dashboard page of one user; ``filters`` are fields of ``Filters``."""
    rng = _rng(start, end).validate()
    return staff_view.dashboard_page(_visible(spark, base, user, Filters(rng, product=product, **filters)), rng)


def scoped_metric_query(spark: SparkSession, base: str, start: str = STAFF_RANGE[0], end: str = STAFF_RANGE[1],
                        user: int | None = None, filters: dict | None = None, **spec) -> DataFrame:
    """The metric query over the lines that one user may see and that pass ``filters`` (fields of ``Filters``)."""
    rng = _rng(start, end).validate()
    return semantic.metric_query(_visible(spark, base, user, Filters(rng, **(filters or {}))), _spec(start, end, **spec))


def user_role_list(spark: SparkSession, base: str) -> DataFrame:
    users, links, roles, _ = _security_tables(spark, base)
    return security.user_role_list(users, links, roles)


def role_matrix(spark: SparkSession, base: str) -> DataFrame:
    _, _, roles, scopes = _security_tables(spark, base)
    return security.role_matrix(roles, scopes)


DEFAULT_SCOPE_UPDATES = [(5, "线上一部，线上二部, ,", "*,LeMall", "")]


def replace_role_scopes(spark: SparkSession, base: str, updates=None, out: str | None = None) -> DataFrame:
    """New role scopes after the updates, written as the role_scopes table of a work folder."""
    scopes = read_table(spark, base, "role_scopes")
    result = security.replace_role_scopes(spark, scopes, updates or DEFAULT_SCOPE_UPDATES)
    target = out or table_path(new_work_dir(spark, "role-scopes"), "role_scopes")
    result.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def access_review(spark: SparkSession, base: str) -> DataFrame:
    """Accounts, roles and scope values that grant nothing or should be cleaned up."""
    return security.access_review(*_security_tables(spark, base), order_lines(spark, base))


def role_seed_check(spark: SparkSession, base: str) -> DataFrame:
    users, links, roles, scopes = _security_tables(spark, base)
    return security.role_seed_check(spark, roles, scopes, links, users)


# ---------------------------------------------------------------- aggregate tables


def _warehouse(spark: SparkSession, base: str, label: str) -> Warehouse:
    """A fresh warehouse in the shared work folder, layered on the base tables of ``base``."""
    return Warehouse(spark, new_work_dir(spark, label), base_fact=table_path(base, "order_lines"),
                     base_events=table_path(base, "batch_events"))


def _write_one(spark: SparkSession, base: str, name: str) -> DataFrame:
    wh = _warehouse(spark, base, name)
    lines = aggregates.month_slice(wh.fact())
    built = aggregates.build_all(lines)[name]
    wh.write_aggregates({name: built}, replace_all=True)
    return wh.aggregate(name).select(*built.columns)


def product_monthly(spark: SparkSession, base: str) -> DataFrame:
    return _write_one(spark, base, "product_monthly")


def dashboard_monthly(spark: SparkSession, base: str) -> DataFrame:
    return _write_one(spark, base, "dashboard_monthly")


def dashboard_daily(spark: SparkSession, base: str) -> DataFrame:
    return _write_one(spark, base, "dashboard_daily")


def platform_monthly(spark: SparkSession, base: str) -> DataFrame:
    return _write_one(spark, base, "platform_monthly")


def backfill_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild all four aggregate tables from the whole fact; rows written per table and month."""
    wh = _warehouse(spark, base, "backfill")
    wh.backfill()
    parts = [month_counts(wh.aggregate(n), n) for n in aggregates.AGGREGATE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stored(spark: SparkSession, base: str, name: str, months: list[dt.date], warehouse: Warehouse | None) -> DataFrame:
    """An aggregate table as ``warehouse`` stores it; without a warehouse, the months asked for are built and stored first."""
    if warehouse is None:
        warehouse = _warehouse(spark, base, name)
        listed = spark.createDataFrame([(m,) for m in months], "stat_month date")
        tables = aggregates.build_all(aggregates.month_slice(order_lines(spark, base), months), listed)
        warehouse.write_aggregates({name: tables[name]}, replace_all=True)
    return warehouse.aggregate(name)


def dashboard_summary_from_aggregate(spark: SparkSession, base: str, month: str = MONTH,
                                     warehouse: Warehouse | None = None) -> DataFrame:
    rng = DateRange.months(month, month)
    months = [rng.previous_month().start, rng.start]
    return kpis.dashboard_summary_from_aggregate(_stored(spark, base, "dashboard_monthly", months, warehouse), rng)


def sales_trend_from_aggregate(spark: SparkSession, base: str, month: str = MONTH,
                               warehouse: Warehouse | None = None) -> DataFrame:
    rng = DateRange.months(month, month)
    return kpis.sales_trend_from_aggregate(_stored(spark, base, "dashboard_daily", [rng.start], warehouse), rng)


def platform_mix_from_aggregate(spark: SparkSession, base: str, month: str = MONTH,
                                warehouse: Warehouse | None = None) -> DataFrame:
    rng = DateRange.months(month, month)
    platforms, company = (_stored(spark, base, n, [rng.start], warehouse) for n in ("platform_monthly", "dashboard_monthly"))
    return kpis.platform_mix_from_aggregate(platforms, company, rng)


def top_products_from_aggregate(spark: SparkSession, base: str, first: str = MONTHS[0], last: str = MONTHS[1],
                                warehouse: Warehouse | None = None) -> DataFrame:
    rng = DateRange.months(first, last)
    return kpis.top_products_from_aggregate(_stored(spark, base, "product_monthly", rng.month_starts(), warehouse), rng)


def risk_list_from_aggregate(spark: SparkSession, base: str, first: str = MONTHS[0], last: str = MONTHS[1],
                             warehouse: Warehouse | None = None) -> DataFrame:
    rng = DateRange.months(first, last)
    monthly = _stored(spark, base, "product_monthly", rng.month_starts(), warehouse)
    return kpis.risk_list_from_aggregate(monthly, order_lines(spark, base), rng)


def exact_candidate_counts(spark: SparkSession, base: str, first: str = MONTHS[0], last: str = MONTHS[1],
                           warehouse: Warehouse | None = None) -> DataFrame:
    rng = DateRange.months(first, last)
    monthly = _stored(spark, base, "product_monthly", rng.month_starts(), warehouse)
    return kpis.exact_candidate_counts(monthly, order_lines(spark, base), rng)


def scoped_product_ranking(spark: SparkSession, base: str, requests: list[tuple[int | None, Filters]] | None = None,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Product rankings for a list of requests ``(user, filters)``, each from the source that suffices for it.

    Whole months without an order number are answered from the stored product aggregate, all else from order lines.
    Without requests, the first restricted user asks for a range of whole months and for one within it.
    """
    requests = requests or [(None, Filters(_rng(*days), product="hx0000")) for days in (STAFF_RANGE, ("2023-10-10", "2025-12-20"))]
    policies = security.resolve_policies(*_security_tables(spark, base))
    months = {m for _, flt in requests if aggregates.can_use_product_monthly(flt) for m in flt.range.validate().month_starts()}
    monthly = _stored(spark, base, "product_monthly", sorted(months), warehouse)
    answers = []
    for number, (user, flt) in enumerate(requests, 1):
        flt.range.validate()
        policy = security.user_policy(policies, staff_view.first_restricted_user(policies) if user is None else user)
        lines, rows = (security.apply_scope(table, policy) for table in (order_lines(spark, base), monthly))
        answers.append(routing.product_ranking(lines, rows, flt).select(F.lit(number).alias("request"), "*"))
    out = answers[0]
    for answer in answers[1:]:
        out = out.union(answer)
    return out


def reconcile_aggregates(spark: SparkSession, base: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored aggregates against the order lines; without a warehouse, all months are built and stored first."""
    if warehouse is None:
        warehouse = _warehouse(spark, base, "reconcile")
        tables = aggregates.build_all(aggregates.month_slice(warehouse.fact()))
        warehouse.write_aggregates({n: tables[n] for n in ("product_monthly", "dashboard_monthly")}, replace_all=True)
    return quality.reconcile(order_lines(spark, base), warehouse.aggregate("product_monthly"), warehouse.aggregate("dashboard_monthly"))


# ---------------------------------------------------------------- data quality


def contract_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.contract_report({"order_lines": order_lines(spark, base),
                                    "landing_rows": read_table(spark, base, "landing_rows")})


def profit_recheck(spark: SparkSession, base: str) -> DataFrame:
    return quality.profit_recheck(order_lines(spark, base))


def ship_lag_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.ship_lag_report(order_lines(spark, base))


def product_name_changes(spark: SparkSession, base: str) -> DataFrame:
    return quality.product_name_changes(order_lines(spark, base))


# ---------------------------------------------------------------- import batches

STATUS_NOW = dt.datetime(2026, 1, 27, 0, 0, 0)


def batch_state(spark: SparkSession, base: str) -> DataFrame:
    return batches.batch_state(read_table(spark, base, "batch_events"))


def close_stale_batches(spark: SparkSession, base: str, now: dt.datetime = STATUS_NOW) -> DataFrame:
    """Failure events for stale batches, appended to the status events of a work warehouse."""
    wh = _warehouse(spark, base, "close-stale")
    events = batches.close_stale(wh.events(), now)
    full = events.join(wh.events().select("batch_no", "actor", "file_name").dropDuplicates(["batch_no"]), "batch_no")
    wh.append_events(full.select("batch_no", "status", "event_time", "actor", "file_name",
                                 *[F.lit(None).cast("int").alias(c) for c in
                                   ("total_rows", "success_rows", "fail_rows", "duplicate_rows")],
                                 F.lit("处理超时").alias("remark")))
    return spark.read.parquet(wh.path("batch_events")).select("batch_no", "status", "event_time")


def purge_staging(spark: SparkSession, base: str, now: dt.datetime = STATUS_NOW) -> DataFrame:
    """Staged rows dropped per purged batch; the kept staging rows are written to a work folder."""
    report, kept = batches.purge_staging(read_table(spark, base, "batch_events"),
                                         read_table(spark, base, "landing_rows"), now)
    target = table_path(new_work_dir(spark, "staging"), "landing_rows")
    kept.write.mode("overwrite").parquet(target)
    return report


def recent_batches(spark: SparkSession, base: str) -> DataFrame:
    return batches.recent_batches(read_table(spark, base, "batch_events"))


def import_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Monthly load, failures and times of imports, for planning."""
    return batches.import_capacity(read_table(spark, base, "batch_events"))


def committed_batch_check(spark: SparkSession, base: str) -> DataFrame:
    return batches.committed_batch_check(read_table(spark, base, "batch_events"), order_lines(spark, base))


def _landing(spark: SparkSession, base: str, reuse: bool = True) -> import_run.Landing:
    return import_run.check_landing(read_table(spark, base, "landing_files"),
                                    read_table(spark, base, "landing_rows"), reuse=reuse)


def landing_header_check(spark: SparkSession, base: str) -> DataFrame:
    from shoplens.sources.landing import header_findings
    return header_findings(read_table(spark, base, "landing_files"))


def validate_landing_rows(spark: SparkSession, base: str) -> DataFrame:
    return _landing(spark, base, reuse=False).validated


def validation_summary(spark: SparkSession, base: str) -> DataFrame:
    return _landing(spark, base, reuse=False).summary


def validation_rule_counts(spark: SparkSession, base: str) -> DataFrame:
    return validation.validation_rule_counts(_landing(spark, base, reuse=False).validated)


def staging_preview(spark: SparkSession, base: str) -> DataFrame:
    return validation.staging_preview(_landing(spark, base, reuse=False).validated)


def batch_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    landed = _landing(spark, base, reuse=False).fingerprints.withColumn("source", F.lit("landing"))
    committed = import_run.committed_fingerprints(order_lines(spark, base)).drop("commit_id").withColumn("source", F.lit("committed"))
    return landed.unionByName(committed).select("batch_no", "source", "row_count", "fingerprint")


def _judged(spark: SparkSession, base: str) -> tuple[import_run.Landing, DataFrame, DataFrame]:
    landing = _landing(spark, base)
    committed = import_run.committed_fingerprints(order_lines(spark, base), landing.fingerprints)
    dups, verdicts = import_run.judge(landing, committed)
    return landing, dups, verdicts


def duplicate_batches(spark: SparkSession, base: str) -> DataFrame:
    return _judged(spark, base)[1].select("batch_no", "duplicate_of", "reason")


def batch_verdicts(spark: SparkSession, base: str) -> DataFrame:
    return _judged(spark, base)[2]


def resent_rows(spark: SparkSession, base: str) -> DataFrame:
    """Landed batches that repeat rows of other, committed ones."""
    return fingerprint.resent_rows(_landing(spark, base).validated, order_lines(spark, base))


def touched_months(spark: SparkSession, base: str) -> DataFrame:
    landing, _, verdicts = _judged(spark, base)
    return import_run.touched_months(landing.validated, verdicts)


def pending_commits(spark: SparkSession, base: str) -> DataFrame:
    _, _, verdicts = _judged(spark, base)
    present = order_lines(spark, base).select("batch_no").distinct()
    return verdicts.where(F.col("status") == "validated").join(present, "batch_no", "left_anti").select(
        "batch_no", "total_rows", "warn_rows")


IMPORT_NOW = dt.datetime(2026, 1, 27, 0, 0, 0)


def _import(spark: SparkSession, base: str, label: str, backfill: bool = False) -> tuple[Warehouse, DataFrame]:
    """Import the landed files into a fresh warehouse over ``base``.

    With ``backfill`` the aggregate tables are first built for every month, so
    the import's refresh visibly replaces only the touched months.
    """
    wh = _warehouse(spark, base, label)
    if backfill:
        wh.backfill()
    result = import_run.run_import(spark, wh, read_table(spark, base, "landing_files"),
                                   read_table(spark, base, "landing_rows"), now=IMPORT_NOW)
    return wh, result


def import_landing_batches(spark: SparkSession, base: str) -> DataFrame:
    return _import(spark, base, "import")[1].select(
        "batch_no", "status", "total_rows", "fail_rows", "duplicate_rows", "committed_rows")


def import_run_events(spark: SparkSession, base: str) -> DataFrame:
    """The status events that the import appends, in the order of each batch's lifecycle."""
    return import_run.run_events(_import(spark, base, "events")[0])


def commit_validated_batches(spark: SparkSession, base: str) -> DataFrame:
    """Lines the import appended to the fact (typed values, recomputed profit, ship month)."""
    wh, _ = _import(spark, base, "commit")
    appended = wh.appended_lines()
    if appended is None:
        return spark.createDataFrame([], import_run.COMMITTED_SCHEMA)
    return appended.select("batch_no", *import_run.BUSINESS_FIELDS, "profit", "stat_month")


def refresh_month_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """dashboard_monthly rows of the months touched by the import's commits."""
    wh, _ = _import(spark, base, "refresh", backfill=True)
    appended = wh.appended_lines()
    if appended is None:
        return wh.aggregate("dashboard_monthly").limit(0)
    months = appended.select("stat_month").distinct()
    monthly = wh.aggregate("dashboard_monthly")
    return monthly.join(months, "stat_month", "left_semi").select(
        "stat_month", *aggregates.DASHBOARD_COLUMNS, "refreshed_at")


# ---------------------------------------------------------------- semantic layer and questions

DEFAULT_SPEC = dict(dimensions=("province", "platform"), metrics=("revenue", "profit", "orders", "profit_rate"),
                    order_metric="revenue", share=True)


def _spec(start: str, end: str, **kw) -> semantic.QuerySpec:
    opts = {**DEFAULT_SPEC, **kw}
    return semantic.QuerySpec(_rng(start, end), tuple(opts["dimensions"]), tuple(opts["metrics"]),
                              opts["order_metric"], opts["share"])


def metric_query(spark: SparkSession, base: str, start: str = HALF_YEAR[0], end: str = HALF_YEAR[1],
                 **spec) -> DataFrame:
    return semantic.metric_query(order_lines(spark, base), _spec(start, end, **spec))


def chart_points(spark: SparkSession, base: str, start: str = HALF_YEAR[0], end: str = HALF_YEAR[1],
                 **spec) -> DataFrame:
    s = _spec(start, end, **spec)
    return semantic.chart_points(semantic.metric_query(order_lines(spark, base), s), s)


def question_range(spark: SparkSession, base: str) -> DataFrame:
    return questions.question_range(read_table(spark, base, "questions"))


def question_dimensions(spark: SparkSession, base: str) -> DataFrame:
    return questions.question_dimensions(read_table(spark, base, "questions"))


def question_metrics(spark: SparkSession, base: str) -> DataFrame:
    return questions.question_metrics(read_table(spark, base, "questions"))


def question_demand(spark: SparkSession, base: str) -> DataFrame:
    return questions.question_demand(read_table(spark, base, "questions"))


def answer_questions(spark: SparkSession, base: str) -> DataFrame:
    return questions.answer_questions(read_table(spark, base, "questions"), order_lines(spark, base))


# ---------------------------------------------------------------- approximate distinct counts


def approx_monthly_distinct(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_monthly_distinct(order_lines(spark, base))


def approx_customer_reach(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_customer_reach(order_lines(spark, base))


# ---------------------------------------------------------------- export


def export_orders(spark: SparkSession, base: str, start: str = ALL_YEARS[0], end: str = ALL_YEARS[1],
                  limit: int = 50_000, out: str | None = None) -> DataFrame:
    """The exported rows; the CSV file is written to ``out`` (default: a new work folder)."""
    rows = export.export_rows(order_lines(spark, base), _rng(start, end), limit)
    target = out or new_work_dir(spark, "export")
    export.write_csv(rows, target)
    return rows


def export_orders_masked(spark: SparkSession, base: str, start: str = ALL_YEARS[0], end: str = ALL_YEARS[1],
                         out: str | None = None) -> DataFrame:
    """All lines of the range with masked receivers; the sorted CSV part files are written to ``out``."""
    rows = export.all_rows_masked(order_lines(spark, base), _rng(start, end))
    export.write_csv_parts(rows, out or f"{new_work_dir(spark, 'export')}/lines")
    return rows.select(*export.EXPORT_COLUMNS)


def platform_spellings(spark: SparkSession, base: str) -> DataFrame:
    return quality.platform_spellings(order_lines(spark, base))
