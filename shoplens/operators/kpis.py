"""Dashboard KPIs, trends, platform structure and rankings over order lines.

Every operator takes the order-line fact ``f`` and a ``DateRange`` and returns a
small DataFrame.  Grouped measures are partial-aggregated before the shuffle;
top-k results use ``TakeOrderedAndProject``; revenue shares divide by the total
of *all* lines in range (not only the rows shown), taken from the grouped result
itself so the fact is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import change_pct, dsum, pct, ratio
from shoplens.functions.text import like_contains, masked_receivers
from shoplens.operators.filters import DateRange, in_range
from shoplens.operators.topk import top_k, top_k_per_group


def with_share(grouped: DataFrame, top: DataFrame, value: str = "revenue", name: str = "revenue_share") -> DataFrame:
    """Attach ``value`` / total of ``value`` over all of ``grouped`` × 100 to the rows of ``top``.

    The total is a one-row aggregate of the grouped result, joined by broadcast
    (its size is one row by construction).  It reads every column of the
    grouped result so that both uses share one plan: the grouping shuffle is
    reused and the fact is scanned once.
    """
    any_group = F.max(F.struct(*grouped.columns))
    total = grouped.agg(F.when(any_group.isNull(), F.lit(None)).otherwise(F.sum(value)).alias("_total"))
    return top.crossJoin(F.broadcast(total)).withColumn(name, pct(F.col(value), F.col("_total"))).drop("_total")


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc() for c in cols]


# ---------------------------------------------------------------- summaries


def dashboard_summary(f: DataFrame, rng: DateRange) -> DataFrame:
    """Headline KPIs of ``rng`` and of the equal-length period before it, from one scan."""
    prev = rng.previous()
    lines = in_range(f, DateRange(prev.start, rng.end))
    cur, old = rng.contains(), prev.contains()
    agg = lines.agg(
        dsum(F.when(cur, F.col("share_receivable"))).alias("revenue"),
        dsum(F.when(cur, F.col("qty"))).alias("qty"),
        dsum(F.when(cur, F.col("profit"))).alias("profit"),
        F.countDistinct(F.when(cur, F.col("order_no"))).alias("orders"),
        F.countDistinct(F.when(cur, F.col("customer_no"))).alias("customers"),
        F.countDistinct(F.when(cur, F.col("product_no"))).alias("products"),
        F.countDistinct(F.when(cur & (F.col("profit") < 0), F.col("order_no"))).alias("loss_orders"),
        F.count_if(cur).cast("bigint").alias("detail_rows"),
        F.max(F.when(cur, F.col("ship_time"))).alias("latest_ship_time"),
        dsum(F.when(old, F.col("share_receivable"))).alias("previous_revenue"),
        dsum(F.when(old, F.col("profit"))).alias("previous_profit"),
        F.countDistinct(F.when(old, F.col("order_no"))).alias("previous_orders"),
    )
    return period_comparison(agg)


def compare_periods(f: DataFrame, periods: dict[str, DateRange]) -> DataFrame:
    """Headline figures of several named periods side by side, each with the period before it, from one scan.

    A line is repeated for each period that it lies in, so ``periods`` should be few.
    """
    spans = [(name, now, rng if now else rng.previous()) for name, rng in periods.items() for now in (True, False)]
    whole = DateRange(min(r.start for *_, r in spans), max(r.end for *_, r in spans))
    within = F.array_compact(F.array(*[
        F.when(r.contains(), F.struct(F.lit(name).alias("period"), F.lit(now).alias("now"))) for name, now, r in spans]))
    lines = in_range(f, whole).select("share_receivable", "profit", "order_no", "customer_no", F.inline(within))
    now, before = F.col("now"), ~F.col("now")
    sums = lines.groupBy("period").agg(
        dsum(F.when(now, F.col("share_receivable"))).alias("revenue"), dsum(F.when(now, F.col("profit"))).alias("profit"),
        F.countDistinct(F.when(now, F.col("order_no"))).alias("orders"),
        F.countDistinct(F.when(now, F.col("customer_no"))).alias("customers"),
        dsum(F.when(before, F.col("share_receivable"))).alias("previous_revenue"),
        dsum(F.when(before, F.col("profit"))).alias("previous_profit"),
        F.countDistinct(F.when(before, F.col("order_no"))).alias("previous_orders"))
    named = f.sparkSession.createDataFrame([(n, r.start, r.end) for n, r in periods.items()], "period string, start_date date, end_date date")
    return period_comparison(named.join(sums, "period", "left").na.fill(0)).drop("avg_order_value")


def period_comparison(summary: DataFrame) -> DataFrame:
    """Derive margin, average order value and change percentages from a summary row."""
    return summary.select(
        "*",
        pct(F.col("profit"), F.col("revenue")).alias("profit_rate"),
        ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        change_pct(F.col("revenue"), F.col("previous_revenue")).alias("revenue_change_pct"),
        change_pct(F.col("profit"), F.col("previous_profit")).alias("profit_change_pct"),
        change_pct(F.col("orders"), F.col("previous_orders")).alias("orders_change_pct"),
    )


def dashboard_summary_from_aggregate(monthly: DataFrame, month: DateRange) -> DataFrame:
    """The same KPIs for one calendar month, read from the monthly dashboard aggregate.

    The previous period is the calendar month before; a missing month counts as zeros.
    """
    this_m, prev_m = month.start, month.previous_month().start
    rows = monthly.where(F.col("stat_month").isin(this_m, prev_m))
    cur = F.col("stat_month") == F.lit(this_m)
    old = F.col("stat_month") == F.lit(prev_m)

    def pick(c: str, cond: Column, cast: str) -> Column:
        return F.coalesce(F.max(F.when(cond, F.col(c))), F.lit(0)).cast(cast)

    agg = rows.agg(
        pick("revenue", cur, "decimal(20,2)").alias("revenue"),
        pick("qty", cur, "decimal(20,2)").alias("qty"),
        pick("profit", cur, "decimal(20,2)").alias("profit"),
        pick("orders", cur, "bigint").alias("orders"),
        pick("customers", cur, "bigint").alias("customers"),
        pick("products", cur, "bigint").alias("products"),
        pick("loss_orders", cur, "bigint").alias("loss_orders"),
        pick("detail_rows", cur, "bigint").alias("detail_rows"),
        F.max(F.when(cur, F.col("latest_ship_time"))).alias("latest_ship_time"),
        pick("revenue", old, "decimal(20,2)").alias("previous_revenue"),
        pick("profit", old, "decimal(20,2)").alias("previous_profit"),
        pick("orders", old, "bigint").alias("previous_orders"),
    )
    return period_comparison(agg)


def sales_trend(f: DataFrame, rng: DateRange, max_periods: int = 400, day_limit: int = 62) -> DataFrame:
    """Revenue, profit and orders by day (ranges up to ``day_limit`` days) or by month."""
    fmt = "yyyy-MM-dd" if rng.days <= day_limit else "yyyy-MM"
    g = (
        in_range(f, rng)
        .groupBy(F.date_format("ship_time", fmt).alias("period"))
        .agg(dsum("share_receivable").alias("revenue"), dsum("profit").alias("profit"),
             F.countDistinct("order_no").alias("orders"))
    )
    return top_k(g, [F.col("period").asc()], max_periods)


def sales_trend_from_aggregate(daily: DataFrame, month: DateRange) -> DataFrame:
    """Daily revenue, profit and orders of one month, read from the daily aggregate."""
    rows = daily.where(F.col("stat_month") == F.lit(month.start))
    return rows.select(
        F.date_format("stat_date", "yyyy-MM-dd").alias("period"), "revenue", "profit", "orders"
    ).orderBy("period")


def platform_mix(f: DataFrame, rng: DateRange, n: int = 12) -> DataFrame:
    """The ``n`` platforms with most revenue and their share of all revenue in range."""
    g = in_range(f, rng).groupBy("platform").agg(
        dsum("share_receivable").alias("revenue"), dsum("profit").alias("profit"),
        F.countDistinct("order_no").alias("orders"),
    )
    top = top_k(g, [F.col("revenue").desc(), F.col("platform").asc()], n)
    return with_share(g, top).orderBy(F.col("revenue").desc(), F.col("platform").asc())


def platform_mix_from_aggregate(platform_monthly: DataFrame, dashboard_monthly: DataFrame,
                                month: DateRange, n: int = 12) -> DataFrame:
    """Platform structure of one month from the platform aggregate; shares of the month's total."""
    rows = platform_monthly.where(F.col("stat_month") == F.lit(month.start))
    top = top_k(rows.select("platform", "revenue", "profit", "orders"),
                [F.col("revenue").desc(), F.col("platform").asc()], n)
    total = dashboard_monthly.where(F.col("stat_month") == F.lit(month.start)).agg(
        F.max("revenue").alias("_total"))
    return (
        top.crossJoin(F.broadcast(total))
        .withColumn("revenue_share", F.coalesce(pct(F.col("revenue"), F.col("_total")), F.lit(0.0)))
        .drop("_total")
        .orderBy(F.col("revenue").desc(), F.col("platform").asc())
    )


# ---------------------------------------------------------------- product views

PRODUCT_GROUP = ["product_no", "product_name", "category", "product_classification"]


def top_products(f: DataFrame, rng: DateRange, n: int = 8) -> DataFrame:
    """The ``n`` product groups (a renamed product counts once per name) with most revenue."""
    g = in_range(f, rng).groupBy(*PRODUCT_GROUP).agg(
        dsum("share_receivable").alias("revenue"), dsum("qty").alias("qty"), dsum("profit").alias("profit"),
    ).withColumn("profit_rate", pct(F.col("profit"), F.col("revenue")))
    order = [F.col("revenue").desc(), *_asc(PRODUCT_GROUP)]
    return with_share(g, top_k(g, order, n)).orderBy(*order)


def top_products_from_aggregate(product_monthly: DataFrame, rng: DateRange, n: int = 8) -> DataFrame:
    """Top products over whole months from the product aggregate (one row per product number)."""
    keys = ["product_no", "category", "product_classification"]
    rows = product_monthly.where(
        (F.col("stat_month") >= F.lit(rng.start)) & (F.col("stat_month") <= F.lit(rng.end)))
    g = rows.groupBy(*keys).agg(
        F.max("product_name").alias("product_name"), dsum("revenue").alias("revenue"),
        dsum("qty").alias("qty"), dsum("profit").alias("profit"),
    ).withColumn("profit_rate", pct(F.col("profit"), F.col("revenue")))
    order = [F.col("revenue").desc(), *_asc(keys)]
    out = with_share(g, top_k(g, order, n)).orderBy(*order)
    return out.select("product_no", "product_name", "category", "product_classification", "revenue", "qty",
                      "profit", "profit_rate", "revenue_share")


def product_ranking(f: DataFrame, rng: DateRange, n: int = 100) -> DataFrame:
    g = in_range(f, rng).groupBy(*PRODUCT_GROUP).agg(
        dsum("qty").alias("qty"), dsum("share_receivable").alias("revenue"), dsum("cost").alias("cost"),
        dsum("profit").alias("profit"),
    ).withColumn("profit_rate", pct(F.col("profit"), F.col("revenue")))
    return top_k(g, [F.col("revenue").desc(), *_asc(PRODUCT_GROUP)], n)


def product_ranking_from_aggregate(product_monthly: DataFrame, n: int = 100) -> DataFrame:
    """The product ranking over rows of the product aggregate; a renamed product is one row."""
    g = product_monthly.groupBy("product_no", "category", "product_classification").agg(
        F.max("product_name").alias("product_name"), *[dsum(c).alias(c) for c in ("qty", "revenue", "cost", "profit")],
    ).withColumn("profit_rate", pct(F.col("profit"), F.col("revenue")))
    return top_k(g, [F.col("revenue").desc(), *_asc(PRODUCT_GROUP)], n)


def category_ranking(f: DataFrame, rng: DateRange, n: int = 30) -> DataFrame:
    g = in_range(f, rng).groupBy("category").agg(
        dsum("qty").alias("qty"), dsum("share_receivable").alias("revenue"), dsum("cost").alias("cost"),
        dsum("profit").alias("profit"), F.countDistinct("product_no").alias("product_count"),
    ).withColumn("profit_rate", pct(F.col("profit"), F.col("revenue")))
    return top_k(g, [F.col("revenue").desc(), F.col("category").asc()], n)


def shop_ranking(f: DataFrame, rng: DateRange, n: int = 100) -> DataFrame:
    g = in_range(f, rng).groupBy("platform", "shop_name").agg(
        dsum("qty").alias("qty"), dsum("share_receivable").alias("revenue"), dsum("profit").alias("profit"),
    ).withColumn("profit_rate", pct(F.col("profit"), F.col("revenue")))
    return top_k(g, [F.col("revenue").desc(), F.col("platform").asc(), F.col("shop_name").asc()], n)


RISK_GROUP = ["product_no", "product_name", "product_classification", "shop_name"]


def _risk_order(keys: Sequence[str]) -> list[Column]:
    return [F.col("profit").asc(), F.col("revenue").desc(), *_asc(keys)]


def risk_list(f: DataFrame, rng: DateRange, rate: float = 10.0, n: int = 20) -> DataFrame:
    """Product × shop groups losing money or under ``rate`` % margin, worst profit first."""
    g = in_range(f, rng).groupBy(*RISK_GROUP).agg(
        dsum("share_receivable").alias("revenue"), dsum("qty").alias("qty"), dsum("profit").alias("profit"),
        F.countDistinct("order_no").alias("orders"),
    ).withColumn("profit_rate", pct(F.col("profit"), F.col("revenue")))
    risky = g.where((F.col("profit") < 0) | (F.col("profit_rate") < rate))
    return top_k(risky, _risk_order(RISK_GROUP), n)


def exact_distinct_counts(f: DataFrame, rng: DateRange, candidates: DataFrame, keys: Sequence[str],
                          counts: dict[str, str]) -> DataFrame:
    """Exact distinct counts from the fact for a bounded set of candidate keys.

    ``candidates`` is a top-k result (its size is bounded by k), so it is
    broadcast into a semi-join that keeps only the candidates' lines before the
    distinct aggregation.  Candidates without lines get 0.
    """
    keyset = candidates.select(*keys).distinct()
    lines = in_range(f, rng).join(F.broadcast(keyset), list(keys), "left_semi")
    exact = lines.groupBy(*keys).agg(*[F.countDistinct(c).alias(name) for name, c in counts.items()])
    out = candidates.join(exact, list(keys), "left")
    for name in counts:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out


def risk_list_from_aggregate(product_monthly: DataFrame, f: DataFrame, rng: DateRange,
                             rate: float = 10.0, n: int = 20) -> DataFrame:
    """Risk list over whole months from the product aggregate; orders counted exactly from the fact.

    Orders are distinct order numbers of the product × shop, whatever the
    classification (distinct counts cannot be added up across aggregate rows).
    """
    keys = ["product_no", "product_classification", "shop_name"]
    rows = product_monthly.where(
        (F.col("stat_month") >= F.lit(rng.start)) & (F.col("stat_month") <= F.lit(rng.end)))
    g = rows.groupBy(*keys).agg(
        F.max("product_name").alias("product_name"), dsum("revenue").alias("revenue"),
        dsum("qty").alias("qty"), dsum("profit").alias("profit"),
    ).withColumn("profit_rate", pct(F.col("profit"), F.col("revenue")))
    top = top_k(g.where((F.col("profit") < 0) | (F.col("profit_rate") < rate)), _risk_order(keys), n)
    out = exact_distinct_counts(f, rng, top, ["product_no", "shop_name"], {"orders": "order_no"})
    return out.select(*RISK_GROUP, "revenue", "qty", "profit", "orders", "profit_rate").orderBy(*_risk_order(keys))


def exact_candidate_counts(product_monthly: DataFrame, f: DataFrame, rng: DateRange, n: int = 30) -> DataFrame:
    """The ``n`` products with most aggregate revenue, with exact distinct orders and customers."""
    rows = product_monthly.where(
        (F.col("stat_month") >= F.lit(rng.start)) & (F.col("stat_month") <= F.lit(rng.end)))
    g = rows.groupBy("product_no").agg(F.max("product_name").alias("product_name"), dsum("revenue").alias("revenue"))
    order = [F.col("revenue").desc(), F.col("product_no").asc()]
    top = top_k(g, order, n)
    out = exact_distinct_counts(f, rng, top, ["product_no"], {"orders": "order_no", "customers": "customer_no"})
    return out.select("product_no", "product_name", "revenue", "orders", "customers").orderBy(*order)


# ---------------------------------------------------------------- listings

LISTING_COLUMNS = ["line_id", "order_no", "ship_time", "shop_name", "platform", "product_no", "product_name",
                   "qty", "share_receivable", "profit"]


def newest_first() -> list[Column]:
    return [F.col("ship_time").desc(), F.col("line_id").desc()]


def latest_orders(f: DataFrame, rng: DateRange, n: int = 200) -> DataFrame:
    """The ``n`` most recently shipped lines of the range with receivers masked."""
    lines = in_range(f, rng).select(*LISTING_COLUMNS, "receiver_name", "receiver_phone", "receiver_address")
    return top_k(lines, newest_first(), n).select(*LISTING_COLUMNS, *masked_receivers())


def mask_receivers(f: DataFrame) -> DataFrame:
    """Every line's receiver name, phone and address, masked."""
    return f.select("line_id", *masked_receivers())


def order_search(f: DataFrame, rng: DateRange, product: str = "", order_no: str = "", n: int = 200) -> DataFrame:
    """Lines matching product text (name, number or SKU) and order-number text; newest ``n`` first."""
    lines = in_range(f, rng)
    if product:
        lines = lines.where(like_contains("product_name", product) | like_contains("product_no", product)
                            | like_contains("sku_id", product))
    if order_no:
        lines = lines.where(like_contains("order_no", order_no))
    cols = ["line_id", "order_no", "ship_time", "product_no", "product_name", "sku_id", "shop_name",
            "share_receivable"]
    picked = lines.select(*cols, "receiver_name", "receiver_phone", "receiver_address")
    return top_k(picked, newest_first(), n).select(*cols, *masked_receivers())


# ---------------------------------------------------------------- cockpit


def simple_dashboard(f: DataFrame, rng: DateRange, n: int = 8) -> DataFrame:
    """A KPI card row (keys '*') followed by the top ``n`` product × classification groups."""
    lines = in_range(f, rng)

    def measures() -> list[Column]:
        return [dsum("share_receivable").alias("revenue"), dsum("qty").alias("qty"), dsum("profit").alias("profit"),
                F.countDistinct("order_no").alias("orders")]

    card = lines.agg(*measures()).select(F.lit("*").alias("product_no"), F.lit("*").alias("product_classification"),
                                         "*")
    g = lines.groupBy("product_no", "product_classification").agg(*measures())
    top = top_k(g, [F.col("revenue").desc(), F.col("product_no").asc(), F.col("product_classification").asc()], n)
    return card.unionByName(top).withColumn("profit_rate", pct(F.col("profit"), F.col("revenue")))


def cockpit_summary(f: DataFrame, rng: DateRange) -> DataFrame:
    """Cockpit totals; margin is null when the range has no lines at all."""
    agg = in_range(f, rng).agg(
        dsum("share_receivable").alias("revenue"), dsum("qty").alias("qty"), dsum("profit").alias("profit"),
        F.countDistinct("order_no").alias("orders"), F.countDistinct("customer_no").alias("customers"),
        F.countDistinct("product_no").alias("products"), F.count(F.lit(1)).alias("_lines"),
    )
    return agg.select(
        "revenue", "qty", "profit", "orders", "customers", "products",
        ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        F.when(F.col("_lines") == 0, F.lit(None).cast("double"))
        .otherwise(pct(F.col("profit"), F.col("revenue"))).alias("profit_rate"),
    )


def cockpit_trend(f: DataFrame, rng: DateRange, n: int = 36) -> DataFrame:
    g = in_range(f, rng).groupBy(F.date_format("ship_time", "yyyy-MM").alias("month")).agg(
        dsum("share_receivable").alias("revenue"), dsum("qty").alias("qty"), dsum("profit").alias("profit"),
        F.countDistinct("order_no").alias("orders"),
    ).withColumn("profit_rate", pct(F.col("profit"), F.col("revenue")))
    return top_k(g, [F.col("month").asc()], n)


COCKPIT_DIMENSIONS = ["product", "shop", "platform", "category", "product_classification", "province"]
COCKPIT_METRICS = ["revenue", "profit", "qty", "orders", "profit_rate"]


def _cockpit_keys(dim: str) -> tuple[Column, Column]:
    if dim == "product":
        return F.col("product_no"), F.col("product_name")
    col = F.col("shop_name") if dim == "shop" else F.col(dim)
    return col, col


def cockpit_ranking(f: DataFrame, rng: DateRange, metric: str = "revenue", n: int = 30,
                    dimensions: Sequence[str] = COCKPIT_DIMENSIONS) -> DataFrame:
    """Top ``n`` groups of every cockpit dimension by ``metric``, with revenue share.

    Each line is expanded once per dimension and all dimensions are grouped in
    one aggregation, so the fact is scanned and shuffled once.  Unknown metrics
    rank by revenue.
    """
    metric = metric if metric in COCKPIT_METRICS else "revenue"
    cells = F.array(*[
        F.struct(F.lit(d).alias("dimension"), _cockpit_keys(d)[0].alias("key"), _cockpit_keys(d)[1].alias("name"))
        for d in dimensions
    ])
    lines = in_range(f, rng).select("share_receivable", "qty", "profit", "order_no", "customer_no",
                                    F.inline(cells))
    g = lines.groupBy("dimension", "key", "name").agg(
        dsum("share_receivable").alias("revenue"), dsum("qty").alias("qty"), dsum("profit").alias("profit"),
        F.countDistinct("order_no").alias("orders"), F.countDistinct("customer_no").alias("customers"),
    ).withColumn("profit_rate", pct(F.col("profit"), F.col("revenue")))
    order = [F.col(metric).desc(), F.col("key").asc(), F.col("name").asc()]
    top = top_k_per_group(g, ["dimension"], order, n, salt_from=["key", "name"]).drop("rank")
    total = g.where(F.col("dimension") == F.lit(dimensions[0]))
    return with_share(total, top).select(
        "dimension", "key", "name", "revenue", "qty", "profit", "orders", "customers", "profit_rate",
        "revenue_share")


# ---------------------------------------------------------------- presentation helpers


def relative_bars(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Bar lengths relative to the largest value shown (inputs are bounded top-k results)."""
    whole = Window.partitionBy()
    p = products.select(
        F.lit("product").alias("ranking"), "product_no", "product_name", "category", "product_classification",
        pct(F.col("revenue"), F.max("revenue").over(whole)).alias("revenue_pct"),
        F.greatest(F.lit(-100.0), F.least(F.lit(100.0), pct(F.col("profit"), F.col("revenue")))).alias("profit_pct"),
        F.lit(False).alias("profit_negative"),
    )
    c = categories.select(
        F.lit("category").alias("ranking"), F.lit(None).cast("string").alias("product_no"),
        F.lit(None).cast("string").alias("product_name"), "category",
        F.lit(None).cast("string").alias("product_classification"),
        pct(F.col("revenue"), F.max("revenue").over(whole)).alias("revenue_pct"),
        pct(F.abs(F.col("profit")), F.max(F.abs(F.col("profit"))).over(whole)).alias("profit_pct"),
        (F.col("profit") < 0).alias("profit_negative"),
    )
    return p.unionByName(c)


def cumulative_share(ranked: DataFrame) -> DataFrame:
    """Running sum of positive revenue shares along a ranking (input bounded by its top-k)."""
    w = Window.orderBy(F.col("revenue").desc(), F.col("key").asc(), F.col("name").asc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select(
        F.row_number().over(w).alias("rank"), "key", "name", "revenue_share",
        F.sum(F.greatest(F.col("revenue_share"), F.lit(0.0))).over(running).alias("cumulative_share"),
    )


def tone(c: Column) -> Column:
    return F.when(c > 0, F.lit("positive")).when(c < 0, F.lit("negative")).otherwise(F.lit("neutral"))


def ranking_flags(ranking: DataFrame, summary: DataFrame, low: float = 5.0) -> DataFrame:
    """Low-margin and loss flags of ranking rows, plus the summary row with change tones."""
    none = F.lit(None).cast("string")
    rows = ranking.select(
        F.col("product_no").alias("key"), F.col("product_name").alias("name"),
        (F.col("profit_rate") < low).alias("low_margin"), (F.col("profit") < 0).alias("loss"),
        none.alias("revenue_tone"), none.alias("profit_tone"), none.alias("orders_tone"),
    )
    card = summary.select(
        F.lit("*").alias("key"), F.lit("*").alias("name"),
        (F.col("profit_rate") < low).alias("low_margin"), (F.col("profit") < 0).alias("loss"),
        tone(F.col("revenue_change_pct")).alias("revenue_tone"), tone(F.col("profit_change_pct")).alias("profit_tone"),
        tone(F.col("orders_change_pct")).alias("orders_tone"),
    )
    return card.unionByName(rows)


def reorder(rows: DataFrame, metric: str) -> DataFrame:
    """Re-order rows already returned by another metric, largest first."""
    return rows.orderBy(F.col(metric).desc())
