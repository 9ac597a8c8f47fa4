"""Data-quality checks: table contracts, aggregate reconciliation, profit and lag reports, legacy alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.numbers import dsum, profit_formula
from shoplens.functions.text import clean_text
from shoplens.schema import DECLARED_COLUMNS, FACT_COLUMNS, TEXT_WIDTHS

FINDING_SCHEMA = "table_name string, column_name string, finding string, max_length bigint"


def contract_report(tables: dict[str, DataFrame], declared: dict[str, dict[str, int | None]] = DECLARED_COLUMNS
                    ) -> DataFrame:
    """Findings per table: declared columns that are missing, text longer than its declared width.

    Each table is scanned once; the longest value of every text column comes
    from one aggregate, unpivoted into rows afterwards.
    """
    spark = next(iter(tables.values())).sparkSession
    out = spark.createDataFrame([], FINDING_SCHEMA)
    for name, df in tables.items():
        spec = declared.get(name, {})
        missing = [c for c in spec if c not in df.columns]
        if missing:
            out = out.unionByName(spark.createDataFrame(
                [(name, c, "missing", None) for c in missing], FINDING_SCHEMA))
        widths = {c: w for c, w in spec.items() if w and c in df.columns}
        if widths:
            longest = df.agg(*[F.max(F.char_length(c)).cast("bigint").alias(c) for c in widths])
            cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("max_length"),
                                       F.lit(w).cast("bigint").alias("width")) for c, w in widths.items()])
            rows = longest.select(F.inline(cells)).where(F.col("max_length") > F.col("width"))
            out = out.unionByName(rows.select(F.lit(name).alias("table_name"), "column_name",
                                              F.lit("too_long").alias("finding"), "max_length"))
    return out


def reconcile(f: DataFrame, product_monthly: DataFrame, dashboard_monthly: DataFrame) -> DataFrame:
    """Per month: revenue and line counts of the fact and of both aggregates, and whether they agree."""
    from shoplens.operators.aggregates import with_stat_month

    fact = with_stat_month(f).groupBy("stat_month").agg(
        dsum("share_receivable").alias("fact_revenue"), F.count(F.lit(1)).alias("fact_rows"))
    prod = product_monthly.groupBy("stat_month").agg(
        dsum("revenue").alias("product_revenue"), F.sum("detail_rows").cast("bigint").alias("product_rows"))
    dash = dashboard_monthly.groupBy("stat_month").agg(
        dsum("revenue").alias("dashboard_revenue"), F.sum("detail_rows").cast("bigint").alias("dashboard_rows"))
    out = fact.join(prod, "stat_month", "full").join(dash, "stat_month", "full")
    zd, zi = F.lit(0).cast("decimal(20,2)"), F.lit(0).cast("bigint")
    out = out.select(
        "stat_month",
        F.coalesce("fact_revenue", zd).alias("fact_revenue"), F.coalesce("fact_rows", zi).alias("fact_rows"),
        F.coalesce("product_revenue", zd).alias("product_revenue"),
        F.coalesce("product_rows", zi).alias("product_rows"),
        F.coalesce("dashboard_revenue", zd).alias("dashboard_revenue"),
        F.coalesce("dashboard_rows", zi).alias("dashboard_rows"),
    )
    ok = ((F.col("fact_revenue") == F.col("product_revenue")) & (F.col("fact_revenue") == F.col("dashboard_revenue"))
          & (F.col("fact_rows") == F.col("product_rows")) & (F.col("fact_rows") == F.col("dashboard_rows")))
    return out.withColumn("ok", ok)


def profit_recheck(f: DataFrame) -> DataFrame:
    """Per batch: lines, and lines whose stored profit differs from the profit formula."""
    formula = (F.col("share_receivable") - F.col("cost") - F.col("freight") - F.col("aux_material")
               - F.col("share_cost"))
    return f.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("profit").eqNullSafe(formula)).cast("bigint").alias("mismatched"))


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def ship_lag_report(f: DataFrame) -> DataFrame:
    """Lines per batch by whole months between ship month and the batch's commit month.

    Lines are first reduced to (batch, ship month) counts; the batch's earliest
    commit time is then a window over that small result.
    """
    per_month = f.groupBy("batch_no", F.trunc(F.to_date("ship_time"), "month").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("create_time").alias("_first"))
    commit = F.min("_first").over(Window.partitionBy("batch_no"))
    lagged = per_month.withColumn("lag_months", (_month_index(commit) - _month_index("ship_month")).cast("int"))
    return lagged.groupBy("batch_no", "lag_months").agg(F.sum("lines").cast("bigint").alias("lines"))


def product_name_changes(f: DataFrame) -> DataFrame:
    """Products sold under two or more names, one row per name with its first and last ship time."""
    names = f.groupBy("product_no", "product_name").agg(
        F.min("ship_time").alias("first_ship_time"), F.max("ship_time").alias("last_ship_time"),
        F.count(F.lit(1)).alias("lines"))
    n = F.count(F.lit(1)).over(Window.partitionBy("product_no"))
    return names.withColumn("_n", n).where(F.col("_n") >= 2).drop("_n")


def align(extract: DataFrame) -> DataFrame:
    """Bring an order-line extract of an older schema version to the current fact contract.

    Missing text columns become '', missing amounts 0, missing flags false;
    present columns are cast to (wider) current types; text is trimmed and cut
    to its width; profit is recomputed from the aligned amounts.  Amounts that
    cannot be read count as 0, and ``unreadable`` names their columns.
    """
    cols, unreadable = [], []
    for name, dtype in FACT_COLUMNS:
        if name == "profit":
            continue
        present = name in extract.columns
        if isinstance(dtype, T.StringType):
            src = F.col(name).cast("string") if present else F.lit("")
            cols.append((clean_text(src, TEXT_WIDTHS.get(name)) if name in TEXT_WIDTHS else F.coalesce(src, F.lit("")))
                        .alias(name))
        elif isinstance(dtype, T.DecimalType):
            src = F.col(name).cast("string").try_cast(dtype) if present else F.lit(0).cast(dtype)
            cols.append(F.coalesce(src, F.lit(0).cast(dtype)).alias(name))
            if present:
                given = F.trim(F.coalesce(F.col(name).cast("string"), F.lit(""))) != ""
                unreadable.append(F.when(given & src.isNull(), name))
        elif isinstance(dtype, T.BooleanType):
            cols.append(F.coalesce(F.col(name).cast("boolean") if present else F.lit(False), F.lit(False)).alias(name))
        else:
            cols.append((F.col(name).cast(dtype) if present else F.lit(None).cast(dtype)).alias(name))
    found = F.array_compact(F.array(*unreadable)).cast("array<string>").alias("unreadable")
    aligned = extract.select(*cols, found)
    return aligned.withColumn("profit", profit_formula()).select(*[n for n, _ in FACT_COLUMNS], "unreadable")


def platform_spellings(f: DataFrame) -> DataFrame:
    """Platforms written in more than one letter case, one row per spelling with its lines and ship times.

    Aggregates treat 'YunShang' and 'yunshang' as two platforms; this report
    shows where that splits a platform's figures.
    """
    spellings = f.groupBy(F.lower("platform").alias("platform_key"), "platform").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ship_time").alias("first_ship_time"),
        F.max("ship_time").alias("last_ship_time"))
    n = F.count(F.lit(1)).over(Window.partitionBy("platform_key"))
    return spellings.withColumn("_n", n).where(F.col("_n") >= 2).drop("_n")
