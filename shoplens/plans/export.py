"""Spreadsheet-safe export of the newest order lines of a range.

The export keeps the newest ``limit`` lines (ship time, then line id,
descending).  Instead of funnelling every task's top rows into one final sort,
a per-day line count (a few hundred rows) finds the oldest ship day that can
still hold an exported line; only lines from that day on enter the final
top-k.  Text cells that a spreadsheet would run as formulas get a leading
apostrophe; the CSV has a header line and quotes every field, doubling quotes
inside values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import masked_receivers, spreadsheet_safe
from shoplens.operators.filters import DateRange, in_range
from shoplens.operators.kpis import newest_first

EXPORT_COLUMNS = [
    "order_no", "sku_id", "order_source", "customer_no", "customer_name", "dept", "platform", "shop_name",
    "category", "product_classification", "product_name", "product_no", "unit", "qty", "share_receivable",
    "receiver_name", "receiver_address", "receiver_phone", "province", "city", "district", "ship_time", "cost",
    "express_fee", "logistics_fee", "freight", "aux_material", "share_cost", "profit",
]


def newest_lines(f: DataFrame, rng: DateRange, limit: int) -> DataFrame:
    """The ``limit`` newest lines of the range, pruned by a per-day count before the final sort."""
    lines = in_range(f, rng)
    per_day = lines.groupBy(F.to_date("ship_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    newer = F.sum("n").over(Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1))
    cutoff = per_day.withColumn("_newer", F.coalesce(newer, F.lit(0))).where(F.col("_newer") < limit).agg(
        F.min("day").alias("_from"))
    kept = lines.crossJoin(F.broadcast(cutoff)).where(F.to_date("ship_time") >= F.col("_from")).drop("_from")
    return kept.orderBy(*newest_first()).limit(limit)


def _safe_rows(rows: DataFrame, mask: bool) -> DataFrame:
    """The export columns and ``line_id``, with text neutralised after masking."""
    if mask:
        others = [c for c in rows.columns if c not in ("receiver_name", "receiver_phone", "receiver_address")]
        rows = rows.select(*others, *masked_receivers())
    types = dict((fld.name, fld.dataType) for fld in rows.schema.fields)
    cols = [spreadsheet_safe(c).alias(c) if isinstance(types[c], T.StringType) else F.col(c) for c in EXPORT_COLUMNS]
    return rows.select(*cols, "line_id")


def export_rows(f: DataFrame, rng: DateRange, limit: int = 50_000, mask: bool = False) -> DataFrame:
    """Export rows in the fixed column order; text neutralised, numbers and times unchanged."""
    return _safe_rows(newest_lines(f, rng, limit), mask).orderBy(*newest_first()).select(*EXPORT_COLUMNS)


def all_rows_masked(f: DataFrame, rng: DateRange) -> DataFrame:
    """Every line of the range with masked receivers, and its ``line_id`` for sorting."""
    return _safe_rows(in_range(f, rng), mask=True)


def write_csv_parts(rows: DataFrame, path: str) -> None:
    """CSV files that continue each other, newest lines first, each with a header line; ``path`` must not exist yet."""
    _csv(rows.orderBy(*newest_first()).select(*EXPORT_COLUMNS).write).csv(path)


def _csv(writer: DataFrameWriter) -> DataFrameWriter:
    return (writer.option("header", True).option("quoteAll", True).option("quote", '"').option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("encoding", "UTF-8"))


def write_csv(rows: DataFrame, path: str) -> None:
    """One CSV file with a header line; every field quoted, quotes doubled inside values."""
    _csv(rows.coalesce(1).write.mode("overwrite")).csv(path)
