"""Numeric columns: decimal sums, safe ratios and the order-line profit formula."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import as_col

SUM_TYPE = T.DecimalType(20, 2)


def dsum(c: Column | str) -> Column:
    """Sum of a decimal column as decimal(20,2); 0 when there are no rows."""
    return F.coalesce(F.sum(as_col(c)), F.lit(0)).cast(SUM_TYPE)


def pct(num: Column, den: Column) -> Column:
    """num / den * 100 as double; 0 when den is 0 (null stays null)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double") * 100.0)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def change_pct(current: Column, previous: Column) -> Column:
    """(current - previous) / |previous| * 100; null when previous is 0."""
    return F.when(previous == 0, F.lit(None).cast("double")).otherwise(
        (current - previous).cast("double") / F.abs(previous).cast("double") * 100.0
    )


def profit_formula(prefix: str = "") -> Column:
    """share_receivable - cost - freight - aux_material - share_cost (fees excluded), decimal(12,2)."""
    p = prefix
    return (
        F.col(p + "share_receivable")
        - F.col(p + "cost")
        - F.col(p + "freight")
        - F.col(p + "aux_material")
        - F.col(p + "share_cost")
    ).try_cast(T.DecimalType(12, 2))
