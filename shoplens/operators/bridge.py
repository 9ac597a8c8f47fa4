"""Why the profit of a product changed: volume, prices, costs, or a change of range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import SUM_TYPE, dsum
from shoplens.operators.filters import DateRange, in_range


def _hundredths(name: str) -> Column:
    """A sum with two decimals as a whole number, so that products of two sums stay exact."""
    return (F.col(name) * 100).cast("decimal(18,0)")


def _rounded_share(part: Column, whole: Column) -> Column:
    """``part / whole`` hundredths, rounded half away from zero without an inexact division; ``whole`` is positive."""
    size = F.call_function("div", 2 * F.abs(part) + whole, 2 * whole)
    return (F.when(part < 0, -size).otherwise(size).cast("decimal(20,0)") / 100).cast(SUM_TYPE)


def profit_bridge(f: DataFrame, rng: DateRange) -> DataFrame:
    """Per product: profit of ``rng`` and of the equal-length period before it, and the effects that explain the change.

    With sales in both periods, the volume effect is the old profit scaled to the new quantity, the price effect is the revenue
    beyond the old price, and costs explain the rest. Otherwise the product is new, dropped or only returned, and the whole
    change is a range effect.
    """
    prev = rng.validate().previous()
    cur, old = rng.contains(), prev.contains()
    sums = in_range(f, DateRange(prev.start, rng.end)).groupBy("product_no").agg(*[
        dsum(F.when(period, F.col(column))).alias(f"{name}{i}")
        for i, period in enumerate((old, cur)) for name, column in (("q", "qty"), ("r", "share_receivable"), ("p", "profit"))])
    q0, q1, r0, r1, p0 = (_hundredths(c) for c in ("q0", "q1", "r0", "r1", "p0"))
    sold, none = (F.col("q0") > 0) & (F.col("q1") > 0), F.lit(0).cast(SUM_TYPE)
    effects = sums.select(
        "product_no", F.col("p0").alias("previous_profit"), F.col("p1").alias("profit"),
        (F.col("p1") - F.col("p0")).cast(SUM_TYPE).alias("profit_change"), sold.alias("sold"),
        F.when(sold, _rounded_share(p0 * (q1 - q0), q0)).otherwise(none).alias("volume_effect"),
        F.when(sold, _rounded_share(r1 * q0 - r0 * q1, q0)).otherwise(none).alias("price_effect"))
    rest = (F.col("profit_change") - F.col("volume_effect") - F.col("price_effect")).cast(SUM_TYPE)
    return effects.select(
        "product_no", "previous_profit", "profit", "profit_change", "volume_effect", "price_effect",
        F.when(F.col("sold"), rest).otherwise(none).alias("cost_effect"),
        F.when(F.col("sold"), none).otherwise(F.col("profit_change")).alias("range_effect"))
