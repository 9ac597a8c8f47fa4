"""Top-k selection.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
travel to the final merge, so the cost does not grow with the input.

Top-k per group uses a window, but in two steps: rows are first ranked inside
(group, salt) slices, spread over many tasks, and only each slice's k best
rows enter the final per-group window.  A group holding a third of all rows is
therefore never sorted by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_from: Sequence[str] | None = None,
    salts: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order (end with unique keys) for a deterministic
    result.  ``salt_from`` names columns hashed into the pre-selection salt
    (defaults to every non-group column).
    """
    salt_cols = list(salt_from) if salt_from else [c for c in df.columns if c not in group]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
