"""Comparison of restored tables with the live ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(live: dict[str, DataFrame], backup: dict[str, DataFrame]) -> DataFrame:
    """One row per live table: columns and rows that its backup lost, and rows that only the backup has.

    Rows are compared as often as they occur, in the columns that both sides have.  Each row is reduced to its digest and
    equal rows are counted where they are read, so only digests are shuffled.  A table without backup has lost all rows.
    """

    def compare(name: str, table: DataFrame) -> DataFrame:
        other = backup.get(name)
        shared = sorted(set(table.columns) & set(other.columns)) if other is not None else []
        row = F.sha2(F.to_json(F.struct(*shared)), 256) if shared else F.lit("")
        rows = table.select(row.alias("row"), F.lit(1).alias("live"), F.lit(0).alias("backup"))
        if other is not None:
            rows = rows.union(other.select(row, F.lit(0), F.lit(1)))
        counts = rows.groupBy("row").agg(F.sum("live").alias("live"), F.sum("backup").alias("backup"))
        both = F.least("live", "backup")
        sums = {"live_rows": F.col("live"), "backup_rows": F.col("backup"), "lost_rows": F.col("live") - both, "extra_rows": F.col("backup") - both}
        missing = sorted(set(table.columns) - set(other.columns)) if other is not None else []
        found = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in sums.items()])
        ok = F.lit(other is not None and not missing) & (F.col("lost_rows") == 0) & (F.col("extra_rows") == 0)
        return found.select(F.lit(name).alias("table_name"), F.lit(other is not None).alias("present"),
                            F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"), *sums, ok.alias("ok"))

    return reduce(DataFrame.union, [compare(name, table) for name, table in live.items()])
