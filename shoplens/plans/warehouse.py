"""The writable warehouse: committed lines, the ledger of batches, aggregate tables and status events.

A warehouse lives in one folder on shared storage, layered on a read-only base snapshot of the fact.  Every commit
writes its lines to a folder of its own below ``order_lines``, partitioned by ship month.  Readers see only what the
``ledger`` names: a commit publishes all its batches with one ledger file, so a batch appears whole or not at all,
and lines of a commit that broke off are never read.  The ledger also keeps the row count and fingerprint of each
batch, so that new files are compared with it and not with the lines.

Aggregate tables are Parquet datasets partitioned by ``stat_month``; a refresh replaces only the given months, a
backfill the whole table, and a repair the months whose totals differ from the lines.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.numbers import dsum
from shoplens.operators import aggregates
from shoplens.operators.fingerprint import batch_fingerprints
from shoplens.schema import BUSINESS_FIELDS, FACT_COLUMNS, FACT_SCHEMA

LEDGER_SCHEMA = "batch_no string, commit_id string, row_count bigint, fingerprint string, entry bigint"
LINES_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("commit_id", T.StringType()),
                             T.StructField("stat_month", T.DateType())])


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base_fact: str | None = None,
                 base_events: str | None = None):
        self.spark = spark
        self.root = root
        self.base_fact = base_fact
        self.base_events = base_events

    # ------------------------------------------------------------ paths
    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    # ------------------------------------------------------------ ledger of committed batches
    def ledger(self) -> DataFrame:
        """The batches in the fact: ``batch_no, commit_id`` ('' for the base snapshot)``, row_count, fingerprint``.

        The batches of the base snapshot are entered when the ledger is first read.
        """
        if not self._exists("ledger/_SUCCESS"):
            base = self.spark.createDataFrame([], LEDGER_SCHEMA)
            if self.base_fact:
                lines = self.spark.read.parquet(self.base_fact).select("batch_no", *BUSINESS_FIELDS)
                base = batch_fingerprints(lines).select(
                    "batch_no", F.lit("").alias("commit_id"), "row_count", "fingerprint", F.lit(0).cast("bigint").alias("entry"))
            base.write.mode("overwrite").parquet(self.path("ledger"))
        latest = self._entries().groupBy("batch_no").agg(
            F.max_by(F.struct("commit_id", "row_count", "fingerprint"), "entry").alias("last"))
        return latest.select("batch_no", "last.*").where(F.col("commit_id").isNotNull())

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path("ledger"))

    def publish(self, entries: DataFrame) -> None:
        """Make batches (``batch_no, commit_id, row_count, fingerprint``) visible; a null ``commit_id`` withdraws one.

        All entries go to one file, so readers see all of them or none.
        """
        self.ledger()
        number = self._entries().agg(F.coalesce(F.max("entry"), F.lit(0)) + 1).first()[0]
        entries.select("batch_no", "commit_id", "row_count", "fingerprint", F.lit(number).cast("bigint").alias("entry")).coalesce(
            1).write.mode("append").parquet(self.path("ledger"))

    # ------------------------------------------------------------ fact
    def stored_lines(self) -> DataFrame | None:
        """All lines that commits wrote, also those never published, with their ``commit_id``."""
        if not self._exists("order_lines"):
            return None
        return self.spark.read.schema(LINES_SCHEMA).parquet(self.path("order_lines"))

    def appended_lines(self) -> DataFrame | None:
        """The lines of published commits."""
        stored = self.stored_lines()
        if stored is None:
            return None
        return stored.join(self.ledger().select("batch_no", "commit_id"), ["batch_no", "commit_id"], "left_semi").drop("commit_id")

    def fact(self) -> DataFrame:
        """Base snapshot plus published commits, with the ``stat_month`` column."""
        parts = []
        if self.base_fact:
            parts.append(aggregates.with_stat_month(self.spark.read.parquet(self.base_fact)))
        appended = self.appended_lines()
        if appended is not None:
            parts.append(appended)
        if not parts:
            raise ValueError("warehouse has no fact yet")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def append_lines(self, lines: DataFrame, commit_id: str | None = None) -> str:
        """Write the lines of a commit, partitioned by month; they are read once the commit is published."""
        commit_id = commit_id or f"commit-{uuid.uuid4().hex}"
        cols = [n for n, _ in FACT_COLUMNS] + ["stat_month"]
        (lines.select(*cols).hint("rebalance", "stat_month").write.partitionBy("stat_month")
         .parquet(self.path(f"order_lines/commit_id={commit_id}")))
        return commit_id

    # ------------------------------------------------------------ aggregates
    def aggregate(self, name: str) -> DataFrame:
        """A stored aggregate table, which may have no rows."""
        no_lines = aggregates.with_stat_month(self.spark.createDataFrame([], FACT_SCHEMA))
        return self.spark.read.schema(aggregates.build_all(no_lines)[name].schema).parquet(self.path(name))

    def write_aggregates(self, tables: dict[str, DataFrame], replace_all: bool) -> None:
        """Write aggregate tables partitioned by month.

        ``replace_all`` replaces whole tables (months absent from the new result
        disappear); otherwise only the months present in the new rows are
        overwritten and all other months stay as they were.
        """
        mode = "static" if replace_all else "dynamic"

        def write(item: tuple[str, DataFrame]) -> None:
            name, df = item
            # months of ordinary size get one file each, large ones are split
            (df.hint("rebalance", "stat_month").write.mode("overwrite").option("partitionOverwriteMode", mode)
             .partitionBy("stat_month").parquet(self.path(name)))

        # The tables are independent jobs; submitting them together lets their stages share the executors.
        with ThreadPoolExecutor(max_workers=len(tables) or 1) as pool:
            list(pool.map(write, tables.items()))

    def backfill(self) -> None:
        lines = aggregates.month_slice(self.fact())
        self.write_aggregates(aggregates.build_all(lines), replace_all=True)

    def refresh(self, months: Iterable[dt.date]) -> None:
        """Rebuild the four aggregate tables for the given months only; months without lines lose their rows."""
        months = sorted(m for m in set(months) if m >= aggregates.FIRST_MONTH)
        if not months:
            return
        lines = aggregates.month_slice(self.fact(), months)
        alive = sorted(r[0] for r in lines.select("stat_month").distinct().collect())
        if alive:
            month_df = self.spark.createDataFrame([(m,) for m in alive], "stat_month date")
            self.write_aggregates(aggregates.build_all(lines, month_df), replace_all=False)
        for month in set(months) - set(alive):
            for name in aggregates.AGGREGATE_TABLES:
                if self._exists(f"{name}/stat_month={month}"):
                    empty = self.spark.createDataFrame([], self.aggregate(name).drop("stat_month").schema)
                    empty.write.mode("overwrite").parquet(self.path(f"{name}/stat_month={month}"))

    def compare_aggregates(self) -> DataFrame:
        """Per aggregate table and month: revenue, profit and lines as stored and as in the fact, and whether they differ."""
        measures = ["revenue", "profit", "rows"]
        fact = aggregates.month_slice(self.fact()).groupBy("stat_month").agg(
            dsum("share_receivable").alias("fact_revenue"), dsum("profit").alias("fact_profit"), F.count("*").alias("fact_rows"))
        name = F.explode(F.array(*[F.lit(n) for n in aggregates.AGGREGATE_TABLES])).alias("table_name")
        stored = self.spark.createDataFrame(
            [], "table_name string, stat_month date, stored_revenue decimal(20,2), stored_profit decimal(20,2), stored_rows bigint")
        for table in aggregates.AGGREGATE_TABLES:
            if self._exists(f"{table}/_SUCCESS"):
                stored = stored.union(self.aggregate(table).groupBy(F.lit(table), F.col("stat_month").cast("date")).agg(
                    dsum("revenue"), dsum("profit"), F.sum("detail_rows")))
        both = fact.select("*", name).join(stored, ["table_name", "stat_month"], "full").na.fill(
            0, [f"{side}_{m}" for side in ("stored", "fact") for m in measures])
        differs = F.lit(False)
        for m in measures:
            differs = differs | (F.col(f"stored_{m}") != F.col(f"fact_{m}"))
        return both.select("table_name", "stat_month", *[f"stored_{m}" for m in measures], *[f"fact_{m}" for m in measures],
                           differs.alias("stale"))

    def repair(self) -> DataFrame:
        """Rebuild the months in which an aggregate table disagrees with the fact.

        Returns the comparison made before, with ``rebuilt``: whether the month was stale in any of the tables.
        """
        report = self.path(f"repairs/{uuid.uuid4().hex}")
        self.compare_aggregates().withColumn("rebuilt", F.max("stale").over(Window.partitionBy("stat_month"))).write.parquet(report)
        found = self.spark.read.parquet(report)
        self.refresh(r[0] for r in found.where("rebuilt").select("stat_month").distinct().collect())
        return found

    # ------------------------------------------------------------ status events
    def events(self) -> DataFrame:
        parts = []
        if self.base_events:
            parts.append(self.spark.read.parquet(self.base_events))
        if self._exists("batch_events"):
            parts.append(self.spark.read.parquet(self.path("batch_events")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def append_events(self, events: DataFrame) -> None:
        events.coalesce(1).write.mode("append").parquet(self.path("batch_events"))

    def own_events(self) -> DataFrame | None:
        """Events appended to this warehouse, without those of the base."""
        return self.spark.read.parquet(self.path("batch_events")) if self._exists("batch_events/_SUCCESS") else None

    # ------------------------------------------------------------ batches landed by imports into this warehouse
    def landed(self) -> DataFrame | None:
        return self.spark.read.parquet(self.path("landed_batches")) if self._exists("landed_batches/_SUCCESS") else None

    def append_landed(self, landed: DataFrame) -> None:
        """Remember batches that are not known yet."""
        known = self.landed()
        new = landed if known is None else landed.join(known.select("batch_no"), "batch_no", "left_anti")
        new.write.mode("append").parquet(self.path("landed_batches"))


def month_counts(df: DataFrame, table: str) -> DataFrame:
    return df.groupBy("stat_month").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), "stat_month", "rows")
