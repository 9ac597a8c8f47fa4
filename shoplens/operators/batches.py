"""Import batch lifecycle from the append-only status events.

Events are never updated: the current state of a batch is its latest event,
a later lifecycle status winning a tie on event time.  Stale or finished
batches are handled by appending new events or dropping staged rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import pct
from shoplens.functions.times import month_start, ntz
from shoplens.operators.topk import top_k
from shoplens.schema import STATUS_ORDER


def status_rank(c: Column | str = "status") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), c)


def batch_state(events: DataFrame) -> DataFrame:
    """One row per batch: current status and its time, first event time, distinct event rows."""
    distinct = events.distinct()
    order = F.struct(F.col("event_time"), status_rank())
    return distinct.groupBy("batch_no").agg(
        F.max_by(F.struct(F.col("status"), F.col("event_time")), order).alias("_cur"),
        F.min("event_time").alias("first_seen"),
        F.count(F.lit(1)).alias("events"),
    ).select("batch_no", F.col("_cur.status").alias("status"), F.col("_cur.event_time").alias("status_time"),
             "first_seen", "events")


def close_stale(events: DataFrame, now: dt.datetime, hours: int = 6) -> DataFrame:
    """Failure events to append for batches processing for more than ``hours`` hours."""
    state = batch_state(events)
    cutoff = ntz(now - dt.timedelta(hours=hours))
    return state.where((F.col("status") == "processing") & (F.col("status_time") < cutoff)).select(
        "batch_no", F.lit("failed").alias("status"), ntz(now).alias("event_time"))


def purgeable(events: DataFrame, now: dt.datetime, days: int = 7) -> DataFrame:
    """Batches committed or failed more than ``days`` days ago."""
    state = batch_state(events)
    cutoff = ntz(now - dt.timedelta(days=days))
    return state.where(F.col("status").isin("committed", "failed") & (F.col("status_time") < cutoff)).select(
        "batch_no", "status")


def purge_staging(events: DataFrame, staging: DataFrame, now: dt.datetime, days: int = 7
                  ) -> tuple[DataFrame, DataFrame]:
    """``(report, kept)``: staged rows per purged batch, and the staging rows that stay."""
    purged = purgeable(events, now, days)
    counts = staging.groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows"))
    report = purged.join(counts, "batch_no").select("batch_no", "status", "rows")
    kept = staging.join(purged.select("batch_no"), "batch_no", "left_anti")
    return report, kept


def recent_batches(events: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recently started batches (start = earliest event) with their current status."""
    state = batch_state(events).select("batch_no", F.col("first_seen").alias("import_time"), "status")
    return top_k(state, [F.col("import_time").desc(), F.col("batch_no").desc()], n)


def committed_batch_check(events: DataFrame, f: DataFrame) -> DataFrame:
    """Rows logged by each batch's latest 'committed' event against the lines present in the fact."""
    logged = events.where(F.col("status") == "committed").groupBy("batch_no").agg(
        F.max_by(F.col("success_rows"), F.struct(F.col("event_time"), F.col("success_rows"))).cast("bigint")
        .alias("logged_rows"))
    present = f.groupBy("batch_no").agg(F.count(F.lit(1)).alias("fact_rows"))
    out = logged.join(present, "batch_no", "full")
    return out.select(
        "batch_no", "logged_rows", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        (F.col("logged_rows").isNotNull() & F.col("fact_rows").isNotNull()
         & (F.col("logged_rows") == F.col("fact_rows"))).alias("ok"))


def clear_batches(staging: DataFrame, batch_nos: DataFrame) -> DataFrame:
    """Staging rows that remain after dropping the given batches."""
    return staging.join(batch_nos.select("batch_no").distinct(), "batch_no", "left_anti")


def import_capacity(events: DataFrame) -> DataFrame:
    """Per month in which batches started: how many, how they ended, their rows, and how long parsing and committing took.

    Parsing ends with the verdict, validated or failed. A batch without start or end of a step has no time for it.
    """
    def earliest(*statuses: str) -> Column:
        return F.min(F.when(F.col("status").isin(*statuses), F.col("event_time")))

    def seconds(start: str, end: str) -> Column:
        return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 1e6

    imported = events.groupBy("batch_no").agg(
        F.max_by("status", F.struct(F.col("event_time"), status_rank())).alias("status"),
        F.min("event_time").alias("started"), F.coalesce(F.max("total_rows"), F.lit(0)).alias("rows"),
        earliest("processing").alias("parse_start"), earliest("validated", "failed").alias("parse_end"),
        earliest("committing").alias("commit_start"), earliest("committed").alias("commit_end"))
    timed = imported.select("*", seconds("parse_start", "parse_end").alias("parse"), seconds("commit_start", "commit_end").alias("commit"))
    committed, failed = (F.count_if(F.col("status") == s) for s in ("committed", "failed"))
    return timed.groupBy(month_start("started").alias("month")).agg(
        F.count("*").alias("batches"), committed.alias("committed"), failed.alias("failed"),
        (F.count("*") - committed - failed).alias("unfinished"), pct(failed, F.count("*")).alias("failed_pct"),
        F.sum("rows").cast("bigint").alias("rows"),
        *[how(step).alias(f"{step}_seconds_{name}") for step in ("parse", "commit") for name, how in (("median", F.median), ("max", F.max))])
