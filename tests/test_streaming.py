"""Streaming daily totals: late days, restarts and replays never double count."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.schema import FACT_SCHEMA
from shoplens.session import new_work_dir
from shoplens.streaming import daily_totals as streamed
from shoplens.streaming.daily_totals import daily_totals, read_totals, run_daily_totals


def _batch(spark, ids, day):
    # order lines made up for the test
    base = {c: "" for c in FACT_SCHEMA.fieldNames()}
    rows = []
    for i in ids:
        r = dict(base, line_id=i, batch_no=f"B{day.day}", order_no=f"O{i}", ship_time=dt.datetime.combine(day, dt.time(9)),
                 qty=Decimal("2.00"), share_receivable=Decimal("10.50"), cost=Decimal("4.00"),
                 express_fee=Decimal("0"), logistics_fee=Decimal("0"), freight=Decimal("0"), aux_material=Decimal("0"),
                 share_cost=Decimal("0"), profit=Decimal("6.50"), create_time=dt.datetime(2026, 6, 1), is_deleted=False)
        rows.append(tuple(r[c] for c in FACT_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_restart_and_late_days(spark):
    work = new_work_dir(spark, "test-stream")
    source, ckpt, target = (os.path.join(work, x) for x in ("source", "ckpt", "target"))
    d1, d2 = dt.date(2026, 5, 2), dt.date(2026, 5, 1)
    _batch(spark, range(0, 3), d1).coalesce(1).write.mode("append").parquet(source)
    run_daily_totals(spark, source, ckpt, target)
    # a restart with nothing new changes nothing
    run_daily_totals(spark, source, ckpt, target)
    first = {r.stat_date: r.detail_rows for r in read_totals(spark, target).collect()}
    assert first == {d1: 3}
    # later files: more lines of the same day and lines of an earlier day
    _batch(spark, range(3, 5), d1).coalesce(1).write.mode("append").parquet(source)
    _batch(spark, range(5, 9), d2).coalesce(1).write.mode("append").parquet(source)
    run_daily_totals(spark, source, ckpt, target, files_per_trigger=1)
    got = sorted(tuple(r) for r in read_totals(spark, target).collect())
    want = sorted(tuple(r) for r in daily_totals(spark.read.parquet(source)).collect())
    assert got == want
    assert {r[0]: r[4] for r in got} == {d1: 5, d2: 4}
    assert dict((r[0], r[1]) for r in got)[d2] == Decimal("42.00")


def test_no_task_holds_the_state_of_all_days(spark, monkeypatch):
    work = new_work_dir(spark, "test-stream-tasks")
    source, target = os.path.join(work, "source"), os.path.join(work, "target")
    for day in range(1, 13):
        _batch(spark, [day], dt.date(2026, 5, day)).coalesce(1).write.mode("append").parquet(source)
    task = F.expr("reflect('org.apache.spark.TaskContext', 'getPartitionId')")
    monkeypatch.setattr(streamed, "daily_totals", lambda lines: daily_totals(lines).withColumn("task", task))
    run_daily_totals(spark, source, os.path.join(work, "checkpoint"), target)
    totals = spark.read.parquet(target)
    assert totals.count() == 12 and totals.select("task").distinct().count() > 1
