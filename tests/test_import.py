"""The import run: verdicts, idempotent reruns, incremental aggregates equal to a full rebuild."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import aggregates
from shoplens.plans.import_run import check_landing, run_events, run_import
from shoplens.plans.warehouse import Warehouse
from shoplens.session import new_work_dir
from shoplens.sources.tables import table_path
from tests.compare import same_rows
from tests.conftest import data_root

NOW = dt.datetime(2026, 1, 27)


def _warehouse(spark, base, label):
    wh = Warehouse(spark, new_work_dir(spark, label), base_fact=table_path(base, "order_lines"),
                   base_events=table_path(base, "batch_events"))
    wh.backfill()
    return wh


def _tables(spark, base):
    return (spark.read.parquet(table_path(base, "landing_files")),
            spark.read.parquet(table_path(base, "landing_rows")))


def _snapshot(wh):
    fact = wh.fact().select(F.count(F.lit(1)), F.sum("share_receivable"), F.countDistinct("batch_no")).first()
    aggs = {n: sorted(tuple(r) for r in wh.aggregate(n).drop("refreshed_at").collect())
            for n in aggregates.AGGREGATE_TABLES}
    events = wh.events().count()
    return fact, aggs, events


def test_rerun_changes_nothing(spark):
    base = os.path.join(data_root(), "sf0.001")
    wh = _warehouse(spark, base, "test-import")
    files, rows = _tables(spark, base)
    first = sorted(tuple(r) for r in run_import(spark, wh, files, rows, now=NOW).collect())
    before = _snapshot(wh)
    second = sorted(tuple(r) for r in run_import(spark, wh, files, rows, now=NOW + dt.timedelta(hours=1)).collect())
    assert first == second
    assert _snapshot(wh) == before
    status = {r[0]: r[1] for r in first}
    assert set(status.values()) <= {"committed", "failed"}
    assert len(first) == files.count()


def test_refresh_equals_full_rebuild(spark):
    base = os.path.join(data_root(), "sf0.01")
    wh = _warehouse(spark, base, "test-refresh")
    files, rows = _tables(spark, base)
    run_import(spark, wh, files, rows, now=NOW)
    full = aggregates.build_all(aggregates.month_slice(wh.fact()))
    for name in aggregates.AGGREGATE_TABLES:
        got = wh.aggregate(name).select(*full[name].columns).drop("refreshed_at").collect()
        want = full[name].drop("refreshed_at").collect()
        ok, why = same_rows(got, want)
        assert ok, (name, why)


def test_verdicts_on_the_landed_files(spark):
    base = os.path.join(data_root(), "sf0.01")
    wh = _warehouse(spark, base, "test-verdicts")
    files, rows = _tables(spark, base)
    out = {r.batch_no: r for r in run_import(spark, wh, files, rows, now=NOW).collect()}
    heads = {r.batch_no: r.headers for r in files.collect()}
    for b, r in out.items():
        if "成本金额" not in [h.strip() for h in heads[b]]:
            assert r.status == "failed" and r.total_rows == 0
        if r.status == "committed":
            assert r.fail_rows == 0 and r.duplicate_rows == 0 and r.committed_rows == r.total_rows > 0
    appended = wh.appended_lines()
    committed = sum(r.committed_rows for r in out.values())
    assert (appended.count() if appended is not None else 0) == committed


def test_interrupted_commit_is_finished_by_the_next_run(spark, monkeypatch):
    base = os.path.join(data_root(), "sf0.001")
    wh = _warehouse(spark, base, "test-interrupted")
    files, rows = _tables(spark, base)

    def stop(months):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(wh, "refresh", stop)
        with pytest.raises(InterruptedError):
            run_import(spark, wh, files, rows, now=NOW)
    landed = files.select("batch_no")
    assert wh.events().join(landed, "batch_no", "left_semi").where("status = 'committed'").isEmpty()
    out = run_import(spark, wh, files, rows, now=NOW + dt.timedelta(hours=1)).where("status = 'committed'")
    assert wh.appended_lines().count() == out.agg(F.sum("committed_rows")).first()[0]
    full = aggregates.build_all(aggregates.month_slice(wh.fact()))["dashboard_monthly"]
    ok, why = same_rows(wh.aggregate("dashboard_monthly").select(*full.columns).drop("refreshed_at").collect(),
                        full.drop("refreshed_at").collect())
    assert ok, why


def test_file_without_valid_rows_and_batch_numbers_of_digits(spark):
    base = os.path.join(data_root(), "sf0.001")
    files, rows = _tables(spark, base)
    wh = _warehouse(spark, base, "test-digits")
    batch = run_import(spark, wh, files, rows, now=NOW).where("status = 'committed'").first().batch_no
    one = files.where(F.col("batch_no") == batch).withColumn("batch_no", F.lit("0012345"))
    own = rows.where(F.col("batch_no") == batch).withColumn("batch_no", F.lit("0012345"))
    fresh = _warehouse(spark, base, "test-digits")
    assert [(r.batch_no, r.status) for r in run_import(spark, fresh, one, own, now=NOW).collect()] == [("0012345", "committed")]
    assert {r.batch_no for r in fresh.appended_lines().select("batch_no").collect()} == {"0012345"}
    none = _warehouse(spark, base, "test-no-rows")
    assert [r.status for r in run_import(spark, none, one, own.limit(0), now=NOW).collect()] == ["failed"]


def _run(spark, wh, files, rows, names, minutes, history=None):
    own = F.col("batch_no").isin(names)
    return run_import(spark, wh, files.where(own), rows.where(own), now=NOW + dt.timedelta(minutes=minutes), history=history)


def test_order_of_arrival_and_a_break_before_publishing(spark, monkeypatch):
    """A copy uploaded earlier takes the place of a committed batch, even if the run breaks off half-way."""
    base = os.path.join(data_root(), "sf0.001")
    files, rows = _tables(spark, base)
    wh = Warehouse(spark, new_work_dir(spark, "test-order"), base_fact=table_path(base, "order_lines"),
                   base_events=table_path(base, "batch_events"))
    batch = run_import(spark, wh, files, rows, now=NOW).where("status = 'committed'").first().batch_no
    renamed = [files.where(F.col("batch_no") == batch).withColumns({"batch_no": F.lit(n), "uploaded_at": F.lit(t).cast("timestamp_ntz")})
               for n, t in (("early", "2020-01-01 00:00:00"), ("late", "2020-01-02 00:00:00"))]
    files, own = renamed[0].union(renamed[1]), rows.where(F.col("batch_no") == batch)
    rows = own.withColumn("batch_no", F.lit("early")).union(own.withColumn("batch_no", F.lit("late")))

    wh = Warehouse(spark, new_work_dir(spark, "test-order"), base_fact=table_path(base, "order_lines"),
                   base_events=table_path(base, "batch_events"))
    wh.backfill()
    _run(spark, wh, files, rows, ["late"], 0)
    lines = wh.appended_lines().count()
    assert lines > 0 and {r.batch_no for r in wh.appended_lines().collect()} == {"late"}

    def stop(entries):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(wh, "publish", stop)
        with pytest.raises(InterruptedError):
            _run(spark, wh, files, rows, ["early"], 1, wh.landed())
    assert {r.batch_no for r in wh.appended_lines().collect()} == {"late"} and wh.stored_lines().count() == 2 * lines
    found = {r.batch_no: r for r in _run(spark, wh, files, rows, ["early"], 2, wh.landed()).collect()}
    assert found["early"].status == "committed" and found["late"].status == "failed" and found["late"].duplicate_rows == lines
    assert [r.batch_no for r in wh.appended_lines().collect()] == ["early"] * lines
    assert wh.compare_aggregates().where("stale").isEmpty()
    log = [(r.batch_no, r.status) for r in run_events(wh).orderBy("batch_no", "position").collect()]
    assert log == [("early", s) for s in ("processing", "validated", "committing", "committed")] + [
        ("late", s) for s in ("processing", "validated", "committing", "committed", "failed")]


def test_stale_and_emptied_months_are_repaired(spark):
    base = os.path.join(data_root(), "sf0.001")
    lines = spark.read.parquet(table_path(base, "order_lines"))
    months = aggregates.with_stat_month(lines)
    first, last = months.agg(F.min("stat_month"), F.max("stat_month")).first()
    root = new_work_dir(spark, "test-repair")
    Warehouse(spark, root, base_fact=table_path(base, "order_lines")).backfill()
    changed = months.where(F.col("stat_month") != F.lit(last)).withColumn(
        "profit", F.when(F.col("stat_month") == F.lit(first), F.col("profit") + 1).otherwise(F.col("profit")).cast("decimal(12,2)"))
    path = new_work_dir(spark, "test-repair-lines")
    changed.drop("stat_month").write.parquet(path)
    wh = Warehouse(spark, root, base_fact=path)
    before = {r.stat_month: r.refreshed_at for r in wh.aggregate("dashboard_monthly").collect()}
    found = wh.repair().collect()
    assert {r.stat_month for r in found if r.stale} == {r.stat_month for r in found if r.rebuilt} == {first, last}
    assert not wh.repair().where("stale OR rebuilt").count()
    after = {r.stat_month: r.refreshed_at for r in wh.aggregate("dashboard_monthly").collect()}
    assert set(after) == set(before) - {last} and {m for m in after if after[m] != before[m]} == {first}


def test_staging_has_one_file_per_batch_and_hashes_once(spark):
    files, rows = _tables(spark, os.path.join(data_root(), "sf0.001"))
    landing = check_landing(files, rows, new_work_dir(spark, "test-staging"))
    written = [os.path.dirname(f) for f in landing.validated.inputFiles()]
    assert written and len(written) == len(set(written))
    assert "sha2" not in landing.fingerprints._jdf.queryExecution().toString()
