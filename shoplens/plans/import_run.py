"""The import run: landed files -> validated staging -> verdicts -> fact commit -> aggregate refresh.

One run handles any number of landed files as one job graph:

1. header check and row validation (one narrow stage), written to a staging
   folder of this run partitioned by ``batch_no`` — this cuts the lineage and
   makes the rest of the run restartable from durable files;
2. per-batch counts and fingerprints (one shuffle on ``batch_no``), duplicates
   against the ledger of committed batches and within the run, verdicts; what
   the run is going to do is written down before it changes anything;
3. the lines of clean batches that the ledger does not know are written and
   published together; a rerun finds them in the ledger and adds nothing, and
   lines of a run that broke off before publishing are never read;
4. the four aggregate tables are rebuilt for the touched months only;
5. status events are appended, "committed" last; the run's staging rows are dropped.

A file that arrives in an earlier run than its twin, but was uploaded later, gives way: the earlier upload takes its
place in the same ledger entry.  So the order of arrival makes no difference.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import dsum, profit_formula
from shoplens.functions.times import month_start, ntz
from shoplens.operators import batches, fingerprint, validation
from shoplens.operators.joins import broadcast_if_small, spread
from shoplens.plans.warehouse import Warehouse
from shoplens.session import shared_dir
from shoplens.schema import BUSINESS_FIELDS, FACT_COLUMNS
from shoplens.sources.landing import header_findings, landed_rows, read_landing_csv


@dataclass
class Landing:
    """Results of checking and validating one set of landed files."""

    files: DataFrame
    header_missing: DataFrame
    validated: DataFrame
    summary: DataFrame
    fingerprints: DataFrame


def _fingerprints_of(staging: str) -> str:
    return f"{staging}-fingerprints"


def check_landing(files: DataFrame, rows: DataFrame, staging: str | None = None, reuse: bool = True) -> Landing:
    """Header check, validation, per-batch counts and fingerprints of landed files.

    With ``staging`` the validated rows are written there (partitioned by batch)
    and read back, so later steps start from durable files; the fingerprints are
    written beside them, so every row is hashed once.  Without it, and
    when ``reuse`` is set, the validated rows are checkpointed to the shared
    checkpoint folder, because counts, fingerprints and verdicts all read them.
    """
    missing = header_findings(files)
    validated = validation.validate(spread(landed_rows(files, rows)))
    if staging:
        schema = validated.schema  # an import without valid rows leaves no file to infer it from
        # brought together by batch first, or every task would write a file for each batch
        validated.hint("rebalance", "batch_no").write.mode("overwrite").partitionBy("batch_no").parquet(staging)
        validated = rows.sparkSession.read.schema(schema).parquet(staging).select(*validation.VALIDATED_COLUMNS)
    elif reuse:
        shared_dir(rows.sparkSession)
        validated = validated.checkpoint(eager=True)
    summary = validation.validation_summary(validated)
    fps = fingerprint.batch_fingerprints(validated)
    if staging:
        fps.write.mode("overwrite").parquet(_fingerprints_of(staging))
        fps = rows.sparkSession.read.schema(fps.schema).parquet(_fingerprints_of(staging))
    return Landing(files, missing, validated, summary, fps)


def committed_fingerprints(fact: DataFrame, landed_counts: DataFrame | None = None) -> DataFrame:
    """Fingerprints of committed batches.

    With ``landed_counts`` (the ``row_count`` of landed batches) only committed
    batches of one of those sizes are hashed: equal fingerprints need equal row
    counts, so the others can never match.  Counting lines per batch reads one
    column; hashing reads all 32.
    """
    lines = spread(fact.select("batch_no", *BUSINESS_FIELDS))
    if landed_counts is not None:
        sizes = landed_counts.select("row_count").distinct()
        counts = fact.groupBy("batch_no").agg(F.count(F.lit(1)).alias("row_count"))
        candidates = counts.join(F.broadcast(sizes), "row_count").select("batch_no")
        lines = lines.join(broadcast_if_small(candidates), "batch_no", "left_semi")
    return fingerprint.batch_fingerprints(lines).withColumn("commit_id", F.lit(""))


def landed_batches(landing: Landing) -> DataFrame:
    """The landed batches with validated rows: fingerprint, row counts, and who uploaded which file when."""
    return (landing.fingerprints.join(landing.summary.select("batch_no", F.col("failed_rows").alias("fail_rows")), "batch_no")
            .join(landing.files, "batch_no")
            .select("batch_no", "fingerprint", "row_count", "fail_rows", "uploaded_at", "import_user", "file_name"))


def judge(landing: Landing, committed: DataFrame, history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(duplicates, verdicts)`` of the landed batches.

    ``history`` holds batches landed earlier by the same import (earlier
    micro-batches of a stream).  The landed batches and their history are
    peers under the same-run rule; what this import committed itself
    (``commit_id`` set) is never held against them, so a batch does not turn
    its own failing twin, or itself on a rerun, into a duplicate.
    ``duplicates`` includes batches of the history that have to give way.
    """
    peers = landed_batches(landing)
    if history is not None:
        peers = peers.unionByName(history.join(peers.select("batch_no"), "batch_no", "left_anti"))
    own = peers.select("batch_no").withColumn("_own", F.lit(True))
    others = committed.join(own, "batch_no", "left").where((F.col("commit_id") == "") | F.col("_own").isNull())
    dups = fingerprint.duplicate_batches(peers, others)
    verdicts = fingerprint.batch_verdicts(landing.files, landing.header_missing, landing.summary, dups)
    return dups, verdicts


def touched_months(validated: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Distinct ship months of the validated batches."""
    ok = verdicts.where(F.col("status") == "validated").select("batch_no")
    return validated.join(ok, "batch_no", "left_semi").select(
        "batch_no", month_start("ship_time").alias("stat_month")).distinct()


def commit_rows(validated: DataFrame, to_commit: DataFrame) -> DataFrame:
    """Fact rows of the batches in ``to_commit``: typed values, profit recomputed, ``stat_month``."""
    rows = validated.join(to_commit.select("batch_no"), "batch_no", "left_semi")
    return rows.select("batch_no", "row_no", *BUSINESS_FIELDS).withColumn("profit", profit_formula()).withColumn(
        "stat_month", month_start("ship_time"))


def assign_line_ids(rows: DataFrame, fact: DataFrame, now: dt.datetime) -> DataFrame:
    """Give new lines ids above the fact's largest id, without any sort or per-batch window.

    ``monotonically_increasing_id`` is unique within the job and stable under
    task retries of the same input split; adding the fact's current maximum
    keeps ids from ever repeating across imports.
    """
    top = fact.agg(F.coalesce(F.max("line_id"), F.lit(-1)).alias("_top"))
    out = rows.crossJoin(F.broadcast(top))
    return (out.withColumn("line_id", F.col("_top") + F.lit(1) + F.monotonically_increasing_id()).drop("_top")
            .withColumn("create_time", ntz(now)).withColumn("is_deleted", F.lit(False)))


COMMITTED_SCHEMA = ", ".join(
    ["batch_no string"] + [f"{n} {t.simpleString()}" for n, t in FACT_COLUMNS if n in BUSINESS_FIELDS]
    + ["profit decimal(12,2)", "stat_month date"])


def lifecycle_events(plan: DataFrame, now: dt.datetime) -> DataFrame:
    """Status events of a run: processing, validated|failed, then committing and committed.

    ``plan`` has the batches with their verdicts.  Batches whose last status is final already get no event, except those
    that give way to an earlier upload.
    """
    none, zero = F.lit(None).cast("int"), F.lit(0)
    counts = [F.col(c).cast("int") for c in ("total_rows", "success_rows", "fail_rows", "duplicate_rows")]
    remark = F.concat(F.lit("共 "), F.col("total_rows").cast("string"), F.lit(" 行，异常 "),
                      F.col("fail_rows").cast("string"), F.lit(" 行"))
    passed, failed = F.col("status") == "validated", F.col("status") == "failed"
    steps = [  # status, second of the run, counts, remark, batches
        ("processing", 0, [zero] * 4, F.lit(""), ~F.col("gives_way")),
        ("validated", 1, counts, remark, passed),
        ("failed", 1, counts, F.concat(remark, F.lit(" ("), F.col("reason"), F.lit(")")), failed),
        ("committing", 2, [none] * 4, F.lit(""), passed),
        ("committed", 3, counts, F.lit("已入库"), passed),
    ]
    events = F.array_compact(F.array(*[F.when(cond, F.struct(
        F.lit(status).alias("status"), ntz(now + dt.timedelta(seconds=second)).alias("event_time"),
        F.col("import_user").alias("actor"), F.col("file_name").alias("file_name"),
        *[v.alias(c) for v, c in zip(values, ("total_rows", "success_rows", "fail_rows", "duplicate_rows"))],
        text.alias("remark"))) for status, second, values, text, cond in steps]))
    return (plan.where("open").withColumn("success_rows", F.col("total_rows") - F.col("fail_rows"))
            .select("batch_no", F.explode(events).alias("e")).select("batch_no", "e.*"))


def _drop_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (the run's staging)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _plan(wh: Warehouse, landing: Landing, history: DataFrame | None) -> DataFrame:
    """What a run does with each landed batch, and with earlier ones that give way to an earlier upload.

    ``publish``: its lines are to be committed; ``withdraw``: its lines are to disappear; ``open``: its last status is not
    final yet, be it new or left behind by a run that broke off.
    """
    ledger = wh.ledger()
    dups, verdicts = judge(landing, ledger, history)
    columns = ["batch_no", "status", "reason", "total_rows", "fail_rows", "warn_rows", "duplicate_rows"]
    plan = verdicts.select(*columns, F.lit(False).alias("gives_way")).join(
        landing.files.select("batch_no", "import_user", "file_name"), "batch_no").join(
        landing.fingerprints.select("batch_no", "row_count", "fingerprint"), "batch_no", "left").join(
        validation.error_rows(landing.validated), "batch_no", "left")
    if history is not None:
        earlier = history.join(dups.select("batch_no"), "batch_no", "left_semi").join(landing.files.select("batch_no"), "batch_no", "left_anti")
        rows = F.col("row_count")
        plan = plan.unionByName(earlier.select(
            "batch_no", F.lit("failed").alias("status"), F.lit("duplicate").alias("reason"), rows.alias("total_rows"), "fail_rows",
            F.lit(0).cast("bigint").alias("warn_rows"), rows.alias("duplicate_rows"), F.lit(True).alias("gives_way"), "import_user", "file_name",
            "row_count", "fingerprint"), allowMissingColumns=True)
    state = batches.batch_state(wh.events()).select("batch_no", F.col("status").alias("_last"))
    known = plan.join(ledger.select("batch_no", "commit_id"), "batch_no", "left").join(state, "batch_no", "left")
    final = F.coalesce(F.col("_last") == "failed", F.lit(False)) | (F.coalesce(F.col("_last") == "committed", F.lit(False)) & ~F.col("gives_way"))
    return known.select(
        *plan.columns, ((F.col("status") == "validated") & F.col("commit_id").isNull()).alias("publish"),
        (F.col("gives_way") & (F.coalesce("commit_id", F.lit("")) != "")).alias("withdraw"), (~final).alias("open"))


def run_import(spark: SparkSession, wh: Warehouse, files: DataFrame, rows: DataFrame,
               now: dt.datetime | None = None, keep_staging: bool = False,
               history: DataFrame | None = None, run_name: str | None = None) -> DataFrame:
    """Run a whole import over the landed ``files``/``rows`` into warehouse ``wh``.

    Returns one row per landed file: status ('committed' or 'failed'), the
    reason of a failure, row counts, and where in the sheet the errors lie; and
    one for each batch of ``history`` that gives way to an earlier upload.
    """
    now = now or dt.datetime.now().replace(microsecond=0)
    run_name = run_name or f"run-{now:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:12]}"
    staging, decisions = wh.path(f"staging/{run_name}"), wh.path(f"decisions/{run_name}")
    landing = check_landing(files, rows, staging)
    # Written down, since it depends on tables that the run is about to change.
    _plan(wh, landing, history).coalesce(1).write.mode("overwrite").parquet(decisions)
    plan = spark.read.parquet(decisions)

    events = lifecycle_events(plan, now)
    logged = wh.own_events()
    if logged is not None:  # by a run that broke off
        events = events.join(logged.select("batch_no", "status"), ["batch_no", "status"], "left_anti")
    wh.append_events(events.where("status <> 'committed'"))

    changes = plan.where("publish OR withdraw")
    if not changes.isEmpty():
        commit = wh.append_lines(assign_line_ids(commit_rows(landing.validated, plan.where("publish")), wh.fact(), now))
        wh.publish(changes.select("batch_no", F.when(F.col("publish"), F.lit(commit)).alias("commit_id"), "row_count", "fingerprint"))
    # A batch that gives way has the same rows, and so the same months, as the one that takes its place.
    committed = plan.where("status = 'validated' AND (publish OR open)")
    touched = commit_rows(landing.validated, committed).select("stat_month").distinct()
    wh.refresh([r[0] for r in touched.collect()])  # touched months: few
    wh.append_events(lifecycle_events(plan, now).where("status = 'committed'"))
    wh.append_landed(landed_batches(landing))

    # Every validated batch is committed now or was before (a rerun), so "validated" means committed.
    done, report = F.col("status") == "validated", wh.path(f"runs/run={run_name}")
    plan.select(
        "batch_no", F.when(done, F.lit("committed")).otherwise(F.lit("failed")).alias("status"), "file_name", "reason",
        "total_rows", "fail_rows", "duplicate_rows",
        F.when(done, F.col("total_rows")).otherwise(F.lit(0).cast("bigint")).alias("committed_rows"),
        "first_error_row", "last_error_row",
    ).write.mode("overwrite").parquet(report)
    if not keep_staging:
        _drop_own_folder(spark, staging)
        _drop_own_folder(spark, _fingerprints_of(staging))
    return spark.read.parquet(report)


def import_csv(spark: SparkSession, wh: Warehouse, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Import all CSV sheets of a folder (see ``read_landing_csv``); the result is that of ``run_import``."""
    tables = []
    for name, table in zip(("files", "rows"), read_landing_csv(spark, folder)):  # parsed once, read at many points of a run
        path = wh.path(f"uploads/{uuid.uuid4().hex}/{name}")
        table.write.parquet(path)
        tables.append(spark.read.schema(table.schema).parquet(path))
    return run_import(spark, wh, *tables, now=now)


def finish_import(spark: SparkSession, wh: Warehouse, files: DataFrame, rows: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Complete a run that broke off while committing.

    Returns the batches that it was committing, with the lines stored of each before and after, and their sums.
    """
    state = batches.batch_state(wh.own_events()).where("status = 'committing'").select("batch_no")
    stored, before = wh.stored_lines(), wh.path(f"resumed/{uuid.uuid4().hex}")
    lines = wh.fact().select("batch_no") if stored is None else wh.fact().select("batch_no").union(
        stored.join(wh.ledger().select("batch_no"), "batch_no", "left_anti").select("batch_no"))
    counts = lines.join(state, "batch_no", "left_semi").groupBy("batch_no").agg(F.count("*").alias("lines_before"))
    state.join(counts, "batch_no", "left").na.fill(0).write.parquet(before)  # the run changes what this reads
    run_import(spark, wh, files, rows, now)
    broken = spark.read.parquet(before)
    after = wh.fact().join(broken, "batch_no", "left_semi").groupBy("batch_no").agg(
        F.count("*").alias("lines_after"), dsum("share_receivable").alias("revenue_after"), dsum("profit").alias("profit_after"))
    return broken.join(after, "batch_no", "left").na.fill(0)


def run_events(wh: Warehouse) -> DataFrame:
    """The status events that imports appended to ``wh``, numbered per batch in the order of the lifecycle."""
    events = wh.own_events()
    if events is None:
        events = wh.events().limit(0)
    order = Window.partitionBy("batch_no").orderBy("event_time", batches.status_rank())
    return events.select("batch_no", F.row_number().over(order).alias("position"), "status", "event_time", "actor", "file_name",
                         "total_rows", "fail_rows", "duplicate_rows")
