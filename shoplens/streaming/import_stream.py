"""Continuous import: landed files arriving as a stream are imported as they come.

The stream source is the folder where landing-file manifests (``landing_files``
rows) arrive; a file's manifest is written after its rows, so a micro-batch of
manifests names files whose rows are complete.  Each micro-batch runs the
whole import (``run_import``) for the files it names, with the files landed by
earlier micro-batches as same-run peers.  Progress is checkpointed by
Structured Streaming; a replayed micro-batch re-imports the same files, which
changes nothing because the ledger of the warehouse knows them, and each
micro-batch writes its run report under its own epoch name.

Files may arrive in any order: where a file uploaded earlier repeats a batch
that is committed already, it takes that batch's place.  Rows are best kept in
one folder per ``batch_no``; a micro-batch then reads those of its own files only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.import_run import run_import
from shoplens.plans.warehouse import Warehouse
from shoplens.schema import LANDING_FIELDS

MANIFEST_SCHEMA = ("batch_no string, file_name string, import_user string, uploaded_at timestamp_ntz, "
                   "headers array<string>")
ROWS_SCHEMA = "batch_no string, row_no int, " + ", ".join(f"{f} string" for f in LANDING_FIELDS)


def import_stream(spark: SparkSession, manifests: str, rows_path: str, wh: Warehouse, checkpoint: str,
                  now: dt.datetime | None = None, files_per_trigger: int | None = None) -> None:
    """Import every manifest that has arrived in ``manifests`` (``availableNow`` trigger), then stop."""
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(manifests)

    def process(files: DataFrame, epoch: int) -> None:
        files = files.dropDuplicates(["batch_no"])
        if files.isEmpty():
            return
        names = [r[0] for r in files.select("batch_no").collect()]  # the files of one micro-batch
        rows = spark.read.schema(ROWS_SCHEMA).parquet(rows_path).where(F.col("batch_no").isin(names))
        history = wh.landed()
        stamp = (now or dt.datetime.now().replace(microsecond=0)) + dt.timedelta(minutes=epoch)
        run_import(spark, wh, files, rows, now=stamp, history=history, run_name=f"epoch-{epoch:06d}")

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_results(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Latest status of every batch imported by the stream (one row per batch)."""
    reports = spark.read.parquet(wh.path("runs"))
    latest = reports.groupBy("batch_no").agg(F.max_by(F.struct("status", "total_rows", "fail_rows", "duplicate_rows",
                                                               "committed_rows"), F.col("run")).alias("r"))
    return latest.select("batch_no", "r.*")
