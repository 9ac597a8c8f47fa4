"""Running daily totals of committed order lines with Structured Streaming.

Lines stream in from the folder where committed line files are appended, in
any order and for any past day (no watermark: a late day simply updates its
row).  The streaming aggregation keeps one state row per day in the
checkpointed state store; every micro-batch emits all days (``complete`` mode)
and replaces the target table, which has one row per day, so a replayed
micro-batch writes the same values again and a restart resumes from the
checkpoint without counting any line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.numbers import SUM_TYPE
from shoplens.schema import FACT_SCHEMA


def daily_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.to_date("ship_time").alias("stat_date")).agg(
        F.sum("share_receivable").cast(SUM_TYPE).alias("revenue"), F.sum("qty").cast(SUM_TYPE).alias("qty"),
        F.sum("profit").cast(SUM_TYPE).alias("profit"), F.count(F.lit(1)).alias("detail_rows"),
        F.max("ship_time").alias("latest_ship_time"))


def run_daily_totals(spark: SparkSession, source: str, checkpoint: str, target: str,
                     files_per_trigger: int | None = None) -> None:
    """Process every line file present in ``source`` (``availableNow``), updating ``target``."""
    reader = spark.readStream.schema(FACT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    totals = daily_totals(reader.parquet(source))

    def replace(result: DataFrame, epoch: int) -> None:
        # coalesce(1) would have one task open the state of every partition; so only the finished days meet in one
        result.repartition(1).write.mode("overwrite").parquet(target)

    query = (totals.writeStream.outputMode("complete").foreachBatch(replace)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("stat_date", "revenue", "qty", "profit", "detail_rows",
                                             "latest_ship_time")
