"""Exact duplicates by sorting contents: equal texts become neighbours and are compared in full.

The table is range-partitioned by the beginning of the normalised text, its SHA-256 and the identifier, with splitters
that Spark samples (so that no whole text is sampled), and every partition is sorted with spilling to disk. One pass compares each text with the one before it. Since the identifier
is part of the sort key, a text with very many copies is spread over several partitions; its runs are joined again
by their SHA-256, of which only those of runs at partition starts are needed.

Texts are equal if they are the same after lower-casing A-Z. Null counts as empty, so null and empty texts form one
group. Rows with the same identifier stay separate rows of a group, and exactly one row of a group is kept. Null
identifiers are kept only if a group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.sources.tables import read_table

#: Characters of a text that decide its place before its digest does.
SPLITTER_CHARS = 64
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in one sorted partition."""
    from pyspark import TaskContext

    part, run, last = TaskContext.get().partitionId(), -1, None
    for batch in batches:
        texts, rows = batch.column(0), len(batch)
        if not rows:
            continue
        first = pa.array([last is None or texts[0].as_py() != last])
        heads = pa.concat_arrays([first, pc.not_equal(texts.slice(1), texts.slice(0, rows - 1))])
        runs = pc.add(pc.cumulative_sum(heads.cast(pa.int64())), run)
        run, last = runs[-1].as_py(), texts[-1].as_py()
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), batch.column(2), pa.array([part] * rows, pa.int32()), runs, heads],
            names=["id", "text_sha256", "part", "run", "head"])


def sort_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` says which identifier of a group stays, ``smallest`` or ``largest``.
    """
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), CAPITALS, CAPITALS.lower())
    keyed = docs.select(text.alias("text"), F.col(id_col).alias("id")).select(
        F.substring("text", 1, SPLITTER_CHARS).alias("begin"), F.sha2(F.encode("text", "UTF-8"), 256).alias("sha"), "text", "id")
    order = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    ordered = keyed.repartitionByRange("begin", "sha", order).sortWithinPartitions("begin", "sha", order)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = stored(ordered.select("text", "id", "sha").mapInArrow(
        _mark_runs, f"id {kind}, text_sha256 string, part int, run long, head boolean"), "sorted")

    runs = rows.groupBy("part", "run").agg(
        F.count("*").alias("size"), F.first("text_sha256").alias("sha"), F.max(F.when(F.col("head"), F.col("id"))).alias("keep_id"))
    # only the first run of a partition can continue one of an earlier partition: one row for each partition
    starts = runs.where("run = 0").select("sha").distinct()
    split = (runs.join(F.broadcast(starts), "sha", "left_semi").groupBy("sha")
             .agg(F.sum("size").alias("all_size"), F.min_by("keep_id", "part").alias("all_keep"), F.min("part").alias("all_part")))
    groups = runs.join(F.broadcast(split), "sha", "left").select(
        "part", "run", F.coalesce("all_size", "size").alias("group_size"),
        F.when(F.col("all_part").isNull(), F.col("keep_id")).otherwise(F.col("all_keep")).alias("keep_id"),
        F.coalesce("all_part", "part").alias("first_part"))
    groups = groups.where("group_size > 1")
    found = rows.join(groups, ["part", "run"], "left")
    single = F.col("group_size").isNull()
    return found.select(
        F.col("id").alias(id_col), F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("head") & (single | (F.col("first_part") == F.col("part")))).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents; the one with the largest id stays."""
    return sort_duplicates(read_table(spark, folder, "documents"), keep="largest")
