"""Order-independent fingerprints of batches, duplicate detection and batch verdicts.

A batch fingerprint hashes the *multiset* of its business rows: every row gets
a SHA-256 digest of a canonical text of its 32 business fields; the digests
are added modulo 2^256 and the sum is hashed together with the row count.
Addition is commutative, so the result does not depend on row order, file
order or partitioning, while a repeated row changes it.  The 256-bit sum is
computed as eight 32-bit limbs summed with ordinary ``sum`` aggregates
(partial + final, no row collection), followed by one carry pass per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.numbers import dsum, pct
from shoplens.schema import BUSINESS_FIELDS, DECIMAL_TYPES

LIMBS = 8
LIMB_MASK = (1 << 32) - 1


def canonical(field: str) -> Column:
    c = F.col(field)
    if field == "ship_time":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if field in DECIMAL_TYPES:
        return c.cast(T.DecimalType(DECIMAL_TYPES[field].precision, 2)).cast("string")
    return F.coalesce(c, F.lit(""))


def row_digest() -> Column:
    """SHA-256 (hex) of the canonical JSON array of the business fields of a row."""
    return F.sha2(F.to_json(F.array(*[canonical(f) for f in BUSINESS_FIELDS])), 256)


def batch_fingerprints(rows: DataFrame) -> DataFrame:
    """``batch_no, row_count, fingerprint`` for every batch of ``rows`` (typed business rows)."""
    digest = rows.select("batch_no", row_digest().alias("_d"))
    limbs = [F.conv(F.substring("_d", 8 * i + 1, 8), 16, 10).cast("long") for i in range(LIMBS)]
    sums = digest.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("row_count"), *[F.sum(l).alias(f"_s{i}") for i, l in enumerate(limbs)])
    # Carry from the least significant limb (index 7) upwards; the final carry is dropped (mod 2^256).
    carry = F.lit(0).cast("long")
    out = sums
    for i in reversed(range(LIMBS)):
        out = out.withColumn(f"_t{i}", F.col(f"_s{i}") + carry)
        out = out.select("*", (F.col(f"_t{i}").bitwiseAND(F.lit(LIMB_MASK))).alias(f"_d{i}"),
                         F.shiftright(F.col(f"_t{i}"), 32).alias(f"_c{i}"))
        carry = F.col(f"_c{i}")
    total = F.concat(*[F.lpad(F.lower(F.hex(F.col(f"_d{i}"))), 8, "0") for i in range(LIMBS)])
    return out.select("batch_no", "row_count",
                      F.sha2(F.concat(total, F.lit("#"), F.col("row_count").cast("string")), 256).alias("fingerprint"))


def duplicate_batches(landed: DataFrame, committed: DataFrame) -> DataFrame:
    """Landed batches repeating a committed batch or a clean landed batch of the same run.

    ``landed``: batch_no, fingerprint, fail_rows, uploaded_at.  ``committed``:
    batch_no, fingerprint.  A match with a committed batch (of another batch
    number) wins over the same-run rule; among landed twins only batches
    without failing rows compete, the earliest upload (then smallest number)
    being the original.
    """
    c = committed.select(F.col("batch_no").alias("_cb"), "fingerprint")
    vs_committed = landed.join(c, "fingerprint").where(F.col("batch_no") != F.col("_cb")).groupBy("batch_no").agg(
        F.min("_cb").alias("duplicate_of")).select("batch_no", "duplicate_of", F.lit("committed").alias("reason"))
    rest = landed.join(vs_committed.select("batch_no"), "batch_no", "left_anti").where(F.col("fail_rows") == 0)
    w = Window.partitionBy("fingerprint").orderBy(F.col("uploaded_at").asc(), F.col("batch_no").asc())
    same_run = rest.withColumn("_winner", F.first("batch_no").over(w)).where(
        F.col("batch_no") != F.col("_winner")).select(
        "batch_no", F.col("_winner").alias("duplicate_of"), F.lit("same_run").alias("reason"))
    return vs_committed.unionByName(same_run)


def batch_verdicts(files: DataFrame, header_missing: DataFrame, summary: DataFrame,
                   duplicates: DataFrame) -> DataFrame:
    """Per landed file: row counts, duplicate rows and 'validated' or 'failed' with the first reason."""
    bad_header = header_missing.select("batch_no").distinct().withColumn("_bad_header", F.lit(True))
    dup = duplicates.select("batch_no").withColumn("_dup", F.lit(True))
    out = (files.select("batch_no").join(bad_header, "batch_no", "left").join(summary, "batch_no", "left")
           .join(dup, "batch_no", "left"))
    bad_h = F.coalesce(F.col("_bad_header"), F.lit(False))
    total = F.when(bad_h, F.lit(0)).otherwise(F.coalesce(F.col("total_rows"), F.lit(0))).cast("bigint")
    fail = F.when(bad_h, F.lit(0)).otherwise(F.coalesce(F.col("failed_rows"), F.lit(0))).cast("bigint")
    warn = F.when(bad_h, F.lit(0)).otherwise(F.coalesce(F.col("warning_rows"), F.lit(0))).cast("bigint")
    is_dup = F.coalesce(F.col("_dup"), F.lit(False))
    reason = (F.when(bad_h, F.lit("header")).when(total == 0, F.lit("empty")).when(is_dup, F.lit("duplicate"))
              .when(fail > 0, F.lit("rows")).otherwise(F.lit("")))
    return out.select(
        "batch_no", total.alias("total_rows"), fail.alias("fail_rows"), warn.alias("warn_rows"),
        F.when(is_dup, total).otherwise(F.lit(0).cast("bigint")).alias("duplicate_rows"),
        F.when(reason == "", F.lit("validated")).otherwise(F.lit("failed")).alias("status"),
        reason.alias("reason"),
    )


def audit(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Batches of the ledger against their lines: 'missing', other 'rows' or 'values' than committed, or 'ok'."""
    now = batch_fingerprints(lines).select("batch_no", F.col("row_count").alias("fact_rows"), F.col("fingerprint").alias("_now"))
    finding = (F.when(F.col("fact_rows") == 0, "missing").when(F.col("fact_rows") != F.col("ledger_rows"), "rows")
               .when(F.col("fingerprint") != F.col("_now"), "values").otherwise("ok"))
    return ledger.select("batch_no", F.col("row_count").alias("ledger_rows"), "fingerprint").join(now, "batch_no", "left").na.fill(
        0, ["fact_rows"]).select("batch_no", "ledger_rows", "fact_rows", finding.alias("finding"))


def resent_rows(landed: DataFrame, committed: DataFrame) -> DataFrame:
    """Pairs of a landed and another, committed batch with equal business rows, however few.

    Finds files that repeat committed rows but differ from the whole batch.  Rows are compared by digest and counted as often
    as they occur on both sides; equal rows of a batch are counted before the join.
    """

    def counted(rows: DataFrame, batch: str, n: str) -> DataFrame:
        return rows.groupBy(F.col("batch_no").alias(batch), row_digest().alias("row")).agg(
            F.count("*").alias(n), F.first("share_receivable").alias(f"{n}_value"))

    common = F.least("here", "there")
    both = counted(landed, "batch_no", "here").join(counted(committed, "committed_batch", "there"), "row").where("batch_no <> committed_batch")
    pairs = both.groupBy("batch_no", "committed_batch").agg(
        F.sum(common).alias("common_rows"), dsum(common * F.col("here_value")).alias("repeated_revenue"))
    return pairs.join(landed.groupBy("batch_no").agg(F.count("*").alias("landed_rows")), "batch_no").select(
        "batch_no", "committed_batch", "common_rows", "landed_rows", pct(F.col("common_rows"), F.col("landed_rows")).alias("common_pct"),
        "repeated_revenue")
