"""Batch fingerprints: order and partition independence, multiset sensitivity, the big-integer definition."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from shoplens.operators import fingerprint
from shoplens.operators.validation import validate
from shoplens.schema import BUSINESS_FIELDS
from shoplens.sources.landing import landed_rows
from tests.conftest import data_root


def _validated(spark, folder="sf0.001"):
    base = os.path.join(data_root(), folder)
    files = spark.read.parquet(os.path.join(base, "landing_files.parquet"))
    rows = spark.read.parquet(os.path.join(base, "landing_rows.parquet"))
    return validate(landed_rows(files, rows))


def _fp(df):
    return {r.batch_no: (r.row_count, r.fingerprint) for r in fingerprint.batch_fingerprints(df).collect()}


def test_independent_of_order_and_partitioning(spark):
    v = _validated(spark).cache()
    a = _fp(v)
    b = _fp(v.orderBy(F.rand(7)).repartition(5))
    c = _fp(v.coalesce(1).orderBy(F.col("row_no").desc()))
    assert a == b == c
    assert all(len(fp) == 64 and fp == fp.lower() for _, fp in a.values())


def test_repeated_row_and_renamed_batch(spark):
    v = _validated(spark).cache()
    batch = v.select("batch_no").first()[0]
    one = v.where(F.col("batch_no") == batch)
    doubled = one.unionByName(one.limit(1))
    fa, fb = _fp(one)[batch], _fp(doubled)[batch]
    assert fa != fb and fb[0] == fa[0] + 1
    renamed = one.withColumn("batch_no", F.lit("COPY"))
    assert _fp(renamed)["COPY"] == fa


def test_equals_big_integer_sum(spark):
    v = _validated(spark)
    digests = v.select("batch_no", fingerprint.row_digest().alias("d")).collect()
    sums: dict[str, list[int]] = {}
    for r in digests:
        s = sums.setdefault(r.batch_no, [0, 0])
        s[0] = (s[0] + int(r.d, 16)) % (1 << 256)
        s[1] += 1
    want = {b: (n, hashlib.sha256(f"{total:064x}#{n}".encode()).hexdigest()) for b, (total, n) in sums.items()}
    assert _fp(v) == want


def test_fact_copy_matches_committed_batch(spark):
    base = os.path.join(data_root(), "sf0.001")
    f = spark.read.parquet(os.path.join(base, "order_lines.parquet"))
    committed = _fp(f.select("batch_no", *BUSINESS_FIELDS))
    v = _validated(spark)
    landed = _fp(v)
    # the re-sent copy of a committed batch carries the same multiset of business rows
    assert set(landed.values()) & set(committed.values())


def test_rows_sent_again(spark):
    """Counted by hand: rows that occur several times on one side or both, and a batch that meets itself."""
    row = _validated(spark).limit(1)

    def rows(batch, *units):
        return row.select(F.lit(batch).alias("batch_no"), *[c for c in BUSINESS_FIELDS if c != "unit"], F.explode(F.array(*map(F.lit, units))).alias("unit"))

    landed = rows("A", "x", "x", "x", "y", "z").union(rows("B", "y", "only"))
    committed = rows("C", "x", "x", "y", "other").union(rows("A", "x", "z")).union(rows("D", "none"))
    value = row.first().share_receivable
    found = {(r.batch_no, r.committed_batch): tuple(r)[2:] for r in fingerprint.resent_rows(landed, committed).collect()}
    assert found == {("A", "C"): (3, 5, 60.0, 3 * value), ("B", "C"): (1, 2, 50.0, value)}
