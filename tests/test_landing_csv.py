"""Landed CSV sheets: headers in any order, unknown and missing headers, numbering, round trip to the tables."""

from __future__ import annotations

import csv
import os
import tempfile

from shoplens.schema import HEADER_FIELDS, MANDATORY_HEADERS
from shoplens.sources.landing import header_findings, read_landing_csv

FIELD = dict(HEADER_FIELDS)


def _write(folder: str, name: str, headers: list[str], rows: list[dict]) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(headers)
        for r in rows:
            w.writerow([r.get(FIELD.get(h, h), "") for h in headers])


def test_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="landing-csv-")
    # order lines below are made up for the test
    rows = [{"order_no": f"SO{i}", "customer_no": f"C{i}", "product_name": "名称, 带逗号", "qty": "1,000",
             "ship_time": "2026-07-01 10:00:00", "receiver_address": '含"引号"的地址'} for i in range(5)]
    full = [h for h, _ in HEADER_FIELDS]
    _write(folder, "B1.csv", full, rows)
    _write(folder, "B2.csv", list(reversed(full)) + ["备注"], rows[:3])
    _write(folder, "B3.csv", [h for h in full if h != "成本金额"], rows[:2])
    files, landed = read_landing_csv(spark, folder)
    got = {r.batch_no: r for r in files.collect()}
    assert set(got) == {"B1", "B2", "B3"}
    assert [r.missing_header for r in header_findings(files).collect()] == ["成本金额"]
    out = sorted((r.batch_no, r.row_no, r.order_no, r.product_name, r.qty, r.receiver_address, r.cost)
                 for r in landed.collect())
    assert ("B1", 2, "SO0", "名称, 带逗号", "1,000", '含"引号"的地址', None) in out
    assert [x[1] for x in out if x[0] == "B2"] == [2, 3, 4]
    assert all(x[6] is None for x in out if x[0] == "B3")
    assert len(out) == 10
    assert set(MANDATORY_HEADERS) <= set(got["B2"].headers)


def test_quoted_line_breaks_and_blank_records(spark):
    """Records keep their numbers, also where a block of a file begins within a quoted cell."""
    folder = tempfile.mkdtemp(prefix="landing-csv-")
    cells = ['a "quoted", cell', "two\nlines", "\r\nthree\n\nlines\n", " outer  ", "back\\slash", '"', "x"]
    with open(os.path.join(folder, "007.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeff")
        w = csv.writer(fh)
        w.writerow(["备注", " 货品名称 ", "订单编号"])
        for i, cell in enumerate(cells * 30):
            fh.write("\r\n" * (i % 3))
            w.writerow(["ignored", cell, i])
    number, want = 1, []
    for i, cell in enumerate(cells * 30):
        number += 1 + i % 3
        want.append((number, cell, str(i)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        files, landed = read_landing_csv(spark, folder, "clerk")
        assert [(r.batch_no, r.file_name, r.import_user, r.headers) for r in files.collect()] == [
            ("007", "007.csv", "clerk", ["备注", "货品名称", "订单编号"])]
        got = [(r.row_no, r.product_name, r.order_no) for r in landed.where("order_no IS NOT NULL").orderBy("row_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == want


def test_sheets_are_parsed_once(spark, tmp_path):
    (tmp_path / "A1.csv").write_text("货品编号,数量\nP1,2\n", encoding="utf-8")  # a sheet made up for the test
    for table in read_landing_csv(spark, str(tmp_path)):
        assert table.count() == 1 and "Scan text" not in table._jdf.queryExecution().toString()
