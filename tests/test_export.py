"""Export: newest lines first, formula-safe text, quoted CSV with a header line."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

from shoplens.operators.filters import DateRange
from shoplens.plans.export import EXPORT_COLUMNS, export_rows, write_csv
from shoplens.schema import FACT_SCHEMA


def _lines(spark):
    # order lines made up for the test; names starting with '=' or '@' imitate spreadsheet formulas
    base = {c: "" for c in FACT_SCHEMA.fieldNames()}
    names = ["=HYPERLINK(1)", "@cmd", 'say "hi"', "plain", "-5 off", "\tTab"]
    rows = []
    for i, name in enumerate(names):
        r = dict(base, line_id=i, batch_no="B1", product_name=name, order_no=f"O{i}",
                 ship_time=dt.datetime(2026, 5, 1 + i % 3, 8, 0), qty=Decimal("1.00"), share_receivable=Decimal("10.00"),
                 cost=Decimal("5.00"), express_fee=Decimal("0"), logistics_fee=Decimal("0"), freight=Decimal("0"),
                 aux_material=Decimal("0"), share_cost=Decimal("0"), profit=Decimal("5.00"),
                 create_time=dt.datetime(2026, 6, 1), is_deleted=False)
        rows.append(tuple(r[c] for c in FACT_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_export_rows_and_file(spark):
    f = _lines(spark)
    rows = export_rows(f, DateRange.of("2026-05-01", "2026-05-31"), limit=4)
    got = rows.collect()
    assert rows.columns == EXPORT_COLUMNS
    assert [r.order_no for r in got] == ["O5", "O2", "O4", "O1"]
    names = {r.order_no: r.product_name for r in got}
    assert names["O5"] == "'\tTab" and names["O2"] == 'say "hi"' and names["O4"] == "'-5 off"
    assert names["O1"] == "'@cmd"
    out = tempfile.mkdtemp(prefix="export-")
    write_csv(rows, os.path.join(out, "csv"))
    part = glob.glob(os.path.join(out, "csv", "part-*.csv"))[0]
    text = open(part, encoding="utf-8").read()
    assert text.splitlines()[0].startswith('"order_no","sku_id"')
    assert '"say ""hi"""' in text
    parsed = list(csv.reader(open(part, encoding="utf-8")))
    assert parsed[0] == EXPORT_COLUMNS and len(parsed) == 5
