"""Restored tables against live ones, and the ledger against its lines, on small rows."""

from __future__ import annotations

from shoplens.operators.restore import compare_tables


def test_lost_changed_and_repeated_rows(spark):
    def table(rows, schema="a int, b string, c string"):
        return spark.createDataFrame(rows, schema)

    live = {
        "same": table([(1, "x", None), (2, "", "y")]),
        "rows": table([(1, "x", "z"), (1, "x", "z"), (2, None, "z"), (3, "q", "z")]),
        "columns": table([(1, "x", "z"), (2, "x", "z")]),
        "gone": table([(1, "x", "z")] * 3),
        "empty": table([]),
    }
    backup = {
        "same": table([(2, "", "y"), (1, "x", None)]),
        "rows": table([(1, "x", "z"), (2, "", "z"), (3, "q", "z"), (9, "q", "z")]),
        "columns": table([(2, "x"), (1, "x")], "a int, b string"),
        "empty": table([]),
        "foreign": table([(1, "x", "z")]),
    }
    found = {r.table_name: tuple(r)[1:] for r in compare_tables(live, backup).collect()}
    assert found == {
        "same": (True, [], 2, 2, 0, 0, True),
        "rows": (True, [], 4, 4, 2, 2, False),
        "columns": (True, ["c"], 2, 2, 0, 0, False),
        "gone": (False, [], 3, 0, 3, 0, False),
        "empty": (True, [], 0, 0, 0, 0, True),
    }
