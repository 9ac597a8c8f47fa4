"""Batch lifecycle from status events: current state, stale batches, staging purge."""

from __future__ import annotations

import datetime as dt

from shoplens.operators import batches

NOW = dt.datetime(2026, 7, 9, 12, 0)
SCHEMA = "batch_no string, status string, event_time timestamp_ntz"


def _events(spark):
    # batch events made up for the test

    def h(n):
        return NOW - dt.timedelta(hours=n)

    rows = [
        ("P7", "processing", h(7)), ("P5", "processing", h(5)),
        ("F8", "processing", h(8 * 24 + 1)), ("F8", "failed", h(8 * 24)),
        ("F6", "processing", h(6 * 24 + 1)), ("F6", "failed", h(6 * 24)),
        ("C", "processing", h(300)), ("C", "validated", h(299)), ("C", "committing", h(298)),
        ("C", "committed", h(298)), ("C", "committed", h(298)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_state_stale_and_purge(spark):
    ev = _events(spark)
    state = {r.batch_no: r for r in batches.batch_state(ev).collect()}
    assert state["C"].status == "committed" and state["C"].events == 4
    assert state["F8"].first_seen == NOW - dt.timedelta(hours=8 * 24 + 1)
    stale = [(r.batch_no, r.status, r.event_time) for r in batches.close_stale(ev, NOW).collect()]
    assert stale == [("P7", "failed", NOW)]
    staging = spark.createDataFrame([(b, i) for b in ("F8", "F6", "C", "P7") for i in range(3)],
                                    "batch_no string, row_no int")
    report, kept = batches.purge_staging(ev, staging, NOW)
    assert sorted((r.batch_no, r.status, r.rows) for r in report.collect()) == [("C", "committed", 3),
                                                                                 ("F8", "failed", 3)]
    assert sorted({r.batch_no for r in kept.collect()}) == ["F6", "P7"]
