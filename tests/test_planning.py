"""Baskets, the profit bridge and import capacity on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators.baskets import products_bought_together
from shoplens.operators.batches import import_capacity
from shoplens.operators.bridge import profit_bridge
from shoplens.operators.filters import DateRange


def test_pairs_count_each_order_once_and_skip_returns(spark):
    rows = [("1", "a", 1), ("1", "b", 2), ("1", "b", 1), ("2", "b", 1), ("2", "a", 1), ("2", "c", 1), ("3", "a", 1),
            ("4", "a", 1), ("4", "c", -1), ("", "a", 1), ("", "b", 1), ("5", "", 1), ("5", "c", 1), ("6", "A", 1), ("6", "a", 0)]
    lines = spark.createDataFrame([(o, p, Decimal(q)) for o, p, q in rows], "order_no string, product_no string, qty decimal(10,2)")
    found = sorted(tuple(r) for r in products_bought_together(lines).collect())
    # six orders hold a purchase: a is in four of them, b and c in two each
    assert found == [("a", "b", 2, 4, 2, 2 * 6 / 8), ("a", "c", 1, 4, 2, 6 / 8), ("b", "c", 1, 2, 2, 6 / 4)]


def _bridge(spark, rows):
    lines = spark.createDataFrame([(n, dt.datetime(2025, m, 10), *map(Decimal, v)) for n, m, *v in rows],
                                  "product_no string, ship_time timestamp_ntz, qty decimal(10,2), share_receivable decimal(12,2), profit decimal(12,2)")
    rng = DateRange.of("2025-03-01", "2025-03-31")  # the period before starts on 29 January
    return {r[0]: tuple(map(str, r[1:])) for r in profit_bridge(lines, rng).collect()}


def test_effects_explain_the_change(spark):
    found = _bridge(spark, [("both", 2, "2", "20", "8"), ("both", 3, "3", "33", "9"), ("new", 3, "1", "5", "2"), ("gone", 2, "1", "5", "-2"),
                            ("returned", 2, "1", "9", "4"), ("returned", 3, "-1", "-9", "-4"), ("early", 1, "1", "1", "1")])
    assert found == {
        "both": ("8.00", "9.00", "1.00", "4.00", "3.00", "-6.00", "0.00"),
        "new": ("0.00", "2.00", "2.00", "0.00", "0.00", "0.00", "2.00"),
        "gone": ("-2.00", "0.00", "2.00", "0.00", "0.00", "0.00", "2.00"),
        "returned": ("4.00", "-4.00", "-8.00", "0.00", "0.00", "0.00", "-8.00")}


def test_halves_round_away_from_zero(spark):
    found = _bridge(spark, [("up", 2, "2", "0", "0.01"), ("up", 3, "3", "0", "0"), ("down", 2, "2", "0", "-0.01"), ("down", 3, "3", "0", "0")])
    assert (found["up"][3], found["down"][3]) == ("0.01", "-0.01")  # half a hundredth each


def test_bridge_refuses_reversed_and_long_ranges(spark):
    lines = spark.createDataFrame([], "product_no string, ship_time timestamp_ntz")
    for days in (("2025-03-02", "2025-03-01"), ("2020-01-01", "2025-01-01")):
        with pytest.raises(ValueError):
            profit_bridge(lines, DateRange.of(*days))


def test_import_times_and_states(spark):
    at = dt.datetime(2025, 5, 31, 23, 59, 50)
    steps = [("a", "processing", 0, None), ("a", "validated", 20, 7), ("a", "committing", 30, 7), ("a", "committed", 31, 7),
             ("b", "processing", 5, None), ("b", "failed", 15, 3), ("c", "processing", 1, None), ("d", "processing", 60, None)]
    rows = [(b, s, at + dt.timedelta(seconds=t), n) for b, s, t, n in steps]
    events = spark.createDataFrame(rows + rows[:3], "batch_no string, status string, event_time timestamp_ntz, total_rows int")
    found = {r[0]: tuple(r[1:]) for r in import_capacity(events).collect()}
    assert found == {
        dt.date(2025, 5, 1): (3, 1, 1, 1, pytest.approx(100 / 3), 10, 15.0, 20.0, 1.0, 1.0),
        dt.date(2025, 6, 1): (1, 0, 0, 1, 0.0, 0, None, None, None, None)}
