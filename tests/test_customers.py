"""Customer retention on small rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.operators.customers import customer_retention


def test_months_without_return_and_lines_that_are_no_purchase(spark):
    # customers and amounts are made up for the test
    rows = [("a", 1, "10.00", (2025, 1, 5)), ("a", 1, "5.00", (2025, 1, 31)), ("a", 2, "7.00", (2025, 3, 1)),
            ("b", 1, "1.00", (2025, 1, 9)), ("c", 1, "2.00", (2025, 3, 31)), ("", 1, "99.00", (2024, 1, 1)),
            ("b", 0, "50.00", (2025, 2, 1)), ("b", -1, "-1.00", (2025, 4, 1))]
    lines = spark.createDataFrame([(c, Decimal(q), Decimal(v), dt.datetime(*d)) for c, q, v, d in rows],
                                  "customer_no string, qty decimal(10,2), share_receivable decimal(12,2), ship_time timestamp_ntz")
    found = sorted((r.cohort_month.month, r.months_since, r.cohort_size, r.active_customers, r.retention_pct, str(r.revenue))
                   for r in customer_retention(lines).collect())
    assert found == [(1, 0, 2, 2, 100.0, "16.00"), (1, 1, 2, 0, 0.0, "0.00"), (1, 2, 2, 1, 50.0, "7.00"), (3, 0, 1, 1, 100.0, "2.00")]
