"""Date ranges and the order-line filter.

A range is a pair of days; a line is in range when ``start <= ship_time < end + 1 day``
(half-open, so lines late on the last day count).  When the scanned fact carries
the derived ``stat_month`` partition column, the matching month bounds are added
so that whole month partitions are skipped, not only Parquet row groups.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import like_contains
from shoplens.functions.times import add_months, date_lit, first_of_month, last_of_month, ntz

MAX_RANGE_DAYS = 366 * 3


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


@dataclass(frozen=True)
class DateRange:
    start: dt.date
    end: dt.date

    @staticmethod
    def of(start: dt.date | str, end: dt.date | str) -> "DateRange":
        return DateRange(_as_date(start), _as_date(end))

    @staticmethod
    def months(first: str, last: str) -> "DateRange":
        """Whole calendar months 'yyyy-MM' .. 'yyyy-MM'."""
        y1, m1 = (int(x) for x in first.split("-"))
        y2, m2 = (int(x) for x in last.split("-"))
        return DateRange(dt.date(y1, m1, 1), last_of_month(dt.date(y2, m2, 1)))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def end_exclusive(self) -> dt.date:
        return self.end + dt.timedelta(days=1)

    def previous(self) -> "DateRange":
        """The period of the same number of days ending the day before ``start``."""
        end = self.start - dt.timedelta(days=1)
        return DateRange(end - dt.timedelta(days=self.days - 1), end)

    def previous_month(self) -> "DateRange":
        """The calendar month before the month of ``start``."""
        first = add_months(self.start, -1)
        return DateRange(first, last_of_month(first))

    def is_whole_months(self) -> bool:
        return self.start.day == 1 and self.end == last_of_month(self.end)

    def month_starts(self) -> list[dt.date]:
        out, cur = [], first_of_month(self.start)
        while cur <= self.end:
            out.append(cur)
            cur = add_months(cur, 1)
        return out

    def validate(self) -> "DateRange":
        """Reject ranges whose end precedes the start or that span more than three years."""
        if self.start > self.end:
            raise ValueError("start date is after end date")
        if (self.end - self.start).days > MAX_RANGE_DAYS:
            raise ValueError(f"date range longer than {MAX_RANGE_DAYS} days")
        return self

    def contains(self, ts: Column | str = "ship_time") -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        return (ts >= ntz(self.start)) & (ts < ntz(self.end_exclusive))


def in_range(df: DataFrame, rng: DateRange, ts: str = "ship_time") -> DataFrame:
    """Keep lines of ``df`` shipped in ``rng``; adds month-partition bounds when present."""
    cond = rng.contains(ts)
    if "stat_month" in df.columns:
        cond = cond & (F.col("stat_month") >= date_lit(first_of_month(rng.start))) & (
            F.col("stat_month") <= date_lit(first_of_month(rng.end))
        )
    return df.where(cond)


@dataclass(frozen=True)
class Filters:
    """Business filters of the order screens.

    ``product`` matches product name, number or SKU id; ``order_no`` matches the
    order number; both are case-insensitive substring matches in which ``%`` and
    ``_`` act as wildcards.  ``dept``, ``platform`` and ``shop_name`` are exact
    requests that narrow within a user's scope, never widen it.
    """

    range: DateRange
    category: str = ""
    product_classification: str = ""
    product: str = ""
    order_no: str = ""
    dept: str = ""
    platform: str = ""
    shop_name: str = ""
    extra: dict = field(default_factory=dict)

    def has_business_filter(self) -> bool:
        return any([self.category, self.product_classification, self.product, self.order_no,
                    self.dept, self.platform, self.shop_name])


def product_match(text: str, with_sku: bool = True) -> Column:
    cond = like_contains("product_name", text) | like_contains("product_no", text)
    if with_sku:
        cond = cond | like_contains("sku_id", text)
    return cond


def order_filter(df: DataFrame, flt: Filters) -> DataFrame:
    """Apply the range and business filters of ``flt`` to order lines."""
    return business_filter(in_range(df, flt.range), flt)


def business_filter(df: DataFrame, flt: Filters) -> DataFrame:
    """Apply the business filters of ``flt`` (not its range) to order lines."""
    out = df
    for col in ("category", "product_classification", "dept", "platform", "shop_name"):
        value = getattr(flt, col)
        if value:
            out = out.where(F.col(col) == F.lit(value))
    if flt.product:
        out = out.where(product_match(flt.product))
    if flt.order_no:
        out = out.where(like_contains("order_no", flt.order_no))
    return out


def default_range(today: dt.date) -> DateRange:
    """Listings and dashboards default to the previous calendar month."""
    first = add_months(today, -1)
    return DateRange(first, last_of_month(first))


def named_ranges(today: dt.date) -> dict[str, DateRange]:
    """The date ranges that screens offer by name, seen from ``today``; halves of the year may reach into the future."""
    month, monday = first_of_month(today), today - dt.timedelta(days=today.weekday())
    quarter = month.replace(month=(today.month - 1) // 3 * 3 + 1)
    half = dt.date(today.year, 7, 1)
    days = {"last7": 7, "last30": 30, "lastYear": 365}
    since = {"thisMonth": month, "quarter": quarter, "thisYear": dt.date(today.year, 1, 1)}
    return {
        **{name: DateRange(today - dt.timedelta(days=n - 1), today) for name, n in days.items()},
        **{name: DateRange(start, today) for name, start in since.items()},
        "lastWeek": DateRange(monday - dt.timedelta(days=7), monday - dt.timedelta(days=1)),
        "lastMonth": default_range(today),
        "firstHalf": DateRange(dt.date(today.year, 1, 1), half - dt.timedelta(days=1)),
        "secondHalf": DateRange(half, dt.date(today.year, 12, 31)),
    }
