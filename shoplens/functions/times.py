"""Date and time helpers: day ranges, month starts and the landing ship-time parser."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.text import as_col, strip_ws


def ntz(value: dt.date | dt.datetime | str) -> Column:
    """A timestamp_ntz literal (no session time zone involved)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    text = value.isoformat() if isinstance(value, dt.date) else value
    return F.lit(text).cast("date")


def month_start(c: Column | str) -> Column:
    """First day of the month of a timestamp or date column, as a date."""
    return F.trunc(F.to_date(as_col(c)), "month")


def first_of_month(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months after the month of ``d``."""
    idx = d.year * 12 + (d.month - 1) + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


def last_of_month(d: dt.date) -> dt.date:
    return add_months(d, 1) - dt.timedelta(days=1)


def parse_month(text: str) -> dt.date:
    """'yyyy-MM' -> first day of that month."""
    y, m = text.split("-")[:2]
    return dt.date(int(y), int(m), 1)


# Ship-time layouts accepted on import, tried in this order:
# yyyy-M-d H:m:s, yyyy-M-d, yyyy/M/d H:m:s, yyyy/M/d.  One- or two-digit
# month, day, hour, minute and second; the date must exist.
_MONTH = r"(1[0-2]|0[1-9]|[1-9])"
_DAY = r"(3[01]|[12][0-9]|0[1-9]|[1-9])"
_TIME = r"(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])"
_SPACE = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
SHIP_TIME_LAYOUTS = [
    rf"^([0-9]{{4}})-{_MONTH}-{_DAY}{_SPACE}{_TIME}$",
    rf"^([0-9]{{4}})-{_MONTH}-{_DAY}$",
    rf"^([0-9]{{4}})/{_MONTH}/{_DAY}{_SPACE}{_TIME}$",
    rf"^([0-9]{{4}})/{_MONTH}/{_DAY}$",
]


def _layout_value(text: Column, pattern: str, has_time: bool) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    hms = (part(4), part(5), part(6)) if has_time else (F.lit(0), F.lit(0), F.lit(0))
    made = F.try_make_timestamp_ntz(part(1), part(2), part(3), *hms)
    return F.when(text.rlike(pattern) & (part(1) >= 1), made)


def parse_ship_time(c: Column | str) -> Column:
    """Parse a trimmed ship-time cell with the accepted layouts; null when none fits."""
    text = strip_ws(as_col(c))
    return F.coalesce(
        *[_layout_value(text, p, i % 2 == 0) for i, p in enumerate(SHIP_TIME_LAYOUTS)]
    )
