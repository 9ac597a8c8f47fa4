"""Parsing of decimal cells of landed spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import as_col, strip_ws

# Digits of any script, optionally grouped with single underscores between digits.
_DIGITS = r"\p{Nd}(?:_?\p{Nd})*"
DECIMAL_SYNTAX = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
NON_FINITE_SYNTAX = r"(?i)^[+-]?(?:inf|infinity|s?nan\p{Nd}*)$"
WIDE = T.DecimalType(38, 18)
#: Holds every amount within its limit as it was written, so that a few of them can be added without rounding.
EXACT = T.DecimalType(30, 18)


def number_text(c: Column | str) -> Column:
    """A number cell with thousands commas dropped and white space trimmed."""
    return strip_ws(F.replace(as_col(c), F.lit(","), F.lit("")))


def classify(text: Column, raw_blank: Column, limit: str) -> tuple[Column, Column]:
    """``(wide value, error code)`` of a number text (see ``parse_decimal``)."""
    wide = F.replace(text, F.lit("_"), F.lit("")).try_cast(WIDE)
    error = (
        F.when(raw_blank, F.lit(None).cast("string"))
        .when(text.rlike(DECIMAL_SYNTAX), F.when(wide.isNull() | (F.abs(wide) > F.lit(limit).cast(WIDE)), F.lit("out_of_range")))
        .when(text.rlike(NON_FINITE_SYNTAX), F.lit("not_finite"))
        .otherwise(F.lit("not_number"))
    )
    return wide, error


def rounded(wide: Column, raw_blank: Column, error: Column, target: T.DecimalType) -> Column:
    """The parsed value at the target scale (half away from zero); 0 when blank or on error."""
    return F.when(raw_blank | error.isNotNull(), F.lit(0).cast(target)).otherwise(wide.cast(target))


def exact(wide: Column, raw_blank: Column, error: Column) -> Column:
    """The parsed value before any rounding; 0 when blank or on error."""
    return F.when(raw_blank | error.isNotNull(), F.lit(0).cast(EXACT)).otherwise(wide.try_cast(EXACT))


def parse_decimal(c: Column | str, limit: str, target: T.DecimalType) -> tuple[Column, Column]:
    """Parse a landed number cell.

    Returns ``(value, error)``: ``value`` is the number rounded half away from
    zero to the target scale (0 for a blank cell or on error); ``error`` is one of
    'not_number', 'not_finite', 'out_of_range' or null.
    """
    raw = as_col(c)
    is_blank = raw.isNull() | (raw == F.lit(""))
    wide, error = classify(number_text(raw), is_blank, limit)
    return rounded(wide, is_blank, error, target), error
