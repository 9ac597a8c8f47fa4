"""Text columns: white-space trimming, width cuts, receiver masking and spreadsheet safety."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space, as a Java regex class.
WHITE_SPACE = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_WHITE = [chr(i) for i in (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (null stays null).

    Only values whose first or last character is white space go through the
    replacing regex; the check looks up two one-character strings.
    """
    c = as_col(c)
    edge = F.substring(c, 1, 1).isin(_WHITE) | F.substring(c, -1, 1).isin(_WHITE)
    return F.when(edge, F.regexp_replace(c, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")).otherwise(c)


def remove_ws(c: Column | str) -> Column:
    """Remove every Unicode white-space character."""
    return F.regexp_replace(as_col(c), rf"{WHITE_SPACE}+", "")


def clean_text(c: Column | str, width: int | None) -> Column:
    """Null -> '', trimmed, cut to ``width`` characters (code points)."""
    out = strip_ws(F.coalesce(as_col(c), F.lit("")))
    return F.substring(out, 1, width) if width else out


def blank(c: Column | str) -> Column:
    """True when a raw cell is null or the empty string."""
    c = as_col(c)
    return c.isNull() | (c == F.lit(""))


def mask_name(c: Column | str) -> Column:
    """Receiver name: first character + '**'; one character -> '*'; empty -> ''."""
    c = F.coalesce(as_col(c), F.lit(""))
    n = F.char_length(c)
    return (
        F.when(n == 0, F.lit(""))
        .when(n == 1, F.lit("*"))
        .otherwise(F.concat(F.substring(c, 1, 1), F.lit("**")))
    )


def mask_phone(c: Column | str) -> Column:
    """Phone: first 3 + '****' + last 4; under 7 characters -> '***'; empty -> ''."""
    c = F.coalesce(as_col(c), F.lit(""))
    n = F.char_length(c)
    return (
        F.when(n == 0, F.lit(""))
        .when(n < 7, F.lit("***"))
        .otherwise(F.concat(F.substring(c, 1, 3), F.lit("****"), F.substring(c, -4, 4)))
    )


def mask_address(c: Column | str) -> Column:
    """Address: first 3 + '***' + last 3; 6 or fewer characters -> '***'; empty -> ''."""
    c = F.coalesce(as_col(c), F.lit(""))
    n = F.char_length(c)
    return (
        F.when(n == 0, F.lit(""))
        .when(n <= 6, F.lit("***"))
        .otherwise(F.concat(F.substring(c, 1, 3), F.lit("***"), F.substring(c, -3, 3)))
    )


def masked_receivers() -> list[Column]:
    """The three receiver columns, masked and keeping their names."""
    return [
        mask_name("receiver_name").alias("receiver_name"),
        mask_phone("receiver_phone").alias("receiver_phone"),
        mask_address("receiver_address").alias("receiver_address"),
    ]


def spreadsheet_safe(c: Column | str) -> Column:
    """Neutralise spreadsheet formulas: text starting with = + - @ TAB CR gets a leading apostrophe."""
    c = as_col(c)
    return F.when(c.isNull(), F.lit("")).when(c.rlike(r"^[=+\-@\t\r]"), F.concat(F.lit("'"), c)).otherwise(c)


def like_contains(c: Column | str, text: str) -> Column:
    """Case-insensitive 'contains' where % and _ in ``text`` act as SQL wildcards and a backslash stands for itself."""
    pattern = text.replace("\\", "\\\\")
    return as_col(c).ilike(f"%{pattern}%")
