"""Column expressions for words and word shingles, evaluated by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain(text: Column) -> Column:
    """Text in lower case with every white-space character as a space."""
    text = F.lower(text)
    for character in "\t\n\x0b\f\r":  # costs less than one translate(), which looks up each character of the text
        text = F.replace(text, F.lit(character), F.lit(" "))
    return text


def word_array(text: Column) -> Column:
    """Words of a text in order; null for a null text."""
    return F.array_remove(F.split(plain(text), " "), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once; the optimizer would else move it into lambdas that run per element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(words: Column, size: int) -> Column:
    """Hashes of all word shingles in order. Fewer words than ``size`` are one shingle; no words give an empty array."""
    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1)))
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, size)))).otherwise(F.array().cast("array<bigint>"))

    return bound(words, hashed)


def shingle_bag(words: Column, size: int) -> Column:
    """Hashes of all word shingles; each repetition gets a new hash, so that set functions weight a shingle by its count."""
    return bound(F.array_sort(shingles(words, size)),
                 lambda sorted_: F.transform(sorted_, lambda h, i: F.xxhash64(h, i - F.array_position(sorted_, h))))
