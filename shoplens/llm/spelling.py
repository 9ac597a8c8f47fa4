"""Spelling variants in the vocabulary of a corpus: words that one inserted, deleted or replaced character turns into another.

Two different words are one edit apart exactly if their common prefix and common suffix together reach the length of the
longer word minus one. These lengths are taken from dense tiles: the code points of two blocks of words are laid out as
padded matrices, and every word of one block is compared with every word of the other at once.

Not every block has to meet every other. One edit leaves the first or the last half of the longer word untouched, so words
are dealt into tiles by each half, and a pair is counted in only one of the two. Tiles hold a bounded number of words: a half
that many words share is spread over several blocks. Tiles return sums and the best neighbour of each word, never pairs.

Words are counted over all rows of a corpus; null and empty texts have none. Ties go to the word that comes first in
code-point order. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

#: Words of a block, if they have up to 32 characters; longer words fill a block earlier.
BLOCK_WORDS = 512
#: Longer words than this share the number of tiles of this length.
LONGEST_CLASS = 64
#: Different words that a task counts before it hands the counts on.
COUNTER_WORDS = 500_000


def _letters() -> bytes:
    """Latin-1 bytes: A-Z in lower case, a-z and U+00C0 to U+00FF as they are, anything else as a space."""
    table = bytearray(b" " * 256)
    table[97:123] = table[65:91] = bytes(range(97, 123))
    table[0xC0:] = bytes(range(0xC0, 0x100))
    return bytes(table)


LETTERS = _letters()


def letter_runs(text: str) -> bytes:
    """The text with one byte for each code point: letters in lower case, spaces for everything else."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[bytes] = Counter()

    def counts() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in found], pa.string()),
                                           pa.array(found.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            found.update(letter_runs(text.as_py() or "").split())
            if len(found) > COUNTER_WORDS:
                yield counts()
                found.clear()
    yield counts()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every ``word``, a run of letters up to U+00FF with A-Z in lower case, and how often it occurs (``n``)."""
    return docs.select(text_col).mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _common(a: np.ndarray, b: np.ndarray, columns: range) -> np.ndarray:
    """How many of the ``columns``, taken in order, agree before the first difference, for each row of ``a`` with each of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros(same.shape, np.int32)
    for c in columns:
        same &= a[:, c, None] == b[:, c]
        if not same.any():
            break
        length += same
    return length


def _codes(words: list[str], width: int) -> np.ndarray:
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Number of neighbours of each word of a tile, and the most frequent one with its count."""
    longer, by_prefix = key[0].as_py(), key[1].as_py()
    words, n, block = table["word"].to_pylist(), table["n"].to_pylist(), table["block"].to_numpy()
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))  # so the first neighbour is the best one
    words, n, block = [words[i] for i in order], np.array(n)[order], block[order]
    size = np.array([len(w) for w in words])
    left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    starts, ends = _codes(words, longer), _codes([w.rjust(longer, "\0") for w in words], longer)
    prefix = _common(starts[left], starts[right], range(longer))
    suffix = _common(ends[left], ends[right], range(longer - 1, -1, -1))
    near = (prefix + suffix >= longer - 1) & (np.maximum(size[left][:, None], size[right]) == longer)
    near &= (prefix >= longer // 2) == by_prefix
    near &= left[:, None] != right
    parts = []
    for own, other, hit in [(left, right, near)] if block.min() == block.max() else [(left, right, near), (right, left, near.T)]:
        some = np.flatnonzero(hit.any(axis=1))
        best = other[hit[some].argmax(axis=1)]
        parts.append(pa.table({
            "word": pa.array([words[i] for i in own[some]], pa.string()), "n_near": pa.array(hit[some].sum(axis=1), pa.int64()),
            "best_n": pa.array(n[best], pa.int64()), "best": pa.array([words[i] for i in best], pa.string())}))
    return pa.concat_tables(parts)


def neighbours(words: DataFrame) -> DataFrame:
    """For each ``word`` with words one edit apart: their number ``n_near``, and the most frequent one as ``best`` with ``best_n``.

    ``words`` has different words with their counts ``n``.
    """
    # a word is the longer one of a pair, of equal length with the other, or one character shorter
    as_longer = words.select("word", "n", F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)).alias("longer"))
    kind = F.least("longer", F.lit(LONGEST_CLASS))
    per_length = dict(as_longer.groupBy(kind).count().collect())  # at most one row for each length class
    tiles = F.array(*[F.lit(1 + per_length.get(i, 0) // BLOCK_WORDS) for i in range(LONGEST_CLASS + 1)])
    half = F.floor(F.col("longer") / 2).cast("int")
    rest = F.col("longer") - 1 - half  # what the suffix has at least, if the prefix does not reach its half
    halves = as_longer.select("word", "n", "longer", F.explode(F.create_map(
        F.lit(True), F.substring("word", F.lit(1), half),
        F.lit(False), F.substring("word", F.char_length("word") - rest + 1, rest))).alias("by_prefix", "half"), kind.alias("kind"))
    tile = ["longer", "by_prefix", "tile"]
    dealt = halves.select("word", "n", "longer", "by_prefix", F.pmod(F.xxhash64("half"), F.get(tiles, "kind")).alias("tile"))
    sizes = dealt.groupBy(*tile).agg(F.ceil(F.count("*") * F.greatest("longer", F.lit(32)) / (2 * 32 * BLOCK_WORDS)).alias("blocks"),
                                     F.count("*").alias("words")).where("words > 1").drop("words")
    placed = dealt.join(sizes, tile).withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *tile, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "word", "n", "block")
    found = cells.groupBy(*tile, "low", "high").applyInArrow(_compare, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("minus"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("first")).select(
        "word", "n_near", (-F.col("first.minus")).alias("best_n"), "first.best")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to; each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        above = roots.toDF("root", "next")
        if roots.join(above, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(above, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(counts: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """One row per word with at least ``min_length`` characters and ``min_count`` occurrences.

    ``form`` is the most frequent word one edit apart if it occurs at least ``times`` (2 or more) as often, else null, with
    its count ``form_n``; ``root`` is where the forms lead in the end. ``n_near`` counts all words one edit apart.
    """
    words = stored(counts.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    near = words.join(neighbours(words), "word", "left")
    formed = F.col("best_n") >= times * F.col("n")
    named = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("best")).alias("form"),
                               F.when(formed, F.col("best_n")).alias("form_n")), "forms")
    roots = _roots(named.where("form IS NOT NULL"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
