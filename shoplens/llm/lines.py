"""Lines that repeat an earlier line of the corpus exactly or nearly, found by an exact set-similarity join.

A line is the set of its words. All documents are counted for how common words are, and each line sorts its words by
rarity. Two sets can only reach the similarity if they share one of their rarest words, a prefix of about a fifth of
each set, so only these words are joined. Pairs whose sizes or positions rule the similarity out are dropped in the
join, and so are pairs whose bitmaps differ too much: a bitmap has a bit for each class of words, set if the line has an
odd number of them, so two bitmaps differ in no more bits than the sets differ in words. The rest is confirmed on the
full sets. Order and bitmaps only decide how much is compared, never the result.

A line is removed if an equal or similar line stands earlier, by document id and then by line number. Equal lines are
grouped before the join, so common lines cost nothing there. Linked lines form classes. Lines without words, nulls and documents without id keep what they have. Rows that repeat an id count
as one document. Everything is done with DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.storage import discard, stored
from shoplens.llm.wordcolumns import bound, word_array
from shoplens.sources.tables import read_table

#: Least share of words in common, in percent of the union.
PERCENT = 80
#: Words are counted in this many classes by hash, so that the counts have a fixed size: one byte for each class. The bytes
#: are part of the query plan, of which Spark's driver keeps several printed copies, so they must stay few.
WORD_CLASSES = 1 << 16
#: Words count as rarer the longer they are, up to this length; this tells words of one class apart.
LONG_WORD = 30
#: Rare words are joined in this many turns, so that the disks hold the shuffled rows of one turn only.
TURNS = 4
#: Pairs of neighbouring rare words by which a line looks for an earlier one like it.
NEIGHBOURS = 4

_HASH = (1 << 56) - 1


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line", "text"))
    return lines.where(F.col("id").isNotNull())


def _class(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit(WORD_CLASSES - 1)).cast("int")


def _commonness(lines: DataFrame) -> Column:
    """A constant with a byte for each word class: how often its words occur, on a logarithmic scale from LONG_WORD to 127."""
    words = lines.select(F.explode(word_array(F.col("text"))).alias("word"))
    counts = words.groupBy(_class(F.xxhash64("word")).alias("class")).count().toArrow()  # at most WORD_CLASSES rows
    scale = np.full(WORD_CLASSES, LONG_WORD, np.uint8)
    scale[counts["class"].to_numpy()] = np.minimum(127, LONG_WORD + 2 * np.log2(1 + counts["count"].to_numpy()))
    return F.lit(scale.tobytes())


def _word_set(text: Column) -> Column:
    return F.array_distinct(F.transform(word_array(text), lambda w: F.xxhash64(w)))


def _same(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _bitmap(words: Column, half: int) -> Column:
    """One half of the 128 parity bits of a word set."""
    def flip(bits: Column, word: Column) -> Column:
        own = F.shiftright(word, 6).bitwiseAND(F.lit(1)) if half else F.shiftright(F.bitwise_not(word), 6).bitwiseAND(F.lit(1))
        return bits.bitwiseXOR(F.call_function("shiftleft", own, word.bitwiseAND(F.lit(63)).cast("int")))

    return F.aggregate(words, F.lit(0).cast("long"), flip)


def different_lines(lines: DataFrame, commonness: Column, percent: int = PERCENT) -> DataFrame:
    """Each text with words once: a ``number``, its first ``place``, and the ``size``, bitmaps and rarest ``words`` of its set.

    Numbers have gaps and are in the order of the places.
    """
    def ranked(text: Column) -> Column:
        def rank(word: Column) -> Column:
            common = F.ascii(F.substring(commonness, _class(F.xxhash64(word)) + 1, F.lit(1)).cast("string"))
            level = (common - F.least(F.char_length(word), F.lit(LONG_WORD))).cast("long")
            return F.shiftleft(level, 56).bitwiseOR(F.xxhash64(word).bitwiseAND(F.lit(_HASH)))

        return F.sort_array(F.array_distinct(F.transform(word_array(text), rank)))

    def rarest(words: Column) -> Column:
        size = F.size(words)
        return F.struct(size.alias("size"), _bitmap(words, 0).alias("even"), _bitmap(words, 1).alias("odd"),
                        F.slice(words, 1, size - F.ceil(size * percent / 100).cast("int") + 1).alias("words"))

    described = lines.select(F.struct("id", "line").alias("place"), _same(F.col("text")).alias("same"),
                             bound(ranked(F.col("text")), rarest).alias("prefix")).where("prefix.size > 0")
    once = described.groupBy("same").agg(F.min("place").alias("place"), F.first("prefix").alias("prefix"))
    return stored(once.orderBy("place").select(F.monotonically_increasing_id().alias("number"), "place", "same", "prefix.*"), "lines")


def _unlike(even_a: Column, odd_a: Column, even_b: Column, odd_b: Column) -> Column:
    """Words that are in one of two sets only, at least."""
    return F.bit_count(even_a.bitwiseXOR(even_b)) + F.bit_count(odd_a.bitwiseXOR(odd_b))


def _most_alone(total: Column, percent: int) -> Column:
    """Words that may be in one of two similar sets only, if their sizes add up to ``total``."""
    return total - 2 * F.ceil(total * percent / (100 + percent))


def _pairs_by_word(words: DataFrame, percent: int) -> DataFrame:
    # three small numbers share a column, since every byte of these rows is shuffled twice
    packed = F.shiftleft(F.col("size").cast("long"), 32).bitwiseOR(F.shiftleft(F.col("at").cast("long"), 1)).bitwiseOR(F.col("done").cast("long")).alias("shape")
    # of the smaller set of a pair, fewer words need to be looked at: those outside the least overlap of equal sizes
    smaller = words.where(F.col("at") <= F.col("size") - F.ceil(F.col("size") * 2 * percent / (100 + percent)))
    smaller, larger = (side.select("word", "number", packed, "even", "odd").toDF("word", *[f"{c}_{name}" for c in ("number", "shape", "even", "odd")])
                       for side, name in ((smaller, "a"), (words, "b")))
    size_a, size_b = F.shiftright("shape_a", 32), F.shiftright("shape_b", 32)
    at_a, at_b = (F.shiftright(F.col(c).bitwiseAND(F.lit((1 << 32) - 1)), 1) for c in ("shape_a", "shape_b"))
    later = F.when(F.col("number_a") < F.col("number_b"), F.col("shape_b")).otherwise(F.col("shape_a"))
    # if this is the rarest common word, all words before it are in one set only
    alone = _most_alone(size_a + size_b, percent)
    found = smaller.join(larger, "word").where(
        ((size_a < size_b) | ((size_a == size_b) & (F.col("number_a") < F.col("number_b")))) & (100 * size_a >= percent * size_b)
        & (later.bitwiseAND(F.lit(1)) == 0) & (at_a + at_b <= alone) & (_unlike(*map(F.col, ("even_a", "odd_a", "even_b", "odd_b"))) <= alone))
    return found.select(F.col("number_a").alias("a"), F.col("number_b").alias("b")).distinct()


def similar_pairs(once: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Numbers ``a`` and ``b`` of different lines that may reach the similarity; each pair once.

    Pairs whose later line is ``done`` are left out, if ``once`` has this column.
    """
    done = F.col("done") if "done" in once.columns else F.lit(False)
    words = once.select("number", "size", "even", "odd", done.alias("done"), F.posexplode("words").alias("at", "word"))
    turns = [stored(_pairs_by_word(words.where(F.pmod("word", F.lit(TURNS)) == turn), percent), "turn") for turn in range(TURNS)]
    pairs = stored(reduce(DataFrame.union, turns).distinct(), "pairs")
    discard(*turns)
    return pairs


def first_alike(once: DataFrame, percent: int = PERCENT) -> DataFrame:
    """For lines ``b`` that have rare words next to each other in common with an earlier line ``a``: one such pair each.

    Only the first line with the same two words is looked at, so this makes no more rows than there are lines and words.
    """
    neighbours = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - 1, F.lit(1))), lambda i: F.xxhash64(F.slice("words", i, 2)))
    # similar lines agree in most of their smallest hashes
    keys = once.select(F.struct("number", "size", "even", "odd").alias("b"), F.explode(F.slice(F.sort_array(neighbours), 1, NEIGHBOURS)).alias("key"))
    first = keys.groupBy("key").agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = keys.join(first, "key").where("a.number < b.number")
    unlike = _unlike(*map(F.col, ("a.even", "a.odd", "b.even", "b.odd")))
    return met.where(unlike <= _most_alone(F.col("a.size") + F.col("b.size"), percent)).groupBy(F.col("b.number").alias("b")).agg(F.min("a.number").alias("a"))


def _word_sets(lines: DataFrame, once: DataFrame, pairs: DataFrame) -> DataFrame:
    """``number``, ``place`` and all ``words`` of the lines in ``pairs``."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("number")).distinct().join(once.select("number", "place", "same"), "number")
    texts = lines.join(needed.select("number", "same", "place.*"), ["id", "line"]).where(_same(F.col("text")) == F.col("same"))
    return stored(texts.dropDuplicates(["number"]).select(
        "number", F.struct("id", "line").alias("place"), _word_set(F.col("text")).alias("words")), "sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the similarity on their full sets: ``place_a``, the later ``place_b`` and ``similarity``."""
    both = pairs.join(sets.toDF("a", "place_a", "words_a"), "a").join(sets.toDF("b", "place_b", "words_b"), "b")
    common = F.size(F.array_intersect("words_a", "words_b"))
    counted = both.select(F.least("place_a", "place_b").alias("place_a"), F.greatest("place_a", "place_b").alias("place_b"),
                          common.alias("common"), (F.size("words_a") + F.size("words_b")).alias("total"))
    similar = counted.where((F.col("place_a") < F.col("place_b")) & ((100 + percent) * F.col("common") >= percent * F.col("total")))
    return similar.dropDuplicates(["place_a", "place_b"]).select("place_a", "place_b", (F.col("common") / (F.col("total") - F.col("common"))).alias("similarity"))


def similar_links(lines: DataFrame, percent: int = PERCENT) -> DataFrame:
    """All pairs of different lines that reach the similarity: ``place_a``, the later ``place_b`` and ``similarity``."""
    once = different_lines(lines, _commonness(lines), percent)
    pairs = similar_pairs(once, percent)
    return _confirmed(pairs, _word_sets(lines, once, pairs), percent)


def later_lines(lines: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The ``place`` of every line with a similar, different one before it.

    One earlier line is enough. So each line is first compared with one that shares rare words with it, and only lines for
    which that fails are compared with all others. Of many lines that resemble each other, few pairs are left to compare.
    """
    once = different_lines(lines, _commonness(lines), percent)
    first = stored(first_alike(once, percent), "first")
    sets = _word_sets(lines, once, first)
    found = stored(_confirmed(first, sets, percent).select(F.col("place_b").alias("place")).distinct(), "found")
    discard(first, sets)
    marked = stored(once.join(found.withColumn("done", F.lit(True)), "place", "left").withColumn("done", F.coalesce("done", F.lit(False))), "marked")
    discard(once)
    others = similar_pairs(marked, percent)
    sets = _word_sets(lines, marked, others)
    discard(marked)
    more = stored(_confirmed(others, sets, percent).select(F.col("place_b").alias("place")).distinct(), "more")
    discard(others, sets)
    return found.union(more).distinct()


def _texts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The place of every line with words, and per text its ``first`` place and how often it occurs (``n``), both by ``same``."""
    keys = lines.where(F.col("text").rlike("[^\t-\r ]")).select(F.struct("id", "line").alias("place"), _same(F.col("text")).alias("same"))
    return keys, keys.groupBy("same").agg(F.min("place").alias("first"), F.count("*").alias("n"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """The lines to remove, once each: id and ``line`` (from 0) of every line with an equal or similar one before it."""
    lines = _lines(docs, id_col, text_col)
    keys, texts = _texts(lines)
    copies = keys.join(texts.where("n > 1"), "same").where(F.col("place") != F.col("first")).select("place")
    return copies.union(later_lines(lines, percent)).select(F.col("place.id").alias(id_col), "place.line")


def line_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per line that has an equal or similar one anywhere.

    Lines are in one class if a chain of links connects them; ``class_id`` and ``class_line`` name the first line of the
    class. ``copies`` counts the other lines with the same text and ``links`` the different texts that are similar.
    ``removed`` says whether an equal or similar line stands earlier.
    """
    lines = _lines(docs, id_col, text_col)
    links = stored(similar_links(lines, percent).select("place_a", "place_b"), "links")
    classes = connected_components(links.toDF("a", "b")).toDF("first", "class")
    ends = links.select(F.explode(F.array(F.struct(F.col("place_a").alias("first"), F.lit(False).alias("later")),
                                          F.struct(F.col("place_b").alias("first"), F.lit(True).alias("later")))).alias("end"))
    linked = ends.groupBy("end.first").agg(F.count("*").alias("links"), F.max("end.later").alias("later")).join(classes, "first")
    keys, texts = _texts(lines)
    # equal lines without similar ones are a class of their own
    named = texts.join(linked, "first", "left").where("n > 1 or links > 0").withColumn("class", F.coalesce("class", "first"))
    return keys.join(named, "same").select(
        F.col("place.id").alias(id_col), "place.line", F.col("class.id").alias("class_id"), F.col("class.line").alias("class_line"),
        (F.col("n") - 1).alias("copies"), F.coalesce("links", F.lit(0).cast("long")).alias("links"),
        ((F.col("place") != F.col("first")) | F.coalesce("later", F.lit(False))).alias("removed"))


def without_lines(docs: DataFrame, removed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines in ``removed`` (id and ``line``) taken out of their texts; all rows and columns stay."""
    gone = removed.groupBy(F.col(id_col).alias("_id")).agg(F.collect_set("line").alias("_gone"))  # bounded by the text's lines
    joined = docs.join(gone, docs[id_col] == gone._id, "left")
    left = F.array_join(F.filter(F.split(F.col(text_col), "\n"), lambda text, i: ~F.array_contains("_gone", i)), "\n")
    return joined.withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(left)).select(docs.columns)


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents that has an equal or similar one, with its class and number of links."""
    return line_classes(read_table(spark, folder, "documents"))
