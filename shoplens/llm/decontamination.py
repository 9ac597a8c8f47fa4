"""Documents that contain benchmark items, found by SimHash over item-sized windows.

A window that is similar to an item shares at least one five-word shingle with it. Shared shingles tell where in a
document an item could lie, so that only these windows, as long as the item, need a fingerprint. All
fingerprints within ``RADIUS`` bits of an item's are found by cutting both into ``RADIUS + 1`` blocks: at least one block
must be equal, which is a plain join. Candidates are confirmed by their exact shingle similarity, in which a
shingle weighs as often as it occurs.

Null, empty and blank texts match nothing. Equal items are matched each on their own, and each row of a repeated document
is judged by itself. Documents without id are searched as well; the result has a row with a null id for each of their
texts and items. An item with fewer than five words is one shingle and matches only a text of just these words. Everything is done with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import row_key, stored
from shoplens.llm.wordcolumns import bound, shingle_bag, shingles, word_array
from shoplens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Fingerprint bits of 64 that may differ. Word sets of texts at the least similarity differ in about nine.
RADIUS = 20

_LANES = 0x0001000100010001


def simhash(windows: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and a 64-bit ``fingerprint`` of the words of each window (columns ``key`` and ``words``).

    Bit counts are summed in 16-bit lanes, four bits of the hash at a time; windows have under 32,768 words.
    """
    hashes = windows.select(*key, F.explode("words").alias("word")).select(*key, F.xxhash64("word").alias("h"))
    sums = hashes.groupBy(*key).agg(
        F.count("*").alias("n"), *[F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(_LANES))).alias(f"s{k}") for k in range(16)])
    bits: Column = F.lit(0).cast("long")
    for k in range(16):
        for lane in range(0, 64, 16):
            count = F.shiftright(f"s{k}", lane).bitwiseAND(F.lit(0xFFFF))
            bits = bits.bitwiseOR(F.shiftleft((2 * count > F.col("n")).cast("long"), lane + k))
    return sums.select(*key, bits.alias("fingerprint"))


def _blocks(radius: int) -> Column:
    """The blocks of a fingerprint as structs of block number and value."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("number"), F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """One row per document row and benchmark item found in it: id, item, ``start`` (word) and ``similarity`` of the best window."""
    items = benchmark.select(F.col(item_col).alias("item"), word_array(F.col(item_text_col)).alias("words")).where(
        "size(words) > 0").withColumn("size", F.size("words"))
    texts = docs.select(row_key(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    seeds = items.select("size", F.posexplode(shingles(F.col("words"), SHINGLE_WORDS)).alias("place", "shingle")).distinct()
    placed = texts.select("id", F.posexplode(shingles(word_array(F.col("text")), SHINGLE_WORDS)).alias("at", "shingle"))
    # windows may begin before the text does; they are moved inside
    found = placed.join(seeds, "shingle").select(
        "id", "size", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start")).distinct()
    places = found.groupBy("id").agg(F.collect_list(F.struct("size", "start")).alias("places"))  # bounded by the text's length
    def window(words: Column, place: Column) -> Column:
        first = F.greatest(F.least(place["start"], F.size(words) - place["size"]), F.lit(0))
        return F.struct(place["size"].alias("size"), place["start"].alias("start"), F.slice(words, first + 1, place["size"]).alias("words"))

    cut = texts.join(places, "id").select("id", F.explode(bound(
        word_array(F.col("text")), lambda words: F.transform("places", lambda place: window(words, place)))).alias("w")).select("id", "w.*")
    windows = stored(cut, "windows")
    near = simhash(windows, ["id", "size", "start"]).withColumn("block", F.explode(_blocks(radius)))
    known = simhash(items, ["item", "size"]).withColumn("block", F.explode(_blocks(radius))).withColumnRenamed("fingerprint", "other")
    pairs = near.join(known, ["size", "block"]).where(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius).select("id", "size", "start", "item").distinct()
    bags = items.select("item", shingle_bag(F.col("words"), SHINGLE_WORDS).alias("theirs"))
    both = pairs.join(windows, ["id", "size", "start"]).join(bags, "item").withColumn("own", shingle_bag(F.col("words"), SHINGLE_WORDS))
    common = F.size(F.array_intersect("own", "theirs"))
    scored = both.select("id", "item", "start", (common / (F.size("own") + F.size("theirs") - common)).alias("similarity"))
    best = scored.where(F.col("similarity") >= similarity).groupBy("id", "item").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best"))
    return best.select(F.col("id.id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.start")).alias("start"), "best.similarity")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item, its place and the similarity."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
