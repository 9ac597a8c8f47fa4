"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets.

Each document becomes the set of its distinct word shingles. Hash values fall into buckets; a bucket keeps only its
smallest value, compressed to the number of leading zeros and a few mantissa bits. An empty bucket borrows the register
of a filled one by a fixed random preference, so that small sets are compared as reliably as large ones. Registers are
banded, and documents that share a band are candidates. The share of equal registers, corrected for chance
collisions, estimates their similarity; pairs that may reach the threshold are confirmed on the full sets.

Documents with equal sets are treated as one, so groups of copies add no pairs. Of the members of a band, each is first
compared with the band's leader, its smallest id. Where a band still holds several components after that, everything that
shares a band with this leader is compared in blocks of bounded size, and two blocks return one link per document at most.
Many documents just below the threshold are thus compared with each other, but no rows are made for their pairs.
With the default bands a pair of similarity 0.8
is missed with a probability below one in a million.

Null, empty and blank texts have no shingles and are linked with nothing. Rows that repeat an identifier are linked
like other copies. A text with fewer words than a shingle is one shingle. Extra columns are ignored by the grouping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.storage import stored
from shoplens.llm.textbytes import LOWER, SpanHasher, byte_blocks, mix, words
from shoplens.sources.tables import read_table

BANDS, BAND_REGISTERS = 48, 6
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Two different sets agree in a register by chance about this often.
CHANCE = 0.7 / (1 << MANTISSA_BITS)
#: Pairs whose estimated similarity is lower than the threshold by more than this are dropped: six standard deviations.
MARGIN = 6 * (0.8 * 0.2 / REGISTERS) ** 0.5
#: Blocks of texts that are compared with each other hold about this much, or one longer text.
BLOCK_TEXTS, BLOCK_CHARACTERS = 256, 4_000_000
#: Shingles that the matrix of a block comparison has at a time.
MATRIX_COLUMNS = 4096

_HASH_BITS = np.uint64(56)
_HASH_MASK = np.uint64((1 << 56) - 1)
_FACTOR = np.uint64(0x9FB21C651E98DF25)
_PREFERENCE = np.random.default_rng(11).random((REGISTERS, REGISTERS), np.float32)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A 56-bit hash of every word shingle of a block of texts, repeated ones too, and the text that it is in."""
    data = LOWER[data]
    starts, ends, rows = words(data, offsets)
    hashes = SpanHasher(data)(starts, ends)
    count = np.bincount(rows, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    made = hashes.copy()
    for i in range(1, size):
        made[:-i] = mix(made[:-i] * _FACTOR + hashes[i:])
    whole = np.arange(len(made)) + size <= (first + count)[rows]
    for row in np.flatnonzero((count > 0) & (count < size)):  # all words of a short text are one shingle
        at = first[row]
        made[at] = mix(hashes[at:at + count[row]] * _FACTOR ** np.arange(1, count[row] + 1, dtype=np.uint64)).sum()
        whole[at] = True
    return made[whole] >> np.uint64(8), rows[whole]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word shingles of a block of up to 256 texts, and where each text's hashes begin."""
    hashes, rows = shingle_hashes(data, offsets, size)
    keys = (rows.astype(np.uint64) << _HASH_BITS) | hashes
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    begins = np.searchsorted(keys, np.arange(len(offsets) - 1, dtype=np.uint64) << _HASH_BITS)
    return keys & _HASH_MASK, np.append(begins, len(keys))


def signatures(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each set as ``(sets, REGISTERS)``; rows of empty sets are 0."""
    rows = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    scaled = (hashes >> np.uint64(24)) * np.uint64(REGISTERS)
    cell = rows * REGISTERS + (scaled >> np.uint64(32)).astype(np.int64)
    least = np.flatnonzero(np.diff(cell, prepend=-1))  # hashes are sorted, so a bucket begins with its smallest value
    value = scaled[least] & np.uint64(0xFFFFFFFF)
    length = np.frexp(value.astype(np.float64))[1].astype(np.uint64)
    mantissa = ((value << (np.uint64(33) - length)) & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - MANTISSA_BITS)
    registers = np.zeros((len(begins) - 1) * REGISTERS, np.uint16)
    registers[cell[least]] = 1 + (((np.uint64(32) - length) << np.uint64(MANTISSA_BITS)) | mantissa)
    registers = registers.reshape(-1, REGISTERS)
    for row in registers:
        filled, empty = np.flatnonzero(row), np.flatnonzero(row == 0)
        if len(filled) and len(empty):
            row[empty] = row[filled[_PREFERENCE[np.ix_(empty, filled)].argmin(axis=1)]]
    return registers


def _describe(size: int):
    """Set size, set digest and signature of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in byte_blocks(batch.column(1)):
                hashes, begins = shingle_sets(data, offsets, size)
                sums = np.zeros(len(hashes) + 1, np.uint64)
                digests = []
                for salt in (1, 2):
                    np.cumsum(mix(hashes + np.uint64(salt << 60)), out=sums[1:])
                    digests.append(pa.array((sums[begins[1:]] - sums[begins[:-1]]).astype(np.int64)))
                registers = [row.tobytes() if row[0] else None for row in signatures(hashes, begins)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(np.diff(begins)), *digests, pa.array(registers, pa.binary())],
                    names=["id", "n_shingles", "digest", "digest2", "registers"])

    return run


def _estimate(threshold: float):
    """Keep pairs whose signatures allow a similarity of ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (2, 3))
                similar = ((left == right).mean(axis=1) - CHANCE) / (1 - CHANCE)
                yield batch.select([0, 1]).filter(pa.array(similar >= threshold - MARGIN))

    return run


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of each text."""
    for _, _, data, offsets in byte_blocks(texts):
        hashes, begins = shingle_sets(data, offsets, size)
        yield from (hashes[begins[i]:begins[i + 1]] for i in range(len(begins) - 1))


def _confirm(size: int, percent: int):
    """Keep pairs whose full shingle sets have at least ``percent`` of their union in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(_sets(batch.column(2), size), _sets(batch.column(3), size)):
                both = np.concatenate([left, right])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return run


def _compare_blocks(size: int, percent: int):
    """Link every text of one block to the first text that it is connected with by links between two blocks."""

    def run(table: pa.Table) -> pa.Table:
        sets = list(_sets(table["text"], size))
        sizes, block = np.array([len(s) for s in sets]), table["block"].to_numpy()
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), sizes), uses[column] > 1
        row, column = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
            a, b = np.searchsorted(column, [start, start + MATRIX_COLUMNS])
            has = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
            has[row[a:b], column[a:b] - start] = 1
            common += has[left] @ has[right].T
        i, j = np.nonzero(100 * common >= percent * (sizes[left][:, None] + sizes[right] - common))
        i, j = left[i], right[j]
        group, before = np.arange(len(sets)), None
        while before is None or (group != before).any():
            before = group.copy()
            np.minimum.at(group, i, before[j])
            np.minimum.at(group, j, before[i])
        linked = np.flatnonzero(group != np.arange(len(sets)))
        return pa.table({"a": table["id"].take(pa.array(group[linked])), "b": table["id"].take(pa.array(linked))})

    return run


def _links_in_blocks(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect the members (``id``) of each group (``first``) as all links between them do."""
    kind = members.schema["id"].dataType.simpleString()
    lengths = texts.select("id", F.length("text").alias("length"))
    blocks = members.join(lengths, "id").groupBy("first").agg(
        F.ceil(F.count("*") / BLOCK_TEXTS + F.sum("length") / BLOCK_CHARACTERS).alias("blocks"))
    placed = members.join(blocks, "first").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "first", "id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return dealt.join(texts, "id").groupBy("first", "low", "high").applyInArrow(_compare_blocks(size, percent), f"a {kind}, b {kind}")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id of its group."""
    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = stored(keyed.mapInArrow(
        _describe(shingle_words), f"id {kind}, n_shingles long, digest long, digest2 long, registers binary"), "signatures")
    digest = ["digest", "digest2", "n_shingles"]
    classes = stored(described.where("n_shingles > 0").groupBy(*digest).agg(F.min("id").alias("leader")), "classes")
    single = described.select("id", "registers", *digest).join(
        classes.withColumnRenamed("leader", "id"), ["id", *digest], "left_semi").select("id", "registers").dropDuplicates(["id"])

    width = 2 * BAND_REGISTERS
    banded = single.select("id", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")).select(
        "id", F.xxhash64("band", F.expr(f"substring(registers, band * {width} + 1, {width})")).alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("members")).where("members > 1")
    members = stored(banded.join(shared.select("band", "first"), "band"), "bands")
    candidates = members.select("id").distinct()
    texts = stored(keyed.join(candidates, "id", "left_semi").dropDuplicates(["id"]), "candidates")
    registers = stored(single.join(candidates, "id", "left_semi"), "registers")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Links among pairs ``a < b``."""
        sides = pairs.join(registers.toDF("a", "left"), "a").join(registers.toDF("b", "right"), "b").select("a", "b", "left", "right")
        likely = stored(sides.mapInArrow(_estimate(percent / 100), f"a {kind}, b {kind}"), "likely")
        full = likely.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b").select("a", "b", "left", "right")
        return stored(full.mapInArrow(_confirm(shingle_words, percent), f"a {kind}, b {kind}"), "confirmed")

    links = confirmed(members.where("first < id").groupBy("id").agg(F.min("first").alias("a")).select("a", F.col("id").alias("b")))
    now = members.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = now.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    apart = stored(members.join(mixed.select("band"), "band", "left_semi").select("first", "id").distinct(), "apart")
    links = links.union(stored(_links_in_blocks(apart, texts, shingle_words, percent), "links"))
    components = connected_components(links).withColumnRenamed("id", "leader")
    grouped = classes.join(components, "leader", "left").select(*digest, F.coalesce("component", "leader").alias("component_id"))
    return described.select("id", *digest).join(grouped, digest, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs; the smallest id of each group stays."""
    docs = read_table(spark, folder, "documents")
    return near_duplicate_groups(docs, shingle_words=2).withColumn("kept", F.col("doc_id") == F.col("component_id"))
