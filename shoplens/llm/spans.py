"""Removal of every byte that lies in a long string occurring more than once in the corpus.

Every window of ``LENGTH`` bytes is assigned to an anchor: of all shorter strings inside it, the one with the smallest
hash. Equal windows have equal anchors at equal places, so a window can only repeat where its anchor does. Windows with
the same anchor occurrence form a run, about fifty windows long, which is all that is shuffled at first. A run that
occurs elsewhere with the same surroundings repeats as a whole. The other runs of repeated anchors, at the edges of copied
passages, are cut into blocks of eight windows at fixed distances from the anchor. None of a block's windows can repeat unless
the bytes that all eight share do, and all repeat if the whole block does. Only what is left is compared window by window.

Strings are compared by 64-bit hashes. Matches never cross documents, but the second place may be in the same document
and may overlap. Null counts as an empty text; texts shorter than a window stay whole. Rows that repeat an identifier
and text are copies of each other, so both lose their text; identifiers should therefore be unique. Rows without identifier
are told apart by their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import discard, row_key, stored
from shoplens.llm.textbytes import SpanHasher, byte_blocks, mix
from shoplens.sources.tables import read_table

#: Bytes of the shortest repeated string that is removed.
LENGTH = 200
#: Bytes of the strings that serve as anchors.
ANCHOR = 100
#: Windows of a block.
BLOCK = 8

_PLACE = np.uint64((1 << 28) - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in about log2(width) passes."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: text row, first window, windows, bytes from there to the anchor, anchor hash and hash of the whole run."""
    windows = len(data) - length + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    hasher, places = SpanHasher(data), np.arange(len(data) - ANCHOR + 1)
    grams = hasher(places, places + ANCHOR)
    chosen = _sliding_minimum((grams & ~_PLACE) | places.astype(np.uint64), length - ANCHOR + 1) & _PLACE
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    inside = places[:windows] + length <= offsets[rows + 1]
    changes = np.flatnonzero(np.diff(chosen) | (inside[1:] != inside[:-1]) | (rows[1:] != rows[:-1])) + 1
    starts, ends = np.append(0, changes), np.append(changes, windows)
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    anchors = chosen[starts].astype(np.int64)
    whole = mix(hasher(starts, ends + length - 1) ^ ((anchors - starts).astype(np.uint64) << np.uint64(32)) ^ (ends - starts).astype(np.uint64))
    return rows[starts], starts - offsets[rows[starts]], ends - starts, anchors - starts, grams[anchors], whole


def _find_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in byte_blocks(batch.column(1)):
                rows, first, count, lead, anchor, whole = anchored_runs(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start).take(pa.array(rows)), pa.array(first.astype(np.int32)),
                     pa.array(count.astype(np.int16)), pa.array(lead.astype(np.int16)), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["id", "start", "windows", "lead", "anchor", "whole"])

    return run


def _removal(data: bytes, first: np.ndarray, count: np.ndarray, length: int) -> dict:
    """Sizes and digest of a text without the bytes that the given windows cover."""
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + count + length - 1, -1)
    removed = np.cumsum(edges[:-1]) > 0
    kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
    return {"n_bytes": len(data), "n_removed": int(removed.sum()), "n_spans": int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum()),
            "kept_sha256": hashlib.sha256(kept).hexdigest()}


def window_blocks(data: np.ndarray, start: np.ndarray, windows: np.ndarray, lead: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Blocks of the given runs: number of the run, first window, hash of the bytes that all windows of such a block share, hash of
    the whole block, where its windows begin in the last array, and the hashes of all windows.
    """
    run = np.repeat(np.arange(len(start)), windows)
    ahead = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    place, before = start[run] + ahead, lead[run] - ahead  # bytes from the window to the anchor
    begins = np.flatnonzero(np.diff(run, prepend=-1) | np.diff(before // BLOCK, prepend=-1))
    ends = np.append(begins[1:], len(run))
    hasher, block = SpanHasher(data), before[begins] // BLOCK
    shared = place[begins] + before[begins] - block * BLOCK
    core = mix(hasher(shared, shared + length - BLOCK + 1) ^ block.astype(np.uint64))
    whole = mix(hasher(place[begins], place[ends - 1] + length) ^ (before[begins] << 32 | ends - begins).astype(np.uint64))
    return run[begins], place[begins], core, whole, np.append(begins, len(run)), hasher(place, place + length)


def _find_blocks(length: int):
    """Cut the runs of each text into blocks; ``weight`` is 2 for runs that are known to repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, runs) in enumerate(zip(batch.column(1), batch.column(2))):
                start, windows, lead, known = (np.array([r[name] for r in runs.as_py()], np.int64) for name in ("start", "windows", "lead", "known"))
                number, first, core, whole, begins, hashes = window_blocks(np.frombuffer(text.as_py().encode(), np.uint8), start, windows, lead, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(first), i))), pa.array(first.astype(np.int32)), pa.array((1 + known[number]).astype(np.int32)),
                     pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    names=["id", "start", "weight", "core", "whole", "hashes"])

    return run


def _remove(length: int, kind: pa.DataType):
    """Sizes and digest of each text without the bytes that its repeated windows cover."""
    schema = pa.schema([("id", kind), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                out = []
                for number, text, start, windows in zip(*(batch.column(c).slice(part, 500) for c in range(4))):
                    first, count = (np.array(x.as_py() or [], np.int64) for x in (start, windows))
                    out.append({"id": number.as_py()} | _removal((text.as_py() or "").encode(), first, count, length))
                yield pa.RecordBatch.from_pylist(out, schema)

    return run


def _repeated_blocks(blocks: DataFrame) -> DataFrame:
    """``id``, ``start`` and number of all ``windows`` in ``blocks`` that occur more than once. Deletes ``blocks``."""
    cores = blocks.groupBy("core").agg(F.sum("weight").alias("n"), (F.min("whole") != F.max("whole")).alias("varied"),
                                        F.min("weight").alias("least")).where("n > 1 and least = 1").select("core", "varied")
    shared = stored(blocks.join(cores, "core").drop("core"), "shared")
    discard(blocks)
    kinds = stored(shared.groupBy("whole").agg(F.sum("weight").alias("n"), F.first(F.when(F.col("varied"), F.col("hashes"))).alias("hashes")), "kinds")
    again = kinds.select(F.explode("hashes").alias("hash"), F.least("n", F.lit(2)).alias("n")).groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
    own = shared.where("weight = 1").join(kinds.select("whole", "n"), "whole")
    single = own.where("n = 1").select("id", "start", F.posexplode("hashes").alias("at", "hash")).join(again, "hash", "left_semi")
    found = stored(own.where("n > 1").select("id", "start", F.size("hashes").alias("windows")).union(
        single.select("id", F.col("start") + F.col("at"), F.lit(1))), "windows")
    discard(shared, kinds)
    return found


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and the SHA-256 of the bytes that stay."""
    from pyspark.sql.pandas.types import to_arrow_type

    keyed = docs.select(row_key(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    kind = keyed.schema["id"].dataType.simpleString()
    # finding the runs again is cheaper than keeping those of all texts
    runs = keyed.mapInArrow(_find_runs(length), f"id {kind}, start int, windows short, lead short, anchor long, whole long")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    repeated = stored(runs.join(anchors, "anchor", "left_semi"), "repeated")
    varied = repeated.groupBy("anchor").agg((F.min("whole") != F.max("whole")).alias("varied"))
    kinds = repeated.groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start")).alias("sample")).join(varied, "anchor")
    # a run with copies is known to repeat; one of its copies lends its windows to runs with the same anchor
    marked = stored(repeated.join(kinds, ["anchor", "whole"]).select(
        "id", "start", "windows", "lead", (F.col("copies") > 1).alias("known"),
        (F.col("varied") & (F.struct("id", "start") == F.col("sample"))).alias("sample")), "marked")
    discard(repeated)
    compared = marked.where("sample or not known").groupBy("id").agg(  # bounded by the length of the text
        F.collect_list(F.struct("start", "windows", "lead", F.col("known").cast("int").alias("known"))).alias("runs"))
    blocks = stored(keyed.join(compared, "id").select("id", "text", "runs").mapInArrow(
        _find_blocks(length), f"id {kind}, start int, weight int, core long, whole long, hashes array<long>"), "blocks")
    windows = marked.where("known").select("id", "start", F.col("windows").cast("int")).union(_repeated_blocks(blocks))
    covered = stored(windows.groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("w")).select("id", "w.start", "w.windows"), "covered")
    discard(marked)
    found = keyed.join(covered, "id", "left").select("id", "text", "start", "windows").mapInArrow(
        _remove(length, to_arrow_type(keyed.schema["id"].dataType)), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return found.select(F.col("id.id").alias(id_col), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur more than once."""
    return remove_repeats(read_table(spark, folder, "documents"))
