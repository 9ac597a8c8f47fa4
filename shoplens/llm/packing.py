"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest. Pieces above a third of a sequence are matched
greedily, the longest first, each with the longest partner that still fits, so at most two share a sequence. Smaller
pieces then go where they leave the least room. Pieces are spread over tasks by a hash, and each task packs its own
share, so a few partly filled sequences per task are all that is lost against packing everything at once.

A null or empty text is a document of one token, the separator. Repeated documents are packed once for each row.
Null ids are kept. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.wordpieces import word_pieces
from shoplens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
#: Pieces that one task packs, about 30 bytes each in memory.
PIECES_PER_TASK = 500_000


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Pieces of each document: id, ``piece``, ``start``, ``length`` and the CRC-32 of its token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_pieces(vocabulary)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array(encoder.encode(text.as_py() or "") + [SEPARATOR], "<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


class Gaps:
    """Open sequences by the room they have left; finds the fullest one that still takes a piece."""

    def __init__(self, capacity: int):
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.present = 0

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self.present |= 1 << room

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(sequence, room)`` of the least room of at least ``length``."""
        fitting = self.present >> length
        if not fitting:
            return None
        room = length + (fitting & -fitting).bit_length() - 1
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.present &= ~(1 << room)
        return sequence, room


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length; lengths are 1 to ``capacity``."""
    sequences, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    large = order[lengths[order] * 3 > capacity]
    gaps, used = Gaps(capacity), 0
    waiting = np.ones(len(lengths), bool)
    by_length: list[list[int]] = [[] for _ in range(capacity + 1)]
    present = 0
    for i in large[::-1]:
        by_length[lengths[i]].append(int(i))
        present |= 1 << int(lengths[i])
    for i in large:
        if not waiting[i]:
            continue
        waiting[i] = False
        sequences[i], room = used, capacity - int(lengths[i])
        while fitting := present & ((1 << (room + 1)) - 1):
            length = fitting.bit_length() - 1
            partner = by_length[length].pop()
            if not by_length[length]:
                present &= ~(1 << length)
            if waiting[partner]:
                waiting[partner] = False
                sequences[partner], offsets[partner] = used, lengths[i]
                room -= length
                break
        if room:
            gaps.add(used, room)
        used += 1
    for i in order[len(large):]:
        length = int(lengths[i])
        sequence, room = gaps.take(length) or (used, capacity)
        used += sequence == used
        sequences[i], offsets[i] = sequence, capacity - room
        if room > length:
            gaps.add(sequence, room - length)
    return sequences, offsets


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, per_task: int = PIECES_PER_TASK) -> DataFrame:
    """All columns of ``pieces`` with ``sequence_id`` and ``offset``; sequence ids are unique but not dense."""
    tasks = 1 + pieces.count() // per_task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        found = [batch for batch in batches if len(batch)]
        if found:
            table = pa.Table.from_batches(found)
            sequences, offsets = pack(table["length"].to_numpy(), capacity)
            sequences += TaskContext.get().partitionId() << 40
            table = table.append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))
            yield from table.to_batches(max_chunksize=50_000)

    spread = pieces.repartition(tasks, F.xxhash64(*pieces.columns))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return spread.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their sequences; the vocabulary defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(stored(document_pieces(docs, vocabulary, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
