"""TF-IDF vectors of hashed n-grams: corpus statistics and training samples, computed inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.textbytes import byte_blocks

BUCKETS = 4096
#: Turns the bytes and offsets of a block of texts into a matrix of n-gram counts, one row for each text.
Features = Callable[[np.ndarray, np.ndarray], np.ndarray]


def inverse_frequencies(docs: DataFrame, text_col: str, features: Features) -> np.ndarray:
    """Smoothed inverse document frequency of every n-gram bucket over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for _, _, data, offsets in byte_blocks(batch.column(0)):
                found += (features(data, offsets) > 0).sum(axis=0)
                rows += len(offsets) - 1
        yield pa.RecordBatch.from_pydict({
            "bucket": pa.array(np.arange(BUCKETS + 1), pa.int32()), "found": pa.array(np.append(found, rows), pa.int64())})

    parts = docs.select(text_col).mapInArrow(count, "bucket int, found long")
    totals = np.zeros(BUCKETS + 1, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("found").alias("found")).collect():  # BUCKETS + 1 rows
        totals[row.bucket] = row.found
    return np.log((1.0 + totals[-1]) / (1.0 + totals[:-1])).astype(np.float32)


def collect_counts(sample: DataFrame, text_col: str, label_col: str, features: Features) -> tuple[list, np.ndarray]:
    """Labels and n-gram counts of a sample; the caller bounds its rows."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in byte_blocks(batch.column(0)):
                found = [(np.flatnonzero(row).astype(np.uint16), row[row > 0]) for row in features(data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(start, end - start), pa.array([b.tobytes() for b, _ in found], pa.binary()),
                     pa.array([c.tobytes() for _, c in found], pa.binary())], names=["label", "buckets", "counts"])

    kind = sample.schema[label_col].dataType.simpleString()
    rows = sample.select(text_col, label_col).mapInArrow(encode, f"label {kind}, buckets binary, counts binary").collect()
    counts = np.zeros((len(rows), BUCKETS), np.float32)
    for i, row in enumerate(rows):
        counts[i, np.frombuffer(row.buckets, np.uint16)] = np.frombuffer(row.counts, np.float32)
    return [row.label for row in rows], counts


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to length 1; rows of zeros stay."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def map_texts(docs: DataFrame, text_col: str, columns: dict[str, pa.DataType], schema: str,
              compute: Callable[[np.ndarray, np.ndarray], list[np.ndarray]]) -> DataFrame:
    """Add computed columns to all columns of ``docs``; columns of the same names are replaced.

    ``compute`` takes the bytes and offsets of a block of texts and returns an array for each new column.
    """
    kept = [c for c in docs.columns if c.lower() not in {name.lower() for name in columns}]
    position = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [compute(data, offsets) for _, _, data, offsets in byte_blocks(batch.column(position))]
            if made:
                new = [pa.array(np.concatenate(part), kind) for part, kind in zip(zip(*made), columns.values())]
                old = [batch.column(docs_columns.index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays(old + new, names=kept + list(columns))

    docs_columns = docs.columns
    return docs.mapInArrow(run, _extended(docs.select(*[F.col(f"`{c}`") for c in kept]), schema))


def _extended(docs: DataFrame, schema: str):
    from pyspark.sql.types import StructType

    return StructType(list(docs.schema.fields) + list(StructType.fromDDL(schema).fields))
