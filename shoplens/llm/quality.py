"""Quality scores by the votes of the most similar labelled documents.

A document becomes a TF-IDF vector over trigrams of character kinds (lower case, capitals, digits, groups of
punctuation, repeated words), which is projected on the main directions of the labelled sample. Its exact cosine
with every labelled vector is computed in blocks, and the nearest ones vote, weighted by similarity.

Nulls and empty texts have no similar neighbour and get the share of good documents in the sample. Without labelled
rows every score is 0.5. Repeated documents get equal scores. Extra columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.textbytes import SpanHasher, ngram_counts, words
from shoplens.llm.vectors import BUCKETS, collect_counts, inverse_frequencies, map_texts, unit_rows
from shoplens.sources.tables import read_table

#: Labelled documents that vote at most: they are broadcast, 256 bytes each.
SAMPLE_ROWS = 4000
DIMENSIONS = 64
NEIGHBOURS = 15
#: Similarities are raised to this power as weights, so that close neighbours outvote distant ones.
SHARPNESS = 8
GOOD_SCORE = 0.3

_REPEATED = 15
_GROUPS = [".", ",", "!", "?", "|", "#$%&*@~^+=", "'\"()-_", "/\\<>{}[]", ":;"]


def _kinds() -> np.ndarray:
    """Character kind of each byte; bytes of letters outside ASCII count as lower case."""
    kinds = np.zeros(256, np.uint8)
    kinds[97:123] = kinds[128:] = 1
    kinds[65:91] = 2
    kinds[48:58] = 3
    kinds[32] = 4
    kinds[[9, 10, 13]] = 5
    for i, group in enumerate(_GROUPS):
        kinds[[ord(c) for c in group]] = 6 + i
    return kinds


KINDS = _kinds()


def shape_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Trigram counts of character kinds; words equal to the one before them have a kind of their own."""
    kinds = KINDS[data]
    starts, ends, rows = words(data, offsets)
    if len(starts) > 1:
        hashes = SpanHasher(data)(starts, ends)
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])) + 1
        edges = np.zeros(len(data) + 1, np.int8)
        np.add.at(edges, starts[again], 1)
        np.add.at(edges, ends[again], -1)
        kinds[np.cumsum(edges[:-1], dtype=np.int8) > 0] = _REPEATED
    return ngram_counts(kinds, offsets, 16, 3, BUCKETS)


@dataclass(frozen=True)
class NeighbourModel:
    """Labelled vectors in latent space, and what turns counts into such vectors."""

    frequencies: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(unit_rows(np.log1p(counts) * self.frequencies) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of good neighbours by weight, 0 to 1, for each row of counts."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.project(counts) @ self.vectors.T
        nearest = min(NEIGHBOURS, len(self.labels))
        voters = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
        weights = np.take_along_axis(cosines, voters, 1).clip(0).astype(np.float64) ** SHARPNESS
        total = weights.sum(axis=1)
        votes = (weights * self.labels[voters]).sum(axis=1)
        return np.where(total > 1e-12, votes / np.maximum(total, 1e-12), self.labels.mean()).clip(0, 1)


def _main_directions(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Leading right singular vectors by subspace iteration; memory stays at a few copies of the sample."""
    basis = np.random.default_rng(7).standard_normal((matrix.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, _, turn = np.linalg.svd(matrix @ basis, full_matrices=False)
    return (basis @ turn.T)[:, :dimensions].astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        sample_rows: int = SAMPLE_ROWS) -> NeighbourModel:
    """Learn from at most ``sample_rows`` labelled documents, chosen by the hash of their id.

    Term frequencies come from all of ``docs``. Labels that are null or belong to no document are passed over.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).dropna()
    chosen = known.orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_rows)
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    answers, counts = collect_counts(sample, "_text", "_label", shape_counts)
    frequencies = inverse_frequencies(docs, text_col, shape_counts)
    if not answers:
        return NeighbourModel(frequencies, np.zeros((BUCKETS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    weighted = unit_rows(np.log1p(counts) * frequencies)
    directions = _main_directions(weighted, min(DIMENSIONS, len(answers)))
    return NeighbourModel(frequencies, directions, unit_rows(weighted @ directions), np.array(answers, np.float64))


def score_documents(docs: DataFrame, model: NeighbourModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All columns of ``docs`` and the quality score of each whole text."""
    return map_texts(docs, text_col, {score_col: pa.float64()}, f"`{score_col}` double",
                     lambda data, offsets: [model.score(shape_counts(data, offsets))])


def held_out(id_col: str, parts: int, part: int):
    """Whether a row belongs to the part kept away from training, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % parts == part


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of one fifth of the documents are held out for measuring accuracy."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id", 5, 0))
    scored = score_documents(docs, fit(docs, labels))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
