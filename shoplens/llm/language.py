"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors over hashed letter trigrams. The sample of each language is clustered by cosine into a
few centroids, so that a language may have several kinds of text. A text gets the language of its nearest centroid;
one that is far from all centroids is marked as rejected.

Nulls, empty texts and texts without letters get ``und`` with score 0. Rows without a language are not learned from.
If nothing can be learned, every text gets ``und``. Extra columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.quality import held_out
from shoplens.llm.textbytes import ngram_counts
from shoplens.llm.vectors import BUCKETS, collect_counts, inverse_frequencies, map_texts, unit_rows
from shoplens.sources.tables import read_table

#: Documents learned from per language at most, chosen by the hash of their id.
SAMPLE_PER_LANGUAGE = 1000
#: Parts of a language that are ranked on their own before the sample is taken.
SLICES = 64
CENTROIDS = 4
#: Cosine with the nearest centroid below which a text is marked as rejected.
LEAST_SIMILARITY = 0.2
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """Classes of bytes: one per Latin letter without case, others for the bytes of letters outside ASCII."""
    classes = np.zeros(256, np.uint8)
    classes[97:123] = classes[65:91] = np.arange(1, 27)
    classes[128:192] = 27 + np.arange(64) % 32
    classes[192:] = 59 + np.arange(64) % 4
    return classes


LETTERS = _letters()


def letter_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed trigram counts of letters; everything between words is one class."""
    return ngram_counts(LETTERS[data], offsets, 64, 3, BUCKETS)


@dataclass(frozen=True)
class CentroidModel:
    """Unit centroids, the language of each, and the n-gram weights."""

    frequencies: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(np.sqrt(counts) * self.frequencies)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and cosine of the nearest centroid for each row of counts."""
        if not len(self.languages):
            return np.full(len(counts), UNKNOWN, object), np.zeros(len(counts))
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return self.languages[best], np.take_along_axis(cosines, best[:, None], 1)[:, 0].clip(0, 1).astype(np.float64)


def cluster(vectors: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    """Spherical k-means; starts from evenly spaced rows, so that equal samples give equal centroids."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = unit_rows(sums)
    return centroids


def fit(known: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        per_language: int = SAMPLE_PER_LANGUAGE) -> CentroidModel:
    """Learn centroids from at most ``per_language`` rows of each language in ``known``, and n-gram weights from all its rows.

    Rows are ranked by a hash of their id, first within slices of a language, so that no task gets a whole language.
    """
    chosen = known.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang")).dropna().withColumn("_hash", F.xxhash64("_id"))
    for group in (["_lang", F.pmod("_hash", F.lit(SLICES))], ["_lang"]):
        order = Window.partitionBy(*group).orderBy("_hash", "_id")
        chosen = chosen.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language)
    chosen = chosen.select("_id", "_lang")
    sample = known.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    answers, counts = collect_counts(sample, "_text", "_lang", letter_counts)
    frequencies = inverse_frequencies(known, text_col, letter_counts)
    languages, centroids = [], []
    for language in sorted(set(answers)):
        own = unit_rows(np.sqrt(counts[np.array(answers) == language]) * frequencies)
        own = own[np.abs(own).sum(axis=1) > 0]
        if len(own):
            found = cluster(own[sorted(range(len(own)), key=lambda i: own[i].tobytes())], CENTROIDS)
            centroids.append(found)
            languages += [language] * len(found)
    stacked = np.concatenate(centroids).astype(np.float32) if centroids else np.zeros((0, BUCKETS), np.float32)
    return CentroidModel(frequencies, stacked, np.array(languages, object))


def identify(docs: DataFrame, model: CentroidModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` (no centroid is near)."""

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        language, score = model.nearest(letter_counts(data, offsets))
        return [language, score, score < LEAST_SIMILARITY]

    found = map_texts(docs, text_col, {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()},
                      "lang_pred string, score double, rejected boolean", compute)
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
                              "score": F.when(letters, F.col("score")).otherwise(0.0),
                              "rejected": F.col("rejected") | ~letters})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is never learned from."""
    docs = read_table(spark, folder, "documents")
    known = docs.where(~held_out("doc_id", 4, 2))
    found = identify(docs.select("doc_id", "text"), fit(known.where(F.col("lang").isNotNull())))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "rejected")
