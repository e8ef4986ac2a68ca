"""Score text quality with a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics.  Good and bad
labelled texts are each described by a mean and a covariance matrix, shrunk
towards its diagonal.  The score compares how likely the vector is under the
two normal densities; the Cholesky factors are computed once and reused.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.bytekit import FOLDED, NOT_SPACE, Chunk, RangeHash, chunks, grams, slices, words
from tillstar.llm.storage import read_table, saved

SHRINKAGE = 0.05
FEATURES = ("log_words", "word_bytes", "upper", "digits", "symbols", "bars", "shouts", "other_marks", "accents",
            "distinct_words", "top_word", "repeated_trigrams", "repeated_neighbours")


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, dtype=np.int64)
    out[list(characters.encode())] = 1
    return out


_CLASSES = [_table(c) for c in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>", "|", "!", ".,;:?()'\"-_/=@+")]
_CLASSES.append((np.arange(256) >= 192).astype(np.int64))


def text_features(chunk: Chunk) -> np.ndarray:
    """One row of ``FEATURES`` per document; rates are square roots, which spreads small values."""
    found = words(chunk, NOT_SPACE)
    each = RangeHash(chunk.data, FOLDED)(found.starts, found.ends)
    size = np.maximum(1, np.diff(chunk.offsets))
    n = np.diff(found.bounds)
    rates = []
    for members in _CLASSES:
        total = np.concatenate(([0], np.cumsum(members[chunk.data])))
        rates.append(np.sqrt((total[chunk.offsets[1:]] - total[chunk.offsets[:-1]]) / size))
    lengths = np.concatenate(([0], np.cumsum(found.ends - found.starts)))
    variety = []
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        own = each[a:b]
        if b - a < 3:
            variety.append((1.0, 0.0, 0.0, 0.0))
            continue
        counts = np.unique(own, return_counts=True)[1]
        triples = len(np.unique(grams(own, (0, 1, 2))))
        # the number of distinct words grows with the root of the length
        variety.append((np.log1p(len(counts)) / np.log1p(b - a), np.sqrt(counts.max() / (b - a)),
                        np.sqrt(1 - triples / (b - a - 2)), np.sqrt(np.mean(own[1:] == own[:-1]))))
    mean = (lengths[found.bounds[1:]] - lengths[found.bounds[:-1]]) / np.maximum(1, n)
    return np.column_stack([np.log1p(n), np.log1p(mean), *rates, np.array(variety).reshape(len(n), 4)])


def _with_features(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = np.concatenate([text_features(chunk) for chunk in chunks(batch.column(1))])
            yield pa.record_batch([batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))],
                                  names=["doc_id", "features"])
    return docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {dict(docs.dtypes)['doc_id']}, features array<double>")


@dataclass
class Discriminant:
    """Two normal densities; ``whiten`` holds the inverse Cholesky factors."""

    means: np.ndarray
    whiten: np.ndarray
    offset: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1: the chance that a text is good, both classes being as frequent."""
        distance = [((x - m) @ w.T) ** 2 for m, w in zip(self.means, self.whiten)]
        difference = 0.5 * (distance[0].sum(axis=1) - distance[1].sum(axis=1)) + self.offset
        return 1 / (1 + np.exp(-np.clip(difference, -500, 500)))


def fit(features: DataFrame, labels: DataFrame, use: Column) -> Discriminant | None:
    """Learn from rows with ``use``; None if a class has no labelled text.

    Means and covariances come from sums over all labelled rows, one row of
    sums per class.
    """
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality in (0, 1)")
    d = len(FEATURES)
    x = [F.get("features", F.lit(i)) for i in range(d)]
    sums = [F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i in range(d) for j in range(i, d)]
    rows = {r["quality"]: r for r in features.where(use).join(quality, "doc_id").groupBy("quality").agg(
        F.count("*").alias("n"), *(F.sum(c).alias(f"m{i}") for i, c in enumerate(x)), *sums).collect()}
    if set(rows) != {0, 1}:
        return None
    means, whiten, offset = [], [], 0.0
    for quality_value in (0, 1):
        row, n = rows[quality_value], rows[quality_value]["n"]
        mean = np.array([row[f"m{i}"] for i in range(d)]) / n
        cov = np.array([[row[f"s{min(i, j)}_{max(i, j)}"] for j in range(d)] for i in range(d)]) / n - np.outer(mean, mean)
        cov = (1 - SHRINKAGE) * cov + SHRINKAGE * np.diag(np.diag(cov)) + 1e-4 * np.eye(d)
        factor = np.linalg.cholesky(cov)
        means.append(mean)
        whiten.append(np.linalg.inv(factor))
        offset += (1 if quality_value == 0 else -1) * np.log(np.diag(factor)).sum()
    return Discriminant(np.array(means), np.array(whiten), float(offset))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    A quarter of the documents, chosen by a checksum of their id, is held out:
    their labels are not learned from.  ``predicted`` is 1 from ``threshold``
    up.  A null text counts as empty; without labels of both classes every
    score is 0.5; other columns are ignored; repeated rows each give a row.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    features = saved(_with_features(docs), "quality-features").withColumn("held_out", held_out)
    model = fit(features, labels, ~F.col("held_out"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column(2).flatten()).reshape(-1, len(FEATURES))
            scores = np.full(len(x), 0.5) if model is None else model.score(x)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(scores),
                                   pa.array((scores >= threshold).astype(np.int32))],
                                  names=["doc_id", "held_out", "score", "predicted"])
    return features.select("doc_id", "held_out", "features").mapInArrow(
        score, f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, score double, predicted int")


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
