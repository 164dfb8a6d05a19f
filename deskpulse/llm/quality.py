"""Document quality by ordinal cumulative-link regression on graded ratings.

One weight per hashed text feature gives a score; ordered thresholds turn it
into the probability of each grade. Features are distinct words, their first
and last bytes, and coarse shape measures, kept by their full hash so that rare words never
share a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbytes import Words, mix, prefix_hashes, slices, span_hash

# Rated documents used for fitting at most, and how many of them must share a feature.
TRAINING_DOCUMENTS = 8000
LEAST_DOCUMENTS = 5
# A feature counts if its documents' grades differ from those of all documents
# by so many standard deviations, and by this effect for each root of the sample size.
LEAST_DEVIATION = 4.0
LEAST_EFFECT = 0.12
FIT_STEPS = 600
LEARNING_RATE = 0.1
PENALTY = 3e-5
# Probability of the highest grade from which a document is kept.
LEAST_TOP = 0.7

# ASCII bytes that are neither letters nor digits.
_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature hashes of each text, and their offsets."""
    words = Words(texts)
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(counts)), counts)
    sums = prefix_hashes(words.data)
    ends = words.ends.copy()
    for _ in range(3):  # a word counts without up to three marks after it
        last = words.data[ends - 1] if len(ends) else words.data
        ends -= _MARK[last] & (ends - words.starts > 1)
    word = span_hash(sums, words.starts, ends)
    tail = mix(span_hash(sums, np.maximum(words.starts, words.ends - 2), words.ends) + np.uint64(1))
    stem = mix(span_hash(sums, words.starts, np.minimum(words.starts + 5, ends)) + np.uint64(2))
    marked = ends < words.ends
    order = np.lexsort((word, owner))
    new = np.ones(len(word), bool)
    new[1:] = (word[order][1:] != word[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order][new], minlength=len(counts))
    size = np.maximum(counts, 1)
    letters_per_word = np.bincount(owner, words.ends - words.starts, len(counts)) / size
    shape = np.stack(
        [
            np.log2(size).astype(np.int64),
            64 + (10 * distinct / size / np.maximum(1, 1.5 - np.log10(size) / 3)).astype(np.int64),
            128 + (10 * np.bincount(owner, marked, len(counts)) / size).astype(np.int64),
            192 + np.minimum(letters_per_word, 60).astype(np.int64),
        ],
        axis=1,
    )
    everything = np.concatenate([word[order][new], tail, stem, mix(shape.ravel().astype(np.uint64) + np.uint64(1 << 40))])
    owner = np.concatenate([owner[order][new], owner, owner, np.repeat(np.arange(len(counts)), shape.shape[1])])
    order = np.lexsort((everything, owner))
    everything, owner = everything[order], owner[order]
    keep = np.ones(len(owner), bool)
    keep[1:] = (everything[1:] != everything[:-1]) | (owner[1:] != owner[:-1])
    return everything[keep], np.searchsorted(owner[keep], np.arange(len(counts) + 1))


@dataclass
class QualityModel:
    """Sorted feature hashes with their weights, and thresholds between the grades."""

    keys: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    fitted: bool = True

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Probability that a text reaches each grade from 1 on: one row per text."""
        found, offsets = features(texts)
        score = np.zeros(len(texts))
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            value = np.where(self.keys[at] == found, self.weights[at], 0.0)
            score = np.diff(np.concatenate([[0.0], np.cumsum(value)])[offsets])
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def telling(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, counts: np.ndarray, n_grades: int) -> np.ndarray:
    """Features whose documents reach some grade clearly more or less often than all do."""
    out = np.zeros(len(counts), bool)
    least = max(LEAST_DEVIATION, LEAST_EFFECT * np.sqrt(len(grades)))
    for grade in range(1, n_grades):
        reached = (grades >= grade).astype(np.float64)
        share = reached.mean()
        spread = np.sqrt(np.maximum(counts * share * (1 - share), 1e-9))
        out |= np.abs(np.bincount(columns, reached[rows], len(counts)) - counts * share) > least * spread
    return out & (counts >= LEAST_DOCUMENTS)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int, n_grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the cumulative-link likelihood."""
    weights = np.zeros(n_features)
    reached = np.array([(grades >= k).mean() for k in range(1, n_grades)]).clip(1e-3, 1 - 1e-3)
    first = -np.log(reached[0] / (1 - reached[0]))
    gaps = np.log(np.maximum(np.diff(-np.log(reached / (1 - reached))), 0.1))
    x = np.concatenate([weights, [first], gaps])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    n = len(grades)
    for step in range(1, FIT_STEPS + 1):
        thresholds = np.cumsum(np.concatenate([[x[n_features]], np.exp(x[n_features + 1 :])]))
        score = np.bincount(rows, x[columns], n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        below = 1 / (1 + np.exp(np.clip(score[:, None] - edges[None, :], -50, 50)))
        low, high = below[np.arange(n), grades], below[np.arange(n), grades + 1]
        slope_low, slope_high = low * (1 - low), high * (1 - high)
        share = np.maximum(high - low, 1e-9)
        by_score = (slope_high - slope_low) / share / n
        by_edge = np.zeros(n_grades + 1)
        np.add.at(by_edge, grades + 1, -slope_high / share / n)
        np.add.at(by_edge, grades, slope_low / share / n)
        by_threshold = np.cumsum(by_edge[1:-1][::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, by_score[rows], n_features) + PENALTY * x[:n_features], by_threshold])
        gradient[n_features + 1 :] *= np.exp(x[n_features + 1 :])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        x = x - LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return x[:n_features], np.cumsum(np.concatenate([[x[n_features]], np.exp(x[n_features + 1 :])]))


def fit_quality(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``limit`` rated documents, chosen by a hash of their id.

    ``ratings`` has ``doc_id`` and ``grade`` from 0 to ``n_grades - 1``. Ratings
    without an id or grade are left out; of several for one id the lowest counts.
    Without any rated document every probability is one half.
    """
    rated = ratings.filter("doc_id IS NOT NULL AND grade BETWEEN 0 AND " + str(n_grades - 1))
    rated = rated.groupBy("doc_id").agg(F.min("grade").cast("long").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(rated), "doc_id").select("grade", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found, offsets = features(part.column("text"))
            values = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("grade"), values], ["grade", "features"])

    sample = chosen.mapInArrow(extract, "grade long, features array<long>").toArrow().combine_chunks()
    if not len(sample):
        return QualityModel(np.empty(0, np.uint64), np.empty(0), np.arange(n_grades - 1) * 0.0, fitted=False)
    lists = sample["features"].combine_chunks()
    hashes = lists.flatten().to_numpy().view(np.uint64)
    rows = np.repeat(np.arange(len(sample)), np.asarray(lists.value_lengths()))
    keys, columns, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    rating = sample["grade"].to_numpy()
    kept = telling(rows, columns, rating, counts, n_grades)
    use = kept[columns]
    weights, thresholds = fit_ordinal(rows[use], (np.cumsum(kept) - 1)[columns[use]], rating, int(kept.sum()), n_grades)
    return QualityModel(keys[kept], weights, thresholds)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``expected_grade`` and ``p_top`` (probability of the highest grade) for every document row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            reached = model.probabilities(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(reached.sum(axis=1)), pa.array(reached[:, -1])], ["doc_id", "expected_grade", "p_top"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, expected_grade double, p_top double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = LEAST_TOP) -> DataFrame:
    """Documents whose highest grade is at least this probable, with all their columns.

    A model without any rated document tells nothing, so then all are kept.
    """
    if not model.fitted:
        return docs

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(model.probabilities(part.column("text"))[:, -1] >= least))

    return docs.mapInArrow(choose, docs.schema)


def grades(labels: DataFrame) -> DataFrame:
    """Grades from 0/1 labels: 0 poor text, 1 sound but toxic, 2 sound and clean."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select(F.col("doc_id").cast("long").alias("doc_id"), grade.alias("grade"))


def corpus_model(spark: SparkSession, sf_dir: str, docs: DataFrame) -> QualityModel:
    return fit_quality(docs, grades(spark.read.parquet(f"{sf_dir}/labels.parquet")))


def corpus_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade and selection decision for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = corpus_model(spark, sf_dir, docs)
    return score_quality(docs, model).withColumn("keep", F.col("p_top") >= (LEAST_TOP if model.fitted else 0.0))
