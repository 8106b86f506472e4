"""Toxicity scores from a sparse linear model over hashed word patterns.

A text's features are its words, their stems, its pairs of neighbouring words
and its pairs with one word skipped, each hashed to one of 2^20 positions and
counted once. The model is a logistic regression fitted with FTRL-proximal: every position
has its own learning rate, and the L1 penalty keeps the weight of all but the
telling positions at zero. The few weights left are broadcast to score texts
where they lie.

Defined results for odd input: a NULL or empty text has no features and scores
what the intercept gives; repeated rows score alike; rows with a NULL label or
id don't train; without any labelled row of both classes the model is the
intercept of the labels there are (0.5 if none); an empty table gives an empty
result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BITS = 20
WORD = re.compile(r"\w+")
# Labelled documents that the model is fitted on, picked by a hash of their id.
TRAINING_DOCS = 12_000
# Letters at the start of a word that stand for all of its inflected forms.
STEM_LETTERS = 4


def hashed(words: list[str]) -> np.ndarray:
    crc32 = zlib.crc32
    return np.array([crc32(w.encode("utf-8", "surrogatepass")) for w in words], np.uint64)


def features(text: str | None) -> np.ndarray:
    """Positions of a text's words, stems, word pairs and skipping pairs, with repeats."""
    words = WORD.findall((text or "").lower())
    word, stem = hashed(words), hashed([w[:STEM_LETTERS] for w in words])
    first, second = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    pairs = word[:-1] * first + word[1:] * second
    skips = word[:-2] * second + word[2:] * first + np.uint64(1)
    mixed = np.concatenate((word, stem + np.uint64(1 << 32), pairs, skips)) * first
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass(frozen=True)
class Ftrl:
    """Settings of the FTRL-proximal fit (rates alpha and beta, penalties l1, l2)."""
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    passes: int = 4

    def fit(self, examples: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and weights that aren't zero; the last position is the intercept."""
        z = np.zeros((1 << BUCKET_BITS) + 1)
        n = np.zeros_like(z)
        share = (sum(label for _, label in examples) + 1) / (len(examples) + 2)
        start = float(np.log(share / (1 - share)))

        def weights(at):
            part = z[at]
            shrunk = np.sign(part) * np.maximum(np.abs(part) - self.l1, 0)
            return -shrunk / ((self.beta + np.sqrt(n[at])) / self.alpha + self.l2)

        for _ in range(self.passes):
            for at, label in examples:
                w = weights(at)
                error = 1 / (1 + np.exp(-(start + w.sum()))) - label
                squared = error * error
                rate = (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / self.alpha
                z[at] += error - rate * w
                n[at] += squared
        used = np.flatnonzero(np.abs(z[:-1]) > self.l1)
        return np.append(used, len(z) - 1), np.append(weights(used), start)


def fit_toxicity(labelled: DataFrame, settings: Ftrl = Ftrl(),
                 training_docs: int = TRAINING_DOCS) -> tuple[np.ndarray, np.ndarray]:
    """Positions and weights fitted on ``labelled`` (``doc_id``, ``text``, ``toxic``).

    At most ``training_docs`` rows train, those with the smallest hashes of
    their ids. Tasks reduce them to feature positions, and one task fits them.
    """
    known = labelled.where("toxic in (0, 1) and doc_id is not null")
    order = F.xxhash64("doc_id")
    picked = known.select(order.alias("rank")).orderBy("rank").limit(training_docs)
    last = picked.agg(F.max("rank")).first()[0]
    if last is None:
        return np.array([1 << BUCKET_BITS]), np.zeros(1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(features(text.as_py())).tobytes() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             ["rank", "toxic", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(np.frombuffer(found.as_py(), np.int32), label.as_py())
                    for batch in batches for label, found in zip(batch.column(1), batch.column(2))]
        at, weight = settings.fit(examples)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(weight)], ["at", "weight"])

    model = (known.where(order <= last).select(order.alias("rank"), F.col("toxic").cast("int"), F.col("text").cast("string"))
             .mapInArrow(reduce, "rank long, toxic int, features binary")
             .repartition(1).sortWithinPartitions("rank", "features")
             .mapInArrow(fit, "at long, weight double").toPandas())
    return model["at"].to_numpy(), model["weight"].to_numpy()


def dense_weights(model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    dense = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    dense[model[0]] = model[1]
    return dense


def scores_of(texts: pa.Array, dense: np.ndarray) -> np.ndarray:
    """Probability that each whole text is toxic."""
    sums = []
    for text in texts:
        found = features(text.as_py())
        telling = np.unique(found[dense[found] != 0])
        sums.append(dense[-1] + dense[telling].sum(dtype=np.float64))
    return 1 / (1 + np.exp(-np.array(sums, np.float64)))


def score_toxicity(spark: SparkSession, docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is toxic."""
    weights = spark.sparkContext.broadcast(model)
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = dense_weights(weights.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores_of(batch.column(1), dense))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        score, f"doc_id {doc_type}, score double")


def drop_toxic(spark: SparkSession, docs: DataFrame, model: tuple[np.ndarray, np.ndarray],
               toxic_from: float) -> DataFrame:
    """The rows of ``docs`` with a score below ``toxic_from``, unchanged. Each row is
    judged by its own text, so repeated or missing ids don't matter."""
    weights = spark.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = dense_weights(weights.value)
        for batch in batches:
            yield batch.filter(pa.array(scores_of(batch.column(at), dense) < toxic_from))

    return docs.mapInArrow(clean, docs.schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, may_train: Column) -> DataFrame:
    """Texts of ``docs`` with the ``labels`` whose rows fulfil ``may_train``."""
    return docs.select("doc_id", "text").join(labels.where(may_train).select("doc_id", "toxic"), "doc_id")


def train_and_score(spark: SparkSession, docs: DataFrame, labels: DataFrame,
                    may_train: Column) -> DataFrame:
    """Scores of all ``docs`` by a model of the ``labels`` (``doc_id``,
    ``toxic``) whose rows fulfil ``may_train``."""
    return score_toxicity(spark, docs, fit_toxicity(labelled_texts(docs, labels, may_train)))
