"""Toxicity scores from a sparse logistic regression on word n-grams.

A text's features are its words, word pairs and pairs with one or two words
left out between them, hashed into a fixed number of columns.  The weights are
learned one text at a time by the FTRL-proximal method: every column has a
learning rate of its own, and columns with little evidence keep weight zero.
The few weights left are broadcast, and every text is scored in its scan task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm.samples import sample_by_label
from clickcart.llm.tables import fold, key_type
from clickcart.llm.words import binary_column, by_bytes, mix, sorted_distinct, word_hashes

COLUMN_BITS = 20
LONGEST_SKIP = 2
TOXIC_SCORE = 0.7


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Columns of all n-grams of each text, one text after the other, and the
    number of the text of each; texts are in order, repeats are kept."""
    words, offsets = word_hashes(texts, fold_case=True)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    columns, owners = [words], [text]
    for step in range(1, LONGEST_SKIP + 2):
        inside = text[:-step] == text[step:]
        pairs = words[:-step] * np.uint64(2 * step + 1) + (words[step:] ^ np.uint64(step))
        columns.append(mix(pairs[inside]))
        owners.append(text[:-step][inside])
    return (np.concatenate(columns) >> np.uint64(64 - COLUMN_BITS)).astype(np.int64), np.concatenate(owners)


def distinct_features(texts: pa.Array, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of each text in order, and each text's offsets.
    With ``weights`` only columns whose weight isn't zero are looked at."""
    columns, owners = features(texts)
    if weights is not None:
        counts = weights[columns] != 0
        columns, owners = columns[counts], owners[counts]
    pairs = sorted_distinct((owners << COLUMN_BITS) | columns)
    return pairs & ((1 << COLUMN_BITS) - 1), np.searchsorted(pairs >> COLUMN_BITS, np.arange(len(texts) + 1))


def logistic(value):
    return 1 / (1 + np.exp(-np.clip(value, -35, 35)))


class FtrlProximal:
    """Follow-the-regularised-leader for logistic loss, with L1 and L2 terms."""

    def __init__(self, alpha: float = 4.0, beta: float = 1.0, l1: float = 4.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self._pull = np.zeros(1 << COLUMN_BITS)
        self._squares = np.zeros(1 << COLUMN_BITS)
        self._bias_pull = self._bias_squares = 0.0

    def _weight(self, pull, squares, l1):
        rate = (self.beta + np.sqrt(squares)) / self.alpha + self.l2
        return -np.sign(pull) * np.maximum(np.abs(pull) - l1, 0) / rate

    def learn(self, columns: np.ndarray, label: float) -> None:
        """One step on a text whose ``columns`` are different ones."""
        pull, squares = self._pull[columns], self._squares[columns]
        weights = self._weight(pull, squares, self.l1)
        bias = self._weight(self._bias_pull, self._bias_squares, 0)
        slope = logistic(weights.sum() + bias) - label
        self._pull[columns] = pull + slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / self.alpha * weights
        self._squares[columns] = squares + slope**2
        grown = self._bias_squares + slope**2
        self._bias_pull += slope - (np.sqrt(grown) - np.sqrt(self._bias_squares)) / self.alpha * bias
        self._bias_squares = grown

    def model(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Columns whose weight isn't zero, their weights, and the bias."""
        weights = self._weight(self._pull, self._squares, self.l1)
        columns = np.flatnonzero(weights)
        return columns, weights[columns], float(self._weight(self._bias_pull, self._bias_squares, 0))


@dataclass(frozen=True)
class ToxicityModel:
    columns: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        dense = np.zeros(1 << COLUMN_BITS, dtype=np.float64)
        dense[self.columns] = self.weights
        found, offsets = distinct_features(texts, dense)
        sums = np.concatenate([[0], np.cumsum(dense[found])])
        return logistic(sums[offsets[1:]] - sums[offsets[:-1]] + self.bias)


def fit(documents: DataFrame, labels: DataFrame, rows_per_label: int = 5000, passes: int = 4) -> ToxicityModel:
    """Learn from the texts of up to ``rows_per_label`` documents of each
    label toxic (0 or 1); rows with nulls are left out.

    The sample is bounded, so one task can go over it again and again; only
    the weights come back.  Without any rows every score is one half.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            columns, offsets = distinct_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("toxic"), binary_column(columns.astype(np.int32), offsets)],
                ["place", "toxic", "columns"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(columns, np.int32), toxic) for batch in batches
                for columns, toxic in zip(batch.column("columns").to_pylist(), batch.column("toxic").to_pylist())]
        learner = FtrlProximal()
        for _ in range(passes):
            for columns, toxic in rows:
                learner.learn(columns, toxic)
        columns, weights, bias = learner.model()
        yield pa.RecordBatch.from_pydict({
            "columns": pa.array([columns.tolist()], pa.list_(pa.int64())),
            "weights": pa.array([weights.tolist()], pa.list_(pa.float64())), "bias": [bias]})

    sample = sample_by_label(documents, labels, "toxic", rows_per_label)
    described = sample.select(F.xxhash64("doc_id", F.lit(1)).alias("place"), F.col("toxic").cast("double"), "text")
    described = described.mapInArrow(describe, "place long, toxic double, columns binary")
    row = (described.repartition(1).sortWithinPartitions("place", "columns")
           .mapInArrow(learn, "columns array<long>, weights array<double>, bias double").first())
    if row is None:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    return ToxicityModel(np.array(row.columns, np.int64), np.array(row.weights), row.bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of every text: doc_id, score (0 to 1) and predicted (1 from
    a score of ``TOXIC_SCORE`` on).  Null and empty texts get the score that
    the model gives to a text without words.  Repeated rows are scored each on
    its own; other columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            scores = shared.value.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= TOXIC_SCORE).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {key_type(documents, 'doc_id')}, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds
    of them; ``held_out`` marks the other third."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit(documents, labels.where(fold("doc_id", 3) != 1))
    return score_toxicity(documents, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
