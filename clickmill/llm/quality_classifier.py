"""Score text quality with logistic regression over hashed word n-grams.

The model is a dense array of weights; a document is a sparse vector of hashed
n-grams, so scoring is a sparse dot product.  Features are words, word shapes
(``Xx.`` for a capitalised word with a full stop) and neighbouring pairs of both.
Shapes carry what a rare word shares with others: case, marks, digits.

Training follows the regularised leader (FTRL-proximal): each weight has its
own learning rate, and weights that never earn more than the L1 penalty stay
zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickmill.llm.words import mix, text_column

HASH_BITS = 20
#: Most labelled documents a model learns from: those with the smallest hash of their key.
MAX_TRAINING_ROWS = 20_000
MAX_WORDS = 500_000

_LOWER, _UPPER, _DIGITS = re.compile(rb"[a-z\x80-\xff]+"), re.compile(rb"[A-Z]+"), re.compile(rb"[0-9]+")


class NgramHasher(dict):
    """Turns texts into hashed n-gram features; remembers the hashes of words and of their shapes."""

    def __missing__(self, word: bytes) -> tuple[int, int]:
        if len(self) > MAX_WORDS:
            self.clear()
        shape = _DIGITS.sub(b"0", _UPPER.sub(b"X", _LOWER.sub(b"x", word)))
        self[word] = hashes = xxh3_64_intdigest(word), xxh3_64_intdigest(shape, 1)
        return hashes

    def features(self, text: bytes) -> np.ndarray:
        """Hashed features of a whole text, repeated as often as they occur."""
        words = text.split()
        if not words:
            return np.empty(0, np.int64)
        hashes = np.array(list(map(self.__getitem__, words)), np.uint64)
        pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
        return (np.concatenate([hashes.ravel(), pairs.ravel()]) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def fit_ftrl(
    documents: list[tuple[np.ndarray, int]],
    epochs: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights of a logistic regression; the last one is the bias.

    A feature's value is its count over the square root of all counts.  Both
    classes have the same total weight.
    """
    size = (1 << HASH_BITS) + 1
    pulls, squares = np.zeros(size), np.zeros(size)
    labels = np.array([label for _, label in documents])
    shares = np.bincount(labels, minlength=2) / max(1, len(labels))
    sparse = []
    for features, label in documents:
        ids, counts = np.unique(features, return_counts=True)
        sparse.append((np.append(ids, size - 1), np.append(counts / np.sqrt(max(1, len(features))), 1.0), label))

    def weights(pull: np.ndarray, square: np.ndarray) -> np.ndarray:
        return -np.sign(pull) * np.maximum(np.abs(pull) - l1, 0) / ((beta + np.sqrt(square)) / alpha + l2)

    for epoch in range(epochs):
        for at in np.random.default_rng(epoch).permutation(len(sparse)):
            ids, values, label = sparse[at]
            pull, square = pulls[ids], squares[ids]
            weight = weights(pull, square)
            chance = 1 / (1 + np.exp(-np.clip(weight @ values, -30, 30)))
            slope = (chance - label) * values * (0.5 / shares[label])
            grown = square + slope * slope
            pulls[ids] = pull + slope - (np.sqrt(grown) - np.sqrt(square)) / alpha * weight
            squares[ids] = grown
    return weights(pulls, squares).astype(np.float32)


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> np.ndarray:
    """Learn weights from at most ``max_rows`` labelled documents.

    Labels other than 0 and 1, null keys and labels without a document are left
    out; null texts are empty.  Without any labelled row the weights are zero
    and every score is 0.5.
    """
    chosen = (
        labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .select(key, F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64(key), key, "label").limit(max_rows)
    )
    # At most max_rows pairs of numbers: small enough for every task, so texts are not shuffled.
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "label", key)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = NgramHasher()
        for batch in batches:
            features = [hasher.features(text).astype("<u4").tobytes() for text in text_column(batch, "text")]
            yield pa.RecordBatch.from_arrays([pa.array(features, pa.binary()), batch.column(1), batch.column(2)],
                                             ["features", "label", "key"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(row["key"], row["label"], row["features"]) for batch in batches for row in batch.to_pylist()]
        # One order whatever way the rows arrived, so that a rerun gives the same model.
        documents = [(np.frombuffer(data, "<u4").astype(np.int64), label) for _, label, data in sorted(found)]
        model = fit_ftrl(documents) if documents else np.zeros((1 << HASH_BITS) + 1, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], ["model"])

    key_type = dict(docs.dtypes)[key]
    features = rows.mapInArrow(hashed, f"features binary, label int, key {key_type}")
    return np.frombuffer(features.repartition(1).mapInArrow(fitted, "model binary").first()[0], np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """Add the chance of label 1 to every document, from its whole text alone.

    A null or empty text has no features and gets the model's prior.  Repeated
    rows get equal scores.  A column named like ``into`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)  # a fixed 4 MB

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher, table = NgramHasher(), model.value
        for batch in texts:
            sums = []
            for value in batch:
                features = hasher.features(value.encode()) if value else ()
                total = table[features].sum(dtype=np.float64) / np.sqrt(len(features)) if len(features) else 0.0
                sums.append(total + float(table[-1]))
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return docs.withColumn(into, scored(F.col(text)))


def held_out(key: Column) -> Column:
    """The third of all keys that training never sees."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; the model learns from the labels of the keys that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scores = score(docs, train(docs, labels)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score")
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
