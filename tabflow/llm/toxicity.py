"""Toxicity of whole texts by sparse logistic regression over hashed word patterns.

The features of a text are its words, pairs of neighbouring words, and pairs with one or
two words between them, each hashed to one of ``2 ** BITS`` weights and counted once.
Training follows the regularised leader (FTRL-proximal): every weight has its own learning
rate, and an L1 penalty leaves most weights at exactly zero, so the model that travels to
the tasks is a short list.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.samples import hashed_sample

BITS = 20
SAMPLE_DOCS = 6000        # labelled texts to learn from at most, dealt by a hash of their id
PASSES = 12
TOXIC_WEIGHT = 4.0        # of a toxic text against a clean one, as most texts are clean
RATE, SMOOTHING, L1, L2 = 3.0, 1.0, 12.0, 0.02
GAPS = (1, 2, 3)          # distance of the second word of a pair
REJECTED = 0.7            # scores from here on count as toxic

#: ASCII letters in lower case, digits as they are, all other ASCII as a space.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def features(text: str | None) -> np.ndarray:
    """Hashed patterns of a text, in reading order and with repeats."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    word = np.fromiter(map(crc32, words), np.uint64, len(words))
    parts = [word * np.uint64(0x9E3779B97F4A7C15)]
    for gap in GAPS:
        first, second = word[:-gap], word[gap:]
        parts.append((first * np.uint64(0xC2B2AE3D27D4EB4F) + second * np.uint64(
            0x165667B19E3779F9) + np.uint64(gap)) * np.uint64(0x9E3779B97F4A7C15))
    return (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int32)


class Leader:
    """Weights of the regularised leader, and the steps that learn them."""

    def __init__(self):
        self.pull = np.zeros(1 << BITS)     # summed gradients, less what the weights explain
        self.square = np.zeros(1 << BITS)   # summed squares of gradients
        self.bias = 0.0
        self.bias_square = 0.0

    def weights(self, at: np.ndarray) -> np.ndarray:
        pull = self.pull[at]
        size = (SMOOTHING + np.sqrt(self.square[at])) / RATE + L2
        return np.where(np.abs(pull) <= L1, 0.0, (np.sign(pull) * L1 - pull) / size)

    def learn(self, at: np.ndarray, label: int) -> None:
        current = self.weights(at)
        slope = _logistic(self.bias + current.sum()) - label
        slope *= TOXIC_WEIGHT if label else 1.0
        square = self.square[at]
        grown = np.sqrt(square + slope**2) - np.sqrt(square)
        self.pull[at] += slope - grown / RATE * current
        self.square[at] = square + slope**2
        self.bias_square += slope**2
        self.bias -= RATE * slope / (SMOOTHING + np.sqrt(self.bias_square))


def _logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = [np.unique(features(t)).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("toxic"), pa.array(data, pa.binary())],
                              ["toxic", "features"])


def train_weights(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Sparse weights and bias from texts (``id``, ``text``) and their labels (``id``, ``toxic``).

    At most ``SAMPLE_DOCS`` labels are used.  Their texts are fetched as hashed features.
    """
    usable = labels.where("toxic in (0, 1) and id is not null").select("id", "toxic")
    chosen = docs.sparkSession.createDataFrame(
        hashed_sample(usable, "id", SAMPLE_DOCS, usable.count()))
    rows = (docs.join(F.broadcast(chosen), "id")
            .select(F.col("toxic").cast("int").alias("toxic"), "text")
            .mapInArrow(_hashed, "toxic int, features binary").toArrow())
    found = sorted(zip(rows.column("features").to_pylist(), rows.column("toxic").to_pylist(),
                       strict=True))
    leader, rng = Leader(), np.random.default_rng(7)
    for _ in range(PASSES):
        for k in rng.permutation(len(found)):
            leader.learn(np.frombuffer(found[k][0], np.int32), found[k][1])
    return leader.weights(np.arange(1 << BITS)).astype(np.float32), leader.bias


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every document with its toxicity, learnt from labelled rows where ``train`` holds.

    ``labels`` has the id column and ``toxic`` (1 or 0); ``train`` is a condition on the id
    column alone.  Returns all columns of ``docs`` and ``held_out`` (not learnt from),
    ``score`` (0 to 1, higher for likelier toxic) and ``predicted`` (1 from ``REJECTED`` on,
    else 0).  Columns of ``docs`` with these three names are replaced.

    A null or empty text gets the score of a text without patterns.  Labels that are null or
    neither 0 nor 1, and labels of unknown documents, teach nothing; with no label at all
    every score is 0.5.  A document with several labels is learnt from each.  Repeated rows
    are scored one by one, a null ``train`` means held out, and an empty table gives an
    empty table.
    """
    weights, bias = train_weights(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
        labels.where(train).select(F.col(id_col).alias("id"), "toxic"))
    at = np.flatnonzero(weights)
    model = docs.sparkSession.sparkContext.broadcast((at, weights[at], bias))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots, values, start = model.value
        table = np.zeros(1 << BITS, np.float32)
        table[slots] = values
        for texts in batches:
            scores = []
            for text in texts:
                found = features(text)
                found = np.unique(found[table[found] != 0])
                scores.append(_logistic(start + float(table[found].sum())))
            yield pd.Series(scores, dtype=float)

    return (docs.withColumns({"held_out": ~F.coalesce(train, F.lit(False)),
                              "score": score(F.col(text_col))})
            .withColumn("predicted", (F.col("score") >= REJECTED).cast("int")))
