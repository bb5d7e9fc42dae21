"""Language of whole texts by a bidirectional gated recurrent network over bytes.

The network reads a text in windows of ``WINDOW`` bytes, once in each direction, and gives
every byte position a probability for each language.  A document's probabilities are the
mean over all its positions.  Training is backpropagation through time in numpy, on a
bounded sample of windows; prediction reads every byte of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.samples import hashed_sample

WINDOW = 64               # bytes that the network reads at once
HIDDEN = 8                # units of each direction
SAMPLE_WINDOWS = 24_000   # windows to learn from at most, dealt by a hash of their text
WINDOWS_PER_TEXT = 4      # windows that one text may add to the sample
STEPS, BATCH, RATE = 350, 256, 0.01
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")


class Direction:
    """One gated recurrent layer.  A byte's part in the gates is a row of a table."""

    def __init__(self, rng: np.random.Generator, units: int):
        self.table = rng.normal(0, 0.3, (256, 3 * units)).astype(np.float32)
        self.inner = rng.normal(0, 0.3, (units, 3 * units)).astype(np.float32)

    def run(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step, for ``data`` of shape (steps, texts)."""
        units = self.inner.shape[0]
        state = np.zeros((data.shape[1], units), np.float32)
        out = np.empty((*data.shape, units), np.float32)
        for step, column in enumerate(data):
            seen, past = self.table[column], state @ self.inner
            gates = seen[:, :2 * units]
            gates += past[:, :2 * units]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5  # the logistic function, by its tangent
            update, reset = gates[:, :units], gates[:, units:]
            fresh = np.tanh(seen[:, 2 * units:] + reset * past[:, 2 * units:])
            if keep is not None:
                keep.append((state, update, reset, fresh, past[:, 2 * units:]))
            state = fresh + update * (state - fresh)
            out[step] = state
        return out

    def gradients(self, data: np.ndarray, kept: list, d_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of the table and the inner weights, back through all steps."""
        d_table, d_inner = np.zeros_like(self.table), np.zeros_like(self.inner)
        d_state = np.zeros_like(d_out[0])
        for step in range(len(data) - 1, -1, -1):
            before, update, reset, fresh, past = kept[step]
            d_state = d_state + d_out[step]
            d_fresh = d_state * (1 - update) * (1 - fresh**2)
            d_update = d_state * (before - fresh) * update * (1 - update)
            d_reset = d_fresh * past * reset * (1 - reset)
            d_seen = np.concatenate([d_update, d_reset, d_fresh], axis=1)
            d_past = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
            np.add.at(d_table, data[step], d_seen)
            d_inner += before.T @ d_past
            d_state = d_state * update + d_past @ self.inner.T
        return [d_table, d_inner]


class LanguageNetwork:
    """Both directions and the layer that labels each position."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = Direction(rng, HIDDEN), Direction(rng, HIDDEN)
        self.label = np.zeros((2 * HIDDEN, len(languages)), np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _positions(self, data: np.ndarray, keep: tuple = (None, None)):
        both = np.concatenate([self.ahead.run(data, keep[0]),
                               self.back.run(data[::-1], keep[1])[::-1]], axis=2)
        score = both @ self.label + self.bias
        score -= score.max(axis=2, keepdims=True)
        np.exp(score, out=score)
        score /= score.sum(axis=2, keepdims=True)
        return both, score

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities summed over the positions of each window; 0 is padding."""
        data = np.ascontiguousarray(windows.T)
        _, each = self._positions(data)
        return np.einsum("twl,tw->wl", each, (data > 0).astype(np.float32))

    def fit(self, windows: np.ndarray, labels: np.ndarray, seed: int = 7) -> None:
        """Learn from labelled windows; every language weighs the same."""
        rng = np.random.default_rng(seed)
        share = np.bincount(labels, minlength=len(self.languages)) / len(labels)
        weights = [self.ahead.table, self.ahead.inner, self.back.table, self.back.inner,
                   self.label, self.bias]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        chance = 1 / (share[labels] * np.count_nonzero(share))
        chance /= chance.sum()
        for step in range(1, STEPS + 1):
            rows = rng.choice(len(labels), BATCH, p=chance)
            data, kept = np.ascontiguousarray(windows[rows].T), ([], [])
            both, error = self._positions(data, kept)
            error[:, np.arange(BATCH), labels[rows]] -= 1
            error *= (data > 0)[:, :, None] / np.float32(data.size)
            d_both = error @ self.label.T
            slopes = [*self.ahead.gradients(data, kept[0], d_both[:, :, :HIDDEN]),
                      *self.back.gradients(data[::-1], kept[1], d_both[::-1, :, HIDDEN:]),
                      np.einsum("twu,twl->ul", both, error), error.sum(axis=(0, 1))]
            size = np.sqrt(sum(float((g**2).sum()) for g in slopes))
            rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
            for w, g, m, s in zip(weights, slopes, mean, square, strict=True):
                g = g / max(size, 1)
                m += 0.1 * (g - m)
                s += 0.01 * (g**2 - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)


def _cut(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each padded with zeros, and their text numbers."""
    parts, numbers = [], []
    for k, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass").replace(b"\0", b" ")
        count = -(-len(data) // WINDOW)
        parts.append(data.ljust(count * WINDOW, b"\0"))
        numbers.append(np.full(count, k))
    return np.frombuffer(b"".join(parts), np.uint8).reshape(-1, WINDOW), np.concatenate(numbers)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few windows of each text, from anywhere in it, the same ones in every run."""
    for batch in batches:
        rows = []
        for text, lang in zip(*(batch.column(c).to_pylist() for c in ("text", "lang")),
                              strict=True):
            windows, _ = _cut([text])
            rng = np.random.default_rng(len(text))
            for k in rng.permutation(len(windows))[:WINDOWS_PER_TEXT]:
                rows.append((windows[k].tobytes(), lang))
        data, lang = zip(*rows, strict=True) if rows else ((), ())
        yield pa.record_batch([pa.array(data, pa.binary()), pa.array(lang, pa.string())],
                              ["data", "lang"])


def train_network(docs: DataFrame) -> LanguageNetwork | None:
    """Learn from the columns ``text`` and ``lang``; without any labelled text there is none."""
    docs = docs.where("lang is not null and length(text) > 0").select("text", "lang")
    windows = F.least(F.ceil(F.octet_length("text") / WINDOW), F.lit(WINDOWS_PER_TEXT))
    rows = hashed_sample(docs.mapInArrow(_sample, "data binary, lang string"), "data",
                         SAMPLE_WINDOWS, docs.agg(F.sum(windows)).first()[0] or 0)
    if not rows.num_rows:
        return None
    languages, labels = np.unique(rows.column("lang").to_numpy().astype(str), return_inverse=True)
    network = LanguageNetwork([str(x) for x in languages])
    data = np.frombuffer(b"".join(rows.column("data").to_pylist()), np.uint8)
    network.fit(data.reshape(-1, WINDOW), labels)
    return network


def _predict(network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = network.value
        for batch in batches:
            for start in range(0, len(batch), 128):
                part = batch.slice(start, 128)
                texts = part.column("text").to_pylist()
                total = np.zeros((len(texts), len(model.languages) if model else 1))
                if model:
                    windows, numbers = _cut(texts)
                    for k in range(0, len(windows), 2048):
                        np.add.at(total, numbers[k:k + 2048],
                                  model.probabilities(windows[k:k + 2048]))
                total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
                best = total.argmax(axis=1)
                lettered = [bool(model and t and LETTER.search(t)) for t in texts]
                names = [model.languages[b] if ok else UNDETERMINED
                         for b, ok in zip(best, lettered, strict=True)]
                score = np.where(lettered, total[np.arange(len(texts)), best], 0.0)
                yield pa.record_batch(
                    [part.column("id"), part.column("held_out"), pa.array(names, pa.string()),
                     pa.array(np.clip(score, 0, 1))], ["id", "held_out", "lang_pred", "score"])

    return run


def predict_language(docs: DataFrame, train: Column, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The language of every document, learnt from the rows where ``train`` holds.

    Returns one row per document: its id, ``held_out`` (not learnt from), ``lang_pred`` (a
    language seen in training) and ``score`` (its mean probability over all positions).

    A text that is null or has no letter is ``und`` with a score of 0, and so is every text
    when there is nothing to learn from.  Rows without a language are predicted but teach
    nothing, repeated rows are predicted one by one, a null ``train`` means held out, other
    columns are ignored, and an empty table gives an empty table.  A language that none of
    the sampled windows has is never predicted.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(lang_col).alias("lang"),
                       (~F.coalesce(train, F.lit(False))).alias("held_out"))
    network = docs.sparkSession.sparkContext.broadcast(train_network(rows.where("not held_out")))
    kind = docs.schema[id_col].dataType.simpleString()
    return (rows.select("id", "held_out", "text")
            .mapInArrow(_predict(network),
                        f"id {kind}, held_out boolean, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
