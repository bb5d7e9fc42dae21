"""Code length of documents under prediction by partial matching.

The model predicts the next byte of running text from ever shorter contexts: the last
``ORDER`` bytes, whichever words they belong to, down to none.  A context that has not seen the
byte costs an escape, and bytes it has seen are excluded from the shorter context (escape
estimation by method D).  A text is its words, each with a space behind it, and one more space
that ends it.

What a byte costs depends only on itself and the ``ORDER`` bytes before it.  So each distinct
sequence of that length is scored once, in a table dealt over all tasks.  Tasks that read the
documents hold the costs that are used most; all others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.storage import saved

ORDER = 5                 # bytes of context, at most
ARCS_HELD = 2_000_000     # costs of bytes in context that a task holds; others are joined
ARCS_AT_ONCE = 1 << 13    # distinct contexts with their next byte that are scored together
COMMON_WORDS = 1 << 16    # words whose counts a task holds; others are joined
WORDS_HELD = 1 << 19      # distinct words that a task counts before it hands them on
BYTES_AT_ONCE = 1 << 22   # bytes of neighbouring documents that are counted or scored together
END = b""                 # the token that ends a document
START = b" " * 6          # in front of a text, so that its first byte has a whole context too

WORD_COUNTS = pa.schema([("word", pa.binary()), ("n", pa.int64())])
ARCS = pa.schema([("arc", pa.int64()), ("n", pa.int64()), ("uses", pa.int64())])
PARTIAL = pa.schema([("row", pa.int64()), ("word", pa.binary()), ("arc", pa.int64()),
                     ("times", pa.int64()), ("tokens", pa.int64()), ("known", pa.int64()),
                     ("base", pa.float64()), ("score", pa.float64()), ("train", pa.bool_())])


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case; the end token is not included."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training count of every word; words of other documents come with a count of 0."""
    learnt, seen = Counter(), set()

    def flush():
        words = [*learnt, *(seen - learnt.keys())]
        counts = [*learnt.values()] + [0] * (len(words) - len(learnt))
        learnt.clear()
        seen.clear()
        return pa.record_batch([pa.array(words, pa.binary()), pa.array(counts, pa.int64())],
                               schema=WORD_COUNTS)

    for batch in batches:
        texts, train = (batch.column(c).to_pylist() for c in ("text", "train"))
        for text, use in zip(texts, train, strict=True):
            if use:
                learnt.update(tokens_of(text))
                learnt[END] += 1
            else:
                seen.update(tokens_of(text))
                seen.add(END)
            if len(learnt) + len(seen) > WORDS_HELD:
                yield flush()
    yield flush()


def _positions(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes to predict: the byte, its place in its word from 1, and its word's number."""
    joined = np.frombuffer(b"".join(b" %b " % w for w in words), np.uint8).astype(np.int64)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 2
    start = np.repeat(np.cumsum(length) - length, length)
    return joined, np.arange(len(joined)) - start, np.repeat(np.arange(len(words)), length)


def _contexts(joined: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` bytes before each position with their number, as one integer."""
    value = np.full(len(joined), order << 8 * ORDER, np.int64)
    for back in range(1, order + 1):
        value[back:] |= joined[:-back] << 8 * (back - 1)
    return value


def _arcs_of(words: list[bytes]) -> np.ndarray:
    """Each byte of a text with the ``ORDER`` bytes before it, as one integer."""
    data = b" ".join([START, *words, END, END])
    eight = np.ndarray(len(data) - 7, ">u8", data, 0, (1,))  # all runs of eight bytes
    return eight.astype(np.int64) & ((1 << 8 * (ORDER + 1)) - 1)


def _count_arcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often training (``n``) and all texts (``uses``) have each byte in its context."""
    held, size = [], 0

    def flush():
        found = pa.array(np.concatenate(held)).value_counts()
        arcs, uses = (found.field(k).to_numpy() for k in range(2))
        held.clear()
        return pa.record_batch([arcs >> 1, uses * (arcs & 1), uses], schema=ARCS)

    for batch in batches:
        texts, train = (batch.column(c).to_pylist() for c in ("text", "train"))
        for text, use in zip(texts, train, strict=True):
            held.append(_arcs_of(tokens_of(text)) << 1 | int(use))
            size += len(held[-1])
            if size > BYTES_AT_ONCE:
                yield flush()
                size = 0
    if held:
        yield flush()


class Trie:
    """Counts of next bytes by context, with what exclusion takes off the shorter context."""

    def __init__(self, arcs: np.ndarray, counts: np.ndarray):
        rank = np.argsort(arcs)
        self.arcs, self.counts = arcs[rank], counts[rank]
        self.nodes, first, self.width = np.unique(self.arcs >> 8, return_index=True,
                                                  return_counts=True)
        self.total = np.add.reduceat(self.counts, first) if len(first) else first
        order = self.arcs >> 8 * (ORDER + 1)
        shorter = np.maximum(order - 1, 0)
        context = (self.arcs >> 8) & ((1 << 8 * shorter) - 1)
        found, at = self._find(self.arcs, (shorter << 8 * ORDER | context) << 8 | self.arcs & 255)
        above = np.where(found & (order > 0), self.counts[at], 0) if len(at) else at
        self.excluded = np.add.reduceat(above, first) if len(first) else first

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(keys):
            return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return keys[at] == wanted, at

    def costs(self, joined: np.ndarray, place: np.ndarray, open_at: np.ndarray) -> np.ndarray:
        """log10 probability of the bytes at ``open_at`` after those before them; others are 0."""
        left = np.full(len(joined), -1)  # the longer context that a position has escaped from
        cost = np.zeros(len(joined))
        for order in range(ORDER, -1, -1):
            at = open_at[place[open_at] >= order]
            context = _contexts(joined, order)[at]
            known, node = self._find(self.nodes, context)
            at, node, context = at[known], node[known], context[known]
            longer = left[at]
            total = self.total[node] - np.where(longer >= 0, self.excluded[longer], 0)
            width = self.width[node] - np.where(longer >= 0, self.width[longer], 0)
            hit, arc = self._find(self.arcs, context << 8 | joined[at])
            double = 2.0 * total
            cost[at[hit]] += np.log10((2.0 * self.counts[arc[hit]] - 1) / double[hit])
            missed = ~hit & (total > 0)
            cost[at[missed]] += np.log10(width[missed] / double[missed])
            left[at] = node
            open_at = np.setdiff1d(open_at, at[hit], assume_unique=True)
        ruled_out = self.width[0] if len(self.width) else 0  # the context of no bytes comes first
        cost[open_at] -= math.log10(max(256 - ruled_out, 1))
        return cost

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word with its end; an empty word is a document's end."""
        joined, place, word = _positions(words)
        return np.bincount(word, self.costs(joined, place, np.flatnonzero(place > 0)), len(words))


def _most_used(arcs: DataFrame) -> int:
    """The lowest ``level`` from which on all arcs have room in a task."""
    sizes = {r["level"]: r["count"] for r in arcs.groupBy("level").count().collect()}
    room, least = ARCS_HELD, max(sizes, default=0) + 1
    for level in sorted(sizes, reverse=True):
        room -= sizes[level]
        if room < 0:
            break
        least = level
    return least


def _level(uses: Column) -> Column:
    """Steps of a quarter power of two, so that few levels tell often used from seldom used."""
    return F.floor(4 * F.log2(uses)).cast("int")


def _shorter(arcs: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of bytes after their last ``order`` bytes of context, as a trie numbers them."""
    short, which = np.unique(arcs & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
    n = np.bincount(which, counts, len(short)).astype(np.int64)
    return order << 8 * (ORDER + 1) | short, n


def learn_costs(arcs: DataFrame) -> DataFrame:
    """The log10 probability of each ``arc``, a byte in its context, as ``cost``.

    A byte needs only contexts that end alike, so they are dealt by their last two bytes.
    Contexts of one byte or none are at most 257 and go everywhere.
    """
    pairs = arcs.where("n > 0").groupBy(F.col("arc").bitwiseAND(0xFFFF).alias("arc")).agg(
        F.sum("n").alias("n")).toArrow()
    pairs = tuple(pairs.column(c).to_numpy() for c in ("arc", "n"))
    short = [_shorter(*pairs, order) for order in range(2)]
    parts = 1 + arcs.count() // ARCS_AT_ONCE

    def score(rows: pa.Table) -> pa.Table:
        arc, n = (rows.column(c).to_numpy() for c in ("arc", "n"))
        learnt = n > 0
        longer = [_shorter(arc[learnt], n[learnt], order) for order in range(2, ORDER + 1)]
        trie = Trie(*(np.concatenate(part) for part in zip(*short, *longer, strict=True)))
        joined = (arc[:, None] >> 8 * np.arange(ORDER, -1, -1) & 255).ravel()
        last = np.arange(ORDER, len(joined), ORDER + 1)
        cost = trie.costs(joined, np.full(len(joined), ORDER), last)[last]
        return pa.table({"arc": arc, "cost": cost, "level": rows.column("level")})

    ending = F.shiftright("arc", 8).bitwiseAND(0xFFFF)
    return (arcs.select("arc", "n", _level(F.col("uses")).alias("level"))
            .groupBy(F.pmod(F.hash(ending), F.lit(parts)))
            .applyInArrow(score, "arc long, cost double, level int"))


def _sum_held(numbers, base, costs):
    """Sum what is held here for each document; hand on its other words and arcs to be joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_count, (arcs, cost) = np.append(base.value, 0.0), costs.value
        ids, keys, train, common, spelled = [], [], [], [], []
        rare = {"row": [], "word": [], "times": []}

        def flush():
            row = np.array(ids)
            tokens, size = (np.array([len(x) for x in part]) for part in (common, spelled))
            doc, word = np.repeat(np.arange(len(ids)), tokens), np.concatenate(common)
            found = pa.array(np.concatenate(spelled)).dictionary_encode()
            wanted, which = found.dictionary.to_numpy(), found.indices.to_numpy()
            held, at = Trie._find(arcs, wanted)
            each = np.where(held, cost[at], 0.0) if len(arcs) else np.zeros(len(wanted))
            sums = {"row": row, "tokens": tokens, "train": train,
                    "known": np.bincount(doc[word >= 0], minlength=len(ids)),
                    "base": np.bincount(doc, by_count[word]),
                    "score": np.add.reduceat(each[which], np.cumsum(size) - size)}
            asked = np.flatnonzero(~held[which])
            place = np.searchsorted(np.cumsum(size), asked, "right")
            pairs, times = np.unique(place << 32 | which[asked], return_counts=True)
            others = {"row": row[pairs >> 32], "arc": wanted[pairs & 0xFFFFFFFF], "times": times}
            for columns in (sums, rare, others):
                key = pa.array(keys, key_type) if columns is sums else pa.nulls(len(columns["row"]), key_type)
                yield pa.record_batch([*(
                    pa.array(columns[f.name], f.type) if f.name in columns
                    else pa.nulls(len(columns["row"]), f.type) for f in PARTIAL), key],
                    [*PARTIAL.names, "id"])
            for part in (ids, keys, train, common, spelled, *rare.values()):
                part.clear()

        size, key_type = 0, None
        for batch in batches:
            key_type = batch.schema.field("id").type
            for row, key, use, text in zip(*(batch.column(c).to_pylist() for c in (
                    "row", "id", "train", "text")), strict=True):
                words = tokens_of(text)
                spelled.append(_arcs_of(words))
                words.append(END)
                common.append(np.fromiter((numbers.value.get(w, -1) for w in words), np.int64,
                                          len(words)))
                others = Counter(words[k] for k in np.flatnonzero(common[-1] < 0))
                rare["row"] += [row] * len(others)
                rare["word"] += others
                rare["times"] += others.values()
                ids.append(row)
                keys.append(key)
                train.append(use)
                size += len(spelled[-1])
                if size > BYTES_AT_ONCE:
                    yield from flush()
                    size = 0
        if ids:
            yield from flush()

    return run


def score_documents(docs: DataFrame, train: Column, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Score every document by a model learnt from the rows where ``train`` holds.

    Returns one row per document: its id, ``held_out`` (not learnt from), ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in training), ``train_tokens`` (tokens
    learnt from), ``base_score`` (log10 probability under smoothed word counts) and
    ``score`` (log10 probability under the model).

    A null text counts as empty and scores its end alone.  Repeated rows are scored one by
    one, a null ``train`` means held out, and other columns are ignored.  An empty table
    gives an empty table; with nothing to learn from, every byte is equally likely.
    """
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    words = saved(rows.select("text", "train").mapInArrow(_count_words, "word binary, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")), "byte-model")
    tokens, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)),
                                                F.count("*")).first()
    mass = math.log10(tokens + 0.1 * (distinct + 1))
    counted = words.select("word", "n", (F.log10(F.col("n") + 0.1) - mass).alias("base"))
    top = counted.where("n > 0").orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    numbers = {w: k for k, w in enumerate(top.column("word").to_pylist())}

    arcs = saved(rows.select("text", "train").mapInArrow(_count_arcs, "arc long, n long, uses long")
                 .groupBy("arc").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")),
                 "byte-model")
    costs = saved(learn_costs(arcs), "byte-model")
    least = _most_used(costs)
    held = costs.where(F.col("level") >= least).select("arc", "cost").toArrow().sort_by("arc")

    # Rows are numbered in one reading alone: another one may split the files differently.
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "id", "train", "text")
    parts = saved(numbered.mapInArrow(
        _sum_held(share(numbers), share(top.column("base").to_numpy()),
                  share(tuple(held.column(c).to_numpy() for c in ("arc", "cost")))),
        "row long, word binary, arc long, times long, tokens long, known long, base double, "
        f"score double, train boolean, id {docs.schema[id_col].dataType.simpleString()}"), "byte-model")
    times, none = F.col("times"), F.lit(0).cast("long")
    rare = (parts.where("word is not null").select("row", "word", "times").join(counted, "word")
            .select("row", none.alias("tokens"), F.when(F.col("n") > 0, times).otherwise(0)
                    .alias("known"), (times * F.col("base")).alias("base"),
                    F.lit(0.0).alias("score")))
    others = (parts.where("arc is not null").select("row", "arc", "times")
              .join(costs.where(F.col("level") < least), "arc")
              .select("row", none.alias("tokens"), none.alias("known"), F.lit(0.0).alias("base"),
                      (times * F.col("cost")).alias("score")))
    sums = (parts.where("tokens is not null").select("row", "tokens", "known", "base", "score")
            .union(rare).union(others).groupBy("row")
            .agg(*(F.sum(c).alias(c) for c in ("tokens", "known", "base", "score"))))
    return (parts.where("tokens is not null").select("row", "id", "train").join(sums, "row")
            .select(F.col("id").alias(id_col), (~F.col("train")).alias("held_out"),
                    F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    F.col("base").alias("base_score"), "score"))
