"""Packing of tokenised documents into sequences of a fixed length.

Pieces of documents are dealt into groups by a hash, and each group is packed by itself:
first every piece goes where it fits best, then a local search exchanges pieces between
sequences that are not full.  An exchange is made when it raises the sum of squared fills,
so full sequences get fuller and sparse ones run empty and vanish.
"""

from __future__ import annotations

import base64
import bisect
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabflow.llm.storage import saved

GROUP_PIECES = 4096   # pieces packed together in one task
ROUNDS = 8            # passes of the local search over the sequences that are not full

#: How the byte-level vocabulary splits a text before merging bytes, and its end marker.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_MARKER = "<|endoftext|>"


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file of one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    ranks = load_ranks(path)
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_MARKER: len(ranks)})


@lru_cache(maxsize=2)
def _patient_encoding(path: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def encode(text: str, vocabulary: str) -> np.ndarray:
    """Token ids of a whole text.

    The fast encoder gives up on about a million white-space characters in a row.  Such a text goes to
    a slower one, which reads the same vocabulary from the JSON file beside the rank file.
    """
    try:
        return _encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_patient_encoding(vocabulary).encode(text, add_special_tokens=False).ids)


def token_pieces(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole documents and cut those that are too long for one sequence.

    ``vocabulary`` is the path of a byte-pair rank file on every machine, with the same vocabulary in a
    JSON file beside it.  Each document ends
    with ``end_id``.  Returns one row per piece: the document's id, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit integers).  The first piece of a long document takes what does not fill a
    sequence; all others are full.

    A null text counts as empty and gives one piece that holds the end alone.  Repeated rows
    are tokenised one by one, other columns are ignored, and an empty table gives an empty
    table.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    found = np.append(encode(text or "", vocabulary), end_id)
                    found = found.astype("<u4")
                    begin, end, piece = 0, len(found) % length or length, 0
                    while begin < len(found):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(begin)
                        lengths.append(min(end, len(found)) - begin)
                        ids.append(found[begin:end].tobytes())
                        begin, end, piece = end, end + length, piece + 1
                yield pa.record_batch([
                    part.column("id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.binary())], ["id", "piece", "start", "length", "ids"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", id_col))


class _Bins:
    """Sequences by the room they have left, and the moves that fill them."""

    def __init__(self, sizes: np.ndarray, length: int):
        self.sizes, self.length = sizes.tolist(), length
        self.held: list[list[int]] = []
        self.room: list[int] = []

    def best_fit(self) -> None:
        """Place pieces from long to short where they leave the least room."""
        free: list[list[int]] = [[] for _ in range(self.length + 1)]
        rooms: list[int] = []  # distinct rooms of the open sequences, in order
        for piece in sorted(range(len(self.sizes)), key=lambda p: -self.sizes[p]):
            size = self.sizes[piece]
            at = bisect.bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                which = free[room].pop()
                if not free[room]:
                    del rooms[at]
            else:
                which, room = len(self.held), self.length
                self.held.append([])
                self.room.append(room)
            self.held[which].append(piece)
            self.room[which] = room = room - size
            if room:
                if not free[room]:
                    bisect.insort(rooms, room)
                free[room].append(which)

    def _exchange(self, full: int, sparse: int) -> bool:
        """Fill ``full`` from ``sparse`` by the exchange that closes most of its room.

        One piece moves over, or one or two pieces change places with one shorter piece.
        As ``full`` is the fuller of the two, any gain raises the sum of squared fills.
        """
        room, sizes = self.room[full], self.sizes
        own = sorted({sizes[p]: p for p in self.held[full]}.items())
        lengths = [size for size, _ in own]
        there = self.held[sparse]
        best, move = 0, None
        offers = [(sizes[p], (p,)) for p in there]
        offers += [(sizes[p] + sizes[q], (p, q)) for k, p in enumerate(there) for q in there[:k]]
        for size, pieces in offers:
            if best < size <= room and len(pieces) == 1:
                best, move = size, (pieces, None)
            at = bisect.bisect_left(lengths, size - room)
            if at < len(own) and size - lengths[at] > best:
                best, move = size - lengths[at], (pieces, own[at][1])
            if best == room:
                break
        if move is None:
            return False
        given, taken = move
        for piece in given:
            there.remove(piece)
            self.held[full].append(piece)
        if taken is not None:
            self.held[full].remove(taken)
            there.append(taken)
        self.room[full] -= best
        self.room[sparse] += best
        return True

    def improve(self) -> None:
        """Exchange pieces between sequences that are not full until nothing gains."""
        for _ in range(ROUNDS):
            loose = sorted((b for b in range(len(self.held)) if self.held[b] and self.room[b]),
                           key=lambda b: self.room[b])
            moved = False
            for k, full in enumerate(loose):
                for sparse in reversed(loose[max(k + 1, len(loose) - 32):]):
                    while (self.room[full] and self.held[sparse]
                           and self.room[full] <= self.room[sparse]
                           and self._exchange(full, sparse)):
                        moved = True
                    if not self.room[full]:
                        break
            if not moved:
                return


def pack_lengths(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the sequence, and the place in it, of each piece of the given sizes."""
    bins = _Bins(sizes, length)
    bins.best_fit()
    bins.improve()
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for number, pieces in enumerate(held for held in bins.held if held):
        place = 0
        for piece in pieces:
            sequence[piece], offset[piece] = number, place
            place += bins.sizes[piece]
    return sequence, offset


def pack_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` has a column ``length`` from 1 to ``length``; its other columns are kept.
    The pieces of a sequence follow each other without gaps from offset 0.  Equal rows are
    packed one by one, and an empty table gives an empty table.  Pieces travel to their
    group, so leave out token ids that the result does not need.
    """
    pieces = saved(pieces, "packing")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("sequence_id", F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sequence, offset = pack_lengths(rows.column("length").to_numpy(), length)
        group = key[0].as_py() << 32
        rows = rows.drop_columns(["sequence_id"])
        return rows.append_column("sequence_id", pa.array(group + sequence)).append_column(
            "offset", pa.array(offset))

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("sequence_id").applyInArrow(pack, schema)
