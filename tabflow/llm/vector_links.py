"""Near-duplicate vectors found through randomly rotated one-bit codes.

A vector is normalised and rotated at random, and only the signs of the rotated
coordinates are kept, with one correction factor.  For a code ``s`` of vector ``x`` and
any unit vector ``y`` in the same rotation, ``s . y / sum(|x|)`` estimates the cosine
without bias, and its error has a known spread.  Pairs whose upper confidence bound
stays below the threshold are passed over; all others are computed again exactly.

Codes are compared only inside cells.  A cell holds the vectors that have one of their
largest coordinates on the same axis of a random rotation, which near copies share.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.components import connected_components
from tabflow.llm.storage import saved

TABLES = 3          # independent rotations that place vectors in cells
PROBES = 3          # axes of each rotation on which a vector is entered
CELL_ROWS = 4096    # rows of a cell that one task compares at once
CONFIDENCE = 6.0    # spreads of the estimate's error within which a pair is checked exactly
PAIRS_AT_ONCE = 1 << 16


@lru_cache(maxsize=32)
def rotation(dim: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def cells_of(unit: np.ndarray, parts: int) -> np.ndarray:
    """Cell numbers of each unit vector, ``TABLES * PROBES ** parts`` per row.

    A cell is named by one signed axis from each of ``parts`` rotations.
    """
    dim = unit.shape[1]
    probes = min(PROBES, dim)
    out = []
    for table in range(TABLES):
        axes = []
        for part in range(parts):
            turned = unit @ rotation(dim, 1000 * (table + 1) + part)
            top = np.argpartition(-np.abs(turned), probes - 1, axis=1)[:, :probes]
            axes.append(top * 2 + (np.take_along_axis(turned, top, 1) > 0))
        for chosen in itertools.product(range(probes), repeat=parts):
            cell = np.full(len(unit), table, np.int64)
            for part, which in enumerate(chosen):
                cell = cell * (2 * dim) + axes[part][:, which]
            out.append(cell)
    return np.stack(out, axis=1)


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits (packed) and correction factor of each unit vector."""
    turned = unit @ rotation(unit.shape[1], 1)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1)


def _coded(parts: int):
    schema = pa.schema([("node", pa.int64()), ("label", pa.string()), ("dim", pa.int32()),
                        ("copies", pa.int64()), ("vector", pa.binary()), ("code", pa.binary()),
                        ("factor", pa.float64()), ("cells", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(pa.array(dims == dim))
                vectors = rows.column("vector").flatten().to_numpy(zero_copy_only=False)
                vectors = vectors.reshape(-1, dim)
                scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
                bits, factor = encode(unit)
                yield pa.record_batch([
                    rows.column("node"), rows.column("label"), rows.column("dim"),
                    rows.column("copies"), pa.array([v.tobytes() for v in unit], pa.binary()),
                    pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(factor),
                    pa.array(list(cells_of(unit, parts)), pa.list_(pa.int64())),
                ], schema=schema)

    return run


def _smallest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row number reachable from each of ``n`` rows over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before, root)
        root = root[root]
        if np.array_equal(before, root):
            return root


def _compare(threshold: float):
    out = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        cell, left, right = key[0].as_py(), key[3].as_py(), key[4].as_py()
        rows = rows.sort_by("node")
        node = rows.column("node").to_numpy()
        side = rows.column("block").to_numpy()
        copies = rows.column("copies").to_numpy()
        unit = np.frombuffer(b"".join(rows.column("vector").to_pylist())).reshape(len(node), -1)
        dim = unit.shape[1]
        packed = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8)
        signs = np.unpackbits(packed.reshape(len(node), -1), axis=1)[:, :dim] * np.float32(2) - 1
        factor = rows.column("factor").to_numpy()
        cells = np.stack(rows.column("cells").to_numpy())
        turned = (unit @ rotation(dim, 1)).astype(np.float32)
        overlap = np.minimum(factor / math.sqrt(dim), 1)  # of a code with its own vector
        spread = np.sqrt((1 - overlap**2) / max(dim - 1, 1)) / overlap
        least = threshold - 1e-6 - CONFIDENCE * spread * math.sqrt(1 - threshold**2)
        links, ends = np.zeros(len(node), np.int64), []
        own, other = np.flatnonzero(side == left), np.flatnonzero(side == right)
        step = max(1, PAIRS_AT_ONCE * 16 // max(len(other), 1))
        for start in range(0, len(own), step):
            rows_a = own[start:start + step]
            estimate = signs[rows_a] @ turned[other].T / factor[rows_a, None]
            at_a, at_b = np.nonzero(estimate >= least[rows_a, None])
            at_a, at_b = rows_a[at_a], other[at_b]
            if left == right:
                at_a, at_b = at_a[at_a < at_b], at_b[at_a < at_b]
            for k in range(0, len(at_a), PAIRS_AT_ONCE):
                a, b = at_a[k:k + PAIRS_AT_ONCE], at_b[k:k + PAIRS_AT_ONCE]
                linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
                a, b = a[linked], b[linked]
                ends.append((a, b))
                # a pair that meets in several cells counts in the lowest of them
                shared = cells[a][:, :, None] == cells[b][:, None, :]
                first = np.where(shared.any(axis=2), cells[a], np.iinfo(np.int64).max).min(axis=1)
                a, b = a[first == cell], b[first == cell]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
        if not ends:
            return out.empty_table()
        a, b = (np.concatenate(x) for x in zip(*ends, strict=True))
        root = _smallest(len(node), a, b)
        seen = np.unique(np.concatenate([a, b]))
        return pa.table([node[seen], links[seen], node[root[seen]]], schema=out)

    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, its own included) and ``kept``
    (whether it has that smallest id).

    Vectors that are null, empty or zero, or that hold null or non-finite components,
    and rows without a label or an id, link with nothing.  Vectors of unlike lengths do
    not link.  Equal vectors are compared once and count as many.  Rows that repeat an id
    with other vectors share that id's links.  Other columns are ignored, and an empty
    table gives an empty table.

    The number of axes that name a cell follows from the largest label's row count, so
    cells of unrelated vectors stay small however large the table is.  Larger cells are
    compared block against block, each pair of blocks in its own task.
    """
    values = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("node"),
                          F.col(label_col).cast("string").alias("label"), values.alias("vector"))
    usable = (F.col("node").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    identity = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    copies = saved(
        rows.where("usable").select("*", *identity).groupBy("label", "h1", "h2")
        .agg(F.min("node").alias("node"), F.count("*").alias("copies"),
             F.any_value("vector").alias("vector")).withColumn("dim", F.size("vector")),
        "vector-links")
    largest = copies.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    dim = copies.agg(F.max("dim")).first()[0] or 1
    parts = 1
    while largest * (PROBES / (2 * max(dim, PROBES))) ** parts > CELL_ROWS:
        parts += 1

    coded = copies.select("node", "label", "dim", "copies", "vector").mapInArrow(
        _coded(parts), "node long, label string, dim int, copies long, vector binary, "
                       "code binary, factor double, cells array<long>")
    placed = coded.withColumn("cell", F.explode("cells"))
    sizes = (placed.groupBy("cell", "label", "dim").count().where("count > 1")
             .select("cell", "label", "dim",
                     F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("blocks")))
    blocked = (placed.join(sizes, ["cell", "label", "dim"])
               .withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
               .withColumn("facing", F.explode(F.expr("sequence(0, blocks - 1)")))
               .withColumn("low", F.least("block", "facing"))
               .withColumn("high", F.greatest("block", "facing")))
    found = saved(
        blocked.groupBy("cell", "label", "dim", "low", "high")
        .applyInArrow(_compare(threshold), "node long, links long, root long"), "vector-links")

    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"),
                                                   F.col("root").alias("b")))
    classes = (copies.select("label", "h1", "h2", "node", "copies").join(totals, "node", "left")
               .join(components, "node", "left")
               .select("label", "h1", "h2", "node",
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    keyed = rows.select(F.col("node").alias("id"), F.when(F.col("usable"), F.col("label"))
                        .alias("label"), *identity)
    return (keyed.join(classes, ["label", "h1", "h2"], "left")
            .select(F.col("id").alias(id_col),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True))
                    .alias("kept")))
