"""Exact top-k search by distributed histogram selection.

Every query is scored against every candidate, block against block.  The first passes
keep only histograms of the scores: for each query they narrow the range that holds the
k-th highest score until it is a single value.  A last pass keeps the candidates at or
above that value and breaks ties by the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.storage import saved

BLOCK_VALUES = 1 << 23    # components in a block at most: 16 MB in their usual two bytes
SPREAD = 64               # blocks of candidates that even a small table is dealt into ...
SMALL_BLOCK = 4096        # ... unless they would have fewer rows than this
TILE = (512, 4096)        # queries and candidates that a task scores at a time
BINS = 256


def _pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """One row for a block: ids and vectors as plain binary arrays."""
    ids = rows.column("id").to_numpy()
    values = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    small = np.abs(values).max(initial=0) < 2**15
    values = values.astype(np.int16 if small else np.int64)
    return pa.table({"dim": pa.array([key[0]], pa.int32()), "block": pa.array([key[1]], pa.int32()),
                     "ids": [ids.tobytes()], "vectors": [values.tobytes()]})


def _block_count(rows: int, dim: int, spread: int = 1) -> int:
    """Blocks for a table: as few as their size allows, or more to spread the work."""
    return max(1, -(-rows * dim // BLOCK_VALUES), min(spread, -(-rows // SMALL_BLOCK)))


def _block_of(id_col: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")


def _blocks(vectors: DataFrame, blocks: int) -> DataFrame:
    """Vectors dealt by a hash of their id into blocks, each packed into one row."""
    return (vectors.withColumn("block", _block_of("id", blocks))
            .groupBy("dim", "block")
            .applyInArrow(_pack, "dim int, block int, ids binary, vectors binary"))


def _matrix(data: bytes, ids: np.ndarray, dim: int) -> np.ndarray:
    wide = len(data) == 8 * dim * len(ids)
    return np.frombuffer(data, np.int64 if wide else np.int16).reshape(-1, dim)


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products, through floating point where that is exact."""
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0))
    bound = most * queries.shape[1]
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return (queries.astype(kind) @ candidates.astype(kind).T).astype(np.int64)


def _per_pair(work, schema: pa.Schema):
    """Score each pair of blocks tile by tile and hand over the tiles, own pairs marked."""

    def run(batches):
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                queries = np.frombuffer(row["q_ids"], np.int64)
                ids = np.frombuffer(row["ids"], np.int64)
                order = np.argsort(ids, kind="stable")
                ids, right = ids[order], _matrix(row["vectors"], ids, row["dim"])[order]
                left = _matrix(row["q_vectors"], queries, row["dim"])
                low, width = (np.frombuffer(row[c], np.int64) for c in ("lows", "widths"))
                width = np.maximum(width, 1)

                def tiles(at, queries=queries, ids=ids, left=left, right=right):
                    for start in range(0, len(ids), TILE[1]):
                        part = slice(start, start + TILE[1])
                        yield (ids[part], _scores(left[at], right[part]),
                               ids[part][None, :] != queries[at, None])

                for start in range(0, len(queries), TILE[0]):
                    at = slice(start, start + TILE[0])
                    yield from work(queries[at], tiles(at), low[at], width[at], schema)

    return run


def _count(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("bin", pa.int64()), ("n", pa.int64())])

    def work(queries, tiles, low, width, schema):
        """Bins of the range from the top down, as far as k scores of this block reach."""
        counts = np.zeros((len(queries), BINS + 1), np.int64)
        for _ids, score, other in tiles:
            at = (score - low[:, None]) // width[:, None]
            at = np.where(other & (at >= 0), np.minimum(at, BINS), -1)
            row, _ = np.nonzero(at >= 0)
            counts += np.bincount(row * (BINS + 1) + at[at >= 0],
                                  minlength=counts.size).reshape(counts.shape)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        row, bins = np.nonzero((counts > 0) & (above < k))
        yield pa.record_batch([pa.array(queries[row]), pa.array(bins),
                               pa.array(counts[row, bins])], schema=schema)

    return _per_pair(work, schema)


def _select(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def work(queries, tiles, low, _width, schema):
        """Scores above the k-th value, and the first k ids of this block that equal it."""
        tied = np.zeros((len(queries), 1), np.int64)
        for ids, score, other in tiles:
            ties = other & (score == low[:, None])
            place = tied + ties.cumsum(axis=1)
            tied = place[:, -1:]
            row, col = np.nonzero((other & (score > low[:, None])) | (ties & (place <= k)))
            yield pa.record_batch([pa.array(queries[row]), pa.array(ids[col]),
                                   pa.array(score[row, col])], schema=schema)

    return _per_pair(work, schema)


def _ranged(key: tuple[pa.Scalar, ...], rows: pa.Table, ranges: pa.Table) -> pa.Table:
    """A block of queries with the low end and bin width of each query's search range."""
    ids = np.frombuffer(rows.column("q_ids")[0].as_py(), np.int64)
    ranges = ranges.sort_by("query_id")
    at = np.searchsorted(ranges.column("query_id").to_numpy(), ids)
    for name, source in (("lows", "low"), ("widths", "width")):
        values = ranges.column(source).to_numpy()[at]
        rows = rows.append_column(name, pa.array([values.tobytes()], pa.binary()))
    return rows


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, exactly.

    Both tables have columns ``id`` (BIGINT) and ``vector`` (ARRAY<BIGINT>).  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank by the
    smaller id, and a query with fewer than ``k`` candidates gets them all.  A row is no
    candidate for a query of its own id.  Rows with a null id, vector or component take no
    part, and neither do empty vectors; vectors of unlike lengths do not meet.  A repeated
    query id is searched once; repeated candidates are each ranked.

    Each pass moves blocks of vectors, at most ``k`` bins per query and block, and at the
    end at most ``k`` ties per query and block, so no query's scores ever meet in one place.
    The candidates travel once for every block of queries, of which there is one for each
    ``BLOCK_VALUES`` components: 131,072 queries of 64 dimensions.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select("id", "vector").where("id is not null and size(vector) > 0")
        return df.where(~F.exists("vector", lambda x: x.isNull())).withColumn("dim",
                                                                              F.size("vector"))

    vectors = usable(vectors)
    queries = saved(usable(queries).dropDuplicates(["id"]), "top-scores")
    size = vectors.agg(F.count("*"), F.max("dim")).first()
    c_blocks = _block_count(size[0], size[1] or 1, SPREAD)
    size = queries.agg(F.count("*"), F.max("dim")).first()
    q_blocks = _block_count(size[0], size[1] or 1)
    candidates = saved(_blocks(vectors, c_blocks), "top-scores")
    packed = saved(_blocks(queries, q_blocks).select(
        "dim", F.col("block").alias("q_block"), F.col("ids").alias("q_ids"),
        F.col("vectors").alias("q_vectors")), "top-scores")

    def pairs(state: DataFrame) -> DataFrame:
        """Each block of queries, with its search ranges, beside each block of candidates."""
        ranged = (packed.groupBy("dim", "q_block").cogroup(state.groupBy("dim", "q_block"))
                  .applyInArrow(_ranged, "dim int, q_block int, q_ids binary, q_vectors binary, "
                                         "lows binary, widths binary"))
        facing = ranged.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))))
        return candidates.withColumn(
            "q_block", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))
        ).join(facing, ["dim", "q_block", "block"])

    # no inner product exceeds the product of both lengths, so the first range holds them all
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    longest = vectors.groupBy("dim").agg(F.max(norm).alias("longest"))
    reach = F.ceil(norm * F.col("longest") * 1.000001).cast("long") + 1
    state = saved(queries.join(longest, "dim").select(
        "dim", _block_of("id", q_blocks).alias("q_block"), F.col("id").alias("query_id"),
        (-reach).alias("low"), F.ceil((2 * reach + 1) / BINS).cast("long").alias("width")),
        "top-scores")

    down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    while not state.where("width > 0").isEmpty():
        bins = (pairs(state).mapInArrow(_count(k), "query_id long, bin long, n long")
                .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))
        reached = (bins.withColumn("total", F.sum("n").over(down)).where(f"total >= {k}")
                   .groupBy("query_id").agg(F.max("bin").alias("bin")))
        narrowed = F.when(F.col("bin").isNull() | (F.col("width") <= 1), 0)
        state = saved(state.join(reached, "query_id", "left").select(
            "dim", "q_block", "query_id",
            (F.col("low") + F.coalesce("bin", F.lit(0)) * F.greatest("width", F.lit(1)))
            .alias("low"),
            narrowed.otherwise(F.ceil(F.col("width") / BINS)).cast("long").alias("width")),
            "top-scores")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs(state).mapInArrow(_select(k), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}")
            .select("query_id", "rank", "vec_id", "score"))
