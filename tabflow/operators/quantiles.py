"""Exact and approximate quantiles that scale past one task.

``F.median`` and ``F.percentile`` keep every distinct value of a group in one
aggregation buffer, which does not survive a high-cardinality column on a large
table.  ``exact_quantiles`` finds the exact order statistics by repeated bucket
counting instead: each pass counts the values of the current bracket in a fixed
number of equal-width buckets (a small aggregate with map-side combine), and
narrows the bracket to the bucket that holds the wanted rank.  Interpolated
quantiles at position p·(n - 1) then follow from the two neighbouring order
statistics, the way pandas and NumPy compute them.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import nan_to_null


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, x) for every present value; NaN counts as missing."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("x"))
        for c in columns])).alias("v")).select("v.column_name", "v.x")
    return stacked.where(F.col("x").isNotNull())


def column_stats(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Count, min and max of the present values of each column, in one pass."""
    aggs = []
    for c in columns:
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(x).alias(f"n_{c}"), F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    return {c: {"count": row[f"n_{c}"], "min": row[f"lo_{c}"], "max": row[f"hi_{c}"]}
            for c in columns}


def order_statistics(df: DataFrame, wanted: dict[str, set[int]], stats: dict[str, dict],
                     buckets: int = 65536) -> dict[tuple[str, int], float]:
    """The k-th smallest present value (0-based) of each column for each wanted k."""
    targets = {}
    for col, ranks in wanted.items():
        st = stats[col]
        for k in ranks:
            if not 0 <= k < st["count"]:
                raise ValueError(f"rank {k} outside 0..{st['count'] - 1} for {col}")
            targets[(col, k)] = {"lo": st["min"], "hi": st["max"], "below": 0}
    result = {t: s["lo"] for t, s in targets.items() if s["lo"] == s["hi"]}
    open_targets = {t: s for t, s in targets.items() if t not in result}
    if not open_targets:
        return result
    needed = sorted({c for c, _ in open_targets})
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in needed]).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        # The smallest and the largest value of a bracket never share a bucket, so every
        # pass narrows each bracket and the search ends.
        while open_targets:
            ids = list(open_targets)
            # Targets of one pass share a bracket when they share a column, so each
            # distinct (column, lo, hi) bracket is counted once.
            brackets = sorted({(c, open_targets[(c, k)]["lo"], open_targets[(c, k)]["hi"])
                               for c, k in ids})
            entries = []
            for bid, (c, lo, hi) in enumerate(brackets):
                x = F.col(c)
                half_span = float(hi) * 0.5 - float(lo) * 0.5
                b = (F.least(F.floor((x * 0.5 - float(lo) * 0.5) / half_span * buckets),
                             F.lit(buckets - 1)).cast("int") if half_span
                     else (x > F.lit(float(lo))).cast("int"))
                inside = (x >= F.lit(float(lo))) & (x <= F.lit(float(hi)))
                entries.append(F.when(inside, F.struct(F.lit(bid).alias("bid"), b.alias("b"),
                                                       x.alias("x"))))
            exploded = values.select(F.explode(F.array(*entries)).alias("e")).where(
                F.col("e").isNotNull())
            counts = exploded.groupBy("e.bid", "e.b").agg(
                F.count(F.lit(1)).alias("n"), F.min("e.x").alias("mn"), F.max("e.x").alias("mx"))
            upto = F.sum("n").over(Window.partitionBy("bid").orderBy("b"))
            wanted_ranks = df.sparkSession.createDataFrame(
                [(i, brackets.index((c, open_targets[(c, k)]["lo"], open_targets[(c, k)]["hi"])),
                  k - open_targets[(c, k)]["below"]) for i, (c, k) in enumerate(ids)],
                "target INT, bid INT, rank BIGINT")
            # one row per wanted rank: the bucket that holds it
            holding = (counts.withColumn("upto", upto).join(wanted_ranks, "bid")
                       .where("upto - n <= rank and rank < upto")
                       .select("target", "mn", "mx", F.expr("upto - n").alias("before")).collect())
            if len(holding) < len(ids):
                raise RuntimeError("a wanted rank was not found; did the input change?")
            for r in holding:
                target = ids[r["target"]]
                state = open_targets[target]
                state.update(lo=r["mn"], hi=r["mx"], below=state["below"] + r["before"])
                if state["lo"] == state["hi"]:
                    result[target] = state["lo"]
                    del open_targets[target]
    finally:
        values.unpersist()
    return result


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    stats: dict[str, dict] | None = None) -> dict[str, dict]:
    """Interpolated quantiles at position p·(n - 1) of each column's sorted present values.

    Returns ``{column: {"count", "min", "max", p: value, ...}}``; a column with no
    value has ``None`` for every quantile.
    """
    stats = stats or column_stats(df, columns)
    wanted: dict[str, set[int]] = {}
    for c in columns:
        n = stats[c]["count"]
        if n:
            for p in probs:
                pos = p * (n - 1)
                wanted.setdefault(c, set()).update({math.floor(pos), math.ceil(pos)})
    found = order_statistics(df, wanted, stats) if wanted else {}
    out = {}
    for c in columns:
        st = dict(stats[c])
        n = st["count"]
        for p in probs:
            if not n:
                st[p] = None
                continue
            pos = p * (n - 1)
            lo_k, hi_k = math.floor(pos), math.ceil(pos)
            lo_v, hi_v = found[(c, lo_k)], found[(c, hi_k)]
            st[p] = lo_v if lo_k == hi_k else lo_v + (hi_v - lo_v) * (pos - lo_k)
        out[c] = st
    return out


def approx_quartiles(df: DataFrame, columns: list[str], probs=(0.25, 0.5, 0.75),
                     relative_error: float = 0.001) -> DataFrame:
    """Quantiles from Spark's mergeable sketch, for tables too big for an exact pass.

    Each value is a present value of the column whose rank lies within
    ``relative_error · count`` of ``p · count``; the count is exact.
    """
    accuracy = int(math.ceil(1.0 / relative_error))
    long = _long_values(df, columns)
    per_col = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("x", list(probs), accuracy).alias("qs"))
    return (per_col.select("column_name", "count", F.posexplode("qs").alias("i", "value"))
            .select("column_name",
                    F.element_at(F.array(*[F.lit(float(p)) for p in probs]),
                                 F.col("i") + 1).alias("p"),
                    F.col("count").cast("long").alias("count"), "value"))
