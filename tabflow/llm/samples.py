"""Bounded samples of large tables, the same ones in every run."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, by: str, most: int, expected: int) -> pa.Table:
    """The ``most`` rows with the smallest hash of column ``by``, or all if there are fewer.

    Ties are ordered by all columns, and repeated rows count each.  ``expected`` is about how
    many rows there are: it sets the hash below which rows are fetched, so little more than the
    sample leaves the tasks, however many there are.  If the guess was too high, the limit is
    raised until there are enough.  Copies are counted where they lie and travel as one row.
    """
    share = 1.2 * most / max(expected, 1)
    hashed = rows.select(F.xxhash64(by).alias("_hash"), *rows.columns)
    while True:
        below = hashed if share >= 1 else hashed.where(
            F.col("_hash") < int(-2**63 + share * 2**64))
        found = below.groupBy(*hashed.columns).agg(F.count("*").alias("_copies")).toArrow()
        copies = found.column("_copies").to_numpy()
        if share >= 1 or copies.sum() >= most:
            break
        share *= 4
    order = pc.sort_indices(found, [(c, "ascending") for c in hashed.columns]).to_numpy()
    return found.select(rows.columns).take(np.repeat(order, np.minimum(copies[order], most))[:most])
