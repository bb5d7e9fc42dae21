"""Seeded stratified train/test split and cross-validation folds.

``randomSplit`` and ``sampleBy`` give neither exact sizes nor stable membership.
Here a row's place is fixed by the MD5 of ``'<seed>:<key>'``: within each class
rows are ranked by that hash (then by key), and the lowest ranks of each class's
test quota form the test split.  The assignment depends only on keys, labels and
the seed, never on row order or partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import hash_rank_key, hex_bucket
from tabflow.operators.ranking import bucketed_row_number, hex_digits_for


def class_counts(df: DataFrame, label: str) -> dict:
    """Row count per label value; a NULL label is an error."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if None in counts:
        raise ValueError(f"label column {label!r} holds NULL values")
    return dict(sorted(counts.items()))


def split_quotas(counts: dict, test_share: float) -> dict:
    """Test rows per class: ceil(share · n) in all, train rows shared by largest remainder."""
    n = sum(counts.values())
    if n == 0:
        raise ValueError("cannot split an empty table")
    for c, m in counts.items():
        if m < 2:
            raise ValueError(f"class {c!r} has {m} row; each class needs at least two")
    n_test = math.ceil(test_share * n)
    n_train = n - n_test
    train = {c: (n_train * m) // n for c, m in counts.items()}
    leftover = n_train - sum(train.values())
    by_remainder = sorted(counts, key=lambda c: (-((n_train * counts[c]) % n), c))
    for c in by_remainder[:leftover]:
        train[c] += 1
    return {c: counts[c] - train[c] for c in counts}


def rank_within_class(df: DataFrame, key: str, label: str, seed: int, out_col: str,
                      counts: dict) -> DataFrame:
    """1-based rank of each row within its class by (MD5 of '<seed>:<key>', key)."""
    digits = hex_digits_for(max(counts.values()))
    hashed = df.withColumn("_h", hash_rank_key(seed, key)).withColumn(
        "_hb", hex_bucket(F.col("_h"), digits))
    ranked = bucketed_row_number(hashed, [label], "_hb", [F.col("_h"), F.col(key)], out_col)
    return ranked.drop("_h", "_hb")


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.2,
                     seed: int = 42, counts: dict | None = None) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``class_rank`` to every row."""
    counts = counts or class_counts(df, label)
    quotas = split_quotas(counts, test_share)
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    ranked = rank_within_class(df, key, label, seed, "class_rank", counts)
    is_test = F.col("class_rank") <= F.element_at(quota, F.col(label))
    return ranked.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def stratified_folds(train: DataFrame, key: str, label: str, k: int = 5, seed: int = 43,
                     counts: dict | None = None) -> DataFrame:
    """Add ``fold`` in 0..k-1: classes in ascending label, fold = (rows of earlier
    classes + rank - 1) mod k, so fold sizes within a class differ by at most one."""
    counts = counts or class_counts(train, label)
    offset, before = {}, 0
    for c in sorted(counts):
        offset[c] = before
        before += counts[c]
    offsets = F.create_map(*[x for c, o in offset.items() for x in (F.lit(c), F.lit(o))])
    ranked = rank_within_class(train, key, label, seed, "_fold_rank", counts)
    fold = (F.element_at(offsets, F.col(label)) + F.col("_fold_rank") - 1) % k
    return ranked.withColumn("fold", fold.cast("int")).drop("_fold_rank")
