"""Bounded samples against a plain sort of the whole table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabflow.llm.samples import hashed_sample


@pytest.mark.parametrize("expected", [0, 3000, 10**7])
def test_sample_equals_a_plain_sort(spark, expected):
    """A third of the rows are copies of one, and the expected number may be far off."""
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("same")).otherwise(F.col("id").cast("string"))
        .alias("word"), (F.col("id") % 2).alias("part"))
    for most in (1, 700, 5000):
        want = rows.orderBy(F.xxhash64("word"), "word", "part").limit(most).collect()
        got = hashed_sample(rows, "word", most, expected).to_pylist()
        assert [tuple(r.values()) for r in got] == [tuple(r) for r in want]


def test_sample_of_an_empty_table(spark):
    assert hashed_sample(spark.createDataFrame([], "word string"), "word", 5, 0).num_rows == 0
