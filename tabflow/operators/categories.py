"""Categorical columns with any number of values.

One column for each category suits sex or port, but not tickets, of which a large table has
millions.  Here the categories of a column are numbered in order, in a table of their own, and a
record carries the binary digits of its category's number.  Every category keeps a code that no
other has, a forest can tell any of them apart with a few splits, and a million categories take
twenty columns.  As numbers follow the order of the texts, the first digits part whole ranges, such
as decks or ticket series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.ranking import numbered


def number_categories(train: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name``, ``category``, ``number`` (from 1) and ``size`` for all non-null values of columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category"))
                                for c in columns])).alias("pair")
    found = train.select(pairs).select("pair.*").where("category IS NOT NULL").distinct()
    return numbered(found, "column_name", ["category"]).select(
        "column_name", "category", (F.col("position") + 1).alias("number"), "size")


def category_counts(categories: DataFrame, columns: list[str]) -> dict[str, int]:
    found = {r[0]: r[1] for r in categories.groupBy("column_name").count().collect()}
    return {c: found.get(c, 0) for c in columns}


def code_columns(counts: dict[str, int]) -> list[str]:
    """Names of the columns that hold the binary digits, for the given numbers of categories."""
    return [f"{c} bit {k}" for c, n in counts.items() for k in range(n.bit_length())]


def encode_categories(records: DataFrame, categories: DataFrame, counts: dict[str, int]) -> DataFrame:
    """Add the digits of each record's categories; null and values without a number have only zeros."""
    for c, n in counts.items():
        number = categories.where(F.col("column_name") == c).select(
            F.col("category").alias(c), F.col("number").alias(f"{c} number"))
        code = F.coalesce(F.col(f"{c} number"), F.lit(0))
        records = records.join(number, c, "left").withColumns({
            f"{c} bit {k}": F.shiftright(code, k).bitwiseAND(F.lit(1)).cast("double")
            for k in range(n.bit_length())}).drop(f"{c} number")
    return records
