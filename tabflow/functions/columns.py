"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; Spark counts NaN as a value in count, avg and median."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, keeping names and order."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def present(col: Column | str) -> Column:
    """True when a value is neither NULL nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def null_safe_flag(col: Column | str, value) -> Column:
    """1 when the column equals the value, 0 otherwise, including for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.eqNullSafe(F.lit(value)).cast("int")


def is_finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def hash_rank_key(seed: int, key: Column | str) -> Column:
    """Lower-case hex MD5 of '<seed>:<key>'; a seeded order that needs no row order."""
    c = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def hex_bucket(hash_hex: Column, digits: int) -> Column:
    """The leading hex digits of a hash as an integer bucket, in hash order."""
    return F.conv(F.substring(hash_hex, 1, digits), 16, 10).cast("long")
