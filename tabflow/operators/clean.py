"""Projections and cleaning steps of the preparation job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.columns import nan_to_null, nan_to_null_all, null_safe_flag
from tabflow.operators.quantiles import exact_quantiles


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep the columns of numeric type in table order; NaN becomes NULL."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return nan_to_null_all(df.select(*numeric))


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Drop the listed columns; names that are absent are ignored, names match exactly."""
    present = set(df.columns)
    return df.drop(*[c for c in columns if c in present])


def derive_family_size(df: DataFrame, parts, out: str) -> DataFrame:
    """out = sum of the parts + 1; NULL when any part is NULL."""
    total = F.lit(1)
    for p in parts:
        total = total + F.col(p)
    return df.withColumn(out, total.cast("long"))


def derive_alone_flag(df: DataFrame, family_col: str, out: str) -> DataFrame:
    """1 when the family size is exactly one, else 0, including for NULL."""
    return df.withColumn(out, null_safe_flag(family_col, 1))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column (NULL equals NULL).

    The aggregate combines copies map-side before the shuffle, so a key repeated
    across a third of the table costs no more than any other.
    """
    return df.dropDuplicates()


def medians(df: DataFrame, columns) -> dict[str, float | None]:
    """Exact interpolated median of each column's present values (NaN is missing)."""
    q = exact_quantiles(df, list(columns), [0.5])
    return {c: q[c][0.5] for c in columns}


def impute_values(df: DataFrame, values: dict) -> DataFrame:
    """Fill NULL (and NaN) in each column with a fixed value; a None value leaves it NULL."""
    out = []
    for f in df.schema.fields:
        if f.name in values and values[f.name] is not None:
            base = nan_to_null(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) \
                else F.col(f.name)
            out.append(F.coalesce(base, F.lit(values[f.name]).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def impute_median(df: DataFrame, columns) -> DataFrame:
    return impute_values(df, medians(df, columns))


def modes(df: DataFrame, columns) -> dict[str, str | None]:
    """Commonest non-null value of each column; ties go to the smallest value.

    One grouped count per column (combined map-side), then a global ``min_by`` over
    ``(-count, value)``, so only one row per distinct value ever moves.
    """
    out = {}
    for c in columns:
        counted = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        row = counted.agg(F.min_by(F.col(c), F.struct(-F.col("n"), F.col(c))).alias("m")).first()
        out[c] = row["m"]
    return out


def impute_mode(df: DataFrame, columns) -> DataFrame:
    return impute_values(df, modes(df, columns))
