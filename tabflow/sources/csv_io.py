"""CSV sinks and the reader of prepared splits.

Spark writes one CSV part file per task (no ``coalesce(1)``), with a header in each
part, quotes doubled inside quoted fields, an empty field for NULL and a quoted one for
an empty text.  Doubles
are written with the shortest text that parses back to the same value, so a round
trip keeps every bit.  Column names are written and read case-sensitively, since
prepared feature names may differ only in case.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.columns import nan_to_null_all
from tabflow.session import case_sensitive, require_path

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "",
               "encoding": "UTF-8", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# A reader takes both an empty field and a quoted empty one for the null text if that is empty.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0null\0", "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with the rows as CSV with a header line and no index column."""
    with case_sensitive(df.sparkSession):
        nan_to_null_all(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the CSV files under ``path``."""
    require_path(spark, path, "CSV folder")
    first = spark.read.option("pathGlobFilter", "*.csv").text(path).first()
    if first is None:
        raise ValueError(f"no CSV header under {path}")
    return next(csv.reader([first[0]]))


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back with the given types, by position."""
    require_path(spark, path, "CSV folder")
    return (spark.read.options(**READ_OPTIONS).option("mode", "FAILFAST")
            .option("enforceSchema", "true").option("pathGlobFilter", "*.csv")
            .schema(schema).csv(path))


def load_labelled_split(spark: SparkSession, path: str, key: str, label: str,
                        split_name: str) -> DataFrame:
    """Read one prepared split: the label is required, every column other than the key
    and the label is a double feature, returned as a name-to-value map."""
    names = csv_header(spark, path)
    if label not in names:
        raise ValueError(f"label column {label!r} missing from {path}")
    types = {key: "BIGINT", label: "INT"}
    positional = [f"_c{i}" for i in range(len(names))]
    schema = ", ".join(f"{p} {types.get(n, 'DOUBLE')}" for p, n in zip(positional, names))
    df = read_csv(spark, path, schema)
    feats = [(p, n) for p, n in zip(positional, names) if n not in (key, label)]
    fmap = F.map_from_arrays(F.array(*[F.lit(n) for _, n in feats]),
                             F.array(*[F.col(p) for p, _ in feats]))
    key_col = (F.col(positional[names.index(key)]) if key in names
               else F.lit(None).cast("bigint")).alias(key)
    return df.select(key_col, F.lit(split_name).alias("split"),
                     F.col(positional[names.index(label)]).alias(label), fmap.alias("features"))


def load_labelled_splits(spark: SparkSession, train_path: str, test_path: str, key: str,
                         label: str) -> DataFrame:
    """Both prepared splits as one table of (key, split, label, features)."""
    return load_labelled_split(spark, train_path, key, label, "train").unionByName(
        load_labelled_split(spark, test_path, key, label, "test"))
