"""Importing CSV files whose columns and types nobody has written down.

The first line of a file names its columns.  All files of a folder have the same columns.  Each
column gets the narrowest type that all its values have, after the usual tokens for missing values
are set to null, so the table comes out as if its schema had been given.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.session import new_output_dir
from tabflow.sources.roster import parsed, read_lines, scan_lines, split_scan, without_return


@dataclass
class ImportedTable:
    rows: DataFrame            # typed columns, named as in the header in lower case
    columns: DataFrame         # position, column_name, type, present, missing
    quarantine: DataFrame      # file_name, line_no, line, reason


def header_names(lines: DataFrame) -> list[str]:
    """Lower-case column names from the first line that is not blank."""
    text = without_return(F.col("line"))
    first = lines.where(text != "").agg(F.min_by(text, F.struct("file_name", "line_no"))).first()[0]
    if first is None:
        raise ValueError("no header line in the CSV files")
    names = [name.lower() for name in next(csv.reader([first]))]
    if len(set(names)) < len(names):
        raise ValueError(f"the header repeats a column name: {names}")
    return names


def type_tests(value: Column) -> dict[str, Column]:
    """Whether a text is a value of each type, the narrowest type first."""
    return {"BIGINT": value.rlike(r"^\s*[+-]?[0-9]+\s*$") & value.try_cast("bigint").isNotNull(),
            "DOUBLE": parsed(value, T.DoubleType()).isNotNull(),
            "BOOLEAN": F.lower(value).isin("true", "false")}


def infer_types(rows: DataFrame) -> list[tuple[str, int]]:
    """Type and number of present values of every text column, found in one pass.

    A column without any value is DOUBLE, one that fits no narrower type STRING.
    """
    places = range(len(rows.columns))
    tests = [F.bool_and(F.when(F.col(rows.columns[k]).isNotNull(), test)).alias(f"{kind}{k}") for k in places
             for kind, test in type_tests(F.col(rows.columns[k])).items()]
    found = rows.agg(*[F.count(F.col(c)).alias(f"n{k}") for k, c in enumerate(rows.columns)], *tests).first()
    return [("DOUBLE" if not found[f"n{k}"] else
             next((t for t in ("BIGINT", "DOUBLE", "BOOLEAN") if found[f"{t}{k}"]), "STRING"), found[f"n{k}"])
            for k in places]


def import_csv(spark: SparkSession, path: str) -> ImportedTable:
    """Load the CSV files in the folder ``path`` into one typed table.

    Lines whose number of fields differs from the header's go to quarantine.  Table and quarantine are
    written to a new output folder.
    """
    lines, out = read_lines(spark, path), new_output_dir(spark, "csv-import")
    names = header_names(lines)
    fields = [f"c{k}" for k in range(len(names))]
    scan_lines(lines, T.StructType([T.StructField(n, T.StringType()) for n in names])).write.parquet(
        f"{out}/scanned")
    scanned = split_scan(spark.read.parquet(f"{out}/scanned"))
    texts = scanned.rows.drop("file_name", "line_no").toDF(*fields)
    types = infer_types(texts)
    texts.select(*[F.trim(c).cast(kind).alias(name) if kind != "STRING" else F.col(c).alias(name)
                   for c, name, (kind, _) in zip(fields, names, types)]).write.parquet(f"{out}/rows")
    scanned.quarantine.write.parquet(f"{out}/quarantine")
    total = spark.read.parquet(f"{out}/rows").count()
    columns = spark.createDataFrame(
        [(k, name, kind, present, total - present)
         for k, (name, (kind, present)) in enumerate(zip(names, types), 1)],
        "position INT, column_name STRING, type STRING, present BIGINT, missing BIGINT")
    return ImportedTable(spark.read.parquet(f"{out}/rows"), columns, spark.read.parquet(f"{out}/quarantine"))
