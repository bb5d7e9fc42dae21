"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.session import require_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; a missing table is an error naming its path."""
    path = require_path(spark, table_path(tables_dir, name), f"table {name!r}")
    return spark.read.parquet(path)
