"""Intermediate tables in the session's shared folder, and small column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.session import new_output_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs one task's work and not the whole lineage.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold number of a document: the checksum of its id's decimal text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that the table does not have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name
