"""Results that several jobs of one session build on, computed once per session.

The prepared passenger table, the fitted forests and the grid search are each
built the first time a job needs them and reused by later jobs of the same Spark
application, as long as the files of their tables stay the same.  ``clear()``
forgets them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import SparkSession

from tabflow.session import app_key

_MEMO: dict = {}


def memo(spark: SparkSession, key: tuple, build: Callable):
    k = (app_key(spark), *key)
    if k not in _MEMO:
        _MEMO[k] = build()
    return _MEMO[k]


def norm(path: str) -> str:
    return os.path.abspath(path) if "://" not in path and not path.startswith("file:") else path


def version(spark: SparkSession, tables_dir: str,
            tables: tuple[str, ...] = ("voyagers", "forest_grid", "model_features")) -> tuple:
    """The folder with number, size and time of its tables' files: new rows change it."""
    jvm, found = spark.sparkContext._jvm, [norm(tables_dir)]
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = list(fs.listStatus(path)) if fs.exists(path) else []
        found.append((len(files), sum(f.getLen() for f in files),
                      max((f.getModificationTime() for f in files), default=0)))
    return tuple(found)


def clear() -> None:
    _MEMO.clear()
