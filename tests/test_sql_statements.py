"""Each table job that has a SQL statement of its result gives the same rows as that
statement run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from result_rows import rows_of
from tabflow.plans import sql
from tabflow.plans import table_jobs as jobs

TABLES = ["voyagers", "holdout_scores", "request_log", "inference_requests", "forest_grid",
          "model_features", "roster_lines"]


def duckdb_rows(tables_dir: str, statement: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(statement)
    cols = [d[0] for d in rel.description]
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_statement(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    cols, expected = duckdb_rows(tables_dir, sql.statement(name))
    result = getattr(jobs, name)(spark, tables_dir)
    assert result.columns == cols
    got = [r.asDict() for r in result.collect()]
    assert rows_of(got, cols) == rows_of(expected, cols)
