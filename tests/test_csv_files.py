"""CSV files at a path: line numbers of split files, inferred types, exact round trips.

All records are made up for the test.
"""

from __future__ import annotations

import pytest

from tabflow.sources.csv_import import import_csv
from tabflow.sources.csv_io import load_labelled_splits, read_csv, write_csv


def test_types_are_inferred_from_all_values(spark, tmp_path):
    header = "Id,whole,big,part,flag,Name,none,mixed"
    (tmp_path / "a.csv").write_text(header + '\n1, 5,9223372036854775808,1,TRUE,NA,,1\r\n'
                                             '2,+7,1,.5e3,false,"x, ""y""",null,true\n')
    (tmp_path / "b.csv").write_text(header.upper() + "\n\n3,n/a,2,-inf,nan,5d,None,x\n4,too,few\n5,,,,,,,\n")
    table = import_csv(spark, str(tmp_path))
    assert [tuple(r) for r in table.columns.orderBy("position").collect()] == [
        (1, "id", "BIGINT", 4, 0), (2, "whole", "BIGINT", 2, 2), (3, "big", "DOUBLE", 3, 1),
        (4, "part", "DOUBLE", 3, 1), (5, "flag", "BOOLEAN", 2, 2), (6, "name", "STRING", 2, 2),
        (7, "none", "DOUBLE", 0, 4), (8, "mixed", "STRING", 3, 1)]
    rows = {r["id"]: tuple(r)[1:] for r in table.rows.collect()}
    assert rows == {1: (5, 2.0 ** 63, 1.0, True, None, None, "1"), 2: (7, 1.0, 500.0, False, 'x, "y"', None, "true"),
                    3: (None, 2.0, float("-inf"), None, "5d", None, "x"), 5: (None,) * 7}
    assert [tuple(r) for r in table.quarantine.collect()] == [("b.csv", 4, "4,too,few", "wrong_field_count")]


def test_missing_and_empty_folders_are_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no-such-folder"):
        import_csv(spark, "/no-such-folder")
    (tmp_path / "a.csv").write_text("\n\n")
    with pytest.raises(ValueError, match="header"):
        import_csv(spark, str(tmp_path))


def test_written_csv_reads_back_unchanged(spark, tmp_path):
    rows = [(1, "", 0.1), (1, "", 0.1), (2, None, None), (3, 'a,"b"\nc\r', 1e-300), (4, " é ", float("nan")),
            (5, "x" * 100_000, -0.0), (None, '""', 3.0), (7, "\\", 1.0)]
    schema, path = "id BIGINT, name STRING, fare DOUBLE", str(tmp_path / "out")
    for _ in range(2):
        write_csv(spark.createDataFrame(rows, schema), path)
    got = [tuple(r) for r in read_csv(spark, path, schema).collect()]
    want = [(i, n, None if f != f else f) for i, n, f in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_splits_keep_every_feature_value(spark, tmp_path):
    schema = "id BIGINT, a DOUBLE, A DOUBLE, survived INT"
    rows = [(1, 0.1, None, 0), (2, -1e-17, 2.0, 1), (3, 1 / 3, 5e300, 1)]
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "train"))
        write_csv(spark.createDataFrame(rows[:1], schema), str(tmp_path / "test"))
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    got = load_labelled_splits(spark, str(tmp_path / "train"), str(tmp_path / "test"), "id", "survived")
    assert sorted((r["id"], r["split"], r["survived"], r["features"]["a"], r["features"]["A"])
                  for r in got.collect()) == sorted([*((i, "train", y, a, b) for i, a, b, y in rows),
                                                     (1, "test", 0, 0.1, None)])
    with pytest.raises(ValueError, match="label"):
        load_labelled_splits(spark, str(tmp_path / "train"), str(tmp_path / "test"), "id", "label")
