"""Cleaning steps against pandas and hand-built rows."""

from __future__ import annotations



from tabflow.operators import clean
from tabflow.plans import table_jobs as jobs


def test_drop_duplicates_treats_nan_and_null_as_equal(spark):
    # Made-up rows: two exact copies holding NaN and NULL, and equal details under a new key.
    rows = [(1, float("nan"), None, "a"), (1, float("nan"), None, "a"),
            (2, float("nan"), None, "a"), (3, 1.0, "x", "A")]
    df = spark.createDataFrame(rows, "k BIGINT, v DOUBLE, s STRING, t STRING")
    out = clean.drop_duplicates(df)
    assert out.count() == 3
    assert sorted(r.k for r in out.collect()) == [1, 2, 3]


def test_drop_duplicates_job_matches_pandas(spark, odd_dir):
    raw = jobs.voyagers(spark, odd_dir).toPandas()
    expected = len(raw.drop_duplicates())
    assert jobs.drop_duplicates(spark, odd_dir).count() == expected


def test_impute_median_is_exact(spark, odd_dir):
    raw = jobs.deduplicated_voyagers(spark, odd_dir).toPandas()
    out = jobs.impute_median(spark, odd_dir).toPandas()
    for c in ("age", "fare"):
        med = raw[c].median()
        assert out[c].isna().sum() == 0
        filled = out.loc[raw[c].isna().values, c] if len(out) == len(raw) else None
        if filled is not None and len(filled):
            assert filled.round(9).eq(round(med, 9)).all()


def test_impute_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([(1, "S"), (2, "C"), (3, None), (4, "C"), (5, "S")],
                               "k INT, port STRING")
    out = {r.k: r.port for r in clean.impute_mode(df, ["port"]).collect()}
    assert out[3] == "C"


def test_drop_columns_ignores_absent(spark):
    df = spark.createDataFrame([(1, 2)], "a INT, b INT")
    assert clean.drop_columns(df, ["b", "nope"]).columns == ["a"]


def test_family_size_and_alone_flag_with_nulls(spark):
    df = spark.createDataFrame([(1, 0, 0), (2, 1, None), (3, 2, 1)], "k INT, s BIGINT, p BIGINT")
    fam = clean.derive_family_size(df, ["s", "p"], "fam")
    flag = clean.derive_alone_flag(fam, "fam", "alone")
    got = {r.k: (r.fam, r.alone) for r in flag.collect()}
    assert got == {1: (1, 1), 2: (None, 0), 3: (4, 0)}


def test_select_numeric_keeps_key_and_label(spark, small_dir):
    cols = jobs.select_numeric(spark, small_dir).columns
    assert cols == ["passenger_id", "survived", "pclass", "age", "sibsp", "parch", "fare"]


def test_attach_label_keeps_every_feature_row(spark, odd_dir):
    raw = jobs.voyagers(spark, odd_dir)
    out = jobs.attach_label(spark, odd_dir)
    assert out.count() == raw.count()
    assert out.where("survived IS NULL").count() == 0
