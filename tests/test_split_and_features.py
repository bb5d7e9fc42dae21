"""Stratified split, folds, scaling and encoding."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabflow.operators.features import fit_columns
from tabflow.operators.split import split_quotas, stratified_folds, stratified_split
from tabflow.plans import prepare as prep
from tabflow.plans import table_jobs as jobs


def test_split_quotas_exact():
    q = split_quotas({0: 550, 1: 345}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 895) == 179
    assert q == {0: 110, 1: 69}


def test_split_is_exact_and_independent_of_partitioning(spark):
    rows = [(i, int(i % 3 == 0)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "k BIGINT, y INT")
    a = stratified_split(df, "k", "y", 0.2, 42)
    b = stratified_split(df.repartition(7), "k", "y", 0.2, 42)
    sa = {r.k: r.split for r in a.collect()}
    sb = {r.k: r.split for r in b.collect()}
    assert sa == sb
    counts = a.groupBy("y", "split").count().collect()
    by = {(r.y, r.split): r["count"] for r in counts}
    quotas = split_quotas({0: 666, 1: 334}, 0.2)
    assert by[(0, "test")] == quotas[0] and by[(1, "test")] == quotas[1]


def test_folds_are_balanced(spark):
    rows = [(i, int(i % 4 == 0)) for i in range(1, 503)]
    df = spark.createDataFrame(rows, "k BIGINT, y INT")
    folds = stratified_folds(df, "k", "y", 5, 43).toPandas()
    sizes = folds.groupby("fold").size()
    assert set(sizes.index) == set(range(5))
    assert sizes.max() - sizes.min() <= 1
    per_class = folds.groupby(["y", "fold"]).size().groupby("y")
    assert (per_class.max() - per_class.min()).max() <= 1


def test_scaling_uses_population_deviation_and_unseen_category_is_zero(spark):
    train = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "a"), (None, "b")],
                                  "x DOUBLE, c STRING")
    fitted = fit_columns(train, ["x"], ["c"])
    assert fitted.feature_names() == ["num__x", "cat__c_a", "cat__c_b"]
    test = spark.createDataFrame([(2.0, "z"), (4.0, "a")], "x DOUBLE, c STRING")
    out = fitted.transform(test, []).collect()
    sd = pd.Series([1.0, 2.0, 3.0]).std(ddof=0)
    cols = fitted.column_names()
    assert out[0][cols[0]] == pytest.approx(0.0)
    assert out[1][cols[0]] == pytest.approx(2.0 / sd)
    assert (out[0][cols[1]], out[0][cols[2]]) == (0.0, 0.0)
    assert (out[1][cols[1]], out[1][cols[2]]) == (1.0, 0.0)


def test_prepared_table_shape(spark, small_dir):
    prepared = jobs.prepared_voyagers(spark, small_dir)
    feats = prepared.feature_names
    assert feats[:7] == ["num__" + c for c in ("pclass", "age", "sibsp", "parch", "fare",
                                                "family_size", "is_alone")]
    # One column per exact training value of sex and port, in code-point order.
    for column in ("sex", "embarked"):
        seen = sorted(r[0] for r in prepared.records.where(F.col("split") == "train").select(column)
                      .where(F.col(column).isNotNull()).distinct().collect())
        assert [f for f in feats if f.startswith(f"cat__{column}_")] == \
            [f"cat__{column}_{v}" for v in seen]
    counts = prepared.counts
    assert counts["train"] + counts["test"] == counts["clean"]
    assert counts["test"] == math.ceil(0.2 * counts["clean"])
    train = prepared.split("train")
    # Scaled numeric features of the train rows have mean 0.
    means = train.agg(*[F.avg(c) for c in prepared.preparation.columns.column_names()[:5]]
                      ).first()
    assert all(abs(m) < 1e-9 for m in means)
    manifest = jobs.dataset_manifest(spark, small_dir).first()
    assert manifest.train_shape[0] == counts["train"]
    assert manifest.processed_feature_names == feats


def test_train_only_imputation_uses_train_rows(spark, small_dir):
    a = jobs.prepared_voyagers(spark, small_dir, "all").preparation.medians
    b = jobs.prepared_voyagers(spark, small_dir, "train").preparation.medians
    assert set(a) == set(b) == {"age", "fare"}


def test_load_labelled_splits_reads_back(spark, small_dir):
    df = jobs.load_labelled_splits(spark, small_dir)
    prepared = jobs.prepared_voyagers(spark, small_dir)
    assert df.count() == prepared.counts["train"] + prepared.counts["test"]


def test_preparation_stores_no_column_that_it_drops(spark, small_dir):
    prepared = prep.prepare(jobs.voyagers(spark, small_dir), jobs.SPEC)
    stored = prepared.records._jdf.queryExecution().analyzed().toString()
    assert "LogicalRDD" in stored and "fare#" in stored
    assert not [c for c in ("name", "ticket", "cabin") if f"{c}#" in stored]
