"""The exploratory profile against pandas and numpy, over a small table with odd rows."""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pytest

from tabflow.operators import profile
from tabflow.operators.features import fit_columns
from tabflow.plans import table_jobs as jobs

NUMERIC = ["passenger_id", "survived", "pclass", "age", "sibsp", "parch", "fare"]
SHAPES = ["age", "fare", "sibsp", "parch"]


@pytest.fixture(scope="module")
def people(odd_dir) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(odd_dir, "voyagers.parquet"))


def by_column(frame):
    return {r["column_name"]: r for r in frame.collect()}


def test_shape_and_preview(spark, odd_dir, people):
    info = by_column(jobs.table_info(spark, odd_dir))
    assert {c: r["non_null"] for c, r in info.items()} == people.notna().sum().to_dict()
    assert {(r["n_rows"], r["n_columns"]) for r in info.values()} == {people.shape}
    head = jobs.head_preview(spark, odd_dir).orderBy("row_no").collect()
    assert [r["passenger_id"] for r in head] == sorted(people.passenger_id)[:5]


def test_numeric_summaries(spark, odd_dir, people):
    got = by_column(jobs.describe_numeric(spark, odd_dir))
    want = people[NUMERIC].astype(float).describe()
    for c in NUMERIC:
        found = [got[c][k] for k in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")]
        assert np.allclose(found, want[c].values, rtol=1e-9)
    corr = people[NUMERIC].astype(float).corr()
    for r in jobs.correlation_matrix(spark, odd_dir).collect():
        assert np.isclose(r["corr"], corr.loc[r["col_a"], r["col_b"]], atol=1e-9)


def test_text_summaries(spark, odd_dir, people):
    got = by_column(jobs.describe_categorical(spark, odd_dir))
    for c in ("name", "sex", "ticket", "cabin", "embarked"):
        counts = people[c].value_counts()
        top = min(counts.index[counts == counts.max()])
        assert tuple(got[c])[1:] == (counts.sum(), len(counts), top, counts.max())
    cross = {(r["column_name"], r["value"], r["survived"]): r["n"]
             for r in jobs.crosstab_by_label(spark, odd_dir).collect()}
    want = people.groupby(["sex", "survived"]).size()
    assert {k[1:]: n for k, n in cross.items() if k[0] == "sex"} == want.to_dict()


def test_histograms_and_densities(spark, odd_dir, people):
    bins = jobs.histogram(spark, odd_dir).toPandas()
    points = jobs.kde(spark, odd_dir).toPandas()
    for c in SHAPES:
        x = people[c].dropna().astype(float).values
        own = bins[bins.column_name == c].sort_values("bin")
        edges = np.append(own.lo.values, own.hi.values[-1])
        assert own.n.sum() == len(x)
        assert np.abs(own.n.values - np.histogram(x, np.linspace(x.min(), x.max(), len(edges)))[0]
                      ).sum() <= 0.01 * len(x)
        curve = points[points.column_name == c].sort_values("point")
        h = x.std(ddof=1) * len(x) ** -0.2
        want = np.exp(-((curve.x.values[:, None] - x) / h) ** 2 / 2).sum(1) / (
            len(x) * h * np.sqrt(2 * np.pi))
        assert np.allclose(curve.density, want, rtol=1e-6, atol=1e-12)


def test_whole_profile_equals_its_parts(spark, odd_dir):
    """The profile shares one pass between its sections, each of which can also run alone."""
    found = {}
    for r in jobs.profile_table(spark, odd_dir).collect():
        found.setdefault(r["section"], []).append(json.loads(r["record"]))
    for name in ("table_info", "describe_numeric", "null_counts", "duplicate_count",
                 "correlation_matrix", "kde", "histogram"):
        part = [json.loads(r) for r in getattr(jobs, name)(spark, odd_dir).toJSON().collect()]
        whole = pd.DataFrame(found.pop(name))
        keys = [c for c in ("column_name", "col_a", "col_b", "point", "bin") if c in whole]
        both = [x.sort_values(keys, ignore_index=True) if keys else x
                for x in (whole, pd.DataFrame(part))]
        pd.testing.assert_frame_equal(*both, rtol=1e-9)
    assert set(found) == {"describe_categorical", "value_counts", "crosstab_by_label", "head"}


def test_duplicates_and_gaps(spark, odd_dir, people):
    row = jobs.duplicate_count(spark, odd_dir).first()
    assert tuple(row) == (len(people), len(people.drop_duplicates()), people.duplicated().sum())
    missing = [(r["column_name"], r["missing"])
               for r in jobs.null_counts(spark, odd_dir).orderBy("order_no").collect()]
    want = people.isna().sum()
    assert missing == sorted(want.items(), key=lambda t: (-t[1], list(want.index).index(t[0])))


def test_profile_of_an_empty_table(spark):
    none = spark.createDataFrame([], "x double, y long, word string")
    assert tuple(profile.duplicate_count(none).first()) == (0, 0, 0)
    assert {r["corr"] for r in profile.correlation_matrix(none).collect()} == {None}
    assert {(r["count"], r["mean"], r["q50"]) for r in profile.describe_numeric(none).collect()} == {
        (0, None, None)}


def test_approximate_quartiles_stay_within_their_error(spark, odd_dir, people):
    for r in jobs.approx_quartiles(spark, odd_dir).collect():
        x = people[r["column_name"]].dropna().values
        low, high = (x < r["value"]).mean(), (x <= r["value"]).mean()
        assert low - 0.002 <= r["p"] <= high + 0.002 and r["count"] == len(x)


def test_every_category_is_encoded(spark):
    rows = spark.range(10_001).selectExpr("cast(id as string) as port", "cast(id as double) as x")
    fitted = fit_columns(rows, ["x"], ["port"])
    assert len(fitted.feature_names()) == 10_002


def test_quality_by_group_adds_up(spark, small_dir):
    got = jobs.run_quality_by_group(spark, small_dir).toPandas()
    total = jobs.accuracy(spark, small_dir).toPandas().set_index("run_id")
    for (run, _), rows in got.groupby(["run_id", "column_name"]):
        assert rows.n.sum() == total.n[run]
        assert np.isclose((rows.n * rows.accuracy).sum() / rows.n.sum(), total.accuracy[run])
