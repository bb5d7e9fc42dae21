"""Saved forests on later records, drift, retraining, and columns with many categories."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tabflow.operators.categories import category_counts, code_columns, encode_categories, number_categories
from tabflow.operators.ranking import numbered
from tabflow.plans import table_jobs as jobs
from tabflow.plans.wide_forest import WideForest
from tabflow.session import read_text
from tabflow.spec import PASSENGER_SPEC as SPEC


def test_every_category_has_a_code_of_its_own(spark):
    values = [f"t{k}" for k in range(300)] + ["é", "é", " t1", "T1", ""]
    rows = [(k, v, None) for k, v in enumerate(values * 2)] + [(9999, None, None)]
    train = spark.createDataFrame(rows, "id long, ticket string, cabin string").repartition(7)
    found = number_categories(train, ["ticket", "cabin"])
    counts = category_counts(found, ["ticket", "cabin"])
    assert counts == {"ticket": len(values), "cabin": 0} and len(code_columns(counts)) == 9
    new = train.unionByName(spark.createDataFrame([(10000, "unseen", "unseen")], train.schema))
    coded = encode_categories(new, found, counts).toPandas().set_index("id")
    codes = {k: tuple(r) for k, r in coded[code_columns(counts)].iterrows()}
    assert len({codes[k] for k in range(len(values))}) == len(values)
    assert all(codes[k] == codes[k + len(values)] for k in range(len(values)))
    assert codes[9999] == codes[10000] == (0,) * 9 and all(sum(codes[k]) for k in range(len(values)))


def test_positions_follow_the_order_of_the_whole_group(spark):
    rng = np.random.default_rng(1)
    rows = [(str(g), int(v)) for g, v in zip(rng.choice(list("aaab"), 5000), rng.permutation(5000))]
    got = numbered(spark.createDataFrame(rows, "g string, v long").repartition(9), "g", ["v"]).toPandas()
    for _, group in got.groupby("g"):
        group = group.sort_values("v")
        assert list(group.position) == list(range(len(group))) and set(group["size"]) == {len(group)}


def test_wide_forest_scores_new_records(spark, small_dir):
    r = jobs.train_wide_categories(spark, small_dir).first()
    train = jobs.prepare_training_set(spark, small_dir).where("split = 'train'").join(
        jobs.deduplicated_voyagers(spark, small_dir).select("passenger_id", "ticket", "cabin"), "passenger_id")
    counts = train.agg(F.countDistinct("ticket"), F.countDistinct("cabin"), F.count("*")).first()
    assert (r["ticket_categories"], r["cabin_categories"], r["n_train"]) == tuple(counts)
    assert np.isclose(r["accuracy"], r["recall_weighted"])
    path = jobs.saved_forest_path(spark, small_dir).replace("forest-fixed", "forest-wide")
    test = jobs.prepare_training_set(spark, small_dir).where("split = 'test'").select("passenger_id", "survived")
    people = jobs.deduplicated_voyagers(spark, small_dir)
    scored = WideForest.load(spark, path).score(people, SPEC).join(test, "passenger_id")
    assert np.isclose(scored.agg(F.avg((F.col("survived") == F.col("prediction")).cast("double"))).first()[0],
                      r["accuracy"])
