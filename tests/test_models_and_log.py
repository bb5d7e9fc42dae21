"""Forests, saved models and the log of scored requests, by the laws that they keep."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from tabflow.plans import shared
from tabflow.plans import table_jobs as jobs


def test_forest_outputs_agree_with_each_other(spark, small_dir):
    record = jobs.train_default_forest(spark, small_dir).first()
    fitted = jobs.forest_fit(spark, small_dir).first()
    chance = jobs.predict_proba(spark, small_dir).toPandas()
    named = jobs.predict(spark, small_dir).toPandas().set_index("passenger_id")
    weight = jobs.feature_importance(spark, small_dir).toPandas()
    train = jobs.train_set_metrics(spark, small_dir).first()
    assert np.allclose(chance.prob_0 + chance.prob_1, 1)
    predicted = named.prediction[chance.passenger_id].values
    assert (predicted == (chance.prob_1 > 0.5)).all()
    assert len(chance) == record["n_test"] and fitted["features"] == record["features"]
    assert np.isclose((chance.survived == predicted).mean(), record["accuracy"])
    assert np.isclose(train["accuracy"], fitted["train_accuracy"]) and train["accuracy"] > 0.8
    assert weight.importance.is_monotonic_decreasing and len(weight) <= 15


def test_saved_model_scores_in_a_later_job(spark, small_dir):
    jobs.retrain_fixed_forest(spark, small_dir)
    first = jobs.score_saved_model_table(spark, small_dir).toPandas().set_index("passenger_id")
    shared.clear()  # as a new session would start
    again = jobs.score_saved_model_table(spark, small_dir).toPandas().set_index("passenger_id")
    assert first.sort_index().equals(again.sort_index())
    assert np.allclose(first.confidence, np.maximum(first.prob_1, 1 - first.prob_1))
    with pytest.raises(FileNotFoundError, match="no-such-model"):
        jobs.score_with_saved_model(spark, small_dir, "/no-such-model")


def test_new_rows_are_not_answered_from_memory(spark, tmp_path):
    path = str(tmp_path / "voyagers.parquet")
    spark.range(5).write.parquet(path)
    before = shared.version(spark, str(tmp_path))
    spark.range(5).write.mode("append").parquet(path)
    assert shared.version(spark, str(tmp_path)) != before
