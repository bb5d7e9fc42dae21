"""The grid search on a small grid: folds, means, ties, refit, and forests cut to their first trees."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabflow.plans import table_jobs as jobs
from tabflow.plans import training as tr

GRID = [(4, 3, 2, 2, 1), (2, 3, 2, 2, 1), (3, 8, 2, 2, 1), (7, 3, None, 5, 2), (9, 8, None, 5, 2)]


@pytest.fixture(scope="module")
def tuned(spark, small_dir, tmp_path_factory):
    grid = spark.createDataFrame(GRID, "candidate_id INT, n_estimators INT, max_depth INT, "
                                       "min_samples_split INT, min_samples_leaf INT")
    prepared = jobs.prepared_voyagers(spark, small_dir)
    return prepared, tr.tune(spark, prepared, grid, str(tmp_path_factory.mktemp("tuned")), k=3)


def test_best_mean_wins_and_ties_go_to_the_lower_candidate(tuned):
    prepared, result = tuned
    assert [(c, k) for c, k, _, _ in result.cv] == [(c, k) for c in sorted(g[0] for g in GRID) for k in range(3)]
    sizes = {k: n for _, k, n, _ in result.cv}
    assert sum(sizes.values()) == prepared.counts["train"] and max(sizes.values()) - min(sizes.values()) <= 2
    means = {c: np.mean([f1 for d, _, _, f1 in result.cv if d == c]) for c, *_ in GRID}
    assert means == pytest.approx(result.means) and means[2] == means[4]  # the same settings twice
    assert result.best_id == min(means, key=lambda c: (-result.means[c], c))
    best = dict((g[0], g[1:]) for g in GRID)[result.best_id]
    assert (result.best.settings.n_estimators, result.best.settings.max_depth) == best[:2]
    assert result.best.n_train == prepared.counts["train"]
    scored = tr.scored_split(prepared, result.best, "test")
    correct = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert result.test_metrics["accuracy"] == pytest.approx(correct)
