"""Forests from counts of equal binned rows."""

from __future__ import annotations

import numpy as np
import pytest
from tabflow.operators.trees import grow


def test_a_lower_tree_is_the_same_tree_cut():
    rng = np.random.default_rng(1)
    bins, counts = rng.integers(0, 9, (500, 5)).astype(np.uint8), rng.integers(0, 20, (500, 2))
    deep, low = (grow(bins, counts, depth, 2, 2, np.random.default_rng(7)) for depth in (30, 4))
    cut, whole = deep.cut(4), low.cut(4)
    assert all(np.array_equal(getattr(cut, name)[cut.left >= 0], getattr(whole, name)[whole.left >= 0])
               for name in ("left", "feature", "bin", "gain", "level"))
    assert np.array_equal(cut.counts, whole.counts) and cut.counts[cut.left < 0].sum(1).min() >= 2


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows with noisy labels; every row has copies."""
    return spark.range(6000).selectExpr("double(id % 1500) AS x", "double(id % 7) AS y").selectExpr(
        "x", "y", "double((x > 600) != (y = 3)) AS label", "pmod(hash(x, y), 2) AS fold").persist()
