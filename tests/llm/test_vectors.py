"""Links between vectors and top-k search, against brute force over small tables."""

from __future__ import annotations

import numpy as np
import pytest

from tabflow.llm import top_scores as search
from tabflow.llm.components import connected_components
from tabflow.llm.top_scores import top_scores
from tabflow.llm.vector_links import cells_of, encode, link_vectors, rotation

SCHEMA = "vec_id long, embedding array<double>, label int, node string, cell int"


def near_copies(rng, count, dim=16):
    base = rng.standard_normal((count, dim))
    twins = base[: count // 2] + 0.05 * rng.standard_normal((count // 2, dim))
    return np.concatenate([base, twins, base[:5] * 3])


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = near_copies(rng, 60)
    labels = rng.integers(0, 2, len(vectors))
    rows = [(k, v.tolist(), int(g), "x", 1) for k, (v, g) in enumerate(zip(vectors, labels))]
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    assert [got[k]["n_links"] for k in range(len(rows))] == (linked.sum(1) - 1).tolist()
    reach = linked.copy()
    for _ in range(8):
        reach = (reach.astype(int) @ reach) > 0
    assert [got[k]["component_id"] for k in range(len(rows))] == reach.argmax(1).tolist()


def test_unusable_vectors_link_with_nothing(spark):
    one = [1.0, 0.0]
    rows = [(1, one, 0), (2, one, 0), (3, one, None), (4, None, 0), (5, [0.0, 0.0], 0),
            (6, [1.0, None], 0), (7, [1.0, float("nan")], 0), (8, [float("inf"), 0.0], 0),
            (9, [], 0), (10, [1.0], 0), (11, [1e-200, 0.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r[0]: tuple(r)[1:] for r in link_vectors(frame).collect()}
    assert got.pop(1) == (2, 1, True)
    assert got.pop(2) == got.pop(11) == (2, 1, False)
    assert got == {k: (0, k, True) for k in range(3, 11)}
    assert link_vectors(frame.where("vec_id < 0")).count() == 0


def test_codes_estimate_inner_products_without_bias():
    rng = np.random.default_rng(2)
    unit = rng.standard_normal((4000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    query = unit[:1] * 0.8 + unit[1:2] * 0.6
    bits, factor = encode(unit)
    signs = np.unpackbits(bits, axis=1).astype(float) * 2 - 1
    error = (signs @ (query @ rotation(64, 1)).T)[:, 0] / factor - (unit @ query.T)[:, 0]
    assert abs(error.mean()) < 0.01 and error.std() < 0.13
    assert np.array_equal(cells_of(unit[:5], 1), cells_of(unit[:5].copy(), 1))


def test_components_follow_long_chains(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101), (7, 7), (101, 100)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long"))
                   .collect()))
    assert got == {**{k: 0 for k in range(1, 41)}, 101: 100}


@pytest.mark.parametrize("spread", [3, 40_000, 10**6])
def test_top_scores_equal_brute_force_with_ties(spark, spread):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-spread, spread + 1, (70, 3))
    vectors[40:60] = vectors[39]
    rows = [(k * 3, v.tolist()) for k, v in enumerate(vectors)] + [
        (1000, None), (1001, [1, None, 2]), (1002, [1, 2]), (None, [1, 2, 3])]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    got = {}
    for r in top_scores(frame, frame.where("id % 2 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    scores = vectors @ vectors.T
    want = {3 * q: sorted(((3 * k, int(scores[q, k])) for k in range(70) if k != q),
                          key=lambda p: (-p[1], p[0]))[:5] for q in range(0, 70, 2)}
    assert got == want


@pytest.mark.parametrize("limits", [{"SPREAD": 1}, {"BLOCK_VALUES": 3000}])
def test_top_scores_over_several_tiles_and_blocks(spark, monkeypatch, limits):
    """Ties must be kept in order of their ids across the tiles of a block, and across blocks."""
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    vectors = np.random.default_rng(4).integers(-3, 4, (9000, 2))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)],
                                  "id long, vector array<long>")
    got = top_scores(frame, frame.where("id % 5 = 0"), k=4).toPandas().sort_values(
        ["query_id", "rank"])
    scores = vectors[::5] @ vectors.T
    scores[np.arange(1800), np.arange(1800) * 5] = -100
    want = np.argsort(-scores, axis=1, kind="stable")[:, :4]
    assert np.array_equal(got.vec_id.to_numpy().reshape(-1, 4), want)


def test_top_scores_with_few_candidates(spark):
    frame = spark.createDataFrame([(1, [1, 1]), (2, [5, 5])], "id long, vector array<long>")
    assert sorted(map(tuple, top_scores(frame, frame, k=20).collect())) == [(1, 1, 2, 10),
                                                                           (2, 1, 1, 10)]
    assert top_scores(frame.where("id < 0"), frame.where("id < 0")).count() == 0
