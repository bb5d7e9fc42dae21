"""Evaluation of held-out scores against brute-force versions written in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tabflow.operators import evaluate as ev
from tabflow.plans import table_jobs as jobs

EPS = 2.220446049250313e-16


def _runs(records):
    runs = defaultdict(list)
    for r in records:
        runs[r["run_id"]].append(r)
    return runs


def brute_auc(rows):
    scored = [r for r in rows if r["score"] is not None and not math.isnan(r["score"])]
    if not scored:
        return 0, 0.0
    pos = [r["score"] for r in scored if r["label"] == 1]
    neg = [r["score"] for r in scored if r["label"] != 1]
    if not pos or not neg:
        return len(scored), None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return len(scored), total / (len(pos) * len(neg))


def brute_curves(rows):
    scored = [r for r in rows if r["score"] is not None and not math.isnan(r["score"])]
    P = sum(1 for r in scored if r["label"] == 1)
    N = len(scored) - P
    out = {}
    for t in {r["score"] for r in scored}:
        tp = sum(1 for r in scored if r["score"] >= t and r["label"] == 1)
        fp = sum(1 for r in scored if r["score"] >= t and r["label"] != 1)
        out[t] = (fp / N if N else None, tp / P if P else None,
                  tp / (tp + fp) if tp + fp else None)
    return out


def brute_log_loss(rows):
    scored = [r for r in rows if r["score"] is not None and not math.isnan(r["score"])]
    if not scored:
        return 0, None
    losses = []
    for r in scored:
        p = r["score"] if r["label"] == 1 else 1 - r["score"]
        losses.append(-math.log(min(max(p, EPS), 1 - EPS)))
    return len(scored), sum(losses) / len(losses)


def brute_report(rows):
    classes = sorted({r["label"] for r in rows} | {r["prediction"] for r in rows})
    n = len(rows)
    per = {}
    for c in classes:
        tp = sum(1 for r in rows if r["label"] == c and r["prediction"] == c)
        pred = sum(1 for r in rows if r["prediction"] == c)
        sup = sum(1 for r in rows if r["label"] == c)
        p = tp / pred if pred else 0.0
        rec = tp / sup if sup else 0.0
        f = 2 * p * rec / (p + rec) if p + rec else 0.0
        per[str(c)] = (p, rec, f, sup)
    acc = sum(1 for r in rows if r["label"] == r["prediction"]) / n
    macro = tuple(sum(v[i] for v in per.values()) / len(per) for i in range(3))
    weighted = tuple(sum(v[i] * v[3] for v in per.values()) / n for i in range(3))
    per["accuracy"] = (None, None, acc, n)
    per["macro avg"] = (*macro, n)
    per["weighted avg"] = (*weighted, n)
    return per


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


# Made-up scores: ties across classes, a run with one class only, a run without any
# score, and NULL scores mixed into a scored run.
HAND_ROWS = [
    ("tie", 1, 1, 0.5), ("tie", 0, 1, 0.5), ("tie", 1, 0, 0.2), ("tie", 0, 0, 0.2),
    ("tie", 0, 0, None), ("tie", 1, 1, 0.9),
    ("one-class", 1, 1, 0.7), ("one-class", 1, 0, 0.3),
    ("unscored", 0, 0, None), ("unscored", 1, 0, None),
    ("extreme", 1, 1, 1.0), ("extreme", 0, 1, 1.0), ("extreme", 0, 0, 0.0),
]


@pytest.fixture(scope="module")
def hand(spark):
    return spark.createDataFrame(HAND_ROWS, "run_id STRING, label INT, prediction INT, score DOUBLE")


@pytest.fixture(scope="module")
def odd_scores(spark, odd_dir):
    return [r.asDict() for r in jobs.holdout_scores(spark, odd_dir).collect()]


def test_roc_auc_hand_rows(hand):
    got = {r.run_id: (r.n_scored, r.auc) for r in ev.roc_auc(hand, ["run_id"]).collect()}
    for run, rows in _runs([dict(zip(("run_id", "label", "prediction", "score"), r))
                            for r in HAND_ROWS]).items():
        n, auc = brute_auc(rows)
        assert got[run][0] == n
        assert close(got[run][1], auc), run
    assert got["unscored"] == (0, 0.0)
    assert got["one-class"][1] is None


def test_roc_auc_job_matches_brute_force(spark, odd_dir, odd_scores):
    got = {r.run_id: (r.n_scored, r.auc) for r in jobs.roc_auc(spark, odd_dir).collect()}
    runs = _runs(odd_scores)
    assert set(got) == set(runs)
    for run, rows in runs.items():
        n, auc = brute_auc(rows)
        assert got[run][0] == n
        assert close(got[run][1], auc), run


def test_curves_match_brute_force(spark, odd_dir, odd_scores):
    roc = defaultdict(dict)
    for r in jobs.roc_curve(spark, odd_dir).collect():
        roc[r.run_id][r.threshold] = (r.fpr, r.tpr)
    pr = defaultdict(dict)
    for r in jobs.pr_curve(spark, odd_dir).collect():
        pr[r.run_id][r.threshold] = (r.precision, r.recall)
    for run, rows in _runs(odd_scores).items():
        want = brute_curves(rows)
        assert set(roc.get(run, {})) == set(want)
        assert set(pr.get(run, {})) == set(want)
        for t, (fpr, tpr, prec) in want.items():
            assert close(roc[run][t][0], fpr) and close(roc[run][t][1], tpr)
            assert close(pr[run][t][0], prec) and close(pr[run][t][1], tpr)


def test_curves_are_monotone(hand):
    pts = sorted(((r.threshold, r.fpr, r.tpr) for r in ev.roc_curve(hand, ["run_id"])
                  .where("run_id = 'tie'").collect()), reverse=True)
    for (_, f0, t0), (_, f1, t1) in zip(pts, pts[1:]):
        assert f1 >= f0 and t1 >= t0
    assert pts[-1][1:] == (1.0, 1.0)


def test_log_loss_matches_brute_force(spark, odd_dir, odd_scores):
    got = {r.run_id: (r.n_scored, r.log_loss) for r in jobs.log_loss(spark, odd_dir).collect()}
    for run, rows in _runs(odd_scores).items():
        n, ll = brute_log_loss(rows)
        assert got[run][0] == n
        assert close(got[run][1], ll, 1e-9), run


def test_log_loss_clips_certain_mistakes(hand):
    got = {r.run_id: r.log_loss for r in ev.log_loss(hand, ["run_id"]).collect()}
    assert math.isfinite(got["extreme"]) and got["extreme"] > 10
    assert got["unscored"] is None


def test_classification_report_matches_brute_force(spark, odd_dir, odd_scores):
    got = defaultdict(dict)
    for r in jobs.classification_report(spark, odd_dir).collect():
        got[r.run_id][r.row_name] = (r.precision, r.recall, r.f1, r.support)
    for run, rows in _runs(odd_scores).items():
        want = brute_report(rows)
        assert set(got[run]) == set(want)
        for name, vals in want.items():
            for a, b in zip(got[run][name], vals):
                assert close(a, b), (run, name)


def test_weighted_recall_equals_accuracy(spark, odd_dir):
    rows = jobs._metrics(spark, odd_dir).collect()
    assert rows
    for r in rows:
        assert close(r.recall_weighted, r.accuracy)


def test_confusion_matrix_has_zero_cells(hand):
    cells = {(r.run_id, r.true_class, r.predicted_class): r.n
             for r in ev.confusion_matrix(hand, ["run_id"]).collect()}
    # The one-class run never has a true 0, but predicted 0 makes class 0 a class.
    assert cells[("one-class", 0, 0)] == 0 and cells[("one-class", 0, 1)] == 0
    assert cells[("one-class", 1, 0)] == 1 and cells[("one-class", 1, 1)] == 1


def test_evaluate_runs_agrees_with_parts(spark, odd_dir):
    runs = {r.run_id: r for r in jobs.evaluate_runs(spark, odd_dir).collect()}
    auc = {r.run_id: r.auc for r in jobs.roc_auc(spark, odd_dir).collect()}
    ll = {r.run_id: r.log_loss for r in jobs.log_loss(spark, odd_dir).collect()}
    assert set(runs) == set(auc)
    for run, rec in runs.items():
        assert close(rec.roc_auc, auc[run]) and close(rec.log_loss, ll[run])
