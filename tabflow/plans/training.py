"""Training jobs: fit, evaluate, tune, save and reuse random forests.

All jobs start from a ``PreparedData`` (see ``tabflow.plans.prepare``).  Metrics
on the test rows use the same evaluation operators as the held-out score tables,
and each job writes a JSON record of its settings, features and metrics.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import evaluate as ev
from tabflow.operators import forest as fo
from tabflow.operators.split import stratified_folds
from tabflow.plans.prepare import PreparedData
from tabflow.session import write_text
from tabflow.sources.csv_io import write_csv


@dataclass
class TrainedForest:
    name: str
    settings: fo.ForestSettings
    model: fo.Model
    feature_names: list[str]
    columns: list[str]
    fit_seconds: float
    n_train: int
    n_test: int
    path: str | None = None


def _train_rows(prepared: PreparedData, extra: list[str] = ()) -> DataFrame:
    s = prepared.spec
    cols = prepared.preparation.columns.column_names()
    return fo.training_frame(prepared.split("train"), s.key, s.label, cols,
                             prepared.counts["train"], extra)


def fit_forest(prepared: PreparedData, settings: fo.ForestSettings,
               name: str) -> TrainedForest:
    """Fit one forest on the train rows; the fit alone is timed.

    All forests of a preparation share its binned counts, and each one's time includes the counting.
    """
    train, spark = _train_rows(prepared), prepared.features.sparkSession
    cols = prepared.preparation.columns.column_names()
    prepared.binned = prepared.binned or fo.count_binned(train, cols)
    start = time.perf_counter()
    if prepared.binned is None:
        model, counting = fo.fit_rows(train, cols, settings), 0.0
    else:
        model, counting = fo.fit_counts(spark, cols, prepared.binned, settings), prepared.binned.seconds
    secs = counting + time.perf_counter() - start
    train.unpersist()
    return TrainedForest(name, settings, model, prepared.feature_names, cols, secs,
                         prepared.counts["train"], prepared.counts["test"])


def scored_split(prepared: PreparedData, trained: TrainedForest, split: str) -> DataFrame:
    """Rows of one split with label, prediction and class probabilities."""
    s = prepared.spec
    rows = prepared.split(split)
    out = fo.score(trained.model, rows, trained.columns)
    return out.select(s.key, F.col(s.label).alias("label"), "prediction",
                      F.col("probability")[0].alias("prob_0"),
                      F.col("probability")[1].alias("prob_1"))


def split_metrics(prepared: PreparedData, trained: TrainedForest, split: str) -> dict:
    """Accuracy, weighted precision, recall and F1, AUC and log loss on one split.

    The rows pass through the forest once; all metrics come from the counts of equal answers.
    """
    answers = scored_split(prepared, trained, split).groupBy("label", "prediction", "prob_1").agg(
        F.count("*").alias("n"), F.lit(1).alias("_g")).persist()
    rec = ev.evaluate_groups(answers, ["_g"], "label", "prediction", "prob_1", "n").first()
    answers.unpersist()
    return {k: rec[k] for k in ("n", "accuracy", "precision_weighted", "recall_weighted",
                                "f1_weighted", "roc_auc", "log_loss")}


def run_record(trained: TrainedForest, metrics: dict) -> dict:
    s = trained.settings
    return {"model_name": trained.name, "n_estimators": s.n_estimators,
            "max_depth": s.max_depth, "min_samples_split": s.min_samples_split,
            "min_samples_leaf": s.min_samples_leaf, "random_state": s.seed,
            "features": trained.feature_names, "n_train": trained.n_train,
            "n_test": trained.n_test, "metrics": metrics, "fit_seconds": trained.fit_seconds}


def input_example(prepared: PreparedData, rows: int = 3) -> list[dict[str, float | None]]:
    """Prepared features of the test rows with the lowest keys: what the model takes as input."""
    columns = prepared.preparation.columns.column_names()
    found = prepared.split("test").orderBy(prepared.spec.key, *columns).select(*columns).limit(rows)
    return [dict(zip(prepared.feature_names, row)) for row in found.collect()]


RECORD_SCHEMA = (
    "model_name STRING, n_estimators INT, max_depth INT, features ARRAY<STRING>, "
    "n_train BIGINT, n_test BIGINT, accuracy DOUBLE, precision_weighted DOUBLE, "
    "recall_weighted DOUBLE, f1_weighted DOUBLE, roc_auc DOUBLE, fit_seconds DOUBLE")


def train_and_evaluate(spark: SparkSession, prepared: PreparedData,
                       settings: fo.ForestSettings, name: str, out_dir: str):
    """Fit, score the test rows, save the model with its features, write the run record.

    Returns the trained forest and a one-row DataFrame of the record.
    """
    s = prepared.spec
    for split_name in ("train", "test"):
        if s.label not in prepared.split(split_name).columns:
            raise ValueError(f"label column {s.label!r} missing from the {split_name} rows")
    trained = fit_forest(prepared, settings, name)
    metrics = split_metrics(prepared, trained, "test")
    trained.path = fo.save_model(
        spark, trained.model, trained.feature_names, f"{out_dir}/{name}",
        {"run_record.json": json.dumps(run_record(trained, metrics), indent=2),
         "preparation.json": prepared.preparation.to_json(),
         "input_example.json": json.dumps(input_example(prepared))})
    row = (name, settings.n_estimators, settings.max_depth, trained.feature_names,
           trained.n_train, trained.n_test, metrics["accuracy"], metrics["precision_weighted"],
           metrics["recall_weighted"], metrics["f1_weighted"], metrics["roc_auc"],
           trained.fit_seconds)
    return trained, spark.createDataFrame([row], RECORD_SCHEMA)


@dataclass
class TuningResult:
    grid: DataFrame                 # candidate settings, one row per candidate
    cv: list[tuple]                 # (candidate_id, fold, n_valid, f1)
    means: dict[int, float]
    best_id: int
    best: TrainedForest
    test_metrics: dict


def grid_settings(grid: DataFrame, seed: int = 42) -> dict[int, fo.ForestSettings]:
    """Forest settings per candidate from a grid table (NULL depth is unlimited)."""
    return {r["candidate_id"]: fo.ForestSettings(r["n_estimators"], r["max_depth"],
                                                 r["min_samples_split"], r["min_samples_leaf"],
                                                 seed)
            for r in grid.collect()}


def f1_of(predictions: DataFrame, group: list[str], rows: str = ev.ONE_ROW) -> dict[tuple, float]:
    """Weighted F1 of each group of predictions."""
    found = ev.classification_metrics(predictions, group, "label", "prediction", rows)
    return {tuple(r[c] for c in group): r["f1_weighted"] for r in found.collect()}


def cross_validated_grid(prepared: PreparedData, grid: DataFrame, k: int = 5,
                         fold_seed: int = 43, seed: int = 42) -> list[tuple]:
    """Weighted F1 of every grid candidate on each of k stratified folds."""
    s = prepared.spec
    train = prepared.split("train")
    counts = {r[0]: r[1] for r in train.groupBy(s.label).count().collect()}
    folded = stratified_folds(train, s.key, s.label, k, fold_seed, counts)
    cols = prepared.preparation.columns.column_names()
    frame = fo.training_frame(folded, s.key, s.label, cols, prepared.counts["train"],
                              extra=["fold"])
    try:
        known = prepared.binned.thresholds if prepared.binned else None
        prepared.binned = fo.count_binned(frame, cols, k, known)
        return fo.cross_validate(frame, cols, grid_settings(grid, seed), k, f1_of, binned=prepared.binned)
    finally:
        frame.unpersist()


def tune(spark: SparkSession, prepared: PreparedData, grid: DataFrame, out_dir: str,
         name: str = "forest-tuned", k: int = 5) -> TuningResult:
    """Grid search by stratified k-fold CV on weighted F1, refit of the best candidate
    on all train rows, test evaluation, and the saved artifacts."""
    cv = cross_validated_grid(prepared, grid, k)
    means: dict[int, list] = {}
    for cid, _fold, _n, f1 in cv:
        means.setdefault(cid, []).append(f1)
    mean_f1 = {cid: sum(v) / len(v) for cid, v in means.items()}
    best_id = min(mean_f1, key=lambda c: (-mean_f1[c], c))
    settings = grid_settings(grid)[best_id]
    best, record = train_and_evaluate(spark, prepared, settings, name, out_dir)
    test = record.first().asDict()
    scored = scored_split(prepared, best, "test").withColumn("_g", F.lit(1)).persist()
    names = best.feature_names
    imp = spark.createDataFrame(fo.importances(best.model, names, top=len(names)),
                                "rank INT, feature STRING, importance DOUBLE")
    write_csv(imp, f"{best.path}/feature_importance")
    write_csv(ev.confusion_matrix(scored, ["_g"]).drop("_g"), f"{best.path}/confusion_matrix")
    write_csv(ev.classification_report(scored, ["_g"]).orderBy("_order", "_class")
              .drop("_g", "_order", "_class"), f"{best.path}/classification_report")
    scored.unpersist()
    record_json = {"model_name": name, "best_candidate": best_id,
                   "best_params": settings.__dict__, "best_score": mean_f1[best_id],
                   "metrics": test, "fit_seconds": best.fit_seconds}
    write_text(spark, f"{best.path}/tuning_record.json",
               json.dumps(record_json, indent=2, default=str))
    return TuningResult(grid, cv, mean_f1, best_id, best, test)
