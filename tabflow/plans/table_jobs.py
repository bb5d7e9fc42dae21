"""Jobs over a folder of Parquet tables, one function per job.

Each function takes a session and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.  Jobs
that write artifacts put them in a new run folder under the session's output
root (see ``tabflow.session``).  Work that several jobs share — the prepared
passenger table, the fitted forests, the grid search — is built once per session
(see ``tabflow.plans.shared``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.columns import nan_to_null_all
from tabflow.operators import clean, evaluate as ev, forest as fo, monitor, profile
from tabflow.operators import requests as rq
from tabflow.operators.features import one_hot_long, standard_scale_long
from tabflow.operators.quantiles import approx_quartiles as approx_q
from tabflow.operators.split import stratified_folds, stratified_split
from tabflow.plans import incoming
from tabflow.plans import prepare as prep
from tabflow.plans import training as tr
from tabflow.plans.shared import memo, norm, version
from tabflow.plans.wide_forest import fit_wide_forest
from tabflow.session import lasting_root, new_output_dir
from tabflow.sources.csv_io import load_labelled_splits as read_splits
from tabflow.sources.csv_import import import_csv
from tabflow.sources.csv_io import read_csv, write_csv
from tabflow.sources.roster import ScanResult, scan_lines, split_scan
from tabflow.sources.tables import read_table
from tabflow.spec import PASSENGER_SCHEMA, PASSENGER_SPEC

SPEC = PASSENGER_SPEC
RUN = ["run_id"]
DISTRIBUTION_COLUMNS = ["age", "fare", "sibsp", "parch"]
CROSSTAB_COLUMNS = ["sex", "pclass", "embarked"]
DEFAULT_FOREST = fo.ForestSettings(100, None, 2, 1, 42)
FIXED_FOREST = fo.ForestSettings(100, 10, 2, 1, 42)
WIDE_COLUMNS = ["ticket", "cabin"]
# When the saved forest was trained, and from when on records judge a retrained one.
TRAINED_AT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
JUDGED_FROM = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- inputs

def voyagers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "voyagers")


def holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holdout_scores")


def request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_log")


def inference_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inference_requests")


def model_feature_list(spark: SparkSession, tables_dir: str, model_name: str) -> list[str]:
    """A saved model's ordered input features from the model feature table."""
    rows = (read_table(spark, tables_dir, "model_features")
            .where(F.col("model_name") == model_name).select("position", "feature")
            .distinct().orderBy("position").collect())
    if not rows:
        raise ValueError(f"no feature list for model {model_name!r}")
    return [r["feature"] for r in rows]


def deduplicated_voyagers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_duplicates(nan_to_null_all(voyagers(spark, tables_dir)))


# ---------------------------------------------------------------- preparation

def prepared_voyagers(spark: SparkSession, tables_dir: str,
                      impute_on: str = "all") -> prep.PreparedData:
    """The passenger table prepared with test share 0.2 and seed 42, written once per session."""
    return memo(spark, ("prepared", version(spark, tables_dir), impute_on),
                lambda: prep.prepare_training_set(spark, voyagers(spark, tables_dir), SPEC,
                                                  impute_on=impute_on))


def prepare_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared train and test rows: key, split, label and the feature map."""
    return prepared_voyagers(spark, tables_dir).as_map()


def prepare_train_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``prepare_training_set`` with fill values fitted on train rows only."""
    return prepared_voyagers(spark, tables_dir, impute_on="train").as_map()


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest the preparation job wrote next to the prepared tables."""
    prepared = prepared_voyagers(spark, tables_dir)
    return prep.read_manifest(spark, f"{prepared.out_dir}/manifest.json")


def load_labelled_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared train and test CSV tables read back, label required."""
    prepared = prepared_voyagers(spark, tables_dir)
    return read_splits(spark, f"{prepared.out_dir}/train", f"{prepared.out_dir}/test",
                       SPEC.key, SPEC.label)


def stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = deduplicated_voyagers(spark, tables_dir)
    split = stratified_split(deduped, SPEC.key, SPEC.label, 0.2, 42)
    return split.select(SPEC.key, SPEC.label, "split", F.col("class_rank").cast("long"))


def stratified_folds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = deduplicated_voyagers(spark, tables_dir)
    train = stratified_split(deduped, SPEC.key, SPEC.label, 0.2, 42).where(
        F.col("split") == "train")
    folds = stratified_folds(train, SPEC.key, SPEC.label, 5, 43)
    return folds.select(SPEC.key, SPEC.label, "fold")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepared_voyagers(spark, tables_dir)
    return standard_scale_long(prepared.records, prepared.preparation.columns, SPEC.key)


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepared_voyagers(spark, tables_dir)
    return one_hot_long(prepared.records, prepared.preparation.columns, SPEC.key)


def column_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted transform (saved as preparation.json for scoring jobs) as a table."""
    return prepared_voyagers(spark, tables_dir).preparation.columns.table(spark)


def scan_roster(spark: SparkSession, tables_dir: str) -> ScanResult:
    """The scanned roster exports; quarantined lines are written to a table of their own."""
    out = new_output_dir(spark, "csv-scan")
    scan_lines(read_table(spark, tables_dir, "roster_lines"), PASSENGER_SCHEMA).write.parquet(
        f"{out}/scanned")
    result = split_scan(spark.read.parquet(f"{out}/scanned"))
    result.quarantine.write.parquet(f"{out}/quarantine")
    return result


def import_csv_exports(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load CSV files at a path into one typed table; returns type and missing values of each column."""
    return import_csv(spark, csv_path).columns


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the roster exports; broken lines are written to a quarantine table."""
    return scan_roster(spark, tables_dir).rows


def prepare_incoming_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned roster records prepared with the saved statistics, without refitting."""
    prepared = prepared_voyagers(spark, tables_dir)
    saved = prep.Preparation.load(spark, f"{prepared.out_dir}/preparation.json")
    rows = scan_roster(spark, tables_dir).rows
    feats = saved.features(rows, SPEC, ["file_name", "line_no", SPEC.key])
    return feats.select("file_name", "line_no", SPEC.key,
                        saved.columns.as_map().alias("features"))


def prepare_incoming_records_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the features of scanned roster records have moved from the training data."""
    prepared = prepared_voyagers(spark, tables_dir)
    saved = prep.Preparation.load(spark, f"{prepared.out_dir}/preparation.json")
    return incoming.feature_drift(scan_roster(spark, tables_dir).rows, saved, SPEC)


def csv_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw table as CSV and read it back."""
    path = new_output_dir(spark, "csv-sink") + "/voyagers"
    df = voyagers(spark, tables_dir)
    write_csv(df, path)
    return read_csv(spark, path, PASSENGER_SCHEMA)


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_q(voyagers(spark, tables_dir), ["age", "fare"], relative_error=0.001)


# ---------------------------------------------------------------- cleaning steps

def select_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.select_numeric(voyagers(spark, tables_dir))


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_columns(voyagers(spark, tables_dir),
                              ["name", "ticket", "cabin", "boarding_group"])


def derive_family_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean.derive_family_size(voyagers(spark, tables_dir), ["sibsp", "parch"], "family_size")
    return df.select(SPEC.key, "sibsp", "parch", "family_size")


def derive_is_alone(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean.derive_family_size(voyagers(spark, tables_dir), ["sibsp", "parch"], "family_size")
    return clean.derive_alone_flag(df, "family_size", "is_alone").select(
        SPEC.key, "family_size", "is_alone")


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_duplicates(voyagers(spark, tables_dir))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = deduplicated_voyagers(spark, tables_dir).select(SPEC.key, "age", "fare")
    return clean.impute_median(deduped, ["age", "fare"])


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = deduplicated_voyagers(spark, tables_dir).select(SPEC.key, "embarked")
    return clean.impute_mode(deduped, ["embarked"])


def attach_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and labels as separate tables, re-joined by key (left join, no fan-out:
    labels are distinct key-label pairs)."""
    raw = nan_to_null_all(voyagers(spark, tables_dir))
    features = raw.select(SPEC.key, "pclass", "age", "fare")
    labels = raw.select(SPEC.key, SPEC.label).distinct()
    return features.join(labels, SPEC.key, "left").select(SPEC.key, "pclass", "age", "fare",
                                                           SPEC.label)


# ---------------------------------------------------------------- profile

def table_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_info(voyagers(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(voyagers(spark, tables_dir))


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_categorical(voyagers(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts(voyagers(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_count(voyagers(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(voyagers(spark, tables_dir), SPEC.label)


def crosstab_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.crosstab_by_label(voyagers(spark, tables_dir), CROSSTAB_COLUMNS, SPEC.label)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.histogram(voyagers(spark, tables_dir), DISTRIBUTION_COLUMNS)


def kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.kde(voyagers(spark, tables_dir), DISTRIBUTION_COLUMNS)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(voyagers(spark, tables_dir))


def head_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.head(voyagers(spark, tables_dir), SPEC.key, 5)


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile section as (section, record JSON) rows."""
    sections = profile.profile_table(voyagers(spark, tables_dir), SPEC.key, SPEC.label,
                                     DISTRIBUTION_COLUMNS, CROSSTAB_COLUMNS)
    return profile.profile_long(spark, sections)


# ---------------------------------------------------------------- held-out evaluation

def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(holdout_scores(spark, tables_dir), RUN)


def _metrics(spark, tables_dir):
    return ev.classification_metrics(holdout_scores(spark, tables_dir), RUN)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir).select("run_id", "n", "correct", "accuracy")


def precision_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir).select("run_id", "precision_weighted")


def recall_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir).select("run_id", "recall_weighted")


def f1_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir).select("run_id", "f1_weighted")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run report, also written as a table."""
    report = ev.classification_report(holdout_scores(spark, tables_dir), RUN)
    report = report.orderBy("run_id", "_order", "_class").drop("_order", "_class")
    out = new_output_dir(spark, "classification-report")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_auc(holdout_scores(spark, tables_dir), RUN)


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.log_loss(holdout_scores(spark, tables_dir), RUN)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_curve(holdout_scores(spark, tables_dir), RUN)


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.pr_curve(holdout_scores(spark, tables_dir), RUN)


def evaluate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One evaluation record per run, also written as JSON lines."""
    records = ev.evaluate_groups(holdout_scores(spark, tables_dir), RUN)
    out = new_output_dir(spark, "evaluate-runs")
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(out)
    return spark.read.schema(records.schema).json(out)


def run_quality_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For which passengers each model run fails: quality by sex, travel class and port."""
    return ev.quality_by_group(holdout_scores(spark, tables_dir), voyagers(spark, tables_dir),
                               SPEC.key, CROSSTAB_COLUMNS, RUN)


def prediction_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = holdout_scores(spark, tables_dir).where(F.col("score").isNotNull())
    prob = F.array(1 - F.col("score"), F.col("score"))
    resp = rq.prediction_response(prob, SPEC.class_names)
    return scored.select("score_id", resp["prediction"].alias("prediction"),
                         resp["class_name"].alias("class_name"),
                         resp["confidence"].alias("confidence"))


# ---------------------------------------------------------------- forests

def _models_dir(spark, tables_dir):
    """Where the models of a tables folder are kept, also for later sessions."""
    return f"{lasting_root(spark)}/models-{crc32(norm(tables_dir).encode()):08x}"


def saved_forest_path(spark: SparkSession, tables_dir: str) -> str:
    """Where retraining saves the fixed forest."""
    return f"{_models_dir(spark, tables_dir)}/forest-fixed"


def default_forest(spark: SparkSession, tables_dir: str):
    """The default forest (100 trees, unlimited depth, seed 42), its record and saved copy."""
    return memo(spark, ("forest-default", version(spark, tables_dir)), lambda: tr.train_and_evaluate(
        spark, prepared_voyagers(spark, tables_dir), DEFAULT_FOREST, "forest-default",
        _models_dir(spark, tables_dir)))


def fixed_forest(spark: SparkSession, tables_dir: str):
    return memo(spark, ("forest-fixed", version(spark, tables_dir)), lambda: tr.train_and_evaluate(
        spark, prepared_voyagers(spark, tables_dir), FIXED_FOREST, "forest-fixed",
        _models_dir(spark, tables_dir)))


def tuning(spark: SparkSession, tables_dir: str) -> tr.TuningResult:
    grid = read_table(spark, tables_dir, "forest_grid")
    return memo(spark, ("tuning", version(spark, tables_dir)), lambda: tr.tune(
        spark, prepared_voyagers(spark, tables_dir), grid, _models_dir(spark, tables_dir)))


def forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepared_voyagers(spark, tables_dir)
    trained, _ = default_forest(spark, tables_dir)
    scored = tr.scored_split(prepared, trained, "train")
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    s = trained.settings
    return spark.createDataFrame(
        [(s.n_estimators, s.max_depth, s.min_samples_leaf, trained.feature_names,
          trained.n_train, acc)],
        "n_estimators INT, max_depth INT, min_samples_leaf INT, features ARRAY<STRING>, "
        "n_train BIGINT, train_accuracy DOUBLE")


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepared_voyagers(spark, tables_dir)
    trained, _ = default_forest(spark, tables_dir)
    return tr.scored_split(prepared, trained, "test").select(
        SPEC.key, F.col("label").alias(SPEC.label), "prediction")


def predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepared_voyagers(spark, tables_dir)
    trained, _ = default_forest(spark, tables_dir)
    return tr.scored_split(prepared, trained, "test").select(
        SPEC.key, F.col("label").alias(SPEC.label), "prob_0", "prob_1")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 impurity importances of the default forest, also written as CSV."""
    trained, _ = default_forest(spark, tables_dir)
    rows = fo.importances(trained.model, trained.feature_names, top=15)
    df = spark.createDataFrame(rows, "rank INT, feature STRING, importance DOUBLE")
    write_csv(df, f"{trained.path}/feature_importance")
    return df


def train_default_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return default_forest(spark, tables_dir)[1]


def retrain_fixed_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fixed_forest(spark, tables_dir)[1]


def train_set_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepared_voyagers(spark, tables_dir)
    trained, _ = default_forest(spark, tables_dir)
    m = tr.split_metrics(prepared, trained, "train")
    return spark.createDataFrame(
        [(m["n"], m["accuracy"], m["precision_weighted"], m["recall_weighted"],
          m["f1_weighted"], m["log_loss"], m["roc_auc"])],
        "n_train BIGINT, accuracy DOUBLE, precision_weighted DOUBLE, recall_weighted DOUBLE, "
        "f1_weighted DOUBLE, log_loss DOUBLE, roc_auc DOUBLE")


def score_with_saved_model(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Score the test rows with the latest model saved under ``path``, without training.

    The rows give the features listed for ``forest-fixed``; inputs of the model that are not
    listed are 0, as for a category that the row does not have.
    """
    model, saved_names = fo.load_model(spark, fo.latest_model(spark, path))
    listed = model_feature_list(spark, tables_dir, "forest-fixed")
    prepared = prepared_voyagers(spark, tables_dir)
    by_name = dict(zip(prepared.feature_names, prepared.preparation.columns.column_names()))
    unknown = [n for n in listed if n not in saved_names or n not in by_name]
    if unknown:
        raise ValueError(f"features {unknown} are not inputs of the saved model and its rows")
    inputs = fo.input_columns(model)
    rows = prepared.split("test").select(
        SPEC.key, *[(F.col(by_name[n]) if n in listed else F.lit(0.0)).alias(c)
                    for n, c in zip(saved_names, inputs)])
    scored = fo.score(model, rows, inputs)
    resp = rq.prediction_response(F.col("probability"), SPEC.class_names)
    return scored.select(SPEC.key, resp["prediction"].alias("prediction"),
                         F.col("probability")[1].alias("prob_1"),
                         resp["confidence"].alias("confidence"))


def score_saved_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the test rows with the fixed forest that the last retraining saved."""
    return score_with_saved_model(spark, tables_dir, saved_forest_path(spark, tables_dir))


def score_incoming_files(spark: SparkSession, tables_dir: str, csv_path: str) -> DataFrame:
    """Predict survival for the raw records in the CSV files at a path, with the saved fixed forest."""
    saved = incoming.SavedForest.load(spark, saved_forest_path(spark, tables_dir))
    return incoming.score_csv_files(spark, csv_path, saved, SPEC, PASSENGER_SCHEMA)


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records by arrival time; those with the same key are copies of each other."""
    return read_table(spark, tables_dir, "arrivals").dropDuplicates([SPEC.key])


def model_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly quality of the saved fixed forest on records that arrived after its training."""
    saved = incoming.SavedForest.load(spark, saved_forest_path(spark, tables_dir))
    later = arrivals(spark, tables_dir).where(F.col("arrived_at") >= F.lit(TRAINED_AT))
    return incoming.quality_by_week(later, saved, SPEC, "arrived_at")


def retrain_on_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the fixed forest with newly labelled records, and put the better one into service."""
    saved = incoming.SavedForest.load(spark, saved_forest_path(spark, tables_dir))
    labelled = arrivals(spark, tables_dir).where(F.col(SPEC.label).isNotNull())
    earlier = labelled.where(F.col("arrived_at") < F.lit(JUDGED_FROM)).drop("arrived_at")
    train = voyagers(spark, tables_dir).dropDuplicates([SPEC.key]).unionByName(earlier)
    return incoming.retrain(spark, train, labelled.where(F.col("arrived_at") >= F.lit(JUDGED_FROM)), saved,
                            SPEC, f"{_models_dir(spark, tables_dir)}/forest-current")


def compare_training_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest records of the default, fixed and tuned forest; a job without one is run first."""
    paths = []
    for name, job in (("forest-default", default_forest), ("forest-fixed", fixed_forest),
                      ("forest-tuned", tuning)):
        paths.append(f"{_models_dir(spark, tables_dir)}/{name}")
        try:
            incoming.SavedForest.load(spark, paths[-1])
        except FileNotFoundError:
            job(spark, tables_dir)
    return incoming.compare_runs(spark, paths)


def train_wide_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the fixed forest with ticket and cabin as further categories, and compare it with the plain one."""
    spec = replace(SPEC, drop_columns=tuple(c for c in SPEC.drop_columns if c not in WIDE_COLUMNS))
    prepared = prep.prepare(voyagers(spark, tables_dir), spec)
    forest, scored = fit_wide_forest(prepared, WIDE_COLUMNS, FIXED_FOREST)
    forest.save(spark, f"{_models_dir(spark, tables_dir)}/forest-wide")
    plain = fixed_forest(spark, tables_dir)[1].first()["f1_weighted"]
    found = incoming.quality(scored.withColumn("model_name", F.lit("forest-wide")), ["model_name"])
    counts = [F.lit(forest.counts[c]).cast("long").alias(f"{c}_categories") for c in WIDE_COLUMNS]
    sizes = [F.lit(prepared.counts[c]).cast("long").alias(f"n_{c}") for c in ("train", "test")]
    return found.select("model_name", *sizes, *counts, *incoming.QUALITY,
                        (F.col("f1_weighted") - plain).alias("f1_change"))


def grid_search_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tuning(spark, tables_dir)
    return spark.createDataFrame(t.cv, "candidate_id INT, fold INT, n_valid BIGINT, f1 DOUBLE")


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tuning(spark, tables_dir)
    return (t.grid.where(F.col("candidate_id") == t.best_id)
            .select("candidate_id", "n_estimators", "max_depth", "min_samples_split",
                    "min_samples_leaf", F.lit(t.means[t.best_id]).alias("best_score")))


def tune_forest_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tuning(spark, tables_dir)
    ranked = sorted(t.means, key=lambda c: (-t.means[c], c))
    rank = {c: i + 1 for i, c in enumerate(ranked)}
    rows = [(c, t.means[c], rank[c], c == t.best_id,
             t.test_metrics["accuracy"] if c == t.best_id else None,
             t.test_metrics["f1_weighted"] if c == t.best_id else None,
             t.test_metrics["roc_auc"] if c == t.best_id else None) for c in ranked]
    scores = spark.createDataFrame(
        rows, "candidate_id INT, mean_f1 DOUBLE, rank INT, is_best BOOLEAN, "
              "test_accuracy DOUBLE, test_f1 DOUBLE, test_roc_auc DOUBLE")
    return t.grid.join(scores, "candidate_id").select(
        "candidate_id", "n_estimators", "max_depth", "min_samples_split", "min_samples_leaf",
        "mean_f1", "rank", "is_best", "test_accuracy", "test_f1", "test_roc_auc")


# ---------------------------------------------------------------- serving

def serving_model(spark: SparkSession, tables_dir: str):
    """The tuned candidate refitted on the model's published feature list and saved, so
    request bodies that carry exactly those features can be scored."""
    state = version(spark, tables_dir)
    path = f"{_models_dir(spark, tables_dir)}/serving-{crc32(repr(state).encode()):08x}"

    def build():
        try:
            return fo.latest_model(spark, path)  # an earlier session searched the same tables
        except FileNotFoundError:
            pass  # none has yet
        names = model_feature_list(spark, tables_dir, "forest-tuned")
        t = tuning(spark, tables_dir)
        prepared = prepared_voyagers(spark, tables_dir)
        by_name = dict(zip(prepared.feature_names, prepared.preparation.columns.column_names()))
        absent = [n for n in names if n not in by_name]
        if absent:
            raise ValueError(f"features {absent} are absent from the prepared rows")
        cols = [f"_in{i}" for i in range(1, len(names) + 1)]
        best = tr.grid_settings(t.grid)[t.best_id]
        if prepared.binned is not None:
            binned = prepared.binned.of([prepared.feature_names.index(n) for n in names])
            return fo.save_model(spark, fo.fit_counts(spark, cols, binned, best), names, path)
        rows = prepared.split("train").select(
            SPEC.key, SPEC.label, *[F.col(by_name[n]).alias(c) for n, c in zip(names, cols)])
        frame = fo.training_frame(rows, SPEC.key, SPEC.label, cols, prepared.counts["train"])
        model = fo.fit(frame, cols, best)
        frame.unpersist()
        return fo.save_model(spark, model, names, path)
    return fo.load_model(spark, memo(spark, ("serving", state), build))


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = inference_requests(spark, tables_dir).dropDuplicates(["request_id"])
    return rq.parse_payloads(reqs).select("request_id", "malformed", "features", "n_keys")


def missing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = model_feature_list(spark, tables_dir, "forest-tuned")
    parsed = rq.parse_payloads(inference_requests(spark, tables_dir).dropDuplicates(
        ["request_id"]))
    out = rq.missing_features(parsed, names).where(~F.col("malformed"))
    return out.select("request_id", "missing", F.size("missing").cast("int").alias("n_missing"))


def align_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = model_feature_list(spark, tables_dir, "forest-tuned")
    parsed = rq.parse_payloads(inference_requests(spark, tables_dir).dropDuplicates(
        ["request_id"]))
    complete = rq.missing_features(parsed, names).where(
        ~F.col("malformed") & (F.size("missing") == 0))
    return complete.select("request_id", rq.aligned_values(names).alias("values"))


def route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses of all distinct requests; rejects are also written to their own table."""
    names = model_feature_list(spark, tables_dir, "forest-tuned")
    routed = rq.route_requests(inference_requests(spark, tables_dir), names).select(
        "request_id", "ts", "instance", "status", "reason", "missing")
    # Parse and route once: the written table feeds both the result and the rejects.
    out = new_output_dir(spark, "route-requests")
    routed.write.mode("overwrite").parquet(f"{out}/routed")
    routed = spark.read.parquet(f"{out}/routed")
    routed.where(F.col("status") != rq.OK_STATUS).write.mode("overwrite").parquet(
        f"{out}/rejects")
    return routed


def score_request_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses and rejects of a request table, written as separate tables."""
    from tabflow.plans.serving import score_requests
    model, names = serving_model(spark, tables_dir)
    scored = score_requests(inference_requests(spark, tables_dir), model, names,
                            SPEC.class_names)
    out = new_output_dir(spark, "score-requests")
    scored.write.parquet(f"{out}/scored")  # score once: both tables come from this one
    scored = spark.read.parquet(f"{out}/scored")
    ok = F.col("status") == rq.OK_STATUS
    scored.where(ok).write.parquet(f"{out}/responses")
    scored.where(~ok).write.parquet(f"{out}/rejects")
    return scored


def scored_request_log(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Score the requests, append their log rows to the table at ``path``, and return those."""
    from tabflow.plans.serving import append_outcomes
    model, names = serving_model(spark, tables_dir)
    return append_outcomes(inference_requests(spark, tables_dir), model, names,
                           SPEC.class_names, path)


def request_outcome_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A serving log of scored requests, which the monitoring jobs can read."""
    path = f"{lasting_root(spark)}/serving-log"
    return scored_request_log(spark, tables_dir, path).select(
        "request_id", "ts", "instance", "model_loaded", "status", "class_name", "confidence",
        "feature_count")


def monitor_scored_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and log the requests, then compute the serving metrics from those log rows."""
    path = f"{lasting_root(spark)}/serving-log"
    return monitor.monitor_request_log(scored_request_log(spark, tables_dir, path))


# ---------------------------------------------------------------- monitoring

def metric_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.metric_alerts(request_log(spark, tables_dir))


def monitor_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.monitor_request_log(request_log(spark, tables_dir))


def request_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.request_counters(request_log(spark, tables_dir))


def predictions_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.predictions_by_class(request_log(spark, tables_dir))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.latency_histogram(request_log(spark, tables_dir))


def last_prediction_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.last_prediction_gauges(request_log(spark, tables_dir))


def instance_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.instance_health(request_log(spark, tables_dir))


def metric_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.metric_snapshots(request_log(spark, tables_dir))


# ---------------------------------------------------------------- streams

def score_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the request table through the scoring query until it is drained, then
    return the responses and rejects it wrote."""
    from tabflow.streaming.scoring import read_scored, start_scoring
    from tabflow.streaming.sources import stream_table
    from tabflow.sources.tables import table_path
    model, names = serving_model(spark, tables_dir)
    out = new_output_dir(spark, "score-request-stream")
    requests = stream_table(spark, table_path(tables_dir, "inference_requests"))
    query = start_scoring(requests, model, names, SPEC.class_names, out, f"{out}/_checkpoint")
    query.awaitTermination()
    return read_scored(spark, out)


def metric_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the serving log through the metric query; return the current metrics."""
    from tabflow.streaming.metrics import read_current_metrics, start_metric_stream
    from tabflow.streaming.sources import stream_table
    from tabflow.sources.tables import table_path
    out = new_output_dir(spark, "metric-stream")
    log = stream_table(spark, table_path(tables_dir, "request_log"))
    start_metric_stream(log, out, f"{out}/_checkpoint").awaitTermination()
    return read_current_metrics(spark, out)


def metric_snapshot_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the serving log through the snapshot query; return the series as it is then."""
    from tabflow.streaming.snapshots import read_snapshots, start_snapshot_stream
    from tabflow.streaming.sources import stream_table
    from tabflow.sources.tables import table_path
    out = new_output_dir(spark, "metric-snapshots")
    log = stream_table(spark, table_path(tables_dir, "request_log"))
    start_snapshot_stream(log, out, f"{out}/_checkpoint").awaitTermination()
    return read_snapshots(spark, out)


def metric_increments_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the serving log through the five-second increment query; return the
    closed windows it appended."""
    from tabflow.streaming.metrics import start_metric_increments
    from tabflow.streaming.sources import stream_table
    from tabflow.sources.tables import table_path
    out = new_output_dir(spark, "metric-increments")
    log = stream_table(spark, table_path(tables_dir, "request_log"))
    start_metric_increments(log, out, f"{out}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/increments")
