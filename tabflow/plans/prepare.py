"""The preparation job: raw labelled table to scaled, encoded train and test rows.

Steps, in order: NaN to NULL; remove rows equal in every column (the key
included, so equal details under different keys both stay); derive family size
and the alone flag; fill missing values with exact medians and the mode; split by
class with exact quotas; fit scaling and encoding on the train rows; apply them to
both splits.  By default the fill values come from all deduplicated rows; with
``impute_on="train"`` they come from train rows only, so test rows cannot leak
into them.  The fitted statistics are saved, so new records can be prepared later
without refitting.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.columns import nan_to_null_all
from tabflow.operators import clean
from tabflow.operators.features import FittedColumns, fit_columns
from tabflow.operators.forest import BinnedCounts
from tabflow.operators.split import class_counts, split_quotas, stratified_split
from tabflow.session import new_output_dir, read_text, require_path, write_text
from tabflow.sources.csv_io import write_csv
from tabflow.spec import DatasetSpec


@dataclass
class Preparation:
    """Everything the preparation learns: fill values and the column transform."""

    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    columns: FittedColumns = field(default_factory=FittedColumns)

    def to_json(self) -> str:
        return json.dumps({"medians": self.medians, "modes": self.modes,
                           "columns": json.loads(self.columns.to_json())})

    @classmethod
    def from_json(cls, text: str) -> "Preparation":
        d = json.loads(text)
        return cls(d["medians"], d["modes"], FittedColumns.from_json(json.dumps(d["columns"])))

    def save(self, spark: SparkSession, path: str) -> str:
        write_text(spark, path, self.to_json())
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        return cls.from_json(read_text(spark, require_path(spark, path, "preparation")))

    def clean(self, df: DataFrame, spec: DatasetSpec) -> DataFrame:
        """Derive and fill without refitting (no deduplication: every record is kept)."""
        return impute(derive(nan_to_null_all(df), spec), {**self.medians, **self.modes})

    def features(self, df: DataFrame, spec: DatasetSpec, keep: list[str]) -> DataFrame:
        return self.columns.transform(self.clean(df, spec), keep)


def derive(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    if spec.family_size:
        df = clean.derive_family_size(df, spec.family_parts, spec.family_size)
    if spec.alone_flag:
        df = clean.derive_alone_flag(df, spec.family_size, spec.alone_flag)
    return df


def impute(df: DataFrame, values: dict) -> DataFrame:
    return clean.impute_values(df, {k: v for k, v in values.items() if k in df.columns})


@dataclass
class PreparedData:
    spec: DatasetSpec
    preparation: Preparation
    records: DataFrame          # cleaned records with key, label, split and clean columns
    features: DataFrame         # key, split, label, then every feature column in order
    counts: dict
    test_share: float
    seed: int
    out_dir: str | None = None
    binned: BinnedCounts | None = None   # of the train rows, once a forest has needed them

    @property
    def feature_names(self) -> list[str]:
        return self.preparation.columns.feature_names()

    def split(self, name: str) -> DataFrame:
        return self.features.where(F.col("split") == name)

    def as_map(self) -> DataFrame:
        s = self.spec
        return self.features.select(s.key, "split", s.label,
                                    self.preparation.columns.as_map().alias("features"))

    def manifest(self) -> dict:
        s = self.spec
        n_feat = len(self.feature_names)
        clean_cols = len(s.raw_columns) - len(s.drop_columns) + len(s.derived_columns)
        return {
            "dataset_name": s.name, "target_column": s.label,
            "raw_shape": [self.counts["raw"], len(s.raw_columns)],
            "clean_shape": [self.counts["clean"], clean_cols],
            "train_shape": [self.counts["train"], n_feat + 1],
            "test_shape": [self.counts["test"], n_feat + 1],
            "test_size": self.test_share, "random_state": self.seed,
            "drop_columns": list(s.drop_columns),
            "numeric_features": list(s.numeric_features),
            "categorical_features": list(s.categorical_features),
            "processed_feature_names": self.feature_names,
            "created_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(),
        }


def prepare(df: DataFrame, spec: DatasetSpec, test_share: float = 0.2, seed: int = 42,
            impute_on: str = "all") -> PreparedData:
    """Fit and apply the preparation; nothing is written."""
    if spec.label not in df.columns:
        raise ValueError(f"label column {spec.label!r} not found in the input table")
    if impute_on not in ("all", "train"):
        raise ValueError("impute_on must be 'all' or 'train'")
    raw = nan_to_null_all(df)
    deduped = clean.drop_duplicates(raw)
    # The deduplicated table feeds the statistics, the split and the transform;
    # a reliable checkpoint stops each of them from repeating the shuffle.
    # Columns that no later step reads are left out before the rows are stored.
    needed = {spec.key, spec.label, *spec.median_columns, *spec.mode_columns}
    deduped = derive(deduped, spec)
    deduped = deduped.select(*[c for c in deduped.columns if c not in spec.drop_columns or c in needed]
                             ).checkpoint(eager=True)
    n_raw = raw.count()
    counts = class_counts(deduped, spec.label)
    n_clean = sum(counts.values())
    quotas = split_quotas(counts, test_share)
    split = stratified_split(deduped, spec.key, spec.label, test_share, seed, counts)
    if impute_on == "train":
        split = split.checkpoint(eager=True)
        basis = split.where(F.col("split") == "train")
    else:
        basis = deduped
    prep = Preparation(clean.medians(basis, spec.median_columns),
                       clean.modes(basis, spec.mode_columns))
    filled = impute(split, {**prep.medians, **prep.modes})
    if impute_on == "all":
        filled = filled.checkpoint(eager=True)
    keep_cols = [c for c in filled.columns if c not in spec.drop_columns or c == spec.key]
    records = filled.select(*keep_cols)
    prep.columns = fit_columns(records.where(F.col("split") == "train"),
                               spec.numeric_features, spec.categorical_features)
    features = prep.columns.transform(records, [spec.key, "split", spec.label])
    n_test = sum(quotas.values())
    return PreparedData(spec, prep, records, features,
                        {"raw": n_raw, "clean": n_clean, "train": n_clean - n_test,
                         "test": n_test}, test_share, seed)


def write_prepared(spark: SparkSession, prepared: PreparedData, out_dir: str) -> PreparedData:
    """Write train and test CSV (key, features in manifest order, label), the manifest as
    JSON and the fitted statistics, all under ``out_dir``."""
    s = prepared.spec
    fitted = prepared.preparation.columns
    cols = [F.col(s.key), *[F.col(c).alias(n) for c, n in
                            zip(fitted.column_names(), fitted.feature_names())], F.col(s.label)]
    for name in ("train", "test"):
        write_csv(prepared.split(name).select(*cols), f"{out_dir}/{name}")
    write_text(spark, f"{out_dir}/manifest.json", json.dumps(prepared.manifest(), indent=2))
    prepared.preparation.save(spark, f"{out_dir}/preparation.json")
    prepared.out_dir = out_dir
    return prepared


def prepare_training_set(spark: SparkSession, df: DataFrame, spec: DatasetSpec,
                         out_dir: str | None = None, test_share: float = 0.2, seed: int = 42,
                         impute_on: str = "all") -> PreparedData:
    """Prepare, then write everything under ``out_dir`` (a new run folder by default)."""
    prepared = prepare(df, spec, test_share, seed, impute_on)
    return write_prepared(spark, prepared, out_dir or new_output_dir(spark, "prepare"))


MANIFEST_SCHEMA = (
    "dataset_name STRING, target_column STRING, raw_shape ARRAY<BIGINT>, "
    "clean_shape ARRAY<BIGINT>, train_shape ARRAY<BIGINT>, test_shape ARRAY<BIGINT>, "
    "test_size DOUBLE, random_state INT, drop_columns ARRAY<STRING>, "
    "numeric_features ARRAY<STRING>, categorical_features ARRAY<STRING>, "
    "processed_feature_names ARRAY<STRING>, created_at TIMESTAMP")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The manifest JSON as a one-row DataFrame."""
    require_path(spark, path, "manifest")
    return spark.read.schema(MANIFEST_SCHEMA).option("multiLine", "true").json(path)
