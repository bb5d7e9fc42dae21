"""A forest that also learns from columns with any number of categories."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import forest as fo
from tabflow.operators.categories import (category_counts, code_columns, encode_categories,
                                          number_categories)
from tabflow.plans.prepare import Preparation, PreparedData
from tabflow.session import read_text
from tabflow.spec import DatasetSpec


@dataclass
class WideForest:
    """A forest with the preparation and the numbered categories that its inputs need."""

    model: fo.Model
    preparation: Preparation
    categories: DataFrame
    counts: dict[str, int]

    @property
    def inputs(self) -> list[str]:
        return self.preparation.columns.column_names() + code_columns(self.counts)

    def encode(self, cleaned: DataFrame, keep: list[str]) -> DataFrame:
        """Feature columns of cleaned records that still have their wide columns."""
        rows = self.preparation.columns.transform(cleaned, [*keep, *self.counts])
        return encode_categories(rows, self.categories, self.counts)

    def score(self, records: DataFrame, spec: DatasetSpec) -> DataFrame:
        """Key, prediction and probability of class 1 of raw records."""
        rows = self.encode(self.preparation.clean(records, spec), [spec.key])
        return fo.score(self.model, rows, self.inputs).select(
            spec.key, "prediction", F.col("probability")[1].alias("prob_1"))

    def save(self, spark: SparkSession, path: str) -> str:
        return fo.save_model(spark, self.model, self.inputs, path, {
            "preparation.json": self.preparation.to_json(), "categories": self.categories,
            "category_counts.json": json.dumps(self.counts)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WideForest":
        folder = fo.latest_model(spark, path)
        return cls(fo.load_model(spark, folder)[0], Preparation.load(spark, f"{folder}/preparation.json"),
                   spark.read.parquet(f"{folder}/categories"),
                   json.loads(read_text(spark, f"{folder}/category_counts.json")))


def fit_wide_forest(prepared: PreparedData, columns: list[str], settings: fo.ForestSettings
                    ) -> tuple[WideForest, DataFrame]:
    """Fit a forest on all features and the wide ``columns`` of the train rows.

    ``prepared.records`` must have kept these columns.  Returns the forest and the scored test rows.
    """
    spec = prepared.spec
    train = prepared.records.where("split = 'train'")
    categories = number_categories(train, columns).checkpoint()
    forest = WideForest(None, prepared.preparation, categories, category_counts(categories, columns))
    rows = forest.encode(prepared.records, [spec.key, "split", spec.label]).checkpoint()
    frame = fo.training_frame(rows.where("split = 'train'"), spec.key, spec.label, forest.inputs,
                              prepared.counts["train"])
    forest.model = fo.fit(frame, forest.inputs, settings)
    frame.unpersist()
    scored = fo.score(forest.model, rows.where("split = 'test'"), forest.inputs)
    return forest, scored.select(spec.key, F.col(spec.label).alias("label"), "prediction",
                                 F.col("probability")[1].alias("prob_1"))
