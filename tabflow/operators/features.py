"""Standard scaling and one-hot encoding, fitted on train rows and applied to any table.

``StandardScaler`` in MLlib divides by the sample deviation; the preparation here
uses the population deviation (divisor n), with a zero deviation replaced by 1.
One-hot columns come from each categorical column's distinct non-null training
values sorted by code point; none is dropped, and an unseen value (or NULL)
gives 0.0 in every column of that group.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class FittedColumns:
    """The fitted column transform: scaler statistics and vocabularies, in output order."""

    numeric: list[tuple[str, float | None, float]] = field(default_factory=list)
    categorical: list[tuple[str, list[str]]] = field(default_factory=list)
    shares: list[list[float]] = field(default_factory=list)   # of the train rows with each category

    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c, _, _ in self.numeric]
        for c, vocab in self.categorical:
            names += [f"cat__{c}_{v}" for v in vocab]
        return names

    def column_names(self) -> list[str]:
        """Positional column names of the features inside DataFrames.

        Feature names may differ only in case ('cat__sex_Female', 'cat__sex_female'),
        which Spark's case-insensitive resolution would confuse, so the real names
        appear only in outputs: map keys and CSV headers.
        """
        return [f"_f{i}" for i in range(1, len(self.feature_names()) + 1)]

    def feature_columns(self) -> list[Column]:
        exprs = []
        for c, mean, std in self.numeric:
            x = F.col(c).cast("double")
            exprs.append((x - F.lit(mean)) / F.lit(std) if mean is not None else F.lit(None))
        for c, vocab in self.categorical:
            exprs += [F.col(c).eqNullSafe(F.lit(v)).cast("double") for v in vocab]
        return [e.cast("double").alias(n) for e, n in zip(exprs, self.column_names())]

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """The kept columns followed by every output feature, in output order."""
        return df.select(*[F.col(k) for k in keep], *self.feature_columns())

    def as_map(self):
        """The feature columns as a map from feature name to value."""
        return F.map_from_arrays(F.array(*[F.lit(n) for n in self.feature_names()]),
                                 F.array(*[F.col(c) for c in self.column_names()]))

    def rows(self) -> list[tuple]:
        out, pos = [], 1
        for c, mean, std in self.numeric:
            out.append((pos, f"num__{c}", c, "num", mean, std, None))
            pos += 1
        for c, vocab in self.categorical:
            for v in vocab:
                out.append((pos, f"cat__{c}_{v}", c, "cat", None, None, v))
                pos += 1
        return out

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.rows(),
            "position INT, feature STRING, source_column STRING, kind STRING, "
            "mean DOUBLE, std DOUBLE, category STRING")

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "categorical": self.categorical,
                           "shares": self.shares})

    @classmethod
    def from_json(cls, text: str) -> "FittedColumns":
        d = json.loads(text)
        return cls([tuple(x) for x in d["numeric"]], [(c, list(v)) for c, v in d["categorical"]],
                   d["shares"])


def scaler_stats(train: DataFrame, columns) -> list[tuple[str, float | None, float]]:
    """Mean and population deviation of each column's non-null values, in one pass."""
    columns = list(columns)
    if not columns:
        return []
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    out = []
    for c in columns:
        std = row[f"s_{c}"]
        out.append((c, row[f"m_{c}"], 1.0 if std is None or std == 0 else std))
    return out


def category_shares(train: DataFrame, columns) -> list[tuple[str, dict[str, float]]]:
    """Distinct non-null values of each column in order, with the share of all rows that have each."""
    out = []
    for c in columns:
        counts = {r[0]: r["count"] for r in train.groupBy(c).count().collect()}
        total = sum(counts.values())
        out.append((c, {v: counts[v] / total for v in sorted(v for v in counts if v is not None)}))
    return out


def fit_columns(train: DataFrame, numeric, categorical) -> FittedColumns:
    """Fit the column transform on train rows, for the configured columns that exist."""
    present = set(train.columns)
    shares = category_shares(train, [c for c in categorical if c in present])
    return FittedColumns(scaler_stats(train, [c for c in numeric if c in present]),
                         [(c, list(found)) for c, found in shares],
                         [list(found.values()) for _, found in shares])


def standard_scale_long(records: DataFrame, fitted: FittedColumns, key: str,
                        split_col: str = "split") -> DataFrame:
    """One row per record and numeric column: raw, scaled, and the fitted mean and std."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("raw"),
                        F.lit(mean).cast("double").alias("mean"),
                        F.lit(std).cast("double").alias("std"))
               for c, mean, std in fitted.numeric]
    long = records.select(key, split_col, F.explode(F.array(*entries)).alias("e")).select(
        key, split_col, "e.column_name", "e.raw", "e.mean", "e.std")
    return long.select(key, split_col, "column_name", "raw",
                       ((F.col("raw") - F.col("mean")) / F.col("std")).alias("scaled"),
                       "mean", "std")


def one_hot_long(records: DataFrame, fitted: FittedColumns, key: str,
                 split_col: str = "split") -> DataFrame:
    """One row per record and vocabulary entry with its 0/1 value."""
    entries = [F.struct(F.lit(f"cat__{c}_{v}").alias("feature"),
                        F.col(c).eqNullSafe(F.lit(v)).cast("double").alias("value"))
               for c, vocab in fitted.categorical for v in vocab]
    return records.select(key, split_col, F.explode(F.array(*entries)).alias("e")).select(
        key, split_col, "e.feature", "e.value")
