"""Exploratory profile of a table, returned as numbers rather than plots.

Every result is in long form (one row per column, pair, bin or grid point), built
from a handful of aggregates: one pass for counts, moments and correlations (``summarise``),
the bucketed order statistics of ``quantiles`` for medians and quartiles, and grouped
counts that combine map-side before any shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.columns import nan_to_null, present
from tabflow.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


@dataclass(frozen=True)
class Summary:
    """What one pass over a table tells about its columns; NaN counts as missing."""

    n_rows: int
    present: dict[str, int]
    moments: dict[str, dict]     # count, mean, std (of a sample), min and max
    correlations: dict[tuple[str, str], float | None]


def _correlation(n, sxy, sxx, syy) -> float | None:
    if not n or n < 2 or not sxx or not syy:
        return None
    return max(-1.0, min(1.0, sxy / math.sqrt(sxx) / math.sqrt(syy)))


def summarise(df: DataFrame, counted: list[str] = (), measured: list[str] = (),
              correlated: list[str] = ()) -> Summary:
    """Present values of ``counted`` columns, moments of ``measured`` ones and correlations
    between ``correlated`` ones, all from a single aggregate."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}

    def number(c: str) -> Column:
        return nan_to_null(F.col(f"`{c}`").cast("double"))

    pairs = [(a, b) for i, a in enumerate(correlated) for b in correlated[i:]]
    aggs = [F.count(F.lit(1))]
    for c in counted:
        x = F.col(f"`{c}`")
        aggs.append(F.count_if(present(x) if c in floating else x.isNotNull()))
    for c in measured:
        aggs += [f(number(c)) for f in (F.count, F.avg, F.stddev_samp, F.min, F.max)]
    for a, b in pairs:
        aggs += [f(number(a), number(b)) for f in (F.regr_count, F.regr_sxy, F.regr_sxx, F.regr_syy)]
    row = iter(df.agg(*[x.alias(f"_{i}") for i, x in enumerate(aggs)]).first())

    def take(names: tuple[str, ...]) -> dict:
        return {name: next(row) for name in names}

    n_rows = next(row)
    found = {c: next(row) for c in counted}
    moments = {c: take(("count", "mean", "std", "min", "max")) for c in measured}
    correlations = {pair: _correlation(**take(("n", "sxy", "sxx", "syy"))) for pair in pairs}
    return Summary(n_rows, found, moments,
                   correlations | {(b, a): r for (a, b), r in correlations.items()})


def table_info(df: DataFrame, known: Summary | None = None) -> DataFrame:
    """Per column: 1-based position, lower-case Spark SQL type, count of present values,
    and the table's row and column counts."""
    known = known or summarise(df, counted=df.columns)
    return df.sparkSession.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString(), known.present[f.name], known.n_rows,
          len(df.columns)) for i, f in enumerate(df.schema.fields)],
        "column_name STRING, position INT, data_type STRING, non_null BIGINT, "
        "n_rows BIGINT, n_columns INT")


def describe_numeric(df: DataFrame, columns: list[str] | None = None,
                     known: Summary | None = None,
                     quartiles: dict[str, dict] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    columns = columns or numeric_columns(df)
    moments = (known or summarise(df, measured=columns)).moments
    q = quartiles or exact_quantiles(df, columns, QUARTILES, moments)
    rows = [(c, m["count"], m["mean"], m["std"], m["min"], q[c][0.25], q[c][0.5], q[c][0.75],
             m["max"]) for c in columns for m in [moments[c]]]
    return df.sparkSession.createDataFrame(
        rows, "column_name STRING, count BIGINT, mean DOUBLE, std DOUBLE, min DOUBLE, "
              "q25 DOUBLE, q50 DOUBLE, q75 DOUBLE, max DOUBLE")


def _long_text(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("v")).select("v.column_name", "v.value")


def describe_categorical(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column: present values, distinct values, the commonest value (ties to the
    smallest by code point) and its frequency."""
    columns = columns or text_columns(df)
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                  "column_name STRING, _pos INT")
    counted = (_long_text(df, columns).where(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    summary = counted.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min_by(F.struct(F.col("value"), F.col("n")),
                 F.struct(-F.col("n"), F.col("value"))).alias("top"))
    return (F.broadcast(names).join(summary, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                    F.col("top.value").alias("top"), F.col("top.n").cast("long").alias("freq"),
                    "_pos")
            .orderBy("_pos").drop("_pos"))


def null_counts(df: DataFrame, known: Summary | None = None) -> DataFrame:
    """Missing values (NULL or NaN) per column; order_no ranks by count, then position."""
    known = known or summarise(df, counted=df.columns)
    ranked = sorted(((c, known.n_rows - known.present[c]) for c in df.columns), key=lambda t: -t[1])
    return df.sparkSession.createDataFrame(
        [(name, n, order + 1) for order, (name, n) in enumerate(ranked)],
        "column_name STRING, missing BIGINT, order_no INT")


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULL equals NULL, NaN equals NaN) and their difference."""
    copies = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("n_rows"),
                      F.count(F.lit(1)).alias("distinct_rows")).withColumn(
        "duplicates", F.col("n_rows") - F.col("distinct_rows"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each non-null value of a column."""
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    # The grouped table holds one row per distinct value, so the total is a small window.
    return counted.select(column, "n", (F.col("n") / F.sum("n").over(total)).alias("share"))


def crosstab_by_label(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Row counts per (column, exact value, label) pair that occurs; NULLs left out."""
    long = df.select(F.col(label), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("v")).select("v.column_name", "v.value", label)
    return (long.where(F.col("value").isNotNull() & F.col(label).isNotNull())
            .groupBy("column_name", "value", label).agg(F.count(F.lit(1)).alias("n")))


def _histogram_plan(st: dict, q: dict):
    """Bin count and edges from the column's count, range and interquartile range."""
    n, lo, hi = st["count"], st["min"], st["max"]
    if not n:
        return None
    if lo == hi:
        return {"k": 1, "lo": lo - 0.5, "hi": hi + 0.5}
    r = hi - lo
    iqr = q[0.75] - q[0.25]
    sturges = r / (math.log2(n) + 1)
    fd = 2 * iqr * n ** (-1 / 3)
    width = min(sturges, max(fd, r / (2 * math.sqrt(n))))
    return {"k": max(1, math.ceil(r / width)), "lo": lo, "hi": hi}


def histogram_plans(df: DataFrame, columns: list[str]) -> dict[str, dict | None]:
    q = exact_quantiles(df, columns, [0.25, 0.75])
    return {c: _histogram_plan(q[c], q[c]) for c in columns}


def histogram(df: DataFrame, columns: list[str], plans: dict | None = None) -> DataFrame:
    """Equal-width bins per column; each bin is half-open except the last, which holds the
    maximum; empty bins are included."""
    plans = plans or histogram_plans(df, columns)
    params = [(c, p["k"], float(p["lo"]), float(p["hi"])) for c in columns if (p := plans[c])]
    if not params:
        return df.sparkSession.createDataFrame(
            [], "column_name STRING, bin INT, lo DOUBLE, hi DOUBLE, n BIGINT")
    shape = df.sparkSession.createDataFrame(
        params, "column_name STRING, k INT, first DOUBLE, last DOUBLE")
    width = (F.col("last") - F.col("first")) / F.col("k")

    def low(number: Column) -> Column:
        return F.col("first") + (number - 1) * width

    def high(number: Column) -> Column:
        return F.when(number == F.col("k"), F.col("last")).otherwise(low(number + 1))

    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("x"))
        for c, *_ in params])).alias("v")).select("v.column_name", "v.x")
    x, guess = F.col("x"), F.col("guess")
    binned = long.where(x.isNotNull()).join(F.broadcast(shape), "column_name").withColumn(
        "guess", F.least(F.greatest(F.floor((x - F.col("first")) / width) + 1, F.lit(1)),
                         F.col("k")).cast("int"))
    # Correct the arithmetic guess against the exact edges, so a value on an edge
    # lands in the bin that starts there.
    counts = binned.withColumn(
        "bin", F.when(x < low(guess), guess - 1)
        .when((x >= high(guess)) & (guess < F.col("k")), guess + 1).otherwise(guess)).groupBy(
        "column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    number = F.col("bin")
    grid = shape.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("k")))).select(
        "column_name", "bin", low(number).alias("lo"), high(number).alias("hi"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lo", "hi",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def kde(df: DataFrame, columns: list[str], points: int = 200,
        plans: dict | None = None, known: Summary | None = None) -> DataFrame:
    """Gaussian density on an even grid from min to max, bandwidth sample std · n^(-1/5);
    ``scaled`` multiplies by n and the histogram bin width, as drawn over the histogram.

    Values are first counted by distinct value, so the work is distinct values × grid
    points, combined map-side per grid point.
    """
    spark = df.sparkSession
    plans = plans or histogram_plans(df, columns)
    moments = (known or summarise(df, measured=columns)).moments
    grid_rows = []
    for c in columns:
        n, s, lo, hi = (moments[c][name] for name in ("count", "std", "min", "max"))
        if n is None or n < 2 or lo == hi or not s:
            continue
        h = s * n ** (-1 / 5)
        p = plans[c]
        width = (p["hi"] - p["lo"]) / p["k"]
        for j in range(points):
            grid_rows.append((c, j, lo + j * (hi - lo) / (points - 1), h, float(n), width))
    schema = "column_name STRING, point INT, x DOUBLE, density DOUBLE, scaled DOUBLE"
    if not grid_rows:
        return spark.createDataFrame([], schema)
    grid = spark.createDataFrame(grid_rows, "column_name STRING, point INT, gx DOUBLE, "
                                            "h DOUBLE, n DOUBLE, width DOUBLE")
    used = sorted({r[0] for r in grid_rows})
    values = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("v"))
        for c in used])).alias("e")).select("e.column_name", "e.v")
        .where(F.col("v").isNotNull())
        .groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("m")))
    z = (F.col("gx") - F.col("v")) / F.col("h")
    dens = (values.join(F.broadcast(grid), "column_name")
            .groupBy("column_name", "point")
            .agg(F.first("gx").alias("x"), F.first("n").alias("n"), F.first("h").alias("h"),
                 F.first("width").alias("width"),
                 F.sum(F.col("m") * F.exp(-0.5 * z * z)).alias("k_sum")))
    density = F.col("k_sum") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    return dens.select("column_name", "point", "x", density.alias("density"),
                       (density * F.col("n") * F.col("width")).alias("scaled"))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None,
                       known: Summary | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present;
    NULL below two such rows or for a constant column; one pass for all pairs."""
    columns = columns or numeric_columns(df)
    found = (known or summarise(df, correlated=columns)).correlations
    return df.sparkSession.createDataFrame(
        [(a, b, found[(a, b)]) for a in columns for b in columns],
        "col_a STRING, col_b STRING, corr DOUBLE")


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The n rows with the smallest key (a distributed top-k), numbered 1..n."""
    top = df.orderBy(key).limit(n)
    return top.select(F.row_number().over(Window.orderBy(key)).cast("int").alias("row_no"),
                      *df.columns)


def profile_table(df: DataFrame, key: str, label: str, distribution_columns: list[str],
                  crosstab_columns: list[str]) -> dict[str, DataFrame]:
    """The whole profile, one DataFrame per section."""
    nums = numeric_columns(df)
    dist = [c for c in distribution_columns if c in df.columns]
    known = summarise(df, df.columns, nums, nums)
    quartiles = exact_quantiles(df, nums, QUARTILES, known.moments)
    plans = {c: _histogram_plan(quartiles[c], quartiles[c]) for c in dist}
    return {
        "table_info": table_info(df, known),
        "describe_numeric": describe_numeric(df, nums, known, quartiles),
        "describe_categorical": describe_categorical(df),
        "null_counts": null_counts(df, known),
        "duplicate_count": duplicate_count(df),
        "value_counts": value_counts(df, label),
        "crosstab_by_label": crosstab_by_label(
            df, [c for c in crosstab_columns if c in df.columns], label),
        "histogram": histogram(df, dist, plans),
        "kde": kde(df, dist, plans=plans, known=known),
        "correlation_matrix": correlation_matrix(df, nums, known),
        "head": head(df, key),
    }


def profile_long(spark: SparkSession, sections: dict[str, DataFrame]) -> DataFrame:
    """All sections as one table of (section, row_no, record as JSON)."""
    out = None
    for name, part in sections.items():
        one = part.select(F.lit(name).alias("section"),
                          F.to_json(F.struct(*[F.col(f"`{c}`") for c in part.columns]))
                          .alias("record"))
        out = one if out is None else out.unionByName(one)
    return out
