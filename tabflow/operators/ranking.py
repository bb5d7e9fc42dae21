"""Ranks and running totals without a one-task window.

A window partitioned by a label of two values, or by a model run, sends all its
rows to one task.  These helpers split the order into buckets that are themselves
in order (a hash prefix, or approximate quantile bounds), count each bucket, turn
the small table of bucket counts into offsets, and finish with a window inside
each bucket.  The result equals the plain window result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import new_output_dir

ROW_BITS = 33   # of monotonically_increasing_id that count the rows of a partition


def hex_digits_for(n_rows: int, rows_per_bucket: int = 200_000, max_digits: int = 6) -> int:
    """Hash-prefix length so that a bucket holds about ``rows_per_bucket`` rows."""
    if n_rows <= rows_per_bucket:
        return 1
    return max(1, min(max_digits, math.ceil(math.log(n_rows / rows_per_bucket, 16))))


def bucketed_row_number(df: DataFrame, part_cols: list[str], bucket_col: str,
                        order_cols: list, out_col: str) -> DataFrame:
    """``row_number()`` over ``partitionBy(part_cols).orderBy(bucket_col, *order_cols)``.

    ``bucket_col`` must be consistent with the order (every row of a lower bucket
    sorts first).  Work spreads over parts × buckets tasks.
    """
    counts = df.groupBy(*part_cols, bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part_cols).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*part_cols, bucket_col,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = df.join(offsets, [*part_cols, bucket_col])
    within = Window.partitionBy(*part_cols, bucket_col).orderBy(*order_cols)
    return joined.withColumn(out_col, F.col("_offset") + F.row_number().over(within)).drop(
        "_offset")


def prefix_sums_below(df: DataFrame, part_cols: list[str], order_col: str,
                      value_cols: list[str], n_buckets: int = 256) -> DataFrame:
    """For rows with one distinct ``order_col`` per part, add ``below_<v>``: the sum of
    ``v`` over rows of the same part with a smaller ``order_col``.

    Buckets come from approximate quantiles of ``order_col`` within each part; the
    bounds table holds one small array per part.  Its row count grows with the number
    of parts, so it carries no broadcast hint: adaptive execution broadcasts it when
    its measured size is under the broadcast threshold and shuffles it otherwise.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*part_cols).agg(
        F.percentile_approx(order_col, probs, 10 * n_buckets).alias("_bounds"))
    x = F.col(order_col)
    with_bucket = df.join(bounds, part_cols, "left").withColumn(
        "_b", F.size(F.filter("_bounds", lambda b: b < x))).drop("_bounds")
    sums = with_bucket.groupBy(*part_cols, "_b").agg(
        *[F.sum(v).alias(f"_s_{v}") for v in value_cols])
    before = Window.partitionBy(*part_cols).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sums.select(*part_cols, "_b", *[
        F.coalesce(F.sum(f"_s_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
        for v in value_cols])
    within = Window.partitionBy(*part_cols, "_b").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    out = with_bucket.join(offsets, [*part_cols, "_b"])
    for v in value_cols:
        out = out.withColumn(
            f"below_{v}", F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0)))
    return out.drop("_b", *[f"_o_{v}" for v in value_cols])


def numbered(df: DataFrame, group: str, order_cols: list[str]) -> DataFrame:
    """Add each row's ``position`` in its group, from 0, and the ``size`` of the group.

    Rows are sorted over the whole cluster and saved with their place in their partition.  Counting
    what each partition holds of a group turns places into positions, so a group may be larger than
    any task.  ``group`` must not be null.  The table is read twice; save it first if it is costly.
    """
    out = new_output_dir(df.sparkSession, "numbered")
    (df.repartitionByRange(group, *order_cols).sortWithinPartitions(group, *order_cols)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(out))
    rows = df.sparkSession.read.parquet(out).withColumn("_part", F.shiftright("_row", ROW_BITS))
    whole = Window.partitionBy(group)
    parts = rows.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        group, "_part", F.sum("_n").over(whole).alias("size"),
        (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return rows.join(parts, [group, "_part"]).withColumn(
        "position", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")
