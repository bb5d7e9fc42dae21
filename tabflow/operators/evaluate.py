"""Classifier evaluation over any table of (group, label, prediction, score).

All metrics of a group derive from its confusion cells, so one grouped count over
the rows (combined map-side, so a run holding most rows is no harder than any
other) feeds accuracy, weighted precision, recall and F1 and the classification
report.  The ranking metrics group rows by distinct score and use bucketed prefix
sums, so no run's scores have to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.ranking import prefix_sums_below

EPS = 2.220446049250313e-16  # machine epsilon of a double, the clip for log loss


ONE_ROW = "1"  # how many rows a row stands for, as SQL: a column name after counting equal rows


def confusion_cells(df: DataFrame, group: list[str], label: str = "label",
                    prediction: str = "prediction", rows: str = ONE_ROW) -> DataFrame:
    """One row per group, true class and predicted class over the sorted union of the
    group's classes, zero cells included; ``share_of_true`` is n over the true class's rows."""
    counts = df.groupBy(*group, F.col(label).alias("true_class"),
                        F.col(prediction).alias("predicted_class")).agg(
        F.sum(F.expr(rows)).alias("n"))
    classes = counts.groupBy(*group).agg(F.array_sort(F.array_union(
        F.collect_set("true_class"), F.collect_set("predicted_class"))).alias("classes"))
    grid = (classes.select(*group, F.explode("classes").alias("true_class"), "classes")
            .select(*group, "true_class", F.explode("classes").alias("predicted_class")))
    cells = grid.join(counts, [*group, "true_class", "predicted_class"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("long"))
    return cells


def confusion_matrix(df: DataFrame, group: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    cells = confusion_cells(df, group, label, prediction)
    support = cells.groupBy(*group, "true_class").agg(F.sum("n").alias("_support"))
    return (cells.join(support, [*group, "true_class"])
            .select(*group, "true_class", "predicted_class", "n",
                    F.try_divide(F.col("n").cast("double"), F.col("_support"))
                    .alias("share_of_true")))


def class_stats(cells: DataFrame, group: list[str]) -> DataFrame:
    """support, predicted and true positives per group and class."""
    as_true = cells.select(*group, F.col("true_class").alias("class"), F.col("n").alias("sup"),
                           F.lit(0).cast("long").alias("pred"),
                           F.when(F.col("true_class") == F.col("predicted_class"), F.col("n"))
                           .otherwise(0).alias("tp"))
    as_pred = cells.select(*group, F.col("predicted_class").alias("class"),
                           F.lit(0).cast("long").alias("sup"), F.col("n").alias("pred"),
                           F.lit(0).cast("long").alias("tp"))
    return as_true.unionByName(as_pred).groupBy(*group, "class").agg(
        F.sum("sup").alias("support"), F.sum("pred").alias("predicted"),
        F.sum("tp").alias("tp"))


def _zero_div(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def per_class_scores(stats: DataFrame) -> DataFrame:
    tp, sup, pred = F.col("tp"), F.col("support"), F.col("predicted")
    return stats.withColumns({
        "precision": _zero_div(tp, pred),
        "recall": _zero_div(tp, sup),
        "f1": _zero_div(2 * tp, sup + pred),
    })


def classification_metrics(df: DataFrame, group: list[str], label: str = "label",
                           prediction: str = "prediction", rows: str = ONE_ROW) -> DataFrame:
    """n, correct, accuracy and weighted precision, recall and F1 per group."""
    cells = confusion_cells(df, group, label, prediction, rows)
    scores = per_class_scores(class_stats(cells, group))
    n = F.sum("support")
    return scores.groupBy(*group).agg(
        n.alias("n"), F.sum("tp").alias("correct"),
        (F.sum("tp") / n).alias("accuracy"),
        (F.sum(F.col("support") * F.col("precision")) / n).alias("precision_weighted"),
        (F.sum(F.col("support") * F.col("recall")) / n).alias("recall_weighted"),
        (F.sum(F.col("support") * F.col("f1")) / n).alias("f1_weighted"))


def classification_report(df: DataFrame, group: list[str], label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per class precision, recall, F1 and support, then accuracy, macro and weighted rows."""
    scores = per_class_scores(class_stats(confusion_cells(df, group, label, prediction), group))
    per_class = scores.select(*group, F.col("class").cast("string").alias("row_name"),
                              "precision", "recall", "f1", F.col("support").cast("long"),
                              F.lit(0).alias("_order"), F.col("class").alias("_class"))
    n = F.sum("support")
    totals = scores.groupBy(*group).agg(
        n.alias("_n"), F.sum("tp").alias("_tp"), F.avg("precision").alias("_mp"),
        F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        (F.sum(F.col("support") * F.col("precision")) / n).alias("_wp"),
        (F.sum(F.col("support") * F.col("recall")) / n).alias("_wr"),
        (F.sum(F.col("support") * F.col("f1")) / n).alias("_wf"))
    def row(name, p, r, f, order):
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        F.col("_n").cast("long").alias("support"), F.lit(order).alias("_order"))

    none = F.lit(None)
    summary = totals.select(*group, F.explode(F.array(
        row("accuracy", none, none, F.col("_tp") / F.col("_n"), 1),
        row("macro avg", F.col("_mp"), F.col("_mr"), F.col("_mf"), 2),
        row("weighted avg", F.col("_wp"), F.col("_wr"), F.col("_wf"), 3))).alias("r")).select(
        *group, "r.row_name", "r.precision", "r.recall", "r.f1", "r.support", "r._order",
        F.lit(None).cast("int").alias("_class"))
    return per_class.unionByName(summary)


def score_groups(df: DataFrame, group: list[str], label: str, score: str,
                 rows: str = ONE_ROW) -> DataFrame:
    """One row per group and distinct non-null score: positives, negatives, and the
    running counts of positives and negatives with a lower score."""
    scored = df.where(F.col(score).isNotNull())
    by_score = scored.groupBy(*group, F.col(score).alias("s")).agg(
        F.sum(F.when(F.col(label) == 1, F.expr(rows)).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) != 1, F.expr(rows)).otherwise(0)).alias("neg"))
    return prefix_sums_below(by_score, group, "s", ["pos", "neg"])


def _all_groups(df: DataFrame, group: list[str]) -> DataFrame:
    return df.select(*group).distinct()


def roc_auc(df: DataFrame, group: list[str], label: str = "label",
            score: str = "score", rows: str = ONE_ROW) -> DataFrame:
    """Exact area under the ROC curve, ties counted half: NULL with one class present,
    0.0 for a group without any score."""
    g = score_groups(df, group, label, score, rows)
    per = g.groupBy(*group).agg(
        F.sum(F.col("pos") * (F.col("below_neg") + F.col("neg") / 2.0)).alias("_area"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    n_scored = F.coalesce(F.col("_p") + F.col("_n"), F.lit(0)).cast("long")
    auc = (F.when(n_scored == 0, F.lit(0.0))
           .when((F.col("_p") == 0) | (F.col("_n") == 0), F.lit(None).cast("double"))
           .otherwise(F.col("_area") / (F.col("_p") * F.col("_n"))))
    return (_all_groups(df, group).join(per, group, "left")
            .select(*group, n_scored.alias("n_scored"), auc.alias("auc")))


def _curve_base(df, group, label, score):
    g = score_groups(df, group, label, score)
    totals = g.groupBy(*group).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    return g.join(totals, group).select(
        *group, F.col("s").alias("threshold"),
        (F.col("_P") - F.col("below_pos")).alias("_tp"),
        (F.col("_N") - F.col("below_neg")).alias("_fp"), "_P", "_N")


def roc_curve(df: DataFrame, group: list[str], label: str = "label",
              score: str = "score") -> DataFrame:
    """False and true positive rate at every distinct score t (positive when score >= t)."""
    b = _curve_base(df, group, label, score)
    return b.select(*group, "threshold",
                    F.try_divide(F.col("_fp").cast("double"), F.col("_N")).alias("fpr"),
                    F.try_divide(F.col("_tp").cast("double"), F.col("_P")).alias("tpr"))


def pr_curve(df: DataFrame, group: list[str], label: str = "label",
             score: str = "score") -> DataFrame:
    """Precision and recall at every distinct score t (positive when score >= t)."""
    b = _curve_base(df, group, label, score)
    return b.select(*group, "threshold",
                    F.try_divide(F.col("_tp").cast("double"), F.col("_tp") + F.col("_fp"))
                    .alias("precision"),
                    F.try_divide(F.col("_tp").cast("double"), F.col("_P")).alias("recall"))


def log_loss(df: DataFrame, group: list[str], label: str = "label",
             score: str = "score", rows: str = ONE_ROW) -> DataFrame:
    """Mean -ln p of the true class over scored rows, p clipped to [eps, 1 - eps]."""
    p = F.when(F.col(label) == 1, F.col(score)).otherwise(1 - F.col(score))
    clipped = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    scored = F.col(score).isNotNull()
    return df.groupBy(*group).agg(
        F.sum(F.when(scored, F.expr(rows)).otherwise(0)).cast("long").alias("n_scored"),
        F.try_divide(F.sum(F.when(scored, -F.log(clipped) * F.expr(rows))),
                     F.sum(F.when(scored, F.expr(rows)))).alias("log_loss"))


def evaluate_groups(df: DataFrame, group: list[str], label: str = "label",
                    prediction: str = "prediction", score: str = "score",
                    rows: str = ONE_ROW) -> DataFrame:
    """One record per group: size, accuracy, weighted precision, recall, F1, AUC, log loss.

    Equal rows are counted first, and every metric comes from those counts.
    """
    counted = df.groupBy(*group, label, prediction, score).agg(
        F.sum(F.expr(rows)).alias("copies"))
    m = classification_metrics(counted, group, label, prediction, "copies")
    auc = roc_auc(counted, group, label, score, "copies").select(*group,
                                                               F.col("auc").alias("roc_auc"))
    ll = log_loss(counted, group, label, score, "copies").select(*group, "log_loss")
    return m.join(auc, group).join(ll, group).select(
        *group, "n", "accuracy", "precision_weighted", "recall_weighted", "f1_weighted",
        "roc_auc", "log_loss")


def quality_by_group(scores: DataFrame, people: DataFrame, key: str, columns: list[str],
                     group: list[str]) -> DataFrame:
    """Quality of each group of ``scores`` by the values that ``people`` has in ``columns``.

    Rows of ``people`` that repeat a key are copies.  Scores of unknown keys count under a null
    value, like those of people without one.
    """
    known = people.select(key, *columns).dropDuplicates([key])
    # metrics join on the value, and nulls would not match: mark texts and leave nulls empty
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(
        F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias("value"))
        for c in columns])
    rows = (scores.join(known, key, "left")
            .select(*group, "label", "prediction", F.explode(entries).alias("e"))
            .select(*group, "label", "prediction", "e.column_name", "e.value"))
    by = [*group, "column_name", "value"]
    shares = rows.groupBy(*by).agg(F.avg((F.col("label") == 1).cast("double")).alias("label_share"),
                                   F.avg((F.col("prediction") == 1).cast("double"))
                                   .alias("predicted_share"))
    return (classification_metrics(rows, by).join(shares, by)
            .withColumn("value", F.when(F.col("value") != "", F.expr("substring(value, 2)")))
            .select(*by, F.col("n").cast("long").alias("n"), "label_share", "predicted_share",
                    "accuracy", "f1_weighted"))
