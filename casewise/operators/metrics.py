"""Evaluation metrics of binary classifiers as distributed tables.

Input is a scored table with a 0/1 ``label``, a 0/1 ``prediction`` and a positive-class
``score``, plus any grouping columns (for instance study and model). Counts are partial
aggregates; curves and areas are built from one row per group and distinct score, with the
running sums of ``running_totals``, so no step collects predictions to the driver or funnels
a group through one task. Where equal rows are stored once, ``times`` names the column that says
how many rows each stands for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.operators.cumulative import running_totals

LABEL = "label"
SCORE = "score"
PREDICTION = "prediction"

# Names of the two class rows of a classification report: negative and positive class.
NEGATIVE_NAME = "Negativo"
POSITIVE_NAME = "Positivo"

DEFAULT_AUC_BINS = 1000


def _ratio(num: Column, den: Column) -> Column:
    """num / den, with 0/0 (or x/0) as 0.0."""
    return F.when(den != 0, num.cast("double") / den).otherwise(F.lit(0.0))


def rows_where(condition: Column, times: str | None = None) -> Column:
    """How many rows meet ``condition``; a row counts as often as its column ``times`` says."""
    if times is None:
        return F.count_if(condition).cast("bigint")
    return F.coalesce(F.sum(F.when(condition, F.col(times))), F.lit(0)).cast("bigint")


def class_counts(scored: DataFrame, by: Sequence[str], label: str = LABEL,
                 prediction: str = PREDICTION, times: str | None = None) -> DataFrame:
    """Per group, the four cells of the confusion matrix as columns n00, n01, n10, n11
    (actual, predicted)."""
    def cell(a: float, p: float) -> Column:
        return rows_where((F.col(label) == a) & (F.col(prediction) == p), times)

    return scored.groupBy(*by).agg(cell(0.0, 0.0).alias("n00"), cell(0.0, 1.0).alias("n01"),
                                   cell(1.0, 0.0).alias("n10"), cell(1.0, 1.0).alias("n11"))


def confusion_matrix(scored: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                     prediction: str = PREDICTION, times: str | None = None) -> DataFrame:
    """Exactly four rows per group: (actual, predicted, n_rows), zeros included."""
    cells = [(0, 0, "n00"), (0, 1, "n01"), (1, 0, "n10"), (1, 1, "n11")]
    counts = class_counts(scored, by, label, prediction, times)
    return counts.select(*by, F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                 F.col(n).alias("n_rows")) for a, p, n in cells])))


def _report_line(name: str, precision: Column, recall: Column, f1: Column, support: Column
                 ) -> Column:
    return F.struct(F.lit(name).alias("report_line"), precision.alias("precision"),
                    recall.alias("recall"), f1.alias("f1"), support.alias("support"))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                          prediction: str = PREDICTION, times: str | None = None) -> DataFrame:
    """Per group: one row per class, accuracy, and macro and weighted means.

    Precision, recall and F1 of a class treat it as the positive class; any 0/0 is 0. Both
    class rows exist even when a class has no rows.
    """
    c = class_counts(scored, by, label, prediction, times)
    n00, n01, n10, n11 = (F.col(x) for x in ("n00", "n01", "n10", "n11"))
    total = n00 + n01 + n10 + n11
    s0, s1 = n00 + n01, n10 + n11
    p0, r0 = _ratio(n00, n00 + n10), _ratio(n00, s0)
    p1, r1 = _ratio(n11, n11 + n01), _ratio(n11, s1)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, total)

    lines = [
        _report_line(NEGATIVE_NAME, p0, r0, f0, s0),
        _report_line(POSITIVE_NAME, p1, r1, f1, s1),
        _report_line("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"),
                     _ratio(n00 + n11, total), total),
        _report_line("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        _report_line("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1),
                     total),
    ]
    return c.select(*by, F.inline(F.array(*lines)))


def score_points(scored: DataFrame, by: Sequence[str], label: str = LABEL,
                 score: str = SCORE, times: str | None = None) -> DataFrame:
    """One row per group and distinct score with its positive and negative counts."""
    return scored.groupBy(*by, score).agg(
        rows_where(F.col(label) == 1.0, times).alias("pos"),
        rows_where(F.col(label) == 0.0, times).alias("neg"),
        F.lit(1).cast("bigint").alias("one"))


def roc_points(scored: DataFrame, by: Sequence[str] = (), label: str = LABEL,
               score: str = SCORE, times: str | None = None) -> DataFrame:
    """Per group and distinct score, descending: counts at the score (pos, neg), cumulative
    counts at or above it (tp, fp), its rank, the next lower score's counts, and the group
    totals P and N."""
    by = list(by)
    pts = running_totals(score_points(scored, by, label, score, times), by, score,
                         ["pos", "neg", "one"], descending=True)
    return pts.withColumnsRenamed({"cum_pos": "tp", "cum_neg": "fp", "cum_one": "rank",
                                   "total_pos": "P", "total_neg": "N", "total_one": "D"})


def _group_totals(scored: DataFrame, by: Sequence[str], label: str, times: str | None = None
                  ) -> DataFrame:
    return scored.groupBy(*by).agg(rows_where(F.col(label) == 1.0, times).alias("P"),
                                   rows_where(F.col(label) == 0.0, times).alias("N"))


def roc_curve(scored: DataFrame, by: Sequence[str] = (), drop_intermediate: bool = True,
              label: str = LABEL, score: str = SCORE, times: str | None = None) -> DataFrame:
    """ROC points (threshold, fpr, tpr) per group, from threshold +infinity down.

    With ``drop_intermediate`` an inner point whose step in equals its step out (in both fp
    and tp) is dropped, because it lies on the line between its neighbours; the highest and
    lowest score points always stay. fpr (tpr) is null when the group has no negatives
    (positives).
    """
    by = list(by)
    pts = roc_points(scored, by, label, score, times)
    if drop_intermediate:
        keep = ((F.col("rank") == 1) | F.col("next_pos").isNull()
                | (F.col("pos") != F.col("next_pos")) | (F.col("neg") != F.col("next_neg")))
        pts = pts.where(keep)
    curve = pts.select(*by, F.col(score).cast("double").alias("threshold"),
                       F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
                       F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"))
    start = _group_totals(scored, by, label, times).select(
        *by, F.lit(float("inf")).alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return start.unionByName(curve)


def precision_recall_curve(scored: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                           score: str = SCORE) -> DataFrame:
    """Per group and distinct score s (descending): precision and recall when every row
    scoring at least s is called positive. Recall is null when the group has no positives."""
    pts = roc_points(scored, by, label, score)
    return pts.select(*by, F.col(score).cast("double").alias("threshold"),
                      (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"))


def average_precision(scored: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                      score: str = SCORE) -> DataFrame:
    """Per group: the sum over distinct scores of (recall gained) x (precision there), the
    step-wise area under the precision-recall curve; null when the group has no positives."""
    pts = roc_points(scored, by, label, score)
    step = F.col("pos") / F.col("P") * (F.col("tp") / (F.col("tp") + F.col("fp")))
    return pts.groupBy(*by).agg(F.first("P").cast("bigint").alias("positives"),
                                F.sum(F.when(F.col("P") > 0, step)).alias("ap")) \
        .select(*by, "positives",
                F.when(F.col("positives") > 0, F.col("ap")).alias("average_precision"))


def roc_auc(scored: DataFrame, by: Sequence[str] = (), label: str = LABEL,
            score: str = SCORE, times: str | None = None) -> DataFrame:
    """Exact area under the ROC curve per group: the chance that a random positive scores
    above a random negative, ties counting half. Null when a class is empty."""
    by = list(by)
    pts = roc_points(scored, by, label, score, times)
    area = F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0))
    agg = pts.groupBy(*by).agg(area.alias("area"), F.first("P").alias("P"),
                               F.first("N").alias("N"))
    return agg.select(*by, F.col("P").cast("bigint").alias("positives"),
                      F.col("N").cast("bigint").alias("negatives"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("area") / (F.col("P").cast("double") * F.col("N")))
                      .alias("auc"))


def auc_interval(scored: DataFrame, by: Sequence[str] = (), z: float = 1.96, label: str = LABEL,
                 score: str = SCORE) -> DataFrame:
    """Exact area under the ROC curve per group with its standard error and the bounds ``z`` errors
    below and above, which may lie outside [0, 1].

    Each row has a value: the share of the other class that it is ranked correctly against, ties
    counting half. Both classes' values have the area as their mean, and their variances, each
    divided by the class's size, add up to the area's. With fewer than two rows in a class the error
    is null.
    """
    by = list(by)
    pts = roc_points(scored, by, label, score)
    half = F.lit(2.0)
    pts = pts.withColumns({
        "of_positive": (F.col("N") - F.col("fp") + F.col("neg") / half) / F.nullif("N", F.lit(0)),
        "of_negative": (F.col("tp") - F.col("pos") / half) / F.nullif("P", F.lit(0))})
    # Squared distances from the mean keep small variances exact; so the mean comes first.
    means = pts.groupBy(*by).agg((F.sum(F.col("of_positive") * F.col("pos")) / F.nullif(
        F.first("P"), F.lit(0))).alias("auc"))
    far = {c: F.sum(F.col(n) * (F.col(v) - F.col("auc")) ** 2)
           for c, n, v in (("p", "pos", "of_positive"), ("n", "neg", "of_negative"))}
    spread = _joined(pts, means, by).groupBy(*by, "auc").agg(
        F.first("P").alias("P"), F.first("N").alias("N"), far["p"].alias("far_p"), far["n"].alias("far_n"))
    error = F.when((F.col("P") > 1) & (F.col("N") > 1), F.sqrt(
        F.col("far_p") / (F.col("P") - 1) / F.col("P")
        + F.col("far_n") / (F.col("N") - 1) / F.col("N")))
    return spread.withColumn("std_error", error).select(
        *by, "auc", "std_error", (F.col("auc") - z * F.col("std_error")).alias("low"),
        (F.col("auc") + z * F.col("std_error")).alias("high"))


def _joined(points: DataFrame, groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """``points`` with the columns of their group's row in ``groups``; nulls match."""
    renamed = groups.withColumnsRenamed({c: f"__of_{c}" for c in by})
    same = F.lit(True)
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"__of_{c}"))
    return points.join(renamed, same).drop(*[f"__of_{c}" for c in by])


def roc_auc_binned(scored: DataFrame, by: Sequence[str] = (), num_bins: int = DEFAULT_AUC_BINS,
                   label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Area under the ROC curve after merging neighbouring scores into at most ``num_bins``
    bins. Exact when a group has at most ``num_bins`` distinct scores; else a bin spans equal
    steps of the mean of both classes' cumulative shares, so that the error stays under
    ``2 / num_bins`` however the scores cluster. Null when a class is empty."""
    by = list(by)
    pts = roc_points(scored, by, label, score)
    before = ((F.col("tp") - F.col("pos")) / F.greatest("P", F.lit(1))
              + (F.col("fp") - F.col("neg")) / F.greatest("N", F.lit(1))) / 2
    pts = pts.withColumn("bin", F.when(F.col("D") <= num_bins, F.col("rank")).otherwise(
        F.least(F.floor(before * num_bins), F.lit(num_bins - 1))))
    bins = pts.groupBy(*by, "bin").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.max("tp").alias("tp"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    area = F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0))
    agg = bins.groupBy(*by).agg(area.alias("area"), F.first("P").alias("P"),
                                F.first("N").alias("N"))
    return agg.select(*by, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                  F.col("area") / (F.col("P").cast("double") * F.col("N")))
                      .alias("auc"))


def best_by_auc(board: DataFrame, by: Sequence[str], auc: str = "auc",
                position: str = "position") -> Column:
    """A boolean column over a leaderboard: true for the one row per group with the highest
    non-null auc above 0, the lower position winning exact ties."""
    eligible = F.col(auc).isNotNull() & ~F.isnan(auc) & (F.col(auc) > 0)
    order = Window.partitionBy(*by).orderBy(
        eligible.desc(), F.col(auc).desc_nulls_last(), F.col(position).asc_nulls_last())
    return eligible & (F.row_number().over(order) == 1)


def calibration_table(scored: DataFrame, by: Sequence[str] = (), bins: int = 10,
                      label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Reliability of probability scores: scores in [0, 1] cut into ``bins`` equal-width
    bins (a score of exactly 1 joins the top bin; out-of-range scores are clipped), with per
    bin the rows, the mean score and the observed share of positives."""
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return (scored.withColumn("bin", b).groupBy(*by, "bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg(score).alias("mean_score"),
        F.avg(F.when(F.col(label) == 1.0, 1.0).otherwise(0.0)).alias("positive_rate"))
        .select(*by, "bin", (F.col("bin") / bins).alias("lower"),
                ((F.col("bin") + 1) / bins).alias("upper"), "n_rows", "mean_score",
                "positive_rate"))
