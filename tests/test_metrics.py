"""Metric operators: worked example, brute force, and equivalent SQL on the holdout table."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from casewise.operators import cumulative, metrics
from casewise.plans import evaluation
from conftest import assert_same_rows

# Ten predictions with two tied scores and one exactly at 0.5.
LABELS = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.55, 0.5, 0.3, 0.3, 0.2, 0.1]
PREDS = [1, 1, 1, 1, 1, 0, 0, 0, 0, 0]


@pytest.fixture(scope="module")
def example(spark):
    rows = [("s", "m", float(l), s, float(p)) for l, s, p in zip(LABELS, SCORES, PREDS)]
    return spark.createDataFrame(rows, "study string, model string, label double, score double, "
                                       "prediction double")


def test_confusion_matrix_example(example):
    got = {(r.actual, r.predicted): r.n_rows
           for r in metrics.confusion_matrix(example, ["study", "model"]).collect()}
    assert got == {(0, 0): 4, (0, 1): 2, (1, 0): 1, (1, 1): 3}


def test_classification_report_example(example):
    got = {r.report_line: r for r in
           metrics.classification_report(example, ["study", "model"]).collect()}
    assert got["Negativo"].precision == pytest.approx(0.8)
    assert got["Negativo"].recall == pytest.approx(4 / 6)
    assert got["Negativo"].f1 == pytest.approx(0.727273, abs=1e-6)
    assert got["Negativo"].support == 6
    assert got["Positivo"].precision == pytest.approx(0.6)
    assert got["Positivo"].recall == pytest.approx(0.75)
    assert got["Positivo"].f1 == pytest.approx(0.666667, abs=1e-6)
    assert got["accuracy"].f1 == pytest.approx(0.7) and got["accuracy"].precision is None
    assert got["macro avg"].precision == pytest.approx(0.7)
    assert got["macro avg"].recall == pytest.approx(0.708333, abs=1e-6)
    assert got["macro avg"].f1 == pytest.approx(0.696970, abs=1e-6)
    assert got["weighted avg"].precision == pytest.approx(0.72)
    assert got["weighted avg"].recall == pytest.approx(0.7)
    assert got["weighted avg"].f1 == pytest.approx(0.703030, abs=1e-6)
    assert got["weighted avg"].support == 10


def test_roc_curve_example(example):
    full = sorted(((r.threshold, r.fpr * 6, r.tpr * 4) for r in
                   metrics.roc_curve(example, ["study"], drop_intermediate=False).collect()),
                  reverse=True)
    want = [(float("inf"), 0, 0), (0.9, 0, 1), (0.8, 1, 2), (0.6, 1, 3), (0.55, 2, 3),
            (0.5, 3, 3), (0.3, 4, 4), (0.2, 5, 4), (0.1, 6, 4)]
    assert [(t, round(f), round(p)) for t, f, p in full] == want
    dropped = sorted((r.threshold for r in metrics.roc_curve(example, ["study"]).collect()),
                     reverse=True)
    assert dropped == [t for t, _, _ in want if t not in (0.55, 0.2)]


def test_auc_example(example):
    exact = metrics.roc_auc(example, ["study"]).first()
    assert exact.auc == pytest.approx(19 / 24)
    assert (exact.positives, exact.negatives) == (4, 6)
    assert metrics.roc_auc_binned(example, ["study"]).first().auc == pytest.approx(19 / 24)


def _brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_and_curve_match_brute_force_across_buckets(spark):
    rnd = random.Random(5)
    rows = []
    for g in ("a", "b", "c"):
        for _ in range(400):
            s = round(rnd.random(), 2) if g != "c" else rnd.choice([0.0, 0.5, 1.0, 0.25])
            rows.append((g, float(rnd.random() < s), s))
    # a group with one class only has no area
    rows += [("d", 1.0, 0.3), ("d", 1.0, 0.4)]
    df = spark.createDataFrame(rows, "g string, label double, score double")
    got = {r.g: r.auc for r in metrics.roc_auc(df, ["g"]).collect()}
    for g in ("a", "b", "c"):
        sub = [(l, s) for gg, l, s in rows if gg == g]
        assert got[g] == pytest.approx(_brute_auc(*zip(*sub)), abs=1e-12)
    assert got["d"] is None


def test_running_totals_cross_the_ranges_and_no_range_is_large(spark):
    # Made-up points: clustered values, two groups of very different size, a null group, a NaN.
    rows = [("a", 1 - 1e-9 * i, i % 5) for i in range(3000)] + [("b", float(i), 1) for i in range(7)]
    rows += [(None, 0.5, 2), (None, 0.25, 3), ("b", float("nan"), 4)]
    points = spark.createDataFrame(rows, "g string, score double, n long")
    for descending in (True, False):
        got = cumulative.running_totals(points, ["g"], "score", ["n"], descending)
        want, sign = {}, -1 if descending else 1
        for g in ("a", "b", None):
            ordered = sorted((r for r in rows if r[0] == g), key=lambda r: sign * (
                r[1] if r[1] == r[1] else math.inf))
            total = 0
            for r, after in zip(ordered, ordered[1:] + [(None, None, None)]):
                total += r[2]
                want[g, str(r[1])] = (total, after[2], sum(x[2] for x in ordered))
        assert {(r.g, str(r.score)): (r.cum_n, r.next_n, r.total_n) for r in got.collect()} == want
    # Adaptive execution would merge partitions as small as these.
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        got = cumulative.running_totals(points, ["g"], "score", ["n"])
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(merge)
    assert max(sizes) < 1500


def test_reversing_scores_gives_one_minus_auc(spark, mid_dir):
    h = spark.read.parquet(f"{mid_dir}/holdout_scores.parquet")
    a = {(r.study, r.model): r.auc for r in metrics.roc_auc(h, ["study", "model"]).collect()}
    r = {(x.study, x.model): x.auc for x in
         metrics.roc_auc(h.withColumn("score", -F.col("score")), ["study", "model"]).collect()}
    for k in a:
        assert a[k] + r[k] == pytest.approx(1.0, abs=1e-12)


def test_binned_auc_is_close_when_scores_exceed_bins(spark):
    rnd = random.Random(9)
    rows = [(float(rnd.random() < 0.3 + 0.4 * (i % 7) / 7), float(i) / 5000.0) for i in range(5000)]
    df = spark.createDataFrame(rows, "label double, score double")
    exact = metrics.roc_auc(df).first().auc
    binned = metrics.roc_auc_binned(df, num_bins=100).first().auc
    assert abs(exact - binned) < 0.005


def test_windows_are_not_single_partition(spark, small_dir):
    h = spark.read.parquet(f"{small_dir}/holdout_scores.parquet")
    plan = metrics.roc_curve(h, ["study", "model"])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


CASES = [
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.roc_curve_all_thresholds, evaluation.ROC_CURVE_ALL_THRESHOLDS_SQL),
    (evaluation.roc_auc_exact, evaluation.ROC_AUC_EXACT_SQL),
    (evaluation.roc_auc_binned, evaluation.ROC_AUC_BINNED_SQL),
    (evaluation.leaderboard_from_holdout, evaluation.LEADERBOARD_FROM_HOLDOUT_SQL),
    (evaluation.select_best_model, evaluation.SELECT_BEST_MODEL_SQL),
    (evaluation.format_decisions, evaluation.FORMAT_DECISIONS_SQL),
    (evaluation.evaluation_tables, evaluation.EVALUATION_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_calibration_matches_equivalent_sql(spark, odd_dir):
    assert_same_rows(evaluation.calibration_by_score_range(spark, odd_dir),
                     evaluation.CALIBRATION_BY_SCORE_RANGE_SQL, odd_dir)


def test_calibration_rows_add_up(spark, mid_dir):
    h = spark.read.parquet(f"{mid_dir}/holdout_scores.parquet")
    cal = metrics.calibration_table(h, ["study", "model"])
    assert cal.agg(F.sum("n_rows")).first()[0] == h.count()
    assert cal.where("bin < 0 or bin > 9").count() == 0


def test_average_precision_example(example):
    # Positives sit at ranks 1, 2 (tied with a negative), 4 and 7 (tied with a negative).
    got = metrics.average_precision(example, ["study"]).first().average_precision
    want = 0.25 * 1.0 + 0.25 * (2 / 3) + 0.25 * 0.75 + 0.25 * (4 / 8)
    assert got == pytest.approx(want)


@pytest.mark.parametrize("job,sql", [
    (evaluation.precision_recall_curve, evaluation.PRECISION_RECALL_CURVE_SQL),
    (evaluation.average_precision, evaluation.AVERAGE_PRECISION_SQL),
], ids=["precision_recall_curve", "average_precision"])
def test_pr_matches_equivalent_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_binned_area_stays_close_for_clustered_scores(spark):
    # Made-up scores: most rows tie at two scores, and a long tail has over 1000 others.
    df = spark.range(6000).selectExpr(
        "case when id < 2000 then 0.9 when id < 4000 then 0.1 else id / 1e7 end as score",
        "case when id < 2000 then 1.0 when id < 4000 then 0.0 else id % 2 end * 1D as label")
    exact, binned = metrics.roc_auc(df).first().auc, metrics.roc_auc_binned(df).first().auc
    assert abs(exact - binned) < 0.005


def test_area_interval_equals_row_by_row_ranks(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.random() < .4), rng.randrange(6) / 5) for g in "ab" for _ in range(60)]
    rows += [("one", 1.0, .5), ("one", 0.0, .5), ("one", 0.0, .2), ("none", 1.0, .1),
             ("sure", 1.0, .9), ("sure", 1.0, .8), ("sure", 0.0, .1), ("sure", 0.0, .2)]
    df = spark.createDataFrame(rows, "g string, label double, score double")
    got = {r.g: r for r in metrics.auc_interval(df, ["g"]).collect()}
    turned = {r.g: r for r in metrics.auc_interval(df.withColumn("score", -F.col("score")),
                                                   ["g"]).collect()}
    for g in "ab":
        p = [s for h, l, s in rows if h == g and l == 1]
        n = [s for h, l, s in rows if h == g and l == 0]
        of_p = [statistics.mean((x > y) + (x == y) / 2 for y in n) for x in p]
        of_n = [statistics.mean((x > y) + (x == y) / 2 for x in p) for y in n]
        error = (statistics.variance(of_p) / len(p) + statistics.variance(of_n) / len(n)) ** .5
        area = statistics.mean(of_p)
        assert got[g][1:] == pytest.approx((area, error, area - 1.96 * error, area + 1.96 * error))
        assert turned[g].std_error == pytest.approx(error) and turned[g].auc == pytest.approx(1 - area)
    assert tuple(got["one"])[1:] == (0.75, None, None, None)
    assert tuple(got["none"])[1:] == (None,) * 4 and tuple(got["sure"])[1:] == (1, 0, 1, 1)


def test_area_interval_matches_equivalent_sql(spark, odd_dir):
    assert_same_rows(evaluation.auc_confidence_interval(spark, odd_dir),
                     evaluation.AUC_CONFIDENCE_INTERVAL_SQL, odd_dir)


def test_rows_stored_once_count_as_often_as_they_occur(spark, tmp_path):
    from casewise.plans.evaluation import write_evaluation_tables

    once = spark.createDataFrame(
        [("s", "m", 1.0, 0.9, 1.0, 3), ("s", "m", 0.0, 0.9, 1.0, 2), ("s", "m", 1.0, 0.2, 0.0, 1),
         ("s", "m", 0.0, 0.1, 0.0, 5)],
        "study string, model string, label double, score double, prediction double, times long")
    repeated = once.withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).drop("copy", "times")
    got = write_evaluation_tables(once, str(tmp_path / "once"), times="times").collect()
    assert got == write_evaluation_tables(repeated, str(tmp_path / "all")).collect()
    for table in ("confusion_matrix", "classification_report", "roc_curve", "roc_auc"):
        a, b = (spark.read.parquet(str(tmp_path / x / table)) for x in ("once", "all"))
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
