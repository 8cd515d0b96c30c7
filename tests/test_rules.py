"""Edge rules: key merging, tie-breaking, one-class groups, counts that must add up."""

from pyspark.sql import functions as F

from casewise.functions.codes import clean_key
from casewise.operators import metrics
from casewise.plans import evaluation


def test_deleting_spaces_merges_differently_split_keys(spark):
    # made-up keys for the test
    df = spark.createDataFrame([("1 23",), ("12 3",), ("12 3",)], "k string")
    got = [r.c for r in df.select(clean_key("k").alias("c")).collect()]
    assert got[0] == got[1] == "123" and got[2] == "12 3"


def test_exact_tie_goes_to_the_earlier_candidate(spark):
    board = spark.createDataFrame(
        [("s", "gbt", 1, 0.8), ("s", "random_forest", 2, 0.8),
         ("t", "gbt", 1, 0.7), ("t", "random_forest", 2, 0.9),
         ("u", "gbt", 1, 0.0), ("u", "random_forest", 2, None)],
        "study string, model string, position int, auc double")
    got = {(r.study, r.model): r.w for r in
           board.select("study", "model", metrics.best_by_auc(board, ["study"]).alias("w"))
           .collect()}
    assert got[("s", "gbt")] and not got[("s", "random_forest")]
    assert got[("t", "random_forest")] and not got[("t", "gbt")]
    assert not got[("u", "gbt")] and not got[("u", "random_forest")]


def test_one_class_group_still_reports_both_classes(spark):
    df = spark.createDataFrame([(1.0, 0.9, 1.0), (1.0, 0.2, 0.0)],
                               "label double, score double, prediction double")
    rep = {r.report_line: r for r in metrics.classification_report(df).collect()}
    assert rep["Negativo"].support == 0 and rep["Negativo"].precision == 0.0
    assert rep["Positivo"].recall == 0.5
    assert metrics.roc_auc(df).first().auc is None
    assert metrics.roc_auc_binned(df).first().auc is None
    curve = metrics.roc_curve(df).collect()
    assert all(r.fpr is None for r in curve)


def test_confusion_cells_add_up(spark, mid_dir):
    cm = evaluation.confusion_matrix(spark, mid_dir)
    h = spark.read.parquet(f"{mid_dir}/holdout_scores.parquet")
    sums = {(r.study, r.model): r.n for r in cm.groupBy("study", "model")
            .agg(F.sum("n_rows").alias("n")).collect()}
    rows = {(r.study, r.model): r["count"] for r in h.groupBy("study", "model").count().collect()}
    assert sums == rows
    assert cm.groupBy("study", "model").count().where("count != 4").count() == 0
