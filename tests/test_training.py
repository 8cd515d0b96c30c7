"""Model training and comparison. Tree structure is not pinned; areas have floors."""

import pytest
from pyspark.sql import functions as F

from casewise.operators import metrics
from casewise.operators.models import Candidate, gbt, positive_probability
from casewise.plans import masters, training
from casewise.plans.studies import PREGNANCY, VIOLENCE


@pytest.fixture(scope="module")
def violence_run(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("models"))
    return training.train_study(masters.violence_master(spark, small_dir), VIOLENCE, root), root


def test_leaderboard_and_winner(violence_run, spark):
    run, root = violence_run
    board = run.leaderboard(spark).collect()
    assert [r.model for r in board] == ["gbt", "random_forest"]
    assert sum(r.winner for r in board) == 1
    best = max((r for r in board), key=lambda r: (r.auc, -r.position))
    assert best.winner and best.auc > 0.55
    assert all(r.error is None for r in board)
    assert all(r.test_rows == board[0].test_rows for r in board)


def test_split_is_disjoint_and_complete(spark, small_dir):
    from casewise.operators.models import training_split
    master = masters.violence_master(spark, small_dir).withColumn(
        "row_id", F.monotonically_increasing_id())
    prepared, _ = training.prepare(master.drop("row_id"), VIOLENCE)
    prepared = prepared.withColumn("row_id", F.monotonically_increasing_id())
    split = training_split(prepared, VIOLENCE.label)
    train_ids = split.train.select("row_id").distinct()
    test_ids = split.test.select("row_id")
    assert train_ids.intersect(test_ids).count() == 0
    assert train_ids.count() + test_ids.count() == prepared.count()
    share = test_ids.count() / prepared.count()
    assert 0.2 < share < 0.4
    split.release()


def test_failed_candidate_does_not_stop_the_other(spark, small_dir, tmp_path):
    def broken(label):
        raise ValueError("made-up failure for the test")

    cands = (Candidate("gbt", 1, broken), Candidate("random_forest", 2,
                                                    training.random_forest))
    run = training.train_study(masters.violence_master(spark, small_dir), VIOLENCE,
                               str(tmp_path), cands, write_tables=False)
    board = {r["model"]: r for r in run.comparison.leaderboard}
    assert board["gbt"]["auc"] is None and "made-up failure" in board["gbt"]["error"]
    assert board["random_forest"]["winner"] and run.model_path


def test_empty_master_skips_training(spark, small_dir, tmp_path):
    empty = masters.violence_master(spark, small_dir).where("false")
    run = training.train_study(empty, VIOLENCE, str(tmp_path))
    assert run.comparison is None and run.leaderboard(spark).count() == 0


def test_pregnancy_label_is_learnable_and_leak_free_model_is_weaker(spark, small_dir):
    master = masters.pregnancy_master(spark, small_dir)
    full = training.holdout_predictions(master, PREGNANCY, gbt)
    lean = training.holdout_predictions(master, PREGNANCY, gbt,
                                        exclude_features=PREGNANCY.leaked_features)
    a_full = metrics.roc_auc(full).first().auc
    a_lean = metrics.roc_auc(lean).first().auc
    assert a_full >= 0.9 and a_lean < a_full
    r = full.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0
    bad = full.where(((F.col("score") > 0.5) & (F.col("prediction") != 1.0))
                     | ((F.col("score") < 0.5) & (F.col("prediction") != 0.0)))
    assert bad.count() == 0


def test_feature_importances_show_the_leak(spark, small_dir):
    rows = training.feature_importances(spark, small_dir).collect()
    for study in ("pregnancy_risk", "domestic_violence"):
        mine = [r for r in rows if r.study == study]
        assert sum(r.importance for r in mine) == pytest.approx(1.0, abs=1e-6)
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1))
    top = [r for r in rows if r.study == "pregnancy_risk" and r.rank <= 2]
    assert any(r.leaks for r in top)


def test_a_failing_candidate_leaves_the_other_as_winner(spark):
    from casewise.operators.models import Candidate, compare_models, random_forest, training_split

    def unusable(label):
        raise RuntimeError("")

    rows = [(i, float(i % 10), int(i % 10 > 6)) for i in range(200)]
    split = training_split(spark.createDataFrame(rows, "k long, x double, y int"), "y")
    got = compare_models(split, "y", ["x"], "made-up", ["k"], [
        Candidate("broken", 0, unusable), Candidate("forest", 1, random_forest)])
    assert got.winner == "forest" and got.leaderboard[0]["error"] == "RuntimeError: "
    assert got.leaderboard[1]["auc"] == 1.0 and got.leaderboard[0]["auc"] is None
    got.release()
    split.release()


def test_folded_rows_train_the_same_trees(spark):
    from casewise.operators.models import WEIGHT, fit_pipeline, fold_equal_rows

    # Made-up answers: 40 distinct rows, each many times, some far more often than others.
    rows = spark.range(6000).select(
        (F.col("id") % 5).cast("double").alias("a"),
        F.when(F.col("id") < 3000, 0.0).otherwise((F.col("id") % 8).cast("double")).alias("b"),
        (F.col("id") % 40 % 7 < 3).cast("int").alias("y"))
    folded = fold_equal_rows(rows, "y", ["a", "b"], separate=100)
    counts = ["y", "a", "b"]
    want = {tuple(r)[:3]: r["count"] for r in rows.groupBy(*counts).count().collect()}
    got = {tuple(r)[:3]: r["n"] for r in folded.groupBy(*counts).agg(F.sum(WEIGHT).alias("n"))
           .collect()}
    assert got == pytest.approx(want)
    assert folded.count() <= 100 + len(want)
    assert folded.agg(F.max(WEIGHT)).first()[0] <= 60
    assert fold_equal_rows(rows, "y", ["a", "b"]).columns == rows.columns

    few = rows.select("a", "b").distinct()
    scores = [{(r.a, r.b): r.p for r in fit_pipeline(train, ["a", "b"], gbt("y")).transform(few)
               .select("a", "b", positive_probability().alias("p")).collect()}
              for train in (rows, folded)]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_equal_test_rows_are_scored_once_and_all_count(spark):
    from casewise.operators.models import Split, compare_models

    rows = spark.createDataFrame([(float(i % 10), float(i % 10 > 6)) for i in range(200)],
                                 "x double, y double")
    got = compare_models(Split(rows, rows), "y", ["x"], "made-up",
                         candidates=[Candidate("gbt", 1, gbt)])
    assert got.predictions.count() == 10
    assert (got.leaderboard[0]["test_rows"], got.leaderboard[0]["test_positives"]) == (200, 60)
    assert got.leaderboard[0]["auc"] == 1.0
    got.release()


def test_counted_split_holds_every_row_once(spark):
    from casewise.operators.models import TIMES, WEIGHT, counted_split

    # Made-up answers: 24 distinct rows, an eighth of all rows positive.
    rows = spark.range(8000).select("id", (F.col("id") % 24).cast("double").alias("x"),
                                    (F.col("id") % 8 == 0).cast("double").alias("y"))
    total = {r.x: r["count"] for r in rows.groupBy("x").count().collect()}
    for separate in (100_000, 1000):
        split = counted_split(rows, "y", ["x"], separate=separate)
        assert split.test.columns == ["y", "x", TIMES] and split.test.count() == 24
        tested = {r.x: r[TIMES] for r in split.test.collect()}
        assert 0.25 < sum(tested.values()) / 8000 < 0.35
        number = F.sum(WEIGHT) if WEIGHT in split.train.columns else F.count(F.lit(1))
        assert (WEIGHT in split.train.columns) == (separate == 1000)
        trained = {(r.x, r.y): r.n for r in split.train.groupBy("x", "y").agg(number.alias("n"))
                   .collect()}
        positives = sum(total[x] - tested[x] for x, y in trained if y == 1)
        ratio = (8000 - sum(tested.values()) - positives) // positives
        assert ratio > 1 and trained == pytest.approx(
            {(x, y): (total[x] - tested[x]) * (ratio if y == 1 else 1) for x, y in trained})
        split.release()


def test_training_without_rows_gives_the_same_kind_of_run(spark, small_dir, tmp_path):
    master = masters.violence_master(spark, small_dir)
    run = training.train_study(master, VIOLENCE, str(tmp_path), keep_rows=False)
    board = run.comparison.leaderboard
    assert run.model_path and all(r["error"] is None and r["auc"] > 0.5 for r in board)
    assert "CASEID" not in run.split.test.columns
    written = spark.read.parquet(f"{tmp_path}/evaluation/{VIOLENCE.name}/confusion_matrix")
    assert {r.n for r in written.groupBy("model").agg(F.sum("n_rows").alias("n")).collect()} == \
        {board[0]["test_rows"]}
    assert training.train_study(master.where("false"), VIOLENCE, str(tmp_path),
                                keep_rows=False).comparison is None
    run.split.release()
