"""Training jobs: split, balance, fit, evaluate, keep the best model per study.

``train_study`` is the reusable job: master table in, leaderboard out, winner saved to
``<model_root>/<study model folder>`` (replacing an older one) and the evaluation tables of
every candidate written under ``<model_root>/evaluation/<study>``. The functions taking
``(spark, tables_dir)`` run it on the masters built from a folder of module tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from casewise.operators.clean import coerce_numeric, select_features
from casewise.operators.models import (
    DEFAULT_CANDIDATES,
    LEADERBOARD_SCHEMA,
    TIMES,
    Candidate,
    Comparison,
    Split,
    compare_models,
    counted_split,
    fit_pipeline,
    fold_equal_rows,
    gbt,
    logistic,
    positive_probability,
    predict,
    random_forest,
    spread,
    training_split,
)
from casewise.operators.sampling import key_hash_unit, oversample
from casewise.plans import registry
from casewise.plans.evaluation import write_evaluation_tables
from casewise.plans.masters import master_frame
from casewise.plans.studies import PREGNANCY, STUDIES, VIOLENCE, Study
from casewise.session import (
    lasting_folder,
    new_run_folder,
    run_concurrently,
    write_and_read,
)
from casewise.sources.models import load_model, save_model, try_load_model
from casewise.sources.versions import new_version, publish


@dataclass
class StudyRun:
    study: Study
    features: list[str]
    split: Split | None
    comparison: Comparison | None
    model_path: str | None

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        rows = self.comparison.leaderboard if self.comparison else []
        return spark.createDataFrame(
            [tuple(r[k] for k in ("study", "model", "position", "auc", "test_rows",
                                  "test_positives", "winner", "error")) for r in rows],
            LEADERBOARD_SCHEMA)


def prepare(master: DataFrame, study: Study, exclude_features: Sequence[str] = ()
            ) -> tuple[DataFrame, list[str]]:
    """Training input: features are every master column but keys and label (minus
    ``exclude_features``), in table order; label and features as doubles, missing as 0.0."""
    features = [c for c in select_features(master.columns, study.excluded)
                if c not in set(exclude_features)]
    return coerce_numeric(master, study.label, features), features


def train_study(master: DataFrame, study: Study, model_root: str,
                candidates: Sequence[Candidate] = DEFAULT_CANDIDATES,
                write_tables: bool = True, keep_rows: bool = True) -> StudyRun:
    """Split, oversample, fit and compare ``candidates``, save the winner; an empty master
    skips training and yields an empty leaderboard. Without ``keep_rows`` the split holds
    distinct rows with their numbers, no keys, which takes far less work on a large master."""
    prepared, features = prepare(master, study)
    split = (training_split(prepared, study.label, features=features) if keep_rows
             else counted_split(prepared, study.label, features))
    if split.empty:
        return StudyRun(study, features, None, None, None)
    comparison = compare_models(split, study.label, features, study.name,
                                candidates=candidates)
    if write_tables and comparison.predictions is not None:
        # Every table depends on these columns alone, and trees give few distinct scores.
        outcomes = comparison.predictions.groupBy("model", "label", "score", "prediction").agg(
            F.sum(TIMES).alias(TIMES)).withColumn("study", F.lit(study.name)).persist()
        write_evaluation_tables(outcomes, f"{model_root}/evaluation/{study.name}", times=TIMES)
        outcomes.unpersist()
    comparison.release()
    path = None
    if comparison.winner:
        path = f"{model_root}/{study.model_folder}"
        save_model(comparison.models[comparison.winner], path)
    return StudyRun(study, features, split, comparison, path)


def _run(spark: SparkSession, tables_dir: str, study: Study, name: str,
         keep_rows: bool = False) -> StudyRun:
    """Train one study; its winner becomes the current content of the lasting folder ``name``."""
    folder, version = lasting_folder(spark, name), new_version()
    run = train_study(master_frame(spark, tables_dir, study), study, f"{folder}/{version}",
                      keep_rows=keep_rows)
    if run.model_path:
        publish(spark, folder, version)
        registry.remember(spark, tables_dir, study, run.model_path)
    return run


def compare_models_pregnancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of the two candidates on the pregnancy master; the winner is saved."""
    run = _run(spark, tables_dir, PREGNANCY, "compare-pregnancy")
    board = run.leaderboard(spark)
    if run.split:
        run.split.release()
    return board


def compare_models_violence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of the two candidates on the violence master; the winner is saved."""
    run = _run(spark, tables_dir, VIOLENCE, "compare-violence")
    board = run.leaderboard(spark)
    if run.split:
        run.split.release()
    return board


def train_all(spark: SparkSession, tables_dir: str, model_root: str) -> list[StudyRun]:
    """Train both studies into one model folder; the studies share nothing, so they are
    trained at the same time."""
    def one(study: Study) -> StudyRun:
        return train_study(master_frame(spark, tables_dir, study), study, model_root,
                           keep_rows=False)

    runs = run_concurrently(spark, [lambda s=s: one(s) for s in STUDIES])
    for r in runs:
        if r.split:
            r.split.release()
        if r.model_path:
            registry.remember(spark, tables_dir, r.study, r.model_path)
    return runs


def train_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry job: both studies' leaderboards, winners saved, evaluation tables written. The winners
    replace older ones in the lasting folder ``models``; a run without any leaves them current."""
    folder, version = lasting_folder(spark, "models"), new_version()
    runs = train_all(spark, tables_dir, f"{folder}/{version}")
    if any(run.model_path for run in runs):
        publish(spark, folder, version)
    boards = [r.leaderboard(spark) for r in runs]
    return boards[0].unionByName(boards[1])


# ---------------------------------------------------------------------------------------
# Cross-validation
# ---------------------------------------------------------------------------------------

FOLD_SCHEMA = ("study string, model string, fold int, test_rows bigint, test_positives bigint, "
               "auc double")


def cross_validate(master: DataFrame, study: Study, folds: int = 3,
                   candidates: Sequence[Candidate] = DEFAULT_CANDIDATES) -> DataFrame:
    """Test every candidate on each of ``folds`` parts of the respondents while the others train it.

    A hash of the case key chooses the fold, so that all rows of a respondent share one and a model
    is never tested on somebody it has seen. Positives are oversampled in the training rows only. A
    candidate that fails, or a fold without both classes, has no area.
    """
    spark = master.sparkSession
    prepared, features = prepare(master, study)
    fold = F.least(F.floor(key_hash_unit([study.keys[0]]) * folds), F.lit(folds - 1)) + 1
    rows = spread(write_and_read(prepared.withColumn("fold", fold.cast("int")), "folds"))
    sizes = {r.fold: r for r in rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(study.label) == 1).alias("positives")).collect()}

    def test_on(k: int) -> list[tuple]:
        train = oversample(rows.where(F.col("fold") != k).drop("fold"), study.label)
        split = Split(fold_equal_rows(train, study.label, features)
                      .persist(StorageLevel.MEMORY_AND_DISK), rows.where(F.col("fold") == k))
        comparison = compare_models(split, study.label, features, study.name,
                                    candidates=candidates)
        comparison.release()
        split.release()
        size = sizes.get(k)
        return [(study.name, r["model"], k, size.n_rows if size else 0,
                 size.positives if size else 0, r["auc"]) for r in comparison.leaderboard]

    # The folds share nothing but their input, so the many short passes of one overlap another's.
    tested = run_concurrently(spark, [lambda k=k: test_on(k) for k in range(1, folds + 1)])
    board = [row for fold_rows in tested for row in fold_rows]
    return spark.createDataFrame(board, FOLD_SCHEMA)


def cross_validate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both candidates of both studies on three folds of respondents."""
    boards = run_concurrently(spark, [
        lambda s=s: cross_validate(master_frame(spark, tables_dir, s), s) for s in STUDIES])
    return boards[0].unionByName(boards[1])


# ---------------------------------------------------------------------------------------
# Single-candidate jobs: held-out predictions of one model
# ---------------------------------------------------------------------------------------

def holdout_predictions(master: DataFrame, study: Study, estimator_of,
                        exclude_features: Sequence[str] = ()) -> DataFrame:
    """Fit one estimator on the oversampled training split and predict the test rows."""
    prepared, features = prepare(master, study, exclude_features)
    split = training_split(prepared, study.label, features=features)
    model = fit_pipeline(split.train, features, estimator_of(study.label))
    split.release()
    return predict(model, split.test, list(study.keys), study.label)


def gbt_violence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of gradient-boosted trees on the violence master."""
    return holdout_predictions(master_frame(spark, tables_dir, VIOLENCE), VIOLENCE, gbt)


def random_forest_violence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of a random forest on the violence master."""
    return holdout_predictions(master_frame(spark, tables_dir, VIOLENCE), VIOLENCE, random_forest)


def logistic_violence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of logistic regression on the violence master."""
    return holdout_predictions(master_frame(spark, tables_dir, VIOLENCE), VIOLENCE, logistic)


def gbt_pregnancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of gradient-boosted trees on the pregnancy master."""
    return holdout_predictions(master_frame(spark, tables_dir, PREGNANCY), PREGNANCY, gbt)


def random_forest_pregnancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of a random forest on the pregnancy master."""
    return holdout_predictions(master_frame(spark, tables_dir, PREGNANCY), PREGNANCY,
                               random_forest)


def pregnancy_model_without_leaked_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosting on the pregnancy master without M14 and M15, which define its label: the
    area it reaches is the real predictive skill of the remaining answers."""
    return holdout_predictions(master_frame(spark, tables_dir, PREGNANCY), PREGNANCY, gbt,
                               exclude_features=PREGNANCY.leaked_features)


# ---------------------------------------------------------------------------------------
# Saved models
# ---------------------------------------------------------------------------------------

def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the violence winner, load it back, and score the test rows with both copies."""
    run = _run(spark, tables_dir, VIOLENCE, "save-reload", keep_rows=True)
    if not run.model_path:
        raise RuntimeError("no violence model qualified to be saved")
    run.split.release()
    before = run.comparison.models[run.comparison.winner]
    after = load_model(run.model_path)
    keep = list(VIOLENCE.keys)
    # Score the materialised test rows with the model in hand, then the same rows with the
    # loaded copy, so both predictions sit side by side without a join.
    scored = before.transform(run.split.test).select(
        *keep, *run.features, F.col(VIOLENCE.label).alias("label"),
        positive_probability().alias("score_before"),
        F.col("prediction").alias("prediction_before"))
    return after.transform(scored).select(
        *keep, "label", "score_before", positive_probability().alias("score_after"),
        "prediction_before", F.col("prediction").alias("prediction_after"))


def load_study_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save both winners, then load each folder independently and report it."""
    root = new_run_folder(spark, "load-models")
    runs = train_all(spark, tables_dir, root)
    rows = []
    for run in runs:
        loaded = try_load_model(f"{root}/{run.study.model_folder}")
        rows.append((run.study.name, loaded.model is not None,
                     ",".join(loaded.inputs) if loaded.model else None, loaded.error))
    return spark.createDataFrame(rows, "study string, loaded boolean, inputs string, error string")


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per study, the winning model's importance of each input feature (tree split gains,
    normalised to sum to 1), ranked. The pregnancy winner leans almost entirely on M14 and
    M15, the two answers its label is built from."""
    from casewise.plans.scoring import train_winners

    rows = []
    winners = train_winners(spark, tables_dir, new_run_folder(spark, "importances"))
    for study in STUDIES:
        model = winners[study.name]
        inputs = list(model.stages[0].getInputCols())
        weights = model.stages[-1].featureImportances.toArray().tolist()
        ranked = sorted(zip(inputs, weights), key=lambda t: -t[1])
        rows += [(study.name, type(model.stages[-1]).__name__, i + 1, f, float(w),
                  f in study.leaked_features) for i, (f, w) in enumerate(ranked)]
    return spark.createDataFrame(rows, "study string, model string, rank int, feature string, "
                                       "importance double, leaks boolean")
