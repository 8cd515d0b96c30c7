"""Model building blocks on Spark MLlib: estimators, pipelines, predictions, comparison.

Training is distributed by MLlib itself (trees aggregate split statistics per partition).
The comparison fits each candidate on the same oversampled training split, scores the same
held-out rows, and evaluates all candidates in one pass over their stacked predictions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.operators import metrics
from casewise.operators.sampling import (
    SPLIT,
    TEST,
    TRAIN,
    oversample,
    random_split_column,
    replicate_rows,
)
from casewise.session import run_concurrently, write_and_read

FEATURES = "features"
WEIGHT = "row_weight"
#: How many equal test rows a prediction stands for.
TIMES = "times"
_ROWS = "__casewise_rows"
SEED = 42
#: Up to so many training rows, equal ones are not folded.
SEPARATE_ROWS = 500_000


def gbt(label: str) -> GBTClassifier:
    """Gradient-boosted trees: 20 rounds of depth 5, step 0.1, 32 bins, logistic loss."""
    return GBTClassifier(labelCol=label, featuresCol=FEATURES, maxIter=20, maxDepth=5,
                         stepSize=0.1, maxBins=32, lossType="logistic", seed=SEED)


def random_forest(label: str) -> RandomForestClassifier:
    """Random forest: 50 Gini trees of depth 5 on bootstrap samples, 32 bins."""
    return RandomForestClassifier(labelCol=label, featuresCol=FEATURES, numTrees=50, maxDepth=5,
                                  maxBins=32, impurity="gini", bootstrap=True,
                                  featureSubsetStrategy="auto", seed=SEED)


def logistic(label: str) -> LogisticRegression:
    """Logistic regression with default settings: no regularisation, intercept, 100 steps."""
    return LogisticRegression(labelCol=label, featuresCol=FEATURES, maxIter=100, regParam=0.0,
                              fitIntercept=True)


@dataclass(frozen=True)
class Candidate:
    name: str
    position: int
    make: Callable[[str], object]


# The default comparison: boosting first (it wins exact ties), then the forest.
DEFAULT_CANDIDATES = (Candidate("gbt", 1, gbt), Candidate("random_forest", 2, random_forest))


def assembler(features: Sequence[str]) -> VectorAssembler:
    """Pack the features into one vector; rows with a null or NaN feature are skipped."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="skip")


def fit_pipeline(train: DataFrame, features: Sequence[str], estimator) -> PipelineModel:
    """Fit the assembler and the classifier as one saved unit. Rows folded by
    ``fold_equal_rows`` count as often as their weight says."""
    if WEIGHT in train.columns:
        estimator = estimator.copy({estimator.getParam("weightCol"): WEIGHT})
    return Pipeline(stages=[assembler(features), estimator]).fit(train)


def positive_probability(probability: str | Column = "probability") -> Column:
    """The class-1 probability of an MLlib probability vector; 0.0 if it cannot be read."""
    return F.coalesce(F.get(vector_to_array(probability), 1), F.lit(0.0))


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str], label: str) -> DataFrame:
    """Score ``df``: the kept columns, ``label`` (as ``label``), ``score`` and ``prediction``;
    vector columns are not returned."""
    return model.transform(df).select(*keep, F.col(label).alias("label"),
                                      positive_probability().alias("score"), "prediction")


def model_inputs(model: PipelineModel) -> list[str]:
    """The input columns the saved pipeline reads, in order."""
    return list(model.stages[0].getInputCols())


@dataclass
class Split:
    train: DataFrame
    test: DataFrame
    empty: bool = False
    #: All rows as they were written for the split, in both parts.
    rows: DataFrame | None = None
    #: Whether equal test rows are one, with their number as ``times``.
    test_counted: bool = False

    def release(self) -> None:
        self.train.unpersist()


def spread(rows: DataFrame) -> DataFrame:
    """Materialised rows in at least as many partitions as tasks can run at once."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= parallelism else rows.repartition(parallelism)


def fold_equal_rows(train: DataFrame, label: str, features: Sequence[str],
                    separate: int = SEPARATE_ROWS) -> DataFrame:
    """Training rows with equal label and features as few rows with a ``row_weight``.

    Coded answers take few values, so the distinct rows grow far slower than the table, and the
    trees pass over them a hundred times. Weights add up to the number of rows: splits and leaves
    are those of the unfolded table. No weight exceeds one in ``separate`` of all rows (rounded
    up), so that bootstrap samples still draw from many rows; a table of up to ``separate`` rows
    is returned as it is.
    """
    total = train.count()
    if total <= separate:
        return train
    counted = train.groupBy(label, *features).agg(F.count(F.lit(1)).alias(_ROWS))
    return _weighted_rows(counted, total, separate)


def _weighted_rows(counted: DataFrame, total: int, separate: int) -> DataFrame:
    """Distinct rows with their numbers, ``total`` in all, as rows of ``fold_equal_rows``."""
    pieces = F.ceil(F.col(_ROWS) / -(-total // separate))
    # Trees run one task per partition in every pass.
    tasks = max(counted.sparkSession.sparkContext.defaultParallelism, total // 5_000_000)
    return replicate_rows(counted.withColumn(WEIGHT, F.col(_ROWS) / pieces).repartition(tasks),
                          pieces).drop(_ROWS)


def training_split(prepared: DataFrame, label: str, seed: int = SEED,
                   test_share: float = 0.3, features: Sequence[str] | None = None) -> Split:
    """Random 70/30 split, then oversampling of the training part only.

    With ``features``, equal rows of a large training part are folded (``fold_equal_rows``).
    The split is drawn once and written to the shared checkpoint folder, so train and
    test stay disjoint even when a lost task is recomputed. A small master may arrive in a
    few coalesced partitions; it is then spread over the cluster's default parallelism, since
    tree training runs one task per partition. The oversampled training rows are persisted
    because every candidate reads them many times.
    """
    marked = write_and_read(prepared.withColumn(SPLIT, random_split_column(seed, test_share)),
                            "split")
    if marked.isEmpty():
        return Split(marked.drop(SPLIT), marked.drop(SPLIT), empty=True)
    written, marked = marked.drop(SPLIT), spread(marked)
    train = oversample(marked.where(F.col(SPLIT) == TRAIN).drop(SPLIT), label)
    if features is not None:
        train = fold_equal_rows(train, label, features)
    test = marked.where(F.col(SPLIT) == TEST).drop(SPLIT)
    return Split(train.persist(StorageLevel.MEMORY_AND_DISK), test, rows=written)


def counted_split(prepared: DataFrame, label: str, features: Sequence[str], seed: int = SEED,
                  test_share: float = 0.3, separate: int = SEPARATE_ROWS) -> Split:
    """``training_split`` where only label and features of the rows are needed afterwards.

    Every row still draws its part, but what is written is each distinct row with how often it
    went to either part. Oversampling multiplies those numbers, so the rows themselves are
    passed over once. The part is no grouping key: a recomputed task may draw other parts, but
    never puts a row in both or neither.
    """
    in_test = "__casewise_in_test"
    drawn = prepared.select(label, *features, (random_split_column(seed, test_share) == TEST)
                            .cast("bigint").alias(in_test))
    counted = spread(write_and_read(drawn.groupBy(label, *features).agg(
        F.count(F.lit(1)).alias(_ROWS), F.sum(in_test).alias(in_test)), "split"))
    if counted.isEmpty():
        return Split(counted, counted, empty=True)
    test = counted.where(F.col(in_test) > 0).select(label, *features, F.col(in_test).alias(TIMES))
    train = counted.withColumn(_ROWS, F.col(_ROWS) - F.col(in_test)).drop(in_test) \
        .where(F.col(_ROWS) > 0)
    total, neg, pos = train.agg(*[metrics.rows_where(c, _ROWS) for c in (
        F.lit(True), F.col(label) == 0, F.col(label) == 1)]).first()
    if neg > pos > 0:  # as in ``oversample``
        ratio = neg // pos
        train = train.where(F.col(label).isin(0, 1)).withColumn(
            _ROWS, F.when(F.col(label) == 1, F.col(_ROWS) * ratio).otherwise(F.col(_ROWS)))
        total = neg + pos * ratio
    train = replicate_rows(train, F.col(_ROWS)).drop(_ROWS) if total <= separate else \
        _weighted_rows(train, total, separate)
    return Split(train.persist(StorageLevel.MEMORY_AND_DISK), test, test_counted=True)


def error_line(exc: Exception) -> str:
    """An exception's type and the first line of its message, if it has one."""
    lines = str(exc).splitlines() or [""]
    return f"{type(exc).__name__}: {lines[0][:500]}"


@dataclass
class Comparison:
    leaderboard: list[dict]
    models: dict[str, PipelineModel]
    scored: list[DataFrame]
    winner: str | None

    @property
    def predictions(self) -> DataFrame | None:
        """The test rows as scored by every candidate that worked. Equal rows are one, with their
        number as ``times``."""
        return reduce(DataFrame.unionByName, self.scored) if self.scored else None

    def release(self) -> None:
        for scored in self.scored:
            scored.unpersist()


def compare_models(split: Split, label: str, features: Sequence[str], study: str,
                   keep: Sequence[str] = (), candidates: Sequence[Candidate] = DEFAULT_CANDIDATES,
                   parallelism: int = 2) -> Comparison:
    """Fit every candidate on the training split and evaluate it on the test split.

    Test rows that are equal in label, features and the columns to ``keep`` get the same score, so
    each is scored once and counts as often as it occurs.
    A candidate that fails to fit, score or be evaluated gets an ``error`` and no area; the
    others still run. The winner has the highest exact ROC area above 0, the lower position
    winning ties; with no such candidate there is no winner. Up to ``parallelism``
    candidates are fitted at the same time.
    """
    board: list[dict] = []
    models: dict[str, PipelineModel] = {}
    preds: list[DataFrame] = []
    test = split.test if split.test_counted else split.test.groupBy(
        *dict.fromkeys([*keep, label, *features])).agg(F.count(F.lit(1)).alias(TIMES))
    test = test.persist(StorageLevel.MEMORY_AND_DISK)

    def attempt(cand: Candidate):
        """The fitted model, its persisted predictions and their area and counts."""
        scored = None
        try:
            model = fit_pipeline(split.train, features, cand.make(label))
            # The area, the counts and the evaluation tables all read them: score once.
            scored = predict(model, test, [*keep, TIMES], label).withColumn(
                "model", F.lit(cand.name)).persist(StorageLevel.MEMORY_AND_DISK)
            counts = scored.agg(
                metrics.rows_where(F.lit(True), TIMES).alias("test_rows"),
                metrics.rows_where(F.col("label") == 1.0, TIMES).alias("test_positives")).first()
            area = metrics.roc_auc(scored, ["model"], times=TIMES).first()
            return model, scored, {**counts.asDict(), "auc": area["auc"] if area else None}, None
        except Exception as exc:  # a failed candidate must not stop the comparison
            if scored is not None:
                scored.unpersist()
            return None, None, {}, error_line(exc)

    # Candidates are independent fits over the same persisted rows: submit them together so
    # one candidate's job latency overlaps the other's work.
    tried = run_concurrently(split.train.sparkSession,
                             [lambda c=c: attempt(c) for c in candidates],
                             max_workers=max(1, parallelism))
    test.unpersist()
    for cand, (model, scored, found, error) in zip(candidates, tried):
        board.append({"study": study, "model": cand.name, "position": cand.position, "auc": None,
                      "test_rows": None, "test_positives": None, "winner": False,
                      "error": error, **found})
        if model is not None:
            models[cand.name] = model
            preds.append(scored)
    eligible = [r for r in board if r["auc"] is not None and r["auc"] == r["auc"]
                and r["auc"] > 0]
    winner = None
    if eligible:
        best = max(eligible, key=lambda r: (r["auc"], -r["position"]))
        best["winner"] = True
        winner = best["model"]
    return Comparison(board, models, preds, winner)


LEADERBOARD_SCHEMA = ("study string, model string, position int, auc double, test_rows bigint, "
                      "test_positives bigint, winner boolean, error string")
