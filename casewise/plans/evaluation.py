"""Evaluation jobs over stored holdout predictions (``holdout_scores``).

Each job groups the predictions by study and model, counting every row (repeated rows
included), and returns a metric table; ``evaluation_tables`` writes all of them at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators import metrics
from casewise.plans.studies import ALERT_NO, ALERT_YES, PREGNANCY, PROBABILITY_DECIMALS, VIOLENCE
from casewise.session import new_run_folder, run_concurrently
from casewise.sources.modules import HOLDOUT_SCORES, read_table

GROUP = ["study", "model"]

# Candidate order of the model comparison: boosting first, so it wins exact ties.
CANDIDATE_POSITIONS = {"gbt": 1, "random_forest": 2}


def _holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HOLDOUT_SCORES)


def position_of(model: str = "model"):
    expr = None
    for name, pos in CANDIDATE_POSITIONS.items():
        expr = (F.when(F.col(model) == name, pos) if expr is None
                else expr.when(F.col(model) == name, pos))
    return expr.cast("int")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four (actual, predicted) counts per study and model."""
    return metrics.confusion_matrix(_holdout(spark, tables_dir), GROUP)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return metrics.classification_report(_holdout(spark, tables_dir), GROUP)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per study and model, collinear inner points removed."""
    return metrics.roc_curve(_holdout(spark, tables_dir), GROUP, drop_intermediate=True)


def roc_curve_all_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per study and model, one per distinct score plus the +infinity start."""
    return metrics.roc_curve(_holdout(spark, tables_dir), GROUP, drop_intermediate=False)


def roc_auc_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area per study and model, ties counting half."""
    return metrics.roc_auc(_holdout(spark, tables_dir), GROUP)


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area per study and model from at most 1000 score bins, as the model choice uses."""
    return metrics.roc_auc_binned(_holdout(spark, tables_dir), GROUP)


def leaderboard_frame(scored: DataFrame) -> DataFrame:
    """Per study and model: position, test counts, exact area, and the study's winner."""
    counts = scored.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.count_if(F.col("label") == 1.0).cast("bigint").alias("test_positives"))
    areas = metrics.roc_auc(scored, GROUP).select(*GROUP, "auc")
    board = counts.join(areas, GROUP, "left").withColumn("position", position_of())
    return board.select(*GROUP, "position", "test_rows", "test_positives", "auc",
                        metrics.best_by_auc(board, ["study"]).alias("winner"))


def leaderboard_from_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model-comparison leaderboard rebuilt from stored holdout predictions."""
    return leaderboard_frame(_holdout(spark, tables_dir))


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each study's winning candidate: highest area above 0, earlier candidate on ties."""
    board = leaderboard_frame(_holdout(spark, tables_dir))
    return board.where("winner").select("study", "model", "auc")


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall at every distinct stored score, per study and model: how many
    alerts a threshold raises and how many of them are right, with the class imbalance of the
    test rows left as it is."""
    return metrics.precision_recall_curve(_holdout(spark, tables_dir), GROUP)


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-wise area under the precision-recall curve per study and model, a ranking summary
    that, unlike the ROC area, reflects how rare positives are."""
    return metrics.average_precision(_holdout(spark, tables_dir), GROUP)


def calibration_by_score_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well stored probabilities match observed outcomes: per study, model and score
    tenth of the score range, the rows, mean score and share of positives. Models trained on oversampled data
    score above the observed rate, which this table makes visible."""
    return metrics.calibration_table(_holdout(spark, tables_dir), GROUP, bins=10)


def auc_confidence_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of each candidate with its 95% confidence interval. Where the intervals of two
    candidates overlap widely, the better area may be luck."""
    return metrics.auc_interval(_holdout(spark, tables_dir), GROUP)


def format_decisions_frame(scored: DataFrame) -> DataFrame:
    """The decision a caller receives, from stored predictions: class, probability rounded
    half-even to four decimals, and the alert, taken from the predicted class."""
    cls = F.col("prediction").cast("int")
    return scored.select(
        "study", "model", F.col("caseid").alias("CASEID"), F.col("midx").alias("MIDX"),
        F.when(F.col("study") == PREGNANCY.name, cls).alias(PREGNANCY.class_field),
        F.when(F.col("study") == VIOLENCE.name, cls).alias(VIOLENCE.class_field),
        F.bround("score", PROBABILITY_DECIMALS).alias("probabilidad"),
        F.when(F.col("prediction") == 1.0, ALERT_YES).otherwise(ALERT_NO).alias("alerta"))


def format_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions turned into caller decisions, one row per prediction."""
    return format_decisions_frame(_holdout(spark, tables_dir))


def write_evaluation_tables(scored: DataFrame, out_dir: str, by=GROUP, times: str | None = None
                            ) -> DataFrame:
    """Write the confusion matrix, classification report, ROC curve and AUC tables of
    ``scored`` under ``out_dir`` as Parquet, and return a per-group summary. A row counts as often
    as its column ``times`` says, if one is named."""
    by = list(by)
    spark = scored.sparkSession
    tables = {
        "confusion_matrix": metrics.confusion_matrix(scored, by, times=times),
        "classification_report": metrics.classification_report(scored, by, times=times),
        "roc_curve": metrics.roc_curve(scored, by, times=times),
        "roc_auc": metrics.roc_auc(scored, by, times=times),
    }
    # Four independent writes: run them side by side.
    run_concurrently(spark, [
        lambda n=n, t=t: t.write.mode("overwrite").parquet(f"{out_dir}/{n}")
        for n, t in tables.items()])
    auc = spark.read.parquet(f"{out_dir}/roc_auc")
    every = metrics.rows_where(F.lit(True), times)
    counts = scored.groupBy(*by).agg(
        every.alias("n_rows"),
        metrics.rows_where(F.col("label") == 1.0, times).alias("positives"),
        metrics.rows_where(F.col("label") == 0.0, times).alias("negatives"),
        (metrics.rows_where(F.col("label") == F.col("prediction"), times) / every)
        .alias("accuracy"))
    return counts.join(auc.select(*by, "auc"), by, "left").select(
        *by, "n_rows", "positives", "negatives", "accuracy", "auc")


def evaluation_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four evaluation tables of the stored predictions; return a summary."""
    out = new_run_folder(spark, "evaluation")
    return write_evaluation_tables(_holdout(spark, tables_dir), out)


# ---------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_CELLS = """
SELECT study, model,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS n00,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS n01,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS n10,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS n11
FROM holdout_scores GROUP BY study, model
"""

CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_CELLS})
SELECT study, model, 0 AS actual, 0 AS predicted, CAST(n00 AS BIGINT) AS n_rows FROM c
UNION ALL SELECT study, model, 0, 1, CAST(n01 AS BIGINT) FROM c
UNION ALL SELECT study, model, 1, 0, CAST(n10 AS BIGINT) FROM c
UNION ALL SELECT study, model, 1, 1, CAST(n11 AS BIGINT) FROM c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_CELLS}),
r AS (
  SELECT study, model, n00 + n01 AS s0, n10 + n11 AS s1, n00 + n01 + n10 + n11 AS t,
         CASE WHEN n00 + n10 > 0 THEN n00 / (n00 + n10) ELSE 0 END AS p0,
         CASE WHEN n00 + n01 > 0 THEN n00 / (n00 + n01) ELSE 0 END AS r0,
         CASE WHEN n11 + n01 > 0 THEN n11 / (n11 + n01) ELSE 0 END AS p1,
         CASE WHEN n11 + n10 > 0 THEN n11 / (n11 + n10) ELSE 0 END AS r1,
         (n00 + n11) / (n00 + n01 + n10 + n11) AS acc
  FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
             CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM r)
SELECT study, model, 'Negativo' AS report_line, CAST(p0 AS DOUBLE) AS precision,
       CAST(r0 AS DOUBLE) AS recall, CAST(f0 AS DOUBLE) AS f1, CAST(s0 AS BIGINT) AS support
FROM f
UNION ALL SELECT study, model, 'Positivo', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT study, model, 'accuracy', NULL, NULL, acc, CAST(t AS BIGINT) FROM f
UNION ALL SELECT study, model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2,
                 CAST(t AS BIGINT) FROM f
UNION ALL SELECT study, model, 'weighted avg', (p0 * s0 + p1 * s1) / t, (r0 * s0 + r1 * s1) / t,
                 (f0 * s0 + f1 * s1) / t, CAST(t AS BIGINT) FROM f
"""

_POINTS = """
WITH s AS (
  SELECT study, model, score, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM holdout_scores GROUP BY study, model, score),
c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         row_number() OVER w AS rk,
         lead(pos) OVER (PARTITION BY study, model ORDER BY score DESC) AS next_pos,
         lead(neg) OVER (PARTITION BY study, model ORDER BY score DESC) AS next_neg,
         sum(pos) OVER (PARTITION BY study, model) AS P,
         sum(neg) OVER (PARTITION BY study, model) AS N
  FROM s WINDOW w AS (PARTITION BY study, model ORDER BY score DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

_START = """
SELECT study, model, CAST('infinity' AS DOUBLE) AS threshold,
       CASE WHEN count(*) FILTER (WHERE label = 0) > 0 THEN 0.0 END AS fpr,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 THEN 0.0 END AS tpr
FROM holdout_scores GROUP BY study, model
"""

ROC_CURVE_ALL_THRESHOLDS_SQL = f"""
{_POINTS}
{_START}
UNION ALL
SELECT study, model, score, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END
FROM c
"""

ROC_CURVE_SQL = f"""
{_POINTS}
{_START}
UNION ALL
SELECT study, model, score, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END
FROM c
WHERE rk = 1 OR next_pos IS NULL OR pos <> next_pos OR neg <> next_neg
"""

_PAIRWISE_AUC = """
SELECT study, model, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY study, model
"""

ROC_AUC_EXACT_SQL = f"""
{_POINTS}
{_PAIRWISE_AUC}
"""

ROC_AUC_BINNED_SQL = f"""
{_POINTS}
SELECT study, model, auc FROM ({_PAIRWISE_AUC})
"""

LEADERBOARD_FROM_HOLDOUT_SQL = f"""
{_POINTS},
a AS ({_PAIRWISE_AUC}),
b AS (
  SELECT a.study, a.model, CASE a.model WHEN 'gbt' THEN 1 WHEN 'random_forest' THEN 2 END
           AS position,
         CAST(a.positives + a.negatives AS BIGINT) AS test_rows, a.positives AS test_positives,
         a.auc
  FROM a),
h AS (SELECT study, model, CAST(count(*) AS BIGINT) AS n FROM holdout_scores GROUP BY ALL)
SELECT b.study, b.model, b.position, h.n AS test_rows, b.test_positives, b.auc,
       coalesce(b.auc > 0 AND row_number() OVER (
         PARTITION BY b.study ORDER BY (b.auc > 0) DESC NULLS LAST, b.auc DESC NULLS LAST,
         b.position ASC NULLS LAST) = 1, false) AS winner
FROM b JOIN h USING (study, model)
"""

SELECT_BEST_MODEL_SQL = f"""
SELECT study, model, auc FROM ({LEADERBOARD_FROM_HOLDOUT_SQL}) WHERE winner
"""

FORMAT_DECISIONS_SQL = """
SELECT study, model, caseid AS CASEID, midx AS MIDX,
       CASE WHEN study = 'pregnancy_risk' THEN CAST(prediction AS INTEGER) END AS riesgo,
       CASE WHEN study = 'domestic_violence' THEN CAST(prediction AS INTEGER) END AS violencia,
       round_even(score, 4) AS probabilidad,
       CASE WHEN prediction = 1 THEN 'SI' ELSE 'NO' END AS alerta
FROM holdout_scores
"""

EVALUATION_TABLES_SQL = f"""
WITH a AS ({ROC_AUC_EXACT_SQL})
SELECT h.study, h.model, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS negatives,
       count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy,
       any_value(a.auc) AS auc
FROM holdout_scores h JOIN a USING (study, model)
GROUP BY h.study, h.model
"""

CALIBRATION_BY_SCORE_RANGE_SQL = """
SELECT study, model, b AS bin, b / 10 AS lower, (b + 1) / 10 AS upper,
       CAST(count(*) AS BIGINT) AS n_rows, avg(score) AS mean_score,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM (SELECT *, CAST(least(greatest(floor(score * 10), 0), 9) AS INTEGER) AS b
      FROM holdout_scores)
GROUP BY study, model, b
"""

PRECISION_RECALL_CURVE_SQL = f"""
{_POINTS}
SELECT study, model, score AS threshold, tp / (tp + fp) AS precision,
       CASE WHEN P > 0 THEN tp / P END AS recall
FROM c
"""

AVERAGE_PRECISION_SQL = f"""
{_POINTS}
SELECT study, model, CAST(any_value(P) AS BIGINT) AS positives,
       CASE WHEN any_value(P) > 0 THEN sum(pos / P * (tp / (tp + fp))) END AS average_precision
FROM c GROUP BY study, model
"""

# Every row's share of the other class that it is ranked correctly against.
AUC_CONFIDENCE_INTERVAL_SQL = """
WITH h AS (SELECT study, model, label, score FROM holdout_scores),
c AS (SELECT study, model, score, count(*) FILTER (label = 1) AS pos,
             count(*) FILTER (label = 0) AS neg FROM h GROUP BY ALL),
v AS (SELECT *, (sum(neg) OVER lower - neg / 2) / nullif(sum(neg) OVER g, 0) AS of_positive,
             (sum(pos) OVER g - sum(pos) OVER lower + pos / 2) / nullif(sum(pos) OVER g, 0)
               AS of_negative
      FROM c WINDOW g AS (PARTITION BY study, model),
                    lower AS (PARTITION BY study, model ORDER BY score)),
r AS (SELECT study, model, CASE WHEN label = 1 THEN of_positive END AS p,
             CASE WHEN label = 0 THEN of_negative END AS n
      FROM h JOIN v USING (study, model, score)),
e AS (SELECT study, model, avg(p) AS auc,
             sqrt(var_samp(p) / count(p) + var_samp(n) / count(n)) AS std_error
      FROM r GROUP BY ALL)
SELECT study, model, auc, std_error, auc - 1.96 * std_error AS low, auc + 1.96 * std_error AS high
FROM e
"""
