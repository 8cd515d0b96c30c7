"""Folds of respondents, and the logistic candidate, on made-up masters."""

import pytest
from pyspark.sql import functions as F

from casewise.operators import metrics
from casewise.operators.models import Candidate, logistic
from casewise.plans import training
from casewise.plans.studies import VIOLENCE

CANDIDATES = [Candidate("logistic", 1, logistic), Candidate("broken", 2, lambda label: None)]


@pytest.fixture(scope="module")
def master(spark):
    """Made-up answers: the label follows V501; every respondent has two rows."""
    return spark.range(600).select(
        (F.col("id") / 2).cast("int").cast("string").alias("CASEID"),
        (F.col("id") % 4 == 0).cast("int").alias("TARGET_VIOLENCIA"),
        (F.col("id") % 4 + F.rand(1)).alias("V501"), F.rand(2).alias("V701"))


def test_every_row_is_tested_once_and_failures_are_kept(master):
    rows = training.cross_validate(master, VIOLENCE, candidates=CANDIDATES).collect()
    assert [(r.model, r.fold) for r in rows] == [(m, k) for k in (1, 2, 3)
                                                 for m in ("logistic", "broken")]
    good = [r for r in rows if r.model == "logistic"]
    assert sum(r.test_rows for r in good) == 600 and sum(r.test_positives for r in good) == 150
    assert all(r.test_rows % 2 == 0 and 120 < r.test_rows < 280 and r.auc > .95 for r in good)
    assert [(r.test_rows, r.auc) for r in rows if r.model == "broken"] == [
        (r.test_rows, None) for r in good]


def test_an_empty_master_and_a_single_class_have_no_area(master):
    for rows in (master.limit(0), master.where("TARGET_VIOLENCIA = 0")):
        got = training.cross_validate(rows, VIOLENCE, candidates=CANDIDATES[:1]).collect()
        assert len(got) == 3 and {r.auc for r in got} == {None}
        assert sum(r.test_rows for r in got) == rows.count()


def test_logistic_regression_learns_the_label(master):
    scored = training.holdout_predictions(master, VIOLENCE, logistic)
    assert scored.columns == ["CASEID", "label", "score", "prediction"]
    assert metrics.roc_auc(scored).first().auc > .95
    assert scored.where("score < 0 or score > 1 or prediction not in (0, 1)").count() == 0
