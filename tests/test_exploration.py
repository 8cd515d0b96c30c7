"""Answer frequencies, key repair, joint risks and drift on made-up rows, and against SQL."""

import pytest

from casewise.plans import drift, exploration
from casewise.plans.studies import Study
from conftest import duck, rows_of


def test_codes_are_counted_per_question(spark):
    module = spark.createDataFrame(
        [("1", 1, " 4 ", 8), ("1", 1, "4.0", 8), ("2", 2, "", None), ("3", 1, "x", 1)],
        "caseid string, midx int, ` q1 ` string, q2 int")
    got = {tuple(r) for r in exploration.code_frequencies(module).collect()}
    assert got == {("Q1", 4, 2, .5), ("Q1", None, 2, .5), ("Q2", 8, 2, .5), ("Q2", 1, 1, .25),
                   ("Q2", None, 1, .25)}
    assert exploration.code_frequencies(module.limit(0)).count() == 0
    assert exploration.code_frequencies(module.select("caseid", "midx")).count() == 0


def test_keys_are_repaired_by_their_digits(spark):
    keys = spark.createDataFrame([("12x", 3), ("12", 1), ("-", 5), ("9", 1), ("1-2", 2), ("", 1)],
                                 "CASEID string, n_rows long")
    known = spark.createDataFrame([("12",), ("12",), ("1/2",), ("?",)], "CASEID string")
    got = {tuple(r) for r in exploration.repairable_keys(keys, known).select(
        "CASEID", "respondent_caseid", "n_rows").collect()}
    assert got == {("12x", "12", 3), ("12x", "1/2", 3), ("1-2", "12", 2), ("1-2", "1/2", 2)}


def test_repeated_rows_do_not_change_a_womans_risks(spark):
    births = spark.createDataFrame([(" 1", 1, 2, 21), ("1", 1, 9, 21), ("1 ", 2, 9, 21), ("2", 1, 9, 11)],
                                   "caseid string, midx int, m14 int, m15 int")
    items = spark.createDataFrame([("1", 0), ("1", 1), ("3", 0), ("4", 1)], "caseid string, d101a int")
    respondents = spark.createDataFrame([("1",), ("1",), ("3",)], "caseid string")
    risks = {tuple(r) for r in exploration.births_at_risk(births.union(births)).collect()}
    assert risks == {("1", 2, 1), ("2", 1, 1)}
    violence = {tuple(r) for r in exploration.violence_by_key(items, respondents).collect()}
    assert violence == {("1", 1), ("3", 0)}


def test_shift_is_0_for_equal_and_1_for_disjoint_distributions(spark):
    study = Study("made-up", ("CASEID",), "y", ("A", "B"), (), "c", "m")
    master = spark.createDataFrame([("k", 0, 1., 0.), ("k", 1, 2., 0.)],
                                   "CASEID string, y int, A double, B double")
    requests = spark.createDataFrame(
        [(1, 1., -0.), (2, 2., 0.), (3, 5., 0.), (4, 1., 0.), (4, 1., 0.), (5, 1., 7.)],
        "request_id long, A double, B double")
    rounds = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, 2), (4, None)],
                                   "request_id long, survey_round int")
    got = {(r.survey_round, r.feature): tuple(r)[3:] for r in drift.study_drift(
        requests, rounds, master, study).collect()}
    assert got == {(1, "A"): (2, 2, 0), (1, "B"): (2, 2, 0), (2, "A"): (2, 1, 1), (2, "B"): (2, 1, 0),
                   (None, "A"): (2, 3, .5), (None, "B"): (2, 3, pytest.approx(1 / 3))}
    empty = drift.study_drift(requests, rounds, master.limit(0), study).collect()
    assert len(empty) == 6 and {(r.master_rows, r["shift"]) for r in empty} == {(0, None)}


@pytest.mark.parametrize("job,sql", [
    (exploration.answer_frequencies, exploration.ANSWER_FREQUENCIES_SQL),
    (exploration.repair_case_keys, exploration.REPAIR_CASE_KEYS_SQL),
    (exploration.joint_risk_by_woman, exploration.JOINT_RISK_BY_WOMAN_SQL),
    (drift.master_drift, drift.MASTER_DRIFT_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_equivalent_sql(spark, odd_dir, job, sql):
    con = duck(odd_dir)
    con.execute(f"CREATE VIEW request_rounds AS FROM '{odd_dir}/request_rounds.parquet'")
    assert rows_of(map(tuple, job(spark, odd_dir).collect())) == rows_of(con.execute(sql).fetchall())
