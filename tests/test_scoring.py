"""Request parsing, validation, alignment and scoring."""

import pytest
from pyspark.sql import functions as F

from casewise.operators import scoring
from casewise.plans import scoring as jobs
from casewise.plans.studies import PREGNANCY
from conftest import assert_same_rows

GOOD = '{"M14":2,"V501":1,"V714":0,"V701":2,"M13":5}'
# Made-up request bodies for the test, including deliberately broken ones.
BODIES = [
    (1, GOOD),
    (2, '{"M14":"2","V501":1,"V714":0,"V701":2,"M13":5}'),
    (3, '{"M14":2,"V501":1,"V714":0,"V701":2,"M13":5,"extra":"x"}'),
    (4, '{"V501":1,"V714":0,"V701":2,"M13":5}'),
    (5, '{"M14":null,"V501":1,"V714":0,"V701":2,"M13":5}'),
    (6, '{"M14":"abc","V501":1,"V714":0,"V701":2,"M13":5}'),
    (7, '{"M14":"NaN","V501":1,"V714":0,"V701":2,"M13":5}'),
    (8, '{oops'),
    (9, '[]'),
    (10, '{"m14":2,"V501":1,"V714":0,"V701":2,"M13":5}'),
    (11, '{\n  "M13": 5, "V701": " 2 ", "V714": 0.0, "V501": 1, "M14": 2\n}'),
    (12, ''),
    (13, GOOD + ', "a":2'),
    (14, GOOD + ',"body":' + GOOD),
    (15, GOOD + ']'),
    (16, GOOD + GOOD),
]


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame([(i, PREGNANCY.name, b) for i, b in BODIES],
                                 "request_id bigint, study string, body string")


@pytest.fixture(scope="module")
def model(spark, small_dir, tmp_path_factory):
    return jobs.train_winner(spark, small_dir, PREGNANCY, str(tmp_path_factory.mktemp("m")))


def test_validation(requests):
    checked = scoring.parse_requests(requests).withColumn(
        "bad", scoring.bad_fields(PREGNANCY.request_fields))
    got = {r.request_id: r.bad for r in checked.collect()}
    assert got == {1: None, 2: None, 3: None, 4: "M14", 5: "M14", 6: "M14", 7: "M14",
                   8: "body", 9: "body", 10: "M14", 11: None, 12: "body", 13: "body", 14: "body",
                   15: "body", 16: "body"}


def test_scoring_equal_requests_give_equal_decisions(requests, model):
    out = {r.request_id: r for r in
           scoring.score_study_requests(requests, model, PREGNANCY).collect()}
    assert len(out) == len(BODIES)
    base = out[1]
    assert base.error is None and base.riesgo in (0, 1) and 0 <= base.probabilidad <= 1
    assert base.alerta == ("SI" if base.riesgo == 1 else "NO")
    for i in (2, 3, 11):
        assert (out[i].riesgo, out[i].probabilidad, out[i].alerta, out[i].error) == \
            (base.riesgo, base.probabilidad, base.alerta, None)
    for i in (4, 5, 6, 7, 10):
        assert out[i].riesgo is None and out[i].probabilidad is None and out[i].alerta is None
        assert "M14" in out[i].error
    for i in (8, 9, 12, 13, 14, 15, 16):
        assert out[i].riesgo is None and "JSON object" in out[i].error


def test_unasked_inputs_are_zero(requests, model):
    aligned = scoring.align_features(scoring.parse_requests(requests.where("request_id = 1")),
                                     ["V012", "M15", "V190", "M14"])
    r = aligned.first()
    assert (r.V012, r.M15, r.V190, r.M14) == (0.0, 0.0, 0.0, 2.0)


def test_supplied_model_input_is_used(spark, model):
    rows = [(1, PREGNANCY.name, GOOD),
            (2, PREGNANCY.name, GOOD[:-1] + ',"M15":11}')]
    df = spark.createDataFrame(rows, "request_id bigint, study string, body string")
    parsed = scoring.parse_requests(df, ["M15"])
    assert [r.M15 for r in parsed.orderBy("request_id").collect()] == [None, 11.0]


def test_mixed_studies_keep_every_row(spark, model):
    rows = [(1, "pregnancy_risk", GOOD), (2, "domestic_violence", GOOD), (3, "other", GOOD)]
    df = spark.createDataFrame(rows, "request_id bigint, study string, body string")
    out = {r.request_id: r for r in
           scoring.score_all_requests(df, {"pregnancy_risk": model}).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].error is None and out[1].violencia is None
    assert out[2].error == "no model for this study"
    assert out[3].error == "unknown study"


CASES = [
    (jobs.parse_score_requests, jobs.PARSE_SCORE_REQUESTS_SQL),
    (jobs.validate_requests, jobs.VALIDATE_REQUESTS_SQL),
    (jobs.request_error_summary, jobs.REQUEST_ERROR_SUMMARY_SQL),
    (jobs.align_pregnancy_request_features, jobs.ALIGN_PREGNANCY_REQUEST_FEATURES_SQL),
    (jobs.align_violence_request_features, jobs.ALIGN_VIOLENCE_REQUEST_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_rescore_master_agrees_with_label(spark, small_dir, model):
    from casewise.plans.masters import pregnancy_master
    master = pregnancy_master(spark, small_dir)
    out = jobs.rescore_master_frame(master, model, PREGNANCY)
    assert out.count() == master.count()
    both = master.select("CASEID", "MIDX", "TARGET_RIESGO").withColumn("i", F.monotonically_increasing_id())
    agree = out.withColumn("i", F.monotonically_increasing_id()).join(both, "i") \
        .where(F.col("riesgo") == F.col("TARGET_RIESGO")).count()
    assert agree / master.count() >= 0.9


def test_only_whole_json_objects_are_accepted(spark):
    # Made-up bodies; all but the first two are not JSON objects.
    bodies = ['{"M14": 3}', ' {"M14": "3"} \n', '{"M14": 3} x', '{"M14": 3} {"M14": 4}',
              '{"M14": 3}}', '{"M14": 3}]', "{'M14': 3}", '{"M14": 3},{"M14": 4}', "[]", "null",
              "", "3", None, '{"M14": 3']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    rows = scoring.parse_requests(df, ["M14"]).orderBy("i").collect()
    assert [r.is_object for r in rows] == [True] * 2 + [False] * (len(bodies) - 2)
    assert [r.M14 for r in rows] == [3.0, 3.0] + [None] * (len(bodies) - 2)


def test_scoring_code_is_short_enough_to_be_compiled(spark, model):
    import contextlib
    import io
    import re

    from casewise.operators.scoring import score_study_requests

    rows = spark.createDataFrame([(1, '{"M14":2}')], "request_id bigint, body string")
    with contextlib.redirect_stdout(io.StringIO()) as shown:
        score_study_requests(rows, model, PREGNANCY).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue())]
    assert sizes and max(sizes) < 8000  # the JVM only interprets longer methods


@pytest.mark.parametrize("study", ["pregnancy_risk", "domestic_violence"])
def test_rescoring_links_the_modules_once(spark, small_dir, monkeypatch, study):
    from casewise.plans import registry, scoring
    from casewise.plans.studies import STUDY_BY_NAME

    built, master_frame = [], scoring.master_frame
    monkeypatch.setattr(registry, "_WINNERS", {})
    monkeypatch.setattr(scoring, "master_frame", lambda *a: built.append(a) or master_frame(*a))
    chosen = STUDY_BY_NAME[study]
    got = scoring._rescore_job(spark, small_dir, chosen)
    keys = master_frame(spark, small_dir, chosen).select(*chosen.keys)
    assert len(built) == 1
    assert got.select(*chosen.keys).exceptAll(keys).isEmpty()
    assert keys.exceptAll(got.select(*chosen.keys)).isEmpty()
