"""Scoring jobs over the request log (``score_requests``) and over whole masters.

The winning model of a study is trained from the modules and saved to a fresh folder (or, when
this application already trained one from the same unchanged tables, that saved winner is
reused), then loaded once; every request of the study gets one decision row, invalid ones
included.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.models import model_inputs, positive_probability
from casewise.operators.scoring import (
    BAD_FIELDS,
    IS_OBJECT,
    align_features,
    bad_fields,
    bad_fields_by_study,
    score_all_requests,
    score_study_requests,
)
from casewise.operators.scoring import parse_requests as parse_requests_frame
from casewise.plans import registry
from casewise.plans import sqlparts as _q
from casewise.plans.masters import master_frame
from casewise.plans.studies import (
    ALERT_NO,
    ALERT_YES,
    PREGNANCY,
    PROBABILITY_DECIMALS,
    REQUEST_FIELDS,
    STUDIES,
    VIOLENCE,
    Study,
)
from casewise.plans.training import prepare, train_study
from casewise.session import new_run_folder, run_concurrently
from casewise.sources.models import load_model, try_load_model
from casewise.sources.modules import SCORE_REQUESTS, read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORE_REQUESTS)


def parse_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request body as typed fields, with whether the body is a JSON object."""
    parsed = parse_requests_frame(_requests(spark, tables_dir), REQUEST_FIELDS)
    return parsed.select("request_id", "study", IS_OBJECT, *REQUEST_FIELDS)


def validate_requests_frame(requests: DataFrame) -> DataFrame:
    parsed = parse_requests_frame(requests, REQUEST_FIELDS)
    return parsed.withColumn(BAD_FIELDS, bad_fields_by_study())


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: valid, and the form fields that make it unusable."""
    checked = validate_requests_frame(_requests(spark, tables_dir))
    return checked.select("request_id", "study", F.col(BAD_FIELDS).isNull().alias("valid"),
                          BAD_FIELDS)


def request_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per study and problem, with the share of the study's requests."""
    checked = validate_requests_frame(_requests(spark, tables_dir))
    totals = checked.groupBy("study").agg(F.count(F.lit(1)).alias("all_rows"))
    problems = (checked.where(F.col(BAD_FIELDS).isNotNull())
                .select("study", F.explode(F.split(BAD_FIELDS, ",")).alias("problem"))
                .groupBy("study", "problem").agg(F.count(F.lit(1)).cast("bigint")
                                                 .alias("requests")))
    return problems.join(totals, "study").select(
        "study", "problem", "requests", (F.col("requests") / F.col("all_rows")).alias("share"))


def aligned_requests(spark: SparkSession, tables_dir: str, study: Study) -> DataFrame:
    """The study's valid requests with all inputs of its model; what the form lacks is 0.0."""
    rows = _requests(spark, tables_dir).where(F.col("study") == study.name)
    inputs = list(study.wanted_features)
    parsed = parse_requests_frame(rows, list(dict.fromkeys([*study.request_fields, *inputs])))
    valid = parsed.where(bad_fields(study.request_fields).isNull())
    return align_features(valid, inputs).select("request_id", *inputs)


def align_pregnancy_request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pregnancy requests widened to the model's full input list, missing inputs 0.0."""
    return aligned_requests(spark, tables_dir, PREGNANCY)


def align_violence_request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid violence requests widened to the model's full input list, missing inputs 0.0."""
    return aligned_requests(spark, tables_dir, VIOLENCE)


# ---------------------------------------------------------------------------------------
# Scoring with the winning models
# ---------------------------------------------------------------------------------------

def train_winner(spark: SparkSession, tables_dir: str, study: Study, model_root: str
                 ) -> PipelineModel:
    """The study's winning model, loaded once from its saved folder.

    A winner this application already trained from the same, unchanged tables is reused;
    otherwise the candidates are trained and the winner saved under ``model_root``. No
    qualifying winner stops the job with an error.
    """
    return _winner_and_rows(spark, tables_dir, study, model_root, keep_rows=False)[0]


def _winner_and_rows(spark: SparkSession, tables_dir: str, study: Study, model_root: str,
                     keep_rows: bool = True) -> tuple[PipelineModel, DataFrame | None]:
    """``train_winner``, with the master's rows as written for the training if there was one and
    it was to keep them."""
    path, rows = registry.recall(spark, tables_dir, study), None
    if path is None:
        run = train_study(master_frame(spark, tables_dir, study), study, model_root,
                          write_tables=False, keep_rows=keep_rows)
        if run.split:
            run.split.release()
        if not run.model_path:
            raise RuntimeError(f"no {study.name} model qualified to be saved")
        path, rows = run.model_path, run.split.rows
        registry.remember(spark, tables_dir, study, path)
    return load_model(path), rows


def train_winners(spark: SparkSession, tables_dir: str, model_root: str
                  ) -> dict[str, PipelineModel]:
    """Every study's winning model by study name (see ``train_winner``), trained side by side."""
    models = run_concurrently(spark, [
        lambda s=s: train_winner(spark, tables_dir, s, model_root) for s in STUDIES])
    return {s.name: model for s, model in zip(STUDIES, models)}


def _score_requests_job(spark: SparkSession, tables_dir: str, study: Study) -> DataFrame:
    model = train_winner(spark, tables_dir, study, new_run_folder(spark, f"score-{study.name}"))
    rows = _requests(spark, tables_dir).where(F.col("study") == study.name)
    return score_study_requests(rows, model, study)


def score_pregnancy_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pregnancy-risk decision per pregnancy request, invalid requests with an error."""
    return _score_requests_job(spark, tables_dir, PREGNANCY)


def score_violence_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One domestic-violence decision per violence request, invalid requests with an error."""
    return _score_requests_job(spark, tables_dir, VIOLENCE)


def rescore_master_frame(master: DataFrame, model: PipelineModel, study: Study) -> DataFrame:
    """Decisions for every master row: class, rounded probability and alert."""
    prepared, _ = prepare(master, study)
    cls = F.col("prediction").cast("int")
    return model.transform(align_features(prepared, model_inputs(model))).select(
        *study.keys, cls.alias(study.class_field),
        F.bround(positive_probability(), PROBABILITY_DECIMALS).alias("probabilidad"),
        F.when(cls == 1, F.lit(ALERT_YES)).otherwise(F.lit(ALERT_NO)).alias("alerta"))


def _rescore_job(spark: SparkSession, tables_dir: str, study: Study) -> DataFrame:
    model, master = _winner_and_rows(spark, tables_dir, study,
                                     new_run_folder(spark, f"rescore-{study.name}"))
    if master is None:
        master = master_frame(spark, tables_dir, study)
    return rescore_master_frame(master, model, study)


def rescore_violence_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch decisions for every violence master row with the winning model."""
    return _rescore_job(spark, tables_dir, VIOLENCE)


def rescore_pregnancy_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch decisions for every birth of the pregnancy master with the winning model."""
    return _rescore_job(spark, tables_dir, PREGNANCY)


def score_requests_with(requests: DataFrame, model_root: str) -> DataFrame:
    """Decisions for a mixed request table with the winners saved under ``model_root``; a
    study whose model folder is missing or unreadable keeps its rows, with an error."""
    loaded = {s.name: try_load_model(f"{model_root}/{s.model_folder}") for s in STUDIES}
    return score_all_requests(requests, {k: v.model for k, v in loaded.items() if v.model})



# ---------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_OBJECT_SQL = "coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false)"


def _field_sql(field: str) -> str:
    q = _q
    return (f"CASE WHEN {_OBJECT_SQL} THEN "
            f"{q.text_number(f'json_extract_string(TRY_CAST(body AS JSON), {chr(39)}$.{field}{chr(39)})')} END")


_PARSED_SQL = ("SELECT request_id, study, " + f"{_OBJECT_SQL} AS is_object, "
               + ", ".join(f"{_field_sql(f)} AS {f}" for f in REQUEST_FIELDS)
               + " FROM score_requests")

PARSE_SCORE_REQUESTS_SQL = _PARSED_SQL


def _bad_sql(form) -> str:
    listed = " || ".join(f"CASE WHEN {f} IS NULL THEN ',{f}' ELSE '' END" for f in form)
    return f"CASE WHEN NOT is_object THEN 'body' ELSE nullif(substr({listed}, 2), '') END"


_CHECKED_SQL = f"""
SELECT *, CASE study WHEN '{PREGNANCY.name}' THEN {_bad_sql(PREGNANCY.request_fields)}
                     WHEN '{VIOLENCE.name}' THEN {_bad_sql(VIOLENCE.request_fields)}
                     ELSE 'study' END AS bad_fields
FROM ({_PARSED_SQL})
"""

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, study, bad_fields IS NULL AS valid, bad_fields FROM ({_CHECKED_SQL})
"""

REQUEST_ERROR_SUMMARY_SQL = f"""
WITH c AS ({_CHECKED_SQL}),
t AS (SELECT study, count(*) AS n FROM c GROUP BY study),
p AS (SELECT study, unnest(string_split(bad_fields, ',')) AS problem FROM c
      WHERE bad_fields IS NOT NULL)
SELECT p.study, problem, CAST(count(*) AS BIGINT) AS requests, count(*) / any_value(t.n) AS share
FROM p JOIN t USING (study) GROUP BY p.study, problem
"""

# Requests of all copies of one id, counted once.
REQUEST_LOAD_BY_HOUR_SQL = f"""
WITH c AS ({_CHECKED_SQL}),
r AS (SELECT request_id, any_value(study) AS study, min(received_at) AS received_at
      FROM score_requests GROUP BY request_id),
b AS (SELECT request_id, bool_or(bad_fields IS NOT NULL) AS bad FROM c GROUP BY request_id)
SELECT study, date_trunc('hour', timezone('UTC', received_at)) AS hour_start, count(*) AS requests,
       count(*) FILTER (bad) AS rejected
FROM r JOIN b USING (request_id) GROUP BY ALL
"""


def _align_sql(study: Study) -> str:
    cols = ", ".join(f"coalesce({f}, 0.0) AS {f}" for f in study.wanted_features)
    return (f"SELECT request_id, {cols} FROM ({_CHECKED_SQL}) "
            f"WHERE study = '{study.name}' AND bad_fields IS NULL")


ALIGN_PREGNANCY_REQUEST_FEATURES_SQL = _align_sql(PREGNANCY)
ALIGN_VIOLENCE_REQUEST_FEATURES_SQL = _align_sql(VIOLENCE)
