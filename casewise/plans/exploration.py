"""First looks at a survey delivery: answer frequencies, keys to repair, both risks per woman.

Modules are reduced to counts per answer or per case key before anything is joined, so a frequent
key or answer becomes one row in each task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.functions.codes import clean_key, code_of
from casewise.operators.clean import normalize_columns
from casewise.operators.labels import item_columns, pregnancy_risk, reported_items
from casewise.plans import sqlparts as _q
from casewise.plans.masters import (
    BIRTH_INDEX,
    EXTRAS_BIRTH_INDEX,
    KEY,
    VIOLENCE_MASTER_SQL,
)
from casewise.sources.modules import (
    BIRTH_EXTRAS,
    BIRTHS,
    RESPONDENTS,
    SURVEY_MODULES,
    VIOLENCE_ITEMS,
    read_module,
)

#: Columns that name a record instead of holding an answer.
IDENTIFIERS = (KEY, BIRTH_INDEX, EXTRAS_BIRTH_INDEX)


def question_columns(module: DataFrame) -> list[str]:
    """The columns of a module with normalised names that hold answers."""
    return [c for c in module.columns if c not in IDENTIFIERS]


def answers(module: DataFrame) -> Column:
    """All answers of a row as an array of ``question`` and ``code``; ``inline`` makes them rows, so
    that any number of questions is counted in one scan."""
    return F.array(*[F.struct(F.lit(c).alias("question"), code_of(module, c).alias("code"))
                     for c in question_columns(module)])


def code_frequencies(module: DataFrame) -> DataFrame:
    """Per question and code (null: no readable code): ``n_rows`` and its ``share`` of the module's
    rows. A module without answer columns has no rows here."""
    module = normalize_columns(module)
    if not question_columns(module):
        return module.sparkSession.createDataFrame(
            [], "question string, code int, n_rows long, share double")
    counts = module.select(F.inline(answers(module))).groupBy("question", "code").agg(
        F.count(F.lit(1)).alias("n_rows"))
    # Every row has one code for each question, so a question's counts add up to the rows.
    all_rows = F.sum("n_rows").over(Window.partitionBy("question"))
    return counts.withColumn("share", F.col("n_rows") / all_rows)


def answer_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every coded answer in the four modules."""
    return reduce(DataFrame.unionByName, [
        code_frequencies(read_module(spark, tables_dir, name)).select(F.lit(name).alias("module"), "*")
        for name in SURVEY_MODULES])


def repairable_keys(keys: DataFrame, known: DataFrame) -> DataFrame:
    """For clean keys (``CASEID`` and any other columns) that ``known`` lacks: every known key with
    the same digits as ``respondent_caseid``. Keys without digits match nothing."""
    digits = F.regexp_replace(KEY, "[^0-9]", "")
    known = known.select(KEY).distinct()
    candidates = known.select(F.col(KEY).alias("respondent_caseid"), digits.alias("digits"))
    return (keys.join(known, KEY, "left_anti").withColumn("digits", digits)
            .where(F.col("digits") != "").join(candidates, "digits").drop("digits"))


def repair_case_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents for keys that fail to link only because of stray characters, with the number of
    rows that each repair would recover."""
    def keys(name: str) -> DataFrame:
        return read_module(spark, tables_dir, name).select(clean_key(KEY).alias(KEY))

    counts = reduce(DataFrame.unionByName, [
        keys(name).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("module"), KEY, "n_rows")
        for name in (BIRTHS, BIRTH_EXTRAS, VIOLENCE_ITEMS)])
    return repairable_keys(counts, keys(RESPONDENTS)).select(
        "module", KEY, "respondent_caseid", "n_rows")


def births_at_risk(births: DataFrame) -> DataFrame:
    """Per clean case key: distinct birth indexes, and those with any row at pregnancy risk."""
    births = normalize_columns(births)
    rows = births.select(clean_key(KEY).alias(KEY), code_of(births, BIRTH_INDEX).alias(BIRTH_INDEX),
                         pregnancy_risk(code_of(births, "M14"), code_of(births, "M15")).alias("risk"))
    one_each = rows.groupBy(KEY, BIRTH_INDEX).agg(F.max("risk").alias("risk"))
    return one_each.groupBy(KEY).agg(
        F.count(BIRTH_INDEX).alias("births"),
        F.count_if(F.col(BIRTH_INDEX).isNotNull() & (F.col("risk") == 1)).alias("risk_births"))


def violence_by_key(items: DataFrame, respondents: DataFrame) -> DataFrame:
    """Per clean case key found in both modules: 1 when any row reports violence, else 0."""
    items, respondents = normalize_columns(items), normalize_columns(respondents)
    reported = reported_items(items, item_columns(items.columns)) > 0
    by_key = items.select(clean_key(KEY).alias(KEY), reported.cast("int").alias("reported")) \
        .groupBy(KEY).agg(F.max("reported").alias("violence"))
    return by_key.join(respondents.select(clean_key(KEY).alias(KEY)).distinct(), KEY, "left_semi")


def joint_risk_by_woman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per woman: her births, those at risk, and whether she reports domestic violence."""
    births, items, respondents = (read_module(spark, tables_dir, name)
                                  for name in (BIRTHS, VIOLENCE_ITEMS, RESPONDENTS))
    both = births_at_risk(births).join(violence_by_key(items, respondents), KEY, "full")
    return both.select(KEY, F.coalesce("births", F.lit(0)).cast("long").alias("births"),
                       F.coalesce("risk_births", F.lit(0)).cast("long").alias("risk_births"),
                       "violence")


# ---------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------------------

#: The answer columns of the four modules; the first of each holds text.
_QUESTIONS = {
    BIRTHS: "m13 m14 m15", BIRTH_EXTRAS: "s411 s413",
    RESPONDENTS: "v701 v012 v025 v190 v501 v714 v743a",
    VIOLENCE_ITEMS: "d101a d101b d101c d101d d101e d101f d103a d103b d103d d105a d105b d105c d105d "
                    "d105e d105f d105g d105h d105i d105j d106 d107 d113"}

ANSWER_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{module}' AS module, '{c.upper()}' AS question, "
    f"{_q.text_code(f'CAST({c} AS VARCHAR)')} AS code, count(*) AS n_rows, "
    f"count(*) / (SELECT count(*) FROM {module}) AS share FROM {module} GROUP BY ALL"
    for module, questions in _QUESTIONS.items() for c in questions.split())

_KEYS = " UNION ALL ".join(
    f"SELECT '{m}' AS module, {_q.clean_key('caseid')} AS CASEID FROM {m}"
    for m in (BIRTHS, BIRTH_EXTRAS, VIOLENCE_ITEMS))

REPAIR_CASE_KEYS_SQL = f"""
WITH k AS (SELECT module, CASEID, count(*) AS n_rows FROM ({_KEYS}) GROUP BY ALL),
r AS (SELECT DISTINCT {_q.clean_key('caseid')} AS respondent_caseid FROM respondents)
SELECT module, CASEID, respondent_caseid, n_rows
FROM k JOIN r ON regexp_replace(CASEID, '[^0-9]', '', 'g')
               = regexp_replace(respondent_caseid, '[^0-9]', '', 'g')
WHERE CASEID NOT IN (SELECT respondent_caseid FROM r) AND regexp_matches(CASEID, '[0-9]')
"""

JOINT_RISK_BY_WOMAN_SQL = f"""
WITH b AS (SELECT {_q.clean_key('caseid')} AS CASEID, midx,
                  max(CASE WHEN m14 < 4 OR m15 IN (11, 12, 96) THEN 1 ELSE 0 END) AS risk
           FROM births GROUP BY ALL),
w AS (SELECT CASEID, count(*) AS births, sum(risk) AS risk_births FROM b GROUP BY ALL),
v AS (SELECT CASEID, max(TARGET_VIOLENCIA) AS violence FROM ({VIOLENCE_MASTER_SQL}) GROUP BY ALL)
SELECT CASEID, coalesce(births, 0) AS births, CAST(coalesce(risk_births, 0) AS BIGINT) AS risk_births,
       violence
FROM w FULL JOIN v USING (CASEID)
"""
