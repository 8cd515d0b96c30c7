"""Label jobs: the outcome rules applied to single modules, and the feature lists.

These jobs show how each label arises, row by row, without any link between modules, so a
surprising master count can be traced to the rule or to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.codes import clean_key, code_of
from casewise.operators.labels import (
    item_columns,
    outside_facility,
    pregnancy_risk,
    reported_items,
    too_few_visits,
)
from casewise.plans import sqlparts as _q
from casewise.plans.audits import VIOLENCE_REPORTED_SQL
from casewise.plans.masters import BIRTH_INDEX, KEY, feature_list
from casewise.plans.studies import PREGNANCY, STUDIES, VIOLENCE
from casewise.sources.modules import (
    BIRTH_EXTRAS,
    BIRTHS,
    RESPONDENTS,
    VIOLENCE_ITEMS,
    read_module,
)


def _births_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    births = read_module(spark, tables_dir, BIRTHS)
    return births.select(clean_key(KEY).alias(KEY), code_of(births, BIRTH_INDEX).alias(BIRTH_INDEX),
                         code_of(births, "M14").alias("M14"), code_of(births, "M15").alias("M15"))


def pregnancy_risk_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pregnancy-risk label of every births row, from visits and place of delivery."""
    b = _births_codes(spark, tables_dir)
    return b.withColumn(PREGNANCY.label, pregnancy_risk(F.col("M14"), F.col("M15")))


def label_rule_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Births per combination of the two parts of the pregnancy-risk rule."""
    b = _births_codes(spark, tables_dir)
    visits = (F.when(F.col("M14").isNull(), "missing")
              .when(too_few_visits(F.col("M14")), "under_4").otherwise("four_or_more"))
    place = (F.when(F.col("M15").isNull(), "missing")
             .when(outside_facility(F.col("M15")), "home_or_other").otherwise("facility"))
    return (b.select(visits.alias("visits"), place.alias("place"),
                     pregnancy_risk(F.col("M14"), F.col("M15")).alias("y"))
            .groupBy("visits", "place")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                 F.sum("y").cast("bigint").alias("positives")))


def violence_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per violence-module row: item columns found, items reported, and the label."""
    items = read_module(spark, tables_dir, VIOLENCE_ITEMS)
    found = item_columns(items.columns)
    reported = reported_items(items, found)
    return items.select(clean_key(KEY).alias(KEY), F.lit(len(found)).alias("items_found"),
                        reported.alias("items_reported"),
                        F.when(reported > 0, 1).otherwise(0).alias(VIOLENCE.label))


def prevalence_by_area_and_wealth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of positive labels per study, area (V025: 1 urban, 2 rural, 0 unknown) and
    wealth quintile (V190: 1-5, 0 unknown), over all master rows: the basic cross-tabulation
    a survey report starts from, and a check that the labels vary where expected."""
    from casewise.plans.masters import pregnancy_master_frame, violence_master

    births = pregnancy_master_frame(*[read_module(spark, tables_dir, m)
                                      for m in (BIRTHS, BIRTH_EXTRAS, RESPONDENTS)],
                                    wanted=("V025", "V190"))
    frames = []
    for study, master in ((PREGNANCY, births),
                          (VIOLENCE, violence_master(spark, tables_dir))):
        area = F.col("V025") if "V025" in master.columns else F.lit(0.0)
        wealth = F.col("V190") if "V190" in master.columns else F.lit(0.0)
        frames.append(master.groupBy(area.cast("int").alias("area"),
                                     wealth.cast("int").alias("wealth_quintile")).agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.sum(study.label).cast("bigint").alias("positives"))
            .select(F.lit(study.name).alias("study"), "area", "wealth_quintile", "n_rows",
                    "positives", (F.col("positives") / F.col("n_rows")).alias("prevalence")))
    return frames[0].unionByName(frames[1])


def feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered feature list of each study's master, flagged where it leaks the label.

    Only module schemas are read; the list is also the saved models' input list and the
    scoring schema.
    """
    rows = [(s.name, i + 1, f, f in s.leaked_features)
            for s in STUDIES for i, f in enumerate(feature_list(spark, tables_dir, s))]
    return spark.createDataFrame(rows, "study string, position int, feature string, leaks boolean")


# ---------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------------------

PREGNANCY_RISK_LABEL_SQL = f"""
SELECT {_q.clean_key('caseid')} AS CASEID, CAST(midx AS INTEGER) AS MIDX,
       CAST(m14 AS INTEGER) AS M14, CAST(m15 AS INTEGER) AS M15,
       CASE WHEN m14 < 4 OR m15 IN (11, 12, 96) THEN 1 ELSE 0 END AS TARGET_RIESGO
FROM births
"""

LABEL_RULE_BREAKDOWN_SQL = """
SELECT CASE WHEN m14 IS NULL THEN 'missing' WHEN m14 < 4 THEN 'under_4'
            ELSE 'four_or_more' END AS visits,
       CASE WHEN m15 IS NULL THEN 'missing' WHEN m15 IN (11, 12, 96) THEN 'home_or_other'
            ELSE 'facility' END AS place,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN m14 < 4 OR m15 IN (11, 12, 96) THEN 1 ELSE 0 END) AS BIGINT)
         AS positives
FROM births GROUP BY 1, 2
"""

VIOLENCE_ITEM_COUNTS_SQL = f"""
SELECT {_q.clean_key('caseid')} AS CASEID, 16 AS items_found,
       ((CASE WHEN {_q.text_code('d101a')} IN (1, 2) THEN 1 ELSE 0 END)
        + {' + '.join(f'(CASE WHEN {c} IN (1, 2) THEN 1 ELSE 0 END)' for c in
                      ['d101b', 'd101c', 'd101d', 'd101e', 'd101f', 'd105a', 'd105b', 'd105c',
                       'd105d', 'd105e', 'd105f', 'd105g', 'd105h', 'd105i', 'd105j'])})
         AS items_reported,
       {VIOLENCE_REPORTED_SQL} AS TARGET_VIOLENCIA
FROM violence_items
"""

FEATURE_COLUMNS_SQL = """
SELECT * FROM (VALUES
  ('pregnancy_risk', 1, 'V012', false), ('pregnancy_risk', 2, 'V501', false),
  ('pregnancy_risk', 3, 'V714', false), ('pregnancy_risk', 4, 'V701', false),
  ('pregnancy_risk', 5, 'M13', false), ('pregnancy_risk', 6, 'M14', true),
  ('pregnancy_risk', 7, 'M15', true), ('pregnancy_risk', 8, 'V190', false),
  ('domestic_violence', 1, 'V501', false), ('domestic_violence', 2, 'V701', false),
  ('domestic_violence', 3, 'V714', false), ('domestic_violence', 4, 'V743A', false),
  ('domestic_violence', 5, 'D113', false), ('domestic_violence', 6, 'V025', false),
  ('domestic_violence', 7, 'V190', false)) AS t(study, position, feature, leaks)
"""


def _prevalence_sql() -> str:
    from casewise.plans.masters import VIOLENCE_MASTER_SQL
    return f"""
WITH b AS (
  SELECT {_q.clean_key('caseid')} AS k, midx,
         CASE WHEN m14 < 4 OR m15 IN (11, 12, 96) THEN 1 ELSE 0 END AS risk FROM births),
e AS (SELECT {_q.clean_key('caseid')} AS k, idx94 FROM birth_extras),
r AS (SELECT {_q.clean_key('caseid')} AS k, v025, v190 FROM respondents)
SELECT 'pregnancy_risk' AS study, CAST(coalesce(v025, 0) AS INTEGER) AS area,
       CAST(coalesce(v190, 0) AS INTEGER) AS wealth_quintile,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(risk) AS BIGINT) AS positives,
       sum(risk) / count(*) AS prevalence
FROM b LEFT JOIN e ON b.k = e.k AND b.midx = e.idx94 LEFT JOIN r ON b.k = r.k GROUP BY 2, 3
UNION ALL
SELECT 'domestic_violence', CAST(V025 AS INTEGER), CAST(V190 AS INTEGER),
       CAST(count(*) AS BIGINT), CAST(sum(TARGET_VIOLENCIA) AS BIGINT),
       sum(TARGET_VIOLENCIA) / count(*)
FROM ({VIOLENCE_MASTER_SQL}) GROUP BY 2, 3
"""


PREVALENCE_BY_AREA_AND_WEALTH_SQL = _prevalence_sql()
