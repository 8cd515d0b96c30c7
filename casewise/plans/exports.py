"""The preparation step on survey deliveries as they arrive: four ``;``-separated text modules.

Both masters are built from the text alone, written as headed comma-separated text to a lasting
folder that a later run replaces, and profiled from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.clean import select_features
from casewise.plans.masters import (
    PREGNANCY_MASTER_SQL,
    VIOLENCE_MASTER_SQL,
    pregnancy_master_frame,
    violence_master_frame,
)
from casewise.plans.preparation import MASTER_FOLDERS
from casewise.plans.studies import PREGNANCY, STUDIES, VIOLENCE, Study
from casewise.session import run_concurrently
from casewise.sources.masters import read_master, write_master
from casewise.sources.modules import (
    BIRTH_EXTRAS,
    BIRTHS,
    RESPONDENTS,
    VIOLENCE_ITEMS,
    read_module_csv,
)
from casewise.sources.versions import new_version, publish


def masters_from_exports(spark: SparkSession, exports_dir: str) -> dict[str, DataFrame]:
    """Both masters by study name, from the exports ``<exports_dir>/<module>``. Answers are read as
    text and typed by the cleaning steps, so that stray values can't change a column's type."""
    births, extras, respondents, items = (
        read_module_csv(spark, f"{exports_dir}/{name}", infer=False)
        for name in (BIRTHS, BIRTH_EXTRAS, RESPONDENTS, VIOLENCE_ITEMS))
    return {PREGNANCY.name: pregnancy_master_frame(births, extras, respondents),
            VIOLENCE.name: violence_master_frame(items, respondents)}


def feature_profile(master: DataFrame, study: Study) -> DataFrame:
    """Per feature of the master: its rows, its positive rows and the feature's mean over all rows
    (null in an empty master). One aggregate gives all of them."""
    features = select_features(master.columns, study.excluded)
    totals = master.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_if(F.col(study.label) == 1).alias("positives"),
                        *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(features)])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col("n_rows"), F.col("positives"),
                              F.col(f"mean_{i}").cast("double").alias("mean"))
                     for i, c in enumerate(features)])
    return totals.select(F.inline(rows)).select(F.lit(study.name).alias("study"), "*")


def prepare_exports(spark: SparkSession, exports_dir: str, out_dir: str) -> DataFrame:
    """Write both masters from the exports as the current content of ``out_dir`` and profile every
    feature of the written text."""
    masters = masters_from_exports(spark, exports_dir)
    version = new_version()
    paths = {s.name: f"{out_dir}/{version}/{MASTER_FOLDERS[s.name]}" for s in STUDIES}
    run_concurrently(spark, [lambda s=s: write_master(masters[s.name], paths[s.name])
                             for s in STUDIES])
    publish(spark, out_dir, version)
    profiles = [feature_profile(read_master(spark, paths[s.name], masters[s.name].schema), s)
                for s in STUDIES]
    return profiles[0].unionByName(profiles[1])


def _profile_sql(study: Study) -> str:
    return " UNION ALL ".join(
        f"SELECT '{study.name}' AS study, '{c}' AS feature, count(*) AS n_rows, "
        f"count(*) FILTER ({study.label} = 1) AS positives, avg({c}) AS mean FROM {study.name}"
        for c in study.wanted_features)


# The profile of both masters, in DuckDB's SQL over the stored modules.
FEATURE_PROFILE_SQL = f"""
WITH {PREGNANCY.name} AS MATERIALIZED ({PREGNANCY_MASTER_SQL}),
{VIOLENCE.name} AS MATERIALIZED ({VIOLENCE_MASTER_SQL})
{_profile_sql(PREGNANCY)} UNION ALL {_profile_sql(VIOLENCE)}
"""
