"""Preparation jobs: write the masters, read them back, balance and split them.

``prepare_masters`` is the entry job of the project's first step: it builds both masters from
the four modules, writes each as a headed CSV folder (replacing older content) and reports
their sizes from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.clean import coerce_numeric, select_features
from casewise.operators.sampling import (
    SPLIT,
    TEST,
    TRAIN,
    class_balance as class_balance_frame,
    key_split_column,
    oversample,
)
from casewise.plans.masters import (
    BIRTH_INDEX,
    KEY,
    PREGNANCY_MASTER_SQL,
    VIOLENCE_MASTER_SQL,
    master_frame,
)
from casewise.plans.studies import PREGNANCY, STUDIES, VIOLENCE, Study
from casewise.session import (
    lasting_folder,
    new_run_folder,
    reliable_checkpoint,
    run_concurrently,
)
from casewise.sources.masters import read_master, read_master_text, write_master
from casewise.sources.versions import new_version, publish

MASTER_FOLDERS = {PREGNANCY.name: "pregnancy_master", VIOLENCE.name: "violence_master"}


def write_masters(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Build both masters and write them as CSV folders under ``out_dir`` (the two writes
    are independent jobs and run side by side)."""
    paths = {s.name: f"{out_dir}/{MASTER_FOLDERS[s.name]}" for s in STUDIES}
    run_concurrently(spark, [
        lambda s=s: write_master(master_frame(spark, tables_dir, s), paths[s.name])
        for s in STUDIES])
    return paths


def master_sizes(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows and positives of each written master, read from the files."""
    frames = []
    for study in STUDIES:
        text = read_master_text(spark, paths[study.name])
        frames.append(text.agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_if(F.col(study.label).try_cast("double") == 1.0).cast("bigint")
            .alias("positives")).select(F.lit(study.name).alias("study"), "n_rows", "positives"))
    return frames[0].unionByName(frames[1])


def prepare_masters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry job: write both masters and report rows and positives per study. They replace older
    ones in the lasting folder ``prepared-masters``."""
    folder, version = lasting_folder(spark, "prepared-masters"), new_version()
    paths = write_masters(spark, tables_dir, f"{folder}/{version}")
    publish(spark, folder, version)
    return master_sizes(spark, paths)


def write_pregnancy_master_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pregnancy master as a CSV folder and read it back with its types."""
    master = master_frame(spark, tables_dir, PREGNANCY)
    path = write_master(master, f"{new_run_folder(spark, 'pregnancy-csv')}/pregnancy_master")
    return read_master(spark, path, master.schema)


def training_frame_from_text(text: DataFrame, study: Study) -> DataFrame:
    """A master read back as text, made numeric for training: label and features as
    doubles, empty or non-numeric text as 0.0; keys stay text."""
    features = select_features(text.columns, study.excluded)
    return coerce_numeric(text, study.label, features)


def read_violence_master_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the violence master as a CSV folder, read it back as text, make it numeric."""
    master = master_frame(spark, tables_dir, VIOLENCE)
    path = write_master(master, f"{new_run_folder(spark, 'violence-csv')}/violence_master")
    return training_frame_from_text(read_master_text(spark, path), VIOLENCE)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts of each master and the positives oversampling would give."""
    frames = [class_balance_frame(master_frame(spark, tables_dir, s), s.label)
              .select(F.lit(s.name).alias("study"), "*") for s in STUDIES]
    return frames[0].unionByName(frames[1])


def oversample_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The violence master balanced by repeating positive rows floor(neg/pos) times.

    The master is materialised first, so the class counts and the replicated rows come from
    the same computation.
    """
    master = reliable_checkpoint(master_frame(spark, tables_dir, VIOLENCE))
    return oversample(master, VIOLENCE.label)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 70/30 split of the pregnancy master by a hash of CASEID and seed 42, so
    all births of a respondent fall on one side, whatever the run or partitioning."""
    master = master_frame(spark, tables_dir, PREGNANCY)
    return master.select(KEY, BIRTH_INDEX, key_split_column([KEY], seed=42).alias(SPLIT))


def random_split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level random 70/30 split of the violence master with seed 42, drawn once on the
    materialised master."""
    master = reliable_checkpoint(master_frame(spark, tables_dir, VIOLENCE))
    return master.select(KEY, VIOLENCE.label,
                         F.when(F.rand(42) < 0.3, F.lit(TEST)).otherwise(F.lit(TRAIN))
                         .alias(SPLIT))


# ---------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------------------

CLASS_BALANCE_SQL = f"""
WITH p AS ({PREGNANCY_MASTER_SQL}), v AS ({VIOLENCE_MASTER_SQL}),
c AS (
  SELECT 'pregnancy_risk' AS study, count(*) FILTER (WHERE TARGET_RIESGO = 0) AS n,
         count(*) FILTER (WHERE TARGET_RIESGO = 1) AS p FROM p
  UNION ALL
  SELECT 'domestic_violence', count(*) FILTER (WHERE TARGET_VIOLENCIA = 0),
         count(*) FILTER (WHERE TARGET_VIOLENCIA = 1) FROM v),
r AS (SELECT *, CASE WHEN n > p AND p > 0 THEN n // p ELSE 1 END AS ratio FROM c)
SELECT study, CAST(n AS BIGINT) AS negatives, CAST(p AS BIGINT) AS positives,
       CAST(ratio AS BIGINT) AS ratio, CAST(p * ratio AS BIGINT) AS positives_after
FROM r
"""

OVERSAMPLE_TRAINING_SQL = f"""
WITH m AS ({VIOLENCE_MASTER_SQL}),
c AS (SELECT count(*) FILTER (WHERE TARGET_VIOLENCIA = 0) AS n,
             count(*) FILTER (WHERE TARGET_VIOLENCIA = 1) AS p FROM m)
SELECT m.* FROM m, c WHERE NOT (c.n > c.p AND c.p > 0)
UNION ALL
SELECT m.* FROM m, c WHERE c.n > c.p AND c.p > 0 AND m.TARGET_VIOLENCIA = 0
UNION ALL
SELECT m.* FROM m, c, range(CAST(c.n // greatest(c.p, 1) AS BIGINT)) AS t(i)
WHERE c.n > c.p AND c.p > 0 AND m.TARGET_VIOLENCIA = 1
"""

SPLIT_TRAIN_TEST_SQL = f"""
SELECT CASEID, MIDX,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CASEID), 1, 8)) AS BIGINT) / 4294967296.0
                 < 0.3 THEN 'test' ELSE 'train' END AS split
FROM ({PREGNANCY_MASTER_SQL})
"""
