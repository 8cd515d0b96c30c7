"""Daily decisions: one application trains and saves the winners, later ones only load them.

``save_winners`` replaces the models of a lasting folder. ``decide`` loads them and writes the
decisions of the requests' days; deciding a day again replaces what was decided for it and leaves
other days alone. Neither deletes anything: readers take the newest published content (see
``casewise.sources.versions``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.scoring import score_all_requests
from casewise.plans.scoring import train_winners
from casewise.plans.studies import STUDIES
from casewise.session import lasting_folder, new_run_folder
from casewise.sources.models import load_model, save_model
from casewise.sources.modules import SCORE_REQUESTS, read_table
from casewise.sources.versions import (
    current_folder,
    current_version,
    new_version,
    publish,
    subfolders,
)

DAY, RUN = "received_on", "run"
DECISIONS_SCHEMA = (f"{DAY} date, request_id bigint, study string, riesgo int, violencia int, "
                    "probabilidad double, alerta string, error string")
#: How Spark names the folder of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def utc_day(moment: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def save_winners(spark: SparkSession, tables_dir: str, models_dir: str) -> str:
    """Train both studies and make their winners the current models of ``models_dir``. A study
    without a winner raises, and older models stay current."""
    version = new_version()
    winners = train_winners(spark, tables_dir, new_run_folder(spark, "winners"))
    for study in STUDIES:
        save_model(winners[study.name], f"{models_dir}/{version}/{study.model_folder}")
    publish(spark, models_dir, version)
    return f"{models_dir}/{version}"


def load_winners(spark: SparkSession, models_dir: str) -> dict[str, PipelineModel]:
    """The current models of ``models_dir`` by study; a missing one raises."""
    folder = current_folder(spark, models_dir)
    return {s.name: load_model(f"{folder}/{s.model_folder}") for s in STUDIES}


def decide(requests: DataFrame, models_dir: str, decisions_dir: str,
           days: Sequence[date] | None = None) -> None:
    """Decide the requests received on ``days`` (by default, all days that occur) with the models
    of ``models_dir``, and replace these days' decisions in ``decisions_dir``.

    Rows with equal ``request_id`` are copies and give one decision; invalid requests keep an
    error. Models are loaded first, so a missing one leaves everything as it was.
    """
    spark = requests.sparkSession
    models = load_winners(spark, models_dir)
    requests = requests.withColumn(DAY, utc_day("received_at"))
    if days is not None:
        requests = requests.where(F.col(DAY).isin([F.lit(d) for d in days]))
    run = new_version()
    # Copies go after scoring, when rows are short. Large days are written by several tasks.
    decisions = (score_all_requests(requests, models, keep=["request_id", DAY])
                 .dropDuplicates(["request_id"]).withColumn(RUN, F.lit(run)))
    decisions.hint("rebalance", DAY).write.mode("append").partitionBy(DAY, RUN).parquet(
        f"{decisions_dir}/days")
    if days is None:
        days = [row[DAY] for row in requests.select(DAY).distinct().collect()]
    for day in days:
        publish(spark, f"{decisions_dir}/runs/{day or NO_DAY}", run)


def read_decisions(spark: SparkSession, decisions_dir: str) -> DataFrame:
    """The current decisions of all days."""
    base, paths = f"{decisions_dir}/days", []
    for day in subfolders(spark, f"{decisions_dir}/runs"):
        run = current_version(spark, f"{decisions_dir}/runs/{day}")
        # A day whose last run found no request has no such folder.
        if f"{RUN}={run}" in subfolders(spark, f"{base}/{DAY}={day}"):
            paths.append(f"{base}/{DAY}={day}/{RUN}={run}")
    if not paths:
        return spark.createDataFrame([], DECISIONS_SCHEMA)
    names = [field.split()[0] for field in DECISIONS_SCHEMA.split(", ")]
    schema = DECISIONS_SCHEMA + f", {RUN} string"
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*names)


def daily_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the winners of the tables, then decide every day of the request log with them. Models
    and decisions lie in a lasting folder for each folder of tables."""
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    folder = lasting_folder(spark, f"decisions-{name}")
    save_winners(spark, tables_dir, f"{folder}/models")
    decide(read_table(spark, tables_dir, SCORE_REQUESTS), f"{folder}/models",
           f"{folder}/decisions")
    return read_decisions(spark, f"{folder}/decisions")
