"""The whole project end to end: modules to masters, masters to models, models to decisions.

Each step hands over through files, as a scheduled refresh would: the masters are written as
CSV folders and training reads them back, which also cuts the lineage between the link-heavy
preparation and the iterative training; the winners are saved and the scoring step loads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.plans.preparation import master_sizes, training_frame_from_text, write_masters
from casewise.plans.scoring import score_requests_with
from casewise.plans.studies import STUDIES
from casewise.plans.training import train_study
from casewise.session import new_run_folder, run_concurrently
from casewise.sources.masters import read_master_text
from casewise.sources.modules import SCORE_REQUESTS, read_table


def refresh(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run every step with outputs under ``out_dir``; one summary row per study. A study for
    which no model could be trained stops the run before any request is scored."""
    paths = write_masters(spark, tables_dir, f"{out_dir}/masters")
    sizes = master_sizes(spark, paths)
    model_root = f"{out_dir}/models"

    def train(study):
        master = training_frame_from_text(read_master_text(spark, paths[study.name]), study)
        run = train_study(master, study, model_root, keep_rows=False)
        if run.split:
            run.split.release()
        best = [r for r in (run.comparison.leaderboard if run.comparison else []) if r["winner"]]
        return (study.name, best[0]["model"] if best else None,
                best[0]["auc"] if best else None)

    winners = run_concurrently(spark, [lambda s=s: train(s) for s in STUDIES])
    missing = [name for name, model, _ in winners if model is None]
    if missing:
        raise RuntimeError(f"no model could be trained for {', '.join(missing)}; "
                           "requests were not scored")
    decisions = score_requests_with(read_table(spark, tables_dir, SCORE_REQUESTS), model_root)
    decisions.write.mode("overwrite").parquet(f"{out_dir}/scored_requests")
    scored = spark.read.parquet(f"{out_dir}/scored_requests").groupBy("study").agg(
        F.count_if(F.col("error").isNull()).cast("bigint").alias("requests_scored"),
        F.count_if(F.col("error").isNotNull()).cast("bigint").alias("requests_rejected"))
    won = spark.createDataFrame(winners, "study string, winner_model string, winner_auc double")
    return (sizes.join(won, "study", "left").join(scored, "study", "left")
            .select("study", F.col("n_rows").alias("master_rows"),
                    F.col("positives").alias("master_positives"), "winner_model", "winner_auc",
                    F.coalesce("requests_scored", F.lit(0)).cast("bigint").alias("requests_scored"),
                    F.coalesce("requests_rejected", F.lit(0)).cast("bigint")
                    .alias("requests_rejected")))


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry job of the whole project, into a fresh output folder."""
    return refresh(spark, tables_dir, new_run_folder(spark, "refresh"))
