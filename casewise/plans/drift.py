"""How far the scored requests have moved from the rows that the models were trained on.

For every feature, the distribution of its values among a survey round's requests is compared with
the one among the master's rows. All features are counted in one pass over each side, and only
counts per value are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.clean import select_features
from casewise.plans.masters import PREGNANCY_MASTER_SQL, VIOLENCE_MASTER_SQL, master_frame
from casewise.plans.scoring import (
    ALIGN_PREGNANCY_REQUEST_FEATURES_SQL,
    ALIGN_VIOLENCE_REQUEST_FEATURES_SQL,
    aligned_requests,
)
from casewise.plans.studies import PREGNANCY, STUDIES, VIOLENCE, Study
from casewise.sources.modules import REQUEST_ROUNDS, read_table

ROUND = "survey_round"


def value_counts(df: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """Per group, feature and value: ``n``, and ``n_rows``, the rows of the group."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                       for c in features])
    counts = df.select(*by, F.inline(values)).groupBy(*by, "feature", "value").agg(
        F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*[F.col(c).alias(f"__{c}") for c in by], F.col("feature").alias("__feature")
                            ).agg(F.sum("n").alias("n_rows"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in [*by, "feature"]])
    return counts.join(totals, same).drop(*[f"__{c}" for c in [*by, "feature"]])


def distribution_shift(rows: DataFrame, reference: DataFrame, features: list[str],
                       by: list[str]) -> DataFrame:
    """Per group of ``rows`` and feature: ``reference_rows``, ``n_rows`` and ``shift``, half the sum
    over all values of the difference between their shares on both sides. It is 0 for equal
    distributions, 1 for disjoint ones, and null when ``reference`` is empty."""
    old = value_counts(reference, features, []).select(
        F.col("feature").alias("__feature"), F.col("value").alias("__value"),
        (F.col("n") / F.col("n_rows")).alias("old"))
    size = reference.agg(F.count(F.lit(1)).alias("reference_rows"))
    new = value_counts(rows, features, by)
    old_share = F.coalesce("old", F.lit(0.0))
    # What the reference holds beyond the values met here differs by its whole share.
    both = new.join(old, (F.col("feature") == F.col("__feature"))
                    & F.col("value").eqNullSafe(F.col("__value")), "left").groupBy(
        *by, "feature").agg(F.first("n_rows").alias("n_rows"), (
            (F.sum(F.abs(F.col("n") / F.col("n_rows") - old_share)) + 1 - F.sum(old_share)) / 2)
        .alias("shift"))
    # One row: the number of reference rows.
    return both.crossJoin(F.broadcast(size)).select(
        *by, "feature", "reference_rows", "n_rows",
        F.when(F.col("reference_rows") > 0, F.greatest("shift", F.lit(0.0))).alias("shift"))


def study_drift(requests: DataFrame, rounds: DataFrame, master: DataFrame, study: Study) -> DataFrame:
    """The shift of every feature of the master for each round of aligned ``requests``. Requests that
    ``rounds`` (``request_id``, ``survey_round``) lacks form the round null; repeated rows there
    change nothing."""
    known = rounds.select("request_id", ROUND).distinct()
    features = select_features(master.columns, study.excluded)
    return distribution_shift(requests.join(known, "request_id", "left"), master, features,
                              [ROUND]).select(
        F.lit(study.name).alias("study"), ROUND, "feature",
        F.col("reference_rows").alias("master_rows"), F.col("n_rows").alias("requests"), "shift")


def master_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per study, survey round and feature: how far the scored requests are from the master."""
    rounds = read_table(spark, tables_dir, REQUEST_ROUNDS)
    return reduce(DataFrame.unionByName, [
        study_drift(aligned_requests(spark, tables_dir, s), rounds,
                    master_frame(spark, tables_dir, s), s) for s in STUDIES])


# ---------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------------------

def _drift_sql(study: Study, master: str, requests: str) -> str:
    columns = ", ".join(study.wanted_features)
    return f"""
SELECT '{study.name}' AS study, survey_round, feature, master_rows, requests, shift FROM (
WITH m AS (UNPIVOT (SELECT {columns} FROM ({master})) ON {columns} INTO NAME feature VALUE v),
q AS (SELECT a.*, g.survey_round FROM ({requests}) a
      LEFT JOIN (SELECT DISTINCT * FROM request_rounds) g USING (request_id)),
r AS (UNPIVOT (SELECT survey_round, {columns} FROM q) ON {columns} INTO NAME feature VALUE v),
mc AS (SELECT feature, v, count(*) AS n FROM m GROUP BY ALL),
mt AS (SELECT feature, count(*) AS master_rows FROM m GROUP BY ALL),
rc AS (SELECT survey_round, feature, v, count(*) AS n FROM r GROUP BY ALL),
rt AS (SELECT survey_round, feature, count(*) AS requests FROM r GROUP BY ALL),
every AS (SELECT rt.*, mt.master_rows, x.v FROM rt JOIN mt USING (feature)
          JOIN (SELECT feature, v FROM mc UNION SELECT feature, v FROM rc) x USING (feature))
SELECT e.survey_round, e.feature, e.master_rows, e.requests,
       sum(abs(coalesce(mc.n, 0) / e.master_rows - coalesce(rc.n, 0) / e.requests)) / 2 AS shift
FROM every e LEFT JOIN mc ON mc.feature = e.feature AND mc.v = e.v
LEFT JOIN rc ON rc.feature = e.feature AND rc.v = e.v
            AND rc.survey_round IS NOT DISTINCT FROM e.survey_round
GROUP BY ALL)"""


MASTER_DRIFT_SQL = (
    _drift_sql(PREGNANCY, PREGNANCY_MASTER_SQL, ALIGN_PREGNANCY_REQUEST_FEATURES_SQL) + " UNION ALL "
    + _drift_sql(VIOLENCE, VIOLENCE_MASTER_SQL, ALIGN_VIOLENCE_REQUEST_FEATURES_SQL))
