"""Daily decisions: a later application loads saved winners and replaces single days."""

import os
import subprocess
import sys
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from casewise.operators.scoring import score_all_requests
from casewise.plans import daily
from casewise.plans.studies import PREGNANCY, VIOLENCE

# Made-up requests: two days around midnight, a copy, an invalid body.
P = '{"M14":2,"V501":1,"V714":0,"V701":2,"M13":5}'
V = '{"V501":1,"V701":2,"V714":1,"V743A":3,"D113":1}'
ROWS = [(1, PREGNANCY.name, "2026-03-01 23:59:59", P), (1, PREGNANCY.name, "2026-03-01 23:59:59", P),
        (2, VIOLENCE.name, "2026-03-02 00:00:00", V), (3, VIOLENCE.name, "2026-03-02 12:00:00", "[]"),
        (4, PREGNANCY.name, "2026-03-02 23:00:00", P)]

# Another application: it must find the models, and has no tables to train from.
LATER = """
import sys
from pyspark.sql import SparkSession
from casewise.plans import daily, training
training.train_study = None
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "America/Lima").getOrCreate())
daily.decide(spark.read.parquet(sys.argv[1]), sys.argv[2], sys.argv[3])
"""


def requests(spark, rows):
    return spark.createDataFrame(
        [(i, s, datetime.fromisoformat(t), b) for i, s, t, b in rows],
        "request_id bigint, study string, received_at timestamp, body string")


@pytest.fixture(scope="module")
def models(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    daily.save_winners(spark, small_dir, folder)
    return folder


def decided(spark, folder):
    return {r.request_id: tuple(r) for r in daily.read_decisions(spark, folder).collect()}


def test_a_later_application_decides_without_training(spark, models, tmp_path):
    requests(spark, ROWS).write.parquet(f"{tmp_path}/log")
    root = os.path.dirname(os.path.dirname(os.path.abspath(daily.__file__)))
    path = os.pathsep.join([os.path.dirname(root), os.environ.get("PYTHONPATH", "")])
    subprocess.run([sys.executable, "-c", LATER, f"{tmp_path}/log", models, f"{tmp_path}/out"],
                   check=True, env=os.environ | {"PYTHONPATH": path}, timeout=300)
    got = daily.read_decisions(spark, f"{tmp_path}/out")
    assert {r.request_id: r.received_on.day for r in got.collect()} == {1: 1, 2: 2, 3: 2, 4: 2}
    want = score_all_requests(requests(spark, ROWS), daily.load_winners(spark, models)).distinct()
    same = got.select(*want.columns)
    assert got.count() == 4 and same.exceptAll(want).isEmpty() and want.exceptAll(same).isEmpty()


def test_a_day_is_replaced_and_others_stay(spark, models, tmp_path):
    out = str(tmp_path)
    daily.decide(requests(spark, ROWS), models, out)
    before = decided(spark, out)
    again = requests(spark, [(9, VIOLENCE.name, "2026-03-02 01:00:00", V),
                             (10, VIOLENCE.name, "2026-03-01 01:00:00", V)])
    daily.decide(again, models, out, days=[date(2026, 3, 2)])
    after = decided(spark, out)
    assert set(after) == {1, 9} and after[1] == before[1]
    assert after[9][2:] == before[2][2:]
    daily.decide(again.limit(0), models, out, days=[date(2026, 3, 1)])
    assert set(decided(spark, out)) == {9}


def test_a_missing_model_keeps_older_decisions(spark, models, tmp_path):
    out = str(tmp_path)
    daily.decide(requests(spark, ROWS), models, out)
    with pytest.raises(FileNotFoundError):
        daily.decide(requests(spark, ROWS[:1]), f"{tmp_path}/none", out)
    assert set(decided(spark, out)) == {1, 2, 3, 4}
    assert daily.read_decisions(spark, f"{tmp_path}/none").count() == 0


def test_utc_days_and_negative_times(spark):
    df = spark.range(1).select(F.lit("1969-12-31 23:00:00").cast("timestamp").alias("t"))
    assert df.select(daily.utc_day("t")).first()[0] == date(1969, 12, 31)
