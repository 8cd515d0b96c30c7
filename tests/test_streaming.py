"""The scoring stream: equal to batch scoring, exactly once across a stop and restart."""

import os

import pytest
from pyspark.sql import functions as F

from casewise.operators.scoring import score_all_requests
from casewise.plans.scoring import train_winner
from casewise.plans.studies import PREGNANCY, VIOLENCE
from casewise.streaming import scoring as stream

# Made-up requests for the test: valid, invalid and malformed bodies of both studies.
P = '{{"M14":{a},"V501":1,"V714":0,"V701":2,"M13":{b}}}'
V = '{{"V501":{a},"V701":2,"V714":1,"V743A":{b},"D113":1}}'


def _requests(spark, start, n):
    rows = []
    for i in range(start, start + n):
        if i % 3 == 0:
            rows.append((i, PREGNANCY.name, P.format(a=i % 9, b=1 + i % 8)))
        elif i % 3 == 1:
            rows.append((i, VIOLENCE.name, V.format(a=i % 5, b=1 + i % 6)))
        else:
            rows.append((i, VIOLENCE.name if i % 2 else PREGNANCY.name, "{oops" if i % 4 else '{"V501":null}'))
    return spark.createDataFrame(rows, "request_id bigint, study string, body string").select(
        "request_id", "study", F.lit("test-device").alias("client"),
        F.current_timestamp().alias("sent_at"), F.current_timestamp().alias("received_at"), "body")


@pytest.fixture(scope="module")
def models(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("models"))
    return {s.name: train_winner(spark, small_dir, s, root) for s in (PREGNANCY, VIOLENCE)}


def test_stream_equals_batch_and_survives_restart(spark, models, tmp_path):
    landing, sink, ckpt = (str(tmp_path / x) for x in ("landing", "sink", "ckpt"))
    first, second = _requests(spark, 0, 60), _requests(spark, 60, 40)
    first.write.mode("append").parquet(landing)
    first.where("request_id % 2 = 0").write.mode("append").parquet(landing)
    stream.drain(spark, landing, sink, ckpt, models)
    batches = [f for f in os.listdir(f"{ckpt}/commits") if f.isdigit()]
    assert len(batches) >= 2
    mid = stream.read_decisions(spark, sink).count()
    assert mid == 90
    second.write.mode("append").parquet(landing)
    stream.drain(spark, landing, sink, ckpt, models)
    got = stream.read_decisions(spark, sink)
    everything = first.unionByName(first.where("request_id % 2 = 0")).unionByName(second)
    want = score_all_requests(everything, models).select(*stream.DECISION_COLUMNS)
    assert got.count() == 130
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    errors = got.where("error is not null").count()
    assert errors > 0


def test_a_batch_takes_a_file_for_every_task(spark, models, tmp_path):
    landing, sink, ckpt = (str(tmp_path / x) for x in ("landing", "sink", "ckpt"))
    files = 2 * spark.sparkContext.defaultParallelism
    _requests(spark, 0, 60).repartition(files).write.parquet(landing)
    stream.drain(spark, landing, sink, ckpt, models)
    assert len([f for f in os.listdir(f"{ckpt}/commits") if f.isdigit()]) == 2
    assert stream.read_decisions(spark, sink).count() == 60
