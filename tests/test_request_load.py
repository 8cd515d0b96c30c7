"""Hourly request counts from a stream, however it is cut into batches."""

from datetime import datetime

import pytest

from casewise.plans.studies import PREGNANCY, VIOLENCE
from casewise.streaming import load

# Made-up requests; 1 and 4 are delivered again much later.
P = '{"M14":2,"V501":1,"V714":0,"V701":2,"M13":5}'
ROWS = [(1, PREGNANCY.name, "2026-03-01 10:59:59", P), (2, PREGNANCY.name, "2026-03-01 10:00:00", "{"),
        (3, VIOLENCE.name, "2026-03-01 10:30:00", P), (4, PREGNANCY.name, "2026-03-09 11:00:00", P),
        (1, PREGNANCY.name, "2026-03-01 10:59:59", P), (5, PREGNANCY.name, "2026-02-01 00:10:00", P),
        (4, PREGNANCY.name, "2026-03-09 11:00:00", P)]
WANT = {(PREGNANCY.name, datetime(2026, 3, 1, 10), 2, 1), (VIOLENCE.name, datetime(2026, 3, 1, 10), 1, 1),
        (PREGNANCY.name, datetime(2026, 3, 9, 11), 1, 0), (PREGNANCY.name, datetime(2026, 2, 1, 0), 1, 0)}


def table(spark, rows):
    return spark.createDataFrame(
        [(i, s, "device", None, datetime.fromisoformat(t), b) for i, s, t, b in rows],
        "request_id bigint, study string, client string, sent_at timestamp, received_at timestamp, "
        "body string")


@pytest.mark.parametrize("cuts", [[7], [1, 2, 5, 7], [3, 3, 7]])
def test_counts_do_not_depend_on_batches_or_restarts(spark, tmp_path, cuts):
    start = 0
    for end in cuts:
        table(spark, ROWS[start:end]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        load.start_load_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state",
                               max_files_per_trigger=1).awaitTermination()
        start = end
    assert {tuple(r) for r in load.read_counts(spark, f"{tmp_path}/out").collect()} == WANT


def test_a_table_gives_the_same_counts(spark):
    assert {tuple(r) for r in load.count_by_hour(table(spark, ROWS)).collect()} == WANT
    assert load.count_by_hour(table(spark, ROWS).limit(0)).count() == 0


def test_request_ids_are_kept_on_disk_and_the_session_keeps_its_settings(spark, tmp_path):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    table(spark, ROWS).write.parquet(f"{tmp_path}/in")
    query = load.start_load_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state")
    query.awaitTermination()
    assert any("rocksdb" in key for op in query.lastProgress.stateOperators for key in op.customMetrics)
    assert spark.conf.get(name) == before
