"""Oversampling, class balance and splits."""

import pytest
from pyspark.sql import functions as F

from casewise.operators import sampling
from casewise.plans import preparation


@pytest.mark.parametrize("neg,pos,want", [
    (10, 3, (10, 9)),   # ratio floors to 3
    (5, 3, (5, 3)),     # ratio floors to 1
    (4, 4, (4, 4)),     # already balanced
    (3, 10, (3, 10)),   # class 0 is never replicated
    (7, 0, (7, 0)),     # one class is empty
])
def test_oversample_goldens(spark, neg, pos, want):
    rows = [(i, 0.0) for i in range(neg)] + [(100 + i, 1.0) for i in range(pos)]
    df = spark.createDataFrame(rows, "id int, label double")
    out = sampling.oversample(df, "label")
    got = out.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    assert tuple(got) == want
    if want[1] > pos:
        per_id = {r.id: r.n for r in out.where("label = 1").groupBy("id")
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
        assert set(per_id.values()) == {neg // pos}


def test_oversample_drops_other_labels_only_when_rebalancing(spark):
    df = spark.createDataFrame([(0.0,)] * 6 + [(1.0,)] * 2 + [(2.0,)], "label double")
    out = sampling.oversample(df, "label")
    assert out.where("label = 2").count() == 0 and out.count() == 12
    same = spark.createDataFrame([(0.0,)] * 2 + [(1.0,)] * 2 + [(2.0,)], "label double")
    assert sampling.oversample(same, "label").count() == 5


def test_class_balance_and_oversample_job_agree(spark, small_dir):
    bal = {r.study: r for r in preparation.class_balance(spark, small_dir).collect()}
    v = bal["domestic_violence"]
    assert v.ratio == (v.negatives // v.positives if v.negatives > v.positives > 0 else 1)
    out = preparation.oversample_training(spark, small_dir)
    counts = out.agg(F.count_if(F.col("TARGET_VIOLENCIA") == 0).alias("n"),
                     F.count_if(F.col("TARGET_VIOLENCIA") == 1).alias("p")).first()
    assert (counts.n, counts.p) == (v.negatives, v.positives_after)


def test_key_split_is_by_key_and_reproducible(spark, mid_dir):
    a = preparation.split_train_test(spark, mid_dir)
    per_key = a.groupBy("CASEID").agg(F.count_distinct("split").alias("sides"))
    assert per_key.where("sides > 1").count() == 0
    b = preparation.split_train_test(spark, mid_dir).repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    keys = a.select("CASEID", "split").distinct()
    share = keys.where("split = 'test'").count() / keys.count()
    assert abs(share - 0.3) < 0.02


def test_key_hash_matches_the_documented_formula(spark):
    import hashlib
    df = spark.createDataFrame([("0000123457",), ("0012",)], "CASEID string")
    got = [r.u for r in df.select(sampling.key_hash_unit(["CASEID"], 42).alias("u")).collect()]
    want = [int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2 ** 32
            for k in ("0000123457", "0012")]
    assert got == pytest.approx(want)


def test_random_split_shares(spark, mid_dir):
    s = preparation.random_split_train_test(spark, mid_dir)
    n = s.count()
    test = s.where("split = 'test'").count()
    assert abs(test / n - 0.3) < 0.02
    assert s.where("split not in ('train', 'test')").count() == 0


def test_written_master_reads_back_unchanged(spark, small_dir):
    from casewise.plans.masters import pregnancy_master
    back = preparation.write_pregnancy_master_csv(spark, small_dir)
    orig = pregnancy_master(spark, small_dir)
    assert back.schema.simpleString() == orig.schema.simpleString()
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_read_violence_master_csv_equals_master(spark, small_dir):
    from casewise.plans.masters import violence_master
    back = preparation.read_violence_master_csv(spark, small_dir)
    orig = violence_master(spark, small_dir).withColumn(
        "TARGET_VIOLENCIA", F.col("TARGET_VIOLENCIA").cast("double"))
    assert dict(back.dtypes)["TARGET_VIOLENCIA"] == "double"
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_prepare_masters_twice_replaces(spark, small_dir, tmp_path):
    from casewise.plans.masters import pregnancy_master
    paths = preparation.write_masters(spark, small_dir, str(tmp_path))
    first = preparation.master_sizes(spark, paths).collect()
    paths = preparation.write_masters(spark, small_dir, str(tmp_path))
    second = preparation.master_sizes(spark, paths).collect()
    assert sorted(first) == sorted(second)
    n = {r.study: r.n_rows for r in second}
    assert n["pregnancy_risk"] == pregnancy_master(spark, small_dir).count()


CASES = [
    (preparation.class_balance, preparation.CLASS_BALANCE_SQL),
    (preparation.oversample_training, preparation.OVERSAMPLE_TRAINING_SQL),
    (preparation.split_train_test, preparation.SPLIT_TRAIN_TEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql_on_odd_rows(spark, odd_dir, job, sql):
    from conftest import assert_same_rows
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_row_count(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "x int")
    assert sampling.row_count(df).first().n_rows == 3
    assert sampling.row_count(df.where("false")).first().n_rows == 0
