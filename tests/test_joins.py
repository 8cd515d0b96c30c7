"""The salted join equals the plain join and spreads a hot key over several salts."""

from pyspark.sql import functions as F

from casewise.operators import joins


def _frames(spark):
    # A made-up key "hot" holds a third of the left rows, with repeated identical rows.
    left = [("hot", i % 3) for i in range(300)] + [(f"k{i}", i) for i in range(600)] + \
        [(None, 1)]
    right = [("hot", "a"), ("hot", "b"), ("k1", "x"), ("k1", "y"), ("k2", "z"), (None, "n")]
    return (spark.createDataFrame(left, "k string, v int"),
            spark.createDataFrame(right, "k string, w string"))


def test_salted_join_equals_plain_join(spark):
    left, right = _frames(spark)
    for how in ("inner", "left"):
        plain = left.join(right, ["k"], how)
        salted = joins.skew_join(left, right, ["k"], how, slices=24)
        assert salted.count() == plain.count()
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_hot_key_is_spread(spark):
    left, _ = _frames(spark)
    hot = joins.hot_keys(left, ["k"], slices=24).collect()
    assert [(r[0], r[1]) for r in hot] == [("hot", 8)]


def test_hot_key_table_is_bounded(spark):
    rows = [(f"k{i % 20}",) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string")
    assert joins.hot_keys(df, ["k"], slices=30).count() == 20
    assert joins.hot_keys(df, ["k"], slices=20).count() == 0


def test_many_hot_keys_are_all_salted(spark):
    df = spark.range(1500 * 5).selectExpr("id % 1500 as k").union(
        spark.range(2000).selectExpr("id + 10000 as k"))
    assert joins.hot_keys(df, ["k"], slices=3000).count() == 1500


def test_anti_join_through_salted_left_join(spark):
    left, right = (df.withColumnRenamed("k", "CASEID") for df in _frames(spark))
    from casewise.plans.audits import _without_match
    got = _without_match(left, right.select("CASEID"))
    want = left.join(right.select("CASEID").distinct(), ["CASEID"], "left_anti")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where(F.col("CASEID").isNull()).count() == 1


def test_salting_spreads_a_third_of_the_rows(spark):
    # Made-up rows: one key holds a third of 3,000 left rows.
    left = spark.createDataFrame([("hot" if i % 3 == 0 else f"k{i}", i) for i in range(3000)],
                                 "k string, v int")
    right = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i) for i in range(3000)],
                                  "k string, w int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        def largest_share(df):
            sizes = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
            return max(r["count"] for r in sizes) / sum(r["count"] for r in sizes)

        plain = left.join(right, ["k"], "inner")
        salted = joins.skew_join(left, right, ["k"], "inner", slices=30)
        assert largest_share(plain) >= 1 / 3
        assert largest_share(salted) < 0.25
        assert salted.count() == plain.count() == 3000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_keys_groups_the_rows_once(spark):
    rows = spark.createDataFrame([("a",)] * 9 + [("b",), (None,)], "k string")
    hot = joins.hot_keys(rows, ["k"], slices=4)
    assert [r.k for r in hot.collect()] == ["a"]
    plan = hot._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [k#") == 1


def test_rare_keys_are_counted_by_their_hash(spark):
    rows = spark.range(4000).selectExpr("if(id % 4 = 0, 'hot', concat('k', id)) as k")
    hot = joins.hot_keys(rows, ["k"], slices=20)
    assert [tuple(r) for r in hot.collect()] == [("hot", 5)]
    plan = hot._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Aggregate [k#"):]
