"""Cleaned modules and master tables against their equivalent SQL."""

import re

import pytest

from casewise.plans import masters
from conftest import assert_same_rows

CASES = [
    (masters.clean_births, masters.CLEAN_BIRTHS_SQL),
    (masters.clean_birth_extras, masters.CLEAN_BIRTH_EXTRAS_SQL),
    (masters.clean_respondents, masters.CLEAN_RESPONDENTS_SQL),
    (masters.clean_violence_items, masters.CLEAN_VIOLENCE_ITEMS_SQL),
    (masters.pregnancy_master, masters.PREGNANCY_MASTER_SQL),
    (masters.violence_master, masters.VIOLENCE_MASTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_pregnancy_master_salted_path_is_exact(spark, mid_dir):
    """With a tiny hot-key threshold every placeholder birth is salted; rows must not change."""
    plain = masters.pregnancy_master(spark, mid_dir)
    spark.conf.set("spark.casewise.join.hotKeyRows", "50")
    try:
        salted = masters.pregnancy_master(spark, mid_dir)
        assert salted.exceptAll(plain).count() == 0
        assert plain.exceptAll(salted).count() == 0
    finally:
        spark.conf.unset("spark.casewise.join.hotKeyRows")


def test_master_schemas(spark, small_dir):
    pm = masters.pregnancy_master(spark, small_dir)
    assert pm.schema.simpleString() == (
        "struct<CASEID:string,MIDX:int,TARGET_RIESGO:int,V012:double,V501:double,V714:double,"
        "V701:double,M13:double,M14:double,M15:double,V190:double>")
    vm = masters.violence_master(spark, small_dir)
    assert vm.schema.simpleString() == (
        "struct<CASEID:string,TARGET_VIOLENCIA:int,V501:double,V701:double,V714:double,"
        "V743A:double,D113:double,V025:double,V190:double>")


def test_no_python_udf_in_master_plans(spark, small_dir):
    for df in (masters.pregnancy_master(spark, small_dir), masters.violence_master(spark, small_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_clean_key_keeps_no_break_space(spark):
    from casewise.functions.codes import clean_key, has_other_space
    # made-up keys for the test
    df = spark.createDataFrame([("  000012345  7",), ("\t000012345 7 ",), ("0012",)], "k string")
    out = df.select(clean_key("k").alias("c")).select("c", has_other_space("c").alias("o")).collect()
    assert [(r.c, r.o) for r in out] == [("0000123457", False), ("000012345 7", True),
                                         ("0012", False)]
    twice = df.select(clean_key(clean_key("k")).alias("c")).collect()
    assert [r.c for r in twice] == [r.c for r in out]


def test_codes_parse_leniently_and_truncate(spark):
    from casewise.functions.codes import code_expr, number_expr
    from pyspark.sql import types as T
    vals = [" 4 ", "4.0", "", " ", "98", "abc", "NaN", "1d", "-2.7", "1e1", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = df.select(code_expr("s", T.StringType()).alias("c"),
                    number_expr("s", T.StringType()).alias("n")).collect()
    assert [r.c for r in got] == [4, 4, None, None, 98, None, None, None, -2, 10, None]
    assert [r.n for r in got] == [4.0, 4.0, None, None, 98.0, None, None, None, -2.7, 10.0, None]


def test_extras_with_a_feature_take_the_row_by_row_path(spark):
    from pyspark.sql import functions as F
    # Made-up modules: the extras carry the age column V012, so they are linked row by row.
    births = spark.createDataFrame(
        [(" 001 2", 1, "3", 2, 21), ("001  2", 2, "", 5, 11), ("002 1", 1, "4", None, 96),
         ("002 1", 1, "4", None, 96), ("003 1", 1, " 2 ", 7, 31)],
        "caseid string, midx int, m13 string, m14 int, m15 int")
    extras = spark.createDataFrame([("0012", 1, 30), ("0012", 1, 31), ("0021", 1, 22)],
                                   "CASEID string, IDX94 int, V012 int")
    resp = spark.createDataFrame([("0012", 1, "2", 1, 3), ("0031", 2, " ", 0, 5),
                                  ("0031", 5, "1", 1, 2)],
                                 "caseid string, v501 int, v701 string, v714 int, v190 int")
    spark.conf.set("spark.casewise.join.hotKeyRows", "1")
    try:
        got = masters.pregnancy_master_frame(births, extras, resp)
        rows = sorted(map(tuple, got.collect()))
    finally:
        spark.conf.unset("spark.casewise.join.hotKeyRows")
    b = births.select(F.regexp_replace("caseid", r"\s+", "").alias("CASEID"),
                      F.col("midx").alias("MIDX"), "m13", "m14", "m15")
    e = extras.withColumnRenamed("IDX94", "MIDX")
    r = resp.select(F.regexp_replace("caseid", r"\s+", "").alias("CASEID"), "v501", "v701",
                    "v714", "v190")
    plain = b.join(e, ["CASEID", "MIDX"], "left").join(r, "CASEID", "left")
    assert got.columns[:3] == ["CASEID", "MIDX", "TARGET_RIESGO"]
    assert len(rows) == plain.count() == 7
    want = sorted((x.CASEID, x.MIDX,
                   1 if (x.m14 is not None and x.m14 < 4) or x.m15 in (11, 12, 96) else 0,
                   float(x.V012 or 0), float(x.v501 or 0), float(x.v714 or 0),
                   float(x.v701.strip()) if x.v701 and x.v701.strip() else 0.0,
                   float(x.m13.strip()) if x.m13 and x.m13.strip() else 0.0,
                   float(x.m14 or 0), float(x.m15 or 0), float(x.v190 or 0))
                  for x in plain.collect())
    assert rows == want


_NODE = re.compile(r"^([ :|]*)(\+- )?(\*\(\d+\) )?[A-Z]")


def _exchanges_above(plan: str, marker: str) -> int:
    """Exchange nodes on the path from the scan line containing ``marker`` to the root.

    Only lines that start a plan node count; expressions may print raw line breaks (the
    trimmed white-space set holds one), and their continuation lines are skipped.
    """
    lines = [line for line in plan.split("\n") if _NODE.match(line)]
    start = next(i for i, line in enumerate(lines) if "FileScan" in line and marker in line)

    def indent(line):
        m = _NODE.match(line)
        return len(m.group(1)) + (3 if m.group(2) else 0)

    depth = indent(lines[start])
    count = 0
    for line in reversed(lines[:start]):
        d = indent(line)
        if d < depth:
            depth = d
            count += "Exchange" in line
    return count


def test_births_cross_one_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = masters.pregnancy_master(spark, small_dir)._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # the births scan is the one reading m13; its rows are shuffled once, on the case key
    assert _exchanges_above(plan, "m13") == 1


def test_violence_items_cross_one_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = masters.violence_master(spark, small_dir)._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # the item scan is the one reading d101a; the label is computed before the link
    assert _exchanges_above(plan, "d101a") == 1


def test_only_repeated_extras_are_kept_per_case(spark):
    from casewise.plans.masters import extras_by_case

    extras = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 1), ("c", None)],
                                   "CASEID string, MIDX int")
    assert [tuple(r) for r in extras_by_case(extras).collect()] == [("a", {2: 2})]
