"""Module exports as delimited text: padded keys, blanks, unmatched rows, through to masters."""

import pytest
from pyspark.sql import functions as F

from casewise.plans import masters
from casewise.sources.modules import read_module_csv

# Hand-made module exports for the test. Spaces are significant: a dirty header, padded keys,
# the visit-count boundary at 4, null against zero, blank strings, unmatched rows, an item
# code outside (1, 2) and a D column that is not an item.
BIRTHS = """ caseid ;MIDX;M13;M14;M15
  001  2;1;2;3;21
  001  2;2;3;4;21
  002  1;1;;8;11
  003  1;1;4;;21
  004  1;1;1;;96
  005  1;1;5;0;
"""
EXTRAS = """CASEID;IDX94;EXTRA
001 2;1;7
002 1;2;8
"""
RESPONDENTS = """CASEID;V501;V701;V714;V743A
001 2;1;2;1;2
002 1;2; ;0;1
003 1;1;3;;4
009 9;5;1;1;1
"""
VIOLENCE = """CASEID;D101A;D105A;D113;D106
001  2;0;2;1;0
002  1; ;3;0;1
003  1;1;;;0
007  7;1;1;1;1
"""

PREGNANCY_EXPECTED = [
    ("0012", 1, 1, 1, 1, 2, 2, 3, 21), ("0012", 2, 0, 1, 1, 2, 3, 4, 21),
    ("0021", 1, 1, 2, 0, 0, 0, 8, 11), ("0031", 1, 0, 1, 0, 3, 4, 0, 21),
    ("0041", 1, 1, 0, 0, 0, 1, 0, 96), ("0051", 1, 1, 0, 0, 0, 5, 0, 0),
]
VIOLENCE_EXPECTED = [("0012", 1, 1, 2, 1, 2, 1), ("0021", 0, 2, 0, 0, 1, 0),
                     ("0031", 1, 1, 3, 0, 4, 0)]


@pytest.fixture(scope="module")
def modules(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("csv")
    out = {}
    for name, text in (("births", BIRTHS), ("extras", EXTRAS), ("respondents", RESPONDENTS),
                       ("violence", VIOLENCE)):
        path = root / f"{name}.csv"
        path.write_text(text)
        out[name] = read_module_csv(spark, str(path))
    return out


def _as_tuples(df):
    return sorted(tuple(int(v) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_keys_stay_text(modules):
    assert dict(modules["extras"].dtypes)["CASEID"] == "string"
    assert modules["births"].columns[0] == "CASEID"


def test_pregnancy_master_from_csv(modules):
    pm = masters.pregnancy_master_frame(modules["births"], modules["extras"],
                                        modules["respondents"])
    assert pm.columns == ["CASEID", "MIDX", "TARGET_RIESGO", "V501", "V714", "V701", "M13",
                          "M14", "M15"]
    assert _as_tuples(pm) == sorted(PREGNANCY_EXPECTED)


def test_violence_master_from_csv(modules):
    vm = masters.violence_master_frame(modules["violence"], modules["respondents"])
    assert vm.columns == ["CASEID", "TARGET_VIOLENCIA", "V501", "V701", "V714", "V743A", "D113"]
    assert _as_tuples(vm) == sorted(VIOLENCE_EXPECTED)


def test_same_results_with_ansi_off(spark, modules, odd_dir):
    on = masters.pregnancy_master(spark, odd_dir).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = masters.pregnancy_master(spark, odd_dir).collect()
        vm = masters.violence_master_frame(modules["violence"], modules["respondents"])
        assert _as_tuples(vm) == sorted(VIOLENCE_EXPECTED)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert sorted(map(tuple, on)) == sorted(map(tuple, off))


def test_probability_rounds_half_even(spark):
    df = spark.createDataFrame([(0.03125,), (0.00005,), (0.12344,)], "p double")
    got = [r.r for r in df.select(F.bround("p", 4).alias("r")).collect()]
    assert got == [0.0312, 0.0, 0.1234]


def test_violence_scan_reads_only_used_columns(spark, small_dir):
    vm = masters.violence_master(spark, small_dir)
    plan = vm._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.split("\n") if "respondents.parquet" in line]
    assert schemas and all("v012" not in line for line in schemas)
