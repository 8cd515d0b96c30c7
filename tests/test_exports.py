"""Modules delivered as text: what survives the text, and the masters built from it."""

import pytest

from casewise.plans import exports, masters
from casewise.sources.masters import read_master, write_master
from casewise.sources.modules import (
    SURVEY_MODULES,
    read_module_csv,
    read_table,
    write_module_csv,
)
from casewise.sources.versions import current_folder
from conftest import assert_same_rows

# Made-up keys with everything that delimited text could lose.
KEYS = ["0012", "", " 7 ", ";", '"', 'a"b', 'a";"b', "\\", "a\\", "\\N", "\\\\N", "a\nb", "a\r\nb",
        "\r", "\t", " ", "#x", ",", "'", "é"]


def test_text_modules_keep_every_key(spark, tmp_path):
    module = spark.createDataFrame([(k, i) for i, k in enumerate(KEYS)], "caseid string, midx int")
    write_module_csv(module, f"{tmp_path}/m")
    for infer in (True, False):
        back = read_module_csv(spark, f"{tmp_path}/m", infer=infer)
        assert {int(r.MIDX): r.CASEID for r in back.collect()} == dict(enumerate(KEYS))


def test_master_text_keeps_keys_and_nulls(spark, tmp_path):
    keys = [k for k in KEYS if not set(k) & set("\r\n")] + [None, "\\\\\\N"]
    master = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "CASEID string, MIDX int")
    write_master(master, f"{tmp_path}/m")
    back = read_master(spark, f"{tmp_path}/m", master.schema)
    assert {r.MIDX: r.CASEID for r in back.collect()} == dict(enumerate(keys))


@pytest.fixture(scope="module")
def delivery(spark, odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    for name in SURVEY_MODULES:
        write_module_csv(read_table(spark, odd_dir, name), f"{folder}/{name}")
    return str(folder)


def test_masters_from_text_equal_those_from_tables(spark, odd_dir, delivery):
    built = exports.masters_from_exports(spark, delivery)
    for name, job in (("pregnancy_risk", masters.pregnancy_master),
                      ("domestic_violence", masters.violence_master)):
        want = job(spark, odd_dir)
        assert built[name].columns == want.columns
        assert built[name].exceptAll(want).isEmpty() and want.exceptAll(built[name]).isEmpty()


def test_a_second_run_replaces_the_masters(spark, odd_dir, delivery, tmp_path):
    first = exports.prepare_exports(spark, delivery, str(tmp_path)).collect()
    before = current_folder(spark, str(tmp_path))
    second = exports.prepare_exports(spark, delivery, str(tmp_path))
    assert sorted(map(tuple, first)) == sorted(map(tuple, second.collect()))
    assert current_folder(spark, str(tmp_path)) != before
    assert_same_rows(second, exports.FEATURE_PROFILE_SQL, odd_dir)


def test_an_empty_delivery_has_features_without_means(spark, odd_dir, tmp_path):
    for name in SURVEY_MODULES:
        write_module_csv(read_table(spark, odd_dir, name).limit(0), f"{tmp_path}/in/{name}")
    rows = exports.prepare_exports(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert len(rows) == 15 and {tuple(r)[2:] for r in rows} == {(0, 0, None)}
