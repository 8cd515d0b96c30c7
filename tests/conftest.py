"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("births", "birth_extras", "respondents", "violence_items", "holdout_scores",
          "score_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("casewise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="casewise-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return tables_dir("odd")


def duck(tables: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def rows_of(records, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0)
                                      for x in t))


def assert_same_rows(spark_df, duck_sql, tables, digits=9):
    """The Spark result equals the DuckDB result as a multiset, columns by position."""
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    con = duck(tables)
    want = rows_of(con.execute(duck_sql).fetchall(), digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
