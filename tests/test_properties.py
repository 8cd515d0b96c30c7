"""Property tests: key cleaning and lenient number parsing against plain-Python rules."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from casewise.functions.codes import clean_key, code_expr, number_expr

ASCII_SPACE = " \t\n\x0b\f\r"
NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
ALPHABET = "0123456789.eE+-dfxNaInity " + "\t\n\x0b\f\r" + "  "


def py_clean(s):
    return None if s is None else "".join(ch for ch in s if ch not in ASCII_SPACE)


def py_number(s):
    if s is None:
        return None
    t = s.strip(ASCII_SPACE)
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_code(s):
    v = py_number(s)
    if v is None:
        return None
    w = math.trunc(v)
    return w if -2 ** 31 <= w < 2 ** 31 else None


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)),
                 min_size=1, max_size=300)


@pytest.mark.parametrize("ansi", ["true", "false"])
@settings(max_examples=6, deadline=None)
@given(values=texts)
def test_parsing_matches_python_rule(spark, ansi, values):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
        rows = df.select("i", clean_key("s").alias("k"), clean_key(clean_key("s")).alias("kk"),
                         number_expr("s", T.StringType()).alias("n"),
                         code_expr("s", T.StringType()).alias("c")).orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    for r, v in zip(rows, values):
        assert r.k == py_clean(v) and r.kk == r.k
        want = py_number(v)
        assert (r.n is None and want is None) or r.n == pytest.approx(want, rel=1e-12), (v, r.n)
        assert r.c == py_code(v), (v, r.c)
