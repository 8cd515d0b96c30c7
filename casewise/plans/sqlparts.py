"""Fragments of DuckDB SQL used to state, in SQL, what some jobs return.

The equivalent SQL of a job lives beside its code as a module constant; these helpers spell the
shared pieces (key cleaning, lenient number parsing) once, in DuckDB's dialect, where regular
expressions need the ``'g'`` flag and ``TRY_CAST`` rounds instead of truncating.
"""

from __future__ import annotations

_SPACE = "[ \\t\\n\\v\\f\\r]"
_NUMBER = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def clean_key(col: str) -> str:
    """DuckDB: delete ASCII white space from a key."""
    return f"regexp_replace({col}, '{_SPACE}+', '', 'g')"


def text_number(col: str) -> str:
    """DuckDB: finite double from text after trimming, else NULL."""
    t = f"regexp_replace({col}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND isfinite({v}) "
            f"THEN {v} END)")


def text_code(col: str) -> str:
    """DuckDB: whole-number code from text, truncated toward zero, else NULL."""
    return f"TRY_CAST(trunc({text_number(col)}) AS INTEGER)"


def feature(expr: str, name: str) -> str:
    """DuckDB: a master feature, NULL as 0.0."""
    return f"coalesce(CAST({expr} AS DOUBLE), 0.0) AS {name}"
