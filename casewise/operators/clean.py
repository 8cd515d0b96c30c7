"""Cleaning operators: column names, case keys, typed codes, missing values.

All operators are ``DataFrame -> DataFrame`` and can be chained with ``df.transform``. Each
builds a single projection, so a chain of them collapses into one ``Project`` node and one
whole-stage-codegen span; nothing here shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.codes import clean_key, code_of, number_of


def normalized_name(name: str) -> str:
    """The name a column is matched by: surrounding white space stripped, upper case."""
    return name.strip().upper()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip and upper-case every column name, keeping column order.

    Two columns that normalise to the same name would make every later reference ambiguous,
    so that raises instead of silently keeping one.
    """
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def clean_keys(df: DataFrame, key: str = "CASEID") -> DataFrame:
    """Replace ``key`` by its clean form (ASCII white space deleted, inner included)."""
    return df.withColumn(key, clean_key(key))


def rename_present(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that exist; renaming onto an existing name raises."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    for old, new in present.items():
        if new in df.columns and new not in present:
            raise ValueError(f"cannot rename {old!r} to {new!r}: {new!r} already exists")
    return df.withColumnsRenamed(present) if present else df


def present_columns(columns: Iterable[str], wanted: Sequence[str]) -> list[str]:
    """The wanted names that occur in ``columns``, in wanted order."""
    have = set(columns)
    return [c for c in wanted if c in have]


def select_present(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the wanted columns that exist, in wanted order."""
    return df.select(*present_columns(df.columns, wanted))


def select_prefixed(columns: Iterable[str], prefixes: Sequence[str]) -> list[str]:
    """Column names starting with any of ``prefixes`` (case-sensitive), in table order."""
    return [c for c in columns if any(c.startswith(p) for p in prefixes)]


def select_features(columns: Sequence[str], exclude: Iterable[str]) -> list[str]:
    """Features are all columns but keys and label, in table order."""
    skip = set(exclude)
    return [c for c in columns if c not in skip]


def cast_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Type ``columns`` as whole-number codes (int): numbers and numeric text truncated toward
    zero; blank or other text becomes null."""
    if not columns:
        return df
    return df.withColumns({c: code_of(df, c) for c in columns})


def cast_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Type ``columns`` as finite doubles; blank, non-numeric, NaN and infinite become null."""
    if not columns:
        return df
    return df.withColumns({c: number_of(df, c) for c in columns})


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace null and NaN by ``value`` in the given numeric columns."""
    if not columns:
        return df
    return df.withColumns({
        c: F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(value)).otherwise(F.col(c))
        for c in columns
    })


def coerce_numeric(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Training input: label and features as doubles, with null and unreadable values 0.0.

    The label is filled too, as the training step has always done, so a row with an unreadable
    label counts as class 0.
    """
    cols = [label, *features]
    typed = cast_numbers(df, cols)
    return typed.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols})
