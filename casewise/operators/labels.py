"""Outcome labels derived from answer codes.

Both labels are plain conditional expressions over existing columns, evaluated row by row
inside one projection; neither needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions.codes import code_of

# Pregnancy risk: fewer than 4 prenatal visits (M14), or delivery at own home (11), another
# home (12) or another place (96) (M15).
MIN_PRENATAL_VISITS = 4
NON_FACILITY_DELIVERY_CODES = (11, 12, 96)

# Domestic violence: item batteries of controlling behaviour (D101*) and physical violence
# (D105*); answers 1 (often) and 2 (sometimes) are reports.
VIOLENCE_ITEM_PREFIXES = ("D101", "D105")
VIOLENCE_REPORT_CODES = (1, 2)


def too_few_visits(m14: Column) -> Column:
    """True when the visit count is known and below the minimum; null counts as false."""
    return F.coalesce(m14 < MIN_PRENATAL_VISITS, F.lit(False))


def outside_facility(m15: Column) -> Column:
    """True when the place of delivery is not a health facility; null counts as false."""
    return F.coalesce(m15.isin(*NON_FACILITY_DELIVERY_CODES), F.lit(False))


def pregnancy_risk(m14: Column, m15: Column) -> Column:
    """1 when visits < 4 or delivery outside a facility, else 0 (nulls make a test false)."""
    return F.when(too_few_visits(m14) | outside_facility(m15), 1).otherwise(0)


def label_by_rule(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """Add ``name`` = 1 where ``predicate`` is true, 0 where it is false or null."""
    return df.withColumn(name, F.when(predicate, 1).otherwise(0))


def item_columns(columns: Sequence[str], prefixes: Sequence[str] = VIOLENCE_ITEM_PREFIXES
                 ) -> list[str]:
    """Item columns found by upper-cased name prefix, in table order."""
    return [c for c in columns if any(c.strip().upper().startswith(p) for p in prefixes)]


def reported_items(df: DataFrame, items: Sequence[str],
                   codes: Sequence[int] = VIOLENCE_REPORT_CODES) -> Column:
    """Per row, how many items hold one of ``codes`` as a whole code; nulls count 0.

    A sum of ``CASE`` expressions stays inside generated code, unlike a lambda over an array.
    """
    total: Column = F.lit(0)
    for c in items:
        total = total + F.when(code_of(df, c).isin(*codes), 1).otherwise(0)
    return total.cast("int")


def count_items(df: DataFrame, name: str, prefixes: Sequence[str] = VIOLENCE_ITEM_PREFIXES,
                codes: Sequence[int] = VIOLENCE_REPORT_CODES) -> DataFrame:
    """Add ``name``: the number of prefixed items whose code is listed."""
    return df.withColumn(name, reported_items(df, item_columns(df.columns, prefixes), codes))


def label_any_item(df: DataFrame, name: str, prefixes: Sequence[str] = VIOLENCE_ITEM_PREFIXES,
                   codes: Sequence[int] = VIOLENCE_REPORT_CODES) -> DataFrame:
    """Add ``name`` = 1 when at least one item is reported, else 0 (0 with no item columns)."""
    count = reported_items(df, item_columns(df.columns, prefixes), codes)
    return df.withColumn(name, F.when(count > 0, 1).otherwise(0))
