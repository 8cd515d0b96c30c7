"""Column expressions for case keys and coded answers.

Survey modules arrive with padded case keys and answer codes that may be numbers or text.
Every expression here is a built-in Spark expression, so it stays inside whole-stage code
generation, and none depends on the session's ANSI setting: invalid text becomes null
instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The white space that key cleaning deletes: space, tab, line feed, vertical tab, form feed and
# carriage return. Other characters that Unicode calls white space (such as U+00A0) are kept.
KEY_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# The same characters as a plain string, for trimming.
KEY_SPACE_CHARS = " \t\n\x0b\f\r"

# Any character that Unicode calls white space, used to audit keys after cleaning.
UNICODE_SPACE_CLASS = "(?U)\\s"

# Plain decimal numbers with an optional exponent; "NaN", "Infinity", hex and type suffixes
# such as "1d" are not numbers here, although Java's parser would accept them.
NUMBER_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                  T.DoubleType, T.DecimalType)
_INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def clean_key(col: Column | str) -> Column:
    """Delete every ASCII white-space character, inner ones included: ``"  001  2"`` -> ``"0012"``."""
    c = F.col(col) if isinstance(col, str) else col
    # Plain replacements take half the time of a pattern, and most jobs clean every key.
    for space in KEY_SPACE_CHARS:
        c = F.replace(c, F.lit(space), F.lit(""))
    return c


def has_other_space(col: Column | str) -> Column:
    """True when a (cleaned) key still holds a character Unicode calls white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(UNICODE_SPACE_CLASS)


def trim_space(col: Column) -> Column:
    """Strip leading and trailing ASCII white space."""
    return F.btrim(col, F.lit(KEY_SPACE_CHARS))


def finite_or_null(x: Column) -> Column:
    """Null for NaN and for positive or negative infinity."""
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def text_to_number(col: Column) -> Column:
    """Parse text as a finite double after trimming; anything else is null.

    The pattern already rules out NaN and infinity as words, so only an overflowing exponent
    (``1e400``) can give a non-finite value, and one comparison removes it.
    """
    t = trim_space(col)
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def number_expr(col: str, dtype: T.DataType) -> Column:
    """A column of any type read as a finite double: numbers as they are, text parsed."""
    c = F.col(col)
    if isinstance(dtype, _INTEGRAL_TYPES):
        return c.cast("double")
    if isinstance(dtype, _NUMERIC_TYPES):
        return finite_or_null(c.cast("double"))
    if isinstance(dtype, T.BooleanType):
        return c.cast("double")
    return text_to_number(c.cast("string"))


def truncate_to_int(x: Column) -> Column:
    """Truncate a double toward zero to an int; values outside the int range are null.

    A numeric cast to int truncates toward zero; ``try_cast`` turns overflow into null.
    """
    return x.try_cast("int")


def code_expr(col: str, dtype: T.DataType) -> Column:
    """A whole-number answer code: a number or numeric text, truncated toward zero."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return F.col(col).cast("int")
    return truncate_to_int(number_expr(col, dtype))


def number_of(df: DataFrame, col: str) -> Column:
    """``number_expr`` for a column of ``df``, looking up its type."""
    return number_expr(col, df.schema[col].dataType)


def code_of(df: DataFrame, col: str) -> Column:
    """``code_expr`` for a column of ``df``, looking up its type."""
    return code_expr(col, df.schema[col].dataType)
