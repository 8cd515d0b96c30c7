"""Master tables as headed comma-separated text folders, the hand-over format between the
preparation and training steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keep white space and empty strings exactly as they are: clean keys may hold a no-break
# space or be empty, and the text must read back to the same values, so nulls have a mark.
_TEXT_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N", "escape": '"'}


def _mark_safe(text: Column) -> Column:
    """Text that reads like the mark of nulls gets another backslash in front."""
    return F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unmarked(text: Column) -> Column:
    return F.when(text.rlike(r"^\\{2,}N$"), F.substring(text, 2, 1 << 30)).otherwise(text)


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _restored(df: DataFrame) -> DataFrame:
    return df.withColumns({c: _unmarked(F.col(c)) for c in _text_columns(df)})


def write_master(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as a headed CSV folder at ``path``, replacing what was there.

    The write is parallel (one file per partition) unless ``single_file`` is asked for, which
    funnels the last stage through one task and suits only small tables.
    """
    out = df.withColumns({c: _mark_safe(F.col(c)) for c in _text_columns(df)})
    out = out.coalesce(1) if single_file else out
    out.write.mode("overwrite").options(**_TEXT_OPTIONS).csv(path)
    return path


def read_master_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a master folder back with every column as text (null where a value was null)."""
    return _restored(spark.read.options(**_TEXT_OPTIONS).csv(path))


def read_master(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a master folder back with the given column types."""
    return _restored(spark.read.options(**_TEXT_OPTIONS).schema(schema).csv(path))
