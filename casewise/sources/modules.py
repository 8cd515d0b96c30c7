"""Readers for raw survey modules.

Modules are stored as one Parquet table per module (``<dir>/<name>.parquet``), or arrive as
headed, ``;``-separated CSV exports. Readers only read: column-name normalisation and key
cleaning are operators, so that Catalyst can still prune columns down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.operators.clean import normalize_columns, normalized_name

BIRTHS = "births"
BIRTH_EXTRAS = "birth_extras"
RESPONDENTS = "respondents"
VIOLENCE_ITEMS = "violence_items"
HOLDOUT_SCORES = "holdout_scores"
SCORE_REQUESTS = "score_requests"
REQUEST_ROUNDS = "request_rounds"

SURVEY_MODULES = (BIRTHS, BIRTH_EXTRAS, RESPONDENTS, VIOLENCE_ITEMS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables, raw column names kept."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_module(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one survey module with normalised (stripped, upper-case) column names."""
    return normalize_columns(read_table(spark, tables_dir, name))


# A field may hold separators, quotes and line breaks: it is then quoted, its own quotes doubled.
_CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def write_module_csv(df: DataFrame, path: str, sep: str = ";") -> str:
    """Write a module unchanged as headed, delimited text to the new folder ``path``."""
    df.write.options(**_CSV_OPTIONS).option("sep", sep).csv(path)
    return path


def read_module_csv(spark: SparkSession, path: str, sep: str = ";",
                    schema: T.StructType | None = None,
                    keys: Sequence[str] = ("CASEID",), infer: bool = True) -> DataFrame:
    """Read a headed, delimited module export.

    Without ``schema`` the column types are inferred, except that the ``keys`` columns are
    always read as text: inference would turn an all-digit key such as ``0012`` into the
    number 12 and break every join on it. ``infer=False`` saves that pass and reads all columns
    as text, which the cleaning operators understand as well. Text can't tell an empty field from
    a missing one: it is an empty text in the ``keys`` columns and null in the others.

    As a field may hold line breaks, a file is read by one task; large exports should come as
    folders of many files.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("sep", sep).option("multiLine", True)
    wanted = {normalized_name(k) for k in keys}
    if schema is None and infer:
        inferred = reader.option("inferSchema", True).csv(path).schema
        schema = T.StructType([
            T.StructField(f.name, T.StringType(), True) if normalized_name(f.name) in wanted
            else f
            for f in inferred.fields
        ])
    reader = reader.option("inferSchema", False)
    module = normalize_columns((reader.schema(schema) if schema else reader).csv(path))
    return module.withColumns({k: F.coalesce(k, F.lit("")) for k in module.columns if k in wanted
                               and isinstance(module.schema[k].dataType, T.StringType)})
