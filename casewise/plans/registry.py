"""Winning models of the current application, reused while their input tables are unchanged.

Training both candidates of a study is the most expensive step of the project, and several
jobs need the same winner (scoring requests, rescoring a master, the stream). The registry
remembers, per application, tables folder and study, the folder where the winner was saved,
together with a fingerprint of the input tables (modification time, bytes and file count of
each, read through the Hadoop file system). A job asking again gets the saved folder; a
changed table or a vanished folder means training again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from casewise.plans.studies import PREGNANCY, Study
from casewise.sources.modules import (
    BIRTH_EXTRAS,
    BIRTHS,
    RESPONDENTS,
    VIOLENCE_ITEMS,
    table_path,
)

_WINNERS: dict[tuple, tuple[tuple, str]] = {}


def _inputs(study: Study) -> tuple[str, ...]:
    return (BIRTHS, BIRTH_EXTRAS, RESPONDENTS) if study is PREGNANCY else \
        (VIOLENCE_ITEMS, RESPONDENTS)


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def fingerprint(spark: SparkSession, tables_dir: str, study: Study) -> tuple:
    """Modification time, bytes and file count of each input table of ``study``."""
    out = []
    for name in _inputs(study):
        fs, p = _fs_status(spark, table_path(tables_dir, name))
        status = fs.getFileStatus(p)
        summary = fs.getContentSummary(p)
        out.append((name, status.getModificationTime(), summary.getLength(),
                    summary.getFileCount()))
    return tuple(out)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_status(spark, path)
    return bool(fs.exists(p))


def _key(spark: SparkSession, tables_dir: str, study: Study) -> tuple:
    return (spark.sparkContext.applicationId, tables_dir.rstrip("/"), study.name)


def remember(spark: SparkSession, tables_dir: str, study: Study, model_path: str) -> None:
    """Record the folder of a winner trained from ``tables_dir``."""
    _WINNERS[_key(spark, tables_dir, study)] = (fingerprint(spark, tables_dir, study),
                                                model_path)


def recall(spark: SparkSession, tables_dir: str, study: Study) -> str | None:
    """The saved winner for unchanged input tables, or None."""
    hit = _WINNERS.get(_key(spark, tables_dir, study))
    if not hit:
        return None
    fp, path = hit
    if fp != fingerprint(spark, tables_dir, study) or not _exists(spark, path):
        return None
    return path
