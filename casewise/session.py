"""Session-level helpers: where reliable checkpoints and job outputs go.

Operators never create, configure or stop the Spark session. The only session state read
here is the checkpoint directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``)
and the optional output root ``spark.casewise.output.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

OUTPUT_DIR_CONF = "spark.casewise.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint directory.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that is used as is. Only a
    local session without one gets a fresh private folder, so that local runs and tests work.
    A cluster session without a shared checkpoint folder is an error: a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casewise-checkpoints-"))
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Name a fresh folder for the outputs of one job run; the first write creates it.

    The root is ``spark.casewise.output.dir`` when set, else a ``casewise-runs`` folder inside
    the session's checkpoint folder. Every call gets its own sub-folder, so runs never write
    into each other's output.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/casewise-runs"
    run = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    return run


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as Parquet in a fresh run folder. Unlike a checkpoint, the rows are
    compressed and later reads take only the columns and rows they need."""
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def lasting_folder(spark: SparkSession, name: str) -> str:
    """Name a folder that later applications find again: ``name`` under
    ``spark.casewise.output.dir`` when set, else under the folder that ``spark.checkpoint.dir``
    names. A local session with neither gets one that ends with it."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        root = (configured or checkpoint_dir(spark)).rstrip("/") + "/casewise-lasting"
    return f"{root.rstrip('/')}/{name}"


def run_concurrently(spark: SparkSession, tasks: Sequence[Callable[[], T]],
                     max_workers: int | None = None) -> list[T]:
    """Run independent Spark jobs (writes, fits) from a small thread pool, in order of
    ``tasks``; Spark schedules their stages side by side, so one job's scheduling latency
    overlaps another's work. An exception in any task is raised after all have finished."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    wrap = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        futures = [pool.submit(wrap(t)) for t in tasks]
        return [f.result() for f in futures]
