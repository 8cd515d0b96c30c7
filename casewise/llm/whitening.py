"""Decorrelate embeddings: project them on their principal components, each scaled to variance 1.

Entries are first rounded down to multiples of 1/64, which makes them whole numbers. Every distinct
vector counts once, so that groups of copies don't bend the components. Tasks add up whole-number
sums and products, so the covariance is exact whatever the order; its components come from
``exact_roots``. Only one number for each pair of dimensions reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.exact_roots import leading_eigenpairs
from casewise.session import reliable_checkpoint

#: Steps in 1 of an entry, and the most components returned.
STEPS, COMPONENTS = 64, 16
_EXACT = 1 << 53


def _vectors(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers, exactly."""
    largest = int(np.abs(x).max(initial=0))
    if largest ** 2 * len(x) < _EXACT:
        floats = x.astype(np.float64)
        return (floats.T @ floats).astype(np.int64)
    wide = x.astype(object)
    return wide.T @ wide


def _finite(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))


def rounded_vectors(embeddings: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``x``, the entries in steps, for complete vectors of the usual length."""
    rows = embeddings.select(F.col(vec_id).alias("vec_id"),
                             F.col(embedding).cast("array<double>").alias("v"))
    rows = rows.where(_finite(F.col("v")) & (F.size("v") > 0))
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(
        F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("v") == (usual["size"] if usual else 0)).select(
        "vec_id", F.transform("v", lambda c: F.floor(c * STEPS)).alias("x"))


def scatter(vectors: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """For the column ``x``: the number of rows, the sums by dimension, and the sums of products
    of centred entries times the number of rows. All are exact."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if len(batch):
                # A column of ones adds the number of rows and the sums by dimension.
                x = _vectors(batch.column(0))
                x = np.hstack((np.ones((len(x), 1), dtype=np.int64), x))
                n, total = n + len(x), total + _products(x).astype(object)
        if n:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array([str(v) for v in total[i, j]], pa.string())], names=["i", "j", "sum"])

    cells = (vectors.select("x").mapInArrow(added, "i int, j int, sum string")
             .groupBy("i", "j").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
             .collect())
    if not cells:
        return 0, [], []
    total = {(c.i, c.j): int(c["sum"]) for c in cells}
    n, size = total[0, 0], max(c.i for c in cells)
    sums = [total[0, i + 1] for i in range(size)]
    return n, sums, [[n * total[min(i, j) + 1, max(i, j) + 1] - sums[i] * sums[j]
                      for j in range(size)] for i in range(size)]


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, exact; as Python's numbers where 64 bits may not hold it."""
    if n * int(np.abs(x).max(initial=0)) + int(max(map(abs, sums))) < 1 << 62:
        return x * n - sums.astype(np.int64)
    return x.astype(object) * n - sums


def _squared_lengths(x: np.ndarray) -> list[int]:
    if int(np.abs(x).max(initial=0)) ** 2 * x.shape[1] >= 1 << 63:
        x = x.astype(object)
    return (x * x).sum(axis=1).tolist()


def whiten(embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Per vector and component, numbered from 1 by falling variance: ``vec_id``, ``component``,
    ``n`` (distinct vectors), ``deviation`` (the squared distance from the mean, in steps, times
    ``n`` squared), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (by how much the covariance of ``whitened`` misses the identity at most).

    Rows whose vector is null, empty, of another length than most, or holds null or non-finite
    entries are left out; repeated rows each give their rows. Directions without variance are no
    components, so an empty table, or one with a single distinct vector, gives no rows.
    A ``deviation`` that 64 bits can't hold is null. Entries must lie within 2**40 of zero.
    """
    rounded = rounded_vectors(embeddings, vec_id, embedding)
    distinct = reliable_checkpoint(rounded.select("x").distinct())
    n, sums, products = scatter(distinct)
    pairs = leading_eigenpairs(products, components)
    sums = np.array(sums, dtype=object)
    trace = sum(products[i][i] for i in range(len(products)))
    # Variances are in units of 1 / n ** 2, and centred vectors in units of 1 / n.
    scaled = np.array([np.array(vector) / float(root) ** 0.5 for root, vector in pairs]).T
    shares = [float(root / trace) for root, _ in pairs]

    def project(x: np.ndarray) -> np.ndarray:
        return _centred(x, n, sums).astype(np.float64) @ scaled

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(pairs), len(pairs)))
        for batch in batches:
            if len(batch):
                w = project(_vectors(batch.column(0)))
                total += w.T @ w
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()),
             pa.array(total.ravel(), pa.float64())], names=["i", "j", "sum"])

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(pairs)
        for batch in batches:
            if not len(batch):
                continue
            x = _vectors(batch.column(1))
            far = [d if d < 1 << 63 else None for d in _squared_lengths(_centred(x, n, sums))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                 pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                 pa.array(far, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                 pa.array(project(x).ravel(), pa.float64()),
                 pa.array(np.tile(shares, len(x)), pa.float64())],
                names=["vec_id", "component", "deviation", "whitened", "explained"])

    kind = rounded.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, deviation long, whitened double, explained double"
    if not pairs:
        rows, error = embeddings.sparkSession.createDataFrame([], schema), None
    else:
        rows = rounded.mapInArrow(whitened, schema)
        error = (distinct.mapInArrow(covariance, "i int, j int, sum double").groupBy("i", "j")
                 .agg(F.sum("sum").alias("sum"))
                 .agg(F.max(F.abs(F.col("sum") / n - (F.col("i") == F.col("j")).cast("int"))))
                 .first()[0])
    return rows.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation",
                       "whitened", "explained", F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The whitened vectors of the ``embeddings`` table."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
