"""Score whole texts for toxicity with a linear model over character n-grams.

Each n-gram is scaled by its naive Bayes log-count ratio between toxic and clean texts before
the logistic regression, so rare but telling words carry weight from few examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.shingles import LOWER, runs, text_bytes

ORDERS = (4, 6)
_BITS = 20
_FACTOR = np.uint32(0x9E3779B1)
_SPREAD = np.uint32(0x2C1B3C6D)
#: Labelled texts of each class that the fit reads at most, chosen by a hash of the id.
MAX_LABELLED = 3000
#: N-grams kept for the regression: those that tell the classes apart best.
MAX_FEATURES = 1024
HOLDOUT_FOLDS = 5


class ToxicityModel(NamedTuple):
    """Hash buckets of the kept n-grams, the weight of each, and the intercept."""
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels the fit never reads."""
    return F.crc32(doc_id.cast("string")) % HOLDOUT_FOLDS == 0


def _distinct(data: np.ndarray, starts: np.ndarray, slots: np.ndarray | None = None
              ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, hash bucket) pairs of all n-grams of bytes; with ``slots``, (row, slot)
    pairs of the buckets that have one."""
    text = LOWER[data].astype(np.uint32)
    found, h = [], np.uint32(0)
    for order in range(1, max(ORDERS) + 1):
        n = len(text) - order + 1
        if n <= 0:
            break
        h = (h[:n] if order > 1 else h) * _FACTOR + text[order - 1:]
        if order not in ORDERS:
            continue
        value = ((h ^ (h >> np.uint32(15))) * _SPREAD) >> np.uint32(32 - _BITS)
        if slots is None:
            at = np.arange(n)
        else:
            value = slots[value]
            at = np.flatnonzero(value >= 0)
            value = value[at]
        row = np.searchsorted(starts, at, side="right") - 1
        inside = at + order <= starts[row + 1]  # an n-gram must not run into the next text
        found.append((row[inside] << _BITS) | value[inside])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
    return pairs >> _BITS, pairs & ((1 << _BITS) - 1)


def _slots(buckets: np.ndarray) -> np.ndarray:
    slots = np.full(1 << _BITS, -1, dtype=np.int32)
    slots[buckets] = np.arange(len(buckets), dtype=np.int32)
    return slots


def fit(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray,
        rounds: int = 200, penalty: float = 1e-3) -> ToxicityModel:
    """Fit on labelled texts; ``weight`` says how many texts of the corpus each stands for."""
    data, starts = text_bytes(texts)
    counts = np.full((2, 1 << _BITS), 1.0)
    seen = np.zeros(1 << _BITS)
    for first, last in runs(starts):
        part = starts[first:last + 1]
        row, bucket = _distinct(data[part[0]:part[-1]], part - part[0])
        for label in (0, 1):
            chosen = bucket[toxic[first + row] == label]
            np.add.at(counts[label], chosen, 1.0)
        np.add.at(seen, bucket, 1.0)
    ratio = np.log(counts[1] / max(1, (toxic == 1).sum())) \
        - np.log(counts[0] / max(1, (toxic == 0).sum()))
    telling = np.abs(ratio) * np.sqrt(seen)
    telling[seen < 3] = 0
    buckets = np.argsort(-telling, kind="stable")[:MAX_FEATURES]
    buckets = buckets[telling[buckets] > 0]
    slots = _slots(buckets)
    x = np.zeros((len(toxic), len(buckets)), dtype=np.float32)
    for first, last in runs(starts):
        part = starts[first:last + 1]
        row, slot = _distinct(data[part[0]:part[-1]], part - part[0], slots)
        x[first + row, slot] = ratio[buckets[slot]]
    share = (weight / max(weight.sum(), 1e-9)).astype(np.float32)
    prior = float(np.clip((share * toxic).sum(), 1e-4, 1 - 1e-4)) if len(toxic) else 1e-4
    w, b = np.zeros(len(buckets), dtype=np.float32), float(np.log(prior / (1 - prior)))
    # Accelerated gradient descent; the step comes from the data's largest curvature.
    top = np.ones(len(buckets), dtype=np.float32)
    for _ in range(12):
        top = x.T @ (share * (x @ (top / max(np.linalg.norm(top), 1e-9))))
    rate = 1 / (0.25 * (float(np.linalg.norm(top)) + 1) * 1.1 + penalty)
    ahead, ahead_b = w, b
    for i in range(rounds):
        error = share * (1 / (1 + np.exp(-(x @ ahead + ahead_b))) - toxic)
        new = ahead - rate * (x.T @ error + penalty * ahead)
        new_b = ahead_b - rate * float(error.sum())
        pull = i / (i + 3)
        ahead, ahead_b = new + pull * (new - w), new_b + pull * (new_b - b)
        w, b = new, new_b
    return ToxicityModel(buckets, w * ratio[buckets].astype(np.float32), b)


def fit_on(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
           ) -> ToxicityModel:
    """Fit on at most ``max_labelled`` labelled texts of each class outside the held-out fold.

    Labels are 0 or 1; rows with another or no label, or without a document, are ignored.
    Without any labelled text the model calls every text clean.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("__doc"), F.col("toxic").cast("int").alias("__toxic"))
    sizes = {r["__toxic"]: r["count"] for r in usable.groupBy("__toxic").count().collect()}
    chosen = None
    for label in (0, 1):
        part = usable.where(F.col("__toxic") == label).orderBy(
            F.xxhash64(F.lit(7), "__doc"), "__doc").limit(max_labelled)
        chosen = part if chosen is None else chosen.union(part)
    # At most twice ``max_labelled`` ids, so they can be sent to every task.
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("__doc")).select(
        F.coalesce("text", F.lit("")).alias("text"), "__toxic").toArrow()
    toxic = rows["__toxic"].to_numpy().astype(np.int32)
    taken = np.bincount(toxic, minlength=2)
    weight = np.array([sizes.get(k, 0) / max(1, taken[k]) for k in (0, 1)])[toxic]
    return fit(rows["text"].combine_chunks(), toxic, weight)


def _score(model: ToxicityModel, slots: np.ndarray, texts: pa.Array) -> np.ndarray:
    data, starts = text_bytes(texts)
    total = np.full(len(texts), model.intercept)
    for first, last in runs(starts):
        part = starts[first:last + 1]
        row, slot = _distinct(data[part[0]:part[-1]], part - part[0], slots)
        total[first:last] += np.bincount(row, model.weights[slot], last - first)
    return 1 / (1 + np.exp(-total))


def keep_clean(docs: DataFrame, model: ToxicityModel, text: str = "text",
               below: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores under ``below``, with all their columns."""
    at = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _slots(model.buckets)
        for batch in batches:
            yield batch.filter(pa.array(_score(model, slots, batch.column(at)) < below))

    return docs.mapInArrow(clean, docs.schema)


def score(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text"
          ) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every text, read whole.

    A null or empty text gets the score of a text without any telling n-gram.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _slots(model.buckets)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_score(model, slots, batch.column(1)))],
                names=["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(scored, f"doc_id {kind}, score double")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document of the corpus, from a model fitted on its labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = fit_on(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
