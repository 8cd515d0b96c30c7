"""Groups of documents that links connect, from a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.session import reliable_checkpoint

#: Links that one task joins at the end; they take some 100 MB there.
LINKS_IN_A_TASK = 1 << 20


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task as stars: each id with the smallest one that the task's links lead to."""
    above: dict[int, int] = {}

    def smallest(x: int) -> int:
        top = x
        while above[top] != top:
            top = above[top]
        while above[x] != top:
            above[x], x = top, above[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            above.setdefault(a, a)
            above.setdefault(b, b)
            a, b = smallest(a), smallest(b)
            above[max(a, b)] = min(a, b)
    stars = [(x, smallest(x)) for x in above]
    yield pa.RecordBatch.from_arrays([pa.array([s[i] for s in stars if s[0] != s[1]], pa.int64())
                                      for i in (0, 1)], names=["a", "b"])


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_groups(links: DataFrame, in_a_task: int = LINKS_IN_A_TASK) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links``, which has the
    columns ``a`` and ``b`` of whole numbers.

    Every task first reduces its own links to one for each id. If few remain, one task joins them.
    Otherwise rounds link every id's larger neighbours, then its smaller ones, to the smallest id
    around it, until each group is a star: about as many rounds as the logarithm of the longest
    path. Only minima are gathered by id, so an id with very many links doesn't fill one task.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    links = reliable_checkpoint(links.mapInArrow(_joined, "a long, b long"))
    state = _state(links)
    if state[0] <= in_a_task:
        links = reliable_checkpoint(links.coalesce(1).mapInArrow(_joined, "a long, b long"))
    while state[0] > in_a_task:
        both = links.union(links.select("b", "a"))
        around = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = (both.join(around, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        below = links.groupBy("a").agg(F.min("b").alias("least"))
        links = reliable_checkpoint(
            links.join(below, "a")
            .select(F.inline(F.array(F.struct("a", F.col("least").alias("b")),
                                     F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
            .where("a <> b").distinct())
        new = _state(links)
        if new == state:
            break
        state = new
    centres = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        centres.select("id", F.col("id").alias("component")))
