"""Number rows in sort order, over the whole table and within groups, without one big task.

A window without ``partitionBy`` (or with one very large group) runs in a single task. Here
rows are range-partitioned and sorted, materialised, and numbered by their place in the
partition plus the sizes of the partitions before it: one small row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.session import reliable_checkpoint

_PLACE_BITS = 33  # monotonically_increasing_id keeps the place in the partition in these


def number_rows(df: DataFrame, order: Sequence[str], by: str | None = None,
                row: str = "row", rows: str = "rows") -> DataFrame:
    """Add ``row``, the row's number from 0 in ascending ``order``, and ``rows``, how many
    there are. With ``by``, both count within groups of that column, which must come first in
    ``order``; nulls form a group.

    ``order`` should end in a unique column: rows that tie in all of it are numbered in any
    order, and go to one partition.
    """
    if by is not None and order[0] != by:
        raise ValueError("the grouping column must come first in the order")
    ident = F.monotonically_increasing_id()
    placed = reliable_checkpoint(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("__id", ident)
        .withColumn("__part", F.shiftright("__id", _PLACE_BITS))
        .withColumn("__place", F.col("__id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)))
        .drop("__id"))
    # One row per partition, so this window is small whatever the table's size.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).select(
        "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    numbered = (placed.join(F.broadcast(parts), "__part")
                .withColumn(row, F.col("__before") + F.col("__place"))
                .drop("__part", "__before", "__place"))
    if by is None:
        return numbered.withColumn(rows, F.lit(placed.count()).cast("long"))
    groups = numbered.groupBy(F.col(by).alias("__by")).agg(
        F.min(row).alias("__first"), F.count(F.lit(1)).alias(rows))
    return (numbered.join(groups, F.col(by).eqNullSafe(F.col("__by")))
            .withColumn(row, F.col(row) - F.col("__first")).drop("__by", "__first"))
