"""Running totals along a sorted column, per group, without a single-task window.

A window ``partitionBy(group).orderBy(score)`` runs each group in one task, which does not
scale when a group has billions of distinct scores. ``running_totals`` instead:

1. sorts the points by group and order value into ranges of about equal size, however the values
   cluster, and materialises them, so that a recomputed task can't cut the ranges differently,
2. takes the running sums inside each (group, range) with a window, so the work spreads over all
   tasks,
3. adds what lies in the ranges before, and takes each range's successor from the range after it,
   by windows over one row for each (group, range).

No step shuffles by group alone, but for these few rows. Input rows must already be one per (group,
order value); ties are therefore one point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.session import reliable_checkpoint

_RANGE = "__casewise_range"
_FIRST = "__casewise_first"
_NEXT_FIRST = "__casewise_next_first"


def running_totals(points: DataFrame, by: Sequence[str], order: str, values: Sequence[str],
                   descending: bool = True, prefix: str = "cum_", next_prefix: str = "next_",
                   total_prefix: str = "total_") -> DataFrame:
    """Add ``cum_<v>`` (inclusive running sum in the given order), ``next_<v>`` (the value
    at the following point, null at the last) and ``total_<v>`` (the group's sum) for each
    value column, per group ``by``. Nulls in ``by`` form groups; NaN counts as the largest order
    value."""
    by, values = list(by), list(values)
    o = F.col(order).desc() if descending else F.col(order).asc()
    pts = reliable_checkpoint(
        points.repartitionByRange(*[F.col(c).asc() for c in by], o)
        .withColumn(_RANGE, F.spark_partition_id()))
    in_range = Window.partitionBy(*by, _RANGE).orderBy(o)
    upto = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = pts.withColumns({
        **{f"{prefix}{v}": F.sum(v).over(upto) for v in values},
        **{f"{next_prefix}{v}": F.lead(v).over(in_range) for v in values},
    })

    extreme = F.max_by if descending else F.min_by
    ranges = pts.groupBy(*by, _RANGE).agg(
        *[F.sum(v).alias(f"__sum_{v}") for v in values],
        extreme(F.struct(*values), F.col(order)).alias(_FIRST))
    group = Window.partitionBy(*by)
    across = group.orderBy(_RANGE)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranges.select(
        *[F.col(c).alias(f"__by_{c}") for c in by], F.col(_RANGE).alias("__by_range"),
        *[F.coalesce(F.sum(f"__sum_{v}").over(before), F.lit(0)).alias(f"__off_{v}")
          for v in values],
        *[F.sum(f"__sum_{v}").over(group).alias(f"{total_prefix}{v}") for v in values],
        F.lead(_FIRST).over(across).alias(_NEXT_FIRST))

    same = F.col(_RANGE) == F.col("__by_range")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"__by_{c}"))
    return running.join(per_range, same).withColumns({
        **{f"{prefix}{v}": F.col(f"__off_{v}") + F.col(f"{prefix}{v}") for v in values},
        **{f"{next_prefix}{v}": F.coalesce(F.col(f"{next_prefix}{v}"),
                                           F.col(f"{_NEXT_FIRST}.{v}")) for v in values},
    }).drop(_RANGE, _NEXT_FIRST, "__by_range", *[f"__by_{c}" for c in by],
            *[f"__off_{v}" for v in values])
