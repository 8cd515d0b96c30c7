"""Equi-joins of survey modules that stay balanced when one key is very frequent.

Survey modules share a case key, and one placeholder key ("id not captured") can hold a large
share of a module's rows. A plain shuffle join sends all rows of that key to one task. The
``skew_join`` below finds such hot keys on the left side with a map-side-combined count,
spreads each hot key's left rows over several salt values and copies the matching right rows
once per salt, so each task receives a bounded slice. Cold keys take the ordinary path.

The result is exactly that of ``left.join(right, on, how)``: every left row meets every right
row of its key once, whatever salt it drew. Adaptive query execution (skew-join splitting)
remains on as a second line of defence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "__casewise_salt"
_SALTS = "__casewise_salts"
_N = "__casewise_n"
_BUCKET = "__casewise_bucket"


def hot_keys(left: DataFrame, on: Sequence[str], slices: int | None = None) -> DataFrame:
    """Keys of ``left`` that hold more than an even share of its rows, with a salt count each.

    ``slices`` is how many tasks share the rows, by default ``spark.sql.shuffle.partitions``.
    A key gets as many salts as its rows fill even shares, however many that is. At most
    ``slices`` keys can hold more than one share, so the table is small enough to broadcast.

    Rows are first counted by a hash of the key: only the keys of a hash with more than one share
    can be hot, so the many rare keys are never grouped or shuffled one by one.
    """
    slices = slices or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = left.agg(F.count(F.lit(1))).scalar() / F.lit(slices)
    keys = left.select(*on, F.pmod(F.xxhash64(*on), F.lit(max(2 ** 14, 16 * slices)))
                       .alias(_BUCKET))
    full = keys.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias(_N)).where(F.col(_N) > share)
    counts = (keys.join(F.broadcast(full.select(_BUCKET)), _BUCKET, "left_semi")
              .groupBy(*on).agg(F.count(F.lit(1)).alias(_N)))
    return (counts.withColumn(_SALTS, F.ceil(F.col(_N) / share).cast("int"))
            .where(F.col(_SALTS) > 1).drop(_N))


def skew_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
              slices: int | None = None, seed: int = 17,
              hot: DataFrame | None = None) -> DataFrame:
    """``left.join(right, on, how)`` for ``how`` in inner/left, salting hot left keys.

    ``hot`` may pass a table made by ``hot_keys`` from a cheaper source with the same key
    distribution (for instance the base table of a chain of links), so that a joined left side
    is not computed twice; else ``slices`` is handed to ``hot_keys``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"skew_join supports inner and left joins, not {how!r}")
    on = list(on)
    hot = F.broadcast(hot_keys(left, on, slices) if hot is None else hot)
    # A left row of a hot key draws one salt in [0, salts); rand is seeded per partition, so a
    # recomputed partition of the same input draws the same salts.
    salted_left = (left.join(hot, on, "left")
                   .withColumn(_SALT, F.when(F.col(_SALTS).isNull(), F.lit(0))
                               .otherwise(F.floor(F.rand(seed) * F.col(_SALTS)).cast("int")))
                   .drop(_SALTS))
    # A right row of a hot key is copied once per salt value; other right rows keep salt 0.
    salted_right = (right.join(hot, on, "left")
                    .withColumn(_SALT, F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)))
                    .drop(_SALTS))
    return salted_left.join(salted_right, [*on, _SALT], how).drop(_SALT)


def key_multiplicity(right: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """One row per key of ``right`` with its row count, for links that copy no columns."""
    return right.groupBy(*on).agg(F.count(F.lit(1)).alias(name))
