"""Class balance, oversampling and train/test splits.

Oversampling repeats minority rows with ``explode(sequence(...))`` inside the scan's stage, so
it adds no shuffle; its two class counts are one aggregate job whose result (two numbers) is
all that reaches the driver. Splits are per-row expressions: a seeded uniform draw, or a hash
of the case key that is reproducible across runs, engines and partitionings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
SPLIT = "split"


def row_count(df: DataFrame) -> DataFrame:
    """One row with the table's size as ``n_rows`` (a partial-then-final aggregate)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def filter_class(df: DataFrame, label: str, value: float) -> DataFrame:
    """The rows of one class."""
    return df.where(F.col(label) == value)


def class_count_columns(label: str) -> list[Column]:
    return [F.count_if(F.col(label) == 0).cast("bigint").alias("negatives"),
            F.count_if(F.col(label) == 1).cast("bigint").alias("positives")]


def oversample_ratio(negatives: Column | int, positives: Column | int) -> Column:
    """floor(negatives / positives) when negatives > positives > 0, else 1."""
    n = negatives if isinstance(negatives, Column) else F.lit(negatives)
    p = positives if isinstance(positives, Column) else F.lit(positives)
    return F.when((n > p) & (p > 0), F.floor(n / p)).otherwise(F.lit(1)).cast("bigint")


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """One row: negatives, positives, the oversampling ratio and positives after it."""
    counts = df.agg(*class_count_columns(label))
    ratio = oversample_ratio(F.col("negatives"), F.col("positives"))
    return counts.select("negatives", "positives", ratio.alias("ratio"),
                         (F.col("positives") * ratio).alias("positives_after"))


def replicate_rows(df: DataFrame, times: Column | int) -> DataFrame:
    """Each row ``times`` times (``times`` >= 1; ``sequence(1, 0)`` would give two)."""
    t = times if isinstance(times, Column) else F.lit(times)
    helper = "__casewise_copy"
    return df.withColumn(helper, F.explode(F.sequence(F.lit(1), F.greatest(t, F.lit(1))))) \
        .drop(helper)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return a.unionByName(b)


def oversample(df: DataFrame, label: str) -> DataFrame:
    """Balance by repeating each positive row floor(negatives / positives) times.

    Applies only when negatives > positives > 0; then rows of other labels are dropped and
    negatives are kept once. Otherwise the input is returned unchanged. Only class 1 is ever
    repeated, and a ratio below 2 changes nothing.
    """
    counts = df.agg(*class_count_columns(label)).first()
    neg, pos = counts["negatives"], counts["positives"]
    if not (pos > 0 and neg > pos):
        return df
    ratio = neg // pos
    return union_all(filter_class(df, label, 0), replicate_rows(filter_class(df, label, 1), ratio))


def random_split_column(seed: int = 42, test_share: float = 0.3) -> Column:
    """'test' with chance ``test_share`` per row, else 'train', from a seeded uniform draw.

    The draw is deterministic for a given input partitioning; split a materialised (read from
    files or checkpointed) table so that a recomputed task draws the same values.
    """
    return F.when(F.rand(seed) < test_share, F.lit(TEST)).otherwise(F.lit(TRAIN))


def key_hash_unit(keys: Sequence[str], seed: int = 42) -> Column:
    """A value in [0, 1) that depends only on the key values and the seed: the first 32 bits
    of md5("<seed>:<key>") divided by 2**32."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return head / F.lit(float(2 ** 32))


def key_split_column(keys: Sequence[str], seed: int = 42, test_share: float = 0.3) -> Column:
    """'test' or 'train' by a hash of the keys, so all rows of one key fall on one side."""
    return F.when(key_hash_unit(keys, seed) < test_share, F.lit(TEST)).otherwise(F.lit(TRAIN))


def split_train_test(df: DataFrame, test_share: float = 0.3, seed: int = 42,
                     keys: Sequence[str] | None = None) -> DataFrame:
    """Add a ``split`` column: by key hash when ``keys`` is given, else per row at random."""
    col = key_split_column(keys, seed, test_share) if keys else random_split_column(seed, test_share)
    return df.withColumn(SPLIT, col)
