"""Deal documents into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.numbering import number_rows

SHARDS = 40


def interleave(docs: DataFrame, shards: int = SHARDS, source: str = "source",
               doc_id: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the place in it, from 0).

    Rows are shuffled by a seeded hash within each source, ranked, and sorted by rank as a
    share of the source's size; cutting that order into equal runs gives each shard every
    source in proportion. Shard sizes differ by one row at most. Rows with a null source are
    a source of their own. Pass only the columns that are needed: the rows are sorted twice.
    """
    shuffled = docs.withColumn("__mixed", F.xxhash64(F.lit(seed), doc_id))
    ranked = number_rows(shuffled, [source, "__mixed", doc_id], by=source,
                         row="__rank", rows="__of").withColumn(
        "__share", (F.col("__rank") + 0.5) / F.col("__of"))
    dealt = number_rows(ranked, ["__share", source, doc_id], row="__row", rows="__all")
    # Whole-number division throughout: a shard starts at the first row r with
    # r * shards >= shard * rows.
    first = F.expr(f"(shard * __all + {shards - 1}) div {shards}")
    return (dealt.withColumn("shard", F.expr(f"cast(__row * {shards} div __all as int)"))
            .withColumn("slot", F.col("__row") - first)
            .drop("__mixed", "__rank", "__of", "__share", "__row", "__all"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in slot order."""
    (dealt.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document of the corpus goes, with its size and text checksum."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return interleave(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
