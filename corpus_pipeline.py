"""Turn the raw documents of a corpus into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables)``, works on everything its predecessor kept, and
returns the documents that stay, with the columns of ``documents``; the last returns where each
piece of text lies in the training sequences. ``tables`` is the folder that also holds
``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm import decontaminate, line_dedup, near_dedup, packing, toxicity
from casewise.session import new_run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones doesn't call toxic."""
    model = toxicity.fit_on(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.keep_clean(docs, model)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without the lines that an earlier document holds too. One that loses all its
    text that way, such as an exact copy, goes; texts that were empty before stay."""
    kept = line_dedup.drop_repeated_lines(docs).where(
        (F.col("n_dropped") == 0) | (F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) != ""))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"]
                                                                     .dataType))
    return kept.select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    copies = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item. Items of a few words, such as a name, occur in many
    clean documents and remove none."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).where(
        F.col("n_words") >= decontaminate.LEAST)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(
        *docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    return packing.pack_documents(docs, packing.corpus_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written as Parquet and read again, so
    that a lost executor costs no more than the stage at hand."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
