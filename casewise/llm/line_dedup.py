"""Remove lines that many documents share, such as licence headers and navigation text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_CHARS = 10
MIN_DOCUMENTS = 2


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z in lower case."""
    line = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    # ``lower`` is much faster than ``translate`` but changes letters beyond A-Z too.
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(
        F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """For each document that loses lines, ``doc_id`` and ``dropped``: their positions from 0.

    A line goes when its key has at least ``min_chars`` characters, occurs in at least
    ``min_documents`` documents, and a document with a smaller id holds it too. Keys travel as
    128-bit hashes, without the text, and the join lets Spark split a line that very many
    documents hold.
    """
    lines = (docs.select(F.col(doc_id).alias("doc_id"),
                         F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
             .select("doc_id", "at", line_key(F.col("line")).alias("line"))
             .where(F.char_length("line") >= min_chars)
             .select("doc_id", "at", F.unhex(F.md5("line")).alias("key")))
    if min_documents > 2:
        held = lines.select("doc_id", "key").distinct()
        found = held.groupBy("key").agg(F.min("doc_id").alias("keeper"),
                                        F.count(F.lit(1)).alias("n")).where(
            F.col("n") >= min_documents)
    else:
        found = lines.groupBy("key").agg(F.min("doc_id").alias("keeper"),
                                         F.max("doc_id").alias("last")).where("keeper < last")
    return (lines.join(found.select("key", "keeper"), "key").where("doc_id > keeper")
            .groupBy("doc_id").agg(F.collect_list("at").alias("dropped")))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with each text cut to the lines that stay, plus ``n_lines`` and ``n_dropped``, which
    replace columns of those names.

    Every document stays, with its other columns. A null or empty text is one empty line; a
    text that loses every line becomes empty. Document ids must be unique; a document with a
    null id is left as it is and takes no part.
    """
    gone = repeated_lines(docs.where(F.col(doc_id).isNotNull()), doc_id, text, min_chars,
                          min_documents).select(F.col("doc_id").alias("__doc"),
                                 F.col("dropped").alias("__dropped"))
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    # An array of one binds the lines, which would otherwise be split again for each one kept.
    kept = F.get(F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("__dropped")),
        lambda i: F.get(all_lines, i)), "\n")), F.lit(0))
    return (docs.join(gone, F.col(doc_id) == F.col("__doc"), "left")
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"))
            .withColumn(text, F.when(F.col("__dropped").isNull(), F.coalesce(text, F.lit("")))
                        .otherwise(kept))
            .drop("__doc", "__dropped"))


def line_dedup_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document of the corpus: lines before, lines dropped and the kept text's digest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
