"""Find benchmark passages in training texts, even with some words replaced.

Windows of words are hashed through fixed masks that skip some positions, so a replaced word
in a skipped place doesn't hide a passage. Where a document and a benchmark item share a hash,
the item is laid over the document at that place, and stretches that agree in most of their
words are kept. Stretches of one item at different places add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words in a stretch that shows a leak; items of fewer words must be there as a whole.
SPAN = 12
#: Words that each mask reads, from where it starts; the others may differ. Wherever 3 of 12
#: words or 1 of 8 are replaced, one of the masks fits between them.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 2, 6, 8), (0, 1, 3, 6, 8))
#: Items of fewer words must occur word for word: one word tells such short questions apart.
LEAST = 8
#: Words that may differ in a stretch of ``SPAN`` words, and in a whole item of fewer.
REPLACED, REPLACED_SHORT = 3, 1
#: Inserted or missing words that a stretch may bridge.
SLACK = 3
#: Benchmark hashes sent to every task at once; larger benchmarks go through in blocks.
BLOCK_HASHES = 1_000_000


#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana, Han.
_UNSPACED = r"([\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}" \
            r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}])"


def words_of(text: Column) -> Column:
    """Runs of letters and digits, in lower case; single letters in scripts without spaces."""
    text = F.when(F.rlike(text, F.lit(_UNSPACED)), F.regexp_replace(text, _UNSPACED, " $1 ")
                  ).otherwise(text)
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def masked_windows(texts: DataFrame, keep: list[str],
                   masks: dict[int, tuple[int, ...]]) -> DataFrame:
    """One row for each place in ``words`` and mask that fits there: ``keep``, ``at``, ``mask``
    (its key in ``masks``) and ``hash``.

    The words become columns, so the hashes run in generated code.
    """
    places = sorted({k for mask in masks.values() for k in mask})
    n = F.size("words")
    shifted = F.arrays_zip(F.sequence(F.lit(0), n - 1).alias("at"),
                           *[F.slice("words", k + 1, n).alias(f"w{k}") for k in places])
    rows = texts.where(n > 0).select(*keep, F.inline(shifted).alias(
        "at", *[f"w{k}" for k in places]))
    hashes = F.array(*[F.struct(F.lit(i).alias("mask"), F.when(
        F.col(f"w{mask[-1]}").isNotNull(), F.xxhash64(*[f"w{k}" for k in mask])).alias("hash"))
        for i, mask in masks.items()])
    return rows.select(*keep, "at", F.inline(hashes)).where("hash is not null")


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
               text: str = "text", item_id: str = "item_id", item_text: str = "text"
               ) -> DataFrame:
    """One row per document and benchmark item of which it holds a stretch: ``doc_id``,
    ``item_id``, ``n_equal`` (the item's words found in all its stretches), ``n_words`` and
    ``at`` (the word of the document where the item begins, by its best stretches; negative if
    its start is cut off).

    Null and empty texts hold nothing. Items of fewer than
    ``LEAST`` words count only where all their words occur; one of a single word is thus found
    in every document with that word.
    The benchmark's hashes go to the documents, in blocks of bounded size, so that windows of
    documents are never shuffled.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"),
                             words_of(F.col(item_text)).alias("words"))
    n = F.size("words")
    size = items.select(F.sum(n * len(MASKS)).alias("hashes"), F.collect_set(
        F.when(n.between(1, LEAST - 1), n)).alias("short")).first()
    blocks = 1 + int(size.hashes or 0) // BLOCK_HASHES
    texts = docs.select(F.col(doc_id).alias("doc_id"), words_of(F.col(text)).alias("words"))
    # Short items have a mask of their own, over their full length.
    masks = dict(enumerate(MASKS)) | {-k: tuple(range(k)) for k in size.short}
    windows = masked_windows(texts, ["doc_id"], masks)
    hits = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block)
        seeds = masked_windows(part.withColumn("n", n), ["item_id", "n"], masks).where(
            F.when(F.col("n") < LEAST, F.col("mask") == -F.col("n")).otherwise(
                F.col("mask") >= 0)).drop("n").withColumnRenamed("at", "item_at")
        found = windows.join(F.broadcast(seeds), ["mask", "hash"]).select(
            "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("at"))
        hits = found if hits is None else hits.unionByName(found)
    # Few documents have hits; only those are read again and compared word by word.
    around = Window.partitionBy("doc_id", "item_id").orderBy("at").rangeBetween(-SLACK, SLACK)
    m = F.size("item")
    span = F.least(m, F.lit(SPAN))
    least = span - F.when(m >= SPAN, REPLACED).when(m >= LEAST, REPLACED_SHORT).otherwise(0)
    equal = F.transform("item", lambda word, i: F.exists("near", lambda at: (at + i >= 0) & F.get(
        F.col("words"), F.greatest(at + i, F.lit(0))).eqNullSafe(word)).cast("int"))
    # The equal words in each stretch, by their place in the item; none where too few agree. An
    # array of one binds the comparison, which would otherwise be made again for every word.
    found = F.get(F.transform(F.array(equal), lambda bound: F.array_distinct(F.flatten(F.filter(
        F.transform(F.sequence(F.lit(0), m - span), lambda i: F.filter(
            F.sequence(i, i + span - 1), lambda k: F.get(bound, k) == 1)),
        lambda s: F.size(s) >= least)))), F.lit(0))
    placed = (hits.distinct().withColumn("near", F.collect_list("at").over(around))
              .join(items.withColumnRenamed("words", "item"), "item_id").join(texts, "doc_id")
              .select("doc_id", "item_id", "at", m.alias("n_words"), found.alias("found")))
    return (placed.where(F.size("found") > 0).groupBy("doc_id", "item_id", "n_words")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("found")))).alias("n_equal"),
                 F.max(F.struct(F.size("found"), (-F.col("at")).alias("back"))).alias("best"))
            .select("doc_id", "item_id", "n_equal", "n_words", (-F.col("best.back")).alias("at")))


def leak_report(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in the documents of the corpus."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"),
                      spark.read.parquet(f"{tables}/benchmark.parquet"))
