"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are cut into pieces of at most one sequence. Piece lengths, rounded up to a few
hundred classes, form a histogram of fixed size; the cutting-stock problem over it is solved by
column generation, and the resulting patterns are filled with the pieces of each class by rank.
Only the histogram reaches the driver, so planning costs the same for any corpus size.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casewise.operators.numbering import number_rows
from casewise.session import reliable_checkpoint

CAPACITY = 2048
END_OF_DOCUMENT = 1
#: Lengths are planned in this many steps of capacity; finer steps waste fewer tokens.
CLASSES = 256
#: Column generation stops when a new pattern could save less than this share of sequences.
GAP = 1e-4

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")

# How the vocabulary splits text before it merges bytes.
_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
          r"""|\s+(?!\S)|\s+""")
_SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary from the rank file beside its definition ``path``, once for each
    Python process."""
    with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks,
                             special_tokens=_SPECIAL)


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    """The same vocabulary by its definition: slower, but it takes any text."""
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """The text's token ids. Both libraries give the same; the fast one refuses texts with very
    long runs of white space."""
    try:
        return load_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(load_tokenizer(path).encode(text, add_special_tokens=False).ids)


def cut_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
               capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Each document's token ids and an end mark, cut into pieces of at most ``capacity``.

    ``ids`` holds a piece's ids as little-endian unsigned 32-bit numbers, or null without
    ``keep_ids``. A null or empty text is one piece with only the end mark.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_OF_DOCUMENT], dtype="<u4")
        for batch in batches:
            out: list[tuple] = []
            for doc, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(content.as_py() or "", tokenizer)
                ids = np.concatenate((ids.astype("<u4"), end))
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity].tobytes()
                    out.append((doc, start, len(piece) // 4, zlib.crc32(piece), len(ids),
                                piece if keep_ids else None))
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=k) for c, k in zip(zip(*out), kinds)] if out
                else [pa.array([], type=k) for k in kinds],
                names=[f.split()[0] for f in PIECES.split(", ")])

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(cut, PIECES)


def best_pattern(value: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths 1..``capacity`` that fits, by knapsack dynamic
    programming; ``value[c - 1]`` is what one item of length ``c`` is worth."""
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, dtype=int)
    for room in range(1, capacity + 1):
        worth = best[room - 1::-1] + value[:room]
        c = int(worth.argmax())
        if worth[c] > best[room - 1]:
            best[room], last[room] = worth[c], c + 1
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(capacity, dtype=np.int64), capacity
    while room > 0:
        if last[room]:
            counts[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return float(best[capacity]), counts


def plan_patterns(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows: how many items of each length) and how often to use each, so that they
    hold exactly ``demand[c - 1]`` items of length ``c`` in about as few sequences as possible.

    The linear program's columns are generated by ``best_pattern`` on the dual prices. Its
    solution is rounded down; the few items left over are packed largest first.
    """
    capacity = len(demand)
    kinds = np.flatnonzero(demand)
    left = demand.astype(np.int64).copy()
    patterns, times = [], []
    if len(kinds):
        inverse = np.diag(1.0 / (capacity // (kinds + 1)))
        columns = [np.where(np.arange(capacity) == k, capacity // (k + 1), 0) for k in kinds]
        amount = inverse @ demand[kinds]
        for _ in range(50 * capacity):
            price = np.zeros(capacity)
            price[kinds] = inverse.sum(axis=0)
            worth, pattern = best_pattern(np.maximum(price, 0), capacity)
            if worth <= 1 + GAP:
                break
            pattern = np.where(demand > 0, pattern, 0)
            step = inverse @ pattern[kinds]
            ratio = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
            out = int(ratio.argmin())
            amount = np.maximum(amount - ratio[out] * step, 0)
            amount[out] = ratio[out]
            columns[out] = pattern
            row = inverse[out] / step[out]
            inverse -= np.outer(step, row)
            inverse[out] = row
        for column, x in zip(columns, np.floor(amount + 1e-6).astype(np.int64)):
            used = column > 0
            x = min(int(x), int((left[used] // column[used]).min()))
            if x > 0:
                patterns.append(column)
                times.append(x)
                left -= x * column
    while left.any():
        pattern, room = np.zeros(capacity, dtype=np.int64), capacity
        for c in np.flatnonzero(left)[::-1] + 1:
            n = min(int(left[c - 1]), room // c)
            pattern[c - 1] = n
            room -= n * c
        x = int((left[pattern > 0] // pattern[pattern > 0]).min())
        patterns.append(pattern)
        times.append(x)
        left -= x * pattern
    return np.array(patterns).reshape(-1, capacity), np.array(times, dtype=np.int64)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, classes: int = CLASSES,
                length: str = "length", order: tuple[str, ...] = ("doc_id", "start")
                ) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Pieces fill each sequence from 0 without gaps. ``order`` ranks pieces of one length class
    and should be unique.
    """
    spark = pieces.sparkSession
    step = -(-capacity // classes)
    sized = pieces.withColumn("__class", F.ceil(F.col(length) / step).cast("int"))
    demand = np.zeros(capacity // step, dtype=np.int64)
    for kind, n in sized.groupBy("__class").count().collect():  # at most ``classes`` rows
        demand[kind - 1] = n
    slots, first = [], 0
    taken = np.zeros(len(demand), dtype=np.int64)
    for pattern, x in zip(*plan_patterns(demand)):
        for k in np.flatnonzero(pattern):
            upto = taken[k] + x * pattern[k]
            slots.append((int(k) + 1, int(taken[k]), int(upto), int(pattern[k]), first))
            taken[k] = upto
        first += int(x)
    # A few slots for each pattern, and about as many patterns as length classes.
    plan = F.broadcast(spark.createDataFrame(
        slots, "__kind int, __from long, __to long, __each long, __first long"))
    ranked = number_rows(sized, ["__class", *order], by="__class", row="__rank", rows="__of")
    placed = ranked.join(plan, (F.col("__class") == F.col("__kind"))
                         & (F.col("__rank") >= F.col("__from"))
                         & (F.col("__rank") < F.col("__to")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc(length), *order)
    return (placed.withColumn("sequence_id",
                              F.expr("__first + (__rank - __from) div __each"))
            .withColumn("offset", F.sum(length).over(
                inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                - F.col(length))
            .drop("__class", "__kind", "__from", "__to", "__each", "__first", "__rank", "__of"))


def pack_documents(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` once and place every piece in a training sequence."""
    pieces = reliable_checkpoint(cut_pieces(docs, tokenizer, keep_ids=keep_ids))
    packed = pack_pieces(pieces)
    return packed if keep_ids else packed.drop("ids")


def corpus_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document of the corpus lies in the training sequences."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_documents(docs, corpus_tokenizer())
