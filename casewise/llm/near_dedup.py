"""Group documents whose sets of five-word shingles are at least 75% alike.

Each distinct set gets a signature of 60 short minimum hashes, in 12 chunks of 5. Sets that
differ in at most 23 of the 60 agree on some chunk but for one hash at most (if every chunk had
two, there would be 24), so enumerating the one hash that may differ finds all such pairs by
equality of the other four. At 75% likeness 15 are expected to differ, and six pairs in a million
share no key. A bitmap of each set, in which every shingle flips one bit, then drops pairs that
can't be alike enough: two bitmaps never differ in more bits than the sets differ in shingles. Every
other link is confirmed on the full shingle sets.

Links are first tried to one centre for each set: the most typical set that it shares keys with,
which in a group of copies is close to the original. What that joins needn't be compared again; of
the pairs that share a key but lie in different groups, all that may be alike are confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.groups import connected_groups
from casewise.llm.shingles import mix, shingle_sets
from casewise.session import reliable_checkpoint

CHUNKS, SYMBOLS, SYMBOL_BITS = 12, 5, 12
#: Sets of one key that are compared with as many others at a time, and pairs compared at once.
BLOCK, PAIRS_AT_ONCE = 1024, 1 << 18
#: Longs in a set's bitmap.
BITMAP_WORDS = 8
#: Least size of the intersection, in percent of the union.
MIN_PERCENT = 75
_SYMBOL = (1 << SYMBOL_BITS) - 1
_CHUNK = (1 << SYMBOL_BITS * SYMBOLS) - 1

_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 1 << 32, CHUNKS * SYMBOLS, dtype=np.uint64).astype(np.uint32) | 1
_SHINGLE_BYTES = 5


def signature(shingles: np.ndarray) -> np.ndarray:
    """The set's chunk codes: per chunk, the low bits of its minimum hashes side by side."""
    low = np.full(CHUNKS * SYMBOLS, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(low, (short[i:i + 4096, None] * _FACTORS).min(axis=0), out=low)
    low = (low * np.uint32(0x9E3779B1)) >> np.uint32(32 - SYMBOL_BITS)
    places = np.int64(1) << (SYMBOL_BITS * np.arange(SYMBOLS, dtype=np.int64))
    return (low.reshape(CHUNKS, SYMBOLS).astype(np.int64) * places).sum(axis=1)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each remainder of the hashes: whether an odd number of shingles has it."""
    bits = BITMAP_WORDS * 64
    counts = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """For ``doc_id`` and ``text``: the shingle set's size, a 128-bit hash of it, its signature
    and its bitmap (both null for an empty set)."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        other = np.uint64(0x5851F42D4C957F2D)
        for batch in batches:
            sizes, first, second, codes, bitmaps = [], [], [], [], []
            for s in shingle_sets(batch.column(1)):
                sizes.append(len(s))
                first.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                second.append(int(mix(s ^ other).sum(dtype=np.uint64).view(np.int64)))
                codes.append(signature(s) if len(s) else None)
                bitmaps.append(bitmap(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(codes, pa.list_(pa.int64())),
                 pa.array(bitmaps, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_1", "set_2", "codes", "bitmap"])

    return docs.select("doc_id", "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, set_1 long, set_2 long, codes array<long>, "
                  "bitmap array<long>")


def packed_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``shingles``: the set as sorted 40-bit hashes, one after the other."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.uint8).reshape(-1, 8)[:, 8 - _SHINGLE_BYTES:].tobytes()
                    for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())],
                                             names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(packed, "doc_id long, shingles binary")


def _unpack(data: bytes) -> np.ndarray:
    short = np.frombuffer(data, dtype=np.uint8).reshape(-1, _SHINGLE_BYTES)
    wide = np.zeros((len(short), 8), dtype=np.uint8)
    wide[:, :_SHINGLE_BYTES] = short
    return wide.view(np.uint64)[:, 0]


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are enough alike."""
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = _unpack(x.as_py()), _unpack(y.as_py())
                both = np.sort(np.concatenate((x, y)))
                common = int((both[1:] == both[:-1]).sum())
                kept.append(100 * common >= MIN_PERCENT * (len(both) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(
                pa.array(kept, pa.bool_()))

    x = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    # A set of n shingles needs a partner of at least 75% of n.
    sizes = (F.octet_length("x") * 100 >= F.octet_length("y") * MIN_PERCENT) \
        & (F.octet_length("y") * 100 >= F.octet_length("x") * MIN_PERCENT)
    return (pairs.select("a", "b").join(x, "a").join(y, "b").where(sizes)
            .select("a", "b", "x", "y").mapInArrow(alike, "a long, b long"))


def chunk_keys(sets: DataFrame) -> DataFrame:
    """For each set (``doc_id``, ``codes``), chunk and symbol left out: the ``key`` that sets
    share if the chunk's other symbols are equal."""
    chunks = sets.select("doc_id", F.posexplode("codes").alias("chunk", "code"))
    keys = F.array(*[F.struct(F.lit(j).alias("left_out"), F.xxhash64(
        "chunk", F.lit(j), F.col("code").bitwiseAND(
            F.lit(_CHUNK & ~(_SYMBOL << SYMBOL_BITS * j)))).alias("key"))
        for j in range(SYMBOLS)])
    return chunks.select("doc_id", "chunk", F.inline(keys))


def centre_pairs(members: DataFrame) -> DataFrame:
    """One pair (``a``, ``b``) for each set but the centres: the set and the most typical one
    that it shares a key with. Typical sets share their keys with many others."""
    typical = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    centres = (members.join(typical, "doc_id").groupBy("key")
               .agg(F.max(F.struct("weight", "doc_id")).alias("centre")))
    return (members.join(centres, "key").groupBy(F.col("doc_id").alias("b"))
            .agg(F.max("centre").alias("centre")).select(F.col("centre.doc_id").alias("a"), "b")
            .where("a != b"))


def _pairs_by_size(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row numbers of all pairs within the runs of rows, about ``PAIRS_AT_ONCE`` at a time."""
    sizes = ends - starts
    for size in np.unique(sizes[sizes > 1]).tolist():
        i, j = np.triu_indices(size, 1)
        of_size = starts[sizes == size]
        step = max(1, PAIRS_AT_ONCE // len(i))
        for k in range(0, len(of_size), step):
            first = of_size[k:k + step, None]
            yield (first + i).ravel(), (first + j).ravel()


def _matches(rows: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs of rows may be alike, lie in different groups, and aren't found elsewhere."""
    # Pairs within one of two blocks are found where that block meets itself.
    wanted = (rows["component"][i] != rows["component"][j]) & (
        rows["one_block"][i] | (rows["block"][i] != rows["block"][j]))
    i, j = i[wanted], j[wanted]
    # Sets of s shingles together that differ in d share (s - d) / 2 of (s + d) / 2, and bitmaps
    # never differ in more bits than the sets differ in shingles.
    differing = np.bitwise_count(rows["bitmap"][i] ^ rows["bitmap"][j]).sum(axis=1, dtype=np.int64)
    near = differing * (100 + MIN_PERCENT) <= (
        rows["n_shingles"][i] + rows["n_shingles"][j]) * (100 - MIN_PERCENT)
    i, j = i[near], j[near]
    # Of all the keys that a pair shares, the first yields it. Adding the low bits carries into a
    # hash's high bit where any lower bit is set.
    d = rows["codes"][i] ^ rows["codes"][j]
    high = np.uint64(sum(1 << SYMBOL_BITS * (k + 1) - 1 for k in range(SYMBOLS)))
    low = np.uint64(_CHUNK) ^ high
    hashes = np.bitwise_count((((d & low) + low) | d) & high)
    chunk = (hashes <= 1).argmax(axis=1)
    first = (chunk == rows["chunk"][i]) & ((rows["left_out"][i] == 0) | (
        d[np.arange(len(d)), chunk] != 0))
    return np.stack((i[first], j[first]))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents from rows sorted by ``key``, ``low`` and ``high``. A run of equal ones may
    go on in the next batch, so the last one waits for it."""
    def found(table: pa.Table) -> pa.RecordBatch:
        rows = {c: table.column(c).to_numpy() for c in (
            "doc_id", "component", "n_shingles", "chunk", "left_out", "block", "low", "high", "key")}
        for c in ("codes", "bitmap"):
            rows[c] = table.column(c).combine_chunks().flatten().to_numpy().view(
                np.uint64).reshape(len(table), -1)
        rows["one_block"] = rows["low"] == rows["high"]
        runs = np.stack([rows[c] for c in ("key", "low", "high")])
        edges = np.flatnonzero((runs[:, 1:] != runs[:, :-1]).any(axis=0)) + 1
        starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(table)]))
        pairs = [_matches(rows, i, j) for i, j in _pairs_by_size(starts, ends)]
        ids = rows["doc_id"][np.concatenate(pairs, axis=1)] if pairs else np.zeros((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in ids], names=["a", "b"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        end = np.ones(len(batch), dtype=bool)
        for c in ("key", "low", "high"):
            values = batch.column(c).to_numpy()
            end &= values == values[-1]
        last = len(batch) - int(end.sum())
        if last:
            yield found(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        elif waiting and any(waiting[0].column(c)[0] != batch.column(c)[0]
                             for c in ("key", "low", "high")):
            yield found(pa.Table.from_batches(waiting))
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield found(pa.Table.from_batches(waiting))


def remaining_pairs(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that share a key, lie in different groups and may be alike by their bitmaps, each pair
    once.

    The sets of a key are dealt into blocks of about ``BLOCK``, and every two blocks meet in a run
    of rows of their own, so that no task has to hold all sets of a frequent key.
    """
    held = (members.join(groups, F.col("doc_id") == F.col("id"), "left")
            .withColumn("component", F.coalesce("component", "doc_id")).drop("id"))
    mixed = held.groupBy("key").agg(F.min("component").alias("x"),
                                    F.max("component").alias("y")).where("x < y").select("key")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = (held.join(mixed, "key")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
             .withColumn("other", other)
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    runs = ["key", "low", "high"]
    return (dealt.select("doc_id", "component", "chunk", "left_out", "block", *runs)
            .join(sets.select("doc_id", "n_shingles", "codes", "bitmap"), "doc_id")
            .repartition(*runs).sortWithinPartitions(*runs)
            .mapInArrow(_compare, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to) and ``kept`` (whether it is that one).

    Ids are unique whole numbers; rows with a null id are left out. Texts without words have
    no shingles and are linked with nothing, not even each other. Equal sets count as one in
    the search, so groups of copies cost no more than their number of rows.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")) \
        .where(F.col("doc_id").isNotNull())
    sketches = reliable_checkpoint(sketch(docs))
    same = ["n_shingles", "set_1", "set_2"]
    sets = reliable_checkpoint(sketches.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), F.first("codes").alias("codes"),
        F.first("bitmap").alias("bitmap")))
    keys = chunk_keys(sets)
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = reliable_checkpoint(keys.join(shared, "key"))
    involved = members.select("doc_id").distinct()
    full = reliable_checkpoint(packed_sets(docs.join(involved, "doc_id")))
    links = reliable_checkpoint(confirm(centre_pairs(members), full))
    groups = connected_groups(links)
    more = reliable_checkpoint(confirm(remaining_pairs(members, groups, sets), full))
    if not more.isEmpty():
        groups = connected_groups(more.union(groups))
    by_set = (sets.join(groups, F.col("doc_id") == F.col("id"), "left")
              .select(*same, F.coalesce("component", "doc_id").alias("component")))
    return (sketches.join(by_set, same, "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
