"""Remove long byte strings that an earlier document holds too.

Every string of 50 bytes belongs to the smallest hash among its 16-byte parts, so equal strings
meet under one hash wherever they occur. Neighbouring strings with the same hash travel as one
piece, and only pieces whose hash occurs in more than one document travel at all. Under each
hash, the suffixes of the distinct pieces are sorted; intervals of suffixes with a common prefix
are then found breadth-first, by extending all strings of one length backwards by one byte
through the sorted order's successor links (the inverse of the Burrows-Wheeler mapping), and
the search stops at the length that counts as a repeat.

A passage that very many documents hold between different neighbours would bring more pieces
under one hash than a task can sort. The strings under such a hash are compared one by one
instead, in a join that Spark can split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.shingles import mix, runs, text_bytes

LENGTH = 50
_PART = 16
_FACTOR = 0x9E3779B97F4A7C15
#: The highest 48 bits, enough to tell the parts of 100 TB of text apart in most cases.
_HASH_BITS = np.uint64(0xFFFFFFFFFFFF0000)
#: Unit of the sizes that travel with hashes, in bytes. Most pieces are smaller and count as 0 units,
#: which compress to nothing.
_UNIT = 128
#: Bytes of pieces whose suffixes are sorted together: few enough for a processor's cache.
BLOCK_BYTES = 1 << 16
#: Bytes of pieces under one hash from which its strings are compared one by one.
CROWD_BYTES = 1 << 20
#: Strings that leave a task at once.
_STRINGS = 1 << 14


def window_runs(data: np.ndarray, starts: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings of ``LENGTH`` bytes with one hash: the row, the first
    string's start, the last one's end, and the hash. No string crosses rows."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.int64),)
    h, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < _PART:
        h = h[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + h[size:]
        size *= 2
    h, size, parts = mix(h), 1, LENGTH - _PART + 1
    while 2 * size <= parts:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    h = np.minimum(h[:n], h[parts - size:][:n])
    begins = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))
    # Cut runs where a row's last whole string ends and where the next row starts.
    edges = np.unique(np.concatenate((begins, starts[:-1], np.maximum(
        starts[1:] - LENGTH + 1, starts[:-1]))))
    edges = edges[edges < n]
    ends = np.append(edges[1:], n)
    row = np.searchsorted(starts, edges, side="right") - 1
    inside = edges + LENGTH <= starts[row + 1]
    edges = edges[inside]
    # Shuffled rows compress better without the lowest bits. Unequal parts that meet cost time only.
    value = (mix(h[edges]) & _HASH_BITS).view(np.int64)
    return row[inside], edges, ends[inside] + LENGTH - 1, value


def repeat_classes(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of all suffixes of ``data`` and, in that order, the number of the class
    of suffixes that share their first ``length`` bytes."""
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    key = np.zeros(n, dtype=np.uint64)
    for j in range(8):
        key = (key << np.uint64(8)) | padded[j:n + j]
    bits = np.uint64(int(n).bit_length())
    depth = 8
    while True:
        order = np.argsort(key)
        new = np.concatenate(([False], key[order[1:]] != key[order[:-1]]))
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.cumsum(new)
        if depth >= length:
            break
        # As many neighbouring ranks as one number holds; 0 stands for the end of the data.
        key, together = rank, 64 // int(bits)
        for k in range(1, together):
            key = key << bits
            key[:max(0, n - k * depth)] |= rank[k * depth:] + np.uint64(1)
        depth *= together
    place = np.empty(n + 1, dtype=np.int64)
    place[order] = np.arange(n)
    place[n] = n  # what follows the last suffix is in a class of its own
    after = place[order + 1]
    first = data[order]
    edge = np.concatenate(([True], first[1:] != first[:-1]))
    open_ = np.flatnonzero(~edge)  # neighbours that agree so far
    ahead, behind = after[open_], after[open_ - 1]
    interval = np.zeros(n + 1, dtype=np.int64)
    for _ in range(length - 1):
        np.cumsum(edge, out=interval[:n])
        differ = interval[ahead] != interval[behind]
        if not differ.any():
            break  # nor would any at a greater length
        edge[open_[differ]] = True
        open_, ahead, behind = open_[~differ], ahead[~differ], behind[~differ]
    return order, np.cumsum(edge) - 1


def repeated_spans(pieces: list[bytes], docs: np.ndarray) -> list[tuple[int, int, int]]:
    """(piece, start, end) of the strings that a piece of a smaller document holds too."""
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    order, kind = repeat_classes(data)
    piece = np.searchsorted(ends, order, side="right")
    whole = order + LENGTH <= ends[piece]
    order, kind, piece = order[whole], kind[whole], piece[whole]
    doc = docs[piece]
    first = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1])))
    least = np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(doc))))
    at = np.sort(order[least < doc])
    if not len(at):
        return []
    piece = np.searchsorted(ends, at, side="right")
    cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(piece) > 0)) + 1
    starts, lasts = at[np.insert(cut, 0, 0)], at[np.append(cut - 1, len(at) - 1)]
    piece = np.searchsorted(ends, starts, side="right")
    base = ends[piece] - np.array([len(pieces[p]) for p in piece])
    return list(zip(piece.tolist(), (starts - base).tolist(), (lasts + LENGTH - base).tolist()))


def _hashes(docs: DataFrame) -> DataFrame:
    """The distinct hashes of each document's strings, and the whole units of bytes of the pieces
    under each."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            ids = batch.column(0).to_numpy()
            for first, last in runs(starts):
                part = starts[first:last + 1]
                row, begin, end, value = window_runs(data[part[0]:part[-1]], part - part[0])
                order = np.lexsort((value, row))
                row, value, size = row[order], value[order], (end - begin)[order]
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
                new = np.flatnonzero(new)
                size = np.add.reduceat(size, new) if len(new) else size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value[new]), pa.array(ids[first + row[new]]),
                     pa.array(size // _UNIT)], names=["hash", "doc_id", "units"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "hash long, doc_id long, units long")


def shared_hashes(docs: DataFrame, crowd_bytes: int = CROWD_BYTES) -> DataFrame:
    """For each document with hashes that others have too, ``doc_id`` and the lists ``shared``
    and ``crowded``: those with at most ``crowd_bytes`` of pieces in all documents, and the rest.
    """
    # A window tells which hashes several documents share in one shuffle; an aggregate joined
    # back would need two. Spark spills a window's rows, so a frequent hash is no matter of memory.
    holders = Window.partitionBy("hash")
    crowded = F.col("total") > crowd_bytes
    return (_hashes(docs).withColumns({"least": F.min("doc_id").over(holders),
                                       "most": F.max("doc_id").over(holders),
                                       "total": _UNIT * F.sum(F.col("units") + 1).over(
                                           holders)})
            .where("least < most").groupBy("doc_id")
            .agg(F.collect_list(F.when(~crowded, F.col("hash"))).alias("shared"),
                 F.collect_list(F.when(crowded, F.col("hash"))).alias("crowded")))


def _pieces(docs: DataFrame) -> DataFrame:
    """The pieces of each document whose hash is in its list ``shared``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, shared in zip(*(c for c in batch.columns)):
                data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                _, begin, end, value = window_runs(data, np.array([0, len(data)]))
                kept = np.isin(value, shared.values.to_numpy())
                content = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(kept.sum(), doc.as_py())), pa.array(begin[kept]),
                     pa.array(value[kept]),
                     pa.array([content[b:e] for b, e in zip(begin[kept], end[kept])],
                              pa.binary())], names=["doc_id", "at", "hash", "piece"])

    return docs.select("doc_id", "text", "shared").mapInArrow(
        cut, "doc_id long, at long, hash long, piece binary")


def _strings(docs: DataFrame) -> DataFrame:
    """The single strings of each document whose hash is in its list ``crowded``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, crowded in zip(*(c for c in batch.columns)):
                data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                _, begin, end, value = window_runs(data, np.array([0, len(data)]))
                inside = np.zeros(len(data) + 1, dtype=np.int8)
                kept = np.isin(value, crowded.values.to_numpy())
                inside[begin[kept]] += 1
                inside[end[kept] - LENGTH + 1] -= 1
                starts = np.flatnonzero(np.cumsum(inside))
                for i in range(0, len(starts), _STRINGS):
                    at = starts[i:i + _STRINGS]
                    content = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]
                    offsets = np.arange(len(at) + 1, dtype=np.int32) * np.int32(LENGTH)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), doc.as_py())), pa.array(at),
                         pa.Array.from_buffers(pa.binary(), len(at), [
                             None, pa.py_buffer(offsets), pa.py_buffer(content.tobytes())])],
                        names=["doc_id", "at", "string"])

    return docs.select("doc_id", "text", "crowded").mapInArrow(
        cut, "doc_id long, at long, string binary")


def _match_strings(strings: DataFrame) -> DataFrame:
    """Spans to remove, from single strings."""
    # The second key makes Spark deal out both sides anew for the join; it only splits a string
    # that very many documents hold where the join reads its rows right after a shuffle.
    key = F.xxhash64("string").alias("key")
    owners = (strings.groupBy("string").agg(F.min("doc_id").alias("owner"),
                                            F.max("doc_id").alias("last"))
              .where("owner < last").select("string", key, "owner"))
    return (strings.select("doc_id", "at", "string", key).join(owners, ["string", "key"])
            .where("doc_id > owner")
            .select("doc_id", F.col("at").alias("start"), (F.col("at") + LENGTH).alias("end")))


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from pieces sorted by hash, piece and document."""
    out: list[tuple[int, int, int]] = []
    # The first holder of each distinct piece, with all places of the piece in it.
    block: list[tuple[int, list[int], bytes]] = []
    size = group = 0  # bytes in the block; where the current hash's pieces start in it
    before = owner = None

    def flush() -> pa.RecordBatch:
        nonlocal size
        if block:
            for p, s, e in repeated_spans([b[2] for b in block], np.array([b[0] for b in block])):
                out.extend((block[p][0], at + s, at + e) for at in block[p][1])
        columns = list(zip(*out)) or [(), (), ()]
        block.clear()
        out.clear()
        size = 0
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=["doc_id", "start", "end"])

    for batch in batches:
        for doc, at, value, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if before is None or value != before[0]:
                if len(block) - group == 1:  # one piece alone can't match another
                    size -= len(block.pop()[2])
                if size >= BLOCK_BYTES:
                    yield flush()
                group = len(block)
            if before == (value, piece):
                if doc > owner:  # a smaller document holds the whole piece
                    out.append((doc, at, at + len(piece)))
                else:
                    block[-1][1].append(at)
                continue
            before, owner = (value, piece), doc
            block.append((doc, [at], piece))
            size += len(piece)
    yield flush()


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, copy, starts, ends in zip(*batch.columns):
            data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if copy.as_py() and len(data) >= LENGTH:
                change[0] = 1
            elif starts.is_valid:
                np.add.at(change, starts.values.to_numpy(), 1)
                np.subtract.at(change, ends.values.to_numpy(), 1)
            gone = np.cumsum(change)[:-1] > 0
            n_spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            rows.append((doc.as_py(), len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
        kinds = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   crowd_bytes: int = CROWD_BYTES) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, its UTF-8 bytes
    without any that lie in a string of 50 bytes which also starts in a document with a smaller
    id. ``kept`` may end or begin within a character.

    Ids are unique whole numbers; rows with a null id are left out. A null text is empty. Equal
    texts are searched once: all but the first go whole, unless they are shorter than 50 bytes.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(text, F.lit("")).alias("text")).where("doc_id is not null")
    digest = F.unhex(F.md5("text"))
    firsts = docs.groupBy(digest.alias("digest")).agg(F.min("doc_id").alias("doc_id"))
    distinct = docs.join(firsts.select("doc_id"), "doc_id")
    lists = shared_hashes(distinct, crowd_bytes)
    spans = (_pieces(docs.join(lists, "doc_id")).repartition("hash")
             .sortWithinPartitions("hash", "piece", "doc_id")
             .select("doc_id", "at", "hash", "piece")
             .mapInArrow(_match, "doc_id long, start long, end long")
             .union(_match_strings(_strings(
                 docs.join(lists.where(F.size("crowded") > 0), "doc_id"))))
             .groupBy("doc_id").agg(F.collect_list("start").alias("starts"),
                                   F.collect_list("end").alias("ends")))
    marked = (docs.join(firsts.select("doc_id", F.lit(False).alias("copy")), "doc_id", "left")
              .join(spans, "doc_id", "left"))
    return marked.select("doc_id", "text", F.coalesce("copy", F.lit(True)).alias("copy"),
                         "starts", "ends").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document of the corpus: bytes before, bytes and spans removed, the rest's digest."""
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
