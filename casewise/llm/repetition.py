"""Find stretches of words that repeat with a period, and cut them down to their first period.

A suffix automaton holds all stretches of a text's words; its suffix links form a tree in which
the path from a word's state to the root stands for all stretches ending at that word. The words
are then appended one after the other: each one's path is accessed as in a link-cut tree, which
recolours it with the new end. A segment of the path that still had one colour holds stretches
last seen at that older end. Where the longest of them is at least as long as the distance of
both ends, old and new place touch or overlap: that is a square, and it is extended to its run.

A run of at least ``least`` words repeats at least half of them, so only words inside repeated
stretches of that length can lie in one. All others are set aside first, which leaves most texts
without any work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest words of a run.
LEAST_WORDS = 12
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of a word sequence: per state its suffix link and its longest
    stretch, and per word the state of everything up to it. State 0 is the empty stretch."""
    links, longest, follow, ends = [-1], [0], [{}], []
    last = 0
    for word in words:
        state = len(links)
        links.append(0)
        longest.append(longest[last] + 1)
        follow.append({})
        p = last
        while p >= 0 and word not in follow[p]:
            follow[p][word] = state
            p = links[p]
        if p >= 0:
            q = follow[p][word]
            if longest[q] != longest[p] + 1:
                twin = len(links)
                links.append(links[q])
                longest.append(longest[p] + 1)
                follow.append(follow[q].copy())
                links[q] = twin
                while p >= 0 and follow[p].get(word) == q:
                    follow[p][word] = twin
                    p = links[p]
                q = twin
            links[state] = q
        ends.append(state)
        last = state
    return links, longest, ends


class LastEnds:
    """The tree's states, coloured with the last word that each one's stretches ended at.

    States of one colour that lie on one path form a splay tree ordered by depth; its colour is
    kept at its top. Appending ``n`` words recolours O(n log n) segments in total.
    """

    def __init__(self, links: list[int]) -> None:
        self.up = [max(link, 0) for link in links]
        self.left = [0] * len(links)
        self.right = [0] * len(links)
        self.colour = [-1] * len(links)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if g:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        up[p] = x
        up[x] = g

    def _splay(self, x: int) -> None:
        up, left, right, rotate = self.up, self.left, self.right, self._rotate
        top = x
        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                break
            g = up[p]
            top = p
            if g and (left[g] == p or right[g] == p):
                top = g
                rotate(p if (left[g] == p) == (left[p] == x) else x)
            rotate(x)
        self.colour[x] = self.colour[top]

    def append(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Colour the path from ``state`` to the root with ``end``. Yields each older segment on
        it: its colour and its deepest state."""
        up, right, colour = self.up, self.right, self.colour
        below, x = 0, state
        while x:
            self._splay(x)
            old = colour[x]
            if old >= 0:
                yield old, x
            if right[x]:
                colour[right[x]] = old
            right[x] = below
            below, x = x, up[x]
        self._splay(state)
        colour[state] = end


def runs_of(words: list[int], least: int = LEAST_WORDS) -> list[Run]:
    """All runs (start, length, period) of a word sequence, by start and period."""
    links, longest, ends = suffix_tree(words)
    tree = LastEnds(links)
    n, found, reached = len(words), {}, {}
    for i, state in enumerate(ends):
        for old, deepest in tree.append(state, i):
            period, size = i - old, longest[deepest]
            if size < period or i < reached.get(period, 0):
                continue
            start, stop = old - size + 1, i + 1
            while stop < n and words[stop] == words[stop - period]:
                stop += 1
            reached[period] = stop
            if stop - start >= least:
                key = start, stop
                found[key] = min(period, found.get(key, period))
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def repeated_stretches(words: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Where words lie in stretches of ``size`` words that occur twice: starts and stops."""
    grams = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for j in range(size):
        grams = (grams + words[j:j + len(grams)]) * _FACTOR
        grams ^= grams >> np.uint64(29)
    order = np.argsort(grams)
    ordered = grams[order]
    same = ordered[1:] == ordered[:-1]
    if not same.any():
        return []
    change = np.zeros(len(words) + 1, dtype=np.int64)
    twice = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    change[twice] += 1
    change[twice + size] -= 1
    inside = np.concatenate(([0], np.cumsum(change) > 0)).astype(np.int8)
    edges = np.diff(inside)
    return list(zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()))


def find_runs(words: list[bytes], least: int = LEAST_WORDS) -> list[Run]:
    """All runs of a text's words: longest stretches of ``least`` words or more that repeat
    with a period of at most half their length."""
    if len(words) < least:
        return []
    first: dict[bytes, int] = {}
    numbers = np.fromiter(map(first.setdefault, words, count()), dtype=np.uint64,
                          count=len(words))
    found = []
    for start, stop in repeated_stretches(numbers, (least + 1) // 2):
        if stop - start >= least:
            found += [(start + s, length, period)
                      for s, length, period in runs_of(numbers[start:stop].tolist(), least)]
    return found


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


def collapse_repetition(docs: DataFrame, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``runs`` (an array of ``start``, ``length`` and ``period``, in
    words, by start and period) and ``collapsed``, the words that stay, joined by one space.

    Words are separated by space and ``\\t`` to ``\\r`` and compared exactly. Null, empty and
    blank texts have no runs and collapse to an empty text. Repeated rows each give a row.
    Every text is handled alone, so one task needs memory for its longest text only: about 0.5 KB
    for each word that lies in a repeated stretch.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for value in batch.column(1):
                words = (value.as_py() or "").encode().split()
                found = find_runs(words)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(collapse(words, found)).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, pa.list_(run)), pa.array(texts, pa.string())],
                names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        collapsed, "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
                   "collapsed string")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document of ``collapse_repetition``: the number of runs, the longest one (the first
    of equal length; nulls where there is none) and digests of all runs and of what stays."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("negated"), r["start"].alias("start"),
        r["period"].alias("period"))))
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","),
        r["period"].cast("string"), F.lit("\n"))))
    return (collapse_repetition(docs)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    longest.alias("longest"), F.sha2(lines, 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", F.col("longest.start").alias("start"),
                    (-F.col("longest.negated")).alias("length"),
                    F.col("longest.period").alias("period"),
                    F.expr("-1000 * longest.negated div longest.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
