"""Extract the article of web pages by comparing each page with the nearest ones of its host.

What a page's markup names as menu, footer, form, advert and so on goes first (``html_lines``).
Of the other lines, those that the markup doesn't place in an article may still belong to the
host's template. Pages are sorted by URL path within their host, and these lines are aligned with
those of the pages before and after by their longest common subsequence. Shared lines are template
text and are deleted. Of both neighbours the one that shares less counts, since the other may be a
copy of the same article.

Only hashes of doubtful lines are shuffled, and pages whose lines are all sure take no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.html_lines import article_lines
from casewise.operators.numbering import number_rows
from casewise.session import reliable_checkpoint

#: Longest table of line pairs (in bits) that an alignment keeps in memory.
TABLE_BITS = 1 << 28


def _rows(a: Sequence[int], b: Sequence[int]) -> Iterator[int]:
    """For each line of ``a``, the common lengths of the text up to it with all starts of ``b``:
    bit ``j`` is 0 where the length grows with line ``j``."""
    places: dict[int, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    every = (1 << len(b)) - 1
    row = every
    for line in a:
        common = row & places.get(line, 0)
        row = (row + common | row - common) & every
        yield row


def _lengths(a: Sequence[int], b: Sequence[int]) -> np.ndarray:
    """The longest common subsequence of ``a`` with each start of ``b``."""
    row = (1 << len(b)) - 1
    for row in _rows(a, b):
        pass
    bits = np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), dtype=np.uint8)
    grown = 1 - np.unpackbits(bits, bitorder="little")[:len(b)].astype(np.int64)
    return np.concatenate(([0], np.cumsum(grown)))


def shared_lines(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """The places in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    found, waiting = [], [(a, b, 0)]
    while waiting:
        a, b, first = waiting.pop()
        start = 0
        while start < min(len(a), len(b)) and a[start] == b[start]:
            start += 1
        found += range(first, first + start)
        a, b, first = a[start:], b[start:], first + start
        if not a or not b:
            continue
        if len(a) == 1:
            found += [first] if a[0] in b else []
        elif len(a) * len(b) > TABLE_BITS:
            half = len(a) // 2
            ahead = _lengths(a[:half], b)
            behind = _lengths(a[:half - 1:-1], b[::-1])[::-1]
            cut = int(np.argmax(ahead + behind))
            waiting += [(a[:half], b[:cut], first), (a[half:], b[cut:], first + half)]
        else:
            rows = [(1 << len(b)) - 1, *_rows(a, b)]
            j = len(b) - 1
            for i in range(len(a), 0, -1):
                # Lines of b that don't lengthen what is common up to line i are not its end.
                while j >= 0 and rows[i] >> j & 1:
                    j -= 1
                if j < 0:
                    break
                if rows[i - 1] >> j & 1:
                    found.append(first + i - 1)
                    j -= 1
    return sorted(found)


def template_lines(lines: Sequence[int], neighbours: Sequence[Sequence[int] | None]) -> list[int]:
    """The places of the lines shared with the neighbour that shares the fewest; none without
    neighbours, or where no line would be left."""
    shared = min((shared_lines(lines, other) for other in neighbours if other is not None),
                 key=len, default=[])
    return shared if len(shared) < len(lines) else []


def _place(url: str | None) -> tuple[str | None, str | None]:
    """A URL's host and path; nulls where it names no host."""
    try:
        parts = urlsplit(url or "")
        return (parts.netloc.lower(), parts.path) if parts.netloc else (None, None)
    except ValueError:
        return None, None


def _line_hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little",
                          signed=True)


def doubtful_lines(pages: DataFrame) -> DataFrame:
    """``url``, ``page``, ``host``, ``path`` and ``lines`` (hashes of the doubtful ones) of each page
    that has any and whose URL names a host."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, hosts, paths, lines = [], [], [], []
            for i, (url, html) in enumerate(zip(batch.column(0), batch.column(2))):
                host, path = _place(url.as_py())
                found = [_line_hash(x.text) for x in article_lines(html.as_py()) if x.doubtful] \
                    if host is not None else []
                if found:
                    kept.append(i)
                    hosts.append(host)
                    paths.append(path)
                    lines.append(found)
            chosen = pa.array(kept, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(chosen), batch.column(1).take(chosen),
                 pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                 pa.array(lines, pa.list_(pa.int64()))],
                names=["url", "page", "host", "path", "lines"])

    return pages.select("url", "page", "html").mapInArrow(
        read, "url string, page long, host string, path string, lines array<long>")


def find_templates(pages: DataFrame) -> DataFrame:
    """``url``, ``page`` and ``template``: which of the page's doubtful lines to delete, for pages
    with any. Pages of a host with equal doubtful lines count as one, at the first of their paths, so
    that copies have other pages as neighbours."""
    lines = reliable_checkpoint(doubtful_lines(pages).withColumn("same", F.xxhash64("lines")))
    distinct = lines.groupBy("host", "same").agg(F.min("path").alias("path"),
                                                 F.first("lines").alias("lines"))
    rows = number_rows(distinct.select("host", "path", "same", "lines"), ["host", "path", "same"])
    rows = rows.select("row", "host", "same", "lines")

    def neighbours(step: int, name: str) -> DataFrame:
        return rows.select((F.col("row") - step).alias("row"), F.col("host").alias(f"{name}_host"),
                           F.col("lines").alias(name))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [template_lines(lines.as_py(), (before.as_py(), after.as_py()))
                     for lines, before, after in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found, pa.list_(pa.int32()))],
                names=["host", "same", "template"])

    both = rows.join(neighbours(-1, "before"), "row", "left").join(
        neighbours(1, "after"), "row", "left")
    templates = both.select(
        "host", "same", "lines", *[F.when(F.col(f"{name}_host") == F.col("host"), F.col(name))
                                   .alias(name) for name in ("before", "after")]).mapInArrow(
        compare, "host string, same long, template array<int>").where("size(template) > 0")
    return (lines.select("url", "page", "host", "same").distinct()
            .join(templates, ["host", "same"]).select("url", "page", "template"))


def extract_articles(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                     html: str = "html") -> DataFrame:
    """Per page: ``page_id``, ``url`` and ``text``, the article's blocks joined by ``\\n``.

    Null and empty pages, and pages without article text, give an empty text. Pages whose URL is
    null or names no host have no neighbours and keep their doubtful lines, as do pages whose
    neighbours hold all of them. Repeated rows each give a row.
    """
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                         F.xxhash64(html).alias("page"), F.col(html).alias("html"))
    templates = reliable_checkpoint(find_templates(pages))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, template in zip(batch.column(2), batch.column(3)):
                lines = article_lines(html.as_py())
                if template.is_valid:
                    doubtful = [i for i, line in enumerate(lines) if line.doubtful]
                    deleted = {doubtful[i] for i in template.as_py()}
                    lines = [line for i, line in enumerate(lines) if i not in deleted]
                texts.append("\n".join(line.text for line in lines))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    if templates.isEmpty():
        pages = pages.withColumn("template", F.lit(None).cast("array<int>"))
    else:
        pages = pages.join(templates, ["url", "page"], "left")
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html", "template").mapInArrow(
        read, f"page_id {kind}, url string, text string")


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every page of the ``pages`` table, with its number of characters."""
    return extract_articles(spark.read.parquet(f"{tables}/pages.parquet")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
