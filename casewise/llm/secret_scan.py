"""Find credentials in whole texts: fixed patterns, and a small network for what they miss.

The patterns find assignments to secret-like names, cloud access keys and long hex strings.
Every other long token with a digit is a candidate: a character convolutional network reads it
with its surroundings and adds the ones that look like secrets in context. The network is
trained here on labelled findings; its probabilities are calibrated and its threshold is the
highest that keeps the wanted recall, both on findings held out from training.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.session import write_and_read

#: Kinds in the order in which spans that start together are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # the same runs as all [0-9a-f]+ of 16 or more
KINDS = ("assign", "access", "hex", "learned")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=@:-]{12,}")

CONTEXT = 24  # characters on either side of a candidate that the network sees
WIDTH = 96  # characters of input; longer candidates show their first and last characters
RECALL = 0.98
#: Findings of each label with which training starts, on the driver. All others are learned from
#: in tasks.
FIRST_FINDINGS = 3000
TASK_FINDINGS = 20_000

Span = tuple[int, int, int]  # start, end, index into KINDS


def base_spans(text: str) -> list[Span]:
    """Matches of the three patterns, leftmost and without overlap within each kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)
              if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def candidate_spans(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Long tokens with a digit that no known span touches."""
    out, k, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        if not any(c.isdigit() for c in m[0]):
            continue
        while k < len(known) and known[k][0] < m.end():
            reach = max(reach, known[k][1])
            k += 1
        if reach <= m.start():
            out.append(m.span())
    return out


def window(text: str, start: int, end: int) -> bytes:
    """The candidate in its surroundings, as ``WIDTH`` characters; others than ASCII are 1."""
    body = text[start:end]
    room = WIDTH - 2 * CONTEXT
    if len(body) > room:
        body = body[:room // 2] + body[-(room - room // 2):]
    seen = (text[max(0, start - CONTEXT):start].rjust(CONTEXT, "\0") + body
            + text[end:end + CONTEXT])
    return seen.encode("ascii", "replace").replace(b"?", b"\1").ljust(WIDTH, b"\0")


class SecretNet(NamedTuple):
    """Character embedding, one convolution with max pooling, and a calibrated logistic unit."""
    embed: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    shift: float
    scale: float
    threshold: float


_EMBED, _FILTERS, _SPAN = 8, 24, 5


def _columns(embed: np.ndarray, chars: np.ndarray) -> np.ndarray:
    x = embed[chars]
    n = chars.shape[1] - _SPAN + 1
    return np.concatenate([x[:, j:n + j] for j in range(_SPAN)], axis=2)


def _raw(net: SecretNet, chars: np.ndarray) -> np.ndarray:
    hidden = _columns(net.embed, chars) @ net.kernel + net.bias
    return np.maximum(hidden.max(axis=1), 0) @ net.out


def probability(net: SecretNet, windows: list[bytes]) -> np.ndarray:
    """The calibrated probability that each window shows a secret."""
    out = np.zeros(len(windows))
    for i in range(0, len(windows), 512):
        chars = np.frombuffer(b"".join(windows[i:i + 512]), dtype=np.uint8).reshape(-1, WIDTH)
        out[i:i + 512] = 1 / (1 + np.exp(-(net.scale * _raw(net, chars) + net.shift)))
    return out


def _descend(weights: list[np.ndarray], chars: np.ndarray, secret: np.ndarray,
             rows: np.ndarray, epochs: int, rng: np.random.Generator, rate: float = 0.01) -> None:
    """Fit ``weights`` in place to the chosen rows, in batches of 64 (Adam)."""
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        rng.shuffle(rows)
        for i in range(0, len(rows), 64):
            batch = rows[i:i + 64]
            embed, kernel, bias, out, shift = weights
            seen = _columns(embed, chars[batch])
            hidden = seen @ kernel + bias
            where = hidden.argmax(axis=1)
            pooled = np.take_along_axis(hidden, where[:, None], 1)[:, 0]
            active = np.maximum(pooled, 0)
            error = (1 / (1 + np.exp(-(active @ out + shift))) - secret[batch]) / len(batch)
            back = (error[:, None] * out) * (pooled > 0)
            parts = seen[np.arange(len(batch))[:, None], where]  # batch x filters x inputs
            to_embed = (back[:, :, None] * kernel.T).reshape(len(batch), _FILTERS, _SPAN, _EMBED)
            used = chars[batch][np.arange(len(batch))[:, None, None],
                                where[:, :, None] + np.arange(_SPAN)]
            embed_slope = np.zeros_like(embed)
            np.add.at(embed_slope, used, to_embed)
            slopes = [embed_slope, np.einsum("bf,bfi->if", back, parts), back.sum(axis=0),
                      active.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def _uncalibrated(weights: list[np.ndarray]) -> SecretNet:
    return SecretNet(*weights[:4], float(weights[4][0]), 1.0, 0.5)


def _calibrated(net: SecretNet, raw: np.ndarray, truth: np.ndarray, times: np.ndarray,
                recall: float) -> SecretNet:
    """Set scale, shift and threshold from held-out outputs, each seen ``times`` times."""
    # A logistic fit of the labels on the raw output, with soft targets so that a perfect
    # separation stays finite.
    secrets, others = times[truth == 1].sum(), times[truth == 0].sum()
    target = np.where(truth == 1, (secrets + 1) / (secrets + 2), 1 / (others + 2))
    x = np.stack([raw, np.ones_like(raw)], axis=1).astype(float)
    line = np.array([1.0, net.shift])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * ((p * (1 - p) + 1e-6) * times)[:, None]).T @ x + 1e-6 * np.eye(2)
        line -= np.clip(np.linalg.solve(curve, x.T @ ((p - target) * times)), -2, 2)
    net = net._replace(scale=float(line[0]), shift=float(line[1]))
    found = 1 / (1 + np.exp(-(net.scale * raw[truth == 1] + net.shift)))
    order = np.argsort(found)
    missed = np.cumsum(times[truth == 1][order])
    return net._replace(threshold=float(
        found[order][np.searchsorted(missed, int((1 - recall) * secrets), side="right")]))


def _holdout_step(secrets: int, recall: float) -> int:
    """One finding in so many is held out: five, or fewer where that leaves too few secrets to
    tell which share of them is found."""
    enough = round(1 / max(1 - recall, 1e-3))  # secrets of which one may be missed
    return min(5, max(2, secrets // enough))


def _start(windows: list[bytes], secret: np.ndarray, held: np.ndarray, epochs: int, seed: int
           ) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights fitted to the findings that aren't held out, and all findings as characters."""
    rng = np.random.default_rng(seed)
    chars = np.frombuffer(b"".join(windows), dtype=np.uint8).reshape(-1, WIDTH)
    weights = [rng.normal(0, 0.3, (256, _EMBED)), rng.normal(0, 0.15, (_SPAN * _EMBED, _FILTERS)),
               np.zeros(_FILTERS), rng.normal(0, 0.3, _FILTERS), np.zeros(1)]
    weights = [w.astype(np.float32) for w in weights]
    _descend(weights, chars, secret, np.flatnonzero(~held), epochs, rng)
    return weights, chars


def train(windows: list[bytes], secret: np.ndarray, recall: float = RECALL, epochs: int = 6,
          seed: int = 3) -> SecretNet | None:
    """Train on labelled windows; None where one of the labels is missing.

    Every fifth finding of each label is held out to calibrate the probabilities (a logistic
    fit) and to set the threshold: the highest at which ``recall`` of the held-out secrets are
    found. Where that leaves too few secrets to tell, up to every second finding is held out.
    """
    secret = np.asarray(secret, dtype=np.float32)
    step = _holdout_step(int(secret.sum()), recall)
    held = np.zeros(len(secret), dtype=bool)
    for label in (0, 1):
        held[np.flatnonzero(secret == label)[::step]] = True
    if any(len(set(secret[part])) < 2 for part in (held, ~held)):
        return None
    weights, chars = _start(windows, secret, held, epochs, seed)
    net = _uncalibrated(weights)
    return _calibrated(net, _raw(net, chars[held]), secret[held], np.ones(held.sum()), recall)


def labelled_findings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Findings to learn from where no reviewed ones exist: what the patterns match counts as
    secret, every other candidate doesn't. Columns ``window`` and ``secret``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, secret = [], []
            for content in batch.column(0):
                content = content.as_py() or ""
                known = base_spans(content)
                others = candidate_spans(content, known)
                windows += [window(content, s, e) for s, e, _ in known]
                windows += [window(content, s, e) for s, e in others]
                secret += [1] * len(known) + [0] * len(others)
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows, pa.binary()), pa.array(secret, pa.int32())],
                names=["window", "secret"])

    return docs.select(text).mapInArrow(find, "window binary, secret int")


def train_on(findings: DataFrame, first: int = FIRST_FINDINGS, seed: int = 3) -> SecretNet | None:
    """Train on all distinct findings.

    Up to ``first`` of each label are learned from on the driver. Where there are more, the weights
    fitted to these only start the training: tasks go on from them, each over its share of all
    findings, and the weights are averaged. Only weights and counts of held-out outputs, rounded to
    thousandths, come back to the driver.
    """
    mixed, parts = F.xxhash64("window"), F.xxhash64("window", F.lit(seed))
    findings = write_and_read(findings.select("window", "secret").distinct(), "findings")
    sizes = {r["secret"]: r["count"] for r in findings.groupBy("secret").count().collect()}
    step = _holdout_step(sizes.get(1, 0), RECALL)
    findings = findings.withColumn("held", F.pmod(parts, F.lit(step)) == 0)
    chosen = [findings.where(F.col("secret") == label).orderBy(mixed, "window").limit(first)
              for label in (0, 1)]
    rows = chosen[0].union(chosen[1]).orderBy(mixed, "window").collect()
    windows, secret = [bytes(r["window"]) for r in rows], np.array([r["secret"] for r in rows])
    if len(sizes) < 2 or max(sizes.values()) <= first:
        return train(windows, secret)

    start, _ = _start(windows, secret.astype(np.float32), np.array([r["held"] for r in rows]),
                      6, seed)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n = [w.copy() for w in start], 0
        for batch in batches:
            chars = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint8)
            labels = batch.column(1).to_numpy().astype(np.float32)
            _descend(weights, chars.reshape(-1, WIDTH), labels, np.arange(len(labels)), 1,
                     np.random.default_rng(seed), rate=0.001)
            n += len(labels)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array([float(n)]), pa.array([np.concatenate([w.ravel() for w in weights])
                                                 .astype(float).tolist()])], names=["n", "weights"])

    tasks = -(-sum(sizes.values()) // TASK_FINDINGS)
    learned = (findings.where(~F.col("held")).select("window", "secret").repartition(tasks, "window")
               .mapInArrow(learn, "n double, weights array<double>")
               .select("n", F.posexplode("weights").alias("place", "weight"))
               .groupBy("place").agg((F.sum(F.col("n") * F.col("weight")) / F.sum("n")).alias("mean"))
               .orderBy("place").collect())
    flat, weights = np.array([r["mean"] for r in learned], dtype=np.float32), []
    for w in start:
        weights.append(flat[:w.size].reshape(w.shape))
        flat = flat[w.size:]
    net = _uncalibrated(weights)

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chars = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint8)
            chars = chars.reshape(-1, WIDTH)
            raw = [_raw(net, chars[i:i + 512]) for i in range(0, len(chars), 512)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*raw, []]).round(3).astype(float)), batch.column(1)],
                names=["raw", "secret"])

    seen = (findings.where("held").select("window", "secret")
            .mapInArrow(outputs, "raw double, secret int").groupBy("raw", "secret").count()
            .orderBy("raw", "secret").collect())
    raw, truth, times = (np.array([r[i] for r in seen], dtype=float) for i in range(3))
    return _calibrated(net, raw, truth, times, RECALL) if len(set(truth)) == 2 else None


def scan(docs: DataFrame, net: SecretNet | None, doc_id: str = "doc_id", text: str = "text"
         ) -> DataFrame:
    """``doc_id`` and ``found``: the spans of each whole text, an array of ``kind``, ``start``
    and ``end`` (characters, end exclusive), by start and kind.

    Null and empty texts have none. Without a network only the patterns are used.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, asked, windows = [], [], []
            for i, content in enumerate(batch.column(1)):
                content = content.as_py() or ""
                spans.append(base_spans(content))
                if net is not None:
                    for s, e in candidate_spans(content, spans[-1]):
                        asked.append((i, s, e))
                        windows.append(window(content, s, e))
            if windows:
                for (i, s, e), p in zip(asked, probability(net, windows)):
                    if p >= net.threshold:
                        spans[i].append((s, e, 3))
            found = [[{"kind": KINDS[k], "start": s, "end": e}
                      for s, e, k in sorted(row, key=lambda x: (x[0], x[2]))] for row in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(item))], names=["doc_id", "found"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        scanned, f"doc_id {kind}, found array<struct<kind: string, start: bigint, end: bigint>>")


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document of the corpus: how many secrets of each kind, and where they are."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = scan(docs, train_on(labelled_findings(docs)))

    def of(kind):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")

    base = F.filter("found", lambda s: s.kind != "learned")

    def joined(spans):
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    *patterns, learned = [of(k).alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *patterns, F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"), learned)
