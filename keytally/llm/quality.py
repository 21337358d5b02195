"""Text quality by a byte-level convolutional network in numpy.

A text is covered from end to end by overlapping chunks of ``WIDTH`` bytes, one
every ``STEP`` bytes.  Learned filters over the chunks' embedded bytes are
max-pooled over the whole text, and the pooled values give one probability.
Beside its embedding, a byte tells whether the ``RUN`` bytes from it stood up to
``BACK`` bytes before as well, which lets filters see repeated words and lines.

Defined cases: a null or empty text has no chunk beyond padding and gets the
score of that; a short text is padded to one chunk.  Without any labelled text
all scores are 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WIDTH, STEP, FILTERS, CHANNELS = 12, 4, 32, 6
RUN, BACK = 6, 48
#: The fitted sample: about so many labelled texts, of at most so many characters.
SAMPLE_TEXTS, SAMPLE_CHARS = 3_000, 20_000
EPOCHS, BATCH_TEXTS, RATE = 6, 16, 0.004
SLICE_BYTES = 1 << 19


class Network(NamedTuple):
    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def _new(share: float) -> Network:
    rng = np.random.Generator(np.random.PCG64(3))
    draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    odds = np.log(share / (1 - share))
    return Network(
        draw(0.5, 257, CHANNELS), draw(1 / np.sqrt(WIDTH * CHANNELS / 2), WIDTH * (CHANNELS + 1), FILTERS), np.zeros(FILTERS, np.float32),
        draw(1 / np.sqrt(FILTERS), FILTERS, FILTERS), np.zeros(FILTERS, np.float32), draw(0.1, FILTERS), np.full(1, odds, np.float32),
    )


def _repeated(codes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """1 for each byte from which a run stands shortly before in the same text."""
    runs = np.repeat(np.arange(len(room), dtype=np.uint32) * np.uint32(0x9E3779B1), room)
    for k in range(RUN):
        runs[: len(codes) - k] += codes[k:].astype(np.uint32) * np.uint32(pow(0x85EBCA6B, k + 1, 1 << 32))
    out = np.zeros(len(codes), bool)
    for back in range(2, BACK + 1):
        out[back:] |= runs[back:] == runs[:-back]
    # A run that would reach beyond its text is none.
    out[(np.cumsum(room)[:, None] - np.arange(1, RUN)).ravel()] = False
    return out.astype(np.float32)


def _chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte codes and repeats of all chunks and the first chunk of each text.

    Code 256 is padding.
    """
    sizes = [len(t) for t in texts]
    counts = np.array([max(1, -(-(n - WIDTH) // STEP) + 1) for n in sizes])
    first = np.r_[0, np.cumsum(counts)[:-1]]
    room = (counts - 1) * STEP + WIDTH
    codes = np.full(int(room.sum()), 256, np.int16)
    at = np.r_[0, np.cumsum(room)[:-1]]
    for t, n, a in zip(texts, sizes, at, strict=True):
        codes[a : a + n] = np.frombuffer(t, np.uint8)
    starts = np.repeat(at - first * STEP, counts) + np.arange(counts.sum()) * STEP
    places = starts[:, None] + np.arange(WIDTH)
    return codes[places], _repeated(codes, room)[places], first


def _pooled(chunks: np.ndarray, repeats: np.ndarray, first: np.ndarray, net: Network) -> tuple[np.ndarray, np.ndarray]:
    values = net.embed[chunks].reshape(len(chunks), -1) @ net.filters[: WIDTH * CHANNELS]
    values += repeats @ net.filters[WIDTH * CHANNELS :]
    return np.maximum(np.maximum.reduceat(values, first, axis=0) + net.bias, 0), values


def _head(pooled: np.ndarray, net: Network) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled @ net.hidden + net.hidden_bias, 0)
    return 1 / (1 + np.exp(-np.clip(hidden @ net.out + net.out_bias[0], -30, 30))), hidden


def _gradient(texts: list[bytes], labels: np.ndarray, net: Network) -> Network:
    chunks, repeats, first = _chunks(texts)
    pooled, values = _pooled(chunks, repeats, first, net)
    score, hidden = _head(pooled, net)
    miss = ((score - labels) / len(labels)).astype(np.float32)
    to_hidden = np.outer(miss, net.out) * (hidden > 0)
    to_pooled = (to_hidden @ net.hidden.T) * (pooled > 0)
    # Only the chunk that gave a filter's maximum learns from it.
    ends = np.r_[first[1:], len(chunks)]
    best = np.array([a + values[a:b].argmax(0) for a, b in zip(first, ends, strict=True)])
    text, column = np.nonzero(to_pooled)
    picked, again = chunks[best[text, column]], repeats[best[text, column]]
    amount = to_pooled[text, column]
    inputs = np.concatenate([net.embed[picked].reshape(-1, WIDTH * CHANNELS), again], axis=1)
    filters = np.zeros_like(net.filters).T
    np.add.at(filters, column, inputs * amount[:, None])
    embed = np.zeros_like(net.embed)
    np.add.at(embed, picked.ravel(), (net.filters.T[column, : WIDTH * CHANNELS] * amount[:, None]).reshape(-1, CHANNELS))
    return Network(embed, filters.T, to_pooled.sum(0), pooled.T @ to_hidden, to_hidden.sum(0), hidden.T @ miss, miss.sum(keepdims=True))


def fit(texts: list[str], labels: list[float]) -> Network:
    """Train by Adam over whole texts."""
    data, labels = [t.encode("utf-8", "replace") for t in texts], np.array(labels, np.float32)
    if not len(data):
        return _new(0.5)._replace(out=np.zeros(FILTERS, np.float32))
    net = _new(float(np.clip(labels.mean(), 0.02, 0.98)))
    mean, square = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    rng, step = np.random.Generator(np.random.PCG64(4)), 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(data))
        for low in range(0, len(order), BATCH_TEXTS):
            rows, step = order[low : low + BATCH_TEXTS], step + 1
            rate = RATE * (1 - (epoch + low / len(order)) / EPOCHS) + 1e-4
            for p, g, m, s in zip(net, _gradient([data[i] for i in rows], labels[rows], net), mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def score_texts(texts: list[str | None], net: Network) -> np.ndarray:
    """The probability of each whole text to be of quality."""
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    pooled = np.empty((len(data), FILTERS), np.float32)
    low = 0
    while low < len(data):
        end, held = low, 0
        while end < len(data) and (end == low or held + len(data[end]) <= SLICE_BYTES):
            held += len(data[end])
            end += 1
        if held > SLICE_BYTES:
            # A very long text goes through in pieces, each with the bytes before and behind it that its chunks depend on.
            step, best, text = SLICE_BYTES // STEP * STEP, [], data[low]
            for k in range(0, max(1, held - WIDTH + STEP), step):
                before = min(k, BACK)
                chunks, repeats, _ = _chunks([text[k - before : k + step + WIDTH + RUN]])
                own = slice(before // STEP, (before + step) // STEP)
                best.append(_pooled(chunks[own], repeats[own], np.zeros(1, np.int64), net)[0][0])
            pooled[low] = np.max(best, axis=0)
        else:
            pooled[low:end] = _pooled(*_chunks(data[low:end]), net)[0]
        low = end
    return _head(pooled, net)[0].astype(np.float64) if len(data) else np.zeros(0)


def with_text_hash(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``text_hash`` by which :func:`fit_quality` picks texts.

    Added before labels are joined, it keeps whole texts out of that join's shuffle.
    """
    return docs.withColumn("text_hash", F.xxhash64(F.col("text").cast("string")))


def fit_quality(labelled: DataFrame) -> Network:
    """Fit on a bounded sample of rows with ``text`` and ``quality`` 0 or 1.

    Copies of a text count once, with the mean of their labels.
    """
    labelled = labelled if "text_hash" in labelled.columns else with_text_hash(labelled)
    labelled = labelled.select(F.col("text").cast("string"), F.col("quality").cast("int"), "text_hash").where(
        f"text is not null and quality in (0, 1) and length(text) <= {SAMPLE_CHARS}"
    )
    count = labelled.select("text_hash").distinct().count()
    place = F.pmod("text_hash", F.lit(1 << 30)) / float(1 << 30)
    picked = labelled.where(place * count < SAMPLE_TEXTS).groupBy("text_hash")
    rows = sorted(picked.agg(F.min("text").alias("text"), F.avg("quality").alias("quality")).select("text", "quality").collect())
    return fit([r[0] for r in rows], [r[1] for r in rows])


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """``docs`` without its text, and with ``score`` from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    docs = docs.withColumn("text", F.col("text").cast("string"))
    others = [c for c in docs.columns if c not in ("text", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score_texts(batch.column("text").to_pylist(), shared.value))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), scores], names=[*others, "score"])

    return docs.mapInArrow(run, StructType([*docs.select(*others).schema]).add("score", "double"))
