"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts of up to ``DEPTH`` preceding bytes.
A byte's code length in a context follows from the frozen counts; a byte that
the context never saw costs the escape and is coded in the next shorter one.
The language that codes a text in the fewest bits wins.

The trees of all languages share their nodes.  Code lengths are tabled once
per node, byte and language, so a text is scored by a few vectorised look-ups
per byte.  Texts are lower-cased before they are counted or scored.

Defined cases: a text that is null or has no letter is ``und`` with score 0.
With no labelled texts at all, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEPTH = 4
#: A context gets a node when it was seen so often in the fitted texts.
LEAST_SEEN = 100
#: The fitted sample: so many texts of each language, of at most so many characters.
SAMPLE_TEXTS = 300
SAMPLE_CHARS = 50_000
#: Texts that a task holds as Python strings at a time.
ROWS_AT_ONCE = 512
UNKNOWN = "und"
#: The score counts at most so many bytes of evidence.
EVIDENCE_BYTES = 100
_START = b"\n" * DEPTH


class LanguageModel(NamedTuple):
    languages: list[str]
    symbols: np.ndarray  # per byte
    children: np.ndarray  # flat: node * number of symbols + symbol
    bits: np.ndarray  # same rows, one column per language


def _prepared(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, each after a fixed start, and the texts' bounds."""
    parts = [x for t in texts for x in (_START, t.lower().encode("utf-8", "replace"))]
    bounds = np.cumsum([0, *map(len, parts)])[1:]
    return np.frombuffer(b"".join(parts), np.uint8), bounds


def fit(samples: dict[str, list[str]]) -> LanguageModel:
    """Freeze the statistics of some texts of each language."""
    languages = sorted(samples)
    coded = {name: _prepared(samples[name]) for name in languages}
    used = np.zeros(256, bool)
    for data, _ in coded.values():
        used[data] = True
    symbols = np.where(used, np.cumsum(used), 0).astype(np.int64)  # 0: never seen
    width = int(used.sum()) + 1

    nodes = [np.zeros(len(coded[name][0]), np.int64) for name in languages]
    inside = []
    for data, bounds in coded.values():
        mask = np.ones(len(data), bool)
        for k in range(DEPTH):
            mask[np.r_[0, bounds[1::2][:-1]] + k] = False
        inside.append(mask)
    children, tables, parent_bits = {}, [], {}
    level, n_nodes = [m.copy() for m in inside], 1
    bits = np.full((1, width, len(languages)), 8.0)
    for depth in range(DEPTH + 1):
        low, high = (0, 1) if depth == 0 else (tables[-1], n_nodes)
        counts = np.zeros((high - low, width, len(languages)))
        for j, (data, _) in enumerate(coded.values()):
            at = np.flatnonzero(level[j])
            key = (nodes[j][at] - low) * width + symbols[data[at]]
            counts[:, :, j] = np.bincount(key, minlength=counts.shape[0] * width).reshape(-1, width)
        total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        shorter = bits[[0] * len(counts)] if depth == 0 else bits[[parent_bits[n] for n in range(low, high)]]
        with np.errstate(divide="ignore", invalid="ignore"):
            own = np.where(counts > 0, np.log2((total + kinds) / counts), np.log2((total + kinds) / kinds) + shorter)
        own = np.where(total > 0, own, shorter)
        bits = own if depth == 0 else np.concatenate([bits, own])
        tables.append(high)
        if depth == DEPTH:
            break
        seen = np.zeros((high - low) * width, np.int64)
        keys = []
        for j, (data, _) in enumerate(coded.values()):
            at = np.flatnonzero(level[j])
            key = (nodes[j][at] - low) * width + symbols[data[at - depth - 1]]
            keys.append((at, key))
            seen += np.bincount(key, minlength=len(seen))
        made = np.flatnonzero(seen >= LEAST_SEEN)
        number = np.zeros(len(seen), np.int64)
        number[made] = n_nodes + np.arange(len(made))
        for k in made:
            children[(low + k // width, int(k % width))] = int(number[k])
            parent_bits[int(number[k])] = int(low + k // width)
        for j, (at, key) in enumerate(keys):
            deeper = number[key]
            level[j] = np.zeros_like(level[j])
            level[j][at[deeper > 0]] = True
            nodes[j][at] = deeper
        n_nodes += len(made)
    # Twice as many states: one that found no deeper node stays where it is.
    table = np.repeat(np.arange(n_nodes, dtype=np.int32) + n_nodes, width)
    table = np.concatenate([table, table]).reshape(2 * n_nodes, width)
    for (node, symbol), child in children.items():
        table[node, symbol] = child
    bits = np.concatenate([bits, bits]).reshape(2 * n_nodes * width, -1).astype(np.float32)
    return LanguageModel(languages, symbols.astype(np.int32), table.ravel() * np.int32(width), bits)


def _bits(data: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Bits per language of each byte but the first ``DEPTH``, which are only context."""
    symbols = model.symbols[data]
    state = np.zeros(len(data) - DEPTH, np.int32)
    for k in range(1, DEPTH + 1):
        state = model.children[state + symbols[DEPTH - k : len(data) - k]]
    return model.bits[state + symbols[DEPTH:]]


def code_lengths(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Bits that each language needs for each text."""
    data, bounds = _prepared(texts)
    bits = _bits(data, model)
    edges = np.r_[bounds[:-1] - DEPTH]
    bits = np.concatenate([bits, np.zeros((1, bits.shape[1]), np.float32)])
    sums = np.add.reduceat(bits, edges, axis=0, dtype=np.float64)[::2]
    sums[np.diff(bounds)[::2] == 0] = 0
    return sums


def long_code_lengths(text: str, model: LanguageModel, most: int) -> np.ndarray:
    """The same for one text of any length, in slices that overlap by the context."""
    data, _ = _prepared([text])
    return sum(_bits(data[k : k + DEPTH + most], model).sum(0, dtype=np.float64) for k in range(0, len(data) - DEPTH, most))


def identify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The language of each text and a score from 0 to 1."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    rows = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model.languages else []
    most = max(1, (1 << 20) // max(1, len(model.languages)))
    while rows:
        held, end = 0, 0
        while end < len(rows) and (not end or held + len(texts[rows[end]]) <= most):
            held += len(texts[rows[end]])
            end += 1
        part, rows = rows[:end], rows[end:]
        bits = code_lengths([texts[i] for i in part], model) if held <= most else long_code_lengths(texts[part[0]], model, most)[None]
        size = np.array([len(texts[i]) for i in part])
        more = (bits - bits.min(1, keepdims=True)) * np.minimum(1, EVIDENCE_BYTES / size)[:, None]
        scores[part] = 1 / np.exp2(-more).sum(1)
        for i, best in zip(part, bits.argmin(1), strict=True):
            names[i] = model.languages[best]
    return names, scores


def _identified(column: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """``identify`` for a column, of which only some rows are Python strings at a time."""
    names, scores = [], [np.zeros(0)]
    for first in range(0, len(column), ROWS_AT_ONCE):
        found, score = identify(column.slice(first, ROWS_AT_ONCE).to_pylist(), model)
        names += found
        scores.append(score)
    return names, np.concatenate(scores)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of rows with ``text`` and ``lang``.

    Per language about ``SAMPLE_TEXTS`` different texts, picked by their hash.
    Copies of a text count once.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        f"text is not null and lang is not null and length(text) <= {SAMPLE_CHARS}"
    )
    labelled = labelled.withColumn("hash", F.xxhash64("text"))
    counts = labelled.select("lang", "hash").distinct().groupBy("lang").count().withColumnRenamed("lang", "name")
    place = F.pmod("hash", F.lit(1 << 30)) / float(1 << 30)
    # One row for each language, of which the model holds a column anyway.
    picked = labelled.join(F.broadcast(counts), F.col("lang") == F.col("name")).where(place * F.col("count") < SAMPLE_TEXTS)
    rows = picked.groupBy("lang", "hash").agg(F.min("text").alias("text")).select("lang", "text").collect()
    samples: dict[str, list[str]] = {}
    for lang, text in sorted(rows):
        samples.setdefault(lang, []).append(text)
    return fit(samples) if samples else LanguageModel([], np.zeros(0), np.zeros(0), np.zeros(0))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from ``text`` alone.

    Columns that already have these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))
    names = [*docs.columns, "lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = _identified(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores)], names=names)

    schema = StructType([*docs.schema]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, schema)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without those that are ``und``.

    The score doesn't matter: a clean text of a few words can fit several languages equally well.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, _ = _identified(batch.column("text"), shared.value)
            yield batch.filter(pa.array([name != UNKNOWN for name in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
