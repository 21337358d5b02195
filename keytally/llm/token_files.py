"""Token ids of whole documents in Simple-8b files.

A 64-bit word holds a 4-bit selector and 60 bits of data: as many ids as fit
in equal widths, from 60 ids of one bit to one id of 60.  Selector 0 is the
escape: its data is the place of a wider id in a list of its own.  Words start
anew every ``BLOCK_IDS`` ids, and the blocks' offsets into the words are stored,
so any block can be decoded alone and all blocks at once by array operations.

The files are Parquet tables, so Spark's writers commit them in any store and a
lost executor leaves no half file.  A row is a segment of whole documents:

* ``part``, ``segment``: its place in the order of ``doc_id``
* ``doc_ids``, ``n_tokens``: the documents and their number of ids
* ``words``, ``block_offsets``, ``escapes``: 64, 32 and 64-bit little-endian numbers

Defined cases: a null or empty text has only the end id.  Rows that repeat an
id keep all their copies, ordered by a hash of their text; null ids come first.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keytally.session import new_work_dir

BLOCK_IDS = 1024
SEGMENT_IDS = 1 << 18
CACHED_WORDS = 800_000
#: Ids per word and bits per id, by selector from 1.
PACKINGS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]

#: Signs that may end a word; tokenizers that a probe finds to cut there get the parts one by one.
TAIL = ".,;:!?#$%&*"
#: Byte-level models write these bytes as themselves and the others as the characters from 256 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + k for k, b in enumerate(sorted({*range(256)} - _SHOWN))}
#: Letters before this one have a single normal form.
_NEXT_LETTER = "\u0250"

_SCHEMA = "part int, segment int, doc_ids array<long>, n_tokens array<long>, words binary, block_offsets binary, escapes binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Simple-8b words, block offsets and escaped ids of some unsigned ids."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    blocks = -(-n // BLOCK_IDS)
    selector = np.zeros((blocks, BLOCK_IDS), np.uint8)
    for k, (count, bits) in reversed(list(enumerate(PACKINGS, 1))):
        fits = np.zeros(blocks * BLOCK_IDS, bool)
        fits[:n] = ids < np.uint64(1 << bits)
        # Whether all of the next ids fit, for twice as many each time.
        run, held = fits.reshape(blocks, BLOCK_IDS), 1
        while held < count:
            more = min(held, count - held)
            run, held = run[:, :-more] & run[:, more:], held + more
        np.copyto(selector[:, : run.shape[1]], k, where=run)
    selector = selector.ravel()
    step = np.array([1, *(c for c, _ in PACKINGS)], np.int32)[selector]
    # Walk through all blocks at once, from word to word.
    here, starts = np.arange(0, n, BLOCK_IDS), []
    stops = np.minimum(here + BLOCK_IDS, n)
    while len(here):
        starts.append(here)
        here = here + step[here]
        inside = here < stops
        here, stops = here[inside], stops[inside]
    first = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    kinds = selector[first]
    words = np.zeros(len(first), np.uint64)
    for k, (count, bits) in enumerate(PACKINGS, 1):
        own = np.flatnonzero(kinds == k)
        for j in range(count) if len(own) else ():
            words[own] |= ids[first[own] + j] << np.uint64(4 + j * bits)
    escaped = np.flatnonzero(kinds == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64) << np.uint64(4)
    words |= kinds.astype(np.uint64)
    offsets = np.searchsorted(first, np.arange(0, n, BLOCK_IDS)).astype(np.uint32)
    return words, offsets, ids[first[escaped]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """All ids of a run of whole blocks."""
    kinds = (words & np.uint64(15)).astype(np.uint8)
    counts = np.array([1, *(c for c, _ in PACKINGS)])[kinds]
    first = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    for k, (count, bits) in enumerate(PACKINGS, 1):
        own = np.flatnonzero(kinds == k)
        for j in range(count) if len(own) else ():
            ids[first[own] + j] = (words[own] >> np.uint64(4 + j * bits)) & np.uint64((1 << bits) - 1)
    own = kinds == 0
    ids[first[own]] = escapes[(words[own] >> np.uint64(4)).astype(np.int64)]
    return ids


class TextEncoder(dict):
    """Ids of texts by a tokenizer file, as little-endian unsigned 32-bit numbers.

    Tokenizers that treat the words between white space apart, as one probe
    each tells, get every different word once; the mapping keeps the results.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        same = lambda *texts: len({tuple(self._ids(t)) for t in texts}) == 1
        joined = self._ids("one") + self._ids("two's") + self._ids("9,")
        self.by_word = self._ids("one two's\n\t 9, ") == joined
        self.lower = same("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        words = ("a", "the", "qzxv", "abcdefghijklmnopqrstuvwxyz", "ni\u00f1o\u00df", "\u00e0\u00ed\u0142")
        self.plain = (
            self.by_word
            and all(self._ids(w) == self._model_ids(w.encode()) for w in words)
            and all(self._ids("the" + t) == self._ids("the") + self._ids(t) for t in (*TAIL, TAIL))
        )
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: bytes) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(_BYTE_CHARS))]

    def __missing__(self, word: bytes) -> bytes:
        base = word.rstrip(TAIL.encode()) if self.plain else b""
        letters = base.decode()
        if letters.isalpha() and letters.islower() and max(letters) < _NEXT_LETTER:
            ids = array("I", self._model_ids(base)).tobytes()
            ids += self[word[len(base) :]] if len(base) < len(word) else b""
        else:
            ids = array("I", self._ids(word.decode())).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        data = text.encode()
        low = data.lower()
        if not self.by_word or any(s in low for s in self.special):
            return np.array(self._ids(text), np.uint32).tobytes()
        return b"".join(map(self.__getitem__, (low if self.lower else data).split()))


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def _segments(tokenizer: str, end_id: int):
    end = np.array([end_id], np.uint32).tobytes()

    def row(part: int, segment: int, docs: list, parts: list[bytes]) -> pa.RecordBatch:
        words, offsets, escapes = pack(np.frombuffer(b"".join(parts), np.uint32))
        sizes = [len(p) // 4 for p in parts]
        columns = [
            pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
            pa.array([sizes], pa.list_(pa.int64())), *(pa.array([x.tobytes()], pa.binary()) for x in (words, offsets, escapes)),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["part", "segment", "doc_ids", "n_tokens", "words", "block_offsets", "escapes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        docs, parts, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                docs.append(doc)
                parts.append(encoder.encode(text.as_py() or "") + end)
                held += len(parts[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield row(part, segment, docs, parts)
                    docs, parts, held, segment = [], [], 0, segment + 1
        if docs:
            yield row(part, segment, docs, parts)

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode all texts and write them to ``path`` in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a tokenizer file that every executor has.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    placed = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    out = placed.select("doc_id", "text").mapInArrow(_segments(tokenizer, end_id), _SCHEMA)
    out.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            words, escapes = (np.frombuffer(batch.column(c)[k].as_buffer(), np.uint64) for c in ("words", "escapes"))
            data = memoryview(unpack(words, escapes).astype(np.uint32).tobytes())
            docs, sizes = batch.column("doc_ids")[k].values, batch.column("n_tokens")[k].values.to_numpy()
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for n, e in zip(sizes.tolist(), ends.tolist(), strict=True)]
            same = [pa.array(np.full(len(sizes), batch.column(c)[k].as_py(), np.int32)) for c in ("part", "segment")]
            yield pa.RecordBatch.from_arrays(
                [*same, docs, pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                names=["part", "segment", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, in all files.
    """
    stored = spark.read.parquet(path)
    sizes = stored.select("part", "segment", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    # One row for each writing task goes through the window over all parts.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("segment_start", F.coalesce(F.sum("n").over(within), F.lit(0))).drop("n").join(parts, "part")
    found = stored.mapInArrow(_digests, "part int, segment int, doc_id long, start long, n_tokens long, ids_crc32 long")
    start = (F.col("start") + F.col("segment_start") + F.col("part_start")).alias("start")
    return found.join(offsets, ["part", "segment"]).select("doc_id", start, "n_tokens", "ids_crc32")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id`` and its ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                words, escapes = (np.frombuffer(batch.column(c)[k].as_buffer(), np.uint64) for c in ("words", "escapes"))
                sizes = batch.column("n_tokens")[k].values.to_numpy()
                ids = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), unpack(words, escapes).astype(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[k].values, ids], names=["doc_id", "ids"])

    return spark.read.parquet(path).mapInArrow(run, "doc_id long, ids array<long>")


def token_digests(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write the token files of ``docs`` in the shared folder and read them back."""
    path = os.path.join(new_work_dir(docs.sparkSession, "tokens"), "ids")
    write_tokens(docs, path, tokenizer, end_id)
    return read_token_digests(docs.sparkSession, path)
