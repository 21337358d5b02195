"""Benchmark items inside documents, by MinHash containment over sized windows.

An item is contained in a document when at least ``percent`` of its distinct
five-word shingles occur there.  Items are partitioned by their number of
shingles into classes of doubling size.  For a class of up to U shingles, a
document is covered by overlapping windows of 2 U shingles, so a short item is
never compared with a whole long document and the similarity of an item and a
window that holds it is at least 0.19.  A window whose minimum under any of
``HASHES`` hash functions equals an item's is a candidate, which misses a
held item with a probability below 2e-6.  Candidates are verified by the exact
overlap with the whole document.

The items are read in blocks of bounded text and each block's index goes to
the tasks, so documents are never shuffled.

Defined cases: null and empty texts hold nothing and null and empty items are
in nothing.  An item of under five words is one shingle, found only in a
document of exactly these words.  Items without an id are matched as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.words import shingle_hashes, shingle_sets, text_slices

HASHES = 64
BLOCK_CHARS = 16_000_000

_RANDOM = np.random.Generator(np.random.PCG64(19))
_FACTORS = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32)


class SizeClass(NamedTuple):
    """Index of the items with up to ``size`` shingles."""

    size: int
    items: np.ndarray  # positions in the block
    minima: np.ndarray  # per hash function, the sorted minima of the items
    order: np.ndarray  # per hash function, the items in that order
    seen: np.ndarray  # per hash function, which high bits occur among the minima


class ItemIndex(NamedTuple):
    ids: list
    sets: list[np.ndarray]
    classes: list[SizeClass]


def _minima(short: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    return np.minimum.reduceat((short ^ _MASKS[k]) * _FACTORS[k], starts)


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def build_index(ids: list, texts: list) -> ItemIndex:
    """The containment index of a block of items."""
    sets = [own for _, own in shingle_sets(pa.array(texts, pa.string()))]
    sizes = np.array([1 << max(0, len(x) - 1).bit_length() if len(x) else 0 for x in sets])
    classes = []
    for size in sorted(set(sizes[sizes > 0].tolist())):
        items = np.flatnonzero(sizes == size)
        short = _short(np.concatenate([sets[i] for i in items]))
        starts = np.r_[0, np.cumsum([len(sets[i]) for i in items])[:-1]]
        minima = np.array([_minima(short, starts, k) for k in range(HASHES)])
        order = np.argsort(minima, axis=1, kind="stable")
        seen = np.zeros((HASHES, 1 << 16), bool)
        for k in range(HASHES):
            seen[k, minima[k] >> np.uint32(16)] = True
        classes.append(SizeClass(size, items, np.take_along_axis(minima, order, 1), order, seen))
    return ItemIndex(ids, sets, classes)


def _candidates(short: np.ndarray, at: np.ndarray, group: SizeClass) -> set[tuple[int, int]]:
    """``(document, item)`` pairs of which a window and the item share a minimum."""
    counts = -(-np.diff(at) // group.size)
    doc = np.repeat(np.arange(len(counts)), counts)
    if not len(doc):
        return set()
    first = np.r_[0, np.cumsum(counts)[:-1]]
    starts = at[doc] + (np.arange(len(doc)) - first[doc]) * group.size
    joined = np.flatnonzero(doc[1:] == doc[:-1])
    found = set()
    for k in range(HASHES):
        parts = _minima(short, starts, k)
        windows = parts.copy()
        windows[joined] = np.minimum(parts[joined], parts[joined + 1])
        for w in np.flatnonzero(group.seen[k, windows >> np.uint32(16)]):
            low, high = np.searchsorted(group.minima[k], [windows[w], int(windows[w]) + 1])
            found.update((int(doc[w]), int(group.items[i])) for i in group.order[k, low:high])
    return found


def find_items(column: pa.Array, index: ItemIndex, percent: int) -> Iterator[tuple[int, int, int]]:
    """``(row, item, shared shingles)`` for every item that a row contains."""
    for row, data, offsets in text_slices(column):
        hashes, at = shingle_hashes(data, offsets)
        short = _short(hashes)
        pairs = sorted(set().union(*(_candidates(short, at, group) for group in index.classes)))
        held, own = -1, hashes
        for doc, item in pairs:
            if doc != held:
                held, own = doc, np.sort(hashes[at[doc] : at[doc + 1]])
            wanted = index.sets[item]
            near = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            shared = int((own[near] == wanted).sum())
            if 100 * shared >= percent * len(wanted):
                yield row + doc, item, shared


def _blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """The items' different texts in blocks; an item's id there is its text's hash."""
    texts = items.select(F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-chars // BLOCK_CHARS)
    for k in range(count):
        rows = texts.select(F.xxhash64("text").alias("hash"), "text").where(F.pmod("hash", F.lit(count)) == k).collect()
        yield build_index([r[0] for r in rows], [r[1] for r in rows])


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document and item that it contains.

    Columns: ``doc_id``, ``item_id``, ``n_shared`` and ``n_shingles`` (of the item).
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, text_hash long, n_shared long, n_shingles long"

    def matches(index: ItemIndex):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = list(find_items(batch.column("text"), index, percent))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([r for r, _, _ in rows], pa.int64())),
                        pa.array([index.ids[i] for _, i, _ in rows], pa.int64()),
                        pa.array([n for _, _, n in rows], pa.int64()),
                        pa.array([len(index.sets[i]) for _, i, _ in rows], pa.int64()),
                    ],
                    names=["doc_id", "text_hash", "n_shared", "n_shingles"],
                )

        return run

    out = docs.sparkSession.createDataFrame([], schema)
    for index in _blocks(items):
        out = out.unionByName(docs.mapInArrow(matches(index), schema))
    ids = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    return out.join(ids, "text_hash").select("doc_id", "item_id", "n_shared", "n_shingles")


def drop_contaminated(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that contain an item, all columns kept."""

    def clean(index: ItemIndex):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _, _ in find_items(batch.column("text"), shared.value, percent)]] = False
                yield batch.filter(pa.array(keep))

        return run

    for index in _blocks(items):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
