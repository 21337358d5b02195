r"""Fill-in-the-middle training texts: cut a text twice and put the middle last.

A text is a row of units: words with the white space before them, and white
space at the end.  Two cuts between units make a prefix, a middle and a suffix.
The cuts follow from a hash of the document's id, so every run makes the same.

Where a unit ends is found in a Fenwick tree.  The text is divided into fixed
blocks of ``BLOCK`` bytes, and the tree holds the blocks' numbers of units and of
code points.  A binary-lifting descent adds up subtrees until the next one would
pass the wanted unit; that leaves one block, in which the place is looked up.

Defined cases: a null text is empty.  Empty texts and texts that hold a marker
of their own stay plain.  A document without an id is cut as id ``null``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keytally.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED, RATE_PERCENT, SUFFIX_FIRST_PERCENT = 42, 50, 80
BLOCK = 1_024
#: Bytes of a text that are looked at together.
PIECE = BLOCK << 10

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_OUT = ("n", "form", "prefix_chars", "middle_chars", "text")


def unit_ends(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """For the bytes ``low`` to ``high`` of a text, whether a unit ends behind each."""
    space = _SPACE[data[low : high + 1]]
    ends = np.empty(high - low, bool)
    inner = len(space) - 1
    ends[:inner] = ~space[:inner] & space[1 : inner + 1]
    if inner < len(ends):
        ends[inner:] = True  # the text's last byte
    return ends


def code_points(data: np.ndarray) -> np.ndarray:
    """Whether a code point begins at each byte."""
    return (data & 0xC0) != 0x80


class BlockTree:
    """Fenwick tree over a text's blocks with their units and code points."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        blocks = -(-len(data) // BLOCK)
        tree = np.zeros((blocks + 1, 2), np.int64)
        for low in range(0, len(data), PIECE):
            high = min(low + PIECE, len(data))
            starts, first = np.arange(0, high - low, BLOCK), low // BLOCK + 1
            for k, marks in enumerate((unit_ends(data, low, high), code_points(data[low:high]))):
                tree[first : first + len(starts), k] = np.add.reduceat(marks, starts, dtype=np.int64)
        self.top = 1
        while self.top <= blocks:
            # Each node takes in the nearest one below it, level by level.
            above = tree[2 * self.top :: 2 * self.top]
            above += tree[self.top :: 2 * self.top][: len(above)]
            self.top *= 2
        self.tree = tree
        self.units = self._sum(blocks)[0]

    def _sum(self, block: int) -> np.ndarray:
        total = np.zeros(2, np.int64)
        while block:
            total = total + self.tree[block]
            block &= block - 1
        return total

    def end_of(self, units: int) -> tuple[int, int]:
        """The bytes and code points of the text's first ``units`` units."""
        if not units:
            return 0, 0
        block, step, passed, points = 0, self.top, 0, 0
        while step:
            there = block + step
            if there < len(self.tree) and passed + self.tree[there, 0] < units:
                block, passed, points = there, passed + int(self.tree[there, 0]), points + int(self.tree[there, 1])
            step >>= 1
        low = block * BLOCK
        high = min(low + BLOCK, len(self.data))
        end = low + 1 + int(np.flatnonzero(unit_ends(self.data, low, high))[units - passed - 1])
        return end, points + int(code_points(self.data[low:end]).sum())


class Cut(NamedTuple):
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    text: bytes


def cut_text(doc_id: int | None, data: np.ndarray) -> Cut:
    """The training text of one document, given the UTF-8 bytes of its text."""
    tree = BlockTree(data)
    digest = hashlib.sha256(f"{SEED}:{'null' if doc_id is None else doc_id}".encode()).digest()
    first, second, whether, order = (int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12))
    text = data.tobytes()
    if not text or whether % 100 >= RATE_PERCENT or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return Cut(tree.units, "plain", None, None, text)
    low, high = sorted((first % (tree.units + 1), second % (tree.units + 1)))
    (a, before), (b, until) = tree.end_of(low), tree.end_of(high)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return Cut(tree.units, "spm", before, until - before, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)))
    return Cut(tree.units, "psm", before, until - before, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)))


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` as training text, and how it was made.

    Adds ``n`` (units), ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars``
    and ``middle_chars``; columns that already have these names are replaced.
    """
    docs = docs.withColumn("text", F.col("text").cast("string")).withColumn("doc_id", F.col("doc_id").cast("long"))
    others = [c for c in docs.columns if c not in _OUT]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for row, data, offsets in text_slices(batch.column("text")):
                cuts = [cut_text(ids[row + k], data[a:b]) for k, (a, b) in enumerate(zip(offsets, offsets[1:]))]
                n, form, before, middle, text = zip(*cuts, strict=True)
                made = [pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()), pa.array(middle, pa.int64()), pa.array(text, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(row, len(cuts)) for c in others), *made], names=[*others, *_OUT])

    schema = StructType([*docs.select(*others).schema])
    for name, kind in zip(_OUT, ("long", "string", "long", "long", "string"), strict=True):
        schema = schema.add(name, kind)
    return docs.mapInArrow(run, schema)


def restored(text: Column, form: Column) -> Column:
    """The document's own text, rebuilt from its training text and form."""
    parts = F.split(text, "<[PSM]>", -1)
    first, second, middle = (F.get(parts, k) for k in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(text)
