"""Words and word shingles of many texts at once, as 64-bit hashes.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
text's shingles are its runs of five words; a text of one to four words has
its whole sequence as one shingle, and an empty text has none.

All work is vectorised over the UTF-8 bytes of a slice of an Arrow batch.  A
word's hash is a polynomial over random 64-bit byte codes, taken as the
difference of two running sums, so no word is ever built as an object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 18

_MASK = (1 << 64) - 1
_RANDOM = np.random.Generator(np.random.PCG64(20260301))
_BYTE_CODES = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_PLACES = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(SHINGLE_WORDS)], dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, SLICE_BYTES + 1)
_INVERSE_POWERS = _powers(_BASE_INVERSE, SLICE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``most`` bytes.

    Yields the first row's index, the rows' UTF-8 bytes and their offsets
    into them.  Null rows are empty.  A longer row is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and each text's offsets into them."""
    inside = _IN_WORD[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & np.r_[True, ~inside[:-1] | cut[1:-1]]) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(inside & np.r_[~inside[1:] | cut[1:-1], True]) + 1 if len(data) else starts
    sums_at_start = np.empty(len(starts), dtype=np.uint64)
    sums_at_end = np.empty(len(starts), dtype=np.uint64)
    scale = np.empty(len(starts), dtype=np.uint64)
    total, power, inverse = 0, 1, 1
    for low in range(0, len(data), SLICE_BYTES):
        part = data[low : low + SLICE_BYTES]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[part] * _POWERS[: len(part)], out=sums[1:])
        sums = sums * np.uint64(power) + np.uint64(total)
        a, b = np.searchsorted(starts, [low, low + len(part)])
        sums_at_start[a:b] = sums[starts[a:b] - low]
        scale[a:b] = _INVERSE_POWERS[starts[a:b] - low] * np.uint64(inverse)
        a, b = np.searchsorted(ends, [low, low + len(part)], side="right")
        sums_at_end[a:b] = sums[ends[a:b] - low]
        total = int(sums[-1])
        power = power * int(_POWERS[SLICE_BYTES]) & _MASK
        inverse = inverse * int(_INVERSE_POWERS[SLICE_BYTES]) & _MASK
    return mix((sums_at_end - sums_at_start) * scale), np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, and each text's offsets into them."""
    words, at = word_hashes(data, offsets)
    counts = np.diff(at)
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    out_at = np.r_[0, np.cumsum(sizes)]
    whole = len(words) - SHINGLE_WORDS + 1
    if whole > 0:
        runs = words[:whole].copy()
        for k in range(1, SHINGLE_WORDS):
            runs += words[k : whole + k] * _PLACES[k]
        long = np.repeat(counts >= SHINGLE_WORDS, sizes)
        position = np.arange(out_at[-1]) + np.repeat(at[:-1] - out_at[:-1], sizes)
        out = np.empty(out_at[-1], dtype=np.uint64)
        out[long] = runs[position[long]]
    else:
        out = np.zeros(out_at[-1], dtype=np.uint64)
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        few = words[at[row] : at[row + 1]]
        out[out_at[row]] = np.uint64((int((few * _PLACES[: len(few)]).sum(dtype=np.uint64)) + len(few) * 0xA24BAED4963EE407) & _MASK)
    return mix(out), out_at


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's index and its sorted distinct shingle hashes."""
    for first, data, offsets in text_slices(column):
        hashes, at = shingle_hashes(data, offsets)
        for k in range(len(at) - 1):
            own = np.sort(hashes[at[k] : at[k + 1]])
            if len(own) > 1:
                own = own[np.r_[True, own[1:] != own[:-1]]]
            yield first + k, own
