"""Word and shingle hashes of whole Arrow text columns, computed on their byte buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at a time: bounds memory whatever the number of rows in a batch.
PIECE_BYTES = 1 << 20

SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text; a longer text stays whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, null as empty, and the bounds of each text in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of every lower-cased word; words lie between ASCII white space."""
    data, bounds = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = np.concatenate([[False], ~SPACES[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    # A word's hash is a polynomial in its bytes, taken from running sums over the whole buffer.
    powers = np.cumprod(np.full(len(data), STEP | np.uint64(1)))
    inverse = np.uint64(pow(int(STEP | np.uint64(1)), -1, 1 << 64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * powers)])
    back = np.cumprod(np.full(len(data), inverse))
    return np.searchsorted(bounds, starts, "right") - 1, mix((sums[ends] - sums[starts]) * back[starts])


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of ``width`` words in every row: row, hash and number of occurrences.

    A text of fewer words is one run; an empty one has none.  Sorted by row and hash.
    """
    row, words = word_hashes(texts)
    per_row = np.bincount(row, minlength=len(texts))
    first = np.cumsum(per_row) - per_row
    place = np.arange(len(row)) - first[row]
    keep = (place == 0) | (place + width <= per_row[row])
    hashes = np.zeros(len(row), np.uint64)
    for k in range(width):
        following = np.concatenate([words[k:], words[:k]])
        hashes = mix(hashes + STEP + np.where(place + k < per_row[row], following, np.uint64(0)))
    row, hashes = row[keep], hashes[keep]
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.flatnonzero(np.concatenate([
        [True] * bool(len(row)), (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])]))
    return row[new], hashes[new], np.diff(np.append(new, len(row)))
