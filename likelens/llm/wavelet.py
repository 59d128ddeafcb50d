"""A wavelet matrix: token ids in little more space than their bits, searchable without unpacking.

Plane ``i`` holds one bit of every id, highest first; for the next plane the ids are reordered so
that those with a 0 come before those with a 1.  Planes are compressed in blocks, and the number of
ones before each block is kept, so a lookup unpacks one block per plane.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

BLOCK = 4096  # bytes of a plane in a block
MAGIC = b"WVM1"
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class WaveletMatrix:
    """Access by position, counts and occurrences for one file's ids."""

    def __init__(self, content: bytes):
        """Open a file's content; only its directory is read."""
        if content[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        self.n, self.levels = struct.unpack_from("<QI", content, 4)
        blocks = -(-(-(-self.n // 8)) // BLOCK)
        at = 16
        self.zeros = np.frombuffer(content, np.uint64, self.levels, at).astype(np.int64)
        at += 8 * self.levels
        shape = (self.levels, blocks)
        self.ones = np.frombuffer(content, np.uint64, self.levels * blocks, at).reshape(shape)
        at += 8 * self.levels * blocks
        ends = np.frombuffer(content, np.uint64, self.levels * blocks, at).astype(np.int64)
        at += 8 * self.levels * blocks
        self.starts = (np.concatenate([[0], ends[:-1]]) if len(ends) else ends).reshape(shape) + at
        self.ends = ends.reshape(shape) + at
        self.content, self.unpack = content, zstandard.ZstdDecompressor().decompress

    @staticmethod
    def pack(ids: np.ndarray) -> bytes:
        """The file content for a sequence of ids."""
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        compress = zstandard.ZstdCompressor(level=1).compress
        zeros, ones, blocks = [], [], []
        for level in reversed(range(levels)):
            bit = (ids >> level) & 1 == 1
            plane = np.packbits(bit, bitorder="little")
            starts = np.arange(0, len(plane), BLOCK)
            if len(plane):
                counts = np.add.reduceat(_ONES[plane], starts, dtype=np.int64)
                ones.append(np.cumsum(counts) - counts)
            blocks += [compress(plane[i:i + BLOCK].tobytes()) for i in starts]
            low = ids[~bit]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[bit]])
        directory = [np.array(zeros, np.uint64), *[x.astype(np.uint64) for x in ones],
                     np.cumsum([len(b) for b in blocks], dtype=np.uint64)]
        return b"".join([MAGIC, struct.pack("<QI", len(ids), levels),
                         *[x.tobytes() for x in directory], *blocks])

    def block(self, level: int, number: int) -> np.ndarray:
        start, end = self.starts[level, number], self.ends[level, number]
        return np.frombuffer(self.unpack(self.content[start:end]), np.uint8)

    def bit_and_rank(self, level: int, i: int) -> tuple[int, int]:
        """Bit ``i`` of a plane and the number of ones before it."""
        number, rest = divmod(i, BLOCK * 8)
        if number == self.ones.shape[1]:  # just behind the last full block
            return 0, self.n - int(self.zeros[level])
        data = self.block(level, number)
        byte, shift = divmod(rest, 8)
        ones = int(self.ones[level, number]) + int(_ONES[data[:byte]].sum(dtype=np.int64))
        if byte == len(data):
            return 0, ones
        last = int(data[byte])
        return last >> shift & 1, ones + (last & (1 << shift) - 1).bit_count()

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        found = 0
        for level in range(self.levels):
            bit, ones = self.bit_and_rank(level, i)
            found = found << 1 | bit
            i = int(self.zeros[level]) + ones if bit else i - ones
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the ids equal to ``token`` among the first ``end`` lie behind the last plane."""
        low, high = 0, end
        for level in range(self.levels):
            before, upto = (self.bit_and_rank(level, i)[1] for i in (low, high))
            if token >> self.levels - 1 - level & 1:
                low, high = int(self.zeros[level]) + before, int(self.zeros[level]) + upto
            else:
                low, high = low - before, high - upto
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs among the first ``end`` ids, by default among all."""
        if token < 0 or token >> self.levels or not self.n:
            return 0
        low, high = self._range(token, self.n if end is None else max(0, min(end, self.n)))
        return high - low

    def find(self, token: int, k: int = 0) -> int:
        """The position of occurrence ``k`` (from 0) of ``token``; -1 if there are fewer."""
        if not 0 <= k < self.count(token):
            return -1
        low, high = 0, self.n - 1
        while low < high:  # the first position up to which it occurs more than k times
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle + 1) > k else (middle + 1, high)
        return low

    def tokens(self) -> np.ndarray:
        """All ids in order, unpacked from the last plane to the first."""
        ids = np.zeros(self.n, np.uint16 if self.levels <= 16 else np.uint32)
        for level in reversed(range(self.levels)):
            planes = [self.block(level, i) for i in range(self.ones.shape[1])]
            plane = np.concatenate(planes) if planes else np.zeros(0, np.uint8)
            bit = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            before = np.empty_like(ids)
            zeros = self.zeros[level]
            before[~bit] = ids[:zeros]
            before[bit] = ids[zeros:] | ids.dtype.type(1 << self.levels - 1 - level)
            ids = before
        return ids
