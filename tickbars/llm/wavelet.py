"""A wavelet matrix: a token sequence as compressed bit-planes.

Plane ``k`` holds one bit of every token. Tokens are reordered from plane to
plane, zeros first, so that the ones counted before a position lead to its
place in the next plane. Access, counting and search of a token therefore
touch one position or range per plane, however long the sequence is.
"""

from __future__ import annotations

import io
import json
import struct
from functools import cached_property

import numpy as np
import zstandard

MAGIC = b"WAVEMTX1"
# Ones are counted in advance for every so many bytes of a plane.
RANK_BYTES = 64


class Plane:
    """One bit per token, with counts of ones before each block."""

    def __init__(self, packed: np.ndarray, size: int) -> None:
        self.packed, self.size = packed, size

    @cached_property
    def before(self) -> np.ndarray:
        padded = np.zeros(-(-len(self.packed) // RANK_BYTES) * RANK_BYTES, np.uint8)
        padded[: len(self.packed)] = self.packed
        ones = np.bitwise_count(padded.reshape(-1, RANK_BYTES)).sum(axis=1, dtype=np.int64)
        return np.concatenate([[0], np.cumsum(ones)])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size).view(bool)

    def bit(self, at: int) -> int:
        return int(self.packed[at >> 3]) >> (7 - (at & 7)) & 1

    def ones(self, end: int) -> int:
        """The number of ones before a position."""
        block = end // (8 * RANK_BYTES)
        rest = int.from_bytes(self.packed[block * RANK_BYTES : (end + 7) >> 3].tobytes())
        return int(self.before[block]) + (rest >> (-end & 7)).bit_count()

    def find(self, bit: int, rank: int) -> int:
        """The position of the bit of this value with ``rank`` such bits before it."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self.ones(middle + 1)
            if (ones if bit else middle + 1 - ones) > rank:
                high = middle
            else:
                low = middle + 1
        return low


class WaveletMatrix:
    """Rank and select over a sequence of unsigned integers."""

    def __init__(self, planes: list[Plane], size: int) -> None:
        self.planes, self.size = planes, size

    @classmethod
    def build(cls, tokens: np.ndarray, levels: int) -> WaveletMatrix:
        """Bit-planes of tokens below ``2 ** levels``."""
        planes = []
        for level in reversed(range(levels)):
            ones = (tokens >> level & 1).astype(bool)
            planes.append(Plane(np.packbits(ones), len(tokens)))
            # On mixed bits, taking by position is faster than by mask.
            tokens = np.concatenate([tokens.take(np.flatnonzero(~ones)), tokens.take(np.flatnonzero(ones))])
        return cls(planes, len(tokens))

    def zeros(self, plane: Plane) -> int:
        return self.size - plane.ones(self.size)

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            ones = plane.bits()
            split = self.size - int(np.count_nonzero(ones))
            values[split:] |= values.dtype.type(1 << level)
            above = np.empty_like(values)
            # As in building, by position rather than by mask.
            above[np.flatnonzero(~ones)] = values[:split]
            above[np.flatnonzero(ones)] = values[split:]
            values = above
        return values.astype(np.uint32)

    def access(self, at: int) -> int:
        """The token at a position."""
        value = 0
        for plane in self.planes:
            bit = plane.bit(at)
            at = self.zeros(plane) + plane.ones(at) if bit else at - plane.ones(at)
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            first, last = plane.ones(start), plane.ones(end)
            if token >> level & 1:
                start, end = self.zeros(plane) + first, self.zeros(plane) + last
            else:
                start, end = start - first, end - last
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs in ``[start, end)``."""
        if token >> len(self.planes):
            return 0
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first

    def locate(self, token: int, occurrence: int) -> int:
        """The position of a token's occurrence, counted from 0."""
        if not 0 <= occurrence < self.count(token):
            raise IndexError(f"token {token} has no occurrence {occurrence}")
        at = self._range(token, 0, self.size)[0] + occurrence
        for level, plane in enumerate(reversed(self.planes)):
            bit = token >> level & 1
            at = plane.find(bit, at - self.zeros(plane) if bit else at)
        return at

    def places(self, token: int) -> np.ndarray:
        """All positions of a token, ascending."""
        start, end = self._range(token, 0, self.size) if not token >> len(self.planes) else (0, 0)
        at = np.arange(start, end)
        for level, plane in enumerate(reversed(self.planes)):
            if not len(at):
                break
            ones = plane.bits()
            at = np.flatnonzero(ones)[at - self.zeros(plane)] if token >> level & 1 else np.flatnonzero(~ones)[at]
        return at


def pack_shard(matrix: WaveletMatrix, doc_ids: list[int | None], lengths: list[int]) -> bytes:
    """One file: a header, the documents' ids and lengths, then the planes.

    Each plane is compressed on its own. Ones are counted anew when a plane is searched.
    """
    squeeze = zstandard.ZstdCompressor(level=1).compress
    parts = [squeeze(json.dumps([doc_ids, lengths]).encode())]
    parts += [squeeze(plane.packed.tobytes()) for plane in matrix.planes]
    header = struct.pack(f"<QI{len(parts)}Q", matrix.size, len(parts), *map(len, parts))
    return MAGIC + header + b"".join(parts)


def unpack_shard(content: bytes) -> tuple[WaveletMatrix, list[int | None], list[int]]:
    """The matrix, document ids and lengths of :func:`pack_shard`."""
    file = io.BytesIO(content)
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a wavelet matrix file")
    size, count = struct.unpack("<QI", file.read(12))
    sizes = struct.unpack(f"<{count}Q", file.read(8 * count))
    expand = zstandard.ZstdDecompressor().decompress
    docs, *planes = [expand(file.read(n)) for n in sizes]
    matrix = WaveletMatrix([Plane(np.frombuffer(p, np.uint8), size) for p in planes], size)
    return matrix, *json.loads(docs)
