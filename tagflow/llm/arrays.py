"""NumPy helpers over Arrow text columns: bytes, words and hashes of any window, without loops.

Window hashes are polynomial hashes modulo 2**64 with a final mix. They are the same wherever a
string stands, so equal strings in different documents, tasks and runs get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
_VALUES = np.random.default_rng(20250107).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of text that a kernel works on at once; a longer document is one slice of its own.
SLICE_BYTES = 2 << 20
#: Values that are hashed at once where a range can be of any length.
PIECE = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of each 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column in one array, and where each row starts; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches that hold about `most` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = utf8(batch.column(text))
        cuts = [0, *(np.flatnonzero(np.diff(at[1:] // most)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space, and where each row's words start."""
    ink = np.zeros(len(data) + 1, bool)
    ink[:-1] = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    begins = ink.copy()
    begins[1:] &= ~ink[:-1] | first[1:]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = ink[:-1] & (~ink[1:] | first[1:])
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, at)


class Hashes:
    """Hashes of any window over a sequence of values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._back = np.full(n + 1, _INVERSE, np.uint64)
        power = np.full(n, _BASE, np.uint64)
        self._back[0] = 1
        power[:1] = 1
        np.multiply.accumulate(self._back, out=self._back)
        np.multiply.accumulate(power, out=power)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * power, out=self._sums[1:])

    def of(self, start, end) -> np.ndarray:
        """Hash of the values from `start` up to `end`, for arrays or slices of equal length."""
        return mix((self._sums[end] - self._sums[start]) * self._back[start])

    def whole(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The same for ranges of any length.

        Regular sequences of some 1,000 values can agree modulo 2**64 although they differ, so long
        ranges are hashed in pieces, with all bits mixed between them.
        """
        found = self.of(start, np.minimum(end, start + PIECE))
        long = np.flatnonzero(end - start > PIECE)
        at = start[long] + PIECE
        while len(long):
            found[long] = mix(found[long] * _BASE ^ self.of(at, np.minimum(at + PIECE, end[long])))
            at += PIECE
            more = at < end[long]
            long, at = long[more], at[more]
        return found


def byte_values(data: np.ndarray) -> np.ndarray:
    return _VALUES[data]


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit value for each word that depends on its bytes alone."""
    return mix(Hashes(_VALUES[data]).whole(starts, ends) ^ (ends - starts).astype(np.uint64))


def sliding(a: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The least (or greatest) of each `width` neighbours, in about log2(width) passes."""
    if len(a) < width:
        return a[:0]
    done = 1
    while 2 * done <= width:
        a = pick(a[:-done], a[done:])
        done *= 2
    return pick(a[: len(a) - (width - done)], a[width - done :]) if done < width else a


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in one of the ranges from `starts` up to `ends`."""
    steps = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1]
    return np.cumsum(steps[:size]) > 0
