"""Whole text columns as byte arrays, for vectorised work inside Arrow tasks.

A batch of texts is one UTF-8 byte array with row bounds, so words, lines and
hashes of every row come from a few array operations instead of a loop over
rows.  Batches are cut into slices of bounded size; one text longer than the
bound is a slice of its own, so texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32

_SPACES = [0x20, *range(0x09, 0x0E)]
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[_SPACES] = False

# Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[str, np.ndarray] = {}


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between slices."""
    if kind not in _powers or len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


# A prime below 2**31, so that products of two remainders fit into 64 bits.
_PRIME = np.uint64(2**31 - 1)
_SMALL_BASE = 1_103_515_245
_SMALL_CODES = _BYTE_CODES % _PRIME


def _prime_power(kind: str, base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo the prime, kept between slices."""
    key = f"prime {kind}"
    if key not in _powers or len(_powers[key]) < n:
        found = np.ones(1, dtype=np.uint64)
        while len(found) < max(n, SLICE_BYTES + 1):
            found = np.concatenate([found, found * np.uint64(pow(base, len(found), int(_PRIME))) % _PRIME])
        _powers[key] = found
    return _powers[key][:n]


class Texts:
    """Rows of text as one byte array: row ``i`` is ``data[bounds[i]:bounds[i + 1]]``.

    Null texts count as empty.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        self._sums: dict[int, np.ndarray] = {}

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        body = column.buffers()[2]
        data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(LOWER_ASCII[self.data], self.bounds)

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte, for each row."""
        return sums_between(flags, self.bounds)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of bytes of a class within rows.

        ``inside`` says of each of the 256 byte values whether it belongs to the
        class.  Returns the starts and ends of the runs and, for each row, the
        index of its first run (one more entry than rows).
        """
        member = inside[self.data]
        before = np.zeros(len(member) + 1, dtype=bool)
        before[1:] = member
        after = np.zeros(len(member) + 1, dtype=bool)
        after[:-1] = member
        before[self.bounds] = False
        after[self.bounds] = False
        starts = np.flatnonzero(member & ~before[:-1])
        ends = np.flatnonzero(member & ~after[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the lines and each row's first line; an empty row has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        per_row = np.diff(np.searchsorted(breaks, self.bounds)) + 1
        first = np.concatenate([[0], np.cumsum(per_row)])
        starts = np.sort(np.concatenate([self.bounds[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.bounds[1:], breaks]), kind="stable")
        return starts, ends, first

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each byte range; equal ranges have equal hashes wherever they stand.

        Sums modulo 2**64 are fast, but some long texts of a regular build have equal
        ones under every seed.  Hashes of a seed above 0 therefore also hold a sum
        modulo a prime, which tells such texts apart.
        """
        n = len(self.data)
        if seed not in self._sums:
            codes = mix(_BYTE_CODES + np.uint64(seed)) | np.uint64(1) if seed else _BYTE_CODES
            self._sums[seed] = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(codes[self.data] * _power("up", _BASE, n + 1)[:n], out=self._sums[seed][1:])
        sums = self._sums[seed]
        found = mix((sums[ends] - sums[starts]) * _power("down", _BASE_INVERSE, n + 1)[starts])
        return mix(found + mix(self._remainders(starts, ends))) if seed else found

    def _remainders(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 31-bit hash of each byte range, from sums modulo a prime."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_SMALL_CODES[self.data] * _prime_power("up", _SMALL_BASE, n + 1)[:n] % _PRIME, out=sums[1:])
        return (sums[ends] - sums[starts]) % _PRIME * _prime_power("down", pow(_SMALL_BASE, -1, int(_PRIME)), n + 1)[starts] % _PRIME


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]`` as 64-bit integers."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row of each item, from each row's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive items of a row, and each row's first window.

    A row with fewer items, but not none, has one window of all of them.
    """
    counts = np.diff(first)
    n_windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(n_windows)])
    at = np.arange(begins[-1]) - np.repeat(begins[:-1] - first[:-1], n_windows)
    limit = np.repeat(first[1:], n_windows)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        item = np.where(at + k < limit, padded[at + k], np.uint64(0))
        out = (out + item) * _BASE + np.uint64(k + 1)
    return mix(out), begins


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of ``column``, or one longer text."""
    if not batch.num_rows:
        return
    sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and held + n > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    yield batch.slice(start)
