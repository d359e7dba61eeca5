"""Cuckoo filters: compact sets of 64-bit hashes that also support deletion."""

from __future__ import annotations

import numpy as np

from reelhouse.llm.text_bytes import mix

SLOTS = 4


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; each key has two possible buckets.

    A key that was added is always found.  A key that was not is found with a
    probability of about 1 in 10,000.  Only keys that were added may be removed.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        """An empty filter that ``n`` keys fill to four fifths at most."""
        buckets = 1 << max(1, int(np.ceil(np.log2(max(n, 1) / (0.8 * SLOTS)))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter of these hashes, each counted once."""
        hashes = np.unique(hashes)
        size = len(hashes)
        while True:
            out = cls.for_keys(size)
            if out.add(hashes):
                return out
            size = 2 * size + 8

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = np.maximum(hashes >> np.uint64(48), 1).astype(np.uint16)
        first = (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(prints, first)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def __contains__(self, value: int) -> bool:
        return bool(self.contains(np.array([value], dtype=np.uint64))[0])

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(hashes)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray, max_passes: int = 2000) -> bool:
        """Add hashes; False if the filter is too full, in which case it must be built anew."""
        prints, bucket, second = self._places(hashes)
        both_full = (self.table[bucket] != 0).all(axis=1)
        bucket = np.where(both_full, second, bucket)
        random = np.random.default_rng(len(hashes))
        for _ in range(max_passes):
            if not len(prints):
                return True
            # One key for each bucket and pass: it takes a free slot, or the place of a key that moves on.
            turn = np.unique(bucket, return_index=True)[1]
            free = self.table[bucket[turn]] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), random.integers(0, SLOTS, len(turn)))
            moved = self.table[bucket[turn], slot]
            self.table[bucket[turn], slot] = prints[turn]
            out = np.flatnonzero(moved)
            waiting = np.ones(len(prints), dtype=bool)
            waiting[turn] = False
            prints, bucket = (
                np.concatenate([prints[waiting], moved[out]]),
                np.concatenate([bucket[waiting], self._other(moved[out], bucket[turn][out])]),
            )
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were added before."""
        for value in hashes:
            prints, first, second = self._places(np.array([value], dtype=np.uint64))
            bucket = first[0] if (self.table[first[0]] == prints[0]).any() else second[0]
            slots = np.flatnonzero(self.table[bucket] == prints[0])
            if len(slots):
                self.table[bucket, slots[0]] = 0
