"""A cuckoo filter: a compact set of 64-bit keys that supports deletion and may say yes wrongly."""

from __future__ import annotations

import numpy as np

SLOTS = 4
KICKS = 500


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and the two buckets of each key; ``buckets`` is a power of two."""
    mask = np.uint64(buckets - 1)
    marks = (keys >> np.uint64(48)).astype(np.uint16)
    marks[marks == 0] = 1  # 0 is an empty slot
    first = keys & mask
    return marks, first, first ^ _step(marks, mask)


def _step(marks: np.ndarray, mask: np.uint64) -> np.ndarray:
    """Distance between a fingerprint's two buckets; it depends on the fingerprint alone."""
    return (marks.astype(np.uint64) * np.uint64(0x5BD1E9955BD1E995) >> np.uint64(32)) & mask


class CuckooFilter:
    """``table`` has ``SLOTS`` fingerprints for each bucket, 0 where empty."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def empty(cls, capacity: int) -> CuckooFilter:
        buckets = 1 << max(3, int(np.ceil(np.log2(max(1, capacity) / SLOTS / 0.9))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = _places(keys, len(self.table))
        marks = marks[:, None]
        return (self.table[first] == marks).any(1) | (self.table[second] == marks).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys, each once for every call; False if the filter is too full for one of them."""
        for mark, first, second in zip(*(x.tolist() for x in _places(keys, len(self.table)))):
            if not (self._put(first, mark) or self._put(second, mark) or self._make_room(second, mark)):
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were added before."""
        for mark, first, second in zip(*(x.tolist() for x in _places(keys, len(self.table)))):
            for bucket in (first, second):
                slots = np.flatnonzero(self.table[bucket] == mark)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break

    def _put(self, bucket: int, mark: int) -> bool:
        free = np.flatnonzero(self.table[bucket] == 0)
        if len(free):
            self.table[bucket, free[0]] = mark
        return bool(len(free))

    def _make_room(self, bucket: int, mark: int) -> bool:
        """Move fingerprints on to their other buckets until one finds a free slot."""
        mask = np.uint64(len(self.table) - 1)
        for kick in range(KICKS):
            slot = (kick + mark) % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket ^= int(_step(np.array([mark], np.uint16), mask)[0])
            if self._put(bucket, mark):
                return True
        return False
