"""A cuckoo filter: a compact set of hashes that also forgets."""

from __future__ import annotations

import random

import numpy as np

SLOTS = 4
_MIX = np.uint64(0x5BD1E9955BD1E995)


class CuckooFilter:
    """Holds 16-bit marks of 64-bit hashes in buckets of four slots.

    Each hash has two possible buckets, either of which follows from the
    other and the mark, so marks can be moved without the hash.  A hash that
    was added is always found; another one is found by mistake about once in
    8,000 times.  Only hashes that were added may be removed.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter of the given distinct hashes, with room for a few more."""
        buckets = 1 << max(3, int(np.ceil(np.log2(max(1, len(hashes)) / (SLOTS * 0.8)))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if all(made.add(h) for h in hashes):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = np.maximum(hashes >> np.uint64(48), np.uint64(1))
        first = hashes & np.uint64(len(self.slots) - 1)
        return marks.astype(np.uint16), first, self._other(first, marks)

    def _other(self, bucket, mark):
        with np.errstate(over="ignore"):
            return bucket ^ ((mark * _MIX >> np.uint64(20)) & np.uint64(len(self.slots) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes may be in the set."""
        marks, first, second = self._places(hashes)
        at = lambda bucket: (self.slots[bucket] == marks[:, None]).any(axis=1)
        return at(first) | at(second)

    def add(self, value: np.uint64) -> bool:
        """False if no room was found; the filter then needs rebuilding."""
        (mark,), (first,), (second,) = self._places(np.array([value], np.uint64))
        chance = random.Random(int(value))
        for bucket in (first, second):
            if self._put(bucket, mark):
                return True
        bucket = chance.choice((first, second))
        for _ in range(500):
            slot = chance.randrange(SLOTS)
            mark, self.slots[bucket, slot] = self.slots[bucket, slot], mark
            bucket = self._other(bucket, np.uint64(mark))
            if self._put(bucket, mark):
                return True
        return False

    def _put(self, bucket, mark) -> bool:
        free = np.flatnonzero(self.slots[bucket] == 0)
        if len(free):
            self.slots[bucket, free[0]] = mark
        return len(free) > 0

    def remove(self, value: np.uint64) -> bool:
        """Forget a hash that was added; false if it isn't there."""
        (mark,), (first,), (second,) = self._places(np.array([value], np.uint64))
        for bucket in (first, second):
            held = np.flatnonzero(self.slots[bucket] == mark)
            if len(held):
                self.slots[bucket, held[0]] = 0
                return True
        return False
