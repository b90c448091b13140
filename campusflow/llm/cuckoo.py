"""A cuckoo filter over 64-bit keys that inserts, deletes and looks up many keys at once."""

from __future__ import annotations

import numpy as np

from campusflow.llm.spans import U64, mixed

SLOTS = 4


class CuckooFilter:
    """Tells for any key whether it may have been inserted; a wrong yes is rare, a wrong no impossible.

    Each key leaves a 16-bit mark in one of two buckets of four. Since the mark and one
    bucket give the other bucket, marks can move and be removed without their keys.
    """

    def __init__(self, buckets: int = 1 << 16, cells: bytes | None = None):
        self.cells = np.zeros((buckets, SLOTS), np.uint16) if cells is None else np.frombuffer(cells, np.uint16).reshape(-1, SLOTS).copy()
        self.mask = len(self.cells) - 1

    def _marks(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = mixed(keys.view(U64) ^ U64(0xA24BAED4963EE407))
        return (h % U64(65535)).astype(np.uint16) + np.uint16(1), ((h >> U64(32)) & U64(self.mask)).astype(np.int64)

    def _other(self, marks: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(marks.astype(U64)) & U64(self.mask)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, bucket = self._marks(keys)
        return ((self.cells[bucket] == marks[:, None]) | (self.cells[self._other(marks, bucket)] == marks[:, None])).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add distinct keys; False if the filter is too full for them, and then it must be built anew."""
        marks, bucket = self._marks(keys)
        draw = np.random.default_rng(len(keys))
        for _ in range(500):
            if not len(marks):
                return True
            _, one = np.unique(bucket, return_index=True)  # one mark per bucket at a time
            free = self.cells[bucket[one]] == 0
            settled = free.any(1)
            slot = np.where(settled, free.argmax(1), draw.integers(0, SLOTS, len(one)))
            pushed_out = self.cells[bucket[one], slot]
            self.cells[bucket[one], slot] = marks[one]
            marks[one] = pushed_out  # where there was no room, the mark that made way goes on to its other bucket
            moving = one[~settled]
            bucket[moving] = self._other(marks[moving], bucket[moving])
            left = np.ones(len(marks), bool)
            left[one[settled]] = False
            marks, bucket = marks[left], bucket[left]
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        marks, first = self._marks(keys)
        for mark, a, b in zip(marks, first, self._other(marks, first)):
            for bucket in (a, b):
                at = np.flatnonzero(self.cells[bucket] == mark)
                if len(at):
                    self.cells[bucket, at[0]] = 0
                    break
