"""A cuckoo filter over 16-byte digests: set membership in about two bytes per key, with deletion.

Each key leaves a 16-bit print in one of two buckets of four slots. The second bucket follows from
the first and the print, so prints can move without their keys. All operations take whole arrays.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
ROUNDS = 500


class CuckooFilter:
    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        """An empty filter that ``keys`` keys fill to 80% at most."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(keys, 1) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    @property
    def capacity(self) -> int:
        return int(self.slots.size * 0.8)

    def _split(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First bucket and print of each digest, given as rows of two 64-bit words."""
        prints = (digests[:, 0] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        return (digests[:, 1] & np.uint64(len(self.slots) - 1)).astype(np.int64), prints

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (prints.astype(np.int64) * 0x5BD1E995 & (len(self.slots) - 1))

    def contains(self, digests: np.ndarray) -> np.ndarray:
        bucket, prints = self._split(digests)
        found = (self.slots[bucket] == prints[:, None]).any(axis=1)
        return found | (self.slots[self._other(bucket, prints)] == prints[:, None]).any(axis=1)

    def _place(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """Put prints into free slots of their buckets; returns which ones found room."""
        order = np.argsort(bucket, kind="stable")
        b = bucket[order]
        starts = np.flatnonzero(np.r_[True, b[1:] != b[:-1]])
        rank = np.arange(len(b)) - np.repeat(starts, np.diff(np.r_[starts, len(b)]))
        taken = self.slots[b] != 0
        free_first = np.argsort(taken, axis=1, kind="stable")
        fits = rank < SLOTS - taken.sum(axis=1)
        self.slots[b[fits], free_first[fits, rank[fits]]] = prints[order][fits]
        placed = np.zeros(len(b), bool)
        placed[order[fits]] = True
        return placed

    def insert(self, digests: np.ndarray) -> bool:
        """Add keys; False if they do not fit, and then the filter must be built anew, larger."""
        bucket, prints = self._split(digests)
        for turn in range(ROUNDS):
            for _ in range(2):
                if not len(bucket):
                    return True
                left = ~self._place(bucket, prints)
                bucket, prints = bucket[left], prints[left]
                bucket = self._other(bucket, prints)
            if not len(bucket):
                return True
            full, first = np.unique(bucket, return_index=True)
            slot = (prints[first].astype(np.int64) + turn) % SLOTS
            evicted = self.slots[full, slot]
            self.slots[full, slot] = prints[first]
            prints[first] = evicted
            bucket[first] = self._other(full, evicted)
        return False

    def delete(self, digests: np.ndarray) -> None:
        """Remove keys that were inserted before, one print for each."""
        bucket, prints = self._split(digests)
        for _ in range(2):
            while len(bucket):
                pair, first = np.unique(np.stack([bucket, prints.astype(np.int64)], 1), axis=0, return_index=True)
                held = self.slots[pair[:, 0]] == pair[:, 1:].astype(np.uint16)
                found = held.any(axis=1)
                if not found.any():
                    break
                self.slots[pair[found, 0], held[found].argmax(axis=1)] = 0
                left = np.ones(len(bucket), bool)
                left[first[found]] = False
                bucket, prints = bucket[left], prints[left]
            bucket = self._other(bucket, prints)
